"""Product assistant queries: documents, embeddings, retrieval and text generation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.jobs import analyst_sql, assistant
from tillhouse.jobs.assistant import HITS_PER_QUESTION
from tillhouse.jobs.refresh import refresh_gold
from tillhouse.models.encoding import Encoder, embed_text, hashed_words
from tillhouse.models.generation import (
    GenerationConfig,
    TextModel,
    register_model,
    with_replies,
)
from tillhouse.models.journal import ReplyJournal
from tillhouse.models.replies import with_reply_text
from tillhouse.models.stand_ins import DRAFT_SQL, FINGERPRINT, QUOTE_BEST_DOCUMENT
from tillhouse.operators.cell_index import IvfIndex, build_index, search_index
from tillhouse.operators.similarity import (
    SearchConfig,
    find_nearest_neighbors,
    filter_by_dimensions,
)
from tillhouse.plans import documents
from tillhouse.queries.inputs import open_gold_tables, open_tables
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.warehouse import Warehouse

# Dimensionality of the precomputed question and note embeddings.
STORED_DIMENSIONS = 64


def product_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build short text documents describing each product's monthly metrics by region."""
    read = open_tables(spark, data_dir).read
    return documents.build_product_documents(
        read("dim_product"), read("monthly_by_product")
    )


def vendor_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build short text documents describing each vendor's sales and refunds."""
    read = open_tables(spark, data_dir).read
    return documents.build_vendor_documents(
        read("dim_vendor"), read("agg_vendor_return_rate")
    )


def embed_documents(
    spark: SparkSession, data_dir: str, encoder: Encoder = hashed_words
) -> DataFrame:
    """Add a unit-length embedding to every product and vendor document."""
    corpus = assistant.build_gold_corpus(open_tables(spark, data_dir)).drop(
        "region_name"
    )
    return corpus.withColumn("embedding", embed_text("text", encoder))


def top_k_retrieval(
    spark: SparkSession, data_dir: str, k: int = HITS_PER_QUESTION
) -> DataFrame:
    """Return the exact k nearest notes for each question, using precomputed embeddings."""
    questions, notes = _load_embeddings(spark, data_dir)
    return find_nearest_neighbors(questions, notes.drop("text"), SearchConfig(k))


def approx_top_k_retrieval(
    spark: SparkSession,
    data_dir: str,
    k: int = HITS_PER_QUESTION,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return the approximate k nearest notes for each question, using an IVF index.

    The index is persisted in the warehouse and rebuilt only when the note files or ``k`` change.
    """
    questions, notes = _load_embeddings(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    cache_key = f"{Dataset(spark, data_dir).fingerprint('indexed_notes')}_{k}"
    index_tables = [f"note_index_{cache_key}", f"note_index_cells_{cache_key}"]
    if not all(map(warehouse.exists, index_tables)):
        index = build_index(notes.drop("text"), questions, k, STORED_DIMENSIONS)
        for name, df in zip(index_tables, (index.documents, index.cells)):
            warehouse.replace(name, df)
    return search_index(IvfIndex(*map(warehouse.read, index_tables)), questions, k)


def grounded_answers(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    model: TextModel = QUOTE_BEST_DOCUMENT,
) -> DataFrame:
    """Write and return an answer to each question, using only its nearest notes as context."""
    hits = find_nearest_neighbors(
        *_load_embeddings(spark, data_dir), SearchConfig(HITS_PER_QUESTION)
    )
    questions = open_tables(spark, data_dir).read("analyst_questions")
    warehouse = warehouse or Warehouse.scratch(spark)
    with ReplyJournal(warehouse, "grounded_answers") as journal:
        answers = assistant.generate_grounded_answers(
            questions, hits, model, journal
        ).select(
            "question_id",
            "question",
            col("hits.doc_id").alias("doc_ids"),
            "context",
            "answer",
        )
        return warehouse.replace("grounded_answers", answers)


def product_qa_history(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    model: TextModel = QUOTE_BEST_DOCUMENT,
    encoder: Encoder = hashed_words,
    candidates: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Answer each question from the gold document corpus and return the logged rows."""
    logged_df = assistant.answer_and_log(
        open_tables(spark, data_dir).read("analyst_questions"),
        assistant.build_gold_corpus(
            open_gold_tables(spark, data_dir, warehouse, candidates)
        ),
        warehouse or Warehouse.scratch(spark),
        model,
        encoder,
    )
    return logged_df.drop("query_id", "run_id", "asked_at")


def natural_language_sql_answers(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    model: TextModel = DRAFT_SQL,
) -> DataFrame:
    """Refresh the gold tables, then query them with model-generated SQL to answer each question."""
    tables = open_tables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    refresh_gold(tables, warehouse)
    questions = tables.read("analyst_questions")
    return analyst_sql.answer_with_sql(questions, warehouse, warehouse, model)


def batch_text_generation(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    model: TextModel = FINGERPRINT,
    sampling: GenerationConfig = GenerationConfig(temperature=0.0, max_tokens=700),
) -> DataFrame:
    """Write and return the model's response to each note.

    Also registers the model as the SQL function ``text_model``.
    """
    register_model(spark, "text_model", model, sampling)
    notes = (
        open_tables(spark, data_dir).read("indexed_notes").select("doc_id", "doc_text")
    )
    warehouse = warehouse or Warehouse.scratch(spark)
    prompt = col("doc_text")
    with ReplyJournal(warehouse, "note_replies") as journal:
        replies = with_replies(
            notes, prompt, model, sampling, "response_text", journal=journal
        )
        return warehouse.replace(
            "note_replies", replies.select("doc_id", "response_text")
        )


def extract_response_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of stored model responses, stripping reasoning blocks and JSON wrappers."""
    responses = open_tables(spark, data_dir).read("model_responses")
    parsed_df = with_reply_text(responses, "raw_content", "response_text")
    return parsed_df.select("response_id", "response_text")


def _load_embeddings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    read = open_tables(spark, data_dir).read
    questions = read("analyst_questions").select("question_id", "embedding")
    notes = read("indexed_notes").selectExpr("doc_id", "doc_text AS text", "embedding")
    return filter_by_dimensions(questions, STORED_DIMENSIONS), filter_by_dimensions(
        notes, STORED_DIMENSIONS
    )
