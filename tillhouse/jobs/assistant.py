"""Product assistant job: answer questions with retrieval-augmented generation and log them."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from tillhouse.functions.templates import to_json_with_nulls, render
from tillhouse.models.encoding import Encoder, embed_text, hashed_words, unit_vectors
from tillhouse.models.generation import GenerationConfig, TextModel, with_replies
from tillhouse.models.journal import ReplyJournal
from tillhouse.models.stand_ins import QUOTE_BEST_DOCUMENT
from tillhouse.operators.similarity import SearchConfig, find_nearest_neighbors
from tillhouse.plans import documents
from tillhouse.session import checkpoint
from tillhouse.sources.batches import AppendTable
from tillhouse.sources.warehouse import CandidateTables, Tables, Warehouse

HITS_PER_QUESTION = 12
FALLBACK_ANSWER = "The retrieved documents do not hold enough to answer this question."

HISTORY_TABLE = "rag_query_history"
HISTORY_SCHEMA = """
    query_id string COMMENT 'Unique across all runs',
    run_id string COMMENT 'Shared by the questions that were answered together',
    question_id bigint,
    question string,
    hit_count int,
    retrieved_documents string COMMENT 'A JSON array of the hits, best first',
    answer string COMMENT 'Written by a text model from those hits alone',
    asked_at timestamp
"""

INSTRUCTIONS = (
    "The facts below are all you know about this retailer, most relevant first. Use them to answer "
    "the question that follows them, giving the figures you rely on. If they fall short, say so."
)
SAMPLING = GenerationConfig(temperature=0.0, max_tokens=700, system=INSTRUCTIONS)
PROMPT = "{context}\n\nQuestion: {question}"


def build_gold_corpus(
    gold: Tables, candidates: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Build the corpus of product and vendor documents from the gold tables.

    ``candidates`` optionally maps a gold table to the table names to try instead, in order.
    """
    read_table = CandidateTables(gold, candidates).read
    return documents.build_corpus(
        documents.build_product_documents(
            read_table("dim_product"), read_table("agg_product_region_monthly")
        ),
        documents.build_vendor_documents(
            read_table("dim_vendor"), read_table("agg_vendor_return_rate")
        ),
    )


def generate_grounded_answers(
    questions: DataFrame,
    hits: DataFrame,
    model: TextModel,
    journal: ReplyJournal | None = None,
) -> DataFrame:
    """Return each question with its ranked ``hits``, their ``context`` and the model's ``answer``.

    ``hits`` has a few rows per ``question_id``, with ``hit_rank`` and ``text``. Questions with no
    hits skip the model request and get ``FALLBACK_ANSWER``, which also replaces empty responses.
    """
    hit_struct = struct("hit_rank", *hits.drop("question_id", "hit_rank").columns)
    ranked_hits_df = hits.groupBy("question_id").agg(
        sort_array(collect_list(hit_struct)).alias("hits")
    )
    context_df = (
        questions.join(ranked_hits_df, "question_id", "left")
        .withColumn("hits", coalesce("hits", array()))
        .withColumn("context", array_join("hits.text", "\n\n"))
    )
    prompt = when(array_size("hits") > 0, render(PROMPT))
    return with_replies(
        context_df, prompt, model, SAMPLING, "answer", FALLBACK_ANSWER, journal
    )


def answer_and_log(
    questions: DataFrame,
    corpus: DataFrame,
    warehouse: Warehouse,
    model: TextModel = QUOTE_BEST_DOCUMENT,
    encoder: Encoder = hashed_words,
    now: datetime | None = None,
    encoder_name: str | None = None,
) -> DataFrame:
    """Answer each question from the corpus, append it to the history, and return the new rows.

    If ``encoder_name`` is set, embeddings are cached under that name and only new texts are
    encoded. Otherwise the corpus is encoded on the fly, which is faster for a cheap encoder
    such as the default stub.
    """
    questions = questions.select("question_id", "question")
    search_config = SearchConfig(HITS_PER_QUESTION, ("doc_id", "text"))
    if encoder_name:
        corpus = _with_cached_embeddings(
            corpus, encoder, warehouse.batches(f"vectors_{encoder_name}")
        )
    else:
        search_config = replace(search_config, encode=partial(unit_vectors, encoder))
    queries_df = questions.select(
        "question_id", embed_text("question", encoder).alias("embedding")
    )

    run_id = uuid.uuid4().hex
    retrieved_docs = transform("hits", lambda hit: hit.dropFields("hit_rank"))
    with ReplyJournal(warehouse, HISTORY_TABLE) as journal:
        answers_df = generate_grounded_answers(
            questions,
            find_nearest_neighbors(queries_df, corpus, search_config),
            model,
            journal,
        )
        history_df = answers_df.withColumns(
            {
                "query_id": render(run_id + "-{question_id}"),
                "run_id": lit(run_id),
                "hit_count": array_size("hits"),
                "retrieved_documents": to_json_with_nulls(retrieved_docs),
                "asked_at": lit(now or datetime.now(UTC)),
            }
        )
        return warehouse.append(HISTORY_TABLE, history_df, HISTORY_SCHEMA).filter(
            col("run_id") == run_id
        )


def _with_cached_embeddings(
    corpus: DataFrame, encoder: Encoder, cache_table: AppendTable
) -> DataFrame:
    """Add an ``embedding`` column to the corpus, encoding and caching any uncached texts."""
    hashed_df = checkpoint(
        corpus.withColumn("text_hash", sha2(concat_ws("", "text"), 256))
    )

    def embed_distinct_texts(df: DataFrame) -> DataFrame:
        deduplicated_df = df.dropDuplicates(["text_hash"])
        return deduplicated_df.select(
            "text_hash", embed_text("text", encoder).alias("embedding")
        )

    batch_id = max(cache_table.batch_ids(), default=-1) + 1
    cached_df = cache_table.read_before(batch_id, like=embed_distinct_texts(hashed_df))
    new_df = cache_table.append(
        embed_distinct_texts(hashed_df.join(cached_df, "text_hash", "left_anti")),
        batch_id,
    )
    return hashed_df.join(cached_df.union(new_df), "text_hash").drop("text_hash")
