"""Five-stage pipeline from raw documents to training token ids; each stage reads the previous output.

Stages take ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, length, lit, size, struct

from tillhouse.llm import quality
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.frames import pack_row, store, unpack_row
from tillhouse.llm.line_dedup import drop_repeated_lines
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.pieces import sample_pieces
from tillhouse.llm.vocabularies import SENTENCEPIECE, resolve_vocabulary_path
from tillhouse.sources.dataset import Dataset


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled data in ``sf_dir``."""
    dataset = Dataset(spark, sf_dir)
    train_labels = dataset.read("labels").filter(~quality.is_held_out())
    network = quality.fit_classifier(dataset.read("documents"), train_labels)
    return unpack_row(
        quality.classify(_pack_with_text(docs), network).filter("predicted = 1")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and recompute ``n_chars``, dropping documents that had only duplicate lines."""
    packed_row = struct("*").withField("text", lit("")).alias("row")
    deduplicated_df = drop_repeated_lines(docs.select("doc_id", "text", packed_row))
    filtered_df = deduplicated_df.filter(
        (size("removed_lines") == 0) | col("text").rlike(r"\S")
    )
    return unpack_row(
        filtered_df, text=col("text"), n_chars=length("text").cast("long")
    )


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages cover at least 5% of the words."""
    benchmark_df = Dataset(spark, sf_dir).read("benchmark")
    return unpack_row(
        find_contamination(_pack_with_text(docs), benchmark_df).filter(
            "NOT contaminated"
        )
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with the token ids of a sampled, lossless SentencePiece segmentation."""
    encoded_df = sample_pieces(docs, resolve_vocabulary_path(SENTENCEPIECE))
    return encoded_df.drop("text").withColumn("n_pieces", array_size("piece_ids"))


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", keep_one_near_copy),
    ("benchmark_decontamination", remove_contaminated),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to the shared directory.

    Null and empty texts are classified like any other text and pass through the later stages.
    Null ids and extra columns are preserved, and duplicate rows are reduced to one.
    Empty input produces an empty result.
    """
    docs = Dataset(spark, sf_dir).read("documents")
    for stage_name, stage in PIPELINE_STAGES:
        docs = store(stage(spark, docs, sf_dir), stage_name)
    return docs


def _pack_with_text(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct alongside ``text`` so operator output cannot overwrite its columns."""
    return pack_row(docs, text=col("text"))
