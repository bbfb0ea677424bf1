"""Document quality classifier: a byte-level CNN trained on the driver and applied on executors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, crc32, lit, xxhash64

from tillhouse.llm import arrays
from tillhouse.llm.byte_network import CHUNK_BYTES, ByteNetwork, chunk_texts
from tillhouse.llm.frames import with_computed_columns

_NUM_FOLDS = 5
_SLICE_BYTES = 1 << 20


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set. Null ids are never held out."""
    return coalesce(crc32(col(id_col).cast("string")) % _NUM_FOLDS == 0, lit(False))


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 8_000,
    chunks_per_row: int = 8,
    steps: int = 400,
    seed: int = 0,
) -> ByteNetwork:
    """Train a network to predict the binary ``label_col`` of ``labels`` from document ``text``.

    The training sample is limited to ``max_rows`` labeled documents, selected by a hash of
    ``doc_id``. Each contributes at most ``chunks_per_row`` chunks spread over its full length, for
    up to 16 MB in total with the defaults. Training is deterministic regardless of partitioning.

    Labels other than 0 or 1 and labels with no matching document are ignored. Multiple labels for
    the same id are averaged. With no valid labels, the network scores every text 0.5.
    """
    sort_key = xxhash64("doc_id", lit(seed))
    sampled_labels = (
        labels.select("doc_id", col(label_col).cast("double").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(sort_key)
        .limit(max_rows)
    )

    def sample_chunks(texts: pa.Array) -> tuple[pa.Array]:
        chunks, offsets = chunk_texts(texts, chunks_per_row)
        return (
            arrays.to_binary_array(
                chunks.ravel().view(np.uint8), offsets * chunks.strides[0]
            ),
        )

    labeled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = (
        with_computed_columns(
            labeled_docs, sample_chunks, [col("text")], "chunks binary", _SLICE_BYTES
        )
        .groupBy("doc_id", "label")
        .agg(F.min("chunks").alias("chunks"))
        .toArrow()
        .sort_by("doc_id")
    )
    examples = [
        np.frombuffer(chunks, np.uint16).reshape(-1, CHUNK_BYTES)
        for chunks in sample["chunks"].to_pylist()
    ]
    return ByteNetwork(seed).fit(examples, sample["label"].to_numpy(), steps)


def classify(
    docs: DataFrame, network: ByteNetwork, threshold: float = 0.3
) -> DataFrame:
    """Add a ``score`` for each row's full ``text``, and ``predicted`` (1 if ``score >= threshold``).

    Scores depend only on the text, so duplicates get the same score. Null text is treated as empty,
    and empty text is scored as one chunk of padding. Existing ``score`` and ``predicted`` columns
    are overwritten and other columns are preserved. No shuffle is required. Empty input returns an
    empty DataFrame.
    """
    scored = with_computed_columns(
        docs,
        lambda texts: (network.score(texts),),
        [col("text")],
        "score double",
        _SLICE_BYTES,
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
