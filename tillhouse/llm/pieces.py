"""SentencePiece encoding with reproducible subword sampling, and lossless decoding."""

from collections.abc import Iterator
from operator import eq
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from tillhouse.llm import arrays
from tillhouse.llm.frames import with_computed_columns
from tillhouse.llm.piece_lattice import vocabulary_for

_SLICE_BYTES = 1 << 20
_SLICE_IDS = 1 << 19


def sample_pieces(
    docs: DataFrame,
    model_file: str | Path,
    alpha: float = 0.2,
    seed: int = 0,
    key_col: str = "doc_id",
    verify: bool = False,
) -> DataFrame:
    """Add ``piece_ids``, sampled from all possible segmentations of each row's full ``text``.

    Segmentations are weighted by ``probability ** alpha``: 0 samples uniformly, and large values
    select the most likely one. The result depends only on the text, ``key_col`` and ``seed``, so
    it is stable across task retries, duplicate rows and repartitioning. Use a new seed for each
    epoch. Null is treated as an ordinary key.

    Text is not normalized, and out-of-vocabulary characters use byte fallback. Empty text produces
    an empty array and null text produces null. An existing ``piece_ids`` column is overwritten and
    other columns are preserved. No shuffle is required. Empty input returns an empty DataFrame.

    If ``verify`` is set, each task also decodes its ids and adds a ``round_trip`` column indicating
    whether the result matches the original text.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        Path(model_file).read_bytes()
    )

    def encode(texts: pa.Array, seeds: pa.Array) -> Iterator[pa.Array | list[bool]]:
        vocabulary = vocabulary_for(broadcast_model.value)
        ids, offsets = vocabulary.sample(texts, seeds.to_numpy(), alpha)
        id_lists = arrays.to_list_array(ids, offsets, texts.is_null())
        yield id_lists
        if verify:
            yield list(map(eq, vocabulary.decode(id_lists), texts.to_pylist()))

    inputs = [col("text"), xxhash64(col(key_col).cast("string"), lit(str(seed)))]
    schema = (
        "piece_ids array<int>, round_trip boolean" if verify else "piece_ids array<int>"
    )
    return with_computed_columns(docs, encode, inputs, schema, _SLICE_BYTES)


def decode_pieces(df: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode ``piece_ids`` into a ``decoded`` text column.

    This is the exact inverse of ``sample_pieces``, including for null and empty text. Control, null
    and out-of-vocabulary ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    An existing ``decoded`` column is overwritten and other columns are preserved.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(
        Path(model_file).read_bytes()
    )

    def decode(id_lists: pa.Array) -> tuple[list]:
        return (vocabulary_for(broadcast_model.value).decode(id_lists),)

    return with_computed_columns(
        df, decode, [col("piece_ids")], "decoded string", _SLICE_IDS
    )
