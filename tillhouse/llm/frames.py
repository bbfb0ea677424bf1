"""Shared Spark helpers for corpus operators: Arrow UDFs, materialization and column handling."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import groupby, pairwise

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    lit,
    sha2,
    struct,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm import arrays
from tillhouse.session import new_scratch_path, settings
from tillhouse.shipping import ship_package
from tillhouse.sources import parquet

Batches = Iterator[pa.RecordBatch]

MAX_BROADCAST_ROWS = 500_000

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SHUFFLE_CHECKSUM_CONF = {
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared scratch storage so that it survives executor loss.

    Upstream shuffle files are never read again, so they are deleted immediately instead of at the
    application's next garbage collection.
    """
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return parquet.write(df, new_scratch_path(df.sparkSession, label), mode="error")


def store_order_dependent(df: DataFrame, label: str, max_retries: int = 3) -> DataFrame:
    """Like ``store``, for a DataFrame whose partitioning depends on input row order.

    After a shuffle, a retried task can receive its rows in a different order, so downstream tasks
    reading from different attempts could lose rows. Spark detects this with a checksum. If it
    cannot roll back output that is already written, the write is retried in a new directory.
    """
    with settings(df.sparkSession, _SHUFFLE_CHECKSUM_CONF):
        for _ in range(max_retries):
            try:
                return store(df, label)
            except Py4JJavaError as error:
                if "indeterminate" not in str(error):
                    raise
        return store(df, label)


def with_join_hint(lookup_df: DataFrame) -> DataFrame:
    """Hint a narrow, materialized table for a broadcast join if small, else a shuffle hash join."""
    return lookup_df.hint(
        "broadcast" if lookup_df.count() <= MAX_BROADCAST_ROWS else "shuffle_hash"
    )


def digest(text: Column | str) -> Column:
    """Return the text's SHA-256 truncated to 128 bits, for use where only equality matters."""
    return unhex(substring(sha2(text, 256), 1, 32))


def compute_digest(text: bytes) -> bytes:
    """Compute the same value as ``digest`` in Python, for use inside a task."""
    return sha256(text).digest()[:16]


def document_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a key that works even with null or duplicate ids."""
    doc_id = coalesce(concat(F.hex(col("doc_id").cast("string")), lit(":")), lit("-"))
    return digest(concat_ws(" ", doc_id, "text"))


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns except ``names`` (case-insensitive), quoted for special characters."""
    excluded = {name.lower() for name in names}
    escaped_names = [
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    ]
    return [col(f"`{name}`") for name in escaped_names]


def pack_row(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name conflicts, and add ``temp_cols``."""
    aliased_cols = [column.alias(name) for name, column in temp_cols.items()]
    return df.select(struct("*").alias("row"), *aliased_cols)


def unpack_row(packed_df: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``result_cols``, replacing columns of the same name."""
    row = col("row")
    for name, column in result_cols.items():
        row = row.withField(name, column)
    return packed_df.select(row.alias("row")).select("row.*")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields each batch's columns in schema order."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if len(batch)):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def iter_sorted_groups(batches: Batches, key: str) -> Batches:
    """Yield one batch per group. The input must be sorted by the numeric ``key`` column."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(arrays.run_offsets(batch[key].to_numpy()).tolist())
    )
    for _, group in groupby(runs, lambda run: run[key][0].as_py()):
        yield pa.concat_batches(list(group))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_computed_columns(
    df: DataFrame,
    func: Callable[..., Iterable],
    input_cols: Sequence[Column],
    schema: str,
    slice_size: int,
) -> DataFrame:
    """Add the columns of ``schema``, replacing any of the same name, without a shuffle.

    ``func`` maps Arrow arrays of ``input_cols`` to the new columns, and receives about
    ``slice_size`` bytes or elements of the first input at a time. Other columns stay in the JVM.
    A downstream filter on a new column does not re-evaluate the UDF.
    """
    ship_package(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    @arrow_udf(result_type)
    def compute_columns(*columns: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(
                list(func(*(column[rows] for column in columns))), schema=arrow_schema
            )
            for rows in arrays.iter_slices(columns[0], slice_size)
        ]
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    passthrough_cols = columns_except(df, result_type.names)
    return df.select(*passthrough_cols, inline(array(compute_columns(*input_cols))))
