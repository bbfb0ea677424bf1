"""Ranking utilities for small DataFrames and for groups too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    try_divide,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.session import checkpoint

SortOrder = Sequence[Column | str]


def place(order: SortOrder) -> Column:
    """Return a global 1-based row number. Use only on bounded data, such as one row per region."""
    return row_number().over(Window.orderBy(*order))


def top_n(df: DataFrame, order: SortOrder, n: int, name: str) -> DataFrame:
    """Return the top ``n`` rows of a DataFrame of any size, ranked from 1 in column ``name``."""
    return df.orderBy(*order).limit(n).withColumn(name, place(order))


def with_row_number(
    df: DataFrame, group: Sequence[str], order: SortOrder, name: str
) -> DataFrame:
    """Add a per-group ``row_number`` without shuffling each group into a single partition."""
    return _with_row_number_and_group_size(df, group, order).select(
        *df.columns, col("_number").alias(name)
    )


def with_percent_rank(
    df: DataFrame, group: Sequence[str], order: Sequence[str], key: str, name: str
) -> DataFrame:
    """Add a per-group ``percent_rank`` by ascending ``order``, using a distributed sort.

    ``key`` is a sort tiebreaker, so even a large set of tied rows is spread across tasks. Tied
    rows are then ranked by their minimum row number.
    """
    numbered_df = _with_row_number_and_group_size(df, group, [*order, key]).withColumn(
        "_tie", struct(*group, *order)
    )
    ties_df = (
        numbered_df.groupBy("_tie")
        .agg(F.min("_number").alias("_first"), count("*").alias("_tied"))
        .filter("_tied > 1")
    )
    percent_rank = try_divide(coalesce("_first", "_number") - 1, col("_size") - 1)
    return lookup_join(numbered_df, ties_df, ["_tie"], "left").select(
        *df.columns, coalesce(percent_rank, lit(0.0)).alias(name)
    )


def _with_row_number_and_group_size(
    df: DataFrame, group: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add the per-group row number (``_number``) and the group size (``_size``).

    Rows are range-partitioned, then sorted and numbered within each partition. A running total
    of partition row counts gives the offsets that convert local numbers to group row numbers.
    Range bounds are resampled on each evaluation, so the partitioned data is checkpointed
    before it is read twice.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*group, *order)
        .sortWithinPartitions(*group, *order)
        .withColumns(
            {
                "_group": struct(*group),
                "_slice": spark_partition_id(),
                "_local": monotonically_increasing_id(),
            }
        )
    )
    group_window = Window.partitionBy("_group")
    running_count = F.sum("_rows").over(group_window.orderBy("_slice"))
    offsets_df = (
        partitioned_df.groupBy("_group", "_slice")
        .agg(count("*").alias("_rows"), F.max("_local").alias("_last"))
        .select(
            "_group",
            "_slice",
            (running_count - col("_last")).alias("_shift"),
            F.sum("_rows").over(group_window).alias("_size"),
        )
    )
    return partitioned_df.join(offsets_df, ["_group", "_slice"]).withColumn(
        "_number", col("_local") + col("_shift")
    )
