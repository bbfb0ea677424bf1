"""Join two streams when either side can be arbitrarily late, so state can never be evicted.

A native stream-stream join would keep every row in executor state and send all rows for a hot key
to one task. Instead, rows from both sides are appended to a Parquet log, sorted by join key. Each
micro-batch reads the history for its own keys and runs a batch join, where Spark can split skewed
partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.operators.joins import KeySet
from tillhouse.sources.batches import AppendTable


def log_batch_with_history(
    batch_df: DataFrame, log: AppendTable, batch_id: int, key: str
) -> DataFrame:
    """Append a batch to the log and return it, flagged ``is_new``, with the history for its keys."""
    new_df = log.append(batch_df.sortWithinPartitions(key), batch_id)
    history_df = log.read_before(batch_id, like=new_df)
    if batch_id > 0:
        history_df = KeySet(new_df.select(key)).rows_of(history_df)
    return new_df.withColumn("is_new", lit(True)).union(
        history_df.withColumn("is_new", lit(False))
    )


def join_new_pairs(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``, returning only matches where at least one side has ``is_new`` set."""

    def filter_side(df: DataFrame, condition: str) -> DataFrame:
        return df.filter(condition).drop("is_new")

    new_left_matches = filter_side(left, "is_new").join(filter_side(right, "true"), key)
    return new_left_matches.union(
        filter_side(left, "NOT is_new").join(filter_side(right, "is_new"), key)
    )
