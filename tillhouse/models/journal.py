"""Incremental checkpointing of model replies, so a restarted run does not pay for them again."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, sha2, to_json, xxhash64

from tillhouse.operators.frames import create_local_dataframe
from tillhouse.session import checkpoint
from tillhouse.sources import paths
from tillhouse.sources.batches import AppendTable
from tillhouse.sources.warehouse import Warehouse

_COMPLETION_MARKER = "_FINISHED"


class ReplyJournal:
    """A context manager that persists the model replies of one job run.

    If the ``with`` block fails, the next run with the same name resumes from its journal. After a
    successful run, the next one starts a new journal.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self._spark = warehouse.spark
        runs_dir = warehouse.checkpoint_folder(f"{name}_replies")
        completed_runs = paths.glob_paths(
            self._spark, runs_dir, f"run=*/{_COMPLETION_MARKER}"
        )
        self._table = AppendTable(self._spark, f"{runs_dir}/run={len(completed_runs)}")

    def __enter__(self) -> "ReplyJournal":
        return self

    def __exit__(self, exc_type: type | None, *exc_details: object) -> None:
        if exc_type is None and self._table.batch_ids():
            paths.write_bytes(
                self._spark, f"{self._table.folder}/{_COMPLETION_MARKER}", b""
            )

    def with_replies(
        self,
        df: DataFrame,
        request: Column,
        fetch_replies: Callable[[DataFrame], DataFrame],
        batch_size: int,
        output_col: str,
    ) -> DataFrame:
        """Add the reply to each row's ``request``, a struct with a ``prompt``, as ``output_col``.

        ``fetch_replies`` adds a ``reply`` column to a DataFrame with a ``prompt`` column. It
        receives the distinct requests not yet in the journal, about ``batch_size`` at a time, and
        each batch is committed before the next starts.
        """
        request_key = sha2(to_json(request), 256)
        df = checkpoint(
            df.withColumns({"_request": request_key, "_prompt": request["prompt"]})
        )
        pending = (
            df.selectExpr("_request", "_prompt AS prompt")
            .dropna()
            .distinct()
            .join(self._replies(), "_request", "left_anti")
        )
        num_batches = -(-pending.count() // batch_size)
        batched = pending.withColumn(
            "part", pmod(xxhash64("_request"), lit(num_batches or 1))
        )
        queue = Warehouse.scratch(self._spark).replace(
            "requests", batched.orderBy("part")
        )
        first_batch_id = max(self._table.batch_ids(), default=-1) + 1
        for part in range(num_batches):
            replies = fetch_replies(queue.filter(col("part") == part)).select(
                "_request", "reply"
            )
            self._table.append(replies, first_batch_id + part)
        replies = self._replies().withColumnRenamed("reply", output_col)
        return df.join(replies, "_request", "left").drop("_request", "_prompt")

    def _replies(self) -> DataFrame:
        empty_df = create_local_dataframe(
            self._spark, [], "_request string, reply string"
        )
        return self._table.read(self._table.batch_ids(), like=empty_df)
