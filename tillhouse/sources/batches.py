"""Parquet tables with idempotent batch appends and upserts.

Each batch is written to its own directory and is committed only once Spark writes the success
marker, so readers never see partial writes. A retry deletes nothing: it writes
``batch=7.<random suffix>`` next to an incomplete ``batch=7``.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import KeySet
from tillhouse.session import checkpoint
from tillhouse.sources import parquet, paths


class AppendTable:
    """An append-only table with schema evolution: each batch adds rows and may add columns."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(self._complete())

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        batch_pattern = f"batch={batch_id}{{,.*}}"
        if committed := self._complete(batch_pattern):
            return self._scan(committed.values(), like=df)
        is_retry = paths.glob_paths(self.spark, self.folder, batch_pattern)
        suffix = f".{uuid.uuid4().hex}" if is_retry else ""
        return parquet.write(df, f"{self.folder}/batch={batch_id}{suffix}")

    def read(
        self, batch_ids: Sequence[int], like: DataFrame | None = None
    ) -> DataFrame:
        """Read the given batches with the schema of ``like``, or their merged schema if omitted."""
        committed = self._complete()
        return self._scan([committed[batch_id] for batch_id in batch_ids], like)

    def read_before(self, batch_id: int, like: DataFrame) -> DataFrame:
        """Read all committed batches before ``batch_id`` with the schema of ``like``."""
        committed = self._complete().items()
        return self._scan(
            [name for stored_id, name in committed if stored_id < batch_id], like
        )

    def stream(self, schema: StructType | str, **options: str | int) -> DataFrame:
        """Return a stream over the currently committed batches, for a single triggered run."""
        suffixes = ",".join(
            name.removeprefix("batch=") for name in self._complete().values()
        )
        reader = self.spark.readStream.schema(schema).options(
            recursiveFileLookup=True, **options
        )
        return reader.parquet(f"{paths.escape_glob(self.folder)}/batch={{{suffixes}}}")

    def _complete(self, pattern: str = "batch=*") -> dict[int, str]:
        """Map each committed batch ID to its directory name."""
        markers = paths.glob_paths(
            self.spark, self.folder, f"{pattern}/{parquet.SUCCESS_MARKER}"
        )
        names = (marker.split("/")[-2] for marker in markers)
        return {
            int(name.removeprefix("batch=").partition(".")[0]): name for name in names
        }

    def _scan(self, names: Iterable[str], like: DataFrame | None) -> DataFrame:
        batch_paths = [paths.escape_glob(f"{self.folder}/{name}") for name in names]
        if like is None:
            return self.spark.read.parquet(*batch_paths, mergeSchema=True)
        if not batch_paths:
            return like.limit(0)
        return like.sparkSession.read.schema(like.schema).parquet(*batch_paths)


class UpsertTable:
    """A merge-on-read table with one row per key, updated by batch upserts.

    Parquet files are immutable, so a batch writes rows only for the keys it affects and readers
    take the latest row per key. After ``max_changes`` change batches, the next batch compacts the
    table into a full snapshot and older directories are no longer read. Keys must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        max_changes: int = 16,
    ):
        self.keys = list(keys)
        self.max_changes = max_changes
        self._snapshots = AppendTable(spark, f"{folder}/snapshots")
        self._changes = AppendTable(spark, f"{folder}/changes")

    def last_batch_id(self) -> int | None:
        """Return the latest merged batch ID, or None if no batch has been merged."""
        return max(self._current_batches(), default=None)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        batch_ids = self._current_batches()
        if not batch_ids:
            raise LookupError(
                f"No batch has been stored in {self._snapshots.folder} yet."
            )
        return self._newest(self._versions(batch_ids), batch_ids)

    def merge(
        self,
        updates_df: DataFrame,
        batch_id: int,
        combine: Callable[[DataFrame], DataFrame],
        rewrite_all: bool = False,
    ) -> None:
        """Upsert a batch unless it has already been merged.

        ``updates_df`` must have the table's columns. ``combine`` receives its union with the
        existing rows for the same keys (all keys if ``rewrite_all`` is set or compaction is due)
        and must return one row per key.
        """
        batch_ids = self._current_batches()
        if batch_ids and batch_id <= batch_ids[-1]:
            return

        def prepare_for_write(df: DataFrame) -> DataFrame:
            batch_col = lit(batch_id).cast("bigint").alias("_batch")
            return df.select(*updates_df.columns, batch_col).sortWithinPartitions(
                *self.keys
            )

        if not batch_ids:
            self._snapshots.append(prepare_for_write(combine(updates_df)), batch_id)
            return
        versions_df = self._versions(batch_ids, like=prepare_for_write(updates_df))
        if not rewrite_all and len(batch_ids) <= self.max_changes:
            updates_df = checkpoint(updates_df)
            versions_df = KeySet(updates_df.select(*self.keys)).rows_of(versions_df)
            target = self._changes
        else:
            # Co-partition the existing rows with updates that were just grouped by key.
            versions_df = versions_df.repartition(*self.keys)
            target = self._snapshots
        existing_df = self._newest(versions_df, batch_ids)
        target.append(
            prepare_for_write(combine(updates_df.unionByName(existing_df))), batch_id
        )

    def _current_batches(self) -> list[int]:
        """Return the latest snapshot's batch ID, followed by the IDs of later change batches."""
        snapshot_id = max(self._snapshots.batch_ids(), default=None)
        if snapshot_id is None:
            return []
        return [
            snapshot_id,
            *(id_ for id_ in self._changes.batch_ids() if id_ > snapshot_id),
        ]

    def _versions(
        self, batch_ids: list[int], like: DataFrame | None = None
    ) -> DataFrame:
        sources = ((self._snapshots, batch_ids[:1]), (self._changes, batch_ids[1:]))
        return union_by_name(table.read(ids, like) for table, ids in sources if ids)

    def _newest(self, versions_df: DataFrame, batch_ids: list[int]) -> DataFrame:
        if len(batch_ids) > 1:
            latest_first = Window.partitionBy(*self.keys).orderBy(desc("_batch"))
            versions_df = versions_df.withColumn(
                "_age", row_number().over(latest_first)
            )
            versions_df = versions_df.filter("_age = 1")
        return versions_df.drop("_batch", "_age")
