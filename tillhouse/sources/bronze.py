"""Batch and streaming readers for the six bronze tables."""

from pyspark.sql import DataFrame

from tillhouse.operators.frames import create_local_dataframe, union_by_name
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import FEEDS, Feed, ensure_columns
from tillhouse.sources.warehouse import MissingTableError, Tables, Warehouse

BRONZE_TABLES = tuple(feed.bronze_table for feed in FEEDS.values())

_HISTORY_BATCH_ID = -1


class BronzeTables:
    """A reader that unions a warehouse's ingested rows with optional external ``history`` tables.

    Every feed has a table, which has no rows or data columns until its first file is ingested.
    Once history has been imported, the imported copy is read instead of the external table.
    ``landed_only`` excludes both external and imported history.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        history: Tables | None = None,
        landed_only: bool = False,
    ):
        self.spark = warehouse.spark
        self._warehouse = warehouse
        self._history = history
        self._landed_only = landed_only

    def exists(self, name: str) -> bool:
        return name in BRONZE_TABLES

    def read(self, name: str) -> DataFrame:
        if not self.exists(name):
            raise MissingTableError(f"{name} is not a bronze table.")
        table = self._warehouse.batches(name)
        batch_ids = table.batch_ids()
        dfs = []
        if self._landed_only:
            batch_ids = [
                batch_id for batch_id in batch_ids if batch_id != _HISTORY_BATCH_ID
            ]
        elif (
            self._history
            and _HISTORY_BATCH_ID not in batch_ids
            and self._history.exists(name)
        ):
            dfs.append(ensure_columns(self._history.read(name), ()))
        if batch_ids:
            dfs.append(table.read(batch_ids))
        if not dfs:
            return create_local_dataframe(
                self.spark, [], "source_file string, ingested_at timestamp"
            )
        return union_by_name(dfs)


def import_history(history: Tables, warehouse: Warehouse) -> None:
    """Idempotently backfill existing bronze tables into a warehouse as the earliest batch."""

    def import_table(name: str) -> None:
        warehouse.batches(name).append(
            ensure_columns(history.read(name), ()), _HISTORY_BATCH_ID
        )

    run_concurrently(
        warehouse.spark, import_table, filter(history.exists, BRONZE_TABLES)
    )


def stream_bronze(
    warehouse: Warehouse, feed: Feed, bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Return a stream over a feed's committed batches. Recreate the stream after each ingest."""
    schema = ensure_columns(
        BronzeTables(warehouse).read(feed.bronze_table), feed.columns
    ).schema
    return warehouse.batches(feed.bronze_table).stream(
        schema, maxBytesPerTrigger=bytes_per_batch
    )
