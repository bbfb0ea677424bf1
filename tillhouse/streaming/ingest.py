"""Bronze ingestion: append raw records from newly landed files to one table per feed."""

from collections.abc import Callable, Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.operators.frames import create_local_dataframe
from tillhouse.session import checkpoint, run_concurrently
from tillhouse.sources import paths
from tillhouse.sources.feeds import FEEDS, Feed
from tillhouse.sources.landing import FILES_SCHEMA, LandingFolder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.trigger import run_available_now

LANDED_FILES = "landed_files"
FILES_PER_BATCH = 1_000_000


def ingest(
    landing_root: str,
    warehouse: Warehouse,
    feeds: Iterable[Feed] = FEEDS.values(),
    files_per_batch: int = FILES_PER_BATCH,
    after_write: Callable[[Feed, int], None] | None = None,
) -> None:
    """Append new feed files to the bronze tables, adding the source path and ingestion timestamp.

    New files are first recorded in the ``landed_files`` manifest, which tracks paths across runs
    regardless of which ``feeds`` each run selects. A single stream over the manifest then loads the
    files, resuming from its checkpoint. ``after_write`` is a monitoring callback, called with the
    feed and batch id after each write.
    """
    spark = warehouse.spark
    manifest_path = warehouse.folder(LANDED_FILES)
    landing = LandingFolder(spark, landing_root)

    def process_batch(files: DataFrame, batch_id: int) -> None:
        tasks = landing.tasks_by_feed(files)
        ingested_at = lit(datetime.now(UTC))

        def ingest_feed(feed: Feed) -> None:
            records = landing.read(feed, files, tasks[feed]).withColumn(
                "ingested_at", ingested_at
            )
            warehouse.batches(feed.bronze_table).append(records, batch_id)
            if after_write:
                after_write(feed, batch_id)

        run_concurrently(spark, ingest_feed, tasks)

    is_first_run = not paths.glob_paths(spark, manifest_path, "*.parquet")
    if is_first_run and paths.glob_paths(
        spark, warehouse.checkpoint_folder("ingest"), "*"
    ):
        raise RuntimeError(
            f"{manifest_path} is missing, so files would be ingested a second time."
        )
    known_files = create_local_dataframe(spark, [], "source_file string")
    if not is_first_run:
        known_files = spark.read.schema(FILES_SCHEMA).parquet(
            paths.escape_glob(manifest_path)
        )
    new_files = checkpoint(landing.new_files(set(feeds), known_files).hint("rebalance"))
    if is_first_run or not new_files.isEmpty():
        new_files.write.option("maxRecordsPerFile", files_per_batch).parquet(
            manifest_path, "append"
        )

    reader = spark.readStream.schema(FILES_SCHEMA).option("maxFilesPerTrigger", 1)
    run_available_now(
        reader.parquet(paths.escape_glob(manifest_path)),
        warehouse,
        "ingest",
        process_batch,
    )
