"""Run a streaming query with the ``availableNow`` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.sources.warehouse import Warehouse


def run_available_now(
    stream: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    process_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> None:
    """Pass all available input to ``process_batch`` in micro-batches, then stop.

    Progress is checkpointed in the warehouse under ``stream_name``. An interrupted batch is replayed
    on the next run with the same rows and batch id, so ``process_batch`` must be idempotent.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", warehouse.checkpoint_folder(stream_name))
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
