"""Data quality validation and monitoring for bronze streams."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.operators.frames import union_by_name
from tillhouse.plans import quality, silver
from tillhouse.plans.silver import Entity
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.trigger import run_available_now

DAILY_QUALITY = "daily_reject_rates"


def get_live_table_names(entity: Entity) -> tuple[str, str]:
    """Return the names of the accepted and quarantine tables that ``conform_stream`` appends to."""
    return f"{entity.silver_table}_live", f"{entity.quarantine_table}_live"


def conform_stream(entity: Entity, bronze: DataFrame, warehouse: Warehouse) -> None:
    """Append each row of a bronze stream to either the accepted or quarantine table, exactly once."""
    accepted_table, quarantine_table = get_live_table_names(entity)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged = silver.stage(entity, batch_df)
        now = lit(datetime.now(UTC))
        outputs = {
            accepted_table: silver.filter_accepted(entity, staged).withColumn(
                "loaded_at", now
            ),
            quarantine_table: silver.filter_rejected(entity, staged).withColumn(
                "evaluated_at", now
            ),
        }

        def write_output(table_name: str) -> None:
            warehouse.batches(table_name).append(outputs[table_name], batch_id)

        run_concurrently(warehouse.spark, write_output, outputs)

    run_available_now(bronze, warehouse, accepted_table, process_batch)


def monitor_quality(
    bronze_streams: Mapping[str, DataFrame], warehouse: Warehouse
) -> None:
    """Maintain accepted and rejected row counts per feed and day from each feed's bronze stream.

    State is one small row per feed and day, so no watermark is needed and late data is never dropped.
    """
    validation_results = union_by_name(
        quality.validation_results(
            entity, silver.stage(entity, bronze_streams[entity.name])
        )
        for entity in silver.ENTITIES
        if entity.name in bronze_streams
    )
    run_available_now(
        quality.daily_reject_rates(validation_results),
        warehouse,
        DAILY_QUALITY,
        lambda counts, _: warehouse.replace(DAILY_QUALITY, counts),
        output_mode="complete",
    )
