"""Triggered refresh job: ingest landed files into bronze, then rebuild silver and gold.

Silver and gold are fully rebuilt, so rerunning the job recovers from an interrupted run.
Row counts and control totals are observed during the writes to avoid rereading the tables.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count, lit

from tillhouse.functions import exact
from tillhouse.operators.frames import create_local_dataframe
from tillhouse.operators.rules import expectation_counts
from tillhouse.plans import gold, silver, star
from tillhouse.plans.silver import Entity
from tillhouse.session import run_concurrently
from tillhouse.sources.bronze import BronzeTables
from tillhouse.sources.warehouse import Tables, Warehouse
from tillhouse.streaming.ingest import ingest

RUN_SUMMARY_TABLE = "quality_run_summary"
EXPECTATION_METRICS_TABLE = "expectation_metrics"

MONTHLY_TABLES = ("fact_sales", "agg_product_region_monthly")

# The monetary column used to reconcile each gold table with the others.
CONTROL_TOTAL_COLUMNS = {
    "fact_sales": "sales_amount",
    "fact_return": "refund_amount",
    "agg_monthly_revenue_by_region": "total_sales",
    "agg_product_region_monthly": "total_sales",
    "agg_customer_return_summary": "total_refund_amount",
    "agg_vendor_return_rate": "vendor_gross_sales",
}


@dataclass(frozen=True)
class WriteResult:
    """A written table and the metrics observed during the write."""

    rows: DataFrame
    figures: dict


def refresh(
    landing_root: str,
    warehouse: Warehouse,
    history: Tables | None = None,
    strict_quantity: bool = False,
    partition_by_month: bool = False,
) -> DataFrame:
    """Ingest new files, rebuild silver and gold, and return the gold tables' control totals.

    ``history`` holds bronze rows that predate the warehouse. They are read in place.
    """
    ingest(landing_root, warehouse)
    refresh_silver(
        BronzeTables(warehouse, history),
        warehouse,
        silver.get_entities(strict_quantity),
    )
    return refresh_gold(warehouse, warehouse, partition_by_month)


def conform_entity(
    entity: Entity, bronze: Tables, warehouse: Warehouse, now: datetime | None = None
) -> tuple[WriteResult, WriteResult]:
    """Overwrite an entity's silver and quarantine tables.

    Each write scans bronze separately, which is cheaper at scale than caching the staged rows: the
    quarantine scan parses only the columns the rules need, except for the few rejected rows.
    """
    staged_df = silver.stage(entity, bronze.read(entity.bronze_table))
    run_timestamp = lit(now or datetime.now(UTC))
    accepted_df = silver.filter_accepted(entity, staged_df).withColumn(
        "loaded_at", run_timestamp
    )
    rejected_df = silver.filter_rejected(entity, staged_df).withColumn(
        "evaluated_at", run_timestamp
    )
    outputs = {
        entity.silver_table: (accepted_df, expectation_counts(entity.expectations)),
        entity.quarantine_table: (rejected_df, expectation_counts({})),
    }
    write_results = run_concurrently(
        bronze.spark,
        lambda name: _write_with_metrics(warehouse, name, *outputs[name]),
        outputs,
    )
    return write_results[entity.silver_table], write_results[entity.quarantine_table]


def refresh_silver(
    bronze: Tables,
    warehouse: Warehouse,
    entities: Sequence[Entity] = silver.ENTITIES,
    now: datetime | None = None,
) -> DataFrame:
    """Conform all feeds, record their expectation counts, and return the stored run summary."""
    now = now or datetime.now(UTC)
    spark = warehouse.spark
    entities_by_name = {entity.name: entity for entity in entities}
    write_results = run_concurrently(
        spark,
        lambda name: conform_entity(entities_by_name[name], bronze, warehouse, now),
        entities_by_name,
    )
    summary_rows, metric_rows = [], []
    for name, (accepted, rejected) in write_results.items():
        accepted_count = accepted.figures["row_count"]
        summary_rows.append((name, accepted_count, rejected.figures["row_count"]))
        for expectation in entities_by_name[name].expectations:
            passed_count = accepted.figures[expectation]
            metric_rows.append(
                (name, expectation, passed_count, accepted_count - passed_count)
            )
    reports = {
        RUN_SUMMARY_TABLE: (
            summary_rows,
            "entity string, accepted_count bigint, rejected_count bigint",
        ),
        EXPECTATION_METRICS_TABLE: (
            metric_rows,
            "entity string, expectation string, passed_count bigint, failed_count bigint",
        ),
    }

    def write_report(name: str) -> DataFrame:
        report_df = create_local_dataframe(spark, *reports[name]).withColumn(
            "evaluated_at", lit(now)
        )
        return warehouse.replace(name, report_df.coalesce(1))

    return run_concurrently(spark, write_report, reports)[RUN_SUMMARY_TABLE]


def refresh_gold(
    silver_tables: Tables, warehouse: Warehouse, partition_by_month: bool = False
) -> DataFrame:
    """Overwrite the eleven gold tables and register each as a temp view of the same name.

    Returns each table's row count and control total. The KPI tables are built from the materialized
    fact tables, so the joins run once. ``partition_by_month`` enables partition pruning for analyst
    queries on the two large tables. These jobs read all months, so for them it only adds a shuffle.
    """
    write_results: dict[str, WriteResult] = {}

    def read_table(name: str) -> DataFrame:
        return (
            write_results[name].rows
            if name in write_results
            else silver_tables.read(name)
        )

    def rebuild_table(name: str) -> WriteResult:
        if name == gold.ORDER_CONTEXT:
            context_df = star.customer_orders(
                read_table("silver_orders"), read_table("silver_customers")
            )
            scratch = Warehouse.scratch(warehouse.spark)
            return WriteResult(
                scratch.replace(name, context_df.drop("context_arrival")), {}
            )
        control_total = exact.total(CONTROL_TOTAL_COLUMNS.get(name, "double(NULL)"))
        metrics = [count("*").alias("row_count"), control_total.alias("control_total")]
        plan, *input_tables = gold.GOLD_TABLES[name]
        partition_by = (
            "year_month" if partition_by_month and name in MONTHLY_TABLES else None
        )
        result = _write_with_metrics(
            warehouse, name, plan(*map(read_table, input_tables)), metrics, partition_by
        )
        result.rows.createOrReplaceTempView(name)
        return result

    fact_tables = [
        name
        for name, definition in gold.STAR_TABLES.items()
        if gold.ORDER_CONTEXT in definition
    ]
    dimension_tables = [name for name in gold.STAR_TABLES if name not in fact_tables]
    for layer in (
        [gold.ORDER_CONTEXT, *dimension_tables],
        fact_tables,
        gold.KPI_TABLES,
    ):
        write_results.update(run_concurrently(warehouse.spark, rebuild_table, layer))
    del write_results[gold.ORDER_CONTEXT]
    return create_local_dataframe(
        warehouse.spark,
        [
            (name, result.figures["row_count"], result.figures["control_total"])
            for name, result in write_results.items()
        ],
        "table_name string, row_count bigint, control_total double",
    )


def _write_with_metrics(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    metrics: Sequence[Column],
    partition_by: str | None = None,
) -> WriteResult:
    """Overwrite a table, observing metrics in the write stage so retried tasks count only once."""
    if partition_by:
        df = df.hint("rebalance", partition_by)
    observation = Observation()
    written_df = warehouse.replace(
        name, df.observe(observation, *metrics), partition_by=partition_by
    )
    return WriteResult(written_df, observation.get)
