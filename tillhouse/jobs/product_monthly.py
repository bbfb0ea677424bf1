"""Incrementally maintain the sales aggregate by product, region and month.

Bronze is append-only, so facts are append-only too: a fact exists once its line item, order and
customer have all been ingested. Each run computes the facts added since the previous run and
merges them into their groups' totals.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, lit, timestamp_micros

from tillhouse.operators.frames import create_local_dataframe, union_by_name
from tillhouse.operators.joins import KeySet
from tillhouse.plans import kpis, silver, star
from tillhouse.session import checkpoint, run_concurrently
from tillhouse.sources.batches import UpsertTable
from tillhouse.sources.warehouse import Tables, Warehouse

TABLE_NAME = "product_monthly_incremental"

_GROUP_KEYS = ("year_month", "region_key", "product_id")
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Write a full snapshot, which can be read without a shuffle, when at least this fraction of line
# items is new. Smaller runs write only their changes to limit write amplification.
_SNAPSHOT_RATIO = 0.25


def update_product_monthly(
    bronze: Tables, warehouse: Warehouse, cutoff: datetime
) -> None:
    """Update the table with all rows ingested at or before ``cutoff``.

    The cutoff also serves as the batch ID, so the aggregates and the high-water mark are committed
    atomically. Reruns are idempotent, and an interrupted run leaves no partial results. Previously
    ingested line items and orders are scanned by order ID, but only affected rows are parsed.
    """
    table = _table(warehouse)
    last_batch_id = table.last_batch_id()
    batch_id = (cutoff - _EPOCH) // timedelta(microseconds=1)
    if last_batch_id is not None and batch_id <= last_batch_id:
        return
    is_new = (
        lit(True)
        if last_batch_id is None
        else col("ingested_at") > timestamp_micros(lit(last_batch_id))
    )
    line_items, orders, raw_customers = (
        bronze.read(name).filter(col("ingested_at") <= cutoff)
        for name in ("bronze_transactions", "bronze_orders", "bronze_customers")
    )
    customers = silver.conform(silver.CUSTOMERS, raw_customers).withColumn(
        "is_new", is_new
    )
    is_large_batch = True
    if last_batch_id is not None:
        if all(
            df.filter(is_new).isEmpty() for df in (line_items, orders, raw_customers)
        ):
            return
        is_large_batch = (
            line_items.agg(avg(is_new.cast("int"))).first()[0] or 0
        ) >= _SNAPSHOT_RATIO
        new_customer_ids = KeySet(customers.filter(is_new).select("customer_id"))
        affected_dfs = (
            line_items.filter(is_new),
            orders.filter(is_new),
            new_customer_ids.rows_of(orders),
        )
        affected_order_ids = KeySet(
            checkpoint(
                union_by_name(df.select("order_id") for df in affected_dfs).distinct()
            )
        )
        # All new rows are affected, and most affected orders have no existing rows to look up.
        existing_order_ids = union_by_name(
            df.filter(~is_new).select("order_id") for df in (line_items, orders)
        )
        reprocess_order_ids = affected_order_ids.narrowed_to(existing_order_ids)
        line_items, orders = (
            df.filter(is_new).unionByName(
                reprocess_order_ids.rows_of(df.filter(~is_new))
            )
            for df in (line_items, orders)
        )
    deltas = _compute_deltas(
        silver.conform(silver.TRANSACTIONS, line_items).withColumn("is_new", is_new),
        silver.conform(silver.ORDERS, orders).withColumn("is_new", is_new),
        customers,
    )
    regions, regions_changed = _get_current_regions(customers)

    def merge_totals(df: DataFrame) -> DataFrame:
        return star.with_region_name(
            df.groupBy(*_GROUP_KEYS).agg(*kpis.rollup_totals()), regions
        )

    table.merge(
        deltas, batch_id, merge_totals, rewrite_all=regions_changed or is_large_batch
    )


def read_product_monthly(warehouse: Warehouse) -> DataFrame:
    """Read the table as of the last completed run."""
    return _table(warehouse).read().select(*kpis.PRODUCT_MONTHLY_COLUMNS)


def _get_current_regions(customers: DataFrame) -> tuple[DataFrame, bool]:
    """Return the region dimension and whether new customers changed any of its six rows."""
    spark = customers.sparkSession
    versions = (
        star.dim_region(customers),
        star.dim_region(customers.filter("NOT is_new")),
    )
    current_rows, previous_rows = run_concurrently(
        spark, lambda df: df.collect(), versions
    ).values()
    regions = create_local_dataframe(
        spark, current_rows, "region_key int, region_name string"
    )
    return regions, set(current_rows) != set(previous_rows)


def _compute_deltas(
    line_items: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate new facts by group, counting an order only where it had no previous facts."""
    return (
        star.sales_lines(
            line_items, star.customer_orders(orders, customers, arrival="is_new")
        )
        .withColumn("is_new", expr("is_new OR context_arrival"))
        .groupBy(*_GROUP_KEYS, "order_id")
        .agg(
            *kpis.sales_totals(where="is_new"),
            expr("bigint(every(is_new)) AS order_count")
        )
        .filter("total_sales IS NOT NULL")
        .groupBy(*_GROUP_KEYS)
        .agg(*kpis.rollup_totals())
        .withColumn("region_name", lit(None).cast("string"))
    )


def _table(warehouse: Warehouse) -> UpsertTable:
    return UpsertTable(warehouse.spark, warehouse.folder(TABLE_NAME), _GROUP_KEYS)
