"""Incrementally aggregate monthly revenue by region from a stream of order lines."""

from functools import cache

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, expr, row_number

from tillhouse.functions import exact, times
from tillhouse.operators.frames import union_by_name
from tillhouse.plans import kpis, silver, star
from tillhouse.session import checkpoint
from tillhouse.sources.batches import UpsertTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.arrivals import log_batch_with_history
from tillhouse.streaming.trigger import run_available_now

TABLE_NAME = "monthly_revenue_live"

_KEY_COLUMNS = ("year_month", "region_key")
_MEASURE_COLUMNS = ("total_sales", "total_profit", "total_quantity")


def track_monthly_revenue(
    bronze_lines: DataFrame,
    customer_orders: DataFrame,
    customers: DataFrame,
    warehouse: Warehouse,
) -> None:
    """Aggregate order lines by order month and region, whether the line or order arrives first.

    ``customer_orders`` is the stream from ``streaming.orders``; the accepted ``customers`` are only
    used to look up region names. Both streams are pre-aggregated per order and appended to a log
    table, and an order is counted in the first batch where both sides are present. Unlike streaming
    state, the log uses no executor memory. A run with no new rows reads no data.
    """
    log = warehouse.batches(f"{TABLE_NAME}_orders")
    get_regions = cache(lambda: checkpoint(star.dim_region(customers)))

    def merge_aggregates(df: DataFrame) -> DataFrame:
        return star.with_region_name(
            df.groupBy(*_KEY_COLUMNS).agg(*kpis.rollup_totals()), get_regions()
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        order_totals = batch_df.groupBy("order_id", *_KEY_COLUMNS).agg(
            *kpis.sales_totals(), count("*").alias("copies")
        )
        batch_with_history = log_batch_with_history(
            order_totals, log, batch_id, "order_id"
        )
        _table(warehouse).merge(
            _compute_increments(batch_with_history),
            batch_id,
            merge_aggregates,
            rewrite_all=True,
        )

    accepted = silver.conform(silver.TRANSACTIONS, bronze_lines)
    month = times.year_month(col("order_date")).alias("year_month")
    streams = [
        accepted.select("order_id", "sales_amount", "profit", "quantity"),
        customer_orders.select("order_id", month, "region_key"),
    ]
    run_available_now(union_by_name(streams), warehouse, TABLE_NAME, process_batch)


def read_monthly_revenue(warehouse: Warehouse) -> DataFrame:
    """Return monthly revenue by region, as of the last committed batch."""
    return _table(warehouse).read().select(*kpis.MONTHLY_REVENUE_COLUMNS)


def _compute_increments(batch_with_history: DataFrame) -> DataFrame:
    """Compute increments from new matches, counting an order on its first match per month and region.

    Lines are pre-aggregated to one row per order and batch, so a hot order does not skew the window.
    """
    lines = batch_with_history.filter("year_month IS NULL").select(
        "order_id", *_MEASURE_COLUMNS, "is_new"
    )
    orders = batch_with_history.filter("year_month IS NOT NULL").selectExpr(
        "order_id", *_KEY_COLUMNS, "copies", "is_new AS is_newly_placed"
    )
    order_window = Window.partitionBy("order_id", *_KEY_COLUMNS).orderBy("is_new")
    measures = [exact.multiply(name, "copies").alias(name) for name in _MEASURE_COLUMNS]
    return (
        lines.join(orders, "order_id")
        .withColumn("is_new", expr("is_new OR is_newly_placed"))
        .withColumn("order_count", (row_number().over(order_window) == 1).cast("long"))
        .filter("is_new")
        .select(
            *_KEY_COLUMNS, expr("string(NULL) AS region_name"), *measures, "order_count"
        )
    )


def _table(warehouse: Warehouse) -> UpsertTable:
    return UpsertTable(warehouse.spark, warehouse.folder(TABLE_NAME), _KEY_COLUMNS)
