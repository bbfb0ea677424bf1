"""Join streaming returns to their orders and aggregate them per customer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    flatten,
    get,
    lit,
    row_number,
    sort_array,
)

from tillhouse.functions import exact, times
from tillhouse.operators.frames import union_by_name
from tillhouse.plans import silver
from tillhouse.plans.dashboard import HIGH_RISK_RETURNS
from tillhouse.session import checkpoint
from tillhouse.sources.batches import UpsertTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.arrivals import join_new_pairs, log_batch_with_history
from tillhouse.streaming.trigger import run_available_now

MATCHES = "return_order_matches"
RETURNERS = "returners_live"

_ORDER_COLUMNS = ("customer_id", "vendor_id", "order_date")
_RETURN_COLUMNS = ("return_date", "refund_amount", "return_status")
_RETURNER_KEYS = ("customer_id", "region_key")


def match_returns_with_orders(
    bronze_returns: DataFrame, bronze_orders: DataFrame, warehouse: Warehouse
) -> None:
    """Join accepted returns to their orders, appending each match once when both have arrived."""
    log = warehouse.batches(f"{MATCHES}_arrivals")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_with_history = log_batch_with_history(batch_df, log, batch_id, "order_id")
        orders = batch_with_history.filter("NOT is_return").select(
            "order_id", *_ORDER_COLUMNS, "is_new"
        )
        returns = batch_with_history.filter("is_return").select(
            "order_id", *_RETURN_COLUMNS, "is_new"
        )
        warehouse.batches(MATCHES).append(
            join_new_pairs(orders, returns, "order_id"), batch_id
        )

    streams = [
        silver.conform(silver.RETURNS, bronze_returns).select(
            "order_id", lit(True).alias("is_return"), *_RETURN_COLUMNS
        ),
        silver.conform(silver.ORDERS, bronze_orders)
        .withColumn("order_date", times.utc_date("order_purchase_date"))
        .select("order_id", lit(False).alias("is_return"), *_ORDER_COLUMNS),
    ]
    run_available_now(union_by_name(streams), warehouse, MATCHES, process_batch)


def track_returners(
    bronze_returns: DataFrame, customer_orders: DataFrame, warehouse: Warehouse
) -> None:
    """Maintain return counts, refund totals and earliest ingestion times per customer and region.

    ``customer_orders`` is the stream from ``streaming.orders``; a return is counted only once its
    order appears there. Only the earliest ``HIGH_RISK_RETURNS`` timestamps are stored. This bounds
    row size and is enough to determine when a customer became high-risk, even if older returns
    arrive late.
    """
    log = warehouse.batches(f"{RETURNERS}_arrivals")
    ingestion_window = Window.partitionBy(*_RETURNER_KEYS).orderBy("ingested_at")

    def merge_aggregates(df: DataFrame) -> DataFrame:
        sorted_timestamps = sort_array(flatten(collect_list("earliest")))
        return df.groupBy(*_RETURNER_KEYS).agg(
            F.sum("return_count").alias("return_count"),
            exact.total("total_refund_amount").alias("total_refund_amount"),
            F.slice(sorted_timestamps, 1, HIGH_RISK_RETURNS).alias("earliest"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_with_history = log_batch_with_history(batch_df, log, batch_id, "order_id")
        returns = batch_with_history.filter("customer_id IS NULL").drop(*_RETURNER_KEYS)
        orders = batch_with_history.filter("customer_id IS NOT NULL").drop(
            "refund_amount", "ingested_at"
        )
        matched = checkpoint(
            join_new_pairs(returns, orders, "order_id").drop("order_id")
        )
        totals = matched.groupBy(*_RETURNER_KEYS).agg(
            count("*").alias("return_count"),
            exact.total("refund_amount").alias("total_refund_amount"),
        )
        # Spark also applies this window group limit within each task before the shuffle.
        earliest_returns = (
            matched.withColumn("place", row_number().over(ingestion_window))
            .filter(col("place") <= HIGH_RISK_RETURNS)
            .select(*_RETURNER_KEYS, array("ingested_at").alias("earliest"))
        )
        _get_returners_table(warehouse).merge(
            union_by_name([totals, earliest_returns]), batch_id, merge_aggregates
        )

    accepted = silver.conform(silver.RETURNS, bronze_returns)
    streams = [
        accepted.select("order_id", "refund_amount", "ingested_at"),
        customer_orders.select("order_id", *_RETURNER_KEYS),
    ]
    run_available_now(union_by_name(streams), warehouse, RETURNERS, process_batch)


def read_high_risk_returners(warehouse: Warehouse) -> DataFrame:
    """Return customers at or above the high-risk return threshold, with the time they reached it."""
    return (
        _get_returners_table(warehouse)
        .read()
        .filter(col("return_count") >= HIGH_RISK_RETURNS)
        .withColumn("reached_at", get("earliest", HIGH_RISK_RETURNS - 1))
        .drop("earliest")
    )


def _get_returners_table(warehouse: Warehouse) -> UpsertTable:
    return UpsertTable(warehouse.spark, warehouse.folder(RETURNERS), _RETURNER_KEYS)
