"""Incrementally join orders to customers into a table that downstream streams consume."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions import codes, times
from tillhouse.operators.frames import union_by_name
from tillhouse.plans import silver, star
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.arrivals import join_new_pairs, log_batch_with_history
from tillhouse.streaming.trigger import run_available_now

TABLE_NAME = "customer_orders_live"

_COLUMN_TYPES = {
    "order_id": "string",
    "order_date": "date",
    "customer_id": "string",
    "region_key": "int",
}


def track_customer_orders(
    bronze_orders: DataFrame, bronze_customers: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Join accepted orders to registrations, append each match once, and return them as a stream."""
    log = warehouse.batches(f"{TABLE_NAME}_arrivals")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_with_history = log_batch_with_history(
            batch_df, log, batch_id, "customer_id"
        )
        orders = batch_with_history.filter("order_id IS NOT NULL").drop("region_key")
        customers = batch_with_history.filter("order_id IS NULL").drop(
            "order_id", "order_date"
        )
        matched = join_new_pairs(orders, customers, "customer_id")
        warehouse.batches(TABLE_NAME).append(matched.select(*_COLUMN_TYPES), batch_id)

    streams = [
        silver.conform(silver.ORDERS, bronze_orders).select(
            "customer_id",
            "order_id",
            times.utc_date("order_purchase_date").alias("order_date"),
        ),
        silver.conform(silver.CUSTOMERS, bronze_customers).select(
            "customer_id", codes.region_key(col("region")).alias("region_key")
        ),
    ]
    run_available_now(union_by_name(streams), warehouse, TABLE_NAME, process_batch)
    return _read_customer_orders_stream(warehouse)


def stream_static_customer_orders(
    orders: DataFrame, customers: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Build the same stream as ``track_customer_orders`` from static accepted orders and customers."""
    warehouse.batches(TABLE_NAME).append(
        star.customer_orders(orders, customers).select(*_COLUMN_TYPES), 0
    )
    return _read_customer_orders_stream(warehouse)


def _read_customer_orders_stream(warehouse: Warehouse) -> DataFrame:
    return warehouse.batches(TABLE_NAME).stream(
        ", ".join(map(" ".join, _COLUMN_TYPES.items()))
    )
