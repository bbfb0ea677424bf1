"""Maintain the current state of each customer from their latest registration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tillhouse.plans import silver, star
from tillhouse.sources.batches import UpsertTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.trigger import run_available_now

TABLE_NAME = "current_customers"

_RECENCY_COLUMNS = ("ingested_at", "source_file")


def latest_registrations(registrations: DataFrame) -> DataFrame:
    """Return the latest record per customer id, breaking ties by greatest source file, then attributes.

    This is a total ordering, so the result does not depend on how rows were batched.
    """
    attributes = [
        name
        for name in registrations.columns
        if name not in ("customer_id", *_RECENCY_COLUMNS)
    ]
    return (
        registrations.groupBy("customer_id")
        .agg(F.max(struct(*_RECENCY_COLUMNS, *attributes)).alias("winner"))
        .select("customer_id", "winner.*")
    )


def upsert_customers(bronze_customers: DataFrame, warehouse: Warehouse) -> None:
    """Insert new customers and update existing ones, ignoring late-arriving older records."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _table(warehouse).merge(batch_df, batch_id, latest_registrations)

    accepted = silver.conform(silver.CUSTOMERS, bronze_customers)
    run_available_now(
        star.dim_customer(accepted, *_RECENCY_COLUMNS),
        warehouse,
        TABLE_NAME,
        process_batch,
    )


def read_current_customers(warehouse: Warehouse) -> DataFrame:
    """Return one row per customer id, as of the last committed batch."""
    return (
        _table(warehouse)
        .read()
        .selectExpr(
            f"* EXCEPT ({', '.join(_RECENCY_COLUMNS)})", "ingested_at AS updated_at"
        )
    )


def _table(warehouse: Warehouse) -> UpsertTable:
    return UpsertTable(warehouse.spark, warehouse.folder(TABLE_NAME), ["customer_id"])
