"""Queries that clean and conform the bronze feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.jobs.refresh import conform_entity, refresh_silver
from tillhouse.plans import cleaning, silver
from tillhouse.plans.silver import Entity
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.warehouse import Warehouse


def order_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's five UTC milestone timestamps and its approval and fulfilment status."""
    milestones = [
        expr.alias(name) for name, expr in cleaning.order_milestones().items()
    ]
    return (
        Dataset(spark, data_dir).read("bronze_orders").select("order_id", *milestones)
    )


def clean_line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order line's sales, quantity, discount and profit as numbers (null if invalid)."""
    amounts = [expr.alias(name) for name, expr in cleaning.line_amounts().items()]
    lines_df = Dataset(spark, data_dir).read("bronze_transactions")
    return lines_df.select("order_id", "product_id", *amounts)


def conform_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted and rejected customers, with aliases merged and addresses repaired."""
    return conform(spark, data_dir, silver.CUSTOMERS)


def conform_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted and rejected orders, with standardised timestamps and ship modes."""
    return conform(spark, data_dir, silver.ORDERS)


def conform_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted and rejected order lines, with amounts cast to numeric types."""
    return conform(spark, data_dir, silver.TRANSACTIONS)


def conform_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted and rejected returns, with the two regional schemas unified."""
    return conform(spark, data_dir, silver.RETURNS)


def conform_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted and rejected products, with all their catalogue attributes."""
    return conform(spark, data_dir, silver.PRODUCTS)


def conform_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted and rejected vendors, with their values trimmed."""
    return conform(spark, data_dir, silver.VENDORS)


def conform(
    spark: SparkSession,
    data_dir: str,
    entity: Entity,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write one feed's accepted and quarantine tables and return the union of the stored rows.

    Accepted rows have an empty ``failure_reasons``.
    """
    accepted, rejected = conform_entity(
        entity, Dataset(spark, data_dir), warehouse or Warehouse.scratch(spark)
    )
    return (
        accepted.rows.drop("loaded_at")
        .withColumn("failure_reasons", lit(""))
        .unionByName(rejected.rows.drop("raw_record", "evaluated_at"))
        .drop("ingested_at")
    )


def silver_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh the whole silver layer and return each feed's accepted and rejected row counts."""
    summary_df = refresh_silver(
        Dataset(spark, data_dir), warehouse or Warehouse.scratch(spark)
    )
    return summary_df.drop("evaluated_at")
