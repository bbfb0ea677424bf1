"""Operational queries: assortment gaps, vendor delivery performance and nightly reports."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.refresh import refresh_gold, refresh_silver
from tillhouse.jobs.reports import refresh_reports
from tillhouse.plans import operations
from tillhouse.queries.inputs import open_tables
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.warehouse import Warehouse


def regional_assortment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalogue products that have never sold in a region, ranked by sales elsewhere."""
    tables = open_tables(spark, data_dir).read_all(
        "fact_sales", "dim_product", "dim_region"
    )
    return operations.assortment_gaps(*tables)


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery completion, lead time and on-time metrics by vendor, ship mode and month."""
    return operations.delivery_performance(
        open_tables(spark, data_dir).read("silver_orders")
    )


def report_tables_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, **options
) -> DataFrame:
    """Refresh silver, gold and all four reports, passing ``options`` to ``refresh_reports``."""
    inputs = Dataset(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    refresh_silver(inputs, warehouse)
    refresh_gold(warehouse, warehouse)
    return refresh_reports(
        warehouse, inputs.read("analyst_questions"), warehouse, **options
    )
