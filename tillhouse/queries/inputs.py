"""Helpers for loading tables from an input directory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from tillhouse.plans.gold import KPI_TABLES, LiveTables
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.warehouse import CandidateTables, Tables, Warehouse

_KPI_SALES_COLUMNS = (
    "order_id",
    "year_month",
    "product_id",
    "vendor_id",
    "region_key",
    "sales_amount",
    "quantity",
    "profit",
)


def open_tables(spark: SparkSession, data_dir: str) -> LiveTables:
    """Return the source tables in ``data_dir`` and the silver and gold tables derived from them."""
    return LiveTables(Dataset(spark, data_dir))


def open_gold_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    candidates: Mapping[str, Sequence[str]] | None = None,
) -> Tables:
    """Return the gold tables for a job that reads multiple KPI tables.

    Use the warehouse if it has all the KPI tables. Otherwise, derive them from ``data_dir`` via a
    materialized, column-pruned sales fact, so order lines are scanned and joined only once.
    """
    stored_tables = warehouse and CandidateTables(warehouse, candidates)
    if stored_tables and all(map(stored_tables.exists, KPI_TABLES)):
        return stored_tables
    gold = open_tables(spark, data_dir)
    gold.pin(fact_sales=gold.read("fact_sales").select(*_KPI_SALES_COLUMNS))
    return gold.substitute(order_sales=gold.read("fact_sales"))
