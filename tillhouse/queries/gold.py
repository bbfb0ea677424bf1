"""Build, query and export the star schema and its KPI tables."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from tillhouse.jobs import analyst_sql, product_monthly
from tillhouse.jobs.refresh import refresh_gold
from tillhouse.operators.frames import union_by_name
from tillhouse.plans import kpis
from tillhouse.queries.inputs import open_tables
from tillhouse.session import new_scratch_path
from tillhouse.sources.export import export_csv, read_export
from tillhouse.sources.warehouse import Warehouse

MARGIN_BY_SEGMENT_AND_QUARTER = """
    SELECT year, quarter, customer_segment,
           sum(sales_amount) AS total_sales,
           sum(profit) AS total_profit,
           count(DISTINCT order_id) AS order_count,
           if(total_sales > 0, 100 * total_profit / total_sales, NULL) AS profit_margin_pct
    FROM fact_sales JOIN dim_date USING (date_key)
    GROUP BY year, quarter, customer_segment
"""


def gold_table(
    spark: SparkSession, data_dir: str, name: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild one gold table, write it to the warehouse and return the stored table."""
    df = open_tables(spark, data_dir).read(name)
    return (warehouse or Warehouse.scratch(spark)).replace(name, df)


def dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the region dimension: customer regions with their fixed keys."""
    return gold_table(spark, data_dir, "dim_region")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension: order and return dates with their calendar attributes."""
    return gold_table(spark, data_dir, "dim_date")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension: valid records with segment, address and region key."""
    return gold_table(spark, data_dir, "dim_customer")


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: valid products with all their attributes."""
    return gold_table(spark, data_dir, "dim_product")


def dim_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vendor dimension from valid vendor records."""
    return gold_table(spark, data_dir, "dim_vendor")


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact: valid order lines with dimension keys and a content hash key."""
    return gold_table(spark, data_dir, "fact_sales")


def fact_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the return fact: valid returns with dimension keys and a content hash key."""
    return gold_table(spark, data_dir, "fact_return")


def agg_monthly_revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, profit, orders and quantity by month and region."""
    return gold_table(spark, data_dir, "agg_monthly_revenue_by_region")


def agg_customer_return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate return counts and refunds by customer and region."""
    return gold_table(spark, data_dir, "agg_customer_return_summary")


def agg_vendor_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's refunds relative to its gross sales."""
    return gold_table(spark, data_dir, "agg_vendor_return_rate")


def agg_product_region_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, quantity, profit and orders by product, region and month."""
    return gold_table(spark, data_dir, "agg_product_region_monthly")


def gold_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh all eleven gold tables and return each table's row count and control total."""
    return refresh_gold(
        open_tables(spark, data_dir), warehouse or Warehouse.scratch(spark)
    )


def incremental_product_monthly(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    num_runs: int = 3,
) -> DataFrame:
    """Backfill the incremental monthly product table in equal ingestion-time intervals."""
    tables = open_tables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    ingest_times_df = union_by_name(
        tables.read(f"bronze_{feed}").select(unix_micros("ingested_at").alias("at"))
        for feed in ("transactions", "orders", "customers")
    )
    min_ts, max_ts = ingest_times_df.agg(F.min("at"), F.max("at")).fillna(0).first()
    for run in range(1, num_runs + 1):
        epoch_offset = timedelta(
            microseconds=min_ts + (max_ts - min_ts) * run // num_runs
        )
        high_watermark = datetime.fromtimestamp(0, UTC) + epoch_offset
        product_monthly.update_product_monthly(tables, warehouse, high_watermark)
    return product_monthly.read_product_monthly(warehouse)


def category_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product categories by sales within each region."""
    read = open_tables(spark, data_dir).read
    return kpis.category_sales_by_region(
        read("agg_product_region_monthly"), read("dim_product")
    )


def approx_product_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order counts per product, by region and company-wide."""
    return kpis.approx_product_order_counts(
        open_tables(spark, data_dir).read("fact_sales")
    )


def sql_over_gold(
    spark: SparkSession, data_dir: str, statement: str = MARGIN_BY_SEGMENT_AND_QUARTER
) -> DataFrame:
    """Run ad hoc SQL against the gold tables. Defaults to margins by segment and quarter."""
    return analyst_sql.run_statement(open_tables(spark, data_dir), statement)


def export_result_csv(
    spark: SparkSession,
    data_dir: str,
    table: str = "fact_return",
    output_dir: str | None = None,
) -> DataFrame:
    """Export a table to CSV and return the rows read back from the exported files."""
    df = open_tables(spark, data_dir).read(table)
    output_dir = output_dir or new_scratch_path(spark, "export")
    export_csv(df, output_dir)
    return read_export(spark, output_dir, df.schema)
