"""Executive KPI queries, their payloads and model-generated summaries."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import insights
from tillhouse.models.generation import TextModel
from tillhouse.models.stand_ins import RESTATE_FACTS
from tillhouse.plans import executive
from tillhouse.queries.inputs import open_gold_tables, open_tables
from tillhouse.sources.warehouse import Warehouse


def region_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, profit, orders and margin by region, marking top sales and lowest margin."""
    return executive.region_performance(_read_monthly_revenue(spark, data_dir)).drop(
        "region_quantity"
    )


def vendor_refund_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all vendors by refunds as a share of sales, flagging those at 20% or more."""
    return executive.vendor_refund_ranking(_read_vendor_rates(spark, data_dir))


def slow_moving_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by sales within each region, flagging the bottom quintile."""
    totals_df = executive.product_totals(_read_product_monthly(spark, data_dir))
    return executive.slow_moving_products(totals_df)


def slow_stock_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and quantity of slow-moving products by region."""
    totals_df = executive.product_totals(_read_product_monthly(spark, data_dir))
    ranked_df = executive.slow_moving_products(totals_df.drop("region_product_orders"))
    return executive.slow_stock_by_region(ranked_df)


def approx_slow_mover_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sales threshold for the bottom quintile of products in each region."""
    totals_df = executive.product_totals(_read_product_monthly(spark, data_dir))
    return executive.approx_slow_mover_cutoffs(totals_df)


def revenue_kpi_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with company totals, top region, lowest margin and a regional breakdown."""
    return executive.revenue_payload(_read_monthly_revenue(spark, data_dir))


def vendor_kpi_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the overall refund rate and the best, worst and five worst vendors."""
    return executive.vendor_payload(_read_vendor_rates(spark, data_dir))


def slow_inventory_kpi_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with total and regional slow-stock exposure and the ten slowest products."""
    return executive.slow_inventory_payload(_read_product_monthly(spark, data_dir))


def revenue_snapshot_assessment(
    spark: SparkSession, data_dir: str, model: TextModel = RESTATE_FACTS
) -> DataFrame:
    """Return a compact JSON snapshot of revenue with a short model-generated assessment."""
    return insights.assess_snapshot(
        executive.revenue_snapshot(_read_monthly_revenue(spark, data_dir)), model
    )


def vendor_snapshot_assessment(
    spark: SparkSession, data_dir: str, model: TextModel = RESTATE_FACTS
) -> DataFrame:
    """Return a compact JSON snapshot of vendor refunds with a short model-generated assessment."""
    return insights.assess_snapshot(
        executive.vendor_snapshot(_read_vendor_rates(spark, data_dir)), model
    )


def executive_insight_log(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    model: TextModel = RESTATE_FACTS,
) -> DataFrame:
    """Append the three payloads and their summaries to the insight log, and return those rows."""
    gold = open_gold_tables(spark, data_dir, warehouse)
    logged_df = insights.log_insights(
        gold, warehouse or Warehouse.scratch(spark), model
    )
    return logged_df.drop("run_id", "generated_at")


def _read_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir).read("agg_monthly_revenue_by_region")


def _read_vendor_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir).read("agg_vendor_return_rate")


def _read_product_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir).read("agg_product_region_monthly")
