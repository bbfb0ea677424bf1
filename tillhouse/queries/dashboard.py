"""Dashboard queries for individual panels and the full refresh."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.dashboard import refresh_dashboard
from tillhouse.plans import dashboard
from tillhouse.plans.dashboard import NO_FILTER, Selection, StarSlice
from tillhouse.queries.inputs import open_tables
from tillhouse.sources.warehouse import Warehouse

MAIN_MARKETS = Selection(
    regions=("East", "West", "Central"), segments=("Consumer", "Corporate")
)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = NO_FILTER,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write the headline KPIs and all panels for the given filters, and return the KPIs."""
    gold = open_tables(spark, data_dir)
    sales, returns, regions = gold.read_all("order_sales", "fact_return", "dim_region")
    gold.pin(
        fact_sales=sales.drop("customer_id", "order_date"),
        fact_return=returns.drop("return_key"),
        dim_region=regions,
    )
    return refresh_dashboard(gold, warehouse or Warehouse.scratch(spark), selection)[
        "headline"
    ]


def dashboard_star_slice(
    spark: SparkSession, data_dir: str, selection: Selection = MAIN_MARKETS
) -> DataFrame:
    """Return the row count and total amount of each filtered DataFrame used by the panels."""
    return dashboard.slice_sizes(StarSlice(open_tables(spark, data_dir), selection))


def dashboard_all_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute headline sales KPIs for every filter combination, so filtering is instant."""
    return dashboard.headlines_for_all_selections(
        _load_star_slice(spark, data_dir, NO_FILTER)
    )


def dashboard_revenue_by_region(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Return revenue and profit per region, with the top-performing region first."""
    return dashboard.revenue_by_region(_load_star_slice(spark, data_dir, selection))


def dashboard_segment_mix(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Count customers per segment."""
    return dashboard.segment_mix(_load_star_slice(spark, data_dir, selection))


def dashboard_monthly_trend(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Aggregate sales, profit and distinct orders by month."""
    return dashboard.monthly_trend(_load_star_slice(spark, data_dir, selection))


def dashboard_top_return_reasons(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Return the ten most frequent return reasons with their refund totals."""
    return dashboard.top_return_reasons(_load_star_slice(spark, data_dir, selection))


def dashboard_return_status_breakdown(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Aggregate refunds, returns and affected orders by return status."""
    return dashboard.return_status_breakdown(
        _load_star_slice(spark, data_dir, selection)
    )


def dashboard_top_returners(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Return the top ten customers by return count."""
    return dashboard.top_returners(_load_star_slice(spark, data_dir, selection))


def dashboard_vendor_performance(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Return the top ten vendor names by sales, with their margins."""
    return dashboard.vendor_performance(_load_star_slice(spark, data_dir, selection))


def _load_star_slice(
    spark: SparkSession, data_dir: str, selection: Selection
) -> StarSlice:
    return StarSlice(open_tables(spark, data_dir), selection, sales_table="order_sales")
