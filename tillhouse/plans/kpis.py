"""Gold-layer KPI tables and other fact table aggregates.

Each plan aggregates before joining. Spark computes partial sums per task and distributes distinct
counts by order id, so a hot product, customer or vendor key does not cause skew. Where sales are
shuffled by product instead, hot products are handled separately.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from tillhouse.functions import exact
from tillhouse.functions.templates import NULL_PLACEHOLDER
from tillhouse.functions.text import null_if_empty
from tillhouse.operators import ranking
from tillhouse.operators.joins import find_hot_keys
from tillhouse.plans.star import with_region_name
from tillhouse.sources.feeds import ensure_columns

MONTHLY_REVENUE_COLUMNS = (
    "year_month",
    "region_key",
    "region_name",
    "total_sales",
    "total_profit",
    "order_count",
    "total_quantity",
)
PRODUCT_MONTHLY_COLUMNS = (
    "year_month",
    "region_key",
    "product_id",
    "region_name",
    "total_sales",
    "total_quantity",
    "total_profit",
    "order_count",
)

# Catalogue columns that may hold a category, most specific first.
CATEGORY_COLUMNS = ("categories", "category", "sub_category")

ALL_REGIONS_KEY = 0


def sales_totals(where: str | None = None) -> list[Column]:
    """Return aggregate expressions for the total sales, profit and quantity of sales lines."""
    return [
        exact.total("sales_amount", where).alias("total_sales"),
        exact.total("profit", where).alias("total_profit"),
        exact.total("quantity", where).alias("total_quantity"),
    ]


def rollup_totals() -> list[Column]:
    """Return aggregate expressions that roll up the measures of a monthly table."""
    measure_cols = ("total_sales", "total_profit", "total_quantity")
    return [
        *[exact.total(name).alias(name) for name in measure_cols],
        F.sum("order_count").alias("order_count"),
    ]


def monthly_revenue_by_region(sales: DataFrame, regions: DataFrame) -> DataFrame:
    """Aggregate sales, profit, distinct orders and quantity by month and customer region."""
    totals = sales.groupBy("year_month", "region_key").agg(
        *sales_totals(), count_distinct("order_id").alias("order_count")
    )
    return with_region_name(totals, regions).select(*MONTHLY_REVENUE_COLUMNS)


def product_region_monthly(
    sales: DataFrame, regions: DataFrame, best_sellers: list[str] | None = None
) -> DataFrame:
    """Aggregate sales, quantity, profit and distinct orders by month, region and product.

    If ``best_sellers`` is given, the result is partitioned by product, so a join on that key needs
    no further shuffle. The listed hot keys are aggregated before repartitioning to avoid skew.
    """
    totals = sales.groupBy("year_month", "region_key", "product_id").agg(
        *sales_totals(), count_distinct("order_id").alias("order_count")
    )
    if best_sellers is not None:
        is_hot_key = col("product_id").isin(best_sellers) & isnotnull("product_id")
        hot_key_totals = totals.filter(is_hot_key).repartition("product_id")
        totals = _totals_by_product(sales.filter(~is_hot_key)).unionByName(
            hot_key_totals
        )
    return with_region_name(totals, regions).select(*PRODUCT_MONTHLY_COLUMNS)


def monthly_by_product(
    sales: DataFrame, regions: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return ``product_region_monthly`` partitioned by product.

    Eagerly scans the bronze ``lines`` to find hot keys.
    """
    hot_keys = find_hot_keys(ensure_columns(lines, ("product_id",)), "product_id")
    return product_region_monthly(sales, regions, hot_keys)


def _totals_by_product(sales: DataFrame) -> DataFrame:
    """Aggregate sales by product, month and region, partitioned by product.

    Each order's first line per group is flagged while rows are still partitioned from the orders
    join, so distinct orders can be counted without shuffling ``order_id``.
    """
    group_keys = ("product_id", "year_month", "region_key")
    row_number = F.row_number().over(
        Window.partitionBy("order_id", *group_keys).orderBy("order_id")
    )
    return (
        sales.withColumn("is_first", (row_number == 1) & isnotnull("order_id"))
        .repartition("product_id")
        .groupBy(*group_keys)
        .agg(*sales_totals(), count_if("is_first").alias("order_count"))
    )


def customer_return_summary(returns: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute refund count, total and mean per customer and region, regardless of status."""
    totals = returns.groupBy("customer_id", "region_key").agg(
        count("*").alias("return_count"),
        exact.total("refund_amount").alias("total_refund_amount"),
    )
    return with_region_name(totals, regions).select(
        "customer_id",
        "region_key",
        "region_name",
        "return_count",
        "total_refund_amount",
        exact.safe_ratio("total_refund_amount", "return_count").alias(
            "avg_refund_amount"
        ),
    )


def vendor_return_rate(
    sales: DataFrame, returns: DataFrame, vendors: DataFrame
) -> DataFrame:
    """Compute the ratio of refunds (any status) to gross sales for each vendor with sales."""
    vendor_sales = sales.groupBy("vendor_id").agg(
        exact.total("sales_amount").alias("vendor_gross_sales")
    )
    vendor_refunds = returns.groupBy("vendor_id").agg(
        exact.total("refund_amount").alias("vendor_refunds")
    )
    return (
        vendor_sales.join(vendor_refunds, "vendor_id", "left")
        .fillna({"vendor_refunds": 0.0})
        .join(vendors, "vendor_id", "left")
        .select(
            "vendor_id",
            "vendor_name",
            "vendor_gross_sales",
            "vendor_refunds",
            exact.safe_ratio("vendor_refunds", "vendor_gross_sales").alias(
                "refund_to_sales_ratio"
            ),
        )
    )


def with_category(products: DataFrame) -> DataFrame:
    """Resolve a single ``category`` for each catalogue entry, defaulting to ``unknown``."""
    category = null_if_empty(coalesce(*CATEGORY_COLUMNS))
    return ensure_columns(products, CATEGORY_COLUMNS).withColumn(
        "category", coalesce(category, lit(NULL_PLACEHOLDER))
    )


def category_sales_by_region(
    product_monthly: DataFrame, products: DataFrame
) -> DataFrame:
    """Rank categories by sales within each region.

    Duplicate products use their first category in sort order, to avoid double-counting sales.
    """
    sum_exprs = [
        exact.total(name).alias(name) for name in ("total_sales", "total_quantity")
    ]
    categories = (
        with_category(products)
        .groupBy("product_id")
        .agg(F.min("category").alias("first"))
    )
    totals = (
        product_monthly.groupBy("region_key", "region_name", "product_id")
        .agg(*sum_exprs)
        .join(categories, "product_id", "left")
        .groupBy(
            "region_key",
            coalesce("first", lit(NULL_PLACEHOLDER)).alias("category"),
            "region_name",
        )
        .agg(*sum_exprs, count("*").alias("product_count"))
    )
    sort_order = [desc("total_sales"), "category"]
    return ranking.with_row_number(
        totals, ["region_key"], sort_order, "sales_rank"
    ).withColumn("sales_rank", col("sales_rank").cast("int"))


def approx_product_order_counts(
    sales: DataFrame, log2_sketch_size: int = 13
) -> DataFrame:
    """Estimate distinct orders per product, by region and overall (region key 0).

    Regional sketches are merged for the overall count, so the fact table is scanned once. A theta
    sketch is exact up to its size, has about 1% error beyond the default size, and is unaffected
    by input order or duplicates.
    """
    regional_sketches = sales.groupBy("product_id", "region_key").agg(
        count("*").alias("line_count"),
        theta_sketch_agg("order_id", log2_sketch_size).alias("orders"),
    )
    merged_sketch = theta_union_agg("orders", log2_sketch_size)
    return (
        regional_sketches.withColumn(
            "region_key", explode(array("region_key", lit(ALL_REGIONS_KEY)))
        )
        .groupBy("product_id", "region_key")
        .agg(
            F.sum("line_count").alias("line_count"),
            theta_sketch_estimate(merged_sketch).alias("approx_orders"),
        )
    )
