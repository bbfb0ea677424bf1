"""Executive KPIs and nested summary payloads for revenue, vendors and slow-moving inventory.

Rows are filtered and sorted on exact values before rounding. Payload arrays are bounded in size:
there are at most six regions, and vendors and products are first limited to the top N.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    lit,
    max_by,
    min_by,
    percentile_approx,
    sort_array,
    struct,
    when,
)

from tillhouse.functions import exact
from tillhouse.functions.templates import to_json_with_nulls
from tillhouse.operators import ranking
from tillhouse.operators.frames import cross_join_single_rows

HIGH_REFUND_RATIO = 0.20
SLOW_MOVER_QUANTILE = 0.20

_SALES_EPSILON = 1e-9


def region_performance(monthly_revenue: DataFrame) -> DataFrame:
    """Return totals and profit margin per region. A null margin ranks lowest."""
    return (
        monthly_revenue.groupBy("region_name")
        .agg(
            exact.total("total_sales").alias("region_sales"),
            exact.total("total_profit").alias("region_profit"),
            F.sum("order_count").alias("region_orders"),
            exact.total("total_quantity").alias("region_quantity"),
        )
        .withColumn(
            "profit_margin_pct", exact.safe_percent("region_profit", "region_sales")
        )
        .withColumns(
            {
                "is_top_sales": ranking.place([desc("region_sales"), "region_name"])
                == 1,
                "is_lowest_margin": ranking.place(["profit_margin_pct", "region_name"])
                == 1,
            }
        )
    )


def vendor_refund_ranking(
    vendor_rates: DataFrame, high_risk_threshold: float = HIGH_REFUND_RATIO
) -> DataFrame:
    """Rank vendors by refund-to-sales ratio. Two-digit vendor IDs keep the global window small."""
    order = [desc("refund_to_sales_ratio"), "vendor_id", "vendor_name"]
    is_high_risk = col("refund_to_sales_ratio") >= high_risk_threshold
    return vendor_rates.select(
        ranking.place(order).alias("refund_rank"),
        "vendor_id",
        "vendor_name",
        "vendor_gross_sales",
        "vendor_refunds",
        exact.safe_percent("vendor_refunds", "vendor_gross_sales").alias(
            "refund_to_sales_pct"
        ),
        coalesce(is_high_risk, lit(False)).alias("is_high_risk"),
    )


def product_totals(product_monthly: DataFrame) -> DataFrame:
    """Aggregate sales, quantity and orders by region and product across all months."""
    return product_monthly.groupBy("region_name", "product_id").agg(
        exact.total("total_sales").alias("region_product_sales"),
        exact.total("total_quantity").alias("region_product_qty"),
        F.sum("order_count").alias("region_product_orders"),
    )


def slow_moving_products(
    totals: DataFrame, quantile: float = SLOW_MOVER_QUANTILE
) -> DataFrame:
    """Rank ``product_totals`` by ascending sales within each region and flag slow movers."""
    ranked_products = ranking.with_percent_rank(
        totals,
        group=["region_name"],
        order=["region_product_sales", "region_product_qty"],
        key="product_id",
        name="sales_pct_rank_low",
    )
    return ranked_products.withColumn(
        "slow_moving_flag", col("sales_pct_rank_low") <= quantile
    )


def approx_slow_mover_cutoffs(
    totals: DataFrame, quantile: float = SLOW_MOVER_QUANTILE
) -> DataFrame:
    """Estimate each region's slow-mover sales cutoff with a quantile sketch to avoid a sort."""
    return totals.groupBy("region_name").agg(
        count("*").alias("product_count"),
        percentile_approx("region_product_sales", quantile, 10_000).alias(
            "sales_cutoff"
        ),
    )


def slow_stock_by_region(ranked_products: DataFrame) -> DataFrame:
    """Aggregate slow-moving products by region, ranked by descending sales exposure."""
    return (
        ranked_products.filter("slow_moving_flag")
        .groupBy("region_name")
        .agg(
            count("*").alias("slow_count"),
            exact.total("region_product_sales").alias("slow_sales"),
            exact.total("region_product_qty").alias("slow_qty"),
        )
        .withColumn("exposure_rank", ranking.place([desc("slow_sales"), "region_name"]))
    )


def revenue_payload(monthly_revenue: DataFrame) -> DataFrame:
    """Return one row with company totals, top-sales and lowest-margin regions, and regions by sales."""
    regions = region_performance(monthly_revenue)
    top_sales_struct = _payload_struct(
        regions, "region_name", "region_sales", "region_profit"
    )
    lowest_margin_struct = _payload_struct(regions, "region_name", "profit_margin_pct")
    breakdown_struct = _payload_struct(
        regions,
        "region_name",
        "region_sales",
        "region_profit",
        "region_orders",
        "profit_margin_pct",
    )
    return regions.agg(
        _rounded_total("region_sales").alias("company_total_sales"),
        _rounded_total("region_profit").alias("company_total_profit"),
        expr("coalesce(sum(region_orders), 0) AS company_total_orders"),
        _rounded_total("region_quantity").alias("company_total_quantity"),
        max_by(top_sales_struct, "is_top_sales").alias("top_region_by_sales"),
        max_by(lowest_margin_struct, "is_lowest_margin").alias(
            "lowest_profit_margin_region"
        ),
        _collect_sorted(breakdown_struct, [-col("region_sales"), "region_name"]).alias(
            "region_breakdown"
        ),
    )


def vendor_payload(vendor_rates: DataFrame) -> DataFrame:
    """Return one row with the overall refund rate and the highest, lowest and top five vendor rates."""
    vendors = vendor_refund_ranking(vendor_rates)
    rate_cols = ("vendor_id", "vendor_name", "refund_to_sales_pct")
    summary_struct = _payload_struct(vendors, *rate_cols)
    detail_struct = _payload_struct(
        vendors, *rate_cols, "vendor_gross_sales", "vendor_refunds"
    )
    totals = vendors.agg(
        exact.total_or_zero("vendor_gross_sales").alias("sales"),
        exact.total_or_zero("vendor_refunds").alias("refunds"),
        count("*").alias("vendor_count"),
        count_if("is_high_risk").alias("high_risk_vendor_count_refund_rate_20pct_plus"),
        min_by(summary_struct, "refund_rank").alias("highest_return_rate_vendor"),
        min_by(summary_struct, struct("refund_to_sales_pct", "refund_rank")).alias(
            "lowest_return_rate_vendor"
        ),
        _collect_sorted(detail_struct, ["refund_rank"], where="refund_rank <= 5").alias(
            "top_5_highest_return_rate_vendors"
        ),
    )
    refund_rate = exact.safe_percent("refunds", f"greatest(sales, {_SALES_EPSILON})")
    return totals.select(
        exact.round_for_display("sales").alias("total_vendor_sales"),
        exact.round_for_display("refunds").alias("total_vendor_refunds"),
        exact.round_for_display(refund_rate).alias("portfolio_refund_rate_pct"),
        "*",
    ).drop("sales", "refunds")


def slow_inventory_payload(product_monthly: DataFrame) -> DataFrame:
    """Return one row with total and regional slow-inventory exposure and the ten slowest movers."""
    products = slow_moving_products(
        product_totals(product_monthly).drop("region_product_orders")
    )
    regions = slow_stock_by_region(products)
    top_exposure_struct = _payload_struct(
        regions, "region_name", "slow_sales", "slow_count"
    )
    breakdown_struct = _payload_struct(
        regions, "region_name", "slow_count", "slow_sales", "slow_qty"
    )
    exposure_df = regions.agg(
        expr("coalesce(sum(slow_count), 0) AS slow_moving_product_region_pairs"),
        _rounded_total("slow_sales").alias("slow_moving_sales_exposure"),
        _rounded_total("slow_qty").alias("slow_moving_quantity_exposure"),
        min_by(top_exposure_struct, "exposure_rank").alias(
            "highest_slow_inventory_region"
        ),
        _collect_sorted(breakdown_struct, ["exposure_rank"]).alias(
            "region_slow_inventory_breakdown"
        ),
    )
    order = ["region_product_sales", "region_name", "product_id"]
    slowest_products = products.filter("slow_moving_flag").orderBy(*order).limit(10)
    product_struct = _payload_struct(
        slowest_products,
        "region_name",
        "product_id",
        "region_product_sales",
        "region_product_qty",
    ).withField("sales_pct_rank_low", exact.round_for_display("sales_pct_rank_low", 4))
    sample_df = slowest_products.agg(
        _collect_sorted(product_struct, order).alias("sample_slow_products_top_10")
    )
    return cross_join_single_rows(exposure_df, sample_df)


def revenue_snapshot(monthly_revenue: DataFrame) -> DataFrame:
    """Return one row with sales, profit, the region with the top sales month, and a JSON payload."""
    sort_key = struct(-col("total_sales"), "region_key")
    kpis = monthly_revenue.agg(
        F.round(exact.total("total_sales"), 2).alias("total_sales"),
        F.round(exact.total("total_profit"), 2).alias("total_profit"),
        min_by("region_name", sort_key).alias("top_region"),
    )
    return kpis.withColumn("payload", payload_json(kpis))


def vendor_snapshot(vendor_rates: DataFrame) -> DataFrame:
    """Return one row with the refund rate, high-risk vendor count, worst vendor and a JSON payload."""
    rank_if_rate_not_null = expr(
        "if(refund_to_sales_pct IS NOT NULL, refund_rank, NULL)"
    )
    kpis = (
        vendor_refund_ranking(vendor_rates)
        .agg(
            exact.total("vendor_gross_sales").alias("sales"),
            exact.total("vendor_refunds").alias("refunds"),
            count_if("is_high_risk").alias("high_risk_vendor_count_20pct_plus"),
            min_by("vendor_name", rank_if_rate_not_null).alias("worst_vendor_name"),
            F.round(F.max("refund_to_sales_pct"), 2).alias(
                "worst_vendor_refund_rate_pct"
            ),
        )
        .select(
            F.round(exact.safe_percent("refunds", "sales"), 2).alias(
                "portfolio_refund_rate_pct"
            ),
            "*",
        )
        .drop("sales", "refunds")
    )
    return kpis.withColumn("payload", payload_json(kpis))


def payload_json(payload: DataFrame) -> Column:
    """Serialize a payload row to JSON, casting amounts to decimal to avoid scientific notation."""
    amount_type_pattern = r"(?<!sales_pct_rank_low):double"
    schema_ddl = re.sub(
        amount_type_pattern, ":decimal(38,2)", payload.schema.simpleString()
    )
    return to_json_with_nulls(struct(*payload.columns).try_cast(schema_ddl))


def _rounded_total(col_name: str) -> Column:
    return exact.round_for_display(exact.total(col_name))


def _payload_struct(df: DataFrame, *names: str) -> Column:
    """Build a payload struct from the given columns, rounding doubles for display.

    The cast makes the fields nullable, which is required to convert a null struct to Arrow.
    """
    dtypes = dict(df.dtypes)
    fields = [
        exact.round_for_display(name) if dtypes[name] == "double" else name
        for name in names
    ]
    fields_ddl = ", ".join(f"{name}: {dtypes[name]}" for name in names)
    return struct(*fields).cast(f"struct<{fields_ddl}>")


def _collect_sorted(
    entry: Column, order: Sequence[Column | str], where: str = "true"
) -> Column:
    """Collect ``entry`` from a small group into an array, by ascending ``order`` with nulls first."""
    sortable_entry = when(expr(where), struct(*order, entry.alias("entry")))
    return sort_array(collect_list(sortable_entry))["entry"]
