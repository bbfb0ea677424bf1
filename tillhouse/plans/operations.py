"""Supply planning metrics: regional assortment gaps and vendor delivery performance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    inline,
    size,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from tillhouse.functions import exact, times
from tillhouse.operators import ranking

_FULFILMENT_KEYS = ("vendor_id", "ship_mode", "year_month")
_SECONDS_PER_HOUR = 3600


def assortment_gaps(
    sales: DataFrame, products: DataFrame, regions: DataFrame
) -> DataFrame:
    """Find the regions where each catalogue product has never sold, with its sales elsewhere.

    ``gap_rank`` ranks a region's gaps by sales elsewhere, highest first. The region dimension has
    at most six rows, so each product is simply exploded into the regions where it has no sales.
    """
    product_sales = sales.groupBy("product_id").agg(
        collect_set("region_key").alias("sold_in"),
        exact.total("sales_amount").alias("sales_elsewhere"),
        exact.total("quantity").alias("quantity_elsewhere"),
        F.max("order_date").alias("last_sold_date"),
    )
    all_regions = regions.agg(
        collect_list(struct("region_key", "region_name"))
    ).scalar()
    gaps = (
        products.groupBy("product_id")
        .agg(F.min("product_name").alias("product_name"))
        .join(product_sales, "product_id", "left")
        .withColumns({"sold_in": coalesce("sold_in", array()), "regions": all_regions})
        .select("*", inline("regions"))
        .filter("NOT array_contains(sold_in, region_key)")
        .select(
            "region_key",
            "product_id",
            "region_name",
            "product_name",
            size("sold_in").cast("bigint").alias("selling_regions"),
            "sales_elsewhere",
            "quantity_elsewhere",
            "last_sold_date",
        )
        .fillna(0.0, ["sales_elsewhere", "quantity_elsewhere"])
    )
    sort_order = [desc("sales_elsewhere"), "product_id"]
    return ranking.with_row_number(gaps, ["region_key"], sort_order, "gap_rank")


def delivery_performance(orders: DataFrame) -> DataFrame:
    """Report missed milestones, lead times and late deliveries by vendor, ship mode and purchase month.

    The median and 90th percentile are observed lead times, not interpolated. They come from a
    histogram with one-second buckets, so the sort does not scale with a vendor's order count.
    """
    purchased_at = col("order_purchase_date")
    delivered_at = col("order_delivered_customer_date")
    has_lead_time = delivered_at >= purchased_at
    is_late = times.utc_date(delivered_at) > times.utc_date(
        "order_estimated_delivery_date"
    )
    counts = {
        "order_rows": F.count("*"),
        "not_picked_count": count_if("carrier_delay_flag"),
        "not_delivered_count": count_if("customer_delay_flag"),
        "timed_count": count_if(has_lead_time),
        "promised_count": count_if(has_lead_time & is_late.isNotNull()),
        "late_count": count_if(has_lead_time & is_late),
    }
    histogram = (
        orders.withColumn("year_month", times.year_month(times.utc_date(purchased_at)))
        .withColumn(
            "seconds",
            when(
                has_lead_time, unix_seconds(delivered_at) - unix_seconds(purchased_at)
            ),
        )
        .groupBy(*_FULFILMENT_KEYS, "seconds")
        .agg(*[count.alias(name) for name, count in counts.items()])
    )
    window = Window.partitionBy(*_FULFILMENT_KEYS)
    cumulative_counts = histogram.withColumns(
        {
            "up_to_here": F.sum("timed_count").over(window.orderBy("seconds")),
            "all_timed": F.sum("timed_count").over(window),
        }
    )

    def sum_column(name: str) -> Column:
        return F.sum(name).alias(name)

    def percentile_hours(decile: int) -> Column:
        reaches_decile = 10 * col("up_to_here") >= decile * col("all_timed")
        return F.min(when(reaches_decile, col("seconds"))) / _SECONDS_PER_HOUR

    total_seconds = F.sum(col("seconds") * col("timed_count"))
    return cumulative_counts.groupBy(*_FULFILMENT_KEYS).agg(
        *map(
            sum_column,
            ("order_rows", "not_picked_count", "not_delivered_count", "timed_count"),
        ),
        try_divide(total_seconds, F.sum("timed_count") * _SECONDS_PER_HOUR).alias(
            "mean_hours"
        ),
        percentile_hours(5).alias("median_hours"),
        percentile_hours(9).alias("p90_hours"),
        *map(sum_column, ("promised_count", "late_count")),
        try_divide(F.sum("late_count"), F.sum("promised_count")).alias("late_rate"),
    )
