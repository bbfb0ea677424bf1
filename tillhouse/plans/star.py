"""Star schema: five dimension tables and two fact tables, built from validated silver rows.

Rows are not deduplicated. Duplicate orders or customers fan out the fact rows, and identical
order lines share a key; ``tillhouse.plans.reconciliation`` measures the impact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    concat_ws,
    date_format,
    expr,
    greatest,
    lit,
    month,
    quarter,
    sha2,
    year,
)

from tillhouse.functions import codes, exact, numbers, times
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.feeds import LINEAGE_COLUMNS


def dim_region(customers: DataFrame) -> DataFrame:
    """Build the region dimension with one row per region key in use (at most six).

    Unmapped regions share a key, labelled with the name that sorts first.
    """
    return (
        customers.filter("region != ''")
        .groupBy(codes.region_key(F.col("region")).alias("region_key"))
        .agg(F.min("region").alias("region_name"))
    )


def dim_date(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Build the date dimension from the distinct order and return dates."""
    date_col = F.col("calendar_date")
    return (
        orders.select(times.utc_date("order_purchase_date").alias("calendar_date"))
        .union(returns.select("return_date"))
        .distinct()
        .withColumns(
            {
                "date_key": times.date_key(date_col),
                "year": year(date_col),
                "quarter": quarter(date_col),
                "month": month(date_col),
                "month_name": date_format(date_col, "MMMM"),
                "year_month": times.year_month(date_col),
            }
        )
    )


def dim_customer(customers: DataFrame, *further_columns: str) -> DataFrame:
    """Build the customer dimension, adding a region key to each valid customer record."""
    return customers.select(
        "customer_id",
        "customer_email",
        "customer_name",
        F.col("segment").alias("customer_segment"),
        F.col("region").alias("region_name"),
        codes.region_key(F.col("region")).alias("region_key"),
        "country",
        "city",
        "state",
        "postal_code",
        *further_columns,
    )


def dim_product(products: DataFrame) -> DataFrame:
    """Build the product dimension, keeping all attributes and dropping lineage columns."""
    return products.drop(*LINEAGE_COLUMNS, "loaded_at")


def dim_vendor(vendors: DataFrame) -> DataFrame:
    """Build the vendor dimension from valid vendor records."""
    return vendors.select("vendor_id", "vendor_name")


def customer_orders(
    orders: DataFrame, customers: DataFrame, arrival: str = "ingested_at"
) -> DataFrame:
    """Join orders to all matching customer records to build the context that enriches facts.

    ``context_arrival`` is the later of the two ``arrival`` timestamps. Orders are joined to
    customers first so that the larger order lines table is shuffled only once. No join hints are
    used: Spark broadcasts a side it measures as small and splits skewed customer or order keys.
    """
    customer_attrs_df = customers.select(
        "customer_id",
        F.col("segment").alias("customer_segment"),
        codes.region_key(F.col("region")).alias("region_key"),
        F.col(arrival).alias("customer_arrival"),
    )
    return orders.join(customer_attrs_df, "customer_id").select(
        "order_id",
        times.utc_date("order_purchase_date").alias("order_date"),
        "customer_id",
        "customer_segment",
        "vendor_id",
        "region_key",
        greatest(arrival, "customer_arrival").alias("context_arrival"),
    )


def sales_lines(transactions: DataFrame, context: DataFrame) -> DataFrame:
    """Join order lines to ``customer_orders`` and add ``year_month``, dropping unmatched lines."""
    return transactions.join(context, "order_id").withColumn(
        "year_month", times.year_month(F.col("order_date"))
    )


def fact_sales(transactions: DataFrame, context: DataFrame) -> DataFrame:
    """Build the sales fact with one row per order line and matching ``customer_orders`` row."""
    zero = lit(0.0)
    measures = (F.col("sales_amount"), F.col("quantity"), coalesce("profit", zero))
    key = content_key("order_id", "product_id", *map(numbers.shortest_text, measures))
    return sales_lines(transactions, context).select(
        key.alias("sales_line_key"),
        "order_id",
        "order_date",
        times.date_key("order_date").alias("date_key"),
        "year_month",
        "customer_id",
        "customer_segment",
        "product_id",
        "vendor_id",
        "region_key",
        "sales_amount",
        "quantity",
        "profit",
        "profit_missing_flag",
        F.col("discount").alias("discount_rate"),
        coalesce(expr("sales_amount * discount"), zero).alias("discount_amount"),
    )


def order_sales(transactions: DataFrame, context: DataFrame) -> DataFrame:
    """Build the sales fact at order grain, for plans that do not need product detail.

    Totals and distinct orders match ``fact_sales``. Lines are pre-aggregated before the shuffle,
    so even a very large order shuffles only one row per task.
    """
    totals_df = transactions.groupBy("order_id").agg(
        *[
            exact.total(name).alias(name)
            for name in ("sales_amount", "quantity", "profit")
        ]
    )
    joined_df = lookup_join(context, totals_df, ["order_id"], "inner")
    return joined_df.drop("context_arrival").withColumn(
        "year_month", times.year_month(F.col("order_date"))
    )


def fact_return(returns: DataFrame, context: DataFrame) -> DataFrame:
    """Build the return fact with one row per return and matching ``customer_orders`` row."""
    amount = numbers.shortest_text(F.col("refund_amount"))
    key = content_key("order_id", amount, "return_date", "return_status")
    return returns.join(context, "order_id").select(
        key.alias("return_key"),
        "order_id",
        "return_reason",
        "refund_amount",
        "return_date",
        times.date_key("return_date").alias("return_date_key"),
        "return_status",
        "vendor_id",
        "customer_id",
        "region_key",
    )


def content_key(*cols: Column | str) -> Column:
    """Return the SHA-256 hash of the non-null values, cast to strings and joined with ``|``."""
    string_cols = [
        (F.col(col) if isinstance(col, str) else col).cast("string") for col in cols
    ]
    return sha2(concat_ws("|", *string_cols), 256)


def with_region_name(df: DataFrame, regions: DataFrame, how: str = "left") -> DataFrame:
    """Add ``region_name`` with a broadcast join, since the dimension has at most six rows."""
    return df.join(broadcast(regions), "region_key", how)
