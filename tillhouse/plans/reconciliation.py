"""Reconciliation of regional source data against the fact tables."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from tillhouse.functions import exact
from tillhouse.operators.frames import create_local_dataframe, union_by_name
from tillhouse.operators.joins import lookup_join
from tillhouse.plans import star
from tillhouse.plans.silver import STRICT_QUANTITY_RULE
from tillhouse.sources.warehouse import Tables

OUTCOMES = ("rejected", "no_order", "no_customer", "loaded")


def join_outcomes(
    staged_lines: DataFrame,
    staged_returns: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Aggregate order lines and returns by outcome: rejected, dropped as an orphan, or loaded.

    The fact tables are never built. Row counts are multiplied by each order id's join fan-out
    (fact rows per event), so duplicate orders and customers do not cause a row explosion.
    """
    registrations = customers.groupBy("customer_id").agg(
        count("*").alias("registrations")
    )
    fan_out = (
        lookup_join(orders, registrations, ["customer_id"], "left")
        .groupBy("order_id")
        .agg(expr("coalesce(sum(registrations), 0) AS fan_out"))
    )
    sources = {
        "transactions": (staged_lines, "sales_amount"),
        "returns": (staged_returns, "refund_amount"),
    }
    events = union_by_name(
        staged.groupBy("order_id", expr("failure_reasons != '' AS is_rejected"))
        .agg(count("*").alias("row_count"), exact.total(amount_col).alias("amount"))
        .withColumn("entity", lit(entity))
        for entity, (staged, amount_col) in sources.items()
    )
    outcome = (
        when(col("is_rejected"), "rejected")
        .when(expr("fan_out IS NULL"), "no_order")
        .when(expr("fan_out = 0"), "no_customer")
        .otherwise("loaded")
    )
    classified_events = events.join(fan_out, "order_id", "left").withColumn(
        "outcome", outcome
    )
    all_outcomes = create_local_dataframe(
        orders.sparkSession, product(sources, OUTCOMES), "entity string, outcome string"
    )
    return (
        union_by_name([classified_events, all_outcomes])
        .groupBy("entity", "outcome")
        .agg(
            expr("coalesce(sum(row_count), 0) AS row_count"),
            exact.total_or_zero("amount").alias("amount"),
            expr(
                "coalesce(sum(if(is_rejected, 0, row_count * fan_out)), 0) AS fact_rows"
            ),
        )
    )


def repeated_fact_keys(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Find duplicate content keys in the fact tables and the excess amount they add to totals."""
    facts = {
        "fact_sales": (sales, "sales_line_key", "sales_amount"),
        "fact_return": (returns, "return_key", "refund_amount"),
    }
    return union_by_name(
        df.groupBy(col(key).alias("fact_key"))
        .agg(
            F.min("order_id").alias("order_id"),
            count("*").alias("row_count"),
            (exact.total(amount_col) - F.max(amount_col)).alias("excess_amount"),
        )
        .filter("row_count > 1")
        .select(lit(name).alias("fact_name"), "*")
        for name, (df, key, amount_col) in facts.items()
    )


def strict_quantity_impact(sales: DataFrame) -> DataFrame:
    """Compare monthly line counts and sales with and without the strict quantity rule.

    The rule only uses a column retained in the fact table, so one pass computes both variants.
    """
    pass_condition = STRICT_QUANTITY_RULE.passes_when
    return sales.groupBy("year_month").agg(
        count("*").alias("default_lines"),
        exact.total("sales_amount").alias("default_sales"),
        count_if(expr(pass_condition)).alias("strict_lines"),
        exact.total_or_zero("sales_amount", where=pass_condition).alias("strict_sales"),
    )


def restatement(existing: Tables, incoming: Tables) -> DataFrame:
    """Return monthly regional sales changed by adding ``incoming`` silver rows to ``existing``.

    A fact row already existed if its line, order and customer all did, so a single join yields
    both the previous and the updated totals.
    """
    transactions, orders, customers = (
        union_by_name(
            tables.read(name).withColumn("is_new", lit(tables is incoming))
            for tables in (existing, incoming)
        )
        for name in ("silver_transactions", "silver_orders", "silver_customers")
    )
    return (
        star.sales_lines(
            transactions, star.customer_orders(orders, customers, arrival="is_new")
        )
        .withColumn("was_known", expr("NOT (is_new OR context_arrival)"))
        .groupBy("year_month", "region_key")
        .agg(
            count_if("was_known").alias("lines_before"),
            count("*").alias("lines_after"),
            exact.total_or_zero("sales_amount", where="was_known").alias(
                "sales_before"
            ),
            exact.total_or_zero("sales_amount").alias("sales_after"),
        )
        .filter("lines_after != lines_before")
        .withColumn("is_restated", expr("lines_before > 0"))
    )
