"""Return-fraud scoring: applies weighted rules to each customer's return behaviour."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    lower,
    trim,
    when,
)

from tillhouse.functions import exact
from tillhouse.functions.text import is_blank
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.cleaning import MISSING_EMAIL

IDENTITY_COLUMNS = (
    "customer_id",
    "customer_name",
    "customer_email",
    "customer_segment",
    "region_name",
)
PROFILE_MEASURES = (
    "total_returns",
    "total_return_value",
    "avg_return_value",
    "rejected_returns",
    "approved_returns",
    "rejected_ratio",
    "unmatched_returns",
    "unmatched_ratio",
    "distinct_return_regions",
)


@dataclass(frozen=True)
class RiskRule:
    """A weighted fraud rule: a 0/1 indicator ``column``, report ``name`` and SQL ``condition``."""

    column: str
    name: str
    weight: int
    condition: str


# The weights add up to 100.
RISK_RULES = (
    RiskRule(
        "r0_no_matching_order", "R0_no_matching_order", 25, "unmatched_returns >= 1"
    ),
    RiskRule("r1_high_return_count", "R1_high_return_count", 15, "total_returns >= 4"),
    RiskRule(
        "r2_high_total_value",
        "R2_high_total_return_value",
        15,
        "total_return_value >= 1000",
    ),
    RiskRule("r3_high_avg_refund", "R3_high_avg_refund", 10, "avg_return_value >= 200"),
    RiskRule(
        "r4_high_rejected_ratio",
        "R4_high_rejected_ratio",
        10,
        "rejected_ratio >= 0.5 AND total_returns >= 4",
    ),
    RiskRule(
        "r5_cross_region", "R5_cross_region_returns", 10, "distinct_return_regions >= 3"
    ),
    RiskRule(
        "r6_repeat_reason",
        "R6_repeated_return_reason",
        15,
        "top_reason_share >= 0.7 AND total_returns >= 5",
    ),
)
FLAG_THRESHOLD = 40


def return_sales_match(
    returns: DataFrame, customers: DataFrame, sales: DataFrame
) -> DataFrame:
    """Join each return to all its customer's registrations and flag whether its order has sales."""
    return (
        _match_returns_to_sales(returns, sales)
        .join(customers.select(*IDENTITY_COLUMNS), "customer_id")
        .select(
            "order_id",
            *IDENTITY_COLUMNS,
            "region_key",
            "refund_amount",
            "return_status_norm",
            "return_reason_norm",
            "order_found",
        )
    )


def return_profiles(
    returns: DataFrame, customers: DataFrame, sales: DataFrame
) -> DataFrame:
    """Compute the measures and top reason of ``return_sales_match`` per customer identity.

    Avoids the many-to-many join: returns are aggregated to one row per customer id and then
    scaled by the registration count, so the cost stays linear even for a customer with many
    returns and many registrations.
    """
    count_cols = ("returns", "rejected", "approved", "unmatched")
    customer_stats = (
        _match_returns_to_sales(returns, sales)
        .groupBy("customer_id", "return_reason_norm")
        .agg(
            count("*").alias("returns"),
            expr("count_if(return_status_norm = 'rejected') AS rejected"),
            expr("count_if(return_status_norm = 'approved') AS approved"),
            expr("count_if(NOT order_found) AS unmatched"),
            exact.total("refund_amount").alias("refunds"),
            bit_or(_region_bit()).alias("regions"),
        )
        .groupBy("customer_id")
        .agg(
            *[F.sum(name).alias(name) for name in count_cols],
            exact.total_or_zero("refunds").alias("refunds"),
            bit_or("regions").alias("regions"),
            *_top_reason(),
        )
    )
    identities = customers.groupBy(*IDENTITY_COLUMNS).agg(count("*").alias("copies"))
    customer_stats = customer_stats.join(_registration_counts(customers), "customer_id")
    return lookup_join(identities, customer_stats, ["customer_id"], "inner").select(
        *IDENTITY_COLUMNS,
        expr("returns * copies AS total_returns"),
        exact.round_for_display(exact.multiply("refunds", "copies")).alias(
            "total_return_value"
        ),
        exact.round_for_display(exact.safe_ratio("refunds", "returns")).alias(
            "avg_return_value"
        ),
        expr("rejected * copies AS rejected_returns"),
        expr("approved * copies AS approved_returns"),
        expr("rejected / returns AS rejected_ratio"),
        expr("unmatched * copies AS unmatched_returns"),
        expr("unmatched / returns AS unmatched_ratio"),
        bit_count("regions").cast("bigint").alias("distinct_return_regions"),
        "top_return_reason",
        expr("(top_returns * registrations) / (returns * copies) AS top_reason_share"),
    )


def dominant_return_reason(returns: DataFrame, customers: DataFrame) -> DataFrame:
    """Find each customer id's most frequent return reason, counting returns once per registration."""
    return (
        returns.groupBy("customer_id", _normalised("return_reason"))
        .agg(count("*").alias("returns"))
        .groupBy("customer_id")
        .agg(F.sum("returns").alias("returns"), *_top_reason())
        .join(_registration_counts(customers), "customer_id")
        .selectExpr(
            "customer_id",
            "top_return_reason",
            "top_returns * registrations AS top_reason_count",
            "returns * registrations AS return_rows",
        )
    )


def score(
    profiles: DataFrame,
    rules: Sequence[RiskRule] = RISK_RULES,
    flag_threshold: int = FLAG_THRESHOLD,
) -> DataFrame:
    """Add each rule's indicator, ``anomaly_score``, ``rules_violated`` and ``is_flagged``."""
    indicators = {rule.column: expr(f"if({rule.condition}, 1, 0)") for rule in rules}
    anomaly_score = " + ".join(f"{rule.column} * {rule.weight}" for rule in rules)
    violated_rules = [when(expr(f"{rule.column} = 1"), rule.name) for rule in rules]
    return profiles.withColumns(indicators).withColumns(
        {
            "anomaly_score": expr(anomaly_score),
            "rules_violated": concat_ws(";", *violated_rules),
            "is_flagged": expr(f"{anomaly_score} >= {flag_threshold}"),
        }
    )


def linked_accounts(customers: DataFrame, returns: DataFrame) -> DataFrame:
    """Find accounts linked by shared contact details, each with its group's return totals."""
    groups = connected_components(_build_contact_edges(customers)).selectExpr(
        "node AS customer_id", "component AS group_id"
    )
    customer_returns = returns.groupBy("customer_id").agg(
        count("*").alias("returns"),
        exact.total("refund_amount").alias("refunds"),
        bit_or(_region_bit()).alias("regions"),
    )
    totals = (
        groups.join(customer_returns, "customer_id", "left")
        .groupBy("group_id")
        .agg(
            count("*").alias("group_size"),
            expr("coalesce(sum(returns), 0) AS group_returns"),
            exact.total_or_zero("refunds").alias("group_refunds"),
            expr("bigint(coalesce(bit_count(bit_or(regions)), 0)) AS group_regions"),
        )
    )
    return lookup_join(groups, totals, ["group_id"], "inner").select(
        "customer_id", *totals.columns
    )


def _build_contact_edges(customers: DataFrame) -> DataFrame:
    """Link each account to the lowest customer id with the same email, or name and postcode.

    This gives the same connected components as linking all pairs, with one edge per account and
    contact, even for a placeholder email shared by millions of accounts.
    """
    email = when(
        lower("customer_email") != MISSING_EMAIL, array(lower("customer_email"))
    )
    address = when(
        ~is_blank("customer_name") & ~is_blank("postal_code"),
        array("customer_name", "postal_code"),
    )
    contacts = customers.select(
        "customer_id", explode(array(email, address)).alias("contact")
    ).filter("contact IS NOT NULL")
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(
            F.min("customer_id").alias("first_id"),
            F.max("customer_id").alias("last_id"),
        )
        .filter("first_id != last_id")
    )
    return lookup_join(contacts, shared_contacts, ["contact"], "inner").select(
        "customer_id", "first_id"
    )


def _match_returns_to_sales(returns: DataFrame, sales: DataFrame) -> DataFrame:
    orders_with_sales = (
        sales.select("order_id").distinct().withColumn("is_sold", lit(True))
    )
    return lookup_join(returns, orders_with_sales, ["order_id"], "left").select(
        "order_id",
        "customer_id",
        "region_key",
        "refund_amount",
        _normalised("return_status"),
        _normalised("return_reason"),
        expr("is_sold IS NOT NULL AS order_found"),
    )


def _normalised(name: str) -> Column:
    return lower(trim(name)).alias(f"{name}_norm")


def _registration_counts(customers: DataFrame) -> DataFrame:
    return customers.groupBy("customer_id").agg(count("*").alias("registrations"))


def _region_bit() -> Column:
    """Map each of the six region keys to a distinct bit, so region sets merge with bitwise OR."""
    return expr("shiftleft(1L, least(region_key, 62))")


def _top_reason() -> list[Column]:
    """Return aggregate expressions for the most frequent reason and its count.

    Expects one row per reason. Ties are broken alphabetically.
    """
    top_reason = expr("min(struct(-returns, return_reason_norm)).return_reason_norm")
    return [
        top_reason.alias("top_return_reason"),
        F.max("returns").alias("top_returns"),
    ]
