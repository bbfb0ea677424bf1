"""Column cleaning expressions for each source feed.

Every function maps output column names to expressions over the bronze columns. The expressions
do not depend on any data, so they are built once and shared by all plans.
"""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lower, trim, when

from tillhouse.functions import codes, numbers, times
from tillhouse.functions.text import is_blank

ColumnMapping = Mapping[str, Column]

MISSING_EMAIL = "missing_email"

# One regional source system swaps the "city" and "state" columns.
SWAPPED_ADDRESS_FILES = "customers_4"

# Regional column aliases for each field. The first non-null value is used, even if it is empty.
CUSTOMER_ALIASES = {
    "customer_id": ("customer_id", "customerid", "cust_id", "customer_identifier"),
    "customer_email": ("customer_email", "email_address"),
    "customer_name": ("customer_name", "full_name"),
}
RETURN_ALIASES = {
    "order_id": ("orderid", "order_id"),
    "return_reason": ("reason", "return_reason"),
    "refund_amount": ("amount", "refund_amount"),
    "return_date": ("date_of_return", "return_date"),
    "return_status": ("status", "return_status"),
}


def coalesce_aliases(aliases: Mapping[str, tuple[str, ...]]) -> ColumnMapping:
    """Map each field to the first non-null value among its regional column aliases."""
    return {field: coalesce(*names) for field, names in aliases.items()}


def _passthrough_columns(*names: str) -> ColumnMapping:
    return {name: col(name) for name in names}


@cache
def customers() -> ColumnMapping:
    """Coalesce aliases, normalize codes, fix swapped addresses and default missing emails."""
    raw_columns = coalesce_aliases(CUSTOMER_ALIASES)
    is_email_missing = is_blank(raw_columns["customer_email"])
    is_address_swapped = lower("source_file").contains(SWAPPED_ADDRESS_FILES)
    return {
        "customer_id": trim(raw_columns["customer_id"]),
        "customer_email": when(is_email_missing, MISSING_EMAIL).otherwise(
            trim(raw_columns["customer_email"])
        ),
        "customer_name": raw_columns["customer_name"],
        "segment": codes.normalize_code(col("segment"), codes.SEGMENT_ALIASES),
        "country": col("country"),
        "city": when(is_address_swapped, col("state")).otherwise(col("city")),
        "state": when(is_address_swapped, col("city")).otherwise(col("state")),
        "postal_code": col("postal_code"),
        "region": codes.normalize_code(col("region"), codes.REGION_ALIASES),
        "email_missing_flag": is_email_missing,
    }


@cache
def order_milestones() -> ColumnMapping:
    """Parse the five order timestamps and derive flags and statuses from null values.

    A delay flag means the timestamp is missing, not that the event was late.
    """
    purchased_at = times.timestamp(col("order_purchase_date"))
    approved_at = times.timestamp(col("order_approved_at"))
    picked_up_at = times.timestamp(col("order_delivered_carrier_date"))
    delivered_at = times.timestamp(col("order_delivered_customer_date"))
    return {
        "order_purchase_date": purchased_at,
        "order_approved_at": coalesce(approved_at, purchased_at),
        "order_delivered_carrier_date": picked_up_at,
        "order_delivered_customer_date": delivered_at,
        "order_estimated_delivery_date": times.timestamp(
            col("order_estimated_delivery_date")
        ),
        "auto_approved_flag": approved_at.isNull(),
        "carrier_delay_flag": picked_up_at.isNull(),
        "customer_delay_flag": delivered_at.isNull(),
        "carrier_fulfillment_status": when(
            picked_up_at.isNull(), "Not picked"
        ).otherwise("Picked up / in transit"),
        "customer_delivery_status": when(
            delivered_at.isNull(), "Not delivered"
        ).otherwise("Delivered"),
    }


@cache
def orders() -> ColumnMapping:
    """Pass through IDs and status, normalize the ship mode and add the order milestones."""
    return {
        **_passthrough_columns("order_id", "customer_id", "vendor_id"),
        "ship_mode": codes.ship_mode(col("ship_mode")),
        **_passthrough_columns("order_status"),
        **order_milestones(),
    }


@cache
def line_amounts() -> ColumnMapping:
    """Parse the numeric columns of an order line. Unparseable profit is flagged as missing."""
    profit = numbers.number(col("profit"))
    return {
        "sales_amount": numbers.money(col("sales")),
        "quantity": numbers.number(col("quantity")),
        "discount": numbers.rate(col("discount")),
        "profit": profit,
        "profit_missing_flag": profit.isNull(),
    }


@cache
def transactions() -> ColumnMapping:
    """Pass through IDs and payment details, and parse the line amounts."""
    return {
        **_passthrough_columns("order_id", "product_id"),
        **line_amounts(),
        **_passthrough_columns("payment_type", "payment_installments"),
    }


@cache
def returns() -> ColumnMapping:
    """Unify the two regional schemas, parse the amount and date, and normalize the status."""
    raw_columns = coalesce_aliases(RETURN_ALIASES)
    return {
        "order_id": raw_columns["order_id"],
        "return_reason": raw_columns["return_reason"],
        "refund_amount": numbers.money(raw_columns["refund_amount"]),
        "return_date": times.date(raw_columns["return_date"]),
        "return_status": codes.normalize_code(
            raw_columns["return_status"], codes.RETURN_STATUS_ALIASES
        ),
    }


@cache
def products() -> ColumnMapping:
    """Pass through the two required product columns."""
    return _passthrough_columns("product_id", "product_name")


@cache
def vendors() -> ColumnMapping:
    """Trim complete vendor records, leaving incomplete ones unchanged for remediation."""
    is_incomplete = is_blank("vendor_id") | is_blank("vendor_name")
    return {
        name: when(is_incomplete, col(name)).otherwise(trim(name))
        for name in ("vendor_id", "vendor_name")
    }
