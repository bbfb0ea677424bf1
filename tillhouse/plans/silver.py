"""Silver layer: clean and validate bronze rows, then split them into valid and quarantined rows.

Conforming is a projection and a filter, so it needs no shuffle and runs unchanged on streams.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.functions import codes
from tillhouse.functions.text import quoted
from tillhouse.operators import rules
from tillhouse.operators.frames import with_columns_no_pushdown
from tillhouse.operators.rules import Rule
from tillhouse.plans import cleaning
from tillhouse.sources.feeds import FEEDS, LINEAGE_COLUMNS, data_columns, ensure_columns

_VENDOR_ID_PATTERN = r"r'\AVEN[0-9]{2}\z'"

# Column names reserved by this layer. Pass-through columns that collide with them are renamed.
_METADATA_COLUMNS = ("raw_record", "failure_reasons", "loaded_at", "evaluated_at")


@dataclass(frozen=True)
class Entity:
    """Cleaning and validation configuration for one feed.

    Rows that fail ``rules`` are rejected. ``expectations`` only produce metrics on accepted rows.
    ``parsed`` lists the expensive columns that the rules reference. With ``open_schema``, bronze
    columns not listed in ``columns`` are passed through.
    """

    name: str
    id_column: str
    columns: Callable[[], cleaning.ColumnMapping]
    rules: tuple[Rule, ...]
    expectations: Mapping[str, str]
    parsed: tuple[str, ...] = ()
    open_schema: bool = False

    @property
    def bronze_table(self) -> str:
        return FEEDS[self.name].bronze_table

    @property
    def silver_table(self) -> str:
        return f"silver_{self.name}"

    @property
    def quarantine_table(self) -> str:
        return f"quarantine_{self.name}"


CUSTOMERS = Entity(
    name="customers",
    id_column="customer_id",
    columns=cleaning.customers,
    rules=(
        Rule.not_blank("null_customer_id", "customer_id"),
        Rule.not_null("Not_valid_segment_or_null", "segment"),
        Rule("non_us_country", "country", "trim(country) != 'United States'"),
    ),
    expectations={"valid_customer_id": "customer_id IS NOT NULL"},
)

ORDERS = Entity(
    name="orders",
    id_column="order_id",
    columns=cleaning.orders,
    rules=(
        Rule.not_blank("null_order_id", "order_id"),
        Rule.not_blank("null_customer_id", "customer_id"),
        Rule.not_null("unparseable_order_purchase_date", "order_purchase_date"),
        Rule.not_null("null_ship_mode", "ship_mode"),
        Rule.not_blank("null_vendor_id", "vendor_id"),
        Rule(
            "invalid_vendor_id",
            "vendor_id",
            f"trim(vendor_id) NOT RLIKE {_VENDOR_ID_PATTERN}",
        ),
    ),
    expectations={
        "valid_order_id": "order_id IS NOT NULL",
        "valid_customer_id": "customer_id IS NOT NULL",
        "valid_purchase_date": "order_purchase_date IS NOT NULL",
        "valid_vendor_id": f"vendor_id RLIKE {_VENDOR_ID_PATTERN}",
    },
    parsed=("order_purchase_date", "ship_mode"),
)

TRANSACTIONS = Entity(
    name="transactions",
    id_column="order_id",
    columns=cleaning.transactions,
    rules=(
        Rule.not_blank("null_order_id", "order_id"),
        Rule.not_blank("null_product_id", "product_id"),
        Rule.not_null("unparseable_sales", "sales_amount"),
        Rule.not_null("null_quantity", "quantity"),
        Rule.not_null("null_payment_type", "payment_type"),
        Rule("negative_sales", "sales_amount", "sales_amount < 0"),
    ),
    expectations={
        "valid_order_id": "order_id IS NOT NULL",
        "valid_product_id": "product_id IS NOT NULL",
    },
    parsed=("sales_amount", "quantity"),
)

RETURNS = Entity(
    name="returns",
    id_column="order_id",
    columns=cleaning.returns,
    rules=(
        Rule(
            "null_order_id_or_not_valid",
            "order_id",
            "coalesce(trim(order_id), '') = '' OR order_id = '?'",
        ),
        Rule.not_null("unparseable_return_date", "return_date"),
        Rule.not_null("null_refund_amount_or_not_valid", "refund_amount"),
        Rule(
            "null_return_reason_or_not_valid",
            "return_reason",
            "return_reason IS NULL OR return_reason = '?'",
        ),
        Rule(
            "invalid_return_status",
            "return_status",
            f"return_status NOT IN {tuple(codes.RETURN_STATUS_ALIASES)}",
        ),
    ),
    expectations={
        "valid_order_id": "order_id IS NOT NULL",
        "valid_refund_amount": "refund_amount IS NOT NULL",
        "valid_return_date": "return_date IS NOT NULL",
    },
    parsed=("refund_amount", "return_date"),
)

PRODUCTS = Entity(
    name="products",
    id_column="product_id",
    columns=cleaning.products,
    rules=(
        Rule.not_blank("null_product_id", "product_id"),
        Rule.not_blank("empty_product_name", "product_name"),
    ),
    expectations={"valid_product_id": "product_id IS NOT NULL"},
    open_schema=True,
)

VENDORS = Entity(
    name="vendors",
    id_column="vendor_id",
    columns=cleaning.vendors,
    rules=(
        Rule.not_blank("null_vendor_id", "vendor_id"),
        Rule.not_blank("null_vendor_name", "vendor_name"),
    ),
    expectations={"valid_vendor_id": "vendor_id IS NOT NULL"},
)

ENTITIES = (CUSTOMERS, ORDERS, TRANSACTIONS, RETURNS, PRODUCTS, VENDORS)

# Disabled by default because enabling it lowers previously reported revenue.
STRICT_QUANTITY_RULE = Rule(
    "non_positive_quantity_or_null", "quantity", "quantity <= 0"
)


def get_entities(strict_quantity: bool = False) -> tuple[Entity, ...]:
    """Return all six entities, optionally adding a rule that rejects non-positive quantities."""
    if not strict_quantity:
        return ENTITIES
    strict_entity = replace(
        TRANSACTIONS, rules=(*TRANSACTIONS.rules, STRICT_QUANTITY_RULE)
    )
    return tuple(
        strict_entity if entity is TRANSACTIONS else entity for entity in ENTITIES
    )


def stage(entity: Entity, bronze_df: DataFrame) -> DataFrame:
    """Clean all bronze rows, keeping lineage and adding ``raw_record`` and ``failure_reasons``."""
    cleaned_cols = entity.columns()
    raw_df = ensure_columns(
        bronze_df,
        tuple(cleaned_cols) if entity.open_schema else FEEDS[entity.name].columns,
    )
    source_cols = data_columns(raw_df)
    passthrough_cols = [
        col(quoted(name)).alias(
            f"{name}_as_sent" if name in _METADATA_COLUMNS else name
        )
        for name in source_cols
        if entity.open_schema and name not in cleaned_cols
    ]
    parsed_cols = {f"_parsed_{name}": cleaned_cols[name] for name in entity.parsed}
    output_cols = {
        **cleaned_cols,
        **{name: col(f"_parsed_{name}") for name in entity.parsed},
    }
    staged_df = with_columns_no_pushdown(raw_df, parsed_cols).select(
        *[expr.alias(name) for name, expr in output_cols.items()],
        *passthrough_cols,
        *LINEAGE_COLUMNS,
        F.expr(f"to_json(struct({', '.join(map(quoted, source_cols))})) AS raw_record"),
    )
    return staged_df.withColumn("failure_reasons", rules.failure_reasons(entity.rules))


def filter_accepted(entity: Entity, staged_df: DataFrame) -> DataFrame:
    """Return the staged rows that pass all validation rules."""
    return staged_df.filter(rules.passes_rules(entity.rules)).drop(
        "raw_record", "failure_reasons"
    )


def filter_rejected(entity: Entity, staged_df: DataFrame) -> DataFrame:
    """Return the staged rows that fail at least one validation rule."""
    return staged_df.filter(~rules.passes_rules(entity.rules))


def conform(entity: Entity, bronze_df: DataFrame) -> DataFrame:
    """Clean and validate a bronze table or stream, and return the accepted rows."""
    return filter_accepted(entity, stage(entity, bronze_df))
