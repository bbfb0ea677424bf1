"""File name patterns and known columns for the six source feeds."""

from dataclasses import dataclass
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

LINEAGE_COLUMNS = ("source_file", "ingested_at")


@dataclass(frozen=True)
class Feed:
    """A source feed definition. Files may omit any of ``columns`` or include extra columns."""

    name: str
    file_pattern: str
    columns: tuple[str, ...]

    @property
    def is_json(self) -> bool:
        return self.file_pattern.endswith(".json")

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.name}"


_FEEDS = (
    Feed(
        "customers",
        "customers_*.csv",
        (
            "customer_id",
            "customerid",
            "cust_id",
            "customer_identifier",
            "customer_email",
            "email_address",
            "customer_name",
            "full_name",
            "segment",
            "country",
            "city",
            "state",
            "postal_code",
            "region",
            "loyalty_tier",
        ),
    ),
    Feed(
        "orders",
        "orders_*.csv",
        (
            "order_id",
            "customer_id",
            "vendor_id",
            "ship_mode",
            "order_status",
            "order_purchase_date",
            "order_approved_at",
            "order_delivered_carrier_date",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
            "sales_channel",
        ),
    ),
    Feed(
        "transactions",
        "transactions_*.csv",
        (
            "order_id",
            "product_id",
            "sales",
            "quantity",
            "discount",
            "profit",
            "payment_type",
            "payment_installments",
            "coupon_code",
        ),
    ),
    Feed(
        "returns",
        "returns_*.json",
        (
            "order_id",
            "orderid",
            "return_reason",
            "reason",
            "refund_amount",
            "amount",
            "return_date",
            "date_of_return",
            "return_status",
            "status",
            "drop_off",
        ),
    ),
    Feed(
        "products",
        "products.json",
        (
            "product_id",
            "product_name",
            "brand",
            "categories",
            "category",
            "sub_category",
            "color",
            "description",
            "material",
        ),
    ),
    Feed("vendors", "vendors.csv", ("vendor_id", "vendor_name")),
)

FEEDS = {feed.name: feed for feed in _FEEDS}


def find_feed_for_path(path: str) -> Feed | None:
    """Return the feed whose pattern matches the file name (case-sensitive), or None."""
    file_name = path.rpartition("/")[2]
    return next(
        (feed for feed in _FEEDS if fnmatchcase(file_name, feed.file_pattern)), None
    )


def data_columns(bronze_df: DataFrame) -> list[str]:
    """Return the source column names, excluding lineage columns."""
    return [name for name in bronze_df.columns if name not in LINEAGE_COLUMNS]


def ensure_columns(bronze_df: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Lower-case all column names and add any missing ``names`` as null string columns."""
    existing_cols = [name.lower() for name in bronze_df.columns]
    if existing_cols != bronze_df.columns:
        bronze_df = bronze_df.toDF(*existing_cols)
    missing_cols = {
        name: lit(None).cast("string") for name in names if name not in existing_cols
    }
    return bronze_df.withColumns(missing_cols) if missing_cols else bronze_df
