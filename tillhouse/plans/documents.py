"""Render gold metrics as short text documents for the product assistant's search corpus."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.functions.templates import NULL_PLACEHOLDER, render
from tillhouse.plans.kpis import with_category

CORPUS_COLUMNS = ("doc_type", "doc_id", "entity_key", "region_name", "text")

PRODUCT_TEMPLATE = (
    "{product_name} (product {product_id}) in region {region_name}, category {category}, "
    "had sales of {total_sales:.2f}, a quantity of {total_quantity:.2f}, "
    "a profit of {total_profit:.2f} and {order_count} orders in month {year_month}."
)
VENDOR_TEMPLATE = (
    "{vendor_name} (vendor {vendor_id}) had gross sales of {vendor_gross_sales:.2f} and "
    "refunds of {vendor_refunds:.2f}, a refund ratio of {refund_to_sales_ratio:.4f}."
)


def build_product_documents(
    products: DataFrame, product_monthly: DataFrame
) -> DataFrame:
    """Build one document per product, region and month with sales, and one per unsold product."""
    catalogue = with_category(products).select("product_id", "product_name", "category")
    return catalogue.join(product_monthly, "product_id", "left").select(
        lit("product").alias("doc_type"),
        render("product::{product_id}::{region_name}::{year_month}").alias("doc_id"),
        col("product_id").alias("entity_key"),
        coalesce("region_name", lit(NULL_PLACEHOLDER)).alias("region_name"),
        "category",
        "total_sales",
        render(PRODUCT_TEMPLATE).alias("text"),
    )


def build_vendor_documents(vendors: DataFrame, vendor_rates: DataFrame) -> DataFrame:
    """Build one document per vendor and refund metrics row, and one per vendor with no sales."""
    return vendors.join(vendor_rates.drop("vendor_name"), "vendor_id", "left").select(
        lit("vendor").alias("doc_type"),
        render("vendor::{vendor_id}").alias("doc_id"),
        col("vendor_id").alias("entity_key"),
        lit(None).cast("string").alias("region_name"),
        "vendor_name",
        "refund_to_sales_ratio",
        render(VENDOR_TEMPLATE).alias("text"),
    )


def build_corpus(product_docs: DataFrame, vendor_docs: DataFrame) -> DataFrame:
    """Union the product and vendor documents on their common columns."""
    return product_docs.select(*CORPUS_COLUMNS).union(
        vendor_docs.select(*CORPUS_COLUMNS)
    )
