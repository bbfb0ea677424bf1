"""Data quality queries: issues in the source feeds and their impact on reported metrics."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import audit
from tillhouse.models.generation import TextModel
from tillhouse.models.stand_ins import RESTATE_FACTS
from tillhouse.operators.frames import union_by_name
from tillhouse.plans import quality, reconciliation, silver
from tillhouse.queries.inputs import open_tables
from tillhouse.sources.bronze import BRONZE_TABLES
from tillhouse.sources.warehouse import Warehouse


def code_mapping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw segment, region, ship mode and return status with its canonical value."""
    read = open_tables(spark, data_dir).read
    return quality.code_mappings(
        read("bronze_customers"), read("bronze_orders"), read("bronze_returns")
    )


def return_date_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw return date string, how it is parsed and whether it is ambiguous."""
    return quality.return_date_interpretations(
        open_tables(spark, data_dir).read("bronze_returns")
    )


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pass and fail counts for the twelve expectations on the accepted rows."""
    table_names = [entity.silver_table for entity in silver.ENTITIES]
    silver_dfs = open_tables(spark, data_dir).read_all(*table_names)
    return union_by_name(map(quality.expectation_metrics, silver.ENTITIES, silver_dfs))


def quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rejected records with their ID, source and failure reasons for data stewards to fix."""
    return quality.quarantined_records(_load_validation_results(spark, data_dir))


def issues_by_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize issues by source file so that upstream producers know what to fix."""
    return quality.issues_by_source_file(_load_validation_results(spark, data_dir))


def audit_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows by entity, issue and affected field, without calling a model."""
    return audit.summarize_quarantine_issues(open_tables(spark, data_dir))


def dq_audit_report(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    model: TextModel = RESTATE_FACTS,
) -> DataFrame:
    """Write and return rejected row counts by entity and issue, with explanations for finance."""
    report = audit.publish_audit_report(
        open_tables(spark, data_dir), warehouse or Warehouse.scratch(spark), model
    )
    return report.drop("generated_at")


def star_join_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze order lines and returns with the facts as rejected, orphaned or loaded."""
    tables = open_tables(spark, data_dir)
    return reconciliation.join_outcomes(
        tables.staged(silver.TRANSACTIONS),
        tables.staged(silver.RETURNS),
        tables.read("silver_orders"),
        tables.read("silver_customers"),
    )


def repeated_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate content keys in the fact tables and the amount that the duplicates add."""
    read = open_tables(spark, data_dir).read
    return reconciliation.repeated_fact_keys(read("fact_sales"), read("fact_return"))


def strict_quantity_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impact on monthly revenue of rejecting zero and negative quantities."""
    return reconciliation.strict_quantity_impact(
        open_tables(spark, data_dir).read("fact_sales")
    )


def _load_validation_results(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = open_tables(spark, data_dir)
    tables.read_all(*BRONZE_TABLES)
    return union_by_name(
        quality.validation_results(entity, tables.staged(entity))
        for entity in silver.ENTITIES
    )
