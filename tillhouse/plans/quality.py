"""Data quality reports on rejected records, their failure reasons and their source files."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count_distinct,
    count_if,
    create_map,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_values,
    size,
    trim,
    when,
)

from tillhouse.functions import codes, exact, times
from tillhouse.functions.text import quoted
from tillhouse.operators import rules
from tillhouse.operators.frames import union_by_name
from tillhouse.plans import cleaning
from tillhouse.plans.silver import Entity
from tillhouse.sources.feeds import FEEDS, LINEAGE_COLUMNS, data_columns, ensure_columns
from tillhouse.sources.warehouse import Tables


def validation_results(entity: Entity, staged: DataFrame) -> DataFrame:
    """Project staged or quarantined rows onto the schema shared by all entities."""
    return staged.select(
        lit(entity.name).alias("entity"),
        col(entity.id_column).alias("record_id"),
        *LINEAGE_COLUMNS,
        "failure_reasons",
    )


def quarantined_records(validation_df: DataFrame) -> DataFrame:
    """Return the rejected records of all feeds, each with its number of failed rules."""
    return validation_df.filter("failure_reasons != ''").withColumn(
        "reason_count", size(rules.split_failure_reasons("failure_reasons"))
    )


def issue_counts(quarantine_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rejected rows per entity and failure reason. A row counts under each of its reasons.

    Rows are pre-aggregated by reason combination, which has low cardinality, so only the distinct
    combinations are exploded.
    """
    reasons = union_by_name(
        df.select(lit(entity_name).alias("entity_name"), "failure_reasons")
        for entity_name, df in quarantine_tables.items()
    )
    return (
        reasons.groupBy("entity_name", "failure_reasons")
        .count()
        .withColumn(
            "issue_type", explode(rules.split_failure_reasons("failure_reasons"))
        )
        .groupBy("entity_name", "issue_type")
        .agg(F.sum("count").alias("rejected_record_count"))
    )


def issues_by_source_file(validation_df: DataFrame) -> DataFrame:
    """Count failures per source file and rule, with their share of the file's rows."""
    return (
        validation_df.groupBy("entity", "source_file", "failure_reasons")
        .count()
        .withColumn(
            "file_rows",
            F.sum("count").over(Window.partitionBy("entity", "source_file")),
        )
        .withColumn(
            "issue_type", explode(rules.split_failure_reasons("failure_reasons"))
        )
        .groupBy("entity", "source_file", "issue_type")
        .agg(F.sum("count").alias("issue_count"), F.max("file_rows").alias("file_rows"))
        .withColumn("issue_share", expr("issue_count / file_rows"))
    )


def daily_reject_rates(validation_df: DataFrame) -> DataFrame:
    """Count accepted and rejected rows per entity and UTC ingest date (batch or streaming)."""
    return (
        validation_df.groupBy(
            "entity", times.utc_date("ingested_at").alias("ingest_date")
        )
        .agg(
            expr("count_if(failure_reasons = '') AS accepted_count"),
            expr("count_if(failure_reasons != '') AS rejected_count"),
        )
        .withColumn(
            "reject_rate", expr("rejected_count / (accepted_count + rejected_count)")
        )
    )


def line_outcomes(accepted: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Aggregate order lines and sales by failure reason combination, including accepted lines."""
    measures = ("sales_amount", "profit_missing_flag")
    lines = accepted.selectExpr(
        "'' AS failure_reasons", "'accepted' AS destination", *measures
    ).union(quarantined.selectExpr("failure_reasons", "'quarantine'", *measures))
    return lines.groupBy("failure_reasons", "destination").agg(
        F.count("*").alias("row_count"),
        exact.total("sales_amount").alias("total_sales"),
        count_if("profit_missing_flag").alias("missing_profit_count"),
    )


def expectation_metrics(entity: Entity, accepted: DataFrame) -> DataFrame:
    """Count accepted rows that pass and fail each of the entity's expectations, in one scan."""
    return (
        accepted.agg(*rules.expectation_counts(entity.expectations))
        .unpivot("row_count", list(entity.expectations), "expectation", "passed_count")
        .select(
            lit(entity.name).alias("entity"),
            "expectation",
            "passed_count",
            expr("row_count - passed_count AS failed_count"),
        )
    )


def code_mappings(
    customers: DataFrame, orders: DataFrame, returns: DataFrame
) -> DataFrame:
    """List each raw code value in the bronze tables with its canonical value and row count.

    Values are counted first, so each distinct value is mapped once rather than once per row.
    """
    customers = ensure_columns(customers, FEEDS["customers"].columns)
    orders = ensure_columns(orders, FEEDS["orders"].columns)
    returns = _coalesce_raw_returns(returns)
    raw_value = col("raw_value")
    fields = (
        (customers, "segment", codes.normalize_code(raw_value, codes.SEGMENT_ALIASES)),
        (customers, "region", codes.normalize_code(raw_value, codes.REGION_ALIASES)),
        (orders, "ship_mode", codes.ship_mode(raw_value)),
        (
            returns,
            "return_status",
            codes.normalize_code(raw_value, codes.RETURN_STATUS_ALIASES),
        ),
    )
    return union_by_name(
        _value_counts(bronze, col(field), "raw_value").select(
            lit(field).alias("field_name"),
            "raw_value",
            canonical.alias("canonical_value"),
            "row_count",
        )
        for bronze, field, canonical in fields
    )


def return_date_interpretations(returns: DataFrame) -> DataFrame:
    """Report how each raw return date is parsed and whether it is ambiguous across formats."""
    parsed_dates = {
        date_format: times.parse_date_with_format(col("date_text"), date_format)
        for date_format in times.DATE_FORMATS
    }
    matched_formats = [
        when(date.isNotNull(), date_format)
        for date_format, date in parsed_dates.items()
    ]
    is_ambiguous = least(*parsed_dates.values()) != greatest(*parsed_dates.values())
    return _value_counts(
        _coalesce_raw_returns(returns), trim("return_date"), "date_text"
    ).select(
        "date_text",
        coalesce(*parsed_dates.values()).alias("return_date"),
        coalesce(*matched_formats).alias("matched_format"),
        coalesce(is_ambiguous, lit(False)).alias("is_ambiguous"),
        "row_count",
    )


def schema_drift(feed_name: str, existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Flag columns that incoming records add to a bronze table, with non-null counts per column."""
    existing = ensure_columns(existing, ())
    existing_counts = existing.agg(_non_null_counts(existing)).select(
        explode("filled").alias("column_name", "old_values")
    )
    incoming_counts = (
        incoming.groupBy("source_file")
        .agg(_non_null_counts(incoming))
        .select(explode("filled").alias("column_name", "new_values"))
        .filter("new_values > 0")
    )
    return (
        union_by_name([existing_counts, incoming_counts])
        .groupBy(lit(feed_name).alias("feed"), "column_name")
        .agg(
            expr("count(old_values) = 0 AS is_new"),
            expr("coalesce(sum(old_values), 0) AS old_values"),
            expr("coalesce(sum(new_values), 0) AS new_values"),
            F.count("new_values").alias("new_files"),
        )
    )


def source_file_stats(feed_name: str, bronze: DataFrame) -> DataFrame:
    """Count the records and non-null values per source file in a bronze table."""
    value_count = aggregate(
        map_values("filled"), lit(0).cast("bigint"), lambda total, count: total + count
    )
    return (
        bronze.groupBy("source_file")
        .agg(F.count("*").alias("row_count"), _non_null_counts(bronze))
        .select(
            "source_file",
            lit(feed_name).alias("feed"),
            "row_count",
            value_count.alias("value_count"),
        )
    )


def bronze_sizes(bronze: Tables) -> DataFrame:
    """Count the source files and rows in each bronze table, including empty tables."""
    return union_by_name(
        bronze.read(feed.bronze_table).agg(
            lit(feed.name).alias("feed"),
            count_distinct("source_file").alias("file_count"),
            F.count("*").alias("row_count"),
        )
        for feed in FEEDS.values()
    )


def _non_null_counts(bronze: DataFrame) -> Column:
    """Return an aggregate expression mapping each data column's name to its non-null count."""
    entries = [(lit(name), F.count(quoted(name))) for name in data_columns(bronze)]
    counts = create_map(*[part for entry in entries for part in entry])
    return counts.cast("map<string, bigint>").alias("filled")


def _coalesce_raw_returns(bronze: DataFrame) -> DataFrame:
    coalesced_cols = dict(cleaning.coalesce_aliases(cleaning.RETURN_ALIASES))
    return ensure_columns(bronze, FEEDS["returns"].columns).withColumns(coalesced_cols)


def _value_counts(df: DataFrame, value: Column, output_col: str) -> DataFrame:
    return (
        df.filter(value.isNotNull())
        .groupBy(value.alias(output_col))
        .agg(F.count("*").alias("row_count"))
    )
