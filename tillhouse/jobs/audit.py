"""Data quality audit job: summarize quarantined records and explain them for the finance team."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.functions.codes import lookup
from tillhouse.functions.templates import NULL_PLACEHOLDER, render
from tillhouse.models import prompts
from tillhouse.models.generation import GenerationConfig, TextModel, with_replies
from tillhouse.models.journal import ReplyJournal
from tillhouse.models.stand_ins import RESTATE_FACTS
from tillhouse.operators.frames import create_local_dataframe
from tillhouse.plans import quality, silver
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Tables, Warehouse

REPORT_TABLE = "dq_audit_report"
REPORT_SCHEMA = """
    entity_name string COMMENT 'The feed whose rows were rejected',
    field_affected string COMMENT 'The column that the broken rule looks at',
    issue_type string COMMENT 'The token of the broken rule',
    rejected_record_count bigint COMMENT 'Rows that break the rule, among others perhaps',
    ai_business_impact_explanation string COMMENT 'Written by a text model',
    generated_at timestamp
"""

FALLBACK_EXPLANATION = (
    "The model wrote no explanation. These rows are missing from all reports."
)
INSTRUCTIONS = (
    "Some records were kept out of this retailer's reporting because they failed a check. In three "
    "or four sentences, tell a finance reader which figures may be off as a result and what the "
    "sending system should correct. Name the count, the field and the issue type exactly as given."
)
SAMPLING = GenerationConfig(temperature=0.2, max_tokens=600, system=INSTRUCTIONS)
PROMPT = prompts.build_facts_template(
    ["entity_name", "field_affected", "issue_type", "rejected_record_count"]
)

_FIELD_BY_RULE_TOKEN = {
    rule.token: rule.field
    for entity in silver.get_entities(strict_quantity=True)
    for rule in entity.rules
}


def summarize_quarantine_issues(tables: Tables) -> DataFrame:
    """Count rejected rows by entity, issue and field.

    Quarantine tables that are missing or have no ``failure_reasons`` column are skipped.
    """
    table_names = {
        entity.name: entity.quarantine_table
        for entity in silver.ENTITIES
        if tables.exists(entity.quarantine_table)
    }
    quarantine_dfs = run_concurrently(
        tables.spark,
        lambda entity_name: tables.read(table_names[entity_name]),
        table_names,
    )
    usable_dfs = {
        name: df
        for name, df in quarantine_dfs.items()
        if "failure_reasons" in df.columns
    }
    empty_fallback = {
        "": create_local_dataframe(tables.spark, [], "failure_reasons string")
    }
    field = coalesce(
        lookup(col("issue_type"), _FIELD_BY_RULE_TOKEN), lit(NULL_PLACEHOLDER)
    )
    return quality.issue_counts(usable_dfs or empty_fallback).select(
        "entity_name",
        field.alias("field_affected"),
        "issue_type",
        "rejected_record_count",
    )


def publish_audit_report(
    tables: Tables,
    warehouse: Warehouse,
    model: TextModel = RESTATE_FACTS,
    now: datetime | None = None,
) -> DataFrame:
    """Overwrite and return the audit report table, making one model request per issue."""
    issues_df = summarize_quarantine_issues(tables)
    output_column = "ai_business_impact_explanation"
    with ReplyJournal(warehouse, REPORT_TABLE) as journal:
        explanations_df = with_replies(
            issues_df,
            render(PROMPT),
            model,
            SAMPLING,
            output_column,
            FALLBACK_EXPLANATION,
            journal,
        )
        report_df = explanations_df.withColumn(
            "generated_at", lit(now or datetime.now(UTC))
        )
        return warehouse.replace(REPORT_TABLE, report_df, REPORT_SCHEMA)
