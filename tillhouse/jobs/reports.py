"""Run all four report jobs: audit, fraud investigations, product assistant and insights."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from tillhouse.functions import exact
from tillhouse.jobs import assistant, audit, insights, investigations
from tillhouse.models.encoding import Encoder, hashed_words
from tillhouse.models.generation import TextModel
from tillhouse.operators.frames import union_by_name
from tillhouse.sources.warehouse import CandidateTables, Tables, Warehouse


def refresh_reports(
    tables: Tables,
    questions: DataFrame,
    warehouse: Warehouse,
    model: TextModel | None = None,
    encoder: Encoder = hashed_words,
    encoder_name: str | None = None,
    candidates: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Publish the four report tables sequentially from the stored quarantine and gold tables.

    Returns the row count, control total and non-empty narrative count for this run's output in each
    table. ``candidates`` optionally maps a gold table to the table names to try instead. If
    ``model`` is omitted, each job uses its default stub. A failed job aborts the run, leaving its
    table and all subsequent tables unchanged.
    """
    tables = CandidateTables(tables, candidates)
    model_kwargs = {"model": model} if model else {}
    audit_df = audit.publish_audit_report(tables, warehouse, **model_kwargs)
    queue_df = investigations.publish_investigation_queue(
        tables, warehouse, **model_kwargs
    )
    corpus_df = assistant.build_gold_corpus(tables)
    answers_df = assistant.answer_and_log(
        questions,
        corpus_df,
        warehouse,
        encoder=encoder,
        encoder_name=encoder_name,
        **model_kwargs,
    )
    insights_df = insights.log_insights(tables, warehouse, **model_kwargs)
    published_reports = (
        (
            audit.REPORT_TABLE,
            audit_df,
            "rejected_record_count",
            "ai_business_impact_explanation",
        ),
        (
            investigations.QUEUE_TABLE,
            queue_df,
            "anomaly_score",
            "ai_investigation_brief",
        ),
        (assistant.HISTORY_TABLE, answers_df, "hit_count", "answer"),
        (insights.LOG_TABLE, insights_df, "headline_value", "executive_summary"),
    )
    return union_by_name(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("rows_written"),
            exact.total_or_zero(f"double({control_column})").alias("control_total"),
            count_if(col(narrative_column) != "").alias("narrative_count"),
        )
        for name, df, control_column, narrative_column in published_reports
    )
