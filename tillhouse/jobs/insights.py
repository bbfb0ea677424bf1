"""Executive insights job: summarize KPI payloads with a text model that receives only aggregates."""

import uuid
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.functions.templates import render
from tillhouse.models.generation import (
    GenerationConfig,
    TextModel,
    with_raw_replies,
    with_replies,
)
from tillhouse.models.stand_ins import RESTATE_FACTS
from tillhouse.operators.frames import union_by_name
from tillhouse.plans import executive
from tillhouse.session import checkpoint, run_concurrently
from tillhouse.sources.warehouse import Tables, Warehouse

LOG_TABLE = "ai_business_insights"
LOG_SCHEMA = """
    run_id string COMMENT 'Shared by the insights that were generated together',
    insight_type string,
    kpi_payload_json string COMMENT 'Everything that the model was shown',
    headline_value double COMMENT 'The main figure of the payload',
    executive_summary string COMMENT 'Written by a text model',
    generated_at timestamp
"""

# Maps each insight type to its payload builder, source KPI table and headline metric column.
INSIGHTS = {
    "revenue_performance": (
        executive.revenue_payload,
        "agg_monthly_revenue_by_region",
        "company_total_sales",
    ),
    "vendor_return_rate": (
        executive.vendor_payload,
        "agg_vendor_return_rate",
        "portfolio_refund_rate_pct",
    ),
    "slow_moving_inventory": (
        executive.slow_inventory_payload,
        "agg_product_region_monthly",
        "slow_moving_sales_exposure",
    ),
}

FALLBACK_SUMMARY = "The model wrote no summary. The figures are in the payload."
SUMMARY_SAMPLING = GenerationConfig(
    temperature=0.25,
    max_tokens=650,
    system="The board meets tomorrow on the topic named last. In four to six sentences, say what "
    "stands out, what is at risk and what to decide. Quote no figure that is not in the facts.",
)
SUMMARY_PROMPT = "{kpi_payload_json}\n\nTopic: {insight_type}"
ASSESSMENT_SAMPLING = replace(
    SUMMARY_SAMPLING,
    system="Say in two or three sentences whether these retail figures look healthy, and why.",
    is_required=True,
)


def log_insights(
    gold: Tables,
    warehouse: Warehouse,
    model: TextModel = RESTATE_FACTS,
    now: datetime | None = None,
) -> DataFrame:
    """Append the three insights to the log and return the appended rows."""

    def build_payload_row(insight_type: str) -> DataFrame:
        plan, table_name, headline_column = INSIGHTS[insight_type]
        payload_df = plan(gold.read(table_name))
        return checkpoint(
            payload_df.select(
                lit(insight_type).alias("insight_type"),
                executive.payload_json(payload_df).alias("kpi_payload_json"),
                col(headline_column).alias("headline_value"),
            )
        )

    all_payloads_df = union_by_name(
        run_concurrently(gold.spark, build_payload_row, INSIGHTS).values()
    )
    run_id = uuid.uuid4().hex
    insights_df = with_replies(
        all_payloads_df,
        render(SUMMARY_PROMPT),
        model,
        SUMMARY_SAMPLING,
        "executive_summary",
        FALLBACK_SUMMARY,
    ).withColumns(
        {"run_id": lit(run_id), "generated_at": lit(now or datetime.now(UTC))}
    )
    return warehouse.append(LOG_TABLE, insights_df, LOG_SCHEMA).filter(
        col("run_id") == run_id
    )


def assess_snapshot(snapshot: DataFrame, model: TextModel = RESTATE_FACTS) -> DataFrame:
    """Add the model's raw assessment of ``payload``, checkpointing to avoid repeat requests.

    Empty responses are retried, and the job fails once the model's retries are exhausted.
    """
    payload = col("payload")
    return checkpoint(
        with_raw_replies(
            snapshot, payload, model, ASSESSMENT_SAMPLING, "raw_ai_response"
        )
    )
