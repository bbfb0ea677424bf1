"""Return fraud job: queue flagged customers for investigation, each with a generated brief."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.functions.templates import render
from tillhouse.models import prompts
from tillhouse.models.generation import GenerationConfig, TextModel, with_replies
from tillhouse.models.journal import ReplyJournal
from tillhouse.models.stand_ins import RESTATE_FACTS
from tillhouse.plans import risk
from tillhouse.sources.warehouse import Tables, Warehouse

QUEUE_TABLE = "flagged_return_customers"
QUEUE_SCHEMA = """
    customer_id string,
    customer_name string,
    customer_email string,
    customer_segment string,
    region_name string,
    total_returns int,
    total_return_value double,
    avg_return_value double,
    rejected_returns int,
    approved_returns int,
    rejected_ratio double,
    unmatched_returns int COMMENT 'Returns whose order has no recorded sale',
    unmatched_ratio double,
    distinct_return_regions int,
    top_return_reason string,
    top_reason_share double,
    anomaly_score int COMMENT 'The weights of the broken rules, from 0 to 100',
    rules_violated string,
    ai_investigation_brief string COMMENT 'Written by a text model',
    generated_at timestamp
"""

PROFILE_LINES = prompts.build_facts_template(
    [
        *risk.IDENTITY_COLUMNS,
        *risk.PROFILE_MEASURES,
        "top_return_reason",
        "top_reason_share",
        "anomaly_score",
        "rules_violated",
    ],
    decimals={
        "total_return_value": 2,
        "avg_return_value": 2,
        "rejected_ratio": 4,
        "unmatched_ratio": 4,
        "top_reason_share": 4,
    },
)

FALLBACK_BRIEF = (
    "The model wrote no brief. Start from the rules that this customer broke."
)
INSTRUCTIONS = (
    "An investigator is about to open this customer's case and has two minutes to prepare. Point "
    "out what looks suspicious, quoting the values. Then give the innocent readings of the same "
    "values, and end with the one thing to verify first. A score is a lead, not proof."
)
SAMPLING = GenerationConfig(temperature=0.1, max_tokens=700, system=INSTRUCTIONS)


def get_flagged_customers(gold: Tables) -> DataFrame:
    """Return profiles whose score meets the flag threshold. Raises if a gold table is missing."""
    profiles_df = risk.return_profiles(
        *map(gold.read, ("fact_return", "dim_customer", "fact_sales"))
    )
    return risk.score(profiles_df).filter("is_flagged")


def publish_investigation_queue(
    gold: Tables,
    warehouse: Warehouse,
    model: TextModel = RESTATE_FACTS,
    now: datetime | None = None,
) -> DataFrame:
    """Overwrite and return the queue table, with one rate-limited model request per flagged row."""
    flagged_df = get_flagged_customers(gold)
    prompt = render(PROFILE_LINES)
    with ReplyJournal(warehouse, QUEUE_TABLE) as journal:
        briefs_df = with_replies(
            flagged_df,
            prompt,
            model,
            SAMPLING,
            "ai_investigation_brief",
            FALLBACK_BRIEF,
            journal,
        )
        queue_df = briefs_df.withColumn("generated_at", lit(now or datetime.now(UTC)))
        return warehouse.replace(QUEUE_TABLE, queue_df, QUEUE_SCHEMA)
