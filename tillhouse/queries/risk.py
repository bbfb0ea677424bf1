"""Return fraud queries: customer return profiles, risk scores and the investigation queue."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.templates import render
from tillhouse.jobs import investigations
from tillhouse.models.generation import TextModel
from tillhouse.models.stand_ins import RESTATE_FACTS
from tillhouse.plans import risk
from tillhouse.plans.gold import LiveTables
from tillhouse.queries.inputs import open_tables
from tillhouse.sources.warehouse import Warehouse

REVIEW_TEMPLATE = "Review this returns profile.\n" + investigations.PROFILE_LINES


def return_sales_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each return with customer attributes and whether its order has a recorded sale."""
    return risk.return_sales_match(*_read_scoring_inputs(spark, data_dir))


def customer_return_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate return volume, value, rejections, regions and returns with no sale by customer."""
    profiles = risk.return_profiles(*_read_scoring_inputs(spark, data_dir))
    return profiles.select(*risk.IDENTITY_COLUMNS, *risk.PROFILE_MEASURES)


def dominant_return_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's most frequent return reason."""
    read = open_tables(spark, data_dir).read
    return risk.dominant_return_reason(read("fact_return"), read("dim_customer"))


def return_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk score (0 to 100) and triggered rules for each customer with returns."""
    profiles = risk.return_profiles(*_read_scoring_inputs(spark, data_dir))
    return risk.score(profiles).drop(*risk.PROFILE_MEASURES)


def render_brief_prompts(
    spark: SparkSession, data_dir: str, template: str = REVIEW_TEMPLATE
) -> DataFrame:
    """Render the prompt template for each flagged customer's profile, without calling a model."""
    flagged_df = investigations.get_flagged_customers(
        _open_scoring_tables(spark, data_dir)
    )
    return flagged_df.select(*risk.IDENTITY_COLUMNS, render(template).alias("prompt"))


def flagged_return_customers(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    model: TextModel = RESTATE_FACTS,
) -> DataFrame:
    """Write and return the investigation queue, with a brief for each flagged customer."""
    queue = investigations.publish_investigation_queue(
        _open_scoring_tables(spark, data_dir),
        warehouse or Warehouse.scratch(spark),
        model,
    )
    return queue.drop("generated_at")


def linked_return_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share contact details and aggregate returns for each group."""
    read = open_tables(spark, data_dir).read
    return risk.linked_accounts(read("dim_customer"), read("fact_return"))


def _open_scoring_tables(spark: SparkSession, data_dir: str) -> LiveTables:
    """Return the scoring tables, with silver transaction order IDs in place of ``fact_sales``.

    Scoring only checks whether a returned order exists in the sales fact. Such an order already
    has valid order and customer records, so it is in the fact if and only if it has a valid order
    line. Checking the lines directly avoids the join.
    """
    tables = open_tables(spark, data_dir)
    transactions, _ = tables.read_all("silver_transactions", "fact_return")
    return tables.substitute(fact_sales=transactions.select("order_id"))


def _read_scoring_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    tables = _open_scoring_tables(spark, data_dir)
    return tables.read_all("fact_return", "dim_customer", "fact_sales")
