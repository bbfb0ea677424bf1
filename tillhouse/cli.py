"""Run one job against a warehouse folder and show the first rows of its result."""

import argparse
import pkgutil
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tillhouse.jobs import (
    analyst_sql,
    assistant,
    audit,
    insights,
    investigations,
    product_monthly,
)
from tillhouse.jobs.dashboard import refresh_dashboard
from tillhouse.jobs.forecasts import publish_forecasts
from tillhouse.jobs.refresh import refresh
from tillhouse.jobs.reports import refresh_reports
from tillhouse.models.encoding import hashed_words
from tillhouse.models.generation import TextModel
from tillhouse.plans import quality, silver
from tillhouse.plans.dashboard import Selection
from tillhouse.plans.gold import LiveTables
from tillhouse.session import build_session
from tillhouse.sources.bronze import BronzeTables, import_history, stream_bronze
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.export import export_csv
from tillhouse.sources.feeds import FEEDS
from tillhouse.sources.warehouse import CandidateTables, Warehouse
from tillhouse.streaming import customers, orders, returns, revenue
from tillhouse.streaming.ingest import ingest
from tillhouse.streaming.quality import DAILY_QUALITY, conform_stream, monitor_quality


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name."""
    arguments = _build_parser().parse_args(argv)
    warehouse = Warehouse(build_session(), arguments.warehouse)
    arguments.job(warehouse, arguments).show(truncate=60)


def _seed(warehouse: Warehouse, arguments: argparse.Namespace) -> DataFrame:
    """start a new warehouse from existing bronze tables"""
    import_history(Dataset(warehouse.spark, arguments.history), warehouse)
    return quality.bronze_sizes(BronzeTables(warehouse))


def _ingest(warehouse: Warehouse, arguments: argparse.Namespace) -> DataFrame:
    """append newly landed files to bronze"""
    ingest(arguments.landing, warehouse)
    return quality.bronze_sizes(BronzeTables(warehouse))


def _refresh(warehouse: Warehouse, arguments: argparse.Namespace) -> DataFrame:
    """ingest, then rebuild silver and gold"""
    return refresh(
        arguments.landing,
        warehouse,
        strict_quantity=arguments.strict_quantity,
        partition_by_month=arguments.partition_by_month,
    )


def _update(warehouse: Warehouse, arguments: argparse.Namespace) -> DataFrame:
    """ingest, then add only the new rows to the incrementally kept tables"""
    ingest(arguments.landing, warehouse)
    tables = LiveTables(BronzeTables(warehouse))
    streams = {name: stream_bronze(warehouse, feed) for name, feed in FEEDS.items()}
    monitor_quality(streams, warehouse)
    conform_stream(silver.TRANSACTIONS, streams["transactions"], warehouse)
    customers.upsert_customers(streams["customers"], warehouse)
    placed = orders.track_customer_orders(
        streams["orders"], streams["customers"], warehouse
    )
    registrations = tables.read("silver_customers")
    revenue.track_monthly_revenue(
        streams["transactions"], placed, registrations, warehouse
    )
    returns.track_returners(streams["returns"], placed, warehouse)
    returns.match_returns_with_orders(streams["returns"], streams["orders"], warehouse)
    product_monthly.update_product_monthly(tables, warehouse, datetime.now(UTC))
    return warehouse.read(DAILY_QUALITY).orderBy(desc("ingest_date"), "entity")


def _audit(warehouse: Warehouse, arguments: argparse.Namespace) -> DataFrame:
    """explain the quarantine in an audit report"""
    report = audit.publish_audit_report(
        warehouse, warehouse, **_get_model_kwargs(arguments)
    )
    return report.orderBy(desc("rejected_record_count"))


def _investigate(warehouse: Warehouse, arguments: argparse.Namespace) -> DataFrame:
    """publish the return-fraud investigation queue"""
    gold = _gold(warehouse, arguments)
    queue = investigations.publish_investigation_queue(
        gold, warehouse, **_get_model_kwargs(arguments)
    )
    shown = queue.select("customer_id", "anomaly_score", "rules_violated")
    return shown.orderBy(desc("anomaly_score"))


def _insights(warehouse: Warehouse, arguments: argparse.Namespace) -> DataFrame:
    """append three executive summaries to the insight log"""
    logged = insights.log_insights(
        _gold(warehouse, arguments), warehouse, **_get_model_kwargs(arguments)
    )
    return logged.select("insight_type", "headline_value", "executive_summary")


def _ask(warehouse: Warehouse, arguments: argparse.Namespace) -> DataFrame:
    """answer a table of questions from retrieved documents, or by generated SQL"""
    questions = warehouse.spark.read.parquet(arguments.questions)
    gold = _gold(warehouse, arguments)
    if arguments.by_sql:
        return analyst_sql.answer_with_sql(
            questions, gold, warehouse, **_get_model_kwargs(arguments)
        )
    logged = assistant.answer_and_log(
        questions,
        assistant.build_gold_corpus(gold),
        warehouse,
        encoder=arguments.encoder,
        encoder_name=arguments.encoder_name,
        **_get_model_kwargs(arguments),
    )
    return logged.select("question", "answer")


def _reports(warehouse: Warehouse, arguments: argparse.Namespace) -> DataFrame:
    """run audit, investigate, ask and insights in turn"""
    return refresh_reports(
        _gold(warehouse, arguments),
        warehouse.spark.read.parquet(arguments.questions),
        warehouse,
        encoder=arguments.encoder,
        encoder_name=arguments.encoder_name,
        **_get_model_kwargs(arguments),
    )


def _dashboard(warehouse: Warehouse, arguments: argparse.Namespace) -> DataFrame:
    """store the dashboard's headline and panels"""
    selection = Selection(arguments.regions, arguments.segments)
    return refresh_dashboard(warehouse, warehouse, selection)["headline"]


def _forecast(warehouse: Warehouse, arguments: argparse.Namespace) -> DataFrame:
    """store the sales and return forecasts and the scenario projections"""
    scenarios = (
        warehouse.spark.read.parquet(arguments.scenarios)
        if arguments.scenarios
        else None
    )
    stored = publish_forecasts(
        warehouse, warehouse, scenarios, arguments.horizon, arguments.regions
    )
    return stored["regional_sales_forecast"].orderBy("region_key", "year_month")


def _sql(warehouse: Warehouse, arguments: argparse.Namespace) -> DataFrame:
    """run a statement against the gold tables"""
    result = analyst_sql.run_statement(warehouse, arguments.statement)
    if arguments.export:
        print(f"Exported to {export_csv(result, arguments.export)}")
    return result


def _gold(warehouse: Warehouse, arguments: argparse.Namespace) -> CandidateTables:
    return CandidateTables(warehouse, {names[0]: names for names in arguments.fallback})


def _get_model_kwargs(arguments: argparse.Namespace) -> dict[str, TextModel]:
    """The ``model`` argument for a job, or none so that the job uses its stand-in."""
    if arguments.model is None:
        return {}
    return {"model": TextModel(arguments.model, arguments.pause, arguments.concurrency)}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds all tables"
    )
    commands = parser.add_subparsers(title="jobs", required=True)

    landing = argparse.ArgumentParser(add_help=False)
    landing.add_argument(
        "landing", help="the folder tree into which files are delivered"
    )
    model = argparse.ArgumentParser(add_help=False)
    model.add_argument(
        "--model", type=pkgutil.resolve_name, help="a text model as module:function"
    )
    model.add_argument(
        "--pause", type=float, default=TextModel.pause_seconds, metavar="SECONDS"
    )
    model.add_argument("--concurrency", type=int, default=TextModel.max_concurrency)
    model.add_argument(
        "--fallback",
        nargs="+",
        action="append",
        default=[],
        metavar="TABLE",
        help="a gold table, then the names to try if it is missing",
    )
    questions = argparse.ArgumentParser(add_help=False)
    questions.add_argument(
        "questions", help="a Parquet table with question_id and question"
    )
    questions.add_argument("--encoder", type=pkgutil.resolve_name, default=hashed_words)
    questions.add_argument(
        "--encoder-name", help="keep the documents' vectors under this name"
    )

    def command(job, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added = commands.add_parser(
            job.__name__.strip("_"), help=job.__doc__, parents=parents
        )
        added.set_defaults(job=job)
        return added

    command(_seed).add_argument("history", help="a folder of raw_FEED.parquet tables")
    command(_ingest, landing)
    options = command(_refresh, landing)
    options.add_argument(
        "--strict-quantity", action="store_true", help="reject quantities <= 0"
    )
    options.add_argument(
        "--partition-by-month", action="store_true", help="for ad-hoc SQL"
    )
    command(_update, landing)
    for job in (_audit, _investigate, _insights):
        command(job, model)
    command(_ask, model, questions).add_argument("--by-sql", action="store_true")
    command(_reports, model, questions)
    options = command(_dashboard)
    options.add_argument("--regions", nargs="+", default=())
    options.add_argument("--segments", nargs="+", default=())
    options = command(_forecast)
    options.add_argument("--horizon", type=int, metavar="MONTHS")
    options.add_argument("--regions", nargs="+", default=())
    options.add_argument("--scenarios", help="a Parquet table of what-if scenarios")
    options = command(_sql)
    options.add_argument("statement")
    options.add_argument(
        "--export", metavar="FOLDER", help="also write the result as CSV"
    )
    return parser
