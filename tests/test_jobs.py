"""Tests for the tables that batch jobs write and the requests they send to the text model."""

import json
import re
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark import AccumulatorParam

from tests.support import collect_dicts, collect_sorted_tuples
from tillhouse.jobs import analyst_sql, assistant, audit, insights, investigations
from tillhouse.jobs.dashboard import refresh_dashboard
from tillhouse.jobs.refresh import refresh_gold, refresh_silver
from tillhouse.jobs.reports import refresh_reports
from tillhouse.models.generation import TextModel
from tillhouse.operators.frames import create_local_dataframe, union_by_name
from tillhouse.plans import executive, quality, silver
from tillhouse.plans.dashboard import Selection, StarSlice
from tillhouse.queries import assistant as assistant_queries
from tillhouse.queries import executive as executive_queries
from tillhouse.queries.inputs import open_tables
from tillhouse.session import settings
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.feeds import LINEAGE_COLUMNS
from tillhouse.sources.warehouse import MissingTableError, Warehouse

NOW = datetime(2025, 8, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def stored(spark, data_dirs, tmp_path_factory):
    """Return a warehouse with silver and gold tables built from the edge-case dataset."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("stored")))
    refresh_silver(Dataset(spark, data_dirs["awkward"]), warehouse, now=NOW)
    refresh_gold(warehouse, warehouse)
    return warehouse


@pytest.fixture
def recording_model(spark):
    """Return a factory for a fixed-response stub model and an accumulator of its requests."""

    class ListAccumulatorParam(AccumulatorParam):
        def zero(self, value):
            return []

        def addInPlace(self, left, right):
            return left + right

    def make_model(response):
        requests = spark.sparkContext.accumulator([], ListAccumulatorParam())

        def complete(prompt, temperature, max_tokens):
            requests.add([(temperature, max_tokens)])
            return response

        return TextModel(complete, pause_seconds=0.001, max_concurrency=2), requests

    return make_model


def test_each_bronze_row_is_written_once_with_lineage(spark, stored, data_dirs):
    summary = {
        name: rest
        for name, *rest in collect_sorted_tuples(stored.read("quality_run_summary"))
    }
    for entity in silver.ENTITIES:
        bronze_df = Dataset(spark, data_dirs["awkward"]).read(entity.bronze_table)
        accepted = collect_sorted_tuples(
            stored.read(entity.silver_table), *LINEAGE_COLUMNS, "loaded_at"
        )
        rejected = collect_sorted_tuples(
            stored.read(entity.quarantine_table), *LINEAGE_COLUMNS, "evaluated_at"
        )
        lineage_rows = collect_sorted_tuples(bronze_df, *LINEAGE_COLUMNS)
        assert sorted(accepted + rejected) == [
            (*lineage, NOW) for lineage in lineage_rows
        ]
        assert summary[entity.name] == [len(accepted), len(rejected), NOW]


def test_quarantine_preserves_raw_record(stored):
    rejected_df = stored.read("quarantine_transactions").filter("sales_amount IS NULL")
    assert "-$5" in {
        json.loads(raw).get("sales")
        for (raw,) in collect_sorted_tuples(rejected_df, "raw_record")
    }


def test_observed_expectation_metrics_match_recomputed_metrics(stored):
    expected_df = union_by_name(
        quality.expectation_metrics(entity, stored.read(entity.silver_table))
        for entity in silver.ENTITIES
    )
    assert collect_sorted_tuples(
        stored.read("expectation_metrics").drop("evaluated_at")
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("inputs", ["awkward", "empty"])
def test_partitioning_by_month_keeps_all_rows_and_columns(
    spark, data_dirs, warehouse, inputs
):
    source_tables = open_tables(spark, data_dirs[inputs])
    row_counts = dict(
        collect_sorted_tuples(
            refresh_gold(source_tables, warehouse, True), "table_name", "row_count"
        )
    )
    expected_df = source_tables.read("fact_sales")
    assert collect_sorted_tuples(
        warehouse.read("fact_sales"), *expected_df.columns
    ) == collect_sorted_tuples(expected_df)
    assert row_counts["fact_sales"] == expected_df.count()
    partition_dirs = Path(warehouse.folder("fact_sales")).glob("version=1/year_month=*")
    assert (
        len(list(partition_dirs)) == expected_df.select("year_month").distinct().count()
    )


def test_conform_preserves_extra_product_columns(spark):
    bronze_df = create_local_dataframe(
        spark,
        [("P1", "Kettle", "2 kg", "x", "y", "z", "products.json", NOW)],
        "Product_ID string, product_name string, `net.weight` string, failure_reasons string, "
        "raw_record string, loaded_at string, source_file string, ingested_at timestamp",
    )
    [product] = collect_dicts(silver.conform(silver.PRODUCTS, bronze_df))
    assert product["product_id"] == "P1" and product["net.weight"] == "2 kg"
    assert {"x", "y", "z"} <= set(product.values())


def test_audit_explains_each_issue_with_one_model_request(
    stored, warehouse, recording_model
):
    for issue in collect_dicts(audit.publish_audit_report(stored, warehouse)):
        for column in ("field_affected", "issue_type", "rejected_record_count"):
            assert str(issue[column]) in issue["ai_business_impact_explanation"]

    model, requests = recording_model(
        [{"type": "reasoning"}, {"type": "text", "text": "Noted."}]
    )
    report_df = audit.publish_audit_report(stored, warehouse, model, NOW)
    explanations = collect_sorted_tuples(
        report_df, "ai_business_impact_explanation", "generated_at"
    )
    assert set(explanations) == {("Noted.", NOW)}
    assert requests.value == [(0.2, 600)] * report_df.count()


def test_audit_skips_missing_or_malformed_quarantine_tables(spark, warehouse):
    warehouse.replace("quarantine_orders", spark.range(3))
    assert audit.publish_audit_report(warehouse, warehouse).count() == 0

    reasons = [("null_vendor_id; new_rule",), ("new_rule",), (None,)]
    warehouse.replace(
        "quarantine_vendors",
        create_local_dataframe(spark, reasons, "failure_reasons string"),
    )
    assert collect_sorted_tuples(audit.summarize_quarantine_issues(warehouse)) == [
        ("vendors", "unknown", "new_rule", 2),
        ("vendors", "vendor_id", "null_vendor_id", 1),
    ]


def test_briefs_are_generated_only_for_flagged_customers(
    stored, warehouse, recording_model
):
    queue = collect_dicts(investigations.publish_investigation_queue(stored, warehouse))
    assert len(queue) == investigations.get_flagged_customers(stored).count() > 0
    for case in queue:
        assert case["anomaly_score"] >= 40
        assert f"{case['total_return_value']:.2f}" in case["ai_investigation_brief"]

    model, requests = recording_model("Check it.")
    investigations.publish_investigation_queue(stored, warehouse, model).collect()
    assert requests.value == [(0.1, 700)] * len(queue)


def test_missing_gold_table_error_includes_table_name(warehouse):
    with pytest.raises(MissingTableError, match="fact_return"):
        investigations.publish_investigation_queue(warehouse, warehouse)
    with pytest.raises(MissingTableError, match="products_v2, dim_product"):
        assistant.build_gold_corpus(
            warehouse, {"dim_product": ["products_v2", "dim_product"]}
        )


def test_assistant_appends_each_run_to_history(
    spark, stored, warehouse, recording_model
):
    questions = ["Lamp in West?", "Lamp in West?", "", "Refunds of vendor VEN03"]
    questions_df = create_local_dataframe(
        spark, enumerate(questions), "question_id bigint, question string"
    )
    corpus_df = assistant.build_gold_corpus(stored)
    first_run_df = assistant.answer_and_log(questions_df, corpus_df, warehouse)
    model, requests = recording_model(" ")
    second_run_df = assistant.answer_and_log(questions_df, corpus_df, warehouse, model)

    hits = [
        json.loads(text)
        for _, text in collect_sorted_tuples(
            first_run_df, "question_id", "retrieved_documents"
        )
    ]
    assert hits[0] == hits[1]
    assert "Lamp" in hits[0][0]["text"] and hits[0][0]["region_name"] == "West"
    assert (
        list(hits[3][0]) == [*corpus_df.columns, "score"]
        and hits[3][0]["entity_key"] == "VEN03"
    )
    for question_hits in hits:
        assert len(question_hits) == 12
        assert question_hits == sorted(
            question_hits, key=lambda hit: (-hit["score"], hit["doc_id"])
        )
    assert (
        collect_sorted_tuples(second_run_df, "answer")
        == [(assistant.FALLBACK_ANSWER,)] * 4
    )
    assert requests.value == [(0.0, 700)] * 4
    assert (
        len(
            set(
                collect_sorted_tuples(
                    warehouse.read(assistant.HISTORY_TABLE), "query_id"
                )
            )
        )
        == 8
    )


def test_empty_corpus_returns_fallback_without_calling_model(
    spark, data_dirs, warehouse, recording_model
):
    questions_df = create_local_dataframe(
        spark, [(1, "Anything?")], "question_id bigint, question string"
    )
    corpus_df = assistant.build_gold_corpus(open_tables(spark, data_dirs["empty"]))
    model, requests = recording_model("A guess.")
    logged_df = assistant.answer_and_log(questions_df, corpus_df, warehouse, model)
    expected = [(0, "[]", assistant.FALLBACK_ANSWER)]
    assert (
        collect_sorted_tuples(logged_df, "hit_count", "retrieved_documents", "answer")
        == expected
    )
    assert requests.value == []


def test_insights_include_payload_and_cite_only_payload_figures(stored, warehouse):
    for insight in collect_dicts(insights.log_insights(stored, warehouse)):
        build_payload, table_name, headline_column = insights.INSIGHTS[
            insight["insight_type"]
        ]
        [payload] = collect_dicts(build_payload(stored.read(table_name)))
        assert json.loads(insight["kpi_payload_json"]) == payload
        assert insight["headline_value"] == payload[headline_column]
        figures = re.findall(r"\d+(?:\.\d+)?", insight["executive_summary"])
        assert figures and all(
            figure in insight["kpi_payload_json"] for figure in figures
        )


def test_every_run_appends_three_insights_even_without_sales(
    spark, data_dirs, warehouse, recording_model
):
    gold_tables = open_tables(spark, data_dirs["empty"])
    model, requests = recording_model("Quiet.")
    for _ in range(2):
        logged_df = insights.log_insights(gold_tables, warehouse, model, NOW)
        assert (
            collect_sorted_tuples(logged_df, "headline_value", "generated_at")
            == [(0.0, NOW)] * 3
        )
    assert warehouse.read(insights.LOG_TABLE).count() == 6
    assert requests.value == [(0.25, 650)] * 6


def test_filter_with_no_matches_returns_zeros_and_empty_panels(stored, warehouse):
    panels = refresh_dashboard(stored, warehouse, Selection(regions=["east"]))
    assert collect_sorted_tuples(panels.pop("headline")) == [
        (0.0, 0.0, 0, 0, 0.0, "N/A", "N/A", 0, 0)
    ]
    assert [warehouse.read(f"dashboard_{name}").count() for name in panels] == [0] * 7


def test_segment_filter_applies_to_sales_but_not_returns(stored):
    unfiltered = StarSlice(stored)
    all_segments = StarSlice(
        stored, Selection(segments=["Consumer", "Corporate", "Home Office"])
    )
    corporate = StarSlice(stored, Selection(segments=["Corporate"]))
    assert (
        0
        < corporate.sales.count()
        < unfiltered.sales.count()
        == all_segments.sales.count()
    )
    assert corporate.returns.count() == unfiltered.returns.count()


def test_run_statement_binds_named_parameters(stored):
    statement = "SELECT region_key FROM dim_region WHERE region_name = :name"
    assert collect_sorted_tuples(
        analyst_sql.run_statement(stored, statement, {"name": "West"})
    ) == [(2,)]


def test_generated_sql_is_isolated_and_restricted_to_gold_tables(
    spark, stored, warehouse
):
    # The stub model echoes each question, so these statements act as the generated SQL.
    expected_statuses = {
        "```sql\nWITH r AS (SELECT * FROM dim_region)\n"
        "SELECT region_key FROM r ORDER BY 1 DESC;\n```": "answered",
        "SELECT * FROM dim_region WHERE false": "no_rows",
        "": "no_statement",
        "DROP VIEW dim_region": "failed",
        "SELECT missing FROM dim_region": "failed",
        "SELECT raise_error(region_name) FROM dim_region": "failed",
        "SELECT (SELECT max(id) FROM payroll) FROM dim_region": "failed",
        f"SELECT * FROM parquet.`{stored.folder('silver_customers')}`": "failed",
        "WITH payroll AS (SELECT * FROM payroll) SELECT * FROM payroll": "failed",
        "SELECT * FROM range(9) CROSS JOIN range(9)": "failed",
        "SELECT count(*) FROM fact_sales, fact_return": "failed",
        "SELECT region_key / n FROM dim_region, (SELECT count(*) n FROM dim_date)": "answered",
        "SELECT reflect/* hidden */('java.lang.System', 'nanoTime')": "failed",
        "SELECT TRANSFORM(region_key) USING 'cat' FROM dim_region": "failed",
    }
    spark.range(1).createOrReplaceTempView("payroll")
    questions_df = create_local_dataframe(
        spark, enumerate(expected_statuses), "question_id bigint, question string"
    )
    echo_model = TextModel.in_process(
        lambda prompt, *_: prompt.partition("Facts:\n")[2]
    )

    answers_df = analyst_sql.answer_with_sql(
        questions_df, stored, warehouse, echo_model
    )

    assert (
        dict(collect_sorted_tuples(answers_df, "question", "status"))
        == expected_statuses
    )
    rows = collect_sorted_tuples(
        answers_df.filter("question_id = 0"), "row_order", "result_row"
    )
    assert [json.loads(row)["region_key"] for _, row in rows] == [99, 5, 4, 3, 2, 1]
    assert [row_number for row_number, _ in rows] == [1, 2, 3, 4, 5, 6]
    assert spark.catalog.tableExists("dim_region")


def run_sql_answers(stored, warehouse, *questions, **model):
    questions_df = create_local_dataframe(
        stored.spark, enumerate(questions), "question_id bigint, question string"
    )
    return analyst_sql.answer_with_sql(questions_df, stored, warehouse, **model)


def test_large_result_is_numbered_consecutively_and_written_by_multiple_tasks(
    spark, stored, warehouse
):
    statement = (
        "SELECT region_key * 10000 + n AS n FROM dim_region "
        "LATERAL VIEW explode(sequence(0, 9999)) AS n ORDER BY 1"
    )
    large_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with settings(spark, large_data_conf):
        model = TextModel.in_process(lambda *_: statement)
        answers_df = run_sql_answers(stored, warehouse, "Count.", model=model)
    row_numbers, rows = zip(
        *collect_sorted_tuples(answers_df, "row_order", "result_row")
    )
    values = [json.loads(row)["n"] for row in rows]
    assert row_numbers == tuple(range(1, 60_001)) and values == sorted(values)
    assert (
        answers_df.groupBy("_metadata.file_name")
        .count()
        .filter("count > 30000")
        .isEmpty()
    )


def test_storage_error_is_raised_instead_of_marking_statement_failed(stored, warehouse):
    class MissingFilesWarehouse(Warehouse):
        def read(self, name):
            return regions_df if name == "dim_region" else stored.read(name)

    regions_df = warehouse.replace("dim_region", stored.read("dim_region"))
    for file in Path(warehouse.folder("dim_region")).rglob("*.parquet"):
        file.unlink()
    model = TextModel.in_process(lambda *_: "SELECT * FROM dim_region")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_sql_answers(
            MissingFilesWarehouse(stored.spark, stored.root),
            warehouse,
            "Regions?",
            model=model,
        )


def test_stub_model_answers_to_common_questions_match_gold_tables(stored, warehouse):
    answers_df = run_sql_answers(
        stored,
        warehouse,
        "What products are slow-moving in the West?",
        "Name the vendor with the highest return rate.",
        "List the East's top-selling categories.",
    )
    slow_products, (vendor,), categories = (
        [
            json.loads(row)
            for (row,) in collect_sorted_tuples(
                answers_df.filter(f"question_id = {question_id}"), "result_row"
            )
        ]
        for question_id in range(3)
    )
    monthly_df = stored.read("agg_product_region_monthly")
    ranked_df = executive.slow_moving_products(executive.product_totals(monthly_df))
    flagged_df = ranked_df.filter("region_name = 'West' AND slow_moving_flag")
    assert sorted(
        (row["product_id"],) for row in slow_products
    ) == collect_sorted_tuples(flagged_df, "product_id")
    ratios = collect_sorted_tuples(
        stored.read("agg_vendor_return_rate"), "refund_to_sales_ratio"
    )
    assert (vendor["refund_to_sales_ratio"],) == ratios[-1]
    matched_df = monthly_df.join(stored.read("dim_product"), "product_id", "semi")
    east_df = matched_df.filter("region_name = 'East'")
    expected_sales = sum(
        sales for (sales,) in collect_sorted_tuples(east_df, "total_sales")
    )
    assert sum(row["sales"] for row in categories) == pytest.approx(
        expected_sales, abs=0.1
    )


def test_all_reports_support_system_messages_and_fallback_table_names(
    spark, stored, warehouse
):
    def complete(prompt, temperature, max_tokens, system):
        return system[:12] if system and system not in prompt else None

    questions_df = create_local_dataframe(
        spark, [(1, "Tea?"), (2, "")], "question_id bigint, question string"
    )
    options = {
        "model": TextModel.in_process(complete),
        "candidates": {"fact_return": ["returns_fact", "fact_return"]},
    }
    first_run, second_run = (
        collect_sorted_tuples(
            refresh_reports(stored, questions_df, warehouse, **options)
        )
        for _ in range(2)
    )
    issues_df = audit.summarize_quarantine_issues(stored)
    flagged_df = investigations.get_flagged_customers(stored)
    issue_counts = [
        count for (count,) in collect_sorted_tuples(issues_df, "rejected_record_count")
    ]
    scores = [score for (score,) in collect_sorted_tuples(flagged_df, "anomaly_score")]
    assert first_run == second_run and first_run[1:] == [
        (audit.REPORT_TABLE, len(issue_counts), sum(issue_counts), len(issue_counts)),
        (investigations.QUEUE_TABLE, len(scores), sum(scores), len(scores)),
        (assistant.HISTORY_TABLE, 2, 24, 2),
    ]
    assert (
        collect_sorted_tuples(warehouse.read(insights.LOG_TABLE), "executive_summary")
        == [("The board me",)] * 6
    )
    assert warehouse.read(audit.REPORT_TABLE).count() == len(issue_counts)
    with pytest.raises(MissingTableError, match="returns_fact"):
        refresh_reports(
            stored,
            questions_df,
            warehouse,
            candidates={"fact_return": ["returns_fact"]},
        )


def test_named_encoder_embeds_each_document_once_across_runs(spark, warehouse):
    encoded_count = spark.sparkContext.accumulator(0)

    def encode(texts):
        encoded_count.add(sum(text.startswith("note") for text in texts))
        return [[len(text), 1] for text in texts]

    questions_df = create_local_dataframe(
        spark, [(1, "Why?")], "question_id bigint, question string"
    )
    for corpus_size in (20, 25):
        corpus_df = spark.range(corpus_size).selectExpr(
            "string(id) AS doc_id", "'note ' || id AS text"
        )
        logged_df = assistant.answer_and_log(
            questions_df, corpus_df, warehouse, encoder=encode, encoder_name="lengths"
        )
        assert (
            collect_sorted_tuples(logged_df, "hit_count") == [(12,)]
            and encoded_count.value == corpus_size
        )


def test_insights_match_between_raw_and_stored_tables(spark, stored, data_dirs):
    from_raw_df = executive_queries.executive_insight_log(spark, data_dirs["awkward"])
    from_stored_df = executive_queries.executive_insight_log(
        spark, data_dirs["empty"], stored
    )
    assert collect_sorted_tuples(from_raw_df) == collect_sorted_tuples(from_stored_df)


def test_assess_snapshot_requires_non_empty_response(stored):
    snapshot_df = executive.revenue_snapshot(
        stored.read("agg_monthly_revenue_by_region")
    )
    (row,) = collect_dicts(insights.assess_snapshot(snapshot_df))
    assert json.loads(row["payload"])["top_region"] in row["raw_ai_response"]
    with pytest.raises(Exception, match="empty reply"):
        insights.assess_snapshot(snapshot_df, TextModel.in_process(lambda *_: " "))


def test_stub_model_generates_valid_sql_for_realistic_questions(spark, data_dirs):
    answers = collect_dicts(
        assistant_queries.natural_language_sql_answers(spark, data_dirs["small"])
    )
    statuses = {row["question_id"]: row["status"] for row in answers}
    assert (
        len(statuses)
        == Dataset(spark, data_dirs["small"]).read("analyst_questions").count()
    )
    assert "answered" in statuses.values() and "failed" not in statuses.values()
    for row in answers:
        if "vendor_name" in (row["result_row"] or ""):
            assert (
                json.loads(row["result_row"])["vendor_name"].lower()
                in row["question"].lower()
            )
