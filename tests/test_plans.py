"""Tests for physical plan properties that affect performance on a large cluster."""

import re

import pytest

from tests.support import get_executed_plan, collect_sorted_tuples
from tillhouse.operators import ranking
from tillhouse.operators.frames import create_local_dataframe
from tillhouse.operators.joins import find_hot_keys
from tillhouse.plans import dashboard, kpis, risk, star
from tillhouse.plans.dashboard import Selection, StarSlice
from tillhouse.queries import assistant, executive, quality
from tillhouse.queries import dashboard as dashboard_queries
from tillhouse.queries import risk as risk_queries
from tillhouse.queries.inputs import open_tables
from tillhouse.session import settings


@pytest.fixture
def as_if_large(spark):
    """Lower Spark's size thresholds so small tables are planned like large ones."""
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "64",
    }
    with settings(spark, large_table_conf):
        yield


def make_skewed_key(prefix, num_keys):
    """Return a SQL expression for a skewed key where one value covers a third of the rows."""
    return f"concat('{prefix}', if(id % 3 = 0, 0, id % {num_keys}))"


@pytest.mark.parametrize(
    "build_sales, split_keys",
    [
        (star.fact_sales, {"customer_id", "order_id"}),
        (star.order_sales, {"customer_id"}),
    ],
)
def test_hot_keys_use_skew_join_unless_pre_aggregated(
    spark, as_if_large, build_sales, split_keys
):
    customers_df = spark.range(500).selectExpr(
        "concat('C', id) AS customer_id",
        "'Consumer' AS segment",
        "'East' AS region",
        "now() AS ingested_at",
    )
    orders_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "concat('O', id) AS order_id",
        f"{make_skewed_key('C', 500)} AS customer_id",
        "'VEN01' AS vendor_id",
        "timestamp_seconds(id * 7919) AS order_purchase_date",
        "now() AS ingested_at",
    )
    line_items_df = spark.range(0, 90_000, 1, 8).selectExpr(
        f"{make_skewed_key('O', 60_000)} AS order_id",
        "'P1' AS product_id",
        "false AS profit_missing_flag",
        *[
            f"sqrt(id) AS {name}"
            for name in ("sales_amount", "quantity", "profit", "discount")
        ],
    )
    sales_df = build_sales(line_items_df, star.customer_orders(orders_df, customers_df))
    plan = get_executed_plan(
        kpis.monthly_revenue_by_region(sales_df, star.dim_region(customers_df))
    )
    assert set(re.findall(r"Join\(skew=true\) \[(\w+)", plan)) == split_keys


def test_returns_to_sales_join_handles_order_id_skew(spark, as_if_large):
    returns_df = spark.range(0, 60_000, 1, 8).selectExpr(
        f"{make_skewed_key('O', 9_000)} AS order_id",
        "concat('C', id % 100) AS customer_id",
        "1 AS region_key",
        "sqrt(id) AS refund_amount",
        "'Approved' AS return_status",
        "'Late' AS return_reason",
    )
    identity_exprs = [f"concat('C', id) AS {name}" for name in risk.IDENTITY_COLUMNS]
    customers_df = spark.range(100).selectExpr(*identity_exprs)
    sales_df = spark.range(20_000).selectExpr("concat('O', id % 5000) AS order_id")
    plan = get_executed_plan(risk.return_profiles(returns_df, customers_df, sales_df))
    assert "Join(skew=true) [order_id" in plan


def test_kpi_prunes_unused_columns_and_avoids_repeated_parsing(spark, data_dirs):
    revenue_df = open_tables(spark, data_dirs["small"]).read(
        "agg_monthly_revenue_by_region"
    )
    plan = get_executed_plan(revenue_df)
    scanned_columns = set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"FileScan parquet \[(.*?)\]", plan)))
    )
    assert {"sales", "order_purchase_date"} <= scanned_columns
    assert not scanned_columns & {
        "discount",
        "order_approved_at",
        "customer_email",
        "source_file",
    }
    assert not re.search(r"Filter .*(try_cast|gettimestamp)", plan)


def test_dashboard_filters_are_pushed_down_to_fact_table_scan(
    spark, data_dirs, warehouse
):
    for name in ("fact_sales", "dim_region"):
        warehouse.replace(name, open_tables(spark, data_dirs["small"]).read(name))
    star_slice = StarSlice(warehouse, Selection(["East", "West"], ["Corporate"]))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(dashboard.monthly_trend(star_slice))
    assert (
        "In(region_key, [1,2])" in plan
        and "EqualTo(customer_segment,Corporate)" in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        quality.star_join_reconciliation,
        risk_queries.render_brief_prompts,
        executive.slow_inventory_kpi_payload,
        dashboard_queries.dashboard_all_selections,
        assistant.product_documents,
        assistant.extract_response_text,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, data_dirs, query):
    plan = get_executed_plan(query(spark, data_dirs["small"]))
    assert not re.search("Cartesian|NestedLoop|Python|Arrow|Pandas", plan)


def test_product_dimension_join_reuses_aggregate_partitioning(
    spark, as_if_large, data_dirs
):
    plan = get_executed_plan(assistant.product_documents(spark, data_dirs["medium"]))
    above_aggregate = plan.partition("HashAggregate")[0]
    assert above_aggregate.count("Exchange") == 1 and "product_name" in above_aggregate
    assert re.search(
        r"Exchange hashpartitioning\(year_month.*\n.*partial_count\(distinct", plan
    )


def test_find_hot_keys_detects_skewed_key_with_few_false_positives(spark):
    line_items_df = spark.range(0, 30_000, 1, 4).selectExpr(
        f"if(id % 3 = 1, NULL, {make_skewed_key('P', 5_000)}) AS product_id"
    )
    hot_keys = find_hot_keys(line_items_df, "product_id")
    assert "P0" in hot_keys and None not in hot_keys and len(hot_keys) <= 16
    assert find_hot_keys(line_items_df.limit(0), "product_id") == []


@pytest.mark.parametrize("best_sellers", [None, [], ["P1", "never sold"]])
def test_product_metrics_are_independent_of_hot_key_list(spark, best_sellers):
    line_items = [("O1", 1), ("O1", 1), ("O2", 1), (None, 1), ("O1", 2), (None, 3)]
    rows = [
        (*item, product_id) for item in line_items for product_id in (None, "P1", "P2")
    ]
    sales_df = create_local_dataframe(
        spark, rows, "order_id string, region_key int, product_id string"
    )
    measure_exprs = ("0.1D AS sales_amount", "1D AS quantity", "double(NULL) AS profit")
    sales_df = sales_df.selectExpr("*", "'2024-03' AS year_month", *measure_exprs)
    regions_df = create_local_dataframe(
        spark, [(1, "East")], "region_key int, region_name string"
    )
    expected_metrics = {
        1: ("East", 0.4, 4.0, None, 2),
        2: (None, 0.1, 1.0, None, 1),
        3: (None, 0.1, 1.0, None, 0),
    }
    assert collect_sorted_tuples(
        kpis.product_region_monthly(sales_df, regions_df, best_sellers)
    ) == [
        ("2024-03", region_key, product_id, *expected_metrics[region_key])
        for region_key in expected_metrics
        for product_id in (None, "P1", "P2")
    ]


def test_search_shuffles_hits_but_not_embeddings(spark, data_dirs):
    plan = get_executed_plan(assistant.top_k_retrieval(spark, data_dirs["small"]))
    above_search, _, below_search = plan.partition("MapInArrow")
    assert "Exchange" not in below_search and "embedding" not in above_search
    assert "Join" not in plan


def test_ranking_uses_range_partitioning_instead_of_per_region_window(
    spark, data_dirs, monkeypatch
):
    monkeypatch.setattr(ranking, "checkpoint", lambda df: df)
    plan = get_executed_plan(executive.slow_moving_products(spark, data_dirs["small"]))
    assert "rangepartitioning" in plan and not re.search(
        "percent_rank|row_number", plan
    )
