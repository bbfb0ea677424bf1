"""Test rules, joins, ranking, connected components and forecasting against reference results."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc, percent_rank, row_number

from tests.support import get_executed_plan, collect_sorted_tuples
from tillhouse.operators import ranking, rules
from tillhouse.operators.components import connected_components
from tillhouse.operators.forecasting import forecast, predict
from tillhouse.operators.frames import create_local_dataframe
from tillhouse.operators.joins import KeySet
from tillhouse.operators.rules import Rule
from tillhouse.session import settings


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so small inputs stay distributed like large ones."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_rules_report_all_failures_and_pass_null_conditions(spark):
    quality_rules = [
        Rule.not_blank("no_name", "name"),
        Rule("negative", "amount", "amount < 0"),
    ]
    df = create_local_dataframe(
        spark, [("a", None), ("b", -1), (" ", -1)], "name string, amount int"
    )
    assert collect_sorted_tuples(
        df.select(
            "name",
            rules.failure_reasons(quality_rules),
            rules.passes_rules(quality_rules),
        )
    ) == [
        (" ", "no_name;negative", False),
        ("a", "", True),
        ("b", "negative", False),
    ]


@pytest.mark.parametrize("bound, is_broadcast", [(1 << 20, True), (100, False)])
def test_keys_are_broadcast_only_within_size_limit(spark, bound, is_broadcast):
    keys_df = create_local_dataframe(
        spark, [(3,), (3,), (5,), (None,), (500,)], "id bigint"
    )
    conf_keys = [
        f"spark.sql.{prefix}autoBroadcastJoinThreshold" for prefix in ("", "adaptive.")
    ]
    with settings(spark, dict.fromkeys(conf_keys, "-1")):
        matched_df = KeySet(keys_df, bound).rows_of(spark.range(100))
        assert ("Broadcast" in get_executed_plan(matched_df)) == is_broadcast
    assert collect_sorted_tuples(matched_df) == [(3,), (5,)]


@pytest.fixture
def tied_rows(spark):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["big", "big", "small", None]),
            rng.choice([0, 0, rng.randrange(40)]),
            key,
        )
        for key in range(600)
    ]
    return create_local_dataframe(
        spark, [*rows, ("lone", 7, 600)], "region string, sales int, key int"
    )


def test_percent_ranks_match_window_function(many_tasks, tied_rows):
    expected = percent_rank().over(Window.partitionBy("region").orderBy("sales"))
    ranked_df = ranking.with_percent_rank(
        tied_rows, ["region"], ["sales"], "key", "rank"
    )
    assert collect_sorted_tuples(ranked_df) == collect_sorted_tuples(
        tied_rows.withColumn("rank", expected)
    )


def test_row_numbers_match_window_function(many_tasks, tied_rows):
    order_by = [desc("sales"), "key"]
    expected = row_number().over(Window.partitionBy("region").orderBy(*order_by))
    numbered_df = ranking.with_row_number(tied_rows, ["region"], order_by, "number")
    assert collect_sorted_tuples(numbered_df) == collect_sorted_tuples(
        tied_rows.withColumn("number", expected)
    )


def reference_components(edges):
    components = {}
    for src, dst in edges:
        if src != dst:
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    return sorted((node, min(component)) for node, component in components.items())


@pytest.mark.parametrize("edges_per_chunk", [4, 1_000_000])
def test_connected_components_handles_chains_hubs_and_cycles(
    spark, many_tasks, edges_per_chunk
):
    rng = random.Random(5)
    chain = rng.sample([f"chain{i}" for i in range(150)], 150)
    edges = [
        *zip(chain, chain[1:]),
        *[(f"sorted{i:03}", f"sorted{i + 1:03}") for i in range(60)],
        *[("spoke50", f"spoke{i}") for i in range(100)],
        *[(f"r{rng.randrange(120)}", f"r{rng.randrange(120)}") for _ in range(80)],
        *[("é", "𝄞"), ("𝄞", "ｚ"), ("ｚ", "é"), ("ｚ", "é"), ("loop", "loop")],
    ]
    edges_df = create_local_dataframe(spark, edges, "one string, other string")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        assert collect_sorted_tuples(
            connected_components(edges_df, edges_per_chunk)
        ) == reference_components(edges)


def test_prediction_recovers_trend_and_seasonality():
    months = np.arange(42)
    series = (100 + 3 * months) * np.where(months % 12 >= 10, 1.8, 1.0)
    assert predict(series[:30], 12) == pytest.approx(series[30:], rel=0.05)


@pytest.mark.parametrize(
    "history", [[0] * 12, [900, 500, 100, 0, 0, 0], [5], [0] * 11 + [7], [-4] * 12]
)
def test_predictions_are_finite_and_non_negative(history):
    predicted = predict(np.array(history, float), 6)
    assert (
        len(predicted) == 6 and np.isfinite(predicted).all() and (predicted >= 0).all()
    )


def test_backtest_does_not_leak_holdout_months(spark):
    def run_backtest(last_value):
        rows = [("a", month, 10.0) for month in range(0, 13)] + [("a", 14, last_value)]
        rows += [("late", 15, 99.0)]
        monthly_df = create_local_dataframe(
            spark, rows, "name string, month int, value double"
        )
        return forecast(monthly_df, ["name"], last_month=14, horizon=2).filter(
            "row_kind = 'backtest'"
        )

    normal_df = run_backtest(10.0)
    spiked_df = run_backtest(1e6)
    assert collect_sorted_tuples(normal_df.drop("actual")) == collect_sorted_tuples(
        spiked_df.drop("actual")
    )
    assert collect_sorted_tuples(spiked_df, "name", "month", "actual", "baseline") == [
        ("a", 13, 0.0, 10.0),
        ("a", 14, 1e6, 10.0),
        ("late", 13, 0.0, 0.0),
        ("late", 14, 0.0, 0.0),
    ]


def test_forecast_requires_one_year_of_history(spark):
    monthly_df = create_local_dataframe(
        spark, [("a", 4, 1.0)], "name string, month int, value double"
    )
    assert forecast(monthly_df, ["name"], last_month=14, horizon=3).count() == 0
    assert forecast(monthly_df, ["name"], last_month=15, horizon=3).count() == 6
