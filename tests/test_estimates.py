"""Test approximate aggregates against exact results, and forecasts against holdout months."""

import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from tests.support import collect_dicts, collect_sorted_tuples
from tillhouse.plans import kpis
from tillhouse.plans.forecasts import Scenario
from tillhouse.queries import executive, forecasts, gold
from tillhouse.queries.inputs import open_tables


@pytest.mark.parametrize("inputs", ["medium", "awkward"])
def test_approx_order_counts_are_within_tolerance(spark, data_dirs, inputs):
    orders = defaultdict(list)
    sales_df = open_tables(spark, data_dirs[inputs]).read("fact_sales")
    for product_id, region_key, order_id in collect_sorted_tuples(
        sales_df, "product_id", "region_key", "order_id"
    ):
        orders[product_id, region_key].append(order_id)
        orders[product_id, 0].append(order_id)

    estimates = collect_sorted_tuples(
        gold.approx_product_order_counts(spark, data_dirs[inputs])
    )

    assert len(estimates) == len(orders)
    for product_id, region_key, line_count, approx_orders in estimates:
        assert line_count == len(orders[product_id, region_key])
        assert approx_orders == pytest.approx(
            len(set(orders[product_id, region_key])), rel=0.05
        )


def test_large_approx_order_counts_ignore_duplicates_and_partitioning(spark):
    sales_df = spark.range(300_000).selectExpr(
        "'P' AS product_id", "int(1 + id % 2) AS region_key", "string(id) AS order_id"
    )
    counts, counts_with_duplicates = (
        collect_sorted_tuples(
            kpis.approx_product_order_counts(df), "region_key", "approx_orders"
        )
        for df in (sales_df, sales_df.union(sales_df).repartition(5))
    )
    assert counts == counts_with_duplicates
    assert dict(counts) == pytest.approx({0: 300_000, 1: 150_000, 2: 150_000}, rel=0.05)


@pytest.mark.parametrize("inputs", ["medium", "awkward"])
def test_slow_mover_cutoffs_approximate_20th_percentile_per_region(
    spark, data_dirs, inputs
):
    sales_by_region = defaultdict(list)
    ranked_df = executive.slow_moving_products(spark, data_dirs[inputs])
    for region, amount in collect_sorted_tuples(
        ranked_df, "region_name", "region_product_sales"
    ):
        sales_by_region[region].append(amount)

    cutoffs = collect_sorted_tuples(
        executive.approx_slow_mover_cutoffs(spark, data_dirs[inputs])
    )

    assert {region: count for region, count, _ in cutoffs} == {
        region: len(amounts) for region, amounts in sales_by_region.items()
    }
    for region, count, cutoff in cutoffs:
        ranks = [
            rank
            for rank, amount in enumerate(sales_by_region[region], start=1)
            if amount == cutoff
        ]
        assert min(abs(rank - 0.2 * count) for rank in ranks) <= 0.01 * count + 1


@pytest.mark.parametrize(
    "query, measure, horizon, error_share",
    [
        (forecasts.regional_sales_forecast, "sales", 6, 0.75),
        (forecasts.return_volume_forecast, "returns", 3, 0.8),
    ],
)
def test_backtests_outperform_mean_baseline(
    spark, data_dirs, query, measure, horizon, error_share
):
    rows = collect_dicts(query(spark, data_dirs["large"]))
    backtest_rows = [row for row in rows if row["row_kind"] == "backtest"]
    forecast_rows = [row for row in rows if row["row_kind"] == "forecast"]

    def sum_absolute_errors(prefix):
        return sum(
            abs(row[f"{prefix}_{measure}"] - row[f"actual_{measure}"])
            for row in backtest_rows
        )

    assert sum_absolute_errors("predicted") <= error_share * sum_absolute_errors(
        "baseline"
    )
    assert (
        len(backtest_rows)
        == len(forecast_rows)
        == horizon * len({row["region_key"] for row in rows})
    )
    assert max(row["year_month"] for row in backtest_rows) < min(
        row["year_month"] for row in forecast_rows
    )
    assert all(row[f"actual_{measure}"] is None for row in forecast_rows)
    assert all(0 <= row[f"predicted_{measure}"] < math.inf for row in rows)


@pytest.mark.parametrize(
    "query",
    [
        forecasts.regional_sales_forecast,
        forecasts.return_volume_forecast,
        forecasts.forecast_scenarios,
    ],
)
def test_empty_input_produces_empty_forecast(spark, data_dirs, query):
    assert query(spark, data_dirs["empty"]).count() == 0


def test_scenario_adjustments_apply_to_each_metric(spark, data_dirs):
    scenarios = [
        Scenario("same"),
        Scenario("boom", customers=0.5, price=1.0, return_rate=-0.5),
    ]
    projected_df = forecasts.forecast_scenarios(spark, data_dirs["small"], scenarios)
    boom_adjustments = {
        "buying_customers": lambda value: 1.5 * value,
        "sales": lambda value: 3 * value,
        "refunds": lambda value: 1.5 * value,
        "refund_rate_pct": lambda value: value / 2,
        "profit_margin_pct": lambda value: 50 + value / 2,
    }
    rows = collect_dicts(projected_df.filter(col("metric").isin(*boom_adjustments)))
    assert {row["metric"] for row in rows} == set(boom_adjustments)
    assert len({row["year_month"] for row in rows}) == 12
    for row in rows:
        expected = row["forecast_value"]
        if row["scenario"] == "boom":
            expected = boom_adjustments[row["metric"]](expected)
        assert row["scenario_value"] == pytest.approx(expected)


def test_each_requested_scenario_is_projected_over_its_own_horizon(spark, data_dirs):
    scenarios = collect_dicts(
        open_tables(spark, data_dirs["small"]).read("planning_scenarios")
    )
    horizons = {row["scenario_id"]: row["horizon_months"] for row in scenarios}
    projected_df = forecasts.forecast_scenarios(spark, data_dirs["small"])
    month_counts_df = (
        projected_df.select("scenario_id", "year_month")
        .distinct()
        .groupBy("scenario_id")
        .count()
    )
    expected = {
        scenario_id: horizon or 12
        for scenario_id, horizon in horizons.items()
        if horizon != 0
    }
    assert dict(collect_sorted_tuples(month_counts_df)) == expected
    assert projected_df.filter(
        "metric IN ('sales', 'refunds') AND scenario_value < 0"
    ).isEmpty()


def test_backtest_reports_actuals_and_baseline_for_selected_region_and_horizon(
    spark, data_dirs
):
    rows = collect_dicts(
        forecasts.regional_sales_forecast(spark, data_dirs["medium"], 2, ["West"])
    )
    revenue_df = open_tables(spark, data_dirs["medium"]).read(
        "agg_monthly_revenue_by_region"
    )
    west_sales = dict(
        collect_sorted_tuples(
            revenue_df.filter("region_key = 2"), "year_month", "total_sales"
        )
    )
    backtest_rows = [row for row in rows if row["row_kind"] == "backtest"]
    backtest_start = min(row["year_month"] for row in backtest_rows)
    training_sales = [
        amount for month, amount in west_sales.items() if month < backtest_start
    ]
    assert [row["region_key"] for row in rows] == [2] * 4
    for row in backtest_rows:
        assert row["actual_sales"] == west_sales[row["year_month"]]
        assert row["baseline_sales"] == pytest.approx(
            sum(training_sales) / len(training_sales)
        )
