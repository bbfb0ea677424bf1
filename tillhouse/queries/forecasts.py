"""Forecast queries for sales, returns and what-if scenarios."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import forecasts
from tillhouse.plans.forecasts import Scenario, last_complete_month
from tillhouse.queries.inputs import open_tables


def regional_sales_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 6, regions: Sequence[str] = ()
) -> DataFrame:
    """Forecast and backtest sales over ``horizon`` months for all or selected regions."""
    read = open_tables(spark, data_dir).read
    last_month = last_complete_month(read("bronze_transactions"))
    forecast_df = forecasts.regional_sales(read("order_sales"), last_month, horizon)
    return forecasts.filter_by_regions(forecast_df, read("dim_region"), regions)


def return_volume_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 3, regions: Sequence[str] = ()
) -> DataFrame:
    """Forecast and backtest return volume over ``horizon`` months for all or selected regions."""
    read = open_tables(spark, data_dir).read
    last_month = last_complete_month(read("bronze_returns"))
    forecast_df = forecasts.return_volume(read("fact_return"), last_month, horizon)
    return forecasts.filter_by_regions(forecast_df, read("dim_region"), regions)


def forecast_scenarios(
    spark: SparkSession, data_dir: str, scenarios: Sequence[Scenario] = ()
) -> DataFrame:
    """Project monthly segment margins, vendor sales and active customers for each scenario.

    If ``scenarios`` is empty, use the ``planning_scenarios`` input table, falling back to the
    default scenarios if that table does not exist.
    """
    gold = open_tables(spark, data_dir)
    if not scenarios and gold.exists("planning_scenarios"):
        scenarios_df = gold.read("planning_scenarios")
    else:
        scenarios_df = forecasts.build_scenario_table(
            spark, scenarios or forecasts.SCENARIOS
        )
    read = gold.pin(order_sales=gold.read("order_sales").drop("order_id")).read
    return forecasts.scenario_projections(
        read("order_sales"),
        read("fact_return"),
        read("dim_region"),
        read("dim_vendor"),
        last_complete_month(read("bronze_transactions")),
        scenarios_df,
    )
