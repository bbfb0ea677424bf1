"""Forecast job: publish the forecast and scenario projection tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillhouse.operators.frames import union_by_name
from tillhouse.plans import forecasts, silver
from tillhouse.sources.warehouse import Tables, Warehouse


def publish_forecasts(
    tables: Tables,
    warehouse: Warehouse,
    scenarios: DataFrame | None = None,
    horizon: int | None = None,
    regions: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Rebuild the three forecast tables from silver and gold and return them by name.

    ``horizon`` and ``regions`` apply to the sales and return forecasts; scenarios define their own.
    """
    horizon_kwargs = {"horizon": horizon} if horizon else {}

    def build_regional_forecast(
        plan: Callable, facts: DataFrame, month: int | None
    ) -> DataFrame:
        forecast_df = plan(facts, month, **horizon_kwargs)
        return forecasts.filter_by_regions(
            forecast_df, tables.read("dim_region"), regions
        )

    def get_last_complete_month(entity: silver.Entity) -> int | None:
        table_names = (entity.silver_table, entity.quarantine_table)
        ingestion_times_df = union_by_name(
            tables.read(name).select("ingested_at") for name in table_names
        )
        return forecasts.last_complete_month(ingestion_times_df)

    sales_df = tables.read("fact_sales")
    returns_df = tables.read("fact_return")
    sales_month = get_last_complete_month(silver.TRANSACTIONS)
    returns_month = get_last_complete_month(silver.RETURNS)
    forecast_dfs = {
        "regional_sales_forecast": build_regional_forecast(
            forecasts.regional_sales, sales_df, sales_month
        ),
        "return_volume_forecast": build_regional_forecast(
            forecasts.return_volume, returns_df, returns_month
        ),
        "forecast_scenarios": forecasts.scenario_projections(
            sales_df,
            returns_df,
            tables.read("dim_region"),
            tables.read("dim_vendor"),
            sales_month,
            (
                forecasts.build_scenario_table(tables.spark)
                if scenarios is None
                else scenarios
            ),
        ),
    }
    return {name: warehouse.replace(name, df) for name, df in forecast_dfs.items()}
