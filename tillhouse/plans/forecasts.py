"""Forecasts of sales and returns, and projections under an analyst's what-if scenarios."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
)

from tillhouse.functions import exact, times
from tillhouse.operators.forecasting import forecast
from tillhouse.operators.frames import create_local_dataframe, union_by_name
from tillhouse.plans.star import with_region_name

DEFAULT_HORIZON = 12

_SCENARIO_PARAMETERS = ("customers", "basket", "price", "unit_cost", "return_rate")


@dataclass(frozen=True)
class Scenario:
    """Fractional adjustments to the forecast, e.g. ``price=0.05`` is a 5% price increase.

    ``customers`` adjusts the number of buyers and ``basket`` the volume per buyer. ``price`` and
    ``unit_cost`` are per item sold, and ``return_rate`` is refunds as a share of sales.
    The adjustments apply to each of the next ``horizon_months``, without compounding.
    """

    name: str | None
    customers: float = 0.0
    basket: float = 0.0
    price: float = 0.0
    unit_cost: float = 0.0
    return_rate: float = 0.0
    horizon_months: int = DEFAULT_HORIZON
    scenario_id: int | None = None


SCENARIOS = (
    Scenario("as_forecast"),
    Scenario("promotion", customers=0.08, basket=0.05, price=-0.05),
    Scenario("cost_inflation", basket=-0.03, price=0.03, unit_cost=0.08),
    Scenario("downturn", customers=-0.10, basket=-0.05, return_rate=0.15),
)


def build_scenario_table(
    spark: SparkSession, scenarios: Sequence[Scenario] = SCENARIOS
) -> DataFrame:
    """Build a DataFrame of scenarios with the same schema as analyst-supplied input."""
    change_fields = ", ".join(
        f"{param}_change double" for param in _SCENARIO_PARAMETERS
    )
    schema = (
        f"scenario_name string, {change_fields}, horizon_months int, scenario_id bigint"
    )
    return create_local_dataframe(spark, map(astuple, scenarios), schema)


def filter_by_regions(
    forecast_df: DataFrame, regions: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Filter a forecast to the named regions, or return all rows if ``names`` is empty.

    Yearly seasonality is shared across regions, so apply this filter after forecasting.
    """
    if not names:
        return forecast_df
    selected_regions = regions.filter(col("region_name").isin(*names))
    return forecast_df.join(broadcast(selected_regions), "region_key", "left_semi")


def last_complete_month(bronze: DataFrame) -> int | None:
    """Return the index of the month before the latest ingestion, or None if the feed is empty."""
    return bronze.agg(
        times.month_index(times.utc_date(F.max("ingested_at"))) - 1
    ).first()[0]


def regional_sales(
    sales: DataFrame, last_month: int | None, horizon: int = 6
) -> DataFrame:
    """Forecast monthly sales per region, with a backtest on the most recent months."""
    monthly = sales.groupBy("region_key", _month_number("order_date")).agg(
        exact.total("sales_amount").alias("value")
    )
    return _format_predictions(
        forecast(monthly, ["region_key"], last_month, horizon), "sales", "double"
    )


def return_volume(
    returns: DataFrame, last_month: int | None, horizon: int = 3
) -> DataFrame:
    """Forecast monthly return counts per region, with a backtest."""
    monthly = returns.groupBy("region_key", _month_number("return_date")).agg(
        count("*").alias("value")
    )
    return _format_predictions(
        forecast(monthly, ["region_key"], last_month, horizon), "returns", "bigint"
    )


def scenario_projections(
    sales: DataFrame,
    returns: DataFrame,
    regions: DataFrame,
    vendors: DataFrame,
    last_month: int | None,
    scenarios: DataFrame,
) -> DataFrame:
    """Return monthly projections for each scenario alongside the baseline forecast.

    Metrics are sales, profit and margin per segment; sales, refunds and refund rate per vendor;
    and buying customers per region. Cost is sales minus recorded profit, so margins are
    comparable with the dashboard.

    ``scenarios`` is a small table with the schema of ``build_scenario_table``. Null changes
    default to zero, decreases are capped at 100%, and a null horizon defaults to one year.
    """
    factors = [
        expr(f"greatest(1 + coalesce({param}_change, 0), 0) AS {param}")
        for param in _SCENARIO_PARAMETERS
    ]
    months_ahead = coalesce("horizon_months", lit(DEFAULT_HORIZON))
    horizon = max(scenarios.agg(F.max(months_ahead)).first()[0] or 0, 1)
    first_month = lit((last_month or 0) + 1)
    scenario_months = scenarios.filter(months_ahead > 0).select(
        "scenario_id",
        col("scenario_name").alias("scenario"),
        *factors,
        explode(sequence(first_month, first_month + months_ahead - 1)).alias("month"),
    )
    series_keys = ["subject", "subject_key", "measure"]
    history = _scenario_history(sales, returns, regions)
    forecast_df = (
        forecast(
            history,
            series_keys,
            last_month,
            horizon,
            backtest=False,
            peers_by="measure",
        )
        .groupBy("subject", "subject_key", "month")
        .pivot("measure", ["sales", "cost", "refunds", "buyers"])
        .sum("predicted")
        .withColumn(
            "refunds", expr("if(subject = 'vendor', coalesce(refunds, 0), NULL)")
        )
    )
    volume_factor = col("customers") * col("basket")
    baseline = _metrics(*map(col, ("sales", "cost", "refunds", "buyers")))
    projected = _metrics(
        sales=col("sales") * volume_factor * col("price"),
        cost=col("cost") * volume_factor * col("unit_cost"),
        refunds=col("refunds") * volume_factor * col("price") * col("return_rate"),
        buyers=col("buyers") * col("customers"),
    )
    metrics = [
        struct(
            lit(name).alias("metric"),
            baseline[name].alias("forecast_value"),
            projected[name].alias("scenario_value"),
        )
        for name in baseline
    ]
    vendor_names = vendors.groupBy(
        lit("vendor").alias("subject"), col("vendor_id").alias("subject_key")
    ).agg(F.min("vendor_name").alias("vendor_name"))
    return (
        forecast_df.join(vendor_names, ["subject", "subject_key"], "left")
        .join(scenario_months, "month")
        .select(
            "scenario_id",
            "scenario",
            "subject",
            "subject_key",
            coalesce("vendor_name", "subject_key").alias("subject_name"),
            _year_month(),
            inline(array(*metrics)),
        )
        .filter("forecast_value IS NOT NULL")
    )


def _scenario_history(
    sales: DataFrame, returns: DataFrame, regions: DataFrame
) -> DataFrame:
    """Build monthly history for scenarios in long format: subject, key, month, measure, value."""

    def build_series(
        subject: str, df: DataFrame, key: str, date_col: str, **measures: Column
    ) -> DataFrame:
        return (
            df.groupBy(col(key).alias("subject_key"), _month_number(date_col))
            .agg(
                *[value.cast("double").alias(name) for name, value in measures.items()]
            )
            .unpivot(["subject_key", "month"], list(measures), "measure", "value")
            .withColumn("subject", lit(subject))
        )

    total_sales = exact.total("sales_amount")
    cost = total_sales - exact.total_or_zero("profit")
    total_refunds = exact.total("refund_amount")
    buyers = count_distinct("customer_id")
    sales_with_region = with_region_name(sales, regions, "inner")
    return union_by_name(
        [
            build_series(
                "segment",
                sales,
                "customer_segment",
                "order_date",
                sales=total_sales,
                cost=cost,
            ),
            build_series("vendor", sales, "vendor_id", "order_date", sales=total_sales),
            build_series(
                "vendor", returns, "vendor_id", "return_date", refunds=total_refunds
            ),
            build_series(
                "region", sales_with_region, "region_name", "order_date", buyers=buyers
            ),
        ]
    )


def _metrics(
    sales: Column, cost: Column, refunds: Column, buyers: Column
) -> dict[str, Column]:
    return {
        "sales": sales,
        "profit": sales - cost,
        "profit_margin_pct": try_divide(100 * (sales - cost), sales),
        "refunds": refunds,
        "refund_rate_pct": try_divide(100 * refunds, sales),
        "buying_customers": buyers,
    }


def _month_number(date_col: str) -> Column:
    return times.month_index(col(date_col)).alias("month")


def _year_month() -> Column:
    return times.year_month(times.month_start(col("month"))).alias("year_month")


def _format_predictions(
    predictions: DataFrame, measure: str, actual_type: str
) -> DataFrame:
    return predictions.select(
        "region_key",
        _year_month(),
        "row_kind",
        col("actual").cast(actual_type).alias(f"actual_{measure}"),
        col("baseline").alias(f"baseline_{measure}"),
        col("predicted").alias(f"predicted_{measure}"),
    )
