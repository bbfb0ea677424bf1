"""Parallel forecasting of monthly series with a linear trend and multiplicative seasonality."""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillhouse.functions import exact
from tillhouse.session import checkpoint

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_HISTORY_MONTHS = 12

_HALF_LIFE_MONTHS = 18
_FIT_ITERATIONS = 20

# Weights of the seasonality priors, in equivalent recent years of the series' own data.
_FLAT_PRIOR_WEIGHT = 0.05
_PEER_PRIOR_WEIGHT = 3.0

_RESULT_SCHEMA = (
    "month int, row_kind string, actual double, baseline double, predicted double"
)


def predict(
    history: np.ndarray, horizon: int, peers: np.ndarray | None = None
) -> np.ndarray:
    """Predict the next ``horizon`` values of a monthly series, clipped at zero.

    A few years of history give few observations per calendar month, so seasonality is shrunk
    toward that of ``peers``, the total of similar series over the same months.
    """
    _, prior = _fit_trend_and_seasonality(
        history if peers is None else peers, np.ones(12), _FLAT_PRIOR_WEIGHT
    )
    (intercept, slope), seasonal = _fit_trend_and_seasonality(
        history, prior, _PEER_PRIOR_WEIGHT
    )
    steps = np.arange(horizon)
    return np.maximum(intercept + slope * steps, 0.0) * np.maximum(
        seasonal[steps % 12], 0.0
    )


def forecast(
    df: DataFrame,
    series_keys: Sequence[str],
    last_month: int | None,
    horizon: int,
    backtest: bool = True,
    peers_by: str | None = None,
) -> DataFrame:
    """Forecast each series for ``horizon`` months after ``last_month``.

    ``df`` has one ``value`` per series and ``month``, numbered as by ``month_index``. All series
    share one history window, from the earliest month of any series to ``last_month``, with missing
    months filled with 0. If the history is too short, the result is empty. All series form one
    peer group, unless ``peers_by`` names a low-cardinality column to group them by.

    A backtest holds out the last ``horizon`` months and predicts them from the earlier ones.
    ``baseline`` is the mean of the training period. A task holds one series at a time, whose size
    is bounded by the number of months.
    """
    df = checkpoint(df.withColumn("_kind", col(peers_by) if peers_by else lit("")))
    schema = StructType(
        [*df.select(*series_keys).schema, *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    totals = (
        df.groupBy("_kind", "month").agg(exact.total("value").alias("value")).toPandas()
    )
    months = range(0)
    if last_month is not None and len(totals):
        months = range(totals["month"].min(), last_month + 1)
    if len(months) < max(MIN_HISTORY_MONTHS, horizon + 1 if backtest else 0):
        return df.limit(0).to(schema)
    train_sizes = {"forecast": len(months)}
    if backtest:
        train_sizes["backtest"] = len(months) - horizon

    def to_dense(pdf: pd.DataFrame) -> np.ndarray:
        return pdf.set_index("month")["value"].reindex(months).fillna(0).to_numpy(float)

    def forecast_series(pdf: pd.DataFrame) -> pd.DataFrame:
        history = to_dense(pdf)
        peers = to_dense(totals[totals["_kind"] == pdf["_kind"].iloc[0]])
        results = [
            {
                "month": months.start + train_size + np.arange(horizon),
                "row_kind": row_kind,
                "actual": history[train_size:] if row_kind == "backtest" else np.nan,
                "baseline": history[:train_size].mean(),
                "predicted": predict(history[:train_size], horizon, peers[:train_size]),
                **{key: pdf[key].iloc[0] for key in series_keys},
            }
            for row_kind, train_size in train_sizes.items()
        ]
        return pd.concat(map(pd.DataFrame, results))

    return df.groupBy(*series_keys).applyInPandas(forecast_series, schema)


def _fit_trend_and_seasonality(
    history: np.ndarray, prior: np.ndarray, prior_weight: float
) -> tuple[np.ndarray, ...]:
    """Return (intercept, slope) and 12 seasonal factors, with the first forecast month at index 0.

    Trend and seasonality are fitted alternately, using least squares with exponentially decaying
    weights for older months.
    """
    steps = np.arange(-len(history), 0)
    weights = 0.5 ** (-steps / _HALF_LIFE_MONTHS)
    scale = np.average(np.abs(history), weights=weights)
    if not 0 < scale < np.inf:
        return np.zeros(2), prior
    observed = history / scale
    terms = np.stack([np.ones(len(steps)), steps])
    seasonal = prior
    for _ in range(_FIT_ITERATIONS):
        design = terms * seasonal[steps % 12] * np.sqrt(weights)
        trend_coefs, *_ = np.linalg.lstsq(design.T, observed * np.sqrt(weights))
        actual = np.bincount(steps % 12, weights * observed, 12)
        expected = np.bincount(
            steps % 12, weights * np.maximum(trend_coefs @ terms, 0.0), 12
        )
        seasonal = (actual + prior_weight * prior) / (expected + prior_weight)
    return scale * trend_coefs, seasonal
