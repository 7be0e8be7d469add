"""Daily boarding forecasts per corridor.

Each forecast is the network total for that date multiplied by the corridor's share. Network totals use
weekly seasonality and a trend, estimated with medians for robustness to holidays and outages. Corridor
shares are adjusted for day-of-week effects and recent drift, with shrinkage when counts are low.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapmart.analytics.demand import count_daily_boardings
from tapmart.functions.columns import zero_if_null
from tapmart.functions.times import is_weekend
from tapmart.plans.silver import load_records
from tapmart.sources.scratch import materialize

FORECAST_START_DATE = date(2025, 5, 18)

# Exponential decay half-lives for long-term level and seasonality, and for a corridor's recent drift.
_LEVEL_HALF_LIFE_DAYS = 42
_DRIFT_HALF_LIFE_DAYS = 10
# Trend parameters: lag in weeks, number of day pairs that gives the trend half weight, and cap on weekly change.
_TREND_WEEKS = 4
_TREND_PRIOR_DAYS = 7
_MAX_WEEKLY_CHANGE = 0.03
# Shrinkage priors: the expected boardings at which a corridor-specific adjustment gets half weight.
_DAY_TYPE_PRIOR = 100
_WEEKDAY_PRIOR = 2000
_RECENT_PRIOR = 50


def forecast_boardings(
    daily_counts: DataFrame, start: date, horizon_days: int = 14
) -> DataFrame:
    """Return ``actual`` and ``forecast`` boardings from ``start`` for each corridor with earlier boardings.

    ``daily_counts`` holds boardings per corridor and date and should be materialized. The forecast is
    fitted on the full history before ``start`` and uses no later data.
    """
    totals = dict(
        daily_counts.where(F.col("date_key") < start)
        .groupBy("date_key")
        .sum("boardings")
        .collect()
    )
    totals |= forecast_network_totals(
        totals, [start + timedelta(offset) for offset in range(horizon_days)]
    )

    # Initialize each corridor's forecast with the network totals, then rescale it to the corridor's share.
    totals_sql = ", ".join(
        f"struct(DATE '{day}', double({total}))"
        for day, total in sorted(totals.items())
    )
    series = (
        daily_counts.where(F.col("date_key") < start)
        .select("corridor_id")
        .distinct()
        .selectExpr(
            "corridor_id", f"inline(array({totals_sql})) AS (date_key, forecast)"
        )
        .join(daily_counts, ["corridor_id", "date_key"], "left")
        .withColumn("actual", zero_if_null("boardings"))
    )
    age_days = F.datediff(F.lit(start), "date_key")
    level_weight = F.when(age_days > 0, F.pow(0.5, age_days / _LEVEL_HALF_LIFE_DAYS))
    drift_weight = F.when(age_days > 0, F.pow(0.5, age_days / _DRIFT_HALF_LIFE_DAYS))
    series = _rescale_forecast(series, [], level_weight, prior=0)
    series = _rescale_forecast(
        series, [is_weekend("date_key")], level_weight, _DAY_TYPE_PRIOR
    )
    series = _rescale_forecast(
        series, [F.weekday("date_key")], level_weight, _WEEKDAY_PRIOR
    )
    series = _rescale_forecast(series, [], drift_weight, _RECENT_PRIOR)
    return series.where(age_days <= 0).select(
        "corridor_id", "date_key", "actual", "forecast"
    )


def forecast_network_totals(
    totals: Mapping[date, int], forecast_dates: Sequence[date]
) -> dict[date, float]:
    """Forecast each date as the weighted median of trend-adjusted historical ``totals`` for the same weekday.

    Weights decay with age and are scaled by the cumulative share of boardings. This prevents a bad
    timestamp years in the past from biasing the forecast with zero-filled days before service began.
    """
    if not totals:
        return dict.fromkeys(forecast_dates, 0.0)
    ages = np.arange((forecast_dates[0] - min(totals)).days, 0, -1)
    counts = np.array(
        [totals.get(forecast_dates[0] - timedelta(age), 0) for age in ages.tolist()],
        float,
    )
    weights = 0.5 ** (ages / _LEVEL_HALF_LIFE_DAYS) * counts.cumsum() / counts.sum()

    lag = _TREND_WEEKS * 7
    valid_idx = lag + np.flatnonzero(counts[lag:] * counts[:-lag])
    changes = np.log(counts[valid_idx] / counts[valid_idx - lag]) / _TREND_WEEKS
    trend_weight = len(changes) / (len(changes) + _TREND_PRIOR_DAYS)
    growth = _MAX_WEEKLY_CHANGE * np.tanh(
        trend_weight
        * _weighted_median(changes, weights[valid_idx])
        / _MAX_WEEKLY_CHANGE
    )

    def forecast_day(day: date) -> float:
        weeks_since, weekday_offsets = np.divmod(
            ages + (day - forecast_dates[0]).days, 7
        )
        trend_adjusted = counts * np.maximum(1 + growth * weeks_since, 0)
        return _weighted_median(
            trend_adjusted[weekday_offsets == 0], weights[weekday_offsets == 0]
        )

    return {day: forecast_day(day) for day in forecast_dates}


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    """Return the weighted median, interpolated so that every weight contributes, or 0 for empty input."""
    order = np.argsort(values, kind="stable")
    midpoints = weights[order].cumsum() - weights[order] / 2
    return (
        float(np.interp(weights.sum() / 2, midpoints, values[order]))
        if len(values)
        else 0.0
    )


def _rescale_forecast(
    series: DataFrame, group_keys: Sequence[Column], weight: Column, prior: float
) -> DataFrame:
    """Scale the forecast by the weighted actual-to-forecast ratio per corridor and group, smoothed by ``prior``."""
    window = Window.partitionBy("corridor_id", *group_keys)
    observed, expected = (
        F.sum(F.col(name) * weight).over(window) for name in ("actual", "forecast")
    )
    return series.withColumn(
        "forecast",
        zero_if_null(
            F.col("forecast") * F.try_divide(observed + prior, expected + prior)
        ),
    )


def corridor_ridership_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START_DATE
) -> DataFrame:
    """Forecast each corridor's boardings for the two weeks from ``start``, to plan bus capacity."""
    return forecast_boardings(
        materialize(count_daily_boardings(load_records(spark, data_dir))), start
    )
