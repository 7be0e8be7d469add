"""Ride duration prediction.

An additive model fits *pace*, the log of seconds per stop, with effects for time of day, corridor and
route segment. Each effect is the median residual after the preceding effects, shrunk toward zero for
small samples. Medians are robust to outliers caused by forgotten tap-outs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapmart.analytics.ride_times import MAX_RIDE_SECONDS, ride_seconds
from tapmart.functions.columns import zero_if_null
from tapmart.functions.times import is_weekend, midnight_literal
from tapmart.operators.dedup import filter_not_null
from tapmart.plans.silver import load_trips
from tapmart.sources.scratch import materialize

PREDICTION_START_DATE = date(2025, 5, 18)

# Grouping columns and shrinkage prior for each effect. The prior is the ride count that gives it half weight.
_EFFECTS = (
    (["is_weekend", "hour"], 5),
    (["corridor_id"], 1),
    (["corridor_id", "direction", "tap_in_sequence", "tap_out_sequence"], 5),
)
# Quantize pace to 0.5% steps so that each median aggregates at most a few thousand distinct values.
_STEPS_PER_UNIT = 200


def predict_durations(trips: DataFrame, start: date) -> DataFrame:
    """Return actual and predicted seconds for plausible trips on or after ``start``, training on earlier trips."""
    rides = materialize(_prepare_rides(trips, start))
    baseline_pace = (
        _compute_median_residuals(rides.withColumn("fitted", F.lit(0)), [])
        .first()
        .median
    )
    rides = rides.withColumn("fitted", F.lit(baseline_pace).cast("long"))
    for columns, prior in _EFFECTS:
        effect = F.rint(
            F.col("median") * F.col("rides") / (F.col("rides") + prior)
        ).cast("long")
        effects = materialize(
            _compute_median_residuals(rides, columns).select(
                *columns, effect.alias("effect")
            )
        )
        fitted = F.col("fitted") + zero_if_null("effect")
        rides = (
            rides.join(effects, columns, "left")
            .withColumn("fitted", fitted)
            .drop("effect")
        )
    predicted = F.col("stops") * F.exp(F.col("fitted") / _STEPS_PER_UNIT)
    return rides.where("is_new").select(
        "transaction_id", "actual_seconds", predicted.alias("predicted_seconds")
    )


def _compute_median_residuals(rides: DataFrame, columns: list[str]) -> DataFrame:
    """Compute the median pace residual and ride count for each group of training rides."""
    residual = (F.col("pace") - F.col("fitted")).alias("residual")
    histogram = rides.where("NOT is_new").groupBy(*columns, residual).count()
    median = F.percentile("residual", 0.5, F.col("count"))
    return histogram.groupBy(*columns).agg(
        median.alias("median"), F.sum("count").alias("rides")
    )


def _prepare_rides(trips: DataFrame, start: date) -> DataFrame:
    is_holdout = F.col("tap_in_timestamp") >= midnight_literal(start)
    rides = filter_not_null(trips, "corridor_id").select(
        F.when(is_holdout, F.col("transaction_id")).alias("transaction_id"),
        "corridor_id",
        "direction",
        "tap_in_sequence",
        "tap_out_sequence",
        is_weekend("tap_in_timestamp").alias("is_weekend"),
        F.hour("tap_in_timestamp").alias("hour"),
        is_holdout.alias("is_new"),
        (F.col("tap_out_sequence").cast("long") - F.col("tap_in_sequence")).alias(
            "stops"
        ),
        ride_seconds().alias("actual_seconds"),
    )
    seconds = F.col("actual_seconds")
    stops = F.col("stops")
    valid_rides = rides.where(
        (stops > 0) & (seconds > 0) & (seconds <= MAX_RIDE_SECONDS)
    )
    return valid_rides.withColumn(
        "pace", F.rint(F.log(seconds / stops) * _STEPS_PER_UNIT).cast("long")
    )


def ride_time_prediction(
    spark: SparkSession, data_dir: str, start: date = PREDICTION_START_DATE
) -> DataFrame:
    """Predict ride times for trips on or after ``start`` from their corridor, stops and time of day."""
    return predict_durations(load_trips(spark, data_dir), start)
