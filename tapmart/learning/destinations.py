"""Tap-out stop prediction.

Each *context* is a set of grouping keys, such as corridor and direction, and predicts its most frequent
historical destination. Confidence is that stop's share of trips, smoothed to penalize small samples. The
most specific network-level prediction is used unless the card-level one has higher confidence.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapmart.functions.columns import most_frequent
from tapmart.functions.times import midnight_literal
from tapmart.operators.dedup import filter_not_null
from tapmart.plans.silver import load_trips
from tapmart.schemas import UNKNOWN_ID
from tapmart.session import run_concurrently
from tapmart.sources.scratch import materialize

PREDICTION_START_DATE = date(2025, 5, 18)

_CARD_CONTEXT = ("card_id", "corridor_id", "direction", "tap_in_id")
# Fallback order, from most to least specific.
_NETWORK_CONTEXTS = (
    ("corridor_id", "direction", "tap_in_id"),
    ("corridor_id", "direction"),
    ("tap_in_id",),
)
# Pseudocount added to the confidence denominator, equivalent to extra trips ending at other stops.
_SMOOTHING_COUNT = 1


def predict_destinations(trips: DataFrame, start: date) -> DataFrame:
    """Return actual and predicted stops for trips on or after ``start``, training on earlier completed trips."""
    actual_stop = F.nullif("tap_out_id", F.lit(UNKNOWN_ID)).alias("actual_stop_id")
    is_holdout = F.col("tap_in_timestamp") >= midnight_literal(start)
    # Keep the ID only for holdout trips so that training trips aggregate into counts.
    holdout_id = F.when(is_holdout, F.col("transaction_id")).alias("transaction_id")
    counts = materialize(
        filter_not_null(trips, "tap_in_timestamp")
        .groupBy(holdout_id, *_CARD_CONTEXT, actual_stop)
        .count()
    )
    training = filter_not_null(counts, "actual_stop_id").where(
        F.isnull("transaction_id")
    )

    contexts = (_CARD_CONTEXT, *_NETWORK_CONTEXTS)
    tasks = [
        partial(materialize, _predict_by_context(training, context))
        for context in contexts
    ]
    predictions = filter_not_null(counts, "transaction_id")
    names = ["_".join(("by", *context)) for context in contexts]
    for context, name, lookup in zip(
        contexts, names, run_concurrently(trips.sparkSession, tasks), strict=True
    ):
        predictions = predictions.join(
            lookup.withColumnRenamed("proposal", name), list(context), "left"
        )

    best_stop = F.greatest(names[0], F.coalesce(*names[1:]))["stop_id"]
    fallback_stop = (
        _predict_by_context(training, ()).select("proposal.stop_id").scalar()
    )
    return predictions.select(
        "transaction_id",
        "actual_stop_id",
        F.coalesce(best_stop, fallback_stop).alias("predicted_stop_id"),
    )


def _predict_by_context(training: DataFrame, context: Sequence[str]) -> DataFrame:
    group_keys = [*context, "actual_stop_id"]
    counts = (
        filter_not_null(training, *group_keys)
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("count"))
    )
    confidence = F.max("count") / (F.sum("count") + _SMOOTHING_COUNT)
    prediction = F.struct(
        confidence.alias("confidence"),
        most_frequent("actual_stop_id", "count").alias("stop_id"),
    )
    return counts.groupBy(*context).agg(prediction.alias("proposal"))


def tap_out_stop_prediction(
    spark: SparkSession, data_dir: str, start: date = PREDICTION_START_DATE
) -> DataFrame:
    """Predict the tap-out stop of every trip on or after ``start``, including trips with no tap-out."""
    columns = ("transaction_id", *_CARD_CONTEXT, "tap_in_timestamp", "tap_out_id")
    return predict_destinations(load_trips(spark, data_dir, columns), start)
