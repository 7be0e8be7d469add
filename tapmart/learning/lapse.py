"""Churn prediction for active cards.

Training data comes from weekly snapshots over the full history. Each snapshot holds the features of the cards
active at that time, labelled by whether they lapsed in the following period. A single logistic regression is
fitted on all snapshots, weighted by recency, and applied to the same features as of the scoring date.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapmart.functions.times import date_of
from tapmart.operators.dedup import filter_not_null
from tapmart.plans.silver import load_records
from tapmart.sources.scratch import materialize

SCORING_DATE = date(2025, 5, 4)

# A card is active if it rode in the last period, and lapses if it does not ride in the next.
PERIOD_DAYS = 28

# Baseline L2 regularization strength for large training sets, and the weighted example count at which it doubles.
_RIDGE, _PRIOR_EXAMPLES = 0.01, 100


def score_lapses(records_df: DataFrame, today: date) -> DataFrame:
    """Return each card active before ``today`` with its ``lapse_score`` and ``lapsed`` label.

    The score uses only tap-ins before ``today``.
    """
    age = F.datediff(F.lit(today), date_of("tap_in_timestamp"))
    # Each card's set has at most one entry per day, so its size is bounded regardless of trip count.
    history_df = (
        filter_not_null(records_df, "card_id")
        .groupBy("card_id")
        .agg(F.sort_array(F.collect_set(age)).alias("ages"))
    )
    history_df = materialize(history_df)
    score = F.round(
        _fit_lapse_model(materialize(_build_weekly_snapshots(history_df))), 6
    ).alias("lapse_score")
    return _build_features(history_df).select("card_id", "days_idle", "lapsed", score)


def _build_weekly_snapshots(history_df: DataFrame) -> DataFrame:
    """Build a weighted training example for each weekly cutoff at which a card was active and its label is known."""
    active_weeks = F.transform(
        "ages",
        lambda age: F.sequence(F.ceil((age - PERIOD_DAYS) / 7), F.floor((age - 1) / 7)),
    )
    snapshots_df = history_df.withColumn(
        "weeks_back", F.explode(F.array_distinct(F.flatten(active_weeks)))
    )
    days_back = 7 * F.col("weeks_back")
    observed_df = snapshots_df.where(days_back >= PERIOD_DAYS).withColumn(
        "ages", F.transform("ages", lambda age: age - days_back)
    )
    return _build_features(observed_df).select(
        "features", "lapsed", F.pow(PERIOD_DAYS / days_back, 4).alias("weight")
    )


def _build_features(history_df: DataFrame) -> DataFrame:
    """Return active cards with ``features`` from rides before the cutoff (age > 0) and the label from the rest."""

    def sum_over_past(value_fn: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            past_ages, F.lit(0.0), lambda acc, age: acc + value_fn(age).cast("double")
        )

    past_ages = F.filter("ages", lambda age: age > 0)
    days_idle = F.array_min(past_ages)
    frequency = F.log1p(sum_over_past(lambda age: age <= PERIOD_DAYS))
    features = F.array(
        F.log(days_idle),
        frequency,
        # Interaction term: inactivity is a stronger churn signal for frequent riders than for occasional ones.
        frequency * days_idle,
        sum_over_past(lambda age: F.exp(-age / 7)),
        F.log1p(
            sum_over_past(
                lambda age: F.when(
                    age > PERIOD_DAYS, F.pow(PERIOD_DAYS / age, 3)
                ).otherwise(0)
            )
        ),
    )
    lapsed = ~F.exists("ages", lambda age: age.between(1 - PERIOD_DAYS, 0))
    features_df = history_df.withColumns(
        {"days_idle": days_idle, "lapsed": lapsed, "features": features}
    )
    return features_df.where(F.col("days_idle") <= PERIOD_DAYS)


def _fit_lapse_model(training_df: DataFrame) -> Column:
    """Fit the model and return the lapse probability as an expression over ``features``.

    Falls back to a score based on idle time alone if the training data does not contain both classes.
    """
    n_classes, total_weight = training_df.agg(
        F.count_distinct("lapsed"), F.sum("weight")
    ).first()
    if n_classes < 2:
        return F.col("days_idle") / (PERIOD_DAYS + 1)
    labelled_df = training_df.withColumns(
        {
            "features": array_to_vector("features"),
            "label": F.col("lapsed").cast("double"),
        }
    )
    reg_param = _RIDGE * (1 + _PRIOR_EXAMPLES / total_weight)
    model = LogisticRegression(regParam=reg_param, weightCol="weight", tol=1e-4).fit(
        labelled_df
    )
    terms = (
        F.col("features")[i] * float(coefficient)
        for i, coefficient in enumerate(model.coefficients.toArray())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def card_lapse_prediction(
    spark: SparkSession, data_dir: str, today: date = SCORING_DATE
) -> DataFrame:
    """Predict each active card's probability of not riding in the four weeks from ``today``."""
    return score_lapses(load_records(spark, data_dir), today)
