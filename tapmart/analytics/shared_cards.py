"""Detection of cards shared by many riders, such as the house card used to record all single tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapmart.functions.times import date_of
from tapmart.operators.dedup import filter_not_null
from tapmart.operators.sizing import materialize_lookup

# Maximum plausible number of trips per day for a single rider.
MAX_DAILY_TRIPS = 25


def flag_shared_cards(
    df: DataFrame, trips: DataFrame, max_daily_trips: int = MAX_DAILY_TRIPS
) -> DataFrame:
    """Add an ``is_shared`` flag for cards that exceed ``max_daily_trips`` on any date in ``trips``."""
    counts = (
        filter_not_null(trips, "tap_in_timestamp")
        .groupBy("card_id", date_of("tap_in_timestamp"))
        .count()
    )
    shared = (
        counts.where(F.col("count") > max_daily_trips)
        .select("card_id", F.lit(True).alias("is_shared"))
        .distinct()
    )
    return df.join(materialize_lookup(shared), "card_id", "left").fillna(
        {"is_shared": False}
    )
