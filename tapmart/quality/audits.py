"""Audits of the silver cleaning rules: dropped rows, peer-fill outcomes and ambiguous id/name mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapmart.functions.columns import most_frequent, zero_if_null, sum_if
from tapmart.functions.times import date_of
from tapmart.operators.dedup import filter_not_null
from tapmart.operators.peer_fill import PeerFill
from tapmart.operators.reshape import unpivot_roles, union_all
from tapmart.plans.silver import (
    UNKNOWN_NAME_BY_ENTITY,
    PAIRED_COLUMNS,
    Grain,
    load_records,
    one_record_per,
)
from tapmart.sources.scratch import materialize


def reconcile(records: DataFrame) -> DataFrame:
    """Reconcile bronze with silver by tap-in date: dropped rows by reason, and rows and revenue at each grain."""
    date_key = date_of("tap_in_timestamp").alias("date_key")

    def summarize_grain(grain: Grain, prefix: str) -> DataFrame:
        by_date = filter_not_null(
            one_record_per(records, grain), "transaction_id"
        ).groupBy(date_key)
        return by_date.agg(
            F.count("*").alias(f"{prefix}_rows"),
            F.sum("payment_amount").alias(f"{prefix}_revenue"),
        )

    has_card = F.col("card_id").isNotNull()
    has_id = F.col("transaction_id").isNotNull()
    bronze_counts_df = records.groupBy(date_key).agg(
        F.count("*").alias("bronze_rows"),
        F.count_if(~has_card).alias("no_card_rows"),
        F.count_if(has_card & ~has_id).alias("no_id_rows"),
        F.count_if(has_card & has_id).alias("keyed_rows"),
    )
    combined_df = union_all(
        [
            bronze_counts_df,
            summarize_grain("transaction", "trip"),
            summarize_grain("card", "card_grain"),
        ]
    )
    totals_df = combined_df.groupBy("date_key").agg(
        *[zero_if_null(F.sum(name)).alias(name) for name in combined_df.columns[1:]]
    )
    return totals_df.selectExpr(
        "date_key",
        "bronze_rows",
        "no_card_rows",
        "no_id_rows",
        "keyed_rows - trip_rows AS duplicate_rows",
        "trip_rows",
        "trip_revenue",
        "card_grain_rows",
        "card_grain_revenue",
    )


def summarize_fill_outcomes(records: DataFrame) -> DataFrame:
    """Count total rows, unresolved rows and fills yielding an unobserved pair, by column pair and null pattern.

    Rows with the same id and name are filled identically, so the fill runs on pre-aggregated combinations.
    """
    column_pairs = [
        (f"{entity}_id", f"{entity}_name") for entity in UNKNOWN_NAME_BY_ENTITY
    ]
    pair_name = F.coalesce(
        *[
            F.when(F.grouping(f"{entity}_id") == 0, entity)
            for entity in UNKNOWN_NAME_BY_ENTITY
        ]
    )
    by_pair = filter_not_null(records, "card_id").groupingSets(
        column_pairs, *PAIRED_COLUMNS
    )
    pair_counts_df = materialize(
        by_pair.agg(pair_name.alias("pair_name"), F.count("*").alias("n"))
    )

    # Columns outside a row's grouping set are null only until the fill runs, so select by pair_name.
    id_col, name_col = (
        F.coalesce(
            *[
                F.when(F.col("pair_name") == entity, F.col(f"{entity}_{suffix}"))
                for entity in UNKNOWN_NAME_BY_ENTITY
            ]
        )
        for suffix in ("id", "name")
    )
    null_pattern = (
        F.when(id_col.isNull() & name_col.isNull(), "both")
        .when(id_col.isNull(), "id")
        .when(name_col.isNull(), "name")
    )
    labelled_df = pair_counts_df.withColumn("missing", null_pattern.otherwise("none"))
    filled_df = (
        PeerFill.learn(pair_counts_df, PAIRED_COLUMNS)
        .apply(labelled_df)
        .withColumns({"id": id_col, "name": name_col})
    )
    observed_df = pair_counts_df.select(
        "pair_name",
        id_col.alias("id"),
        name_col.alias("name"),
        F.lit(True).alias("seen"),
    )
    is_resolved = F.col("id").isNotNull() & F.col("name").isNotNull()
    return (
        filled_df.join(observed_df, ["pair_name", "id", "name"], "left")
        .groupBy("pair_name", "missing")
        .agg(
            F.sum("n").alias("n_rows"),
            sum_if(~is_resolved, "n").alias("n_unknown"),
            sum_if(is_resolved & F.col("seen").isNull(), "n").alias("n_invented"),
        )
    )


def find_ambiguous_pairs(records: DataFrame) -> DataFrame:
    """Find corridor and stop ids that map to multiple names, and names that map to multiple ids."""
    entities = [
        {
            "entity": F.lit("corridor" if entity == "corridor" else "stop"),
            "id": f"{entity}_id",
            "name": f"{entity}_name",
        }
        for entity in UNKNOWN_NAME_BY_ENTITY
    ]
    pair_counts_df = (
        filter_not_null(
            unpivot_roles(filter_not_null(records, "card_id"), entities), "id", "name"
        )
        .groupBy("entity", "id", "name")
        .count()
    )
    mapping_directions = [
        {"side": F.lit("id"), "side_value": "id", "partner": "name"},
        {"side": F.lit("name"), "side_value": "name", "partner": "id"},
    ]
    return (
        unpivot_roles(pair_counts_df, mapping_directions, keep=["entity", "count"])
        .groupBy("entity", "side", "side_value")
        .agg(
            F.count("*").alias("n_partners"),
            F.sum("count").alias("n_sightings"),
            F.max("partner").alias("greatest_partner"),
            most_frequent("partner", "count").alias("commonest_partner"),
        )
        .where(F.col("n_partners") > 1)
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily bronze and silver row counts, and show the revenue lost by deduplicating to card grain."""
    return reconcile(load_records(spark, data_dir))


def peer_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that peer fill resolves, leaves unknown or assigns an id/name pair absent from the source."""
    return summarize_fill_outcomes(load_records(spark, data_dir))


def id_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ambiguous ids and names, for which filling with the maximum peer value may be incorrect."""
    return find_ambiguous_pairs(load_records(spark, data_dir))
