"""Exact and approximate column profiling for any table, and drift detection between two tables.

Exact metrics are computed from value counts. Columns of the same type are unpivoted and aggregated
together, so each column is read once and its values are never shuffled into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tapmart.functions.columns import sql_name
from tapmart.functions.times import format_timestamp
from tapmart.operators.ordered import total
from tapmart.operators.quantiles import distribution_from_counts, median
from tapmart.operators.reshape import union_all
from tapmart.schemas import DOUBLE, TEXT, struct_of
from tapmart.sources.catalog import (
    create_literal_df,
    create_empty_df,
    read_source,
    source_path,
)
from tapmart.sources.storage import open_table

# Sketch sizes for a 0.8% standard error in distinct counts and a median rank error within 0.2%.
_HLL_BITS, _KLL_SIZE = 14, 2000
_TASKS_PER_MERGE = 256

DRIFT_COLUMNS = (
    "payCardBank",
    "payCardSex",
    "payCardBirthdate",
    "corridorID",
    "direction",
    "tapInStops",
    "tapOutStops",
    "payAmount",
)

_NUMERIC_METRICS = (
    "min_number",
    "max_number",
    "mean_number",
    "median_number",
    "std_dev_population",
    "std_dev_sample",
)
_METRICS_SCHEMA = struct_of(
    **dict.fromkeys(_NUMERIC_METRICS, DOUBLE), min_text=TEXT, max_text=TEXT
)
_COMPLETENESS_EXPRS = (
    "sum(count) AS n_rows",
    "sum(if(is_value, count, 0)) AS n_values",
    "count_if(is_value) AS n_distinct",
)


def profile(table: DataFrame) -> DataFrame:
    """Profile each column's completeness, exact distinct count and range, plus summary statistics if numeric."""
    summary_dfs = [create_empty_df(table.sparkSession, _METRICS_SCHEMA)]
    numeric_dfs = []
    for data_type, unpivoted_df in _unpivot_by_type(_rename_by_position(table)).items():
        value_counts_df = (
            unpivoted_df.groupBy("place", "value")
            .count()
            .selectExpr("*", "value IS NOT NULL AS is_value")
        )
        if isinstance(data_type, NumericType):
            numeric_dfs.append(
                value_counts_df.withColumn(
                    "value", F.expr(_finite_or_null_sql("value"))
                )
            )
        else:
            summary_dfs.append(_summarize_text(value_counts_df, data_type))
    if numeric_dfs:
        summary_dfs.append(_summarize_numeric(union_all(numeric_dfs)))
    return (
        _join_column_metadata(table, union_all(summary_dfs))
        .fillna(0, ["n_rows", "n_distinct"])
        .selectExpr(
            "column_name",
            "data_type",
            "n_rows AS row_count",
            "try_divide(n_values, n_rows) AS not_null_proportion",
            "try_divide(n_distinct, n_rows) AS distinct_proportion",
            "n_distinct AS distinct_count",
            "n_distinct = n_rows AS is_unique",
            *_METRICS_SCHEMA.names,
        )
    )


def estimated_profile(table: DataFrame) -> DataFrame:
    """Profile a table in one scan, shuffling only sketches. Distinct counts and medians are approximate.

    Sketches are merged in two stages so that no single task receives a sketch from every scan task.
    """
    fields = _rename_by_position(table).schema.fields
    # Hash the values because the HLL sketch supports few types and ignores empty strings.
    hash_exprs = [
        f"if({field.name} IS NULL, NULL, xxhash64({field.name})) AS {field.name}_hash"
        for field in fields
    ]
    numeric_exprs = [
        f"{_finite_or_null_sql(field.name)} AS {field.name}"
        for field in fields
        if isinstance(field.dataType, NumericType)
    ]
    prepared_df = _rename_by_position(table).selectExpr(
        f"spark_partition_id() DIV {_TASKS_PER_MERGE} AS tasks",
        *hash_exprs,
        *numeric_exprs,
    )
    sketches_df = prepared_df.groupBy("tasks").agg(
        F.expr(f"array({', '.join(map(_sketch_sql, fields))}) AS columns")
    )
    approx_median = F.kll_sketch_get_quantile_double(
        F.kll_merge_agg_double("numbers", _KLL_SIZE), F.lit(0.5)
    )
    metrics_df = (
        sketches_df.select(F.inline("columns"))
        .groupBy("place")
        .agg(
            F.sum("n_rows").alias("row_count"),
            (F.sum("n_rows") - F.sum("n_values")).alias("null_count"),
            F.least(
                F.hll_sketch_estimate(F.hll_union_agg("hashes")), F.sum("n_values")
            ).alias("distinct_estimate"),
            F.min("least").alias("min_number"),
            F.max("greatest").alias("max_number"),
            F.when(F.count("least") > 0, approx_median).alias("median_estimate"),
        )
    )
    return (
        _join_column_metadata(table, metrics_df)
        .drop("data_type")
        .fillna(0, ["row_count", "null_count", "distinct_estimate"])
    )


def compute_drift(base_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare each column of ``base_df`` with ``new_df`` by null rate, distinct values and distribution.

    ``distance`` is the total variation distance, counting null as a value: 0 if identical, 1 if disjoint.
    """
    datasets = {
        "base": base_df,
        "new": new_df.selectExpr(*map(sql_name, base_df.columns)),
    }
    combined_df = union_all(
        _rename_by_position(df).withColumn("is_new", F.lit(label == "new"))
        for label, df in datasets.items()
    )
    value_counts_df = union_all(
        unpivoted_df.groupBy("place", "value")
        .agg(F.expr("count_if(NOT is_new) AS base"), F.expr("count_if(is_new) AS new"))
        .selectExpr("place", "value IS NULL AS is_null", *datasets)
        for unpivoted_df in _unpivot_by_type(combined_df, keep=["is_new"]).values()
    )
    proportions = {
        label: F.try_divide(label, F.lit(df.count())) for label, df in datasets.items()
    }
    is_null = F.col("is_null")
    metrics_df = value_counts_df.groupBy("place").agg(
        *[
            F.sum(is_null.cast("int") * proportions[label]).alias(f"{label}_null_share")
            for label in datasets
        ],
        F.count_if(~is_null & (F.col("base") == 0)).alias("new_values"),
        F.count_if(~is_null & (F.col("new") == 0)).alias("lost_values"),
        (F.sum(F.abs(proportions["base"] - proportions["new"])) / 2).alias("distance"),
    )
    return (
        _join_column_metadata(base_df, metrics_df)
        .drop("data_type")
        .fillna(0, ["new_values", "lost_values"])
    )


def bronze_profile(
    spark: SparkSession, data_dir: str, table: str = "trips_raw"
) -> DataFrame:
    """Compute an exact profile of the bronze table, or another table in ``data_dir``, using its stored schema."""
    return profile(open_table(spark, source_path(data_dir, table)))


def bronze_profile_approx(
    spark: SparkSession, data_dir: str, table: str = "trips_raw"
) -> DataFrame:
    """Compute an approximate profile of the bronze table, cheap enough to run after every load."""
    return estimated_profile(open_table(spark, source_path(data_dir, table)))


def feed_profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure category and null-rate drift between bronze and the deduplicated feed."""
    deduped_feed_df = (
        read_source(spark, data_dir, "trip_feed")
        .select("feed_id", *DRIFT_COLUMNS)
        .distinct()
    )
    return compute_drift(
        read_source(spark, data_dir, "trips_raw").select(*DRIFT_COLUMNS),
        deduped_feed_df,
    )


def _rename_by_position(table: DataFrame) -> DataFrame:
    """Rename columns by position, giving short grouping keys that are also safe SQL identifiers."""
    return table.toDF(*[f"c{index}" for index in range(len(table.columns))])


def _join_column_metadata(table: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Join column names and types to ``metrics_df`` on ``place``. Metrics are null for an empty table."""
    metadata_rows = [
        (positional_name, *name_and_type)
        for positional_name, name_and_type in zip(
            _rename_by_position(table).columns, table.dtypes, strict=True
        )
    ]
    metadata_df = create_literal_df(
        table.sparkSession,
        metadata_rows,
        struct_of(place=TEXT, column_name=TEXT, data_type=TEXT),
    )
    return metadata_df.join(metrics_df, "place", "left").drop("place")


def _unpivot_by_type(
    columns: DataFrame, keep: Sequence[str] = ()
) -> dict[DataType, DataFrame]:
    """Unpivot into one DataFrame of ``place`` and ``value`` per data type, with ``keep`` as the id columns."""
    names_by_type: dict[DataType, list[str]] = {}
    for field in columns.drop(*keep).schema:
        names_by_type.setdefault(field.dataType, []).append(field.name)
    return {
        data_type: columns.unpivot(list(keep), names, "place", "value")
        for data_type, names in names_by_type.items()
    }


def _summarize_text(value_counts_df: DataFrame, data_type: DataType) -> DataFrame:
    bounds = {"min_text": F.min("value"), "max_text": F.max("value")}
    is_timestamp = isinstance(data_type, TimestampNTZType | TimestampType)
    formatted_bounds = [
        (format_timestamp(bound) if is_timestamp else bound.cast("string")).alias(name)
        for name, bound in bounds.items()
    ]
    return value_counts_df.groupBy("place").agg(
        *map(F.expr, _COMPLETENESS_EXPRS), *formatted_bounds
    )


def _summarize_numeric(value_counts_df: DataFrame) -> DataFrame:
    """Compute statistics from value counts. Squaring deviations, not values, preserves precision for large numbers."""
    finite_counts_df = value_counts_df.selectExpr(
        "*", "if(value IS NULL, 0, count) AS n_equal"
    )
    distribution_df = distribution_from_counts(
        finite_counts_df, ["place"], "value", amount=total(F.expr("value * n_equal"))
    )
    deviations_df = distribution_df.selectExpr(
        "*", "try_divide(amount, n_total) AS mean", "value - mean AS deviation"
    )
    sum_of_squares = "abs(sum(n_equal * pow(deviation, 2)) - try_divide(pow(sum(n_equal * deviation), 2), sum(n_equal)))"
    return deviations_df.groupBy("place").agg(
        *map(F.expr, _COMPLETENESS_EXPRS),
        F.min("value").alias("min_number"),
        F.max("value").alias("max_number"),
        F.max("mean").alias("mean_number"),
        median("value").alias("median_number"),
        F.expr(
            f"sqrt(try_divide({sum_of_squares}, sum(n_equal))) AS std_dev_population"
        ),
        F.expr(
            f"sqrt(try_divide({sum_of_squares}, sum(n_equal) - 1)) AS std_dev_sample"
        ),
    )


def _finite_or_null_sql(column: str) -> str:
    """Return SQL that casts ``column`` to double, replacing NaN and infinite values with null."""
    return f"CASE WHEN abs(double({column})) < double('Infinity') THEN double({column}) END"


def _sketch_sql(field: StructField) -> str:
    """Return SQL that aggregates a column into a mergeable struct of counts, bounds and sketches."""
    name = field.name
    numeric_exprs = ("double(NULL)", "double(NULL)", "binary(NULL)")
    if isinstance(field.dataType, NumericType):
        numeric_exprs = (
            f"min({name})",
            f"max({name})",
            f"kll_sketch_agg_double({name}, {_KLL_SIZE})",
        )
    min_sql, max_sql, kll_sql = numeric_exprs
    return f"""struct(
        '{name}' AS place, count(*) AS n_rows, count({name}_hash) AS n_values,
        hll_sketch_agg({name}_hash, {_HLL_BITS}) AS hashes,
        {min_sql} AS least, {max_sql} AS greatest, {kll_sql} AS numbers
    )"""
