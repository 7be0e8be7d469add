"""Unpivot, union and star schema helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapmart.functions.columns import ColumnOrName, as_column


def unpivot_roles(
    rows: DataFrame,
    roles: Iterable[Mapping[str, ColumnOrName]],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot each input row into one row per role in a single scan; ``UNION ALL`` would scan once per role.

    Each role maps the same output names to its source columns. The ``keep`` columns are copied to every output row.
    """
    structs = [
        F.struct(*[as_column(column).alias(name) for name, column in role.items()])
        for role in roles
    ]
    return rows.select(*keep, F.inline(F.array(*structs)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform(rows: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Build a dimension with one row per non-null key, taking the maximum of each attribute independently.

    The resulting combination of values may not occur in any single input row.
    """
    keyed = rows.where(F.col(key).isNotNull())
    return keyed.groupBy(key).agg(*[F.max(name).alias(name) for name in attributes])


def conform_repeated(rows: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Build the same dimension as ``conform``, optimized for large inputs with low-cardinality keys.

    Spark sorts its whole input to take the maximum of a string column. Grouping by the string columns
    first uses a hash aggregation and leaves only their distinct combinations to be sorted.
    """
    dtypes = dict(rows.dtypes)
    string_columns = [name for name in attributes if dtypes[name] == "string"]
    non_string_aggs = [
        F.max(name).alias(name) for name in attributes if name not in string_columns
    ]
    combinations = (
        rows.groupBy(key, *string_columns).agg(*non_string_aggs)
        if non_string_aggs
        else rows.select(key, *string_columns).distinct()
    )
    return conform(combinations, key, attributes)


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    foreign_key: str,
    key: str,
    attributes: Mapping[str, str],
) -> DataFrame:
    """Left join a dimension's attributes to ``facts`` under new names. Unmatched facts get nulls.

    For a role-playing dimension, call this once per foreign key.
    """
    role_dimension = dimension.select(
        F.col(key).alias(foreign_key),
        *[F.col(old).alias(new) for old, new in attributes.items()],
    )
    return facts.join(role_dimension, foreign_key, "left").select(
        *facts.columns, *attributes.values()
    )
