"""Impute missing IDs from rows with the same name, and missing names from rows with the same ID.

With a SQL window, each fill shuffles and sorts the whole table and sends all rows of a busy stop to one
task. This module instead aggregates the peer rows into one lookup table in a single pass. If the lookup is
small enough to broadcast, the input is not shuffled at all; otherwise only rows with missing values are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapmart.functions.columns import any_of, sql_name, sql_string_literal
from tapmart.operators.dedup import filter_not_null
from tapmart.operators.sizing import fits_broadcast
from tapmart.sources.scratch import materialize


@dataclass(frozen=True)
class PeerFill:
    """A lookup of fill values: the maximum of each string column per value of its partner column."""

    partners: Mapping[str, str]
    lookup: DataFrame
    is_small: bool

    @classmethod
    def learn(
        cls, peers: DataFrame, partners: Mapping[str, str], match_nulls: bool = True
    ) -> PeerFill:
        """Build the lookup from ``peers``. ``partners`` maps each column to fill to the column to match on.

        Column pairs must be disjoint. With ``match_nulls``, all rows with a null partner form one peer group,
        so a row missing both columns may be filled with two unrelated values.
        """
        candidates = _distinct_pairs(peers, partners).selectExpr(
            _fill_candidates_sql(partners)
        )
        candidates = (
            filter_not_null(candidates, "value")
            if match_nulls
            else filter_not_null(candidates, "value", "partner")
        )
        lookup = materialize(
            candidates.groupBy("_gap").agg(F.max("value").alias("value"))
        )
        lookup_size = lookup.selectExpr(
            "count(*)", "zeroifnull(sum(octet_length(_gap || value)))"
        ).first()
        return cls(partners, lookup, fits_broadcast(peers.sparkSession, *lookup_size))

    def apply(self, df: DataFrame) -> DataFrame:
        """Fill nulls in the paired columns of ``df``. Each fill uses only the original values."""
        if self.is_small:
            return self._joined(df)
        has_null = any_of(map(F.isnull, self.partners))
        return df.where(~has_null).unionByName(self._joined(df.where(has_null)))

    def _joined(self, df: DataFrame) -> DataFrame:
        fill_columns = {column: f"_peer_{column}" for column in self.partners}
        for column, partner in self.partners.items():
            join_key = _lookup_key_sql(column, partner)
            lookup = self.lookup.withColumnRenamed("value", fill_columns[column])
            if self.is_small:
                # A null join key lets complete rows skip the lookup; a shuffle join would send them all to one task.
                join_key = f"if({sql_name(column)} IS NULL, {join_key}, NULL)"
                lookup = F.broadcast(lookup)
            df = df.join(lookup, F.expr(f"_gap = {join_key}"), "left").drop("_gap")
        fill_exprs = {
            column: F.coalesce(column, fill_column)
            for column, fill_column in fill_columns.items()
        }
        return df.withColumns(fill_exprs).drop(*fill_columns.values())


def peer_fill_sql(
    input_table: str,
    peer_table: str,
    columns: Sequence[str],
    partners: Mapping[str, str],
) -> str:
    """Build a single SQL query equivalent to ``PeerFill`` with ``match_nulls``, for a non-materialized view.

    A view cannot measure its lookup, so any join may shuffle. Each pair needs one join, keyed on its first null
    column. When both columns are null, the same lookup row also supplies the second value.
    """
    grouping_sets = ", ".join(
        f"({sql_name(first)}, {sql_name(second)})" for first, second in _pairs(partners)
    )
    distinct_pairs_sql = f"SELECT {', '.join(map(sql_name, partners))} FROM {peer_table} GROUP BY GROUPING SETS ({grouping_sets})"
    has_null = " OR ".join(f"{sql_name(column)} IS NULL" for column in partners)
    fill_exprs = {column: sql_name(column) for column in columns}
    joins = []
    key_remap_cases = []
    for index, (first, second) in enumerate(_pairs(partners)):
        alias = f"peer{index}"
        first_is_null = f"{sql_name(first)} IS NULL"
        join_key = f"if({first_is_null}, {_lookup_key_sql(first, second)}, {_lookup_key_sql(second, first)})"
        joins.append(f"LEFT JOIN _peers {alias} ON {alias}._first_gap = {join_key}")
        fill_exprs[first] = f"coalesce({sql_name(first)}, {alias}._first)"
        fill_exprs[second] = (
            f"coalesce({sql_name(second)}, if({first_is_null}, {alias}._second, {alias}._first))"
        )
        # When the partner is null, the lookup key is just the column name.
        key_remap_cases.append(
            f"WHEN {sql_string_literal(sql_name(second))} THEN {sql_string_literal(sql_name(first))}"
        )
    return f"""
        WITH _offers AS (
            SELECT *, CASE _gap {" ".join(key_remap_cases)} ELSE _gap END AS _first_gap
            FROM (SELECT {_fill_candidates_sql(partners)} FROM ({distinct_pairs_sql}))
        ),
        _peers AS (
            SELECT _first_gap,
                   max(value) FILTER (WHERE _gap = _first_gap) AS _first,
                   max(value) FILTER (WHERE _gap <> _first_gap) AS _second
            FROM _offers GROUP BY _first_gap
        )
        SELECT {", ".join(map(sql_name, columns))} FROM {input_table} WHERE NOT ({has_null})
        UNION ALL
        SELECT {", ".join(fill_exprs[column] for column in columns)} FROM {input_table} {" ".join(joins)} WHERE {has_null}
    """


def _fill_candidates_sql(partners: Mapping[str, str]) -> str:
    """Build SQL that unpivots a row into one candidate fill ``value`` per lookup key (``_gap``)."""
    candidates = (
        f"struct({_lookup_key_sql(column, partner)} AS _gap, {sql_name(partner)} AS partner, {sql_name(column)} AS value)"
        for column, partner in partners.items()
    )
    return f"inline(array({', '.join(candidates)}))"


def _lookup_key_sql(column: str, partner: str) -> str:
    """Build SQL for a lookup key from the column's name and its partner's value, so all fills share one broadcast."""
    return (
        f"concat_ws('=', {sql_string_literal(sql_name(column))}, {sql_name(partner)})"
    )


def _distinct_pairs(df: DataFrame, partners: Mapping[str, str]) -> DataFrame:
    """Return the distinct value combinations of each column pair, with the other pairs' columns set to null.

    This uses a hash aggregation; taking the maximum of a string column directly would sort every row.
    """
    pairs = _pairs(partners)
    return df.groupingSets(
        pairs, *[column for pair in pairs for column in pair]
    ).count()


def _pairs(partners: Mapping[str, str]) -> list[tuple[str, ...]]:
    pairs = sorted({tuple(sorted(pair)) for pair in partners.items()})
    if len({column for pair in pairs for column in pair}) < 2 * len(pairs):
        raise ValueError(f"a column may belong to one pair only: {pairs}")
    return pairs
