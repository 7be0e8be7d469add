"""Boilerplate removal by cross-site line deduplication, using only native column expressions.

Counting distinct sites rather than occurrences preserves lines that repeat within a single site. Each task
builds a HyperLogLog sketch of each line's sites, so even the most frequent line shuffles only one small
sketch per task. Exact counts are computed only for lines whose estimate is close to the threshold.

Lines are compared by a 64-bit hash after trimming whitespace. Blank lines are never boilerplate, and all
documents with a null site count as one site.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapmart.functions.columns import zero_if_null, sql_name
from tapmart.llm.expressions import let, split_lines, strip_whitespace
from tapmart.llm.tables import document_key
from tapmart.operators.sizing import materialize_lookup
from tapmart.sources.scratch import materialize

MIN_SITES = 8
# An estimate is trusted if it is more than this many standard errors from the threshold.
_STANDARD_ERRORS = 6


def extract_line_occurrences(
    documents_df: DataFrame, site_col: str = "source"
) -> DataFrame:
    """Return one row per non-blank line: ``document``, ``site``, zero-based ``line_no`` and ``line_hash``."""
    hashes = F.transform(
        split_lines("text"),
        lambda line: F.when(
            strip_whitespace(line) != "", F.xxhash64(strip_whitespace(line))
        ),
    )
    hashed_df = documents_df.select(
        document_key("text").alias("document"),
        F.col(site_col).alias("site"),
        hashes.alias("hashes"),
    )
    lines_df = hashed_df.select(
        "document", "site", F.posexplode_outer("hashes").alias("line_no", "line_hash")
    )
    return lines_df.where(F.col("line_hash").isNotNull())


def find_boilerplate_lines(
    occurrences_df: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = 10
) -> DataFrame:
    """Return each ``line_hash`` found on at least ``min_sites`` sites, with the ``first_document`` containing it.

    A sketch has up to ``2 ** sketch_bits`` registers. ``occurrences_df`` is read twice, so materialize it first.
    """
    margin = 1 + math.ceil(
        _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits) * min_sites
    )
    estimate = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64("site"), sketch_bits)
    ).alias("estimate")
    estimates_df = occurrences_df.groupBy("line_hash").agg(
        estimate, F.min("document").alias("first_document")
    )
    candidates_df = materialize(
        estimates_df.where(F.col("estimate") >= min_sites - margin)
    )

    is_above_margin = F.col("estimate") > min_sites + margin
    borderline_df = materialize_lookup(
        candidates_df.where(~is_above_margin).drop("estimate")
    )
    # Deduplicating on a struct avoids relying on the join's partitioning, so Spark can still split skewed keys.
    sites_df = (
        occurrences_df.join(borderline_df, "line_hash")
        .select(F.struct(*borderline_df.columns, "site").alias("seen"))
        .distinct()
    )
    confirmed_df = (
        sites_df.select("seen.*")
        .groupBy(*borderline_df.columns)
        .count()
        .where(F.col("count") >= min_sites)
    )
    return (
        candidates_df.where(is_above_margin)
        .drop("estimate")
        .unionByName(confirmed_df.drop("count"))
    )


def strip_boilerplate(
    documents_df: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``text``, preserving all rows and columns.

    With ``keep_first``, each such line is kept in the document with the lowest ``doc_id``, so one copy of a
    widely syndicated article is retained. A text with every line removed becomes empty, a null text stays
    null, and duplicate rows get the same result. ``count_as`` names a column to add or overwrite with the
    number of lines removed.
    """
    occurrences_df = materialize(extract_line_occurrences(documents_df, site_col))
    boilerplate_df = occurrences_df.join(
        materialize_lookup(find_boilerplate_lines(occurrences_df, min_sites)),
        "line_hash",
    )
    if keep_first:
        boilerplate_df = boilerplate_df.where(
            F.col("document") != F.col("first_document")
        )
    removals_df = materialize_lookup(
        boilerplate_df.groupBy("document").agg(F.collect_set("line_no").alias("cut"))
    )

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removals_df["cut"]
        )
        return F.array_join(
            F.transform(line_numbers, lambda line_no: F.get(lines, line_no)), "\n"
        )

    columns = {name: documents_df[sql_name(name)] for name in documents_df.columns}
    columns["text"] = F.when(removals_df["cut"].isNull(), F.col("text")).otherwise(
        let(split_lines("text"), join_remaining_lines)
    )
    if count_as:
        columns[count_as] = zero_if_null(F.array_size(removals_df["cut"])).cast("long")
    joined_df = documents_df.join(
        removals_df, document_key("text") == removals_df["document"], "left"
    )
    return joined_df.select(*[column.alias(name) for name, column in columns.items()])
