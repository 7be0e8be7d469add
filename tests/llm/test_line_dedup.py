"""Test boilerplate removal against exact SQL distinct counts and with lines on both sides of the threshold."""

from pyspark.sql import functions as F

from tapmart.llm.jobs import cross_site_line_dedup
from tapmart.llm.line_dedup import (
    extract_line_occurrences,
    strip_boilerplate,
    find_boilerplate_lines,
)
from tapmart.specs import spec_sql
from tests.llm.support import (
    NO_BROADCAST_SETTINGS,
    document,
    make_edge_case_documents,
    uses_python_worker,
    query_duckdb,
    table,
    with_conflicting_columns,
    write_tables,
)
from tests.support import collect_rows, settings


def test_line_dedup_matches_sql_on_sample(spark, sample):
    result = collect_rows(cross_site_line_dedup(spark, sample))
    assert result == query_duckdb(spec_sql("cross_site_line_dedup"), sample)
    assert sum(n_removed for *_, n_removed in result) > 100


def test_line_dedup_matches_sql_on_edge_cases_without_broadcast(spark, tmp_path):
    cross_site_rows = [
        document(n, f" a\r\n\nown {n}\none", source=f"site {n}" if n else None)
        for n in range(7)
    ]
    data_dir = write_tables(
        tmp_path, documents=make_edge_case_documents() + cross_site_rows
    )
    with settings(spark, NO_BROADCAST_SETTINGS):
        result = collect_rows(cross_site_line_dedup(spark, data_dir))
    assert result == query_duckdb(spec_sql("cross_site_line_dedup"), data_dir)
    assert (3, "\nown 3", 2) in result


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    rows = [document(n, "Our motto\nCookies!", source="hot") for n in range(1, 50)]
    rows += [
        document(0, "Cookies!\nNews\nOur motto", source="b"),
        *[document(50, "Cookies!", source="c")] * 2,
    ]
    documents_df = with_conflicting_columns(table(spark, "documents", rows))
    stripped_df = strip_boilerplate(documents_df, min_sites=3)
    assert stripped_df.columns == documents_df.columns
    assert (
        collect_rows(stripped_df, "text")
        == [("",)] * 2 + [("News\nOur motto",)] + [("Our motto",)] * 49
    )
    first_occurrence_df = strip_boilerplate(
        documents_df, min_sites=3, keep_first=True
    ).where(F.col("text").contains("Cookies"))
    assert collect_rows(first_occurrence_df, "doc_id", "text") == [
        (0, "Cookies!\nNews\nOur motto")
    ]
    assert not uses_python_worker(stripped_df) and not uses_python_worker(
        extract_line_occurrences(documents_df)
    )


def test_exact_counts_correct_hll_errors_near_threshold(spark):
    lines_df = spark.range(100, 400).select(
        F.col("id").alias("line_hash"), F.lit(0).alias("document")
    )
    occurrences_df = lines_df.withColumn(
        "site", F.expr("explode(sequence(1000 * line_hash + 1, 1001 * line_hash))")
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("site"), 8)).alias(
        "estimate"
    )
    assert (
        occurrences_df.groupBy("line_hash")
        .agg(estimate)
        .where("(estimate >= 250) <> (line_hash >= 250)")
        .count()
    )
    boilerplate_df = find_boilerplate_lines(
        occurrences_df, min_sites=250, sketch_bits=8
    )
    assert collect_rows(boilerplate_df, "line_hash") == [
        (n_sites,) for n_sites in range(250, 400)
    ]
