"""Test text counts against SQL, and quality thresholds that adapt to each language and source."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapmart.llm.jobs import adaptive_quality_rules
from tapmart.llm.quality_rules import (
    COUNT_COLUMNS,
    Signal,
    derive_limits,
    evaluate_documents,
    filter_passing_documents,
    sketch_signals,
    text_counts,
)
from tapmart.specs import spec_sql
from tests.llm.support import (
    NO_BROADCAST_SETTINGS,
    document,
    junk,
    make_edge_case_documents,
    prose,
    uses_python_worker,
    query_duckdb,
    read_rows,
    table,
    with_conflicting_columns,
    write_tables,
)
from tests.support import collect_rows, settings


def test_text_counts_match_hand_computed_values(spark):
    text = "a b c d e f\n \na b c d e f\n \nx <É> a b c d e"
    counts_df = table(spark, "documents", [document(1, text)]).select(
        text_counts("text")
    )
    assert counts_df.first()[0] == (19, 21, 2, 1, 17, 3, 1)
    assert not uses_python_worker(counts_df)


def test_text_counts_match_sql_on_edge_cases(spark, tmp_path):
    data_dir = write_tables(tmp_path, documents=make_edge_case_documents())
    results = collect_rows(adaptive_quality_rules(spark, data_dir))
    assert [row[:7] for row in results] == query_duckdb(
        spec_sql("text_counts"), data_dir
    )
    assert not any(base_failed and passed for *_, base_failed, passed, _ in results)


def test_rules_reject_low_quality_and_keep_high_quality_sample_documents(spark, sample):
    results = collect_rows(adaptive_quality_rules(spark, sample))
    assert [row[:7] for row in results] == query_duckdb(spec_sql("text_counts"), sample)
    true_labels = dict(read_rows(sample, "labels", "doc_id", "quality"))
    outcomes = [
        (true_labels.get(doc_id), passed)
        for doc_id, *_, base_failed, passed, _ in results
        if not base_failed
    ]
    assert all(passed for label, passed in outcomes if label == 1)
    assert np.mean([passed for label, passed in outcomes if label == 0]) < 0.1


def test_thresholds_adapt_to_each_source(spark):
    def make_symbol_heavy_text(seed):
        return prose(seed).replace(" ", " & ", 40)

    rows = [document(n, prose(n), source="news") for n in range(600)]
    rows += [
        document(1000 + n, make_symbol_heavy_text(n), source="forum")
        for n in range(120)
    ]
    rows += [
        document(-n, make_symbol_heavy_text(7), source=source)
        for n, source in enumerate(["forum", "news", "tiny", None], 1)
    ]
    # A heavily duplicated document must not skew the thresholds for its source.
    rows += [document(-5, make_symbol_heavy_text(8), source="news")] * 600
    results_df = (
        evaluate_documents(table(spark, "documents", rows))
        .select("doc_id", "kept")
        .distinct()
    )
    assert [doc_id for doc_id, passed in collect_rows(results_df) if not passed] == [
        -5,
        -4,
        -3,
        -2,
    ]


def test_merged_sketches_give_thresholds_for_combined_crawls(spark):
    signals = [Signal("length", "n_words", 1, also_when_low=True)]
    counts_df = spark.range(20_000).select(
        *[F.col("id").alias(name) for name in COUNT_COLUMNS]
    )
    counts_df = counts_df.withColumns({"lang": F.lit("en"), "source": F.lit("a")})
    first_df, second_df = (
        sketch_signals(counts_df.where(predicate), signals)
        for predicate in ("n_words < 7000", "n_words >= 7000")
    )
    assert derive_limits(
        first_df.union(second_df), signals, width=0.5
    ).first().length == pytest.approx((0, 20_000), abs=300)


def test_filter_distinguishes_rows_with_same_id_and_preserves_columns(spark):
    valid_rows = [document(n, prose(n)) for n in range(30)] + [
        document(None, prose(30)),
        document(1, prose(1)),
    ]
    invalid_rows = [
        document(2, junk(3)),
        document(None, junk(4)),
        document(31, None),
        (None,) * 5,
    ]
    documents_df = with_conflicting_columns(
        table(spark, "documents", valid_rows + invalid_rows)
    )
    with settings(spark, NO_BROADCAST_SETTINGS):
        actual = collect_rows(
            filter_passing_documents(documents_df, evaluate_documents(documents_df))
        )
    assert actual == collect_rows(
        with_conflicting_columns(table(spark, "documents", valid_rows))
    )


def test_distinct_texts_with_equal_counts_each_contribute_to_thresholds(spark):
    def make_text(doc_id, n_symbols):
        return (
            " ".join(f"w{doc_id:03}{position:02}" for position in range(20))
            + "#" * n_symbols
        )

    inliers = [document(n, make_text(n, n_symbols=0)) for n in range(300)]
    outliers = [
        document(300 + n, make_text(300 + n, n_symbols=10 + n)) for n in range(20)
    ]
    results_df = evaluate_documents(table(spark, "documents", inliers + outliers))
    assert collect_rows(results_df.where("NOT kept"), "doc_id") == [
        row[:1] for row in outliers
    ]
