"""Test the conditional random field (CRF) against brute-force enumeration of labellings and on unseen documents."""

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tapmart.llm.jobs import line_crf_quality
from tapmart.llm.line_features import FEATURES, extract_line_features
from tapmart.llm.quality_crf import (
    chain_loss,
    fit_line_crf,
    forward_backward,
    filter_by_quality,
)
from tapmart.llm.training import sample_labelled_texts, sigmoid
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    document,
    junk,
    make_edge_case_documents,
    prose,
    read_rows,
    table,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows

LABELS_SCHEMA = "doc_id long, label int"


@pytest.fixture(scope="module")
def model(spark):
    labels = [seed % 5 > 1 for seed in range(150)]
    documents = [
        document(seed, (prose if label else junk)(seed))
        for seed, label in enumerate(labels)
    ]
    return fit_line_crf(
        table(spark, "documents", documents),
        make_df(spark, LABELS_SCHEMA, enumerate(map(int, labels))),
    )


def test_marginals_likelihood_and_gradients_match_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 1, 6, 9])
    emissions = rng.normal(size=9)
    transitions = rng.normal(size=(2, 2))
    labellings = np.array(list(product((0, 1), repeat=9)))
    transition_counts = np.zeros((len(labellings), 2, 2))
    for row, labels in enumerate(labellings):
        for start, end in pairwise(offsets):
            for prev_label, next_label in pairwise(labels[start:end]):
                transition_counts[row, prev_label, next_label] += 1
    probs = np.exp(
        labellings @ emissions + (transition_counts * transitions).sum(axis=(1, 2))
    )
    probs /= probs.sum()

    forward, backward = forward_backward(emissions, transitions, offsets)
    assert sigmoid(forward + backward - emissions) == pytest.approx(probs @ labellings)
    loss, emission_grad, transition_grad = chain_loss(
        emissions, transitions, offsets, labellings[181]
    )
    assert loss == pytest.approx(-np.log(probs[181]))
    assert emission_grad == pytest.approx(probs @ labellings - labellings[181])
    assert transition_grad == pytest.approx(
        np.tensordot(probs, transition_counts, 1) - transition_counts[181]
    )


def test_line_features_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "go go go\n\n  Go on 42.",
        "go",
        prose(1),
        prose(1),
    ]
    batched = extract_line_features(pa.array(texts))
    unbatched = [extract_line_features(pa.array([text])) for text in texts]
    assert np.array_equal(
        batched.features, np.vstack([lines.features for lines in unbatched])
    )
    assert np.array_equal(
        batched.numbers, np.concatenate([lines.numbers for lines in unbatched])
    )
    assert (unbatched[-4].numbers.tolist(), unbatched[-4].lengths.tolist()) == (
        [0, 2],
        [6, 7],
    )
    assert unbatched[-4].features[
        :, FEATURES.index("stuttered_words")
    ] == pytest.approx([2 / 5, 0])


def test_mixed_document_gets_per_line_labels_and_length_weighted_score(spark, model):
    good_text = prose(1001, sentences=30)
    bad_text = junk(1002)
    mixed_df = table(
        spark, "documents", [document(1, f"{good_text}\n{bad_text}\n{prose(1003)}")]
    )
    lines, score = mixed_df.select(
        model.label_lines("text"), model.score("text")
    ).first()
    bad_start = good_text.count("\n") + 1
    assert [line.line_no for line in lines if not line.good] == [
        *range(bad_start, bad_start + bad_text.count("\n") + 1)
    ]
    assert score == pytest.approx(
        np.average(
            [line.p_good for line in lines], weights=[line.length for line in lines]
        )
    )


def test_edge_cases_are_scored_and_filter_preserves_columns(spark, model):
    documents_df = with_conflicting_columns(
        table(
            spark, "documents", [*make_edge_case_documents(), document(1, junk(2000))]
        )
    )
    scores = collect_rows(documents_df.select("doc_id", "text", model.score("text")))
    assert all(
        0 <= score <= 1 if text and text.strip() else score == 0
        for _, text, score in scores
    )
    filtered_df = filter_by_quality(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert collect_rows(filtered_df, "doc_id", "text") == [
        row[:2] for row in scores if row[2] >= 0.5
    ]
    assert [
        doc_id for doc_id, _, score in scores if score >= 0.5 and doc_id in (1, 951)
    ] == [951] * 3


def test_training_handles_edge_cases(spark):
    documents_df = table(spark, "documents", make_edge_case_documents())
    fitted_model = fit_line_crf(
        documents_df,
        documents_df.selectExpr("doc_id", "nullif(doc_id % 3, 2) AS label"),
    )
    assert np.isfinite(fitted_model.weights).all() and fitted_model.weights.any()


def test_model_trained_without_labels_accepts_non_blank_text(spark):
    documents_df = table(spark, "documents", [document(1, junk(1))])
    assert collect_rows(
        documents_df.select(
            fit_line_crf(documents_df, make_df(spark, LABELS_SCHEMA, [])).score("text")
        )
    ) == [(0.5,)]


def test_training_sample_respects_size_limits_and_deduplicates_texts(spark):
    rows = [document(n, f"text {n % 50:03}") for n in range(100)] + [
        document(100, None),
        document(101, "unlabelled"),
    ]
    documents_df = with_conflicting_columns(table(spark, "documents", rows))
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(n, 1) for n in range(101)] + [(0, 1), (101, None), (None, 0)],
    )
    sizes = [
        sample_labelled_texts(documents_df, labels_df, *limits).count()
        for limits in ((1000, 1000), (1000, 85), (1, 1000))
    ]
    assert sizes == [50, 10, 1]


def test_per_class_recall_on_held_out_documents(spark, sample):
    true_labels = dict(read_rows(sample, "labels", "doc_id", "quality"))
    predictions = dict(
        collect_rows(
            line_crf_quality(spark, sample).where(F.col("held_out")),
            "doc_id",
            "predicted",
        )
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    pred == label
                    for doc_id, pred in predictions.items()
                    if true_labels.get(doc_id) == label
                ]
            )
            > 0.9
        )
