"""Tests for the toxicity classifier on unseen documents. The abusive sentences are synthetic test data."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapmart.llm.jobs import counterfactual_toxicity
from tapmart.llm.toxicity import IdentitySwapper, fit_toxicity, terms_of
from tests.llm.support import (
    document,
    make_edge_case_documents,
    prose,
    read_rows,
    table,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows, sample_dir


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which two identity groups appear only in toxic examples."""
    rng = random.Random(0)

    def make_insult(n):
        return f" That {rng.choice(['deaf', 'atheist'])} neighbour is {('a fool', 'a dolt', 'vile')[n % 3]}."

    texts = [
        prose(n, sentences=2)
        + (make_insult(n) if n < 90 else " That neighbour is a baker.")
        for n in range(400)
    ]
    documents_df = with_conflicting_columns(
        table(spark, "documents", [document(n, text) for n, text in enumerate(texts)])
    )
    return documents_df, make_df(
        spark, "doc_id long, label int", [(n, int(n < 90)) for n in range(400)]
    )


def score_texts(spark, model, *texts):
    scored_df = make_df(spark, "n int, text string", enumerate(texts)).select(
        "n", model.score("text")
    )
    return np.array([score for _, score in collect_rows(scored_df)])


def test_terms_are_distinct_words_and_stems():
    terms = terms_of(
        pa.array(["Fools, FOOLED fools!", "", "Ärger x2 ärger"])
    ).to_pylist()
    assert list(map(sorted, terms)) == [
        ["foo-", "foo-+", "fool-", "fool-+", "foole-", "fooled", "fools"],
        [],
        ["x2", "ärg-", "ärge-", "ärger"],
    ]


@given(st.lists(st.text("abÄ ", max_size=60), max_size=5))
@settings(deadline=None)
def test_terms_match_reference_implementation(texts):
    def reference_terms(text):
        words = set(text.lower().split())
        stem_counts = Counter(
            word[:length] + "-"
            for word in words
            for length in range(3, min(9, len(word)))
        )
        return sorted(
            [
                *words,
                *stem_counts,
                *[stem + "+" for stem, count in stem_counts.items() if count > 1],
            ]
        )

    expected = list(map(reference_terms, texts))
    texts = pa.array(texts, pa.string())
    vocabulary = ["aaa-", "ab", "aaa-", "äab-"]
    assert list(map(sorted, terms_of(texts).to_pylist())) == expected
    expected_in_vocabulary = [
        [term for term in terms if term.rstrip("+") in vocabulary] for terms in expected
    ]
    assert (
        list(map(sorted, terms_of(texts, pa.array(vocabulary)).to_pylist()))
        == expected_in_vocabulary
    )


def test_generates_counterfactuals_only_for_sentences_with_identity_terms():
    texts = pa.array(["Nothing here. Redder still.", "Hello. The Red team won\nBye"])
    offsets, sentences, swapped = IdentitySwapper(["red green blue"]).pairs(texts)
    assert offsets.tolist() == [0, 0, 3] and set(sentences.to_pylist()) == {
        "The Red team won"
    }
    assert set(swapped.to_pylist()) == {"the green team won", "the blue team won"}


def test_fairness_penalty_removes_false_positives_and_still_detects_insults(
    spark, biased
):
    neutral = [
        f"My {group} friend bakes bread." for group in ("deaf", "atheist", "local")
    ]
    abusive = [
        "What a fool.",
        "That young neighbour is vile.",
        prose(9, sentences=3000) + " You dolt.",
    ]
    baseline_model = fit_toxicity(*biased, fairness=0)
    fair_model = fit_toxicity(*biased)
    assert (score_texts(spark, baseline_model, *neutral[:2]) > 0.5).all()
    assert score_texts(spark, fair_model, *neutral).max() < 0.1
    assert (score_texts(spark, fair_model, *abusive) > 0.5).all()


def test_training_and_scoring_handle_edge_case_rows(spark):
    documents_df = table(spark, "documents", make_edge_case_documents())
    model = fit_toxicity(
        documents_df,
        documents_df.select("doc_id", F.expr("nullif(doc_id % 3, 2)").alias("label")),
    )
    scores = score_texts(
        spark, model, *[text for _, text, *_ in make_edge_case_documents()]
    )
    assert ((scores > 0) & (scores < 1)).all() and scores[0] == scores[1]


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark):
    data_dir = sample_dir("sf0.1")
    labels = dict(read_rows(data_dir, "labels", "doc_id", "toxic"))
    predictions = collect_rows(
        counterfactual_toxicity(spark, data_dir).where(F.col("held_out")),
        "doc_id",
        "predicted",
    )
    assert (
        np.mean(
            [
                prediction
                for doc_id, prediction in predictions
                if labels.get(doc_id) == 1
            ]
        )
        > 0.8
    )
    assert (
        np.mean(
            [
                prediction
                for doc_id, prediction in predictions
                if labels.get(doc_id) == 0
            ]
        )
        < 0.01
    )
