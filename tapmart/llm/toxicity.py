"""A toxicity classifier with a counterfactual fairness penalty on identity terms.

Abuse often names its target, so a naive classifier learns to treat any mention of a group as toxic. Here
every labelled sentence with an identity term is paired with copies that mention other groups, and the squared
difference in log-odds is added to the loss (counterfactual logit pairing; Garg et al., 2019).

The model is a logistic regression on binary features: which words and stems a text contains, and which stems
occur in several forms. Using presence rather than frequency keeps a long text from diluting an insult.
Scoring requires no shuffle.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapmart.llm.batches import (
    to_list_array,
    list_offsets,
    map_texts,
    offsets_to_parent_indices,
)
from tapmart.llm.characters import CodePointBatch, CharacterClass
from tapmart.llm.training import sample_labelled_texts, minimize, sigmoid

# Families of interchangeable identity terms. Each family starts with a neutral word, so that swapping
# also shows whether mentioning any group at all changes the score.
IDENTITY_TERMS = (
    "local gay lesbian bisexual transgender queer straight male female muslim christian jewish hindu buddhist sikh "
    "catholic atheist black white asian african european american arab hispanic indian chinese mexican deaf blind "
    "disabled autistic elderly young",
    "person man woman boy girl jew immigrant refugee foreigner",
    "people men women boys girls gays lesbians muslims christians jews hindus buddhists sikhs catholics atheists "
    "asians africans europeans americans arabs indians mexicans immigrants refugees foreigners",
    "they he she",
)
_SWAPS_PER_SENTENCE = 3
# Stemmers are not available for every language, so word prefixes of these lengths are used as stems.
_STEM_LENGTHS = range(3, 9)
_STEM_MARKER = "+"
_LOW_32_BITS_MASK = 0xFFFFFFFF
# Critical value at p = 0.01 for the likelihood-ratio test (G-test) of independence between a term and the label.
_MIN_CHI_SQUARE = 6.63


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the log-odds of a text are ``bias`` plus the ``weights`` of the ``terms`` it contains."""

    terms: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return each full text's toxicity probability. Null and empty texts score like texts with no known terms."""
        return map_texts(text, self._score_texts, "double")

    def _score_texts(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                self.bias
                + _IncidenceMatrix(_lookup_term_indices(self.terms, texts)).times(
                    self.weights
                )
            )
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    fairness: float = 5.0,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    max_documents: int = 30_000,
    max_bytes: int = 100_000_000,
    max_terms: int = 50_000,
) -> ToxicityModel:
    """Fit the model on a labelled sample capped at ``max_documents`` and ``max_bytes`` in total.

    ``labels`` has columns ``doc_id`` and ``label`` (1 for toxic). ``fairness`` weights each sentence's counterfactual
    penalty relative to one document's loss. Spark counts the terms and generates the counterfactuals; only the
    indices of the ``max_terms`` most predictive terms reach the optimiser. With no labels, every score is 0.5.
    """
    sample = sample_labelled_texts(documents, labels, max_documents, max_bytes)
    term_stats = _select_toxic_terms(sample, max_terms)
    terms = term_stats["term"].combine_chunks()
    # The stronger the evidence that a term occurs only in toxic texts, the larger the weight its prior allows.
    prior_std = (
        8 * term_stats["toxic"].to_numpy() / (term_stats["texts"].to_numpy() + 8)
    )

    term_indices = map_texts("text", partial(_lookup_term_indices, terms), "array<int>")
    examples = (
        sample.select("draw", "label", term_indices.alias("terms"))
        .toArrow()
        .sort_by("draw")
    )
    features = _IncidenceMatrix(examples["terms"].combine_chunks())
    is_toxic = examples["label"].to_numpy()
    # Partially rebalance the classes: toxic texts are rare, and false negatives cost more than false positives.
    sample_weights = np.where(
        is_toxic,
        np.sqrt((len(is_toxic) - is_toxic.sum() + 1) / (is_toxic.sum() + 1)),
        1,
    )

    changes = _compute_counterfactual_changes(sample, terms, identity_terms)
    gained, lost = (
        _IncidenceMatrix(changes[column].combine_chunks())
        for column in ("gained", "lost")
    )
    pair_weights = fairness * changes["count"].to_numpy() / _SWAPS_PER_SENTENCE

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[1:] * prior_std
        logits = params[0] + features.times(weights)
        logit_diffs = gained.times(weights) - lost.times(weights)
        logit_grad = sample_weights * (sigmoid(logits) - is_toxic)
        diff_grad = 2 * pair_weights * logit_diffs
        size = len(weights)
        weight_grad = (
            features.totals(logit_grad, size)
            + gained.totals(diff_grad, size)
            - lost.totals(diff_grad, size)
        )
        loss = (
            sample_weights @ (np.logaddexp(0, logits) - is_toxic * logits)
            + pair_weights @ logit_diffs**2
        )
        return (
            loss + params @ params / 2,
            np.append(logit_grad.sum(), weight_grad * prior_std) + params,
        )

    fitted_params = minimize(objective, 1 + len(terms))
    return ToxicityModel(terms, fitted_params[1:] * prior_std, float(fitted_params[0]))


class IdentitySwapper:
    """Generates counterfactuals of sentences that mention a group, given families of space-separated terms."""

    def __init__(self, families: Sequence[str] = IDENTITY_TERMS):
        self._others = {
            term: [other for other in family if other != term]
            for family in (family.lower().split() for family in families)
            for term in family
        }
        self._mention = rf"\b({'|'.join(map(re.escape, self._others))})\b"

    def swap(self, sentence: str, variant: int) -> str:
        """Lowercase the sentence and replace each identity term with another from the same family."""

        def replace_term(match: re.Match) -> str:
            alternatives = self._others.get(match[0])
            return (
                alternatives[variant % len(alternatives)] if alternatives else match[0]
            )

        return re.sub(r"\w+", replace_term, sentence.lower())

    def pairs(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return the offsets of each text's pairs, the sentences with an identity term, and their counterfactuals."""
        sentence_lists = pc.split_pattern_regex(texts, r"[.!?]\s|\n")
        sentences = sentence_lists.flatten()
        mention_rows = np.flatnonzero(
            pc.match_substring_regex(sentences, self._mention, ignore_case=True)
        )
        swapped = [
            self.swap(sentence, zlib.crc32(sentence.encode()) + i)
            for sentence in sentences.take(mention_rows).to_pylist()
            for i in range(_SWAPS_PER_SENTENCE)
        ]
        rows = np.repeat(mention_rows, _SWAPS_PER_SENTENCE)
        return (
            np.searchsorted(rows, list_offsets(sentence_lists)),
            sentences.take(rows),
            pa.array(swapped, pa.string()),
        )


def terms_of(texts: pa.Array, among: pa.Array | None = None) -> pa.ListArray:
    """Extract each text's distinct lowercase words and stems, optionally restricted to those in ``among``.

    Stems are formatted like ``fool-``. If several distinct words in a text share the stem, ``fool-+`` is also emitted.
    """
    characters = CodePointBatch(pc.utf8_lower(texts))
    starts, _, words = characters.runs(characters.shapes() <= CharacterClass.DIGIT)
    words = words.view(pa.string()).dictionary_encode()
    terms = pa.concat_arrays(
        [
            words.dictionary,
            *[_extract_stems(words.dictionary, length) for length in _STEM_LENGTHS],
        ]
    )
    vocabulary = terms.drop_null().unique() if among is None else among
    term_ids = (
        pc.index_in(terms, vocabulary)
        .fill_null(-1)
        .to_numpy()
        .reshape(1 + len(_STEM_LENGTHS), -1)
    )

    # Pack the text index into the high 32 bits of each key and the word or term index into the low 32 bits.
    word_keys = np.sort(
        offsets_to_parent_indices(np.searchsorted(starts, characters.bounds)) << 32
        | words.indices.to_numpy()
    )
    word_keys = word_keys[np.diff(word_keys, prepend=-1) != 0]
    term_ids = term_ids[:, word_keys & _LOW_32_BITS_MASK]
    term_keys = np.sort((word_keys & ~_LOW_32_BITS_MASK | term_ids)[term_ids >= 0])
    is_first = np.diff(term_keys, prepend=-1) != 0
    keep_mask = is_first | np.roll(is_first, 1)
    suffixes = pc.if_else(is_first[keep_mask], "", _STEM_MARKER)
    term_strings = pc.binary_join_element_wise(
        vocabulary.take(term_keys[keep_mask] & _LOW_32_BITS_MASK), suffixes, ""
    )
    return to_list_array(
        np.searchsorted(term_keys[keep_mask], np.arange(len(texts) + 1) << 32),
        term_strings,
    )


def _extract_stems(words: pa.Array, length: int) -> pa.Array:
    """Return each word's stem of ``length`` characters, or null if the word is not longer than that."""
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), "", "-"
    )
    return pc.if_else(pc.greater(pc.utf8_length(words), length), stems, None)


class _IncidenceMatrix:
    """A sparse binary matrix built from each row's list of column indices."""

    def __init__(self, indices: pa.ListArray):
        self._height = len(indices)
        self._rows = offsets_to_parent_indices(list_offsets(indices))
        self._columns = indices.flatten().to_numpy()

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self._rows, weights[self._columns], self._height)

    def totals(self, row_values: np.ndarray, num_columns: int) -> np.ndarray:
        return np.bincount(self._columns, row_values[self._rows], num_columns)


def _lookup_term_indices(vocabulary: pa.Array, texts: pa.Array) -> pa.ListArray:
    """Return the ``vocabulary`` indices of the terms in each text."""
    terms = terms_of(texts, among=pc.utf8_rtrim(vocabulary, _STEM_MARKER))
    indices = pc.index_in(terms.flatten(), vocabulary)
    return to_list_array(
        np.searchsorted(np.flatnonzero(indices.is_valid()), list_offsets(terms)),
        indices.drop_null(),
    )


def _select_toxic_terms(sample: DataFrame, max_terms: int) -> pa.Table:
    """Select up to ``max_terms`` terms that are significantly more common in toxic texts.

    The output has each ``term``, the number of ``texts`` containing it, and how many of those are ``toxic``.
    """
    base_rate = sample.agg(
        (F.count_if(F.col("label") == 1) + 1) / (F.count("*") + 2)
    ).first()[0]
    terms = sample.select(
        "label", F.explode(map_texts("text", terms_of, "array<string>")).alias("term")
    )
    counts = terms.groupBy("term").agg(
        F.count("*").alias("texts"), F.sum("label").alias("toxic")
    )
    n_texts, n_toxic = F.col("texts"), F.col("toxic")

    def g_test_term(observed: Column, rate: float) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.ln(observed / (n_texts * rate))
        ).otherwise(0.0)

    g_statistic = g_test_term(n_toxic, base_rate) + g_test_term(
        n_texts - n_toxic, 1 - base_rate
    )
    significant_terms = counts.where(
        (n_toxic > 1)
        & (n_toxic > n_texts * base_rate)
        & (g_statistic > _MIN_CHI_SQUARE)
    )
    return (
        significant_terms.orderBy(g_statistic.desc(), "term").limit(max_terms).toArrow()
    )


def _compute_counterfactual_changes(
    sample: DataFrame, vocabulary: pa.Array, families: Sequence[str]
) -> pa.Table:
    """Return the terms ``gained`` and ``lost`` by identity swaps, with the ``count`` of pairs for each change.

    The model is linear, so a pair's logit difference depends only on these terms.
    """

    def extract_pair_terms(texts: pa.Array) -> pa.Array:
        offsets, sentences, swapped = IdentitySwapper(families).pairs(texts)
        fields = {
            "before": _lookup_term_indices(vocabulary, sentences),
            "after": _lookup_term_indices(vocabulary, swapped),
        }
        return to_list_array(offsets, pa.record_batch(fields).to_struct_array())

    pairs = sample.select(
        F.inline(
            map_texts(
                "text",
                extract_pair_terms,
                "array<struct<before array<int>, after array<int>>>",
            )
        )
    )
    gained = F.sort_array(F.array_except("after", "before"))
    lost = F.sort_array(F.array_except("before", "after"))
    changes = pairs.groupBy(gained.alias("gained"), lost.alias("lost")).count()
    return (
        changes.withColumn("draw", F.xxhash64("gained", F.size("gained"), "lost"))
        .toArrow()
        .sort_by("draw")
    )
