"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line is labelled good or bad based on its own features and on the features and labels of its two
neighbours (Lafferty, McCallum and Pereira, 2001). A document's quality score is the expected fraction
of its characters that are in good lines. Scoring requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tapmart.llm.batches import (
    to_list_array,
    list_offsets,
    map_texts,
    offsets_to_parent_indices,
)
from tapmart.llm.line_features import FEATURES, LineFeatures, extract_line_features
from tapmart.llm.training import sample_labelled_texts, minimize, sigmoid

# The time per training iteration depends on the longest chain, so long texts are split into several chains.
_TRAINING_CHAIN_LINES = 128


@dataclass(frozen=True)
class LineCrf:
    """A fitted CRF: ``weights`` give the log-odds of good, ``transitions[a, b]`` scores label b after label a."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Score the quality of each full text from 0 to 1. Null texts and texts with no words score 0."""
        return map_texts(text, self._score_texts, "double")

    def label_lines(self, text: Column | str) -> Column:
        """Return ``line_no`` (0-based), ``length``, ``p_good`` and the label ``good`` for each line with a word."""
        line_schema = "struct<line_no long, length long, p_good double, good boolean>"
        return map_texts(text, self._label_texts, f"array<{line_schema}>")

    def _marginals(self, lines: LineFeatures) -> np.ndarray:
        emissions = (
            _with_neighbour_features(
                (lines.features - self.centre) / self.scale, lines.offsets
            )
            @ self.weights
        )
        forward, backward = forward_backward(emissions, self.transitions, lines.offsets)
        return sigmoid(forward + backward - emissions)

    def _score_texts(self, texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        text_indices = offsets_to_parent_indices(lines.offsets)
        expected_good_chars = np.bincount(
            text_indices, lines.lengths * self._marginals(lines), len(texts)
        )
        return pa.array(
            expected_good_chars
            / np.maximum(np.bincount(text_indices, lines.lengths, len(texts)), 1)
        )

    def _label_texts(self, texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        p_good = self._marginals(lines)
        fields = {
            "line_no": lines.numbers,
            "length": lines.lengths,
            "p_good": p_good,
            "good": p_good >= 0.5,
        }
        return to_list_array(lines.offsets, pa.record_batch(fields).to_struct_array())


def fit_line_crf(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_bytes: int = 32_000_000,
    l2_penalty: float = 1.0,
) -> LineCrf:
    """Fit the CRF by maximum likelihood on a labelled sample capped at ``max_documents`` and ``max_bytes`` in total.

    ``labels`` has columns ``doc_id`` and ``label`` (1 for good). Lines inherit their document's label.
    Documents are concatenated in pairs, so the model sees good-to-bad transitions and learns to label lines
    rather than whole documents. With no labels, every line is good with probability 0.5.
    """
    sample = sample_labelled_texts(documents, labels, max_documents, max_bytes)
    features_df = sample.select(
        "draw",
        "label",
        map_texts("text", _extract_flat_features, "array<float>").alias("features"),
    )
    table = features_df.toArrow().sort_by("draw")
    features_per_text = table["features"].combine_chunks()
    features = features_per_text.flatten().to_numpy().reshape(-1, len(FEATURES))
    offsets = list_offsets(features_per_text) // len(FEATURES)
    line_labels = table["label"].to_numpy()[offsets_to_parent_indices(offsets)]

    mean = features.sum(axis=0, dtype=float) / max(len(features), 1)
    scale = np.sqrt(((features - mean) ** 2).sum(axis=0) / max(len(features), 1)) + 0.05
    chain_offsets = np.unique(
        [
            *offsets[::2],
            *range(0, len(line_labels), _TRAINING_CHAIN_LINES),
            len(line_labels),
        ]
    )
    inputs = _with_neighbour_features((features - mean) / scale, chain_offsets)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        transitions = params[:4].reshape(2, 2)
        weights = params[4:]
        loss, emission_grad, transition_grad = chain_loss(
            inputs @ weights, transitions, chain_offsets, line_labels
        )
        gradient = np.concatenate([transition_grad.ravel(), emission_grad @ inputs])
        return loss + l2_penalty * (params @ params) / 2, gradient + l2_penalty * params

    fitted_params = minimize(objective, 4 + inputs.shape[1], tolerance=1e-5)
    return LineCrf(mean, scale, fitted_params[4:], fitted_params[:4].reshape(2, 2))


def filter_by_quality(
    documents: DataFrame, model: LineCrf, threshold: float = 0.5
) -> DataFrame:
    """Return the documents whose ``text`` scores at least ``threshold``, preserving all columns."""
    return documents.where(model.score("text") >= threshold)


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's log-odds of being good given its chain up to it (forward) and from it on (backward)."""
    backward = _forward(emissions[::-1], transitions.T, len(emissions) - offsets[::-1])
    return _forward(emissions, transitions, offsets), backward[::-1]


def chain_loss(
    emissions: np.ndarray,
    transitions: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of ``labels`` and its gradients with respect to emissions and transitions."""
    forward, backward = forward_backward(emissions, transitions, offsets)
    has_next = _has_next_line(offsets)
    pair_starts = np.flatnonzero(has_next)
    log_partition = np.logaddexp(
        forward + has_next * transitions[1, 0], has_next * transitions[0, 0]
    ).sum()
    observed = np.bincount(
        2 * labels[pair_starts] + labels[pair_starts + 1], minlength=4
    ).reshape(2, 2)

    p_good = sigmoid(forward + backward - emissions)
    expected = np.zeros((2, 2))
    for label, p_label in enumerate([1 - p_good[pair_starts], p_good[pair_starts]]):
        expected_to_good = p_label @ sigmoid(
            backward[pair_starts + 1] + transitions[label, 1] - transitions[label, 0]
        )
        expected[label] = p_label.sum() - expected_to_good, expected_to_good
    return (
        log_partition - emissions @ labels - (observed * transitions).sum(),
        p_good - labels,
        expected - observed,
    )


def _forward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Run the forward recursion on log-odds, vectorised across all chains."""
    (bad_to_bad, bad_to_good), (good_to_bad, good_to_good) = transitions
    logits = emissions.copy()
    pos, ends = offsets[:-1] + 1, offsets[1:]
    while (is_active := pos < ends).any():
        pos, ends = pos[is_active], ends[is_active]
        prev = logits[pos - 1]
        logits[pos] += np.logaddexp(prev + good_to_good, bad_to_good) - np.logaddexp(
            prev + good_to_bad, bad_to_bad
        )
        pos += 1
    return logits


def _has_next_line(offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the lines that are followed by another line in the same chain."""
    return np.diff(offsets_to_parent_indices(offsets), append=-1) == 0


def _with_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Stack a bias term and features for the current, previous and next line, zero-padded at chain boundaries."""
    current = np.column_stack([np.ones(len(features)), features])
    has_next = _has_next_line(offsets)[:, None]
    return np.hstack(
        [
            current,
            np.roll(current * has_next, 1, axis=0),
            np.roll(current, -1, axis=0) * has_next,
        ]
    )


def _extract_flat_features(texts: pa.Array) -> pa.Array:
    lines = extract_line_features(texts)
    return to_list_array(lines.offsets * len(FEATURES), lines.features.ravel())
