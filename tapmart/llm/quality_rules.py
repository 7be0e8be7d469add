"""Quality rules with adaptive limits per language and source, implemented entirely as column expressions.

German words are longer than English ones, and a programming forum has more symbols than a newspaper, so
no fixed threshold suits a whole corpus. Each signal is summarised per language and source in a KLL quantile
sketch, and a document is rejected if it falls far outside its group's quartiles. Unlike a percentile cutoff,
this rejects nothing from a group without outliers. Texts are read once; only counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapmart.llm.expressions import let, split_lines, empty_if_null, strip_whitespace
from tapmart.llm.tables import document_key, exclude_documents
from tapmart.operators.sizing import materialize_lookup
from tapmart.sources.scratch import materialize

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)
_WINDOW_WORDS = 5
# Quantiles are exact up to this many documents; beyond that, the rank error is within about 0.3%.
_SKETCH_SIZE = 1024
# Shrinkage strength. A group with this many documents weights its own quartiles and its parent group's equally;
# one with three times as many gives its own nine times the weight.
_PRIOR_DOCUMENTS = 30


@dataclass(frozen=True)
class Signal:
    """A quality metric, defined in SQL over ``COUNT_COLUMNS``, that flags a document when unusually high."""

    name: str
    formula: str
    # Floor on the interquartile range (IQR), which can be zero: in most groups, most documents have no symbols.
    min_spread: float
    also_when_low: bool = False


# The smoothing constants in the denominators keep a short text from being rejected for one unusual line or word.
SIGNALS = (
    Signal(
        "word_length", "ln((word_chars + 25) / (n_words + 5))", 0.2, also_when_low=True
    ),
    Signal("symbols", "n_symbols / (n_words + 5)", 0.04),
    Signal("capitals", "n_capitals / (word_chars + 25)", 0.08),
    Signal("duplicate_lines", "n_dup_lines / (n_lines + 5)", 0.1),
    Signal("repeated_words", "n_repeat_words / (n_words + 5)", 0.07),
)


def text_counts(text: Column | str) -> Column:
    """Return a struct of ``COUNT_COLUMNS`` for the full text. All counts are 0 for a null text.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points. ``n_symbols``
    counts the characters ``#*$%&|<>``. ``n_lines`` counts non-blank lines, of which ``n_dup_lines`` duplicate
    an earlier one. ``n_repeat_words`` counts the words covered by a 5-gram that occurs more than once.
    """
    text = empty_if_null(text)

    def build_counts(words: Column, lines: Column) -> Column:
        counts = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit("[#*$%&|<>]")),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _count_repeated_words(words),
            F.size(lines),
            F.regexp_count(text, F.lit(r"\p{Lu}")),
        )
        return F.struct(
            *[
                value.cast("long").alias(name)
                for name, value in zip(COUNT_COLUMNS, counts, strict=True)
            ]
        )

    all_words = F.regexp_extract_all(text, F.lit(r"\S+"), 0)
    non_blank_lines = F.filter(
        split_lines(text), lambda line: strip_whitespace(line) != ""
    )
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def sketch_signals(
    counts_df: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Build a quantile sketch of each signal per ``lang`` and ``source`` from rows with ``COUNT_COLUMNS``."""
    sketches = [
        F.kll_sketch_agg_double(F.expr(s.formula).cast("double"), _SKETCH_SIZE).alias(
            s.name
        )
        for s in signals
    ]
    return counts_df.groupBy("lang", "source").agg(*sketches)


def derive_limits(
    sketches: DataFrame, signals: Sequence[Signal] = SIGNALS, width: float = 3.0
) -> DataFrame:
    """Compute each signal's ``low`` and ``high`` per ``lang`` and ``source``, ``width`` IQRs beyond its quartiles.

    ``sketches`` may be a union of sketches from several crawls. They are merged at the group, language and
    corpus levels. The fewer documents a level has, the more its quartiles shrink toward its parent's.
    """
    corpus = (
        _estimate_quartiles(sketches, [F.lit(True).alias("corpus")], signals)
        .select("own")
        .scalar()
    )
    languages = _estimate_quartiles(sketches, ["lang"], signals).withColumn(
        "parent", corpus
    )
    parents = languages.select(
        F.col("lang").alias("language"), _shrink_toward_parent(signals).alias("parent")
    )
    groups = _estimate_quartiles(sketches, ["lang", "source"], signals).join(
        parents, F.expr("lang <=> language")
    )

    def build_limits(signal: Signal) -> Column:
        q1 = F.col("quartiles")[signal.name][0]
        q3 = F.col("quartiles")[signal.name][1]
        margin = width * F.greatest(q3 - q1, F.lit(signal.min_spread))
        low = q1 - margin if signal.also_when_low else F.lit(float("-inf"))
        return F.struct(low.alias("low"), (q3 + margin).alias("high")).alias(
            signal.name
        )

    return groups.withColumn("quartiles", _shrink_toward_parent(signals)).select(
        "lang", "source", *map(build_limits, signals)
    )


def evaluate_documents(
    documents: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    width: float = 3.0,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Evaluate the quality rules, returning one row per input row.

    The output has ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept``, ``broken`` (the signals outside
    their limits) and ``key``. Other input columns are ignored.

    Texts with too few words (including nulls) or too much repetition fail regardless of group (``base_failed``)
    and are excluded when deriving the limits. Duplicate texts count once per group, so they cannot skew the
    limits. A null ``lang`` or ``source`` forms a regular group, and limits are inclusive.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    counts = F.inline(F.array(text_counts("text")))
    counts_df = materialize(
        documents.select(_verdict_key().alias("key"), "lang", "source", counts)
    )
    counts_df = counts_df.withColumn(
        "base_failed", (F.col("n_words") < min_words) | too_repetitive
    )

    deduped_df = (
        counts_df.where("NOT base_failed")
        .select("key.content", "lang", "source", *COUNT_COLUMNS)
        .distinct()
    )
    sketches = materialize(sketch_signals(deduped_df, signals))
    group_key = F.struct("lang", "source")
    limits = materialize_lookup(derive_limits(sketches, signals, width))
    limits = limits.select(
        group_key.alias("group"),
        F.struct(*[signal.name for signal in signals]).alias("limits"),
    )

    def flag_violation(signal: Signal) -> Column:
        bounds = F.col("limits")[signal.name]
        return F.when(
            ~F.expr(signal.formula).between(bounds["low"], bounds["high"]), signal.name
        )

    violations = F.array_compact(F.array(*map(flag_violation, signals)))
    passed = ~F.col("base_failed") & (F.size(violations) == 0)
    joined_df = counts_df.join(limits, group_key == F.col("group"), "left")
    return joined_df.select(
        "key.doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        passed.alias("kept"),
        violations.alias("broken"),
        "key",
    )


def filter_passing_documents(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Drop the documents rejected in ``results``, the output of ``evaluate_documents``, preserving all columns."""
    return exclude_documents(
        documents, _verdict_key(), results.where("NOT kept").select("key").distinct()
    )


def _verdict_key() -> Column:
    return document_key("text", "lang", "source")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    N-grams are sorted as longs, with the hash in the high 32 bits and the start index in the low 32 bits.
    Only those that share a hash are expanded to text for an exact comparison.
    """

    def pack_ngram(first_word: Column, start: Column) -> Column:
        ngram_hash = F.hash(
            first_word,
            *[F.get(words, start + offset) for offset in range(1, _WINDOW_WORDS)],
        )
        return F.shiftleft(ngram_hash.cast("long"), 32).bitwiseOR(start)

    def unpack_ngram(ngram: Column) -> Column:
        start = ngram.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", F.slice(words, start + 1, _WINDOW_WORDS)).alias("text"),
            start.alias("start"),
        )

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - _WINDOW_WORDS + 1, F.lit(0))
    )
    candidates = _items_with_duplicate_keys(
        F.transform(first_words, pack_ngram), lambda ngram: F.shiftright(ngram, 32)
    )
    duplicates = _items_with_duplicate_keys(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["text"]
    )
    return let(F.sort_array(duplicates["start"]), _count_covered_words)


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items that share a ``key`` with another item. Sorting the items must make equal keys adjacent."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def has_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(F.get(sorted_items, i - 1))) | (
                key(item) == key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, has_duplicate)

    return let(F.sort_array(items), keep_duplicates)


def _count_covered_words(starts: Column) -> Column:
    increments = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS)),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)


def _estimate_quartiles(
    sketches: DataFrame, keys: Sequence[Column | str], signals: Sequence[Signal]
) -> DataFrame:
    """Merge sketches by ``keys`` into a struct ``own`` with the ``documents`` count and each signal's Q1 and Q3."""
    merged = {
        signal.name: F.kll_merge_agg_double(signal.name, _SKETCH_SIZE)
        for signal in signals
    }
    ranks = F.array(F.lit(0.25), F.lit(0.75))
    quartiles = [
        F.kll_sketch_get_quantile_double(sketch, ranks).alias(name)
        for name, sketch in merged.items()
    ]
    document_count = F.kll_sketch_get_n_double(merged[signals[0].name]).alias(
        "documents"
    )
    return sketches.groupBy(*keys).agg(
        F.struct(document_count, *quartiles).alias("own")
    )


def _shrink_toward_parent(signals: Sequence[Signal]) -> Column:
    """Shrink the quartiles in ``own`` toward those in ``parent``."""
    weight = 1 / (1 + F.pow(_PRIOR_DOCUMENTS / F.col("own.documents"), 2))

    def shrink(own: Column, parent: Column) -> Column:
        return weight * own + (1 - weight) * parent

    return F.struct(
        *[
            F.zip_with(F.col("own")[s.name], F.col("parent")[s.name], shrink).alias(
                s.name
            )
            for s in signals
        ]
    )
