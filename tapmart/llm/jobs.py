"""Table-level jobs for the LLM data operators. Each job takes a SparkSession and the input data directory.

Jobs for operators with large outputs return counts and checksums instead, so that a run can be audited.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapmart.llm.batches import to_binary_array, list_offsets, map_arrow_arrays
from tapmart.llm.bpe import BytePairCodec
from tapmart.llm.chat import to_messages, format_conversations
from tapmart.llm.line_dedup import strip_boilerplate
from tapmart.llm.neighbours import find_nearest_neighbours
from tapmart.llm.packing import list_pieces, pack_documents
from tapmart.llm.quality_crf import LineCrf, fit_line_crf
from tapmart.llm.quality_rules import evaluate_documents
from tapmart.llm.simhash import find_near_duplicate_groups
from tapmart.llm.tables import read_documents, read_table, get_tokenizer_path
from tapmart.llm.toxicity import fit_toxicity
from tapmart.llm.training import in_fold
from tapmart.llm.url_rules import (
    apply_url_rules,
    compile_pattern_rules,
    compile_site_rules,
)
from tapmart.llm.vector_index import build_index
from tapmart.sources.catalog import create_literal_df

TOKENIZER = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
# The fold held out from each classifier's training data, as (fold index, number of folds).
QUALITY_HELD_OUT = (1, 3)
TOXICITY_HELD_OUT = (0, 5)
QUERY_SAMPLE_INTERVAL = 20

# Site allow/block rules for the crawl, as (host, path, verdict).
SITE_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
# URL patterns for gambling, pill-selling, adult, advertising, spam, login and download pages.
BLOCKED_PATTERNS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "pills",
    "viagra",
    "adult",
    "porn",
    "xxx",
    "ads",
    "adserver",
    "spam",
    "/wp-login.php",
    "/checkout/",
    "?*add-to-cart=",
    "/download/*.exe",
)


def line_crf_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from the line-level predictions of a conditional random field (CRF)."""
    return _score_documents(
        read_documents(spark, data_dir),
        train_quality_model(spark, data_dir).score("text"),
        QUALITY_HELD_OUT,
    )


def cross_site_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in many sources, returning each document's text and removed line count."""
    cleaned_df = strip_boilerplate(
        read_documents(spark, data_dir), count_as="n_lines_removed"
    )
    return cleaned_df.select("doc_id", "text", "n_lines_removed")


def projected_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 neighbours by inner product, using every twentieth as a query."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings_df),
        embeddings_df.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        k=20,
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation for training, with the loss computed on the assistant's responses."""
    return format_conversations(
        to_messages(read_table(spark, data_dir, "conversations"))
    )


def adaptive_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and check them against the thresholds for its language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_df = evaluate_documents(read_documents(spark, data_dir))
    return evaluated_df.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        F.array_join("broken", ",").alias("broken"),
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of the token ids and the decoded text."""
    codec = BytePairCodec.from_file(get_tokenizer_path(RANK_FILE, tokenizer_dir))

    def compute_audit_fields(encoded: pa.StructArray) -> pa.Array:
        ids = encoded.field("ids")
        id_bytes = to_binary_array(
            4 * list_offsets(ids), ids.flatten().to_numpy().astype("<u4")
        )
        fields = [
            ids.value_lengths().cast(pa.int64()),
            _sha256_digests(id_bytes),
            _sha256_digests(codec.decode_array(ids)),
        ]
        return pa.StructArray.from_arrays(
            fields, ["n_tokens", "ids_sha256", "decoded_sha256"]
        )

    # Spark chains nested UDFs in one Python worker, so the token ids are never serialised back to the JVM.
    audit_col = map_arrow_arrays(
        codec.encode("text"),
        compute_audit_fields,
        "struct<n_tokens long, ids_sha256 string, decoded_sha256 string>",
    )
    return (
        read_documents(spark, data_dir)
        .select("doc_id", audit_col.alias("audit"))
        .select("doc_id", "audit.*")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return find_near_duplicate_groups(read_documents(spark, data_dir)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def counterfactual_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained to be invariant to the identity group mentioned."""
    labels_df = _read_training_labels(spark, data_dir, "toxic", TOXICITY_HELD_OUT)
    model = fit_toxicity(read_table(spark, data_dir, "documents"), labels_df)
    return _score_documents(
        read_documents(spark, data_dir), model.score("text"), TOXICITY_HELD_OUT
    )


def sum_of_squares_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the placement of each document piece."""
    sequences_df = pack_documents(
        read_documents(spark, data_dir), get_tokenizer_path(TOKENIZER, tokenizer_dir)
    )
    return list_pieces(sequences_df).drop("tokens")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by its matching site ``rule``, falling back to a matching blocked ``pattern``."""
    site_rules_df = create_literal_df(
        spark,
        SITE_RULES,
        StructType.fromDDL("host string, path string, verdict string"),
    )
    pattern_rows = [(pattern, "block") for pattern in BLOCKED_PATTERNS]
    pattern_rules_df = create_literal_df(
        spark, pattern_rows, StructType.fromDDL("pattern string, verdict string")
    )
    verdicts_df = apply_url_rules(
        read_table(spark, data_dir, "pages"),
        compile_site_rules(site_rules_df).union(
            compile_pattern_rules(pattern_rules_df)
        ),
    )
    site_rule, pattern = (
        F.when(F.col("rule_kind") == kind, F.col("rule"))
        for kind in ("site", "pattern")
    )
    return verdicts_df.select(
        "page_id",
        "host",
        "path",
        site_rule.alias("rule"),
        "verdict",
        pattern.alias("pattern"),
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> LineCrf:
    """Train the quality classifier on the labelled documents, excluding the held-out fold."""
    labels_df = _read_training_labels(spark, data_dir, "quality", QUALITY_HELD_OUT)
    return fit_line_crf(read_table(spark, data_dir, "documents"), labels_df)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: tuple[int, int]
) -> DataFrame:
    labels_df = read_table(spark, data_dir, "labels").where(~in_fold(*held_out))
    return labels_df.select("doc_id", F.col(label_col).alias("label"))


def _score_documents(
    documents_df: DataFrame, score: Column, held_out: tuple[int, int]
) -> DataFrame:
    scored_df = documents_df.select(
        "doc_id", in_fold(*held_out).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _sha256_digests(values: pa.BinaryArray) -> pa.Array:
    return pa.array(
        [sha256(value).hexdigest() for value in values.to_pylist()], pa.string()
    )
