"""Near-duplicate document detection with 64-bit SimHash fingerprints (Charikar, 2002).

Texts are read once. After that only fingerprints are shuffled, each once regardless of how many documents share it.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tapmart.llm.batches import map_texts
from tapmart.llm.pigeonring import find_hamming_edges
from tapmart.llm.tables import document_key
from tapmart.operators.graph import connected_components
from tapmart.operators.sizing import materialize_lookup
from tapmart.sources.scratch import materialize

_SEED = 42


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of the full text as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are lowercased and
    words are split on ASCII whitespace. Every occurrence of a shingle counts. A text shorter than
    ``shingle_words`` words is a single shingle; null texts and texts with no words have fingerprint 0.
    """
    return map_texts(text, partial(_compute_fingerprints, shingle_words), "long")


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``is_first`` and ``key`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and ``component_id`` is the minimum
    ``doc_id`` in the connected component. ``is_first`` marks that canonical document; if ids are duplicated
    or all null, a hash of the text breaks the tie. Other input columns are ignored.
    """
    key = document_key("text").alias("key")
    fingerprints = materialize(
        documents.select(key, fingerprint("text", shingle_words).alias("fingerprint"))
    )
    first_doc = F.min(F.struct(F.isnull("key.doc_id").alias("lacks_id"), "key")).alias(
        "first"
    )
    deduped_df = materialize(
        fingerprints.groupBy("fingerprint").agg(first_doc, F.count("*").alias("copies"))
    )

    components = connected_components(
        find_hamming_edges(deduped_df.select("fingerprint"), max_distance)
    )
    components = materialize_lookup(components.withColumnRenamed("node", "fingerprint"))
    duplicates = deduped_df.join(components, "fingerprint", "left").where(
        "component IS NOT NULL OR copies > 1"
    )
    duplicates = duplicates.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    canonical_df = materialize_lookup(
        duplicates.groupBy("component").agg(F.min("first")["key"].alias("leader"))
    )
    canonical_lookup = materialize_lookup(
        duplicates.join(canonical_df, "component").select("fingerprint", "leader")
    )

    canonical_key = F.coalesce("leader", "key")
    group_cols = [
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == F.col("key")).alias("is_first"),
    ]
    return fingerprints.join(canonical_lookup, "fingerprint", "left").select(
        "key.doc_id", "fingerprint", *group_cols, "key"
    )


def drop_near_duplicates(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep exactly one row of ``documents`` per group from ``find_near_duplicate_groups``, preserving all columns.

    Rows with the same id and text share a key; of those, the row whose JSON representation sorts first is kept.
    """
    key_counts = groups.groupBy("key", "is_first").count()
    duplicate_keys = materialize_lookup(
        key_counts.where("NOT is_first OR count > 1").drop("count")
    )
    join_condition = document_key("text") == duplicate_keys["key"]
    unique_df = documents.join(duplicate_keys, join_condition, "left_anti")
    if duplicate_keys.where("is_first").isEmpty():
        return unique_df
    tied_df = documents.join(
        duplicate_keys, join_condition & duplicate_keys["is_first"], "left_semi"
    )
    min_row = F.min_by(F.struct("*"), F.to_json(F.struct("*"))).alias("least")
    return unique_df.union(
        tied_df.groupBy(document_key("text")).agg(min_row).select("least.*")
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.view(pa.binary()).to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(words[i:] for i in range(min(shingle_words, len(words)))),
                strict=False,
            ),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        majority_bits[row] = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return pa.array(np.packbits(majority_bits).view("<i8"))
