"""Helpers for building small test corpora. All text is synthetic, including the low-quality samples."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import make_df, sort_rows, get_physical_plan

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string",
    "conversations": "conv_id long, turn long, role string, text string",
}
# Disable broadcasts to simulate a corpus where every table is too large to broadcast.
NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.tapmart.maxBroadcastBytes": 0,
}
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "count",
    "label",
    "score",
    "first",
    "document",
    "cut",
    "site",
    "fingerprint",
    "is_first",
    "n_words",
    "kept",
    "rejected_key",
    "least",
    "partition",
    "vector",
    "shard",
    "address",
    "token",
    "segment",
    "odd.name",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    "one",
    "two words",
    "\x0b\x0cform\tfeed\r\n",
    "no\u00a0break\u2028line\x85next",
    "ÀÉ İı ǅ Straße",
    "😀 emoji 👨‍👩‍👧 and 漢字かな",
    "nul\x00byte",
    "it's we'LL 'tis ''s  \n 'd",
    "<|endoftext|> ok",
)


def prose(seed: int, sentences: int = 8) -> str:
    """Generate sentences of random pseudo-words, with a few sentences per line."""
    rng = random.Random(seed)

    def make_word() -> str:
        return "".join(
            rng.choice("bdgklmnprst") + rng.choice("aeiou")
            for _ in range(rng.randint(1, 4))
        )

    def make_sentence() -> str:
        return (
            " ".join(make_word() for _ in range(rng.randint(6, 14))).capitalize()
            + "."
            + rng.choice("  \n")
        )

    return "".join(make_sentence() for _ in range(sentences)).strip()


def junk(seed: int) -> str:
    """Generate low-quality text with one of three defects: extra symbols, all caps or repeated words."""
    corrupt = (
        lambda word: f"{word}$$$",
        lambda word: f"{word.upper()}!!",
        lambda word: " ".join([word] * 9),
    )[seed % 3]
    return "\n".join(
        " ".join(map(corrupt, line.split())) for line in prose(seed).split("\n")
    )


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "a",
) -> tuple:
    """Build a row for the ``documents`` table."""
    return doc_id, text, lang, source, None if text is None else len(text)


def make_edge_case_documents() -> list[tuple]:
    """Build rows with unusual and very long texts, nulls in every column, duplicates, and two texts sharing an ID."""
    texts = [*EDGE_CASE_TEXTS, prose(1, sentences=5000), "x" * 30_000, "a\n" * 10_000]
    rows = [document(900 + i, text) for i, text in enumerate(texts)]
    rows += [document(None, prose(2)), document(950, prose(3), None, None), (None,) * 5]
    return [
        *rows,
        document(951, prose(4)),
        document(951, prose(4)),
        document(951, prose(5)),
    ]


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of table ``name``."""
    return make_df(spark, TABLE_SCHEMAS[name], rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column to ``df`` for each name in ``CONFLICTING_COLUMNS``."""
    return df.select("*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all corpus tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the selected columns of a table in ``data_dir`` as row tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet")
        .select(columns)
        .to_pylist()
    ]


def query_duckdb(sql: str, data_dir: str) -> list[tuple]:
    """Run ``sql`` against the corpus tables in DuckDB and return the sorted rows."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return sort_rows(connection.sql(sql).fetchall())


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether any operator in the physical plan runs in a Python worker."""
    return any(
        node in get_physical_plan(df) for node in ("EvalPython", "InPandas", "InArrow")
    )
