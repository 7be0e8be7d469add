"""From raw documents to packed training sequences: rules, classifier, boilerplate, near duplicates, packing.

Each stage takes a SparkSession, the previous stage's output and the source table directory.
All stages except packing preserve the input columns, including any extra ones. Every stage handles
nulls in any column, duplicate rows and empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapmart.llm.jobs import TOKENIZER, train_quality_model
from tapmart.llm.line_dedup import strip_boilerplate
from tapmart.llm.packing import list_pieces, pack_documents
from tapmart.llm.quality_crf import filter_by_quality
from tapmart.llm.quality_rules import evaluate_documents, filter_passing_documents
from tapmart.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tapmart.llm.tables import read_documents, get_tokenizer_path
from tapmart.session import build_session
from tapmart.sources.storage import RESERVED_COLUMNS, Target, Warehouse


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, very short and repetitive texts, and outliers within each language and source."""
    return filter_passing_documents(docs, evaluate_documents(docs))


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no words or are classified as mostly low-quality text.

    The model is trained on the labelled source documents, as the rules removed most negative examples from ``docs``.
    """
    return filter_by_quality(docs, train_quality_model(spark, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines common to many sources and recompute ``n_chars``, preserving all documents and null texts.

    Each such line is kept in the first document containing it, so an article copied to many sources is not lost.
    """
    return strip_boilerplate(docs, keep_first=True).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group. All texts without words form one group."""
    return drop_near_duplicates(
        docs, find_near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents into one row per piece, with its tokens and position. Null text counts as empty."""
    return list_pieces(pack_documents(docs, get_tokenizer_path(TOKENIZER)))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: Target = None) -> DataFrame:
    """Apply all stages to ``documents``, writing each result as Parquet and reading it back for the next.

    Each stage writes a table named after it under ``target``, which defaults to a new shared directory. Pass the
    ``target`` of an interrupted run to resume it, skipping completed stages.
    """
    warehouse = Warehouse.at(spark, target)
    resuming = True
    docs = read_documents(spark, sf_dir).drop(*RESERVED_COLUMNS)
    for name, stage in STAGES:
        table = warehouse.table(name)
        resuming = resuming and table.exists()
        docs = table.read() if resuming else table.replace(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "target",
        help="the folder for the stages' tables; give the same one to resume a run",
    )
    args = parser.parse_args()
    warehouse = Warehouse(build_session("corpus pipeline"), args.target)
    run(warehouse.spark, args.data_dir, warehouse)
    for name, _ in STAGES:
        print(
            f"{name:20} {warehouse.table(name).read().count():>15,} rows in {warehouse.table(name).folders()[-1]}"
        )


if __name__ == "__main__":
    main()
