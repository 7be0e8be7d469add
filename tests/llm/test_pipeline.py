"""Test the pipeline end to end on a synthetic corpus with a test case for each stage."""

import pytest

import corpus_pipeline
from tapmart.sources.scratch import materialize
from tests.llm.support import (
    document,
    junk,
    make_edge_case_documents,
    prose,
    table,
    with_conflicting_columns,
    write_tables,
)
from tests.support import collect_rows

FOOTER = "Subscribe to our newsletter today."


@pytest.fixture(scope="module")
def labelled(spark, tmp_path_factory):
    """Write classifier training data that labels number sequences as low quality. No quality rule checks for them."""
    documents = [
        document(n, prose(n) if n % 3 else numbers(n)) for n in range(2000, 2090)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0), 0) for doc_id, *_ in documents]
    return write_tables(
        tmp_path_factory.mktemp("labelled"), documents=documents, labels=labels
    )


def numbers(seed):
    return "\n".join(
        " ".join(str(seed * 7 + 31 * n + line) for n in range(20)) for line in range(4)
    )


def test_each_stage_removes_its_target_case_from_previous_stage_output(spark, labelled):
    clean = [
        document(n, f"{prose(n)}\n{FOOTER}", source=f"site {n}") for n in range(30)
    ]
    low_quality = [
        document(100, junk(3)),
        document(101, "Too short."),
        document(102, numbers(3000)),
    ]
    near_duplicates = [document(103, prose(5).replace(" ", "  "))]
    syndicated = [document(200 + n, prose(200), source=f"site {n}") for n in range(10)]
    documents_df = table(
        spark, "documents", clean + low_quality + near_duplicates + syndicated
    )
    texts_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = materialize(stage(spark, documents_df, labelled))
        assert documents_df.where("n_chars <> length(text)").isEmpty()
        texts_by_stage.append(dict(collect_rows(documents_df, "doc_id", "text")))

    rule_filtered, classified, stripped, deduplicated = texts_by_stage
    assert rule_filtered.keys() == {*range(30), 102, 103, *range(200, 210)}
    assert (
        rule_filtered.keys() - classified.keys() == {102}
        and stripped.keys() == classified.keys()
    )
    assert [doc_id for doc_id, text in stripped.items() if FOOTER in text] == [0]
    assert {doc_id for doc_id, text in deduplicated.items() if text} == {
        *range(30),
        200,
    }
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, documents_df, labelled)
    assert {
        doc_id for (doc_id,) in collect_rows(pieces_df, "doc_id")
    } == deduplicated.keys()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_conflicting_columns(spark, labelled, name, stage):
    documents_df = with_conflicting_columns(
        table(spark, "documents", make_edge_case_documents())
    )
    result_df = materialize(stage(spark, documents_df, labelled))
    assert (950,) in collect_rows(result_df, "doc_id")
    assert name == "packing" or result_df.dtypes == documents_df.dtypes


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []


def test_failed_run_resumes_after_last_completed_stage(
    spark, labelled, warehouse, monkeypatch
):
    def fail_stage(*_):
        raise OSError("connection lost")

    halve_stage = ("halve", lambda _, df, __: df.where("doc_id % 2 = 0"))
    packing_stage = corpus_pipeline.STAGES[-1]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [halve_stage, ("packing", fail_stage)]
    )
    with pytest.raises(OSError, match="connection lost"):
        corpus_pipeline.run(spark, labelled, warehouse)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("halve", fail_stage), packing_stage]
    )
    assert (
        corpus_pipeline.run(spark, labelled, warehouse)
        .select("doc_id")
        .distinct()
        .count()
        == 45
    )
