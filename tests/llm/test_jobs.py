"""Test invariants shared by all jobs: empty input gives empty output, and held-out labels do not leak."""

import zlib

import pytest

from tapmart.llm import jobs
from tests.llm.support import document, junk, prose, write_tables
from tests.support import get_physical_plan, collect_rows

JOBS = (
    jobs.line_crf_quality,
    jobs.cross_site_line_dedup,
    jobs.projected_neighbours,
    jobs.formatted_conversations,
    jobs.adaptive_quality_rules,
    jobs.byte_pair_round_trip,
    jobs.simhash_groups,
    jobs.counterfactual_toxicity,
    jobs.sum_of_squares_packing,
    jobs.url_verdicts,
)


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_empty_result(spark, tmp_path, job):
    result_df = job(spark, write_tables(tmp_path))
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in get_physical_plan(result_df)
    ]
    assert result_df.collect() == []


@pytest.mark.parametrize(
    ("job", "fold", "folds"),
    [(jobs.line_crf_quality, 1, 3), (jobs.counterfactual_toxicity, 0, 5)],
)
def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, tmp_path_factory, job, fold, folds
):
    held_out = [zlib.crc32(str(n).encode()) % folds == fold for n in range(60)]

    def compute_scores(perturb):
        texts = [junk(n) + " dolt" if n % 4 == 0 else prose(n) for n in range(60)]
        documents = [
            document(n, text, f"lang {n * perturb}", f"site {n * perturb}")
            for n, text in enumerate(texts)
        ]
        bad_flags = [(n % 4 == 0) != (perturb and held_out[n]) for n in range(60)]
        labels = [
            (n, int(not is_bad), int(is_bad)) for n, is_bad in enumerate(bad_flags)
        ]
        return collect_rows(
            job(
                spark,
                write_tables(
                    tmp_path_factory.mktemp("corpus"),
                    documents=documents,
                    labels=labels,
                ),
            )
        )

    baseline = compute_scores(perturb=False)
    assert baseline == compute_scores(perturb=True)
    assert [row[1] for row in baseline] == held_out and {
        row[3] for row in baseline
    } == {0, 1}
