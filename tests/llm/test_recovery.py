"""Test that results are unchanged when shuffle output is lost mid-run, as happens on executor failure."""

import random
import threading
from contextlib import contextmanager

import corpus_pipeline
from tapmart.llm.chat import to_messages, format_conversations
from tapmart.llm.jobs import projected_neighbours
from tests.llm.support import NO_BROADCAST_SETTINGS, table
from tests.support import collect_rows, sample_dir, settings


@contextmanager
def losing_shuffle_output(spark):
    """Unregister all shuffle output once during each Spark job, and assert that at least one stage was retried."""
    sc = spark.sparkContext
    stop_event = threading.Event()
    affected_jobs = set()
    status_tracker = sc.statusTracker()
    map_output_tracker = sc._jsc.env().mapOutputTracker()

    def drop_shuffle_output():
        while not stop_event.wait(0.002):
            if new_jobs := set(status_tracker.getActiveJobsIds()) - affected_jobs:
                affected_jobs.update(new_jobs)
                map_output_tracker.removeOutputsOnExecutor(sc._jsc.env().executorId())

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
    stages = [
        status_tracker.getStageInfo(stage_id)
        for job_id in affected_jobs
        for stage_id in status_tracker.getJobInfo(job_id).stageIds
    ]
    assert any(stage and stage.currentAttemptId > 0 for stage in stages)


def test_packed_tokens_are_unchanged_after_shuffle_loss(spark):
    def collect_tokens():
        tokens_by_doc = {}
        for doc_id, _, piece in collect_rows(
            corpus_pipeline.run(spark, sample_dir("sf0.001")),
            "doc_id",
            "start",
            "tokens",
        ):
            tokens_by_doc[doc_id] = tokens_by_doc.get(doc_id, b"") + piece
        return tokens_by_doc

    expected = collect_tokens()
    with settings(spark, NO_BROADCAST_SETTINGS), losing_shuffle_output(spark):
        assert collect_tokens() == expected and len(expected) > 100


def test_neighbours_and_skewed_chat_pieces_are_unchanged_after_shuffle_loss(
    spark, sample
):
    rng = random.Random(0)
    # Synthetic conversation in which every message has the same turn number.
    messages_df = to_messages(
        table(
            spark,
            "conversations",
            [(1, 0, "user", rng.choice("aabc")) for _ in range(3000)],
        )
    )

    def collect_results():
        return collect_rows(projected_neighbours(spark, sample)), collect_rows(
            format_conversations(messages_df), "piece", "text"
        )

    expected = collect_results()
    with settings(
        spark, NO_BROADCAST_SETTINGS | {"spark.tapmart.minHotRows": 10}
    ), losing_shuffle_output(spark):
        assert collect_results() == expected
