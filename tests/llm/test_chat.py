"""Test chat formatting with hand-written expectations and round trips. All conversations are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tapmart.llm.chat import (
    to_messages,
    digest_conversations,
    format_conversations,
    parse_segments,
)
from tapmart.llm.content_parts import content_part
from tapmart.llm.jobs import formatted_conversations
from tapmart.sources.scratch import materialize
from tests.llm.support import (
    NO_BROADCAST_SETTINGS,
    EDGE_CASE_TEXTS,
    uses_python_worker,
    read_rows,
    table,
    with_conflicting_columns,
)
from tests.support import collect_rows, settings


def compute_digests(turns):
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    return (
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(spark):
    question = [
        content_part("text", text="😀 Is "),
        content_part("image", uri="cat.png", width=57, height=28),
        content_part("text", text=" in <image 9/>"),
        content_part("audio", uri="purr.wav", seconds=1.5),
    ]
    answer = [
        content_part("document", uri="cats.pdf", pages=2),
        content_part("text", text="Yes & no"),
    ]
    parts = (
        F.when(F.col("id") == 0, F.array(*question))
        .otherwise(F.array(*answer))
        .alias("parts")
    )
    role = F.expr("if(id = 0, 'user', 'assistant') AS role")
    formatted_df = format_conversations(
        spark.range(2).select(F.expr("1 AS conv_id"), F.expr("id AS turn"), role, parts)
    )
    (row,) = formatted_df.collect()
    assert row.text == (
        "<turn><role>user</role>😀 Is <image 1/> in &lt;image 9/&gt;<audio 2/></turn>\n"
        "<turn><role>assistant</role><document 1/>Yes &amp; no</turn>\n"
    )
    assert [row.text[span.start :][: span.length] for span in row.loss_spans] == [
        "Yes &amp; no"
    ]
    assert [
        (row.text[start:].split(">")[0], *rest) for start, *rest in row.attachments
    ] == [
        ("<image 1/", 0, "image", "cat.png", 3),
        ("<audio 2/", 0, "audio", "purr.wav", 38),
        ("<document 1/", 1, "document", "cats.pdf", 512),
    ]
    assert (row.attachment_tokens, row.text_tokens) == (553, 8)
    assert parse_segments(formatted_df).first().turns == [
        ("user", "😀 Is  in <image 9/>"),
        ("assistant", "Yes & no"),
    ]
    assert not uses_python_worker(formatted_df)


def test_handles_null_parts_and_invalid_attachment_sizes(spark):
    invalid_parts = [
        content_part("image", width=-1),
        content_part("audio", seconds=float("nan")),
        content_part("video"),
    ]
    parts = F.when(F.col("id") == 0, F.array(*invalid_parts, F.lit(None))).alias(
        "parts"
    )
    messages_df = spark.range(2).select(
        F.lit(1).alias("conv_id"), F.expr("id AS turn"), F.lit("u").alias("role"), parts
    )
    row = format_conversations(messages_df).first()
    assert (
        row.text
        == "<turn><role>u</role><image 1/><audio 2/><document 3/></turn>\n<turn><role>u</role></turn>\n"
    )
    assert [attachment.tokens for attachment in row.attachments] == [256, 750, 256]


def test_long_conversation_with_control_strings_is_segmented_and_round_trips(spark):
    rng = random.Random(0)
    fragments = [
        "<turn>",
        "</turn>\n",
        "<role>",
        "</role>",
        "&lt;",
        "&amp;",
        "&",
        "\\",
        "### ",
        "\n",
        "é😀",
        "$1",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 50_000,
        *["".join(rng.choices(fragments, k=n % 7)) for n in range(500)],
    ]
    turns = [
        (rng.choice(["user", "assistant", "assistant", None, "</role>"]), text)
        for text in texts
    ]
    rows = rng.sample(
        [(7, turn, *message) for turn, message in enumerate(turns)], len(turns)
    )
    segments_df = format_conversations(
        with_conflicting_columns(to_messages(table(spark, "conversations", rows))),
        segment_turns=50,
    )
    assert segments_df.count() == 11
    assert digest_conversations(segments_df).first()[:5] == (7, *compute_digests(turns))


def test_ordering_is_deterministic_with_nulls_ties_and_duplicates(spark):
    turns = [
        (None, "user", "z"),
        (-1, "user", "y"),
        (0, None, "x"),
        *[(0, "assistant", text) for text in "abb"],
    ]
    conversations_df = table(
        spark, "conversations", [(None, *turn) for turn in reversed(turns)]
    )
    (actual,) = collect_rows(
        digest_conversations(format_conversations(to_messages(conversations_df)))
    )
    assert actual[:5] == (None, *compute_digests([turn[1:] for turn in turns]))


@pytest.mark.parametrize(
    "limits",
    [{}, NO_BROADCAST_SETTINGS | {"spark.tapmart.minHotRows": 10}],
    ids=["small", "huge"],
)
def test_messages_with_skewed_or_null_turn_numbers_are_split_into_bounded_pieces(
    spark, limits
):
    hot_key_messages = [("assistant", "same")] * 700 + [
        ("user", f"no. {n:03}") for n in range(305)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, turn in ((1, 3), (None, None))
        for message in hot_key_messages
    ]
    rows += [(1, 0, "user", "first"), (1, 200, "user", "last"), (2, 0, "user", "alone")]
    messages_df = to_messages(
        table(spark, "conversations", random.Random(0).sample(rows, len(rows)))
    )
    with settings(spark, limits):
        segments_df = materialize(format_conversations(messages_df, segment_turns=100))
        actual = collect_rows(digest_conversations(segments_df).drop("formatted_chars"))
    sizes_df = (
        parse_segments(segments_df)
        .where("conv_id IS NULL")
        .select("piece", F.size("turns"))
    )
    assert collect_rows(sizes_df) == [*[(piece, 100) for piece in range(10)], (10, 5)]
    expected = {
        None: hot_key_messages,
        1: [("user", "first"), *hot_key_messages, ("user", "last")],
        2: [("user", "alone")],
    }
    assert actual == [
        (conv_id, *compute_digests(turns)) for conv_id, turns in expected.items()
    ]


def test_sample_conversations_round_trip(spark, sample):
    conversations = {}
    for conv_id, _, *message in sorted(
        read_rows(sample, "conversations", "conv_id", "turn", "role", "text")
    ):
        conversations.setdefault(conv_id, []).append(message)
    actual = collect_rows(
        digest_conversations(formatted_conversations(spark, sample)).drop(
            "formatted_chars"
        )
    )
    assert actual == [
        (conv_id, *compute_digests(turns)) for conv_id, turns in conversations.items()
    ]
