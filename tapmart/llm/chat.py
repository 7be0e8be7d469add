"""Chat formatting of text, image, audio and document messages for training, using only column expressions.

Each turn uses this template, followed by a line feed::

    <turn><role>user</role>What is in <image 1/> and <audio 2/>?</turn>

In roles and texts, ``&``, ``<`` and ``>`` are XML-escaped. This prevents text from closing a turn or injecting a
placeholder, and ensures that every text round-trips exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapmart.llm.content_parts import PartVisitor, TokenCounter, content_part, is_text
from tapmart.llm.expressions import let, empty_if_null
from tapmart.operators.ordered import OrderedRows, sum_before
from tapmart.operators.sizing import materialize_lookup

_OPEN = "<turn><role>"
_AFTER_ROLE = "</role>"
_CLOSE = "</turn>\n"
_ENTITIES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))
_PIECE_KEYS = ("conv_id", "segment", "piece")


def to_messages(df: DataFrame) -> DataFrame:
    """Convert plain ``text`` rows to single-part messages."""
    return df.select(
        "conv_id",
        "turn",
        "role",
        F.array(content_part("text", text=F.col("text"))).alias("parts"),
    )


def format_conversations(
    messages_df: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    token_counter: PartVisitor | None = None,
    segment_turns: int = 128,
) -> DataFrame:
    """Format messages with ``conv_id``, ``turn``, ``role`` and an array of ``parts``; other columns are ignored.

    Each conversation is split into one ``segment`` per ``segment_turns`` turn numbers, to distribute large ones
    across tasks and keep rows small. Duplicate or null turn numbers can produce an oversized segment, which is
    split again every ``segment_turns`` messages, with ``piece`` as the zero-based index. Each output row has:

    * ``text``: the formatted turns in order.
    * ``loss_spans``: the ``start`` (zero-based, in code points) and ``length`` of each text from ``trained_roles``.
    * ``attachments``: the ``start``, ``turn``, ``kind``, ``uri`` and ``tokens`` of each placeholder, in order.
    * ``attachment_tokens`` and ``text_tokens``: the parts' token counts according to ``token_counter``.

    Null texts, roles and parts are treated as empty. Rows with a null ``conv_id`` form one conversation, and null
    turns sort first. Rows that share a turn, including exact duplicates, are all kept in its segment, ordered by
    role and content.
    """
    message = F.struct(
        "turn",
        "role",
        _build_message_fragments(trained_roles, token_counter or TokenCounter()).alias(
            "fragments"
        ),
    )
    segment = F.floor(F.col("turn") / segment_turns).alias("segment")
    sorted_fragments = F.flatten(
        F.sort_array(F.collect_list("message"))["fragments"]
    ).alias("fragments")
    assigned_df = _assign_pieces(
        messages_df.select("conv_id", segment, message.alias("message")), segment_turns
    )
    segments_df = assigned_df.groupBy(*_PIECE_KEYS).agg(sorted_fragments)
    return segments_df.select(
        *_PIECE_KEYS,
        F.inline(
            F.array(let(_with_start_offsets(F.col("fragments")), _assemble_fragments))
        ),
    )


def parse_segments(segments_df: DataFrame) -> DataFrame:
    """Parse segments into ``turns`` (``role`` and ``text``) and the ``loss_text`` covered by the loss spans.

    Placeholders are stripped from the texts. ``formatted_chars`` holds the length of the formatted text.
    """

    def parse_turn(turn: Column) -> Column:
        role, body = (
            F.split_part(turn, F.lit(_AFTER_ROLE), F.lit(field)) for field in (1, 2)
        )
        role, body = (
            _unescape(F.regexp_replace(markup, "<[^>]*>", ""))
            for markup in (role, body)
        )
        return F.struct(role.alias("role"), body.alias("text"))

    turns = F.transform(F.array_remove(F.split("text", _CLOSE), ""), parse_turn)
    span_texts = F.transform(
        "loss_spans",
        lambda span: F.substring("text", span["start"] + 1, span["length"]),
    )
    loss_text = _unescape(F.array_join(span_texts, "")).alias("loss_text")
    n_chars = F.length("text").cast("long").alias("formatted_chars")
    return segments_df.select(*_PIECE_KEYS, turns.alias("turns"), loss_text, n_chars)


def digest_conversations(segments_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests of ``parse_segments`` output, to reconcile with the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a line feed. Conversations with only one
    piece, in segment 0, are hashed without aggregation. The rest are concatenated first, as partial SHA-256 digests
    cannot be combined. Unlike formatting, this audit therefore requires each conversation to fit in a single task.
    """
    turn_lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    text_cols = ("transcript", "loss_text")
    count_cols = ("n_turns", "formatted_chars")
    parsed_df = parse_segments(segments_df).withColumns(
        {"n_turns": F.size("turns"), "transcript": F.array_join(turn_lines, "")}
    )

    extra_pieces_df = segments_df.where("NOT segment <=> 0 OR piece > 0")
    multi_piece_ids_df = materialize_lookup(
        extra_pieces_df.select(F.struct("conv_id").alias("key")).distinct()
    )
    join_condition = F.struct("conv_id") == F.col("key")
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("segment", "piece", *text_cols))
    )
    merged_df = (
        parsed_df.join(multi_piece_ids_df, join_condition, "left_semi")
        .groupBy("conv_id")
        .agg(
            *[F.array_join(sorted_pieces[name], "").alias(name) for name in text_cols],
            *[F.sum(name).alias(name) for name in count_cols],
        )
    )
    return merged_df.union(
        parsed_df.join(multi_piece_ids_df, join_condition, "left_anti").select(
            *merged_df.columns
        )
    ).select(
        "conv_id",
        "n_turns",
        F.sha2("transcript", 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


@dataclass(frozen=True)
class _FragmentVisitor(PartVisitor):
    """Converts a part to a fragment: escaped text, or a placeholder with the attachment's ``number`` in the turn."""

    number: Column
    trained: Column
    tokens: Column

    def text(self, part: Column) -> Column:
        return _build_fragment(
            _escape(part["text"]), trained=self.trained, tokens=self.tokens
        )

    def image(self, part: Column) -> Column:
        return self._placeholder("image", part)

    def audio(self, part: Column) -> Column:
        return self._placeholder("audio", part)

    def document(self, part: Column) -> Column:
        return self._placeholder("document", part)

    def _placeholder(self, kind: str, part: Column) -> Column:
        return _build_fragment(
            F.format_string(f"<{kind} %d/>", self.number),
            kind=kind,
            uri=part["uri"],
            tokens=self.tokens,
        )


def _build_fragment(
    text: Column,
    trained: Column | bool = False,
    kind: str | None = None,
    uri: Column | None = None,
    tokens: Column | int = 0,
) -> Column:
    return F.struct(
        text.alias("text"),
        F.lit(trained).alias("trained"),
        F.col("turn"),
        F.lit(kind).cast("string").alias("kind"),
        F.lit(uri).cast("string").alias("uri"),
        F.lit(tokens).cast("long").alias("tokens"),
    )


def _build_message_fragments(
    trained_roles: Sequence[str], token_counter: PartVisitor
) -> Column:
    """Build the array of text fragments that make up a message's formatted turn."""

    def to_fragment(part: Column, index: Column) -> Column:
        attachment_number = F.size(
            F.filter(F.slice("parts", 1, index + 1), lambda p: ~is_text(p))
        )
        return _FragmentVisitor(
            attachment_number,
            empty_if_null("role").isin(*trained_roles),
            token_counter.visit(part),
        ).visit(part)

    header = F.array(
        _build_fragment(
            F.concat(F.lit(_OPEN), _escape(F.col("role")), F.lit(_AFTER_ROLE))
        )
    )
    return F.concat(
        header,
        F.coalesce(F.transform("parts", to_fragment), F.array()),
        F.array(_build_fragment(F.lit(_CLOSE))),
    )


def _assign_pieces(messages_df: DataFrame, max_messages: int) -> DataFrame:
    """Assign each message a ``piece`` index. Only segments larger than ``max_messages`` are sorted."""
    segment_key = F.struct("conv_id", "segment")
    first_piece = F.lit(0).cast("long")
    counts_df = messages_df.groupBy("conv_id", "segment").count()
    oversized_keys_df = materialize_lookup(
        counts_df.where(F.col("count") > max_messages).select(segment_key.alias("key"))
    )
    if oversized_keys_df.isEmpty():
        return messages_df.withColumn("piece", first_piece)
    # Use a row id as a tiebreaker so that even large groups of identical messages can be split across tasks.
    oversized_df = messages_df.join(
        oversized_keys_df, segment_key == F.col("key")
    ).withColumn("row", F.monotonically_increasing_id())
    ranked_df = (
        OrderedRows.of(oversized_df, ["key"], ["message", "row"])
        .with_measures(before=sum_before(F.lit(1)))
        .rows()
    )
    split_df = ranked_df.select(
        *messages_df.columns, F.floor(F.col("before") / max_messages)
    )
    return (
        messages_df.join(oversized_keys_df, segment_key == F.col("key"), "left_anti")
        .withColumn("piece", first_piece)
        .union(split_df)
    )


def _with_start_offsets(fragments: Column) -> Column:
    def append_offset(offsets: Column, fragment: Column) -> Column:
        return F.concat(
            offsets, F.array(F.element_at(offsets, -1) + F.length(fragment["text"]))
        )

    def attach_offsets(offsets: Column) -> Column:
        return F.transform(
            fragments,
            lambda fragment, i: fragment.withField("start", F.get(offsets, i)),
        )

    return let(
        F.aggregate(fragments, F.array(F.lit(0)).cast("array<int>"), append_offset),
        attach_offsets,
    )


def _assemble_fragments(fragments: Column) -> Column:
    def sum_tokens(subset: Column) -> Column:
        return F.aggregate(
            subset["tokens"], F.lit(0).cast("long"), lambda acc, tokens: acc + tokens
        )

    def to_span(fragment: Column) -> Column:
        return F.struct(
            fragment["start"].alias("start"), F.length(fragment["text"]).alias("length")
        )

    def to_attachment(fragment: Column) -> Column:
        return F.struct(
            *[
                fragment[name].alias(name)
                for name in ("start", "turn", "kind", "uri", "tokens")
            ]
        )

    attachments = F.filter(fragments, lambda fragment: fragment["kind"].isNotNull())
    return F.struct(
        F.array_join(fragments["text"], "").alias("text"),
        F.transform(
            F.filter(fragments, lambda fragment: fragment["trained"]), to_span
        ).alias("loss_spans"),
        F.transform(attachments, to_attachment).alias("attachments"),
        sum_tokens(attachments).alias("attachment_tokens"),
        (sum_tokens(fragments) - sum_tokens(attachments)).alias("text_tokens"),
    )


def _escape(text: Column) -> Column:
    for character, entity in _ENTITIES:
        text = F.replace(text, F.lit(character), F.lit(entity))
    return empty_if_null(text)


def _unescape(text: Column) -> Column:
    for character, entity in reversed(_ENTITIES):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text
