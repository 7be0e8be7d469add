"""Test pre-tokenisation against the reference regex, and encoding against tiktoken and tokenizers."""

import base64
import sys
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tapmart.llm.bpe import BytePairCodec, token_span
from tapmart.llm.jobs import RANK_FILE, TOKENIZER, byte_pair_round_trip
from tapmart.llm.pretokenize import PieceCache, split_pieces
from tapmart.llm.tables import get_tokenizer_path
from tapmart.llm.tokenizing import load_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    prose,
    read_rows,
    write_tables,
)
from tests.support import make_df, sort_rows, collect_rows

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TRICKY_TEXTS = st.lists(
    st.text("''  \n\t\u00a0stlrevdmSé漢1²!.😀", max_size=24), max_size=6
)
DETERMINISTIC_SETTINGS = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


@cache
def codecs(name):
    lines = get_tokenizer_path(name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    reference = tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return BytePairCodec.from_file(get_tokenizer_path(name)), reference


def assert_matches_tiktoken(texts, name=RANK_FILE):
    codec, reference = codecs(name)
    ids = codec.encode_array(pa.array(texts, pa.string())).field("ids")
    assert ids.to_pylist() == list(map(reference.encode_ordinary, texts))
    assert codec.decode_array(ids).to_pylist() == [text.encode() for text in texts]


@DETERMINISTIC_SETTINGS
@given(TRICKY_TEXTS)
def test_split_pieces_matches_reference_regex(texts):
    expected = [
        [piece.encode() for piece in regex.findall(PATTERN, text)] for text in texts
    ]
    assert split_pieces(pa.array(texts, pa.string())).to_pylist() == expected


@pytest.mark.parametrize("name", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
@DETERMINISTIC_SETTINGS
@given(
    texts=TRICKY_TEXTS
    | st.lists(st.text(), max_size=4)
    | st.lists(st.text("aben", min_size=80), max_size=3)
)
def test_encoding_matches_tiktoken_and_round_trips(name, texts):
    assert_matches_tiktoken(texts, name)


def test_character_classes_match_tiktoken_for_all_code_points():
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for prefix, pattern in (("a", r"\p{L}"), ("1", r"\p{N}"), ("\n", r"\s")):
        matcher = tiktoken.Encoding(
            pattern, pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        expected = bytes(matcher.encode_ordinary("".join(characters))).decode()
        n_pieces = split_pieces(
            pa.array([prefix + character for character in characters])
        ).value_lengths()
        assert (
            "".join(characters[i] for i in np.flatnonzero(n_pieces.to_numpy() == 1))
            == expected
        )


def test_piece_cache_reuses_encodings_until_full():
    cache_misses = []

    def encode_as_lengths(pieces):
        cache_misses.extend(pieces.to_pylist())
        return pa.array(
            [[len(piece)] for piece in pieces.to_pylist()], pa.list_(pa.int32())
        )

    piece_cache = PieceCache(encode_as_lengths, max_bytes=350)
    for text, ids in (("a bb bb", [1, 3, 3]), ("a ccc", [1, 4]), ("a", [1])):
        assert piece_cache.encode(pa.array([text, ""])).to_pylist() == [ids, []]
    assert cache_misses == [b"a", b" bb", b" ccc", b"a"]


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_cached_tokenizer_matches_tokenizers_library(name):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        prose(1),
        "".join(map(chr, range(1, 0x800))),
    ]
    tokenizer_json = get_tokenizer_path(name).read_text(encoding="utf-8")
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    encoded = load_tokenizer(tokenizer_json).encode(pa.array(texts))
    assert [ids.tolist() for ids in encoded] == [encoding.ids for encoding in expected]


def test_columns_decode_by_ids_and_by_offsets(spark):
    codec, reference = codecs(RANK_FILE)
    texts_df = make_df(spark, "text string", [("Grüße, dear 😀 world",), (None,)])
    texts_df = texts_df.withColumn("tokens", codec.encode("text"))
    spans = [
        token_span(F.col("text"), F.col("tokens.offsets"), 2, count)
        for count in (3, 99)
    ]
    null_row, text_row = collect_rows(
        texts_df.select("text", "tokens.ids", codec.decode("tokens.ids"), *spans)
    )
    assert null_row == (None, [], b"", None, None)
    text, ids, *decoded = text_row
    assert decoded == [
        text.encode(),
        reference.decode_bytes(ids[2:5]),
        reference.decode_bytes(ids[2:]),
    ]
    invalid_ids_df = make_df(
        spark, "ids array<int>", [([64, None, -1, 10**6, 65],), (None,)]
    )
    assert collect_rows(invalid_ids_df.select(codec.decode("ids"))) == [
        (b"",),
        (b"ab",),
    ]


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    codec, reference = codecs(RANK_FILE)
    assert spark.range(1).select(codec.encode(F.expr("string(X'61FF')"))).first()[
        0
    ].ids == reference.encode("a\ufffd")


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_round_trip_digests_match_tiktoken(spark, sample, tmp_path, tables):
    data_dir = (
        sample
        if tables == "sample"
        else write_tables(tmp_path, documents=make_edge_case_documents())
    )

    def compute_digests(doc_id, text):
        ids = np.array(codecs(RANK_FILE)[1].encode_ordinary(text or ""), "<u4")
        return (
            doc_id,
            len(ids),
            sha256(ids).hexdigest(),
            sha256((text or "").encode()).hexdigest(),
        )

    expected = sort_rows(
        compute_digests(*row)
        for row in read_rows(data_dir, "documents", "doc_id", "text")
    )
    assert collect_rows(byte_pair_round_trip(spark, data_dir)) == expected
