import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm.bpe import PieceEncoder, decode, encode
from fleetlens.llm.vocabulary import SPLIT_PATTERN, read_ranks
from tests.llm.texts import EDGE_CASE_ROWS, sort_rows, generate_text

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


def make_reference_encoder(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(max_examples=200)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=30),
    st.text("abc", max_size=40),
)
def test_backtracking_encoder_matches_tiktoken_for_any_ranks(tokens, text):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    assert PieceEncoder(ranks).encode(text.encode()) == make_reference_encoder(
        ranks, ".+"
    )(text)


def test_document_encoding_matches_tiktoken_and_round_trips(corpus, ranks):
    rng = random.Random(0)
    alphabet = [
        *"ab' s1²٣\t\n\r\x0b\x1c\x1f\x85\xa0᠎  ​﻿́中한😀=-",
        "'ll",
        "  ",
        "<|endoftext|>",
    ]
    rows = [(doc_id, "".join(rng.choices(alphabet, k=200))) for doc_id in range(100)]
    rows += [
        *EDGE_CASE_ROWS,
        rows[0],
        (200, generate_text(0, 50_000)),
        (201, "a" * 50_000),
        (202, generate_text(1, 3000).replace(" ", "")),
    ]
    reference_encode = make_reference_encoder(ranks)
    encoded_df = encode(corpus(rows), ranks, round_trip=True)
    expected = [
        (doc_id, reference_encode(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert sort_rows(encoded_df.collect()) == sort_rows(expected)
    assert sort_rows(decode(encoded_df, ranks).collect()) == sort_rows(
        row[::2] for row in expected
    )


def test_decode_skips_invalid_token_ids(spark):
    encoded_df = spark.createDataFrame(
        [(1, [104, None, -1, 999, 105]), (2, None), (3, [])],
        "doc_id long, ids array<int>",
    )
    assert decode(encoded_df, BYTE_RANKS).collect() == [(1, b"hi"), (2, b""), (3, b"")]


def test_encode_handles_empty_input_and_rejects_incomplete_vocabulary(corpus):
    assert encode(corpus([]), BYTE_RANKS).collect() == []
    with pytest.raises(ValueError, match="255 are missing"):
        encode(corpus([]), {b"a": 0})
