"""Linear-time byte-level BPE encoding, and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent token pair is the encoding of its
own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). So instead of applying merges to a whole
piece, the encoder greedily picks the longest token compatible with the previous one and backtracks when none fits.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator, Mapping
from functools import lru_cache, partial
from types import SimpleNamespace

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import (
    to_binary_array,
    bounds_of,
    to_byte_buffer,
    to_list_array,
    iter_batch_slices,
    flatten_lists,
)
from fleetlens.llm.corpus import repartition_if_needed, select_text_columns
from fleetlens.llm.vocabulary import SPLIT_PATTERN

_MAX_CACHE_ENTRIES = 1 << 18
_MAX_CACHED_PIECE_LENGTH = 64


class PieceEncoder:
    """BPE encoder for one pre-tokenized piece. Bytes are decoded as Latin-1 because the automaton matches strings."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._automaton = ahocorasick.Automaton()
        # A match is (id, length, next-longest match at the same position), so backtracking needs no search.
        for token in sorted(self._ranks, key=len):
            prefix = token[:-1]
            while prefix and prefix not in self._ranks:
                prefix = prefix[:-1]
            prefix_match = self._automaton.get(prefix) if prefix else None
            self._automaton.add_word(
                token, (self._ranks[token], len(token), prefix_match)
            )
        self._automaton.make_automaton()
        token_by_rank = {rank: token for token, rank in self._ranks.items()}
        self._compatible = lru_cache(_MAX_CACHE_ENTRIES)(
            partial(_is_valid_token_pair, self._ranks, token_by_rank)
        )

    def encode(self, piece: bytes) -> list[int]:
        text = piece.decode("latin-1")
        if text in self._ranks:
            return [self._ranks[text]]
        longest_matches = {
            end + 1 - match[1]: match for end, match in self._automaton.iter(text)
        }
        stack, pos, match = [], 0, longest_matches.get(0)
        while pos < len(text):
            if match is None:
                # Backtrack. Each prefix has a unique encoding, so this position is never revisited.
                _, length, match = stack.pop()
                pos -= length
            elif not stack or self._compatible(stack[-1][0], match[0]):
                stack.append(match)
                pos += match[1]
                match = longest_matches.get(pos)
            else:
                match = match[2]
        return [match[0] for match in stack]


def _is_valid_token_pair(
    ranks: Mapping[str, int], spelling: Mapping[int, str], left: int, right: int
) -> bool:
    """Return whether applying BPE merges to the bytes of two tokens yields the same two tokens."""
    get_rank = ranks.get
    expected = [spelling[left], spelling[right]]
    parts = list("".join(expected))
    merge_ranks = [
        get_rank(first + second, math.inf) for first, second in zip(parts, parts[1:])
    ]
    while merge_ranks and (min_rank := min(merge_ranks)) < math.inf:
        pos = merge_ranks.index(min_rank)
        parts[pos] += parts.pop(pos + 1)
        del merge_ranks[pos]
        if pos:
            merge_ranks[pos - 1] = get_rank(parts[pos - 1] + parts[pos], math.inf)
        if pos < len(merge_ranks):
            merge_ranks[pos] = get_rank(parts[pos] + parts[pos + 1], math.inf)
    return parts == expected


class _PieceCache(dict):
    """Lazily populated cache of packed token ids per piece. Cleared when full."""

    def __init__(self, encoder: PieceEncoder) -> None:
        self._encode = encoder.encode

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self._encode(piece.encode())).tobytes()
        if len(self) >= 2 * _MAX_CACHE_ENTRIES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = ids
        return ids


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Return `doc_id` and token `ids` for each row, encoding each match of `pattern` separately without a shuffle.

    Special tokens are not supported. Null or empty text yields no tokens; duplicate rows and null ids are kept. Long
    texts are not truncated, other columns are ignored regardless of name, and empty input returns no rows.
    If `round_trip` is set, the ids are also decoded into a `decoded` column in the same pass.
    """
    if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
        raise ValueError(
            f"A byte-level vocabulary needs all 256 bytes, but {len(missing)} are missing"
        )
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        SimpleNamespace(ranks=dict(ranks), pieces=None)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each worker retains its copy of a broadcast value, so its later tasks reuse the piece cache.
        if (state := broadcast_state.value).pieces is None:
            state.pieces = _PieceCache(PieceEncoder(state.ranks))
        encode_piece = state.pieces.__getitem__
        split_text = regex.compile(pattern).findall
        tokens = _tokens_by_id(state.ranks)
        for rows in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in iter_batch_slices(batch["text"])
        ):
            packed = [
                b"".join(map(encode_piece, split_text(text, concurrent=False)))
                for text in rows["text"].to_pylist()
            ]
            ids = to_list_array(
                np.frombuffer(b"".join(packed), np.int32),
                bounds_of([len(buf) // 4 for buf in packed]),
            )
            decoded = {"decoded": _decode_ids(ids, tokens)} if round_trip else {}
            yield pa.record_batch({"doc_id": rows["doc_id"], "ids": ids, **decoded})

    return repartition_if_needed(select_text_columns(docs)).mapInArrow(
        encode_batches, "doc_id long, ids array<int>" + ", decoded binary" * round_trip
    )


def decode(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Return `doc_id` and the `decoded` bytes of each row's `ids`. Null lists and null or unknown ids yield no bytes."""
    broadcast_ranks = encoded.sparkSession.sparkContext.broadcast(dict(ranks))
    max_id = max(ranks.values())

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens_by_id(broadcast_ranks.value)
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "decoded": _decode_ids(batch["ids"], tokens),
                }
            )

    valid_ids = F.filter("ids", lambda token_id: token_id.between(0, max_id)).alias(
        "ids"
    )
    return encoded.select(F.col("doc_id").cast("long"), valid_ids).mapInArrow(
        decode_batches, "doc_id long, decoded binary"
    )


def _tokens_by_id(ranks: Mapping[bytes, int]) -> pa.Array:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens.get(rank, b"") for rank in range(max(tokens) + 1)], pa.large_binary()
    )


def _decode_ids(ids: pa.Array, tokens: pa.Array) -> pa.Array:
    values, bounds = flatten_lists(ids)
    data, token_bounds = to_byte_buffer(tokens.take(values))
    return to_binary_array(data, token_bounds[bounds])
