"""64-bit fingerprints of the words, word shingles and byte substrings in a batch of texts.

A word is a run of bytes other than ASCII whitespace, with A-Z lowercased. The collision probability for
two different words or shingles is one in 2**64.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from fleetlens.llm.arrays import (
    GOLDEN_GAMMA,
    bounds_of,
    to_byte_buffer,
    mix64,
    concat_ranges,
)

_IS_WORD_BYTE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_LEADING_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 64


class Words(NamedTuple):
    """The words in a batch. `starts` and `ends` are batch byte offsets; `bounds` delimits each text's words."""

    keys: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset, zero-padded past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def fingerprint_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint every substring of `length` bytes, using prefix doubling."""
    prefix_length = min(length, 8)
    hashes = mix64(sliding_uint64(data.tobytes()) & _LEADING_BYTE_MASKS[prefix_length])
    while prefix_length < length:
        step = min(prefix_length, length - prefix_length)
        extended_hashes = hashes[:-step] * np.uint64(
            xxhash.xxh64_intdigest(b"", seed=prefix_length) | 3
        )
        extended_hashes += hashes[step:]
        hashes = extended_hashes
        prefix_length = prefix_length + step
    return hashes[: max(len(data) - length + 1, 0)]


def split_words(texts: pa.Array) -> Words:
    data, text_bounds = to_byte_buffer(texts)
    lowercased = data.tobytes().lower()
    in_word = np.frombuffer(b"\0" + lowercased.translate(_IS_WORD_BYTE) + b"\0", bool)
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[text_bounds] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    return Words(
        _fingerprint_words(lowercased, starts, ends - starts),
        starts,
        ends,
        np.searchsorted(starts, text_bounds),
    )


def build_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints of all `width`-word shingles in text order, and each text's bounds.

    A text with at least one but fewer than `width` words produces a single shingle.
    """
    word_counts = np.diff(words.bounds)
    padded = np.insert(words.keys, np.repeat(words.bounds[1:], width - 1), 0)
    num_windows = max(len(padded) - width + 1, 0)
    hashes = padded[:num_windows].copy()
    for offset in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[offset : offset + num_windows]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    text_starts = words.bounds[:-1] + np.arange(len(word_counts)) * (width - 1)
    return mix64(hashes[concat_ranges(text_starts, shingle_counts)]), bounds_of(
        shingle_counts
    )


def _fingerprint_words(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    chunks = sliding_uint64(data)
    hashes = mix64(
        (chunks[starts] & _LEADING_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                chunks[starts[pending] + offset]
                & _LEADING_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
        )
        pending = pending[remaining_bytes > 8]
    for word_idx in pending:
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            data[starts[word_idx] : starts[word_idx] + lengths[word_idx]]
        )
    return hashes
