"""Exact substring deduplication using a suffix array (Lee et al., 2022).

Most of a corpus is unique, so sorting all of its suffixes is wasteful. Texts are first prefiltered by winnowing
(Schleimer et al., 2003): equal strings have the same minimum fingerprint over their shorter substrings, so a string
whose minimum fingerprint is unique in the corpus is itself unique. The filter has no false negatives. The remaining
candidate ranges are deduplicated and passed to the distributed suffix sort, which identifies the actual repeats.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import (
    bounds_of,
    to_byte_buffer,
    merge_intervals,
    mix64,
    factorize_keys,
    numbers,
    bounds_to_segment_ids,
    concat_ranges,
    mark_run_starts,
    iter_batch_slices,
    group_structs_by_row,
    remove_byte_ranges,
)
from fleetlens.llm.blocks import Blocks, counts_elsewhere
from fleetlens.llm.corpus import repartition_if_needed, select_text_columns
from fleetlens.llm.exchange import Columns, unpack_responses
from fleetlens.llm.suffix_sort import find_repeats
from fleetlens.llm.words import fingerprint_substrings
from fleetlens.scratch import ScratchStorage

# Longer ranges are split into overlapping chunks so that a very large document does not create an oversized sort block.
_MAX_STARTS = 1 << 16
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


class _WinnowResult(NamedTuple):
    """All occurrences of minimum fingerprints (anchors), and the runs of substrings that share an anchor."""

    anchors: np.ndarray
    run_anchors: np.ndarray
    run_starts: np.ndarray
    run_ends: np.ndarray


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte covered by a substring of `length` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones within a document. Substrings never cross documents.
    For each row, returns `doc_id`, `n_bytes`, the maximal removed `spans` (end-exclusive) and the `kept` bytes, which
    may end mid-character. Null text is treated as empty. Duplicate rows count as additional occurrences, and ids do
    not affect matching. Long texts are searched in full within a single task. Other columns are ignored regardless
    of name, and empty input returns no rows.
    """
    if length < 2:
        raise ValueError("length must be at least 2")
    scratch = ScratchStorage(docs.sparkSession, "repeats")
    blocks = Blocks.of(repartition_if_needed(select_text_columns(docs)), scratch)
    candidates = _find_candidate_ranges(blocks, length)
    distinct_candidates = candidates.groupBy("digest").agg(
        F.first("text").alias("text"),
        F.count("*").alias("copies"),
        F.max("most_met").alias("most_met"),
    )
    # A range that shares fingerprints only with its own exact duplicates can skip the suffix sort.
    unresolved = distinct_candidates.filter(F.col("most_met") > F.col("copies"))
    sort_blocks = Blocks.of(
        unresolved.select("digest", "text"), scratch, blocks.block_bytes // 3
    )

    def extract_repeated_spans(batch: pa.RecordBatch, is_repeated: np.ndarray) -> dict:
        starts, ends = (
            np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        bounds = to_byte_buffer(batch["text"])[1]
        row_ids = np.searchsorted(bounds, starts, "right") - 1
        starts = starts - bounds[row_ids]
        ends = ends - bounds[row_ids]
        return {
            "digest": batch["digest"].take(row_ids),
            "start": starts,
            "end": ends + length - 1,
        }

    def remove_spans(batch: pa.RecordBatch, block_spans: pa.Table) -> dict:
        data, bounds = to_byte_buffer(batch["text"])
        starts, ends = (
            numbers(block_spans.sort_by("start")[name]) for name in ("start", "end")
        )
        starts, ends, row_ids = merge_intervals(
            starts, ends, np.searchsorted(bounds, starts, "right") - 1
        )
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(bounds),
            "spans": group_structs_by_row(
                row_ids,
                len(batch),
                start=starts - bounds[row_ids],
                end=ends - bounds[row_ids],
            ),
            "kept": remove_byte_ranges(data, bounds, starts, ends),
        }

    # Each suffix is shuffled as up to 16 bytes, so this caps a shuffle at roughly max(corpus size, 64 blocks).
    keys_per_pass = max(blocks.size, 64 * blocks.block_bytes) // 16
    repeated_spans = find_repeats(
        sort_blocks,
        length,
        keys_per_pass,
        extract_repeated_spans,
        "digest binary, start long, end long",
    )
    full_span_cols = F.lit(0).alias("start"), F.col("size").alias("end")
    exact_duplicates = (
        candidates.groupBy("digest", *full_span_cols).count().filter(F.col("count") > 1)
    )
    block_span_cols = (
        (F.col("offset") + F.col(name)).alias(name) for name in ("start", "end")
    )
    spans = repeated_spans.unionByName(exact_duplicates.drop("count"))
    spans_to_remove = scratch.store(
        candidates.join(spans, "digest").select("block", *block_span_cols)
    )
    scratch.drop(candidates, sort_blocks.table, repeated_spans)
    return blocks.visit([spans_to_remove], remove_spans, _RESULT_SCHEMA)


def _find_candidate_ranges(blocks: Blocks, length: int) -> DataFrame:
    """Find and materialise the byte ranges that winnowing cannot prove unique.

    Each row has `block`, `offset`, `size`, `text`, `digest` and `most_met`, the count of its most frequent fingerprint.
    """

    def count_anchors(anchors: np.ndarray) -> Columns:
        keys, key_indices = factorize_keys(anchors)
        return keys, np.bincount(key_indices)

    def extract_candidates(batch: pa.RecordBatch, responses: pa.Table) -> dict:
        winnowed = _winnow(batch["text"], length)
        keys, local_counts = count_anchors(winnowed.anchors)
        counts = (local_counts + unpack_responses(responses)[0])[
            np.searchsorted(keys, winnowed.run_anchors)
        ]
        run_starts, run_ends, counts = (
            column[counts > 1]
            for column in (winnowed.run_starts, winnowed.run_ends, counts)
        )
        data = to_byte_buffer(batch["text"])[0]
        starts, ends = _split_ranges_at_cores(
            data, run_starts, run_ends, counts, length
        )
        first_run, last_run = (
            np.searchsorted(run_starts, [starts, ends - 1], "right") - 1
        )
        max_counts = np.maximum(
            np.maximum.reduceat(counts, first_run), counts[last_run]
        )

        n_chunks = (ends - starts - 1) // _MAX_STARTS + 1
        range_ids = bounds_to_segment_ids(bounds_of(n_chunks))
        starts = (
            starts[range_ids]
            + concat_ranges(np.zeros_like(n_chunks), n_chunks) * _MAX_STARTS
        )
        ends = np.minimum(ends[range_ids], starts + _MAX_STARTS) + length - 1
        texts = pa.array(
            [data[start:end].tobytes() for start, end in zip(starts, ends)], pa.binary()
        )
        block = np.full(len(starts), batch["block"][0].as_py())
        return {
            "block": block,
            "offset": starts,
            "size": ends - starts,
            "most_met": max_counts[range_ids],
            "text": texts,
        }

    responses = blocks.aggregate(
        lambda batch: count_anchors(_winnow(batch["text"], length).anchors),
        counts_elsewhere,
        2 / (_winnow_window_size(length) + 1),
    )
    ranges = blocks.visit(
        responses,
        extract_candidates,
        "block long, offset long, size long, most_met long, text binary",
    )
    candidates = blocks.scratch.store(
        ranges.withColumn("digest", F.unhex(F.sha2("text", 256)))
    )
    blocks.scratch.drop(*responses)
    return candidates


def _split_ranges_at_cores(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, met: np.ndarray, length: int
) -> Columns:
    """Merge runs into ranges, splitting out the core of each long sequence with the same fingerprint count (`met`).

    Candidate ranges extend beyond a repeated passage, so they vary with the surrounding text. Their cores span only
    the first to the last fingerprinted substring, which makes them exact duplicates. Splitting never truncates a
    substring.
    """
    window_size = _winnow_window_size(length)
    is_group_start = mark_run_starts(met)
    is_group_start[1:] |= starts[1:] > ends[:-1]
    endpoints = np.column_stack(
        [starts[is_group_start], starts[np.roll(is_group_start, -1)]]
    )
    endpoints = endpoints[endpoints[:, 1] - endpoints[:, 0] >= length // 2].ravel()
    strings = data[concat_ranges(endpoints, np.full(len(endpoints), length))]
    hashes = fingerprint_substrings(
        np.pad(strings, (0, length - window_size)), length - window_size + 1
    ).reshape(-1, length)
    cores = (endpoints + hashes[:, :window_size].argmin(axis=1)).reshape(-1, 2) + [
        0,
        2 - window_size,
    ]

    starts, ends, _ = merge_intervals(starts, ends, np.zeros_like(met))
    split_starts = np.union1d(
        starts, np.setdiff1d(cores[cores[:, 1] - cores[:, 0] >= length // 2], ends)
    )
    return split_starts, np.union1d(ends, np.setdiff1d(split_starts, starts))


def _winnow_window_size(length: int) -> int:
    """Return the number of fingerprints per winnowing window: a power of two near `length / 3`."""
    return 1 << max(length // 3, 1).bit_length() - 1


def _winnow(texts: pa.Array, length: int) -> _WinnowResult:
    window_size = _winnow_window_size(length)
    offsets = to_byte_buffer(texts)[1]
    results = []
    for batch_slice in iter_batch_slices(texts, 1 << 16):
        data, bounds = to_byte_buffer(texts[batch_slice])
        hashes = fingerprint_substrings(data, length - window_size + 1)
        minima = _sliding_reduce(np.minimum, hashes, window_size)
        sizes = np.diff(bounds)
        n_valid = np.maximum(sizes - length + 1, 0)
        is_valid = np.repeat(
            np.tile([True, False], len(sizes)),
            np.column_stack([n_valid, sizes - n_valid]).ravel(),
        )
        is_valid = is_valid[: len(minima)]
        minima = minima * is_valid

        selected = _sliding_reduce(
            np.maximum, np.pad(minima, window_size - 1), window_size
        )[: len(hashes)]
        starts = np.flatnonzero(mark_run_starts(minima, is_valid))
        ends = np.append(starts, len(minima))[1:][is_valid[starts]]
        starts = starts[is_valid[starts]]
        anchors = selected[selected == hashes[: len(selected)]]
        results.append(
            [
                mix64(anchors),
                mix64(minima[starts]),
                starts + offsets[batch_slice.start],
                ends + offsets[batch_slice.start],
            ]
        )
    return _WinnowResult(*map(np.concatenate, zip(*results)))


def _sliding_reduce(reduce_fn: Callable, values: np.ndarray, count: int) -> np.ndarray:
    """Compute the sliding minimum or maximum over windows of size `count`, which must be a power of two."""
    for step in (1 << power for power in range(count.bit_length() - 1)):
        values = reduce_fn(values[:-step], values[step:])
    return values
