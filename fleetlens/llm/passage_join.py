"""Exact similarity join that finds earlier near-duplicates of passages not yet marked for removal.

Uses prefix filtering: if a match may miss at most k of a passage's tokens, any k + 1 of them include one that occurs
in the source. Each unresolved passage therefore probes with its rarest tokens. Tokens absent from all earlier rows
need no probe, which prunes most passages. The rest are compared with every distinct earlier passage containing the
token, until one matches or none remain. Skewed tokens with many probes or sources are split into tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    bounds_of,
    to_byte_buffer,
    merge_intervals,
    factorize_keys,
    numbers,
    bounds_to_segment_ids,
    concat_ranges,
    mark_run_starts,
    stable_argsort,
    restore_order,
)
from fleetlens.llm.blocks import Blocks, make_table_builder
from fleetlens.llm.exchange import Columns, unpack_responses
from fleetlens.llm.words import build_shingles, split_words
from fleetlens.operators.keyed import broadcast_if_small
from fleetlens.session import get_shuffle_partitions

NO_ID = np.iinfo(np.int64).max
# A tile holds roughly one probe and one source per this many bytes of block size.
_RUN_BYTES = 2048
_STARTS_PER_PROBE = 64
_STARTS_PER_BATCH = 1 << 14
# Prevents floating-point error from making a prefilter stricter than the exact comparison.
_ROUNDING_TOLERANCE = 1e-9
_RUNS_SCHEMA = "block long, row int, start int, end int, key long, is_source boolean"
_TILE_KEYS = ["key", "probe_part", "source_part"]
_MATCHES_SCHEMA = "block long, row long, start long, source_id long, source_block long, source_row long"


def find_remaining_matches(
    blocks: Blocks, removed_spans: DataFrame, length: int, width: int, threshold: float
) -> DataFrame:
    """Find the earliest match, if any, of each `length`-token passage not fully covered by `removed_spans`.

    Both `removed_spans` and the result identify word ranges by `block`, `row`, `start` and `end`. The result is
    materialized in scratch storage and also has `source_id`, `source_block` and `source_row`.
    """
    join = _PassageJoin(length, width, threshold, min(blocks.size.bit_length() + 6, 64))
    scratch = blocks.scratch
    [responses] = blocks.aggregate(
        join.own_counts, _count_in_other_blocks, keys_per_byte=1 / 10
    )
    block_inputs = responses.unionByName(
        removed_spans.select("block", "row", "start", "end"), allowMissingColumns=True
    )
    runs = scratch.replace(
        responses, blocks.visit([block_inputs], join.runs, _RUNS_SCHEMA)
    )

    probes = runs.filter(~F.col("is_source"))
    probe_keys = scratch.store(probes.select("key").distinct())
    sources = scratch.replace(
        probe_keys, runs.filter("is_source").join(probe_keys, "key", "left_semi")
    )
    candidate_runs = [
        sources,
        probes.join(sources.select("key").distinct(), "key", "left_semi"),
    ]
    runs_with_tokens = scratch.store(
        blocks.visit(
            candidate_runs, join.with_tokens, f"{_RUNS_SCHEMA}, id long, tokens binary"
        )
    )
    scratch.drop(runs, sources)

    build_table = make_table_builder(_MATCHES_SCHEMA)
    # Repartition explicitly, or Spark would reuse the partitioning by key and run all tiles of a key in one task.
    tiles = _replicate_to_tiles(
        runs_with_tokens, max(blocks.block_bytes // _RUN_BYTES, 32)
    ).repartition(get_shuffle_partitions(runs_with_tokens), *_TILE_KEYS)
    matches = tiles.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: build_table(join.matches(tile)), _MATCHES_SCHEMA
    )
    earliest_source = F.min(F.struct("source_id", "source_block", "source_row")).alias(
        "source"
    )
    earliest_matches = (
        matches.groupBy("block", "row", "start")
        .agg(earliest_source)
        .select("block", "row", "start", "source.*")
    )
    return scratch.replace(
        runs_with_tokens,
        earliest_matches.withColumn("end", F.col("start") + (length + width - 1)),
    )


def _replicate_to_tiles(runs: DataFrame, tile_size: int) -> DataFrame:
    """Salt and replicate runs so that each probe shares exactly one tile with each distinct source of its key."""
    is_source = F.col("is_source")
    first_location = F.min(F.struct("id", "block", "row", "start", "end")).alias(
        "place"
    )
    sources = (
        runs.filter(is_source).groupBy("key", "is_source", "tokens").agg(first_location)
    )
    runs = runs.filter(~is_source).unionByName(
        sources.select("key", "is_source", "tokens", "place.*")
    )
    counts = runs.groupBy("key").agg(
        F.count_if(~is_source).alias("probes"), F.count_if(is_source).alias("sources")
    )
    skewed_keys = broadcast_if_small(
        counts.filter(F.greatest("probes", "sources") > tile_size)
    )

    def explode_salts(count_col: str, is_salted_side: Column) -> Column:
        num_salts = F.ceil(F.coalesce(count_col, F.lit(1)) / tile_size)
        salt = F.pmod(F.xxhash64("block", "row", "start"), num_salts)
        return F.explode(
            F.when(is_salted_side, F.array(salt)).otherwise(
                F.sequence(F.lit(0), num_salts - 1)
            )
        )

    runs = runs.join(skewed_keys, "key", "left").withColumn(
        "probe_part", explode_salts("probes", ~is_source)
    )
    return runs.withColumn("source_part", explode_salts("sources", is_source)).drop(
        "probes", "sources"
    )


class _SlidingDistinctCounter:
    """Counts distinct factorized tokens in the sliding window of `length` tokens starting at each position."""

    def __init__(self, tokens: np.ndarray, length: int) -> None:
        order = stable_argsort(tokens)
        prev_occurrence = np.where(
            mark_run_starts(tokens[order]), -1, np.roll(order, 1)
        )
        self._since = restore_order(
            np.maximum(prev_occurrence, order - length) + 1, order
        )
        self.sizes = self.among(np.ones(len(tokens), bool))

    def among(self, mask: np.ndarray) -> np.ndarray:
        return (
            np.cumsum(np.bincount(self._since[mask], minlength=len(mask)) - mask) + mask
        )


class _BlockTokens:
    """A block's `tokens`, their indices (`places`) into its distinct `keys`, and the first row containing each key."""

    def __init__(self, rows: pa.RecordBatch, width: int) -> None:
        self.tokens, self.bounds = build_shingles(split_words(rows["text"]), width)
        self.keys, self.places = factorize_keys(self.tokens)
        self.counts = np.bincount(self.places)
        ids = numbers(rows["doc_id"].fill_null(NO_ID))
        id_order = np.argsort(ids, kind="stable")
        self.ranks = np.repeat(
            restore_order(np.arange(len(ids), dtype=np.int32), id_order),
            np.diff(self.bounds),
        )
        self.first_ranks = np.full(len(self.keys), len(ids), np.int32)
        np.minimum.at(self.first_ranks, self.places, self.ranks)
        self.first_ids = ids[id_order][self.first_ranks]


@dataclass(frozen=True)
class _PassageJoin:
    """Per-block and per-tile steps of the join. A run is the passages of a row that begin in [`start`, `end`).

    Tokens are counted by their leading `key_bits`. A collision overestimates a frequency, which only costs a probe.
    """

    length: int
    width: int
    threshold: float
    key_bits: int

    def own_counts(self, rows: pa.RecordBatch) -> Columns:
        block_tokens = _BlockTokens(rows, self.width)
        unused_bits = np.uint64(64 - self.key_bits)
        return (
            block_tokens.keys >> unused_bits << unused_bits,
            block_tokens.counts,
            block_tokens.first_ids,
        )

    def runs(self, rows: pa.RecordBatch, block_inputs: pa.Table) -> dict:
        """Build probe runs for unresolved passages, and candidate source runs keyed by each token they contain."""
        block_tokens = _BlockTokens(rows, self.width)
        is_response = pc.is_valid(block_inputs["payload"])
        remote_counts, has_earlier_remote = unpack_responses(
            block_inputs.filter(is_response)
        )
        seen_earlier = has_earlier_remote[block_tokens.places] | (
            block_tokens.ranks > block_tokens.first_ranks[block_tokens.places]
        )
        in_other_rows = remote_counts > 0
        in_other_rows[block_tokens.places[seen_earlier]] = True
        is_shared = in_other_rows[block_tokens.places]
        frequencies = (block_tokens.counts + remote_counts)[
            block_tokens.places
        ] * seen_earlier

        counter = _SlidingDistinctCounter(block_tokens.places, self.length)
        is_start = np.zeros(len(block_tokens.tokens), bool)
        is_start[
            concat_ranges(
                block_tokens.bounds[:-1],
                np.maximum(np.diff(block_tokens.bounds) - self.length + 1, 0),
            )
        ] = True
        set_sizes = counter.sizes
        min_overlap = self.threshold * counter.sizes - _ROUNDING_TOLERANCE
        is_unresolved = is_start & (counter.among(seen_earlier) >= min_overlap)
        is_unresolved[
            self._starts_inside(
                block_inputs.filter(pc.invert(is_response)), block_tokens.bounds
            )
        ] = False
        probe_starts = np.flatnonzero(is_unresolved)
        source_starts = np.flatnonzero(
            is_start & (counter.among(is_shared) >= min_overlap)
        )
        source_starts = self._first_of_equals(
            block_tokens, source_starts, is_shared, set_sizes
        )

        # Sources with no repeated token require the largest overlap, so keying them separately avoids most probes.
        is_full_size = set_sizes[source_starts] == self.length
        full_size_overlap = (
            self.threshold
            / (1 + self.threshold)
            * (set_sizes[probe_starts] + self.length)
            - _ROUNDING_TOLERANCE
        )
        run_batches = []
        for source_kind, (starts, overlap) in enumerate(
            [
                (source_starts[is_full_size], full_size_overlap),
                (source_starts[~is_full_size], min_overlap[probe_starts]),
            ]
        ):
            probes = self._probes(
                block_tokens,
                probe_starts,
                set_sizes[probe_starts] - np.ceil(overlap) + 1,
                frequencies,
            )
            for batch_idx, (keys, start, end) in enumerate(
                [self._sources(block_tokens, starts), *probes]
            ):
                run_batches.append(
                    [
                        keys.view(np.int64) ^ source_kind,
                        start,
                        end,
                        np.full(len(keys), batch_idx == 0),
                    ]
                )
        key, start, end, is_source = map(np.concatenate, zip(*run_batches))
        row = np.searchsorted(block_tokens.bounds, start, "right") - 1
        block = numbers(rows["block"])[row]
        start = start - block_tokens.bounds[row]
        end = end - block_tokens.bounds[row]
        return {
            "block": block,
            "row": row,
            "start": start,
            "end": end,
            "key": key,
            "is_source": is_source,
        }

    def with_tokens(self, rows: pa.RecordBatch, runs: pa.Table) -> dict:
        row, start, end = (numbers(runs[name]) for name in ("row", "start", "end"))
        unique_rows, inverse = np.unique(row, return_inverse=True)
        tokens, bounds = build_shingles(
            split_words(rows["text"].take(unique_rows)), self.width
        )
        sizes = end - start + self.length - 1
        packed_tokens = to_binary_array(
            tokens[concat_ranges(bounds[inverse] + start, sizes)], bounds_of(sizes)
        )
        ids = numbers(rows["doc_id"].fill_null(NO_ID))[row]
        return {
            **dict(zip(runs.column_names, runs.columns)),
            "id": ids,
            "tokens": packed_tokens,
        }

    def matches(self, tile: pa.Table) -> dict:
        """Match each probe passage in a tile to the first similar source passage from an earlier row."""
        tile = tile.sort_by(
            [(name, "ascending") for name in ("id", "block", "row", "is_source")]
        )
        ids, block, row, start, end, is_source = (
            numbers(tile[name])
            for name in ("id", "block", "row", "start", "end", "is_source")
        )
        data, bounds = to_byte_buffer(tile["tokens"])
        tokens = factorize_keys(data.view(np.uint64))[1]
        bounds = bounds // 8
        set_sizes = _SlidingDistinctCounter(tokens, self.length).sizes
        source_starts = concat_ranges(bounds[:-1], (end - start) * is_source)
        passages = sliding_window_view(tokens, self.length)
        pairs = [np.zeros((2, 0), np.int64)]
        token_columns = np.zeros(len(tokens), np.int32)
        for probe in np.flatnonzero(~is_source):
            probe_tokens = tokens[bounds[probe] : bounds[probe + 1]]
            token_columns[probe_tokens] = np.arange(1, len(probe_tokens) + 1)
            probe_starts = bounds[probe] + np.arange(end[probe] - start[probe])
            earlier_starts = source_starts[
                : np.searchsorted(source_starts, bounds[probe])
            ]
            pairs += self._first_similar(
                passages, set_sizes, token_columns, probe_starts, earlier_starts
            )
            token_columns[probe_tokens] = 0
        pairs = np.hstack(pairs)
        probe, source = bounds_to_segment_ids(bounds)[pairs]
        return {
            "block": block[probe],
            "row": row[probe],
            "start": start[probe] + pairs[0] - bounds[probe],
            "source_id": ids[source],
            "source_block": block[source],
            "source_row": row[source],
        }

    def _first_similar(
        self,
        passages: np.ndarray,
        set_sizes: np.ndarray,
        token_columns: np.ndarray,
        unmatched: np.ndarray,
        sources: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Match a run's passages against `sources` in growing batches. `token_columns` indexes its tokens from 1."""
        column_count = len(unmatched) + self.length
        offset = 0

        def encode_multi_hot(starts: np.ndarray) -> np.ndarray:
            indicators = np.zeros((len(starts), column_count), np.float32)
            indicators[
                np.arange(len(starts))[:, None], token_columns[passages[starts]]
            ] = 1
            return indicators[:, 1:]

        while len(unmatched) and offset < len(sources):
            source_batch = sources[
                offset : offset + min(offset + 128, _STARTS_PER_BATCH)
            ]
            overlap = encode_multi_hot(unmatched) @ encode_multi_hot(source_batch).T
            is_similar = (
                overlap
                / (set_sizes[unmatched, None] + set_sizes[source_batch] - overlap)
                >= self.threshold
            )
            has_match = is_similar.any(axis=1)
            yield np.stack([unmatched, source_batch[is_similar.argmax(axis=1)]])[
                :, has_match
            ]
            unmatched = unmatched[~has_match]
            offset = offset + len(source_batch)

    def _starts_inside(self, removed_spans: pa.Table, bounds: np.ndarray) -> np.ndarray:
        """Return the start positions of passages fully covered by `removed_spans`."""
        removed_spans = removed_spans.sort_by(
            [("row", "ascending"), ("start", "ascending")]
        )
        row, start, end = (
            numbers(removed_spans[name]) for name in ("row", "start", "end")
        )
        start, end, row = merge_intervals((row << 32) + start, (row << 32) + end, row)
        return concat_ranges(
            bounds[row] + start - (row << 32),
            end - start - (self.length + self.width - 2),
        )

    def _first_of_equals(
        self,
        block_tokens: _BlockTokens,
        starts: np.ndarray,
        is_shared: np.ndarray,
        set_sizes: np.ndarray,
    ) -> np.ndarray:
        """Deduplicate equivalent source passages, keeping the earliest.

        Passages of equal set size that differ only in tokens unique to their own row produce the same matches.
        """
        prefix_sums = np.append(
            np.uint64(0), np.cumsum(block_tokens.tokens * is_shared)
        )
        digests = (
            prefix_sums[starts + self.length]
            - prefix_sums[starts]
            + set_sizes[starts].astype(np.uint64) * GOLDEN_GAMMA
        )
        groups = factorize_keys(digests)[1]
        order = stable_argsort(groups, block_tokens.ranks[starts])
        return np.sort(starts[order[mark_run_starts(groups[order])]])

    def _sources(self, block_tokens: _BlockTokens, starts: np.ndarray) -> Columns:
        """Return each token of the given passages with the run of passages that contain it."""
        run_start, run_end, _ = merge_intervals(
            starts, starts + 1, block_tokens.ranks[starts]
        )
        sizes = run_end - run_start + self.length - 1
        positions = concat_ranges(run_start, sizes)
        run_start = np.repeat(run_start, sizes)
        run_end = np.repeat(run_end, sizes)
        return (
            block_tokens.tokens[positions],
            np.maximum(run_start, positions - self.length + 1),
            np.minimum(run_end, positions + 1),
        )

    def _probes(
        self,
        block_tokens: _BlockTokens,
        starts: np.ndarray,
        counts: np.ndarray,
        frequencies: np.ndarray,
    ) -> Iterator[Columns]:
        """Yield each passage's `counts` rarest distinct tokens with their runs, dropping those with frequency 0."""
        for offset in range(0, len(starts), _STARTS_PER_BATCH):
            positions = starts[offset : offset + _STARTS_PER_BATCH, None] + np.arange(
                self.length
            )
            ranked = np.sort(
                np.minimum(frequencies[positions], 1 << 30) << 32
                | block_tokens.places[positions],
                axis=1,
            )
            is_first_occurrence = np.diff(ranked, axis=1, prepend=-1) > 0
            in_prefix = (
                np.cumsum(is_first_occurrence, axis=1)
                <= counts[offset : offset + _STARTS_PER_BATCH, None]
            )
            passage, column = np.nonzero(
                is_first_occurrence & in_prefix & (ranked >> 32 > 0)
            )
            packed_probes = np.sort(
                (ranked[passage, column] & 0xFFFFFFFF) << 32 | positions[passage, 0]
            )
            start = packed_probes & 0xFFFFFFFF
            is_run_start = mark_run_starts(
                packed_probes - np.arange(len(packed_probes)),
                start // _STARTS_PER_PROBE,
            )
            yield block_tokens.keys[packed_probes[is_run_start] >> 32], start[
                is_run_start
            ], start[np.roll(is_run_start, -1)] + 1


def _count_in_other_blocks(
    keys: np.ndarray, counts: np.ndarray, first_ids: np.ndarray
) -> Columns:
    """Return each key's count in other blocks, and whether any of them has it under a smaller or equal document id."""
    unique_keys, key_indices = factorize_keys(keys)
    min_ids = np.full(len(unique_keys), NO_ID)
    np.minimum.at(min_ids, key_indices, first_ids)
    has_min_id = first_ids == min_ids[key_indices]
    remote_counts = (
        np.bincount(key_indices, counts).astype(np.int64)[key_indices] - counts
    )
    return remote_counts, np.bincount(key_indices[has_min_id])[key_indices] > has_min_id
