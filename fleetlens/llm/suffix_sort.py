"""Distributed DC3 (difference cover) suffix sort (Kärkkäinen, Sanders and Burkhardt, 2006).

Each level sorts the triples at positions not divisible by three, and recurses on their lexicographic names to rank
these sample suffixes. Any two suffixes can then be compared by at most two symbols and one sample rank, which is how
the remaining suffixes are merged in. The recursion stops once a name covers `length` bytes.

Each text block is treated as a separate circular string and stores its own symbols and ranks at every level. Only
the sorts are global. They are sample sorts that share one set of splitters, since a suffix at any level is a
position in the text. A name or rank has the shard id in its high bits and the rank within the shard in its low bits.
To avoid skew, a hot key (one that equals multiple splitters) is ranked without being shuffled.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame

from fleetlens.llm.arrays import (
    to_byte_buffer,
    mark_run_starts,
    stable_argsort,
    restore_order,
)
from fleetlens.llm.blocks import Blocks
from fleetlens.llm.exchange import (
    Columns,
    unpack_responses,
    exchange,
    group_for_cogroup,
    pack,
    unpack,
)
from fleetlens.llm.words import sliding_uint64, fingerprint_substrings

# This byte never occurs in UTF-8, so a substring spanning two texts cannot match one within a single text.
_SEPARATOR = 0xFF
# Bounds the size of the sample and the broadcast splitters. Past this limit, the shards get larger instead.
_MAX_SHARDS = 1 << 16
_SAMPLES_PER_SHARD = 32
_LEVEL_SCHEMA = "block long, payload binary"


def find_repeats(
    blocks: Blocks,
    length: int,
    keys_per_pass: int,
    report: Callable[[pa.RecordBatch, np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Find the substrings of `length` bytes that occur at least twice in the texts of `blocks`.

    `report` receives a block and a boolean mask of the bytes where a repeated substring starts. It returns the
    columns of `schema`, which are written to scratch storage. Sorts of more than `keys_per_pass` keys run in
    multiple passes to bound the shuffle size.
    """
    sorter = _SuffixSorter(blocks, length, keys_per_pass)
    router = sorter.router

    def build_initial_level(rows: pa.RecordBatch) -> dict:
        return {
            "block": rows["block"][:1],
            "payload": [_Level(_concat_and_pad(rows, length)).payload()],
        }

    def report_repeats(rows: pa.RecordBatch, responses: pa.Table) -> dict:
        text = _concat_and_pad(rows, length)
        route = router.of_suffixes(text, 0)
        is_repeated = np.zeros(len(text), bool)
        is_repeated[route.hot], is_repeated[route.sent] = (
            True,
            unpack_responses(responses)[0],
        )
        return report(rows, is_repeated[text != _SEPARATOR])

    levels = blocks.scratch.store(blocks.map(build_initial_level, _LEVEL_SCHEMA))
    ranked_levels = sorter.rank_samples(levels, 0)
    responses = sorter.exchange(
        ranked_levels, 0, router.top_suffixes, _shares_prefix_with_neighbour
    )
    result = blocks.scratch.store(blocks.visit(responses, report_repeats, schema))
    blocks.scratch.drop(levels, ranked_levels, *responses)
    return result


class _Level(NamedTuple):
    """The state of one block at one recursion depth.

    At depth d, each symbol represents 3**d bytes and 2**d symbol strings are interleaved. Symbols of one or three
    bytes serve as their own names, so `names` is not stored for them.
    """

    text: np.ndarray
    names: np.ndarray = np.zeros(0, np.uint8)
    sample_ranks: np.ndarray = np.zeros(0, np.uint8)

    @classmethod
    def of(cls, payload: bytes) -> _Level:
        names_offset, ranks_offset = struct.unpack_from("<QQ", payload)
        text = np.frombuffer(zstandard.decompress(payload[16:names_offset]), np.uint8)
        return cls(
            text,
            *(
                unpack([part])[0][0]
                for part in (payload[names_offset:ranks_offset], payload[ranks_offset:])
            ),
        )

    def payload(self) -> bytes:
        text, (names, ranks) = zstandard.compress(self.text, 1), (
            pack([array], [0, len(array)])[0] for array in self[1:]
        )
        return b"".join(
            [
                struct.pack("<QQ", 16 + len(text), 16 + len(text) + len(names)),
                text,
                names,
                ranks,
            ]
        )

    def symbols(self, depth: int) -> np.ndarray:
        if depth == 1:
            text_u32 = self.text.astype(np.uint32)
            return _take_sample_values(
                text_u32 << 16 | np.roll(text_u32, -1) << 8 | np.roll(text_u32, -2), 1
            )
        return self.names if depth else self.text


class _SuffixSorter:
    """Runs the DC3 recursion over materialised tables with one `_Level` per block."""

    def __init__(self, blocks: Blocks, length: int, keys_per_pass: int) -> None:
        self._scratch = blocks.scratch
        self._size = blocks.size
        self._per_pass = max(keys_per_pass, 1)
        splitters = _choose_splitters(blocks, length)
        self._shard_count = len(splitters) + 1
        local_rank_bits = max((6 * blocks.size // self._shard_count).bit_length(), 16)
        self.router = _Router(
            length,
            local_rank_bits,
            blocks.table.sparkSession.sparkContext.broadcast(splitters),
        )

    def rank_samples(self, levels: DataFrame, depth: int) -> DataFrame:
        """Return a new table of `levels` with `sample_ranks` populated."""
        router = self.router
        is_base_case = 3 ** (depth + 1) >= self.router.length

        def assign_names(level: _Level, responses: pa.Table) -> _Level:
            names = router.numbers(router.of_triples(level.text, depth), responses)
            return (
                level._replace(sample_ranks=names)
                if is_base_case
                else _Level(level.text, names)
            )

        def assign_ranks(level: _Level, responses: pa.Table) -> _Level:
            return level._replace(
                sample_ranks=router.numbers(
                    router.of_suffixes(level.text, depth + 1), responses
                )
            )

        next_levels = levels
        if depth:
            responses = self.exchange(
                levels, depth + 1, partial(router.triples, depth), _names
            )
            next_levels = self._absorb(levels, responses, assign_names)
            if is_base_case:
                return next_levels
        ranked_next_levels = self.rank_samples(next_levels, depth + 1)
        if depth:
            self._scratch.drop(next_levels)
        responses = self.exchange(
            ranked_next_levels, depth + 1, partial(router.suffixes, depth + 1), _ranks
        )
        self._scratch.drop(ranked_next_levels)
        return self._absorb(levels, responses, assign_ranks)

    def exchange(
        self,
        levels: DataFrame,
        depth: int,
        request_fn: Callable[[_Level, range], Columns],
        response_fn: Callable[..., Columns],
    ) -> list[DataFrame]:
        """Sort one key per position at `depth`, processing one range of shards per pass."""
        num_shards = math.ceil(self._shard_count / _splitter_step(depth))
        num_passes = min(
            num_shards, math.ceil(self._size * (2 / 3) ** depth / self._per_pass) or 1
        )

        def run_pass(shards: range) -> DataFrame:
            return exchange(
                levels,
                lambda payload: request_fn(_Level.of(payload), shards),
                response_fn,
                num_shards,
                self._scratch,
            )

        return [
            run_pass(
                range(num_shards * i // num_passes, num_shards * (i + 1) // num_passes)
            )
            for i in range(num_passes)
        ]

    def _absorb(
        self,
        levels: DataFrame,
        responses: Sequence[DataFrame],
        update_fn: Callable[[_Level, pa.Table], _Level],
    ) -> DataFrame:
        def update_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            level = update_fn(_Level.of(block["payload"][0].as_py()), block_responses)
            return pa.table({"block": block["block"], "payload": [level.payload()]})

        cogrouped = group_for_cogroup(levels, "block").cogroup(
            group_for_cogroup(reduce(DataFrame.unionByName, responses), "block")
        )
        result = self._scratch.store(
            cogrouped.applyInArrow(update_block, _LEVEL_SCHEMA)
        )
        self._scratch.drop(*responses)
        return result


class _Route(NamedTuple):
    """Shard assignments for a level's `count` keys.

    `sent` holds the indices of the keys to shuffle, in send order, and `shards` their destinations. `hot` holds the
    indices of the hot keys, which belong to `hot_shards` but are not shuffled.
    """

    count: int
    sent: np.ndarray
    shards: np.ndarray
    hot: np.ndarray
    hot_shards: np.ndarray


@dataclass(frozen=True)
class _Router:
    """Builds a block's requests to the shards and decodes their responses."""

    length: int
    place_bits: int
    splitters: Broadcast

    def of_triples(
        self, text: np.ndarray, depth: int, shard_range: range = range(_MAX_SHARDS)
    ) -> _Route:
        return self._route(
            text, depth + 1, min(3 ** (depth + 1), self.length), 0, shard_range
        )

    def of_suffixes(
        self, text: np.ndarray, depth: int, shard_range: range = range(_MAX_SHARDS)
    ) -> _Route:
        """Route only the suffixes that start less than one symbol after the start of a full-length substring."""
        return self._route(
            text, depth, self.length, self.length - 3**depth + 1, shard_range
        )

    def triples(self, depth: int, level: _Level, shard_range: range) -> Columns:
        route = self.of_triples(level.text, depth, shard_range)
        symbols = level.symbols(depth)
        stride = 2**depth
        return [
            route.shards,
            *(
                _take_sample_values(np.roll(symbols, -shift * stride), stride)[
                    route.sent
                ]
                for shift in range(3)
            ),
        ]

    def suffixes(self, depth: int, level: _Level, shard_range: range) -> Columns:
        route = self.of_suffixes(level.text, depth, shard_range)
        return [route.shards, *_build_merge_keys(level, depth, route.sent)]

    def top_suffixes(self, level: _Level, shard_range: range) -> Columns:
        """Build requests for the depth-0 suffixes, each with a fingerprint of its first `length` bytes."""
        route = self.of_suffixes(level.text, 0, shard_range)
        return [
            route.shards,
            fingerprint_substrings(level.text, self.length)[route.sent],
            *_build_merge_keys(level, 0, route.sent),
        ]

    def numbers(self, route: _Route, responses: pa.Table) -> np.ndarray:
        """Convert shard-local ranks to global names or ranks. A hot key is its shard's upper bound, so it ranks last."""
        local_ranks = unpack_responses(responses)[0]
        max_local_rank = (1 << self.place_bits) - 1
        if local_ranks.max(initial=0) >= max_local_rank:
            raise OverflowError(
                "A shard of the suffix sort is many times larger than its sample suggested"
            )
        global_ranks = np.zeros(
            route.count,
            np.min_scalar_type(
                len(self.splitters.value) << self.place_bits | max_local_rank
            ),
        )
        global_ranks[route.sent] = (
            route.shards.astype(np.int64) << self.place_bits | local_ranks
        )
        global_ranks[route.hot] = (
            route.hot_shards.astype(np.int64) << self.place_bits | max_local_rank
        )
        return global_ranks

    def _route(
        self,
        text: np.ndarray,
        depth: int,
        key_length: int,
        min_remaining: int,
        shard_range: range,
    ) -> _Route:
        """Range-partition the `key_length`-byte keys at `depth` that have at least `min_remaining` bytes of text left."""
        step = _splitter_step(depth)
        positions = _symbol_offsets(len(text), depth)
        splitters = np.ascontiguousarray(
            self.splitters.value[step - 1 :: step, :key_length]
        )
        wrapped_text = np.concatenate([text, text[:key_length]])
        unused_bits = np.uint64(8 * max(8 - key_length, 0))
        indices = np.flatnonzero(_has_remaining_bytes(text, min_remaining)[positions])
        prefixes = (
            sliding_uint64(wrapped_text.tobytes())[positions[indices]]
            .view(">u8")
            .astype(np.uint64)
            >> unused_bits
        )
        splitter_prefixes = (
            sliding_uint64(splitters.tobytes())[::key_length].byteswap() >> unused_bits
        )

        if shard_range.start > 0 or shard_range.stop <= len(splitters):
            bounds = np.concatenate(
                [[np.uint64(0)], splitter_prefixes, [~np.uint64(0)]]
            )
            in_range = np.flatnonzero(
                (prefixes >= bounds[shard_range.start])
                & (prefixes <= bounds[shard_range.stop])
            )
            indices = indices[in_range]
            prefixes = prefixes[in_range]
        shards = np.searchsorted(splitter_prefixes, prefixes)

        # Compare full keys only when their first eight bytes tie with a splitter's.
        is_hot = np.zeros(len(indices), bool)
        splitter_keys = splitters.view(f"S{key_length}").ravel()
        ties = np.flatnonzero(
            np.append(splitter_prefixes, np.uint64(0))[shards] == prefixes
        )
        for chunk in np.array_split(ties, len(ties) * key_length // (1 << 22) + 1):
            keys = (
                sliding_window_view(wrapped_text, key_length)[positions[indices[chunk]]]
                .view(f"S{key_length}")
                .ravel()
            )
            shards[chunk] = np.searchsorted(splitter_keys, keys)
            is_hot[chunk] = (
                np.searchsorted(splitter_keys, keys, "right") - shards[chunk] > 1
            )
        shards = shards.astype(np.uint16)
        order = np.argsort(shards, kind="stable")
        order = order[~is_hot[order]]
        sorted_shards = shards[order].astype(np.int32)
        pass_slice = slice(
            *np.searchsorted(
                sorted_shards, np.array([shard_range.start, shard_range.stop], np.int32)
            )
        )
        return _Route(
            len(positions),
            indices[order[pass_slice]],
            sorted_shards[pass_slice],
            indices[is_hot],
            shards[is_hot],
        )


def _concat_and_pad(rows: pa.RecordBatch, length: int) -> np.ndarray:
    """Concatenate a block's texts with separators, and pad so that every level divides evenly into triples."""
    data, bounds = to_byte_buffer(rows["text"])
    alignment = next(3**depth for depth in range(2, 40) if 3**depth >= length)
    text = np.insert(data, bounds[1:], _SEPARATOR)
    return np.pad(text, (0, -len(text) % alignment), constant_values=_SEPARATOR)


def _has_remaining_bytes(text: np.ndarray, min_remaining: int) -> np.ndarray:
    """Return a mask of the positions with at least `min_remaining` bytes before the next separator."""
    sizes = np.diff(np.flatnonzero(text == _SEPARATOR), prepend=-1)
    valid_counts = np.clip(sizes - min_remaining, 0, sizes)
    return np.repeat(
        np.tile([True, False], len(sizes)),
        np.column_stack([valid_counts, sizes - valid_counts]).ravel(),
    )


def _choose_splitters(blocks: Blocks, length: int) -> np.ndarray:
    """Choose sorted splitters from a bounded sample to partition the suffixes into roughly block-sized shards."""
    num_shards = min(math.ceil(blocks.size / blocks.block_bytes), _MAX_SHARDS)
    if num_shards <= 1:
        return np.zeros((0, length), np.uint8)
    sample_rate = _SAMPLES_PER_SHARD * num_shards / blocks.size

    def sample_substrings(rows: pa.RecordBatch) -> dict:
        text = _concat_and_pad(rows, length)
        rng = np.random.default_rng(rows["block"][0].as_py())
        starts = rng.integers(len(text), size=rng.poisson(sample_rate * len(text)))
        substrings = (
            text.take(np.arange(start, start + length), mode="wrap").tobytes()
            for start in np.unique(starts)
        )
        return {"string": list(substrings)}

    substrings = (
        blocks.map(sample_substrings, "string binary").toArrow()["string"].sort()
    )
    samples = to_byte_buffer(substrings)[0].reshape(-1, length)
    return samples[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD][: _MAX_SHARDS - 1].copy()


def _splitter_step(depth: int) -> int:
    """Return the stride between the splitters used at `depth`. Deeper levels are shorter and need fewer shards."""
    return int(1.5**depth)


def _take_sample_values(values: np.ndarray, strings: int) -> np.ndarray:
    """Return the values at positions not divisible by three. `strings` is the number of interleaved strings."""
    return (
        values.reshape(-1, 3 * strings)
        .take(np.arange(strings, 3 * strings), axis=1)
        .ravel()
    )


def _symbol_offsets(size: int, depth: int) -> np.ndarray:
    """Return the byte offset of each symbol at `depth` in a text of `size` bytes."""
    offsets = reduce(
        _take_sample_values, (2**i for i in range(depth)), np.arange(3**depth)
    )
    return (np.arange(0, size, 3**depth)[:, None] + offsets).ravel()


def _build_merge_keys(level: _Level, depth: int, suffixes: np.ndarray) -> Columns:
    """Return each suffix's position modulo three, first two symbols, and the ranks of its first two sample suffixes."""
    symbols = level.symbols(depth)
    ranks = level.sample_ranks
    stride = 2**depth
    positions = suffixes >> depth
    triple_idx = positions // 3
    residues = (positions - 3 * triple_idx).astype(np.uint8)
    sample_idx = suffixes - (triple_idx + (residues > 0) << depth)
    next_symbols = np.roll(symbols, -stride)
    next_ranks = np.roll(ranks, -stride)
    return (
        residues,
        symbols[suffixes],
        next_symbols[suffixes],
        ranks[sample_idx],
        next_ranks[sample_idx],
    )


def _names(_: np.ndarray, *triple: np.ndarray) -> Columns:
    order = stable_argsort(*triple)
    return [
        restore_order(
            np.cumsum(
                mark_run_starts(*(symbols[order] for symbols in triple)), dtype=np.int32
            ),
            order,
        )
    ]


def _ranks(
    _: np.ndarray,
    residues: np.ndarray,
    first: np.ndarray,
    second: np.ndarray,
    *ranks: np.ndarray,
) -> Columns:
    """Rank the suffixes of one shard by counting the smaller suffixes in each of the three residue classes.

    Suffixes that match on all significant bytes get adjacent or equal ranks.
    """
    (first_ranks, second_ranks), local_ranks = ranks, np.zeros(len(residues), np.int32)
    mod0, mod1, mod2 = (np.flatnonzero(residues == residue) for residue in range(3))
    samples = np.concatenate([mod1, mod2])
    local_ranks[samples[stable_argsort(first_ranks[samples])]] = np.arange(
        len(samples), dtype=np.int32
    )

    indices = np.concatenate([mod0, mod1])
    order = stable_argsort(
        first[indices], np.concatenate([first_ranks[mod0], second_ranks[mod1]])
    )
    mod0_cumsum = np.cumsum(is_mod0 := order < len(mod0), dtype=np.int32)
    local_ranks[indices] += restore_order(
        np.where(is_mod0, np.arange(len(indices), dtype=np.int32), mod0_cumsum), order
    )

    indices = np.concatenate([mod0, mod2])
    order = stable_argsort(first[indices], second[indices], second_ranks[indices])
    mod0_cumsum = np.cumsum(is_mod0 := order < len(mod0), dtype=np.int32)
    mod2_cumsum = np.arange(1, len(indices) + 1, dtype=np.int32) - mod0_cumsum
    local_ranks[indices] += restore_order(
        np.where(is_mod0, mod2_cumsum, mod0_cumsum), order
    )
    return [local_ranks]


def _shares_prefix_with_neighbour(
    shards: np.ndarray, prefixes: np.ndarray, *keys: np.ndarray
) -> Columns:
    """Flag each suffix whose prefix matches the previous or next one in this shard of the suffix array."""
    suffix_array = stable_argsort(*_ranks(shards, *keys))
    is_run_start = mark_run_starts(prefixes[suffix_array])
    return [restore_order(~(is_run_start & np.roll(is_run_start, -1)), suffix_array)]
