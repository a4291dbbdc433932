"""Near-duplicate passage removal using compact windows (Feng and Deng, 2021; Peng, Wang and Deng, 2023).

For a given hash function, each node in the Cartesian tree of a text's token hashes is the min-hash of all subsequences
that contain it and lie within its subtree. One compact window thus represents many passages, and a text of n tokens
has about 2n/t windows that contain a passage of t tokens. Tokens are word shingles, so word order matters.

Each window is joined to the first window in the corpus with the same min-hash. This needs only a `min` per key and no
pairwise join, however many documents share a passage. Where the intervals of enough hash functions overlap and point
to the same source location, the passages are verified by exact Jaccard similarity, so there are no false positives.

A short shingle may first occur in a document that contains little else of the passage. An additional tree is therefore
built over shingles long enough that sharing one implies sufficient overlap. It finds verbatim duplicates.

First occurrences resolve most duplicates cheaply, but a passage may be similar only to a later occurrence. Passages
not yet fully marked for removal therefore go through the exact search in `passage_join`, so there are no false
negatives either.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import (
    to_binary_array,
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
    stable_argsort,
    group_structs_by_row,
    remove_byte_ranges,
)
from fleetlens.llm.blocks import Blocks
from fleetlens.llm.corpus import repartition_if_needed, select_text_columns
from fleetlens.llm.exchange import Columns, unpack_responses
from fleetlens.llm.passage_join import NO_ID, find_remaining_matches
from fleetlens.llm.words import build_shingles, split_words
from fleetlens.scratch import ScratchStorage

# Source passages are fetched in pages of this many start positions.
_PAGE_SIZE = 128
_TIE_BITS = 10
_CANDIDATES_SCHEMA = (
    "block long, page long, row long, source_id long, source_block long, source_row long,"
    " shift long, start long, end long"
)
_MATCHES_SCHEMA = "block long, row long, source_id long, source_block long, source_row long, shift long, start long, end long"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, spans array<struct<start: long, end: long>>,"
    " passages array<struct<start: long, end: long, source_id: long>>, text string"
)


class Windows(NamedTuple):
    """Compact windows: the token at `centre` is the min-hash of the passages that begin in [`start`, `end`)."""

    keys: np.ndarray
    row: np.ndarray
    centre: np.ndarray
    start: np.ndarray
    end: np.ndarray


class Matches(NamedTuple):
    """Intervals of a `row` whose passages are similar to source passages at an offset of `shift` tokens."""

    row: np.ndarray
    source_id: np.ndarray
    source_block: np.ndarray
    source_row: np.ndarray
    shift: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @staticmethod
    def of(parts: list[Matches]) -> Matches:
        return Matches(*map(np.concatenate, zip(*parts)))

    def take(self, indexer: np.ndarray) -> Matches:
        return Matches(*(column[indexer] for column in self))

    def ordered(self) -> Matches:
        return self.take(
            stable_argsort(
                self.row, self.source_block, self.source_row, self.shift, self.start
            )
        )

    def pair_heads(self) -> np.ndarray:
        return mark_run_starts(self.row, self.source_block, self.source_row)

    def merged(self, is_run_start: np.ndarray) -> Matches:
        """Merge overlapping or adjacent intervals within each run. Each run must be sorted by `start`."""
        run = np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]
        start, end, run = merge_intervals(
            (run << 32) + self.start, (run << 32) + self.end, run
        )
        return self.take(run)._replace(start=start - (run << 32), end=end - (run << 32))


def dedup_passages(
    docs: DataFrame,
    min_words: int = 50,
    width: int = 5,
    threshold: float = 0.8,
    hashes: int = 8,
    votes: int = 2,
) -> DataFrame:
    """Remove every passage of `min_words` words that is a near-duplicate of one in a document with a smaller id.

    Two passages match if their `width`-word shingles have a Jaccard similarity of at least `threshold`. Sources with
    the first occurrence of `votes` of the `hashes` min-hashes are tried first. This affects which sources are
    reported, but not what is removed.

    Returns, for each row, `doc_id`, `n_words`, the matching `passages` with their `source_id`, their union as `spans`,
    and the remaining `text`. Both `passages` and `spans` use word offsets with an exclusive end.

    Null text is treated as empty, and texts shorter than `min_words` are unchanged. Among duplicate rows, one keeps
    its text. Rows with a null id sort last. Long texts are searched in full, in a single task. Other columns are
    ignored regardless of name, and empty input yields no rows.
    """
    if not (1 <= width < min_words and 1 <= votes <= hashes and 0 < threshold <= 1):
        raise ValueError(
            "width must be below min_words, votes from 1 to hashes, and threshold above 0 and at most 1"
        )
    search = _PassageSearch(min_words - width + 1, width, threshold, hashes, votes)
    scratch = ScratchStorage(docs.sparkSession, "passages")
    blocks = Blocks.of(repartition_if_needed(select_text_columns(docs)), scratch)

    responses = [
        blocks.aggregate(
            trees.first_windows,
            _find_earlier_windows,
            keys_per_byte=trees.hashes / trees.length,
        )[0]
        for trees in search.trees
    ]
    labelled_responses = [
        df.withColumn("trees", F.lit(trees_idx))
        for trees_idx, df in enumerate(responses)
    ]
    candidates = scratch.store(
        blocks.visit(labelled_responses, search.candidates, _CANDIDATES_SCHEMA)
    )
    scratch.drop(*responses)

    page_requests = candidates.select(
        F.col("source_block").alias("block"), "source_row", "page"
    ).distinct()
    page_schema = "source_block long, source_row long, page long, tokens binary"
    pages = scratch.store(blocks.visit([page_requests], search.pages, page_schema))
    page_offset = (F.col("start") + F.col("shift")) % _PAGE_SIZE
    token_count = F.col("end") - F.col("start") + search.length - 1
    source_tokens = F.substring(
        "tokens", (8 * page_offset + 1).cast("int"), (8 * token_count).cast("int")
    )
    candidates_with_tokens = candidates.join(
        pages, ["source_block", "source_row", "page"]
    ).withColumn("tokens", source_tokens)
    verified_matches = scratch.store(
        blocks.visit([candidates_with_tokens], search.found, _MATCHES_SCHEMA)
    )
    scratch.drop(candidates, pages)

    remaining_matches = find_remaining_matches(
        blocks, verified_matches, search.length, width, threshold
    )
    return blocks.visit(
        [verified_matches, remaining_matches.withColumn("shift", F.lit(0))],
        search.cut,
        _RESULT_SCHEMA,
    )


class CartesianForest:
    """One Cartesian tree per text, with texts delimited by token `bounds`.

    Ties are broken by a hash of the token position, which keeps the trees of repetitive texts shallow.
    The token index is packed into the lowest bits, so each minimum also encodes its position.
    """

    def __init__(self, bounds: np.ndarray) -> None:
        positions = np.arange(bounds[-1])
        self._number_bits = int(bounds[-1]).bit_length()
        tie_breakers = mix64(
            (positions - bounds[bounds_to_segment_ids(bounds)]).view(np.uint64)
        ) >> np.uint64(64 - _TIE_BITS)
        self._low_bits = tie_breakers << np.uint64(self._number_bits) | positions.view(
            np.uint64
        )
        self._roots = np.column_stack([bounds[:-1], bounds[1:]])

    def nodes(self, values: np.ndarray, length: int) -> np.ndarray:
        """Return `left`, `centre` and `right` for all subtrees of at least `length` tokens, in level order."""
        high_mask = ~np.uint64((1 << self._number_bits + _TIE_BITS) - 1)
        sort_keys = np.append(values & high_mask | self._low_bits, np.uint64(0))
        nodes = [np.zeros((3, 0), np.int64)]
        subtrees = self._roots
        while len(
            subtrees := subtrees.compress(
                subtrees[:, 1] - subtrees[:, 0] >= length, axis=0
            )
        ):
            left, right = subtrees.T
            minima = np.minimum.reduceat(sort_keys[: right[-1] + 1], subtrees.ravel())[
                ::2
            ]
            centre = minima.view(np.int64) & (1 << self._number_bits) - 1
            nodes.append(np.stack([left, centre, right]))
            subtrees = np.column_stack([left, centre, centre + 1, right]).reshape(-1, 2)
        return np.hstack(nodes)


@dataclass(frozen=True)
class _MinHashWindows:
    """Compact windows for `hashes` hash functions over `width`-word tokens, with `length` tokens per passage.

    A match requires `votes` votes and is extended along its diagonal by `reach` start positions in each direction.
    """

    width: int
    length: int
    hashes: int
    votes: int
    reach: int

    def first_windows(self, rows: pa.RecordBatch) -> Columns:
        return _find_first_windows(rows, self._windows(rows))[0]

    def matches(self, rows: pa.RecordBatch, responses: pa.Table) -> Matches:
        windows = self._windows(rows)
        (_, *local_locations), key_indices = _find_first_windows(rows, windows)
        has_earlier_remote, *remote_locations = unpack_responses(responses)
        source_id, block, row, centre = (
            np.where(has_earlier_remote, remote, local)[key_indices]
            for remote, local in zip(remote_locations, local_locations)
        )
        matches = Matches(
            windows.row,
            source_id,
            block,
            row,
            centre - windows.centre,
            windows.start,
            windows.end,
        )
        candidates = self._with_votes(
            matches.take(
                (block != rows["block"][0].as_py()) | (row != windows.row)
            ).ordered()
        )
        return candidates._replace(
            start=np.maximum(candidates.start - self.reach, 0),
            end=candidates.end + self.reach,
        )

    def _windows(self, rows: pa.RecordBatch) -> Windows:
        window_batches = []
        for batch_slice in iter_batch_slices(rows["text"], 1 << 19):
            tokens, bounds = build_shingles(
                split_words(rows["text"][batch_slice]), self.width
            )
            forest = CartesianForest(bounds)
            for seed in mix64(np.arange(1, self.hashes + 1, dtype=np.uint64)):
                token_hashes = mix64(tokens ^ seed)
                left, centre, right = forest.nodes(token_hashes, self.length)
                row = np.searchsorted(bounds, centre, "right") - 1
                start_range = (
                    np.maximum(left, centre - self.length + 1),
                    np.minimum(centre, right - self.length) + 1,
                )
                window_batches.append(
                    [
                        mix64(token_hashes[centre]),
                        row + batch_slice.start,
                        *(pos - bounds[row] for pos in (centre, *start_range)),
                    ]
                )
        return Windows(*map(np.concatenate, zip(*window_batches)))

    def _with_votes(self, matches: Matches) -> Matches:
        """Interval join: keep the sorted matches where at least `votes` intervals on nearby diagonals overlap."""
        band = np.cumsum(
            matches.pair_heads() | (np.diff(matches.shift, prepend=0) > self.length)
        )
        start = band << 32 | matches.start
        end = band << 32 | matches.end
        sorted_starts = np.sort(start)
        vote_counts = np.searchsorted(
            sorted_starts, sorted_starts, "right"
        ) - np.searchsorted(np.sort(end), sorted_starts, "right")
        accepted_starts = sorted_starts[vote_counts >= self.votes]
        return matches.take(
            np.searchsorted(accepted_starts, end)
            > np.searchsorted(accepted_starts, start)
        )


@dataclass(frozen=True)
class _PassageSearch:
    """Per-block steps of the search for passages of `length` tokens."""

    length: int
    width: int
    threshold: float
    hashes: int
    votes: int

    @property
    def slack(self) -> int:
        """Maximum number of a passage's distinct tokens that may differ in a match."""
        return self.length - math.ceil(
            2 * self.length * self.threshold / (1 + self.threshold)
        )

    @property
    def trees(self) -> list[_MinHashWindows]:
        verbatim = _MinHashWindows(
            self.width + self.length - 1 - self.slack,
            self.slack + 1,
            hashes=1,
            votes=1,
            reach=0,
        )
        return [
            _MinHashWindows(
                self.width, self.length, self.hashes, self.votes, reach=self.length
            ),
            verbatim,
        ]

    def candidates(self, rows: pa.RecordBatch, responses: pa.Table) -> dict:
        """Return candidate `Matches` to verify, split so that each needs only one source page."""
        matches = Matches.of(
            [
                trees.matches(
                    rows, responses.filter(pc.equal(responses["trees"], trees_idx))
                )
                for trees_idx, trees in enumerate(self.trees)
            ]
        )
        shift = matches.shift + self.slack
        matches = matches._replace(
            shift=shift, start=np.maximum(matches.start, -shift)
        ).ordered()
        runs = matches.merged(matches.pair_heads() | mark_run_starts(matches.shift))

        first_page = (runs.start + runs.shift) // _PAGE_SIZE
        last_page = (runs.end - 1 + runs.shift) // _PAGE_SIZE
        page_counts = last_page - first_page + 1
        page = concat_ranges(first_page, page_counts)
        runs = runs.take(bounds_to_segment_ids(bounds_of(page_counts)))
        page_start = page * _PAGE_SIZE - runs.shift
        runs = runs._replace(
            start=np.maximum(runs.start, page_start),
            end=np.minimum(runs.end, page_start + _PAGE_SIZE),
        )
        return {
            "block": np.full(len(page), rows["block"][0].as_py()),
            "page": page,
            **runs._asdict(),
        }

    def pages(self, rows: pa.RecordBatch, page_requests: pa.Table) -> dict:
        """Return the requested pages' tokens. Non-matching padding lets a passage extend past its source's ends."""
        tokens, bounds = build_shingles(split_words(rows["text"]), self.width)
        pad_positions = np.repeat(np.concatenate([bounds[:-1], bounds[1:]]), self.slack)
        tokens = np.insert(tokens, pad_positions, np.arange(len(pad_positions)))
        bounds = bounds + 2 * self.slack * np.arange(len(bounds))
        row = numbers(page_requests["source_row"])
        starts = bounds[row] + numbers(page_requests["page"]) * _PAGE_SIZE
        sizes = np.clip(bounds[row + 1] - starts, 0, _PAGE_SIZE + self.length - 1)
        packed_tokens = to_binary_array(
            tokens[concat_ranges(starts, sizes)], bounds_of(sizes)
        )
        return {
            "source_block": page_requests["block"],
            "source_row": row,
            "page": page_requests["page"],
            "tokens": packed_tokens,
        }

    def found(self, rows: pa.RecordBatch, candidates: pa.Table) -> dict:
        """Return the `Matches` that pass exact Jaccard verification, as word offsets."""
        tokens, bounds = build_shingles(split_words(rows["text"]), self.width)
        batch_slices = list(iter_batch_slices(candidates["tokens"])) or [slice(0)]
        verified = [
            self._verified(tokens, bounds, candidates[batch_slice])
            for batch_slice in batch_slices
        ]
        matches = Matches.of(verified).ordered()
        matches = matches.merged(matches.pair_heads())
        return {"block": numbers(rows["block"])[matches.row], **matches._asdict()}

    def cut(self, rows: pa.RecordBatch, match_table: pa.Table) -> dict:
        words = split_words(rows["text"])
        matches = Matches(
            *(numbers(match_table[name]) for name in Matches._fields)
        ).ordered()
        matches = matches.merged(matches.pair_heads())
        matches = matches.take(stable_argsort(matches.row, matches.start))
        spans = matches.merged(mark_run_starts(matches.row))

        first_word = words.bounds[spans.row]
        byte_ranges = (
            words.starts[first_word + spans.start],
            words.ends[first_word + spans.end - 1],
        )
        source_ids = pa.array(matches.source_id, mask=matches.source_id == NO_ID)
        return {
            "doc_id": rows["doc_id"],
            "n_words": np.diff(words.bounds),
            "spans": group_structs_by_row(
                spans.row, len(rows), start=spans.start, end=spans.end
            ),
            "passages": group_structs_by_row(
                matches.row,
                len(rows),
                start=matches.start,
                end=matches.end,
                source_id=source_ids,
            ),
            "text": remove_byte_ranges(*to_byte_buffer(rows["text"]), *byte_ranges),
        }

    def _verified(
        self, tokens: np.ndarray, bounds: np.ndarray, candidates: pa.Table
    ) -> Matches:
        """Return the word ranges of candidate passages that meet the Jaccard threshold, with `shift` set to 0."""
        runs = Matches(*(numbers(candidates[name]) for name in Matches._fields))
        data, source_bounds = to_byte_buffer(candidates["tokens"])
        target_pos = bounds[runs.row] + runs.start
        source_pos = source_bounds[:-1] // 8
        sizes = np.clip(
            bounds[runs.row + 1] - target_pos, 0, np.diff(source_bounds) // 8
        )

        target_pos = concat_ranges(target_pos, sizes)
        run = bounds_to_segment_ids(bounds_of(sizes))
        token_pairs = np.column_stack(
            [tokens[target_pos], data.view(np.uint64)[concat_ranges(source_pos, sizes)]]
        )
        token_pairs = factorize_keys(token_pairs.ravel())[1].reshape(-1, 2)
        union_size, target_size, source_size = (
            _count_distinct_in_windows(values, self.length)
            for values in (token_pairs, token_pairs[:, :1], token_pairs[:, 1:])
        )
        is_full_window = np.arange(len(run)) + self.length <= np.cumsum(sizes)[run]
        match_starts = np.flatnonzero(
            is_full_window
            & ((target_size + source_size - union_size) / union_size >= self.threshold)
        )

        first, end, run = merge_intervals(
            match_starts, match_starts + 1, run[match_starts]
        )
        start = target_pos[first] - bounds[runs.row[run]]
        end = start + (end - first - 1) + (self.length + self.width - 1)
        return runs.take(run)._replace(shift=np.zeros_like(run), start=start, end=end)


def _find_first_windows(
    rows: pa.RecordBatch, windows: Windows
) -> tuple[Columns, np.ndarray]:
    """Return the block's distinct min-hashes with their first window's location, and each window's key index."""
    ids = numbers(rows["doc_id"].fill_null(NO_ID))
    locations = (
        ids[windows.row],
        numbers(rows["block"])[windows.row],
        windows.row,
        windows.centre,
    )
    keys, key_indices = factorize_keys(windows.keys)
    first_rows = _first_row_per_group(key_indices, locations)
    return [keys, *(column[first_rows] for column in locations)], key_indices


def _find_earlier_windows(keys: np.ndarray, *where: np.ndarray) -> Columns:
    """Return whether another block has an earlier window for each min-hash, and its location (zeros if none)."""
    key_indices = factorize_keys(keys)[1]
    first_rows = _first_row_per_group(key_indices, where)[key_indices]
    has_earlier_remote = first_rows != np.arange(len(keys))
    return [
        has_earlier_remote,
        *(column[first_rows] * has_earlier_remote for column in where),
    ]


def _first_row_per_group(group_ids: np.ndarray, order: Columns) -> np.ndarray:
    """Return the index of each group's first row by `order`. Only groups with multiple rows are sorted."""
    group_sizes = np.bincount(group_ids)
    first_rows = np.zeros(len(group_sizes), np.int64)
    first_rows[group_ids] = np.arange(len(group_ids))
    duplicate_rows = np.flatnonzero(group_sizes[group_ids] > 1)
    duplicate_rows = duplicate_rows[
        np.lexsort([column[duplicate_rows] for column in (*reversed(order), group_ids)])
    ]
    first_rows[group_sizes > 1] = duplicate_rows[
        mark_run_starts(group_ids[duplicate_rows])
    ]
    return first_rows


def _count_distinct_in_windows(values: np.ndarray, length: int) -> np.ndarray:
    """Count distinct values in the sliding window of `length` rows starting at each row."""
    pairs = np.sort(
        (values.astype(np.int64) << 32 | np.arange(len(values))[:, None]).ravel()
    )
    rows = pairs & 0xFFFFFFFF
    # Count an occurrence only in the windows where it is the first occurrence of its value.
    first_window = (
        np.maximum(
            np.where(mark_run_starts(pairs >> 32), -1, np.roll(rows, 1)), rows - length
        )
        + 1
    )
    deltas = np.bincount(first_window, minlength=len(values) + 1) - np.bincount(
        rows + 1, minlength=len(values) + 1
    )
    return np.cumsum(deltas[:-1])
