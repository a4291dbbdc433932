"""Group spelling variants under a canonical form, using Bloom filters to find words at edit distance 1.

Pairwise comparison is quadratic, and joining every possible edit to the vocabulary would shuffle hundreds of rows
per word. Instead, edits are generated as fingerprints and probed map-side against blocked Bloom filters of the
vocabulary (Putze, Sanders and Singler, 2007), one per word length. Only the positives are shuffled and joined to
the vocabulary, where the actual words are compared to remove false positives.

Each neighbour pair is generated once: by a deletion from the longer word, or by a substitution in the
lexicographically smaller one.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import (
    GOLDEN_GAMMA,
    bounds_of,
    to_byte_buffer,
    mix64,
    numbers,
    bounds_to_segment_ids,
    mark_run_starts,
    iter_batch_slices,
)
from fleetlens.llm.corpus import repartition_if_needed, select_text_columns
from fleetlens.operators.graphs import find_roots
from fleetlens.scratch import ScratchStorage
from fleetlens.session import get_shuffle_partitions

LATIN_LETTERS = r"[A-Za-zÀ-ÿ]+"

# Words of this length or longer share one filter, which bounds the number of filters.
_LAST_SHARD = 64
# With 64-bit blocks, these give a false positive rate of about 1 in 700.
_BITS_PER_WORD, _BITS_SET = 24, 5
_LETTERS_PER_BATCH = 1 << 15
_BLOOM_HITS_SCHEMA = "word_id long, place long, letter string, key long"


def extract_words(docs: DataFrame, pattern: str = LATIN_LETTERS) -> DataFrame:
    """Return `doc_id` and `word` for every match of `pattern` in each full text, lower-casing only A-Z.

    Null or empty texts produce no rows. Duplicate rows and rows with a null id are processed like any other. Extra
    columns are ignored, regardless of their names.
    """
    matches = F.regexp_extract_all("text", F.lit(pattern), 0)
    token = F.col("run")
    tokens = repartition_if_needed(select_text_columns(docs)).select(
        "doc_id", F.explode(matches).alias("run")
    )
    # For ASCII input, `lower` gives the same result as `translate` and is several times faster.
    translated = F.translate(token, string.ascii_uppercase, string.ascii_lowercase)
    lowered = F.when(
        F.octet_length(token) == F.length(token), F.lower(token)
    ).otherwise(translated)
    return tokens.select("doc_id", lowered.alias("word"))


def group_variants(
    words: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
    filter_bytes: int = 32 << 20,
) -> DataFrame:
    """Map each frequent word to its canonical spelling.

    Returns one row per `word` with at least `min_length` code points and a row count `n` of at least `min_count`.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point; `n_near` is a word's
    neighbour count. `form` is its most frequent neighbour (ties go to the lexicographically smallest), provided that
    neighbour is at least `dominance` times as frequent as the word. Otherwise `form` and `form_n` are null. `root` is
    the end of the chain of forms. Null and empty words are dropped, word length is unbounded, extra columns are
    ignored, and empty input returns no rows.

    At most `filter_bytes` of the Bloom filters are broadcast at a time. Larger vocabularies take multiple passes.
    """
    if dominance <= 1 or filter_bytes < 8:
        raise ValueError("dominance must be above 1, and filter_bytes at least 8")
    scratch = ScratchStorage(words.sparkSession, "spelling")
    length = F.length("word")
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    # A single predicate prevents pushdown of the length check, so it runs per distinct word, not per occurrence.
    frequent_words = counts.filter(
        F.when(F.col("n") >= min_count, length >= max(min_length, 1))
    )
    vocabulary = scratch.store(
        frequent_words.withColumns(
            {
                "word_id": F.monotonically_increasing_id(),
                "shard": F.least(length, F.lit(_LAST_SHARD)),
                "key": _fingerprint_word("word"),
            }
        )
    )
    positives = probe_edits(vocabulary, filter_bytes // 8, scratch)

    top_neighbour = F.min(F.struct((-F.col("near_n")).alias("rarity"), "near"))
    neighbour_stats = (
        _near_words(reduce(DataFrame.union, positives), vocabulary)
        .groupBy("word")
        .agg(
            F.count("*").alias("n_near"),
            top_neighbour["near"].alias("form"),
            (-top_neighbour["rarity"]).alias("form_n"),
        )
    )
    is_dominated = F.col("form_n") >= dominance * F.col("n")
    with_forms = scratch.store(
        vocabulary.select("word", "n")
        .join(neighbour_stats, "word", "left")
        .withColumns(
            {name: F.when(is_dominated, F.col(name)) for name in ("form", "form_n")}
        )
        .fillna(0, ["n_near"])
    )
    scratch.drop(vocabulary, *positives)

    roots = find_roots(
        with_forms.dropna(subset="form").select("word", "form").toDF("node", "target"),
        [],
    )
    with_roots = with_forms.join(
        roots.select(F.col("node").alias("word"), "root"), "word", "left"
    )
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def probe_edits(
    vocabulary: DataFrame, blocks_per_pass: int, scratch: ScratchStorage
) -> list[DataFrame]:
    """Return the edits that match the Bloom filters, as one materialised DataFrame per pass.

    Each edit has the new `letter`, its position `place`, and the fingerprint `key` of the edited word.
    """
    block_counts = np.ones(_LAST_SHARD + 1, np.int64)
    for shard, count in vocabulary.groupBy("shard").count().collect():
        block_counts[shard] += count * _BITS_PER_WORD // 64
    # A substitution can only match if its new letter occurs somewhere in the vocabulary.
    letters = vocabulary.select(
        F.explode(F.array_distinct(F.split("word", "")))
    ).distinct()
    alphabet = sorted(row[0] for row in letters.collect())
    offsets = bounds_of(block_counts)
    pass_starts = range(0, offsets[-1], blocks_per_pass)
    passes = (
        BloomShards(offsets, start, min(start + blocks_per_pass, offsets[-1]))
        for start in pass_starts
    )
    return [
        _probe_bloom_filters(vocabulary, filters, alphabet, scratch)
        for filters in passes
    ]


@dataclass(frozen=True)
class BloomShards:
    """The block range [`first`, `end`) of the concatenated Bloom filters. `starts` holds each filter's offset."""

    starts: np.ndarray
    first: int
    end: int

    def shard_range(self) -> list[int]:
        """Return the indices of the first and last filters that overlap this block range."""
        return (
            np.searchsorted(self.starts, [self.first, self.end - 1], "right") - 1
        ).tolist()

    def locate(
        self, shards: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of the keys that hash into this range, with their relative block indices and bitmasks."""
        block_offsets = (keys >> np.uint64(32)) * np.diff(self.starts).view(np.uint64)[
            shards
        ] >> np.uint64(32)
        block_ids = self.starts[shards] + block_offsets.view(np.int64)
        in_range = np.flatnonzero((block_ids >= self.first) & (block_ids < self.end))
        keys = keys[in_range]
        masks = np.zeros(len(in_range), np.uint64)
        for hash_idx in range(_BITS_SET):
            masks |= np.uint64(1) << (keys >> np.uint64(6 * hash_idx) & np.uint64(63))
        return in_range, block_ids[in_range] - self.first, masks

    def fill(self, vocabulary: DataFrame) -> np.ndarray:
        """Build this range's blocks from the vocabulary. Spark merges the bitmasks, so each block is collected once."""

        def compute_masks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                _, block_ids, masks = self.locate(
                    numbers(batch["shard"]), numbers(batch["key"]).view(np.uint64)
                )
                yield pa.record_batch(
                    {"block": block_ids, "bits": masks.view(np.int64)}
                )

        shard_keys = vocabulary.filter(
            F.col("shard").between(*self.shard_range())
        ).select("shard", "key")
        merged = (
            shard_keys.mapInArrow(compute_masks, "block long, bits long")
            .groupBy("block")
            .agg(F.bit_or("bits"))
            .toArrow()
        )
        blocks = np.zeros(self.end - self.first, np.uint64)
        blocks[numbers(merged[0])] = numbers(merged[1]).view(np.uint64)
        return blocks


class Spellings:
    """A batch of words with additive fingerprints: one term per letter and position, so hashing an edit is O(1)."""

    def __init__(self, words: pa.Array) -> None:
        self._letters = np.frombuffer(
            to_byte_buffer(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        self._bounds = bounds_of(numbers(pc.utf8_length(words)))
        self.word = bounds_to_segment_ids(self._bounds)
        self.place = np.arange(len(self._letters)) - self._bounds[self.word]
        self._sums = self._running_sums(self.place)

    def keys(self) -> np.ndarray:
        return mix64(np.diff(self._sums[self._bounds]))

    def edits(
        self, alphabet: list[str]
    ) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each new letter, the indices it replaces, and the lengths and fingerprints of the edited words.

        Deletions come first, with the empty string as the letter.
        """
        starts = self._bounds[self.word]
        ends = self._bounds[self.word + 1]
        lengths = ends - starts
        prefix_sums = self._sums[:-1] - self._sums[starts]
        indices = np.flatnonzero(mark_run_starts(self.word, self._letters))
        shifted_sums = self._running_sums(self.place - 1)
        yield "", indices, lengths[indices] - 1, mix64(
            (prefix_sums + shifted_sums[ends] - shifted_sums[1:])[indices]
        )

        unchanged_sums = prefix_sums + self._sums[ends] - self._sums[1:]
        weights = _position_weights(self.place)
        for letter in alphabet:
            indices = np.flatnonzero(self._letters < ord(letter))
            yield letter, indices, lengths[indices], mix64(
                unchanged_sums[indices] + weights[indices] * np.uint64(ord(letter) + 1)
            )

    def _running_sums(self, positions: np.ndarray) -> np.ndarray:
        return np.append(
            np.uint64(0),
            np.cumsum(_position_weights(positions) * (self._letters + np.uint64(1))),
        )


def _position_weights(positions: np.ndarray) -> np.ndarray:
    return mix64(positions.view(np.uint64) + GOLDEN_GAMMA) | np.uint64(1)


def _fingerprint_word(word_col: str) -> Column:
    @F.arrow_udf("long")
    def fingerprint(words: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [Spellings(words[chunk]).keys() for chunk in iter_batch_slices(words)]
            ).view(np.int64)
        )

    return fingerprint(word_col)


def _probe_bloom_filters(
    vocabulary: DataFrame,
    filters: BloomShards,
    alphabet: list[str],
    scratch: ScratchStorage,
) -> DataFrame:
    broadcast_blocks = vocabulary.sparkSession.sparkContext.broadcast(
        filters.fill(vocabulary)
    )

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in (
            batch[chunk]
            for batch in batches
            for chunk in iter_batch_slices(batch["word"], _LETTERS_PER_BATCH)
        ):
            spellings = Spellings(words["word"])
            hit_batches = []
            for letter, indices, lengths, keys in spellings.edits(alphabet):
                in_range, block_ids, masks = filters.locate(
                    np.minimum(lengths, _LAST_SHARD), keys
                )
                hits = in_range[broadcast_blocks.value[block_ids] & masks == masks]
                hit_batches.append(
                    pa.record_batch(
                        {
                            "word_id": words["word_id"].take(
                                spellings.word[indices[hits]]
                            ),
                            "place": spellings.place[indices[hits]],
                            "letter": pa.repeat(letter, len(hits)),
                            "key": keys[hits].view(np.int64),
                        }
                    )
                )
            yield pa.concat_batches(hit_batches)

    min_shard, max_shard = filters.shard_range()
    source_words = vocabulary.filter(
        F.col("shard").between(min_shard, max_shard + 1)
    ).select("word_id", "word")
    positives = scratch.store(
        source_words.repartition(
            get_shuffle_partitions(source_words), "word_id"
        ).mapInArrow(probe, _BLOOM_HITS_SCHEMA)
    )
    broadcast_blocks.destroy()
    return positives


def _near_words(positives: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Drop false positives and return each pair in both directions: `word`, neighbour `near` and its count `near_n`."""
    targets = vocabulary.select(
        "key", F.col("word").alias("near"), F.col("n").alias("near_n")
    )
    candidates = positives.join(targets, "key").join(
        vocabulary.select("word_id", "word", "n"), "word_id"
    )
    verified = candidates.filter(
        F.overlay("word", F.col("letter"), F.col("place").cast("int") + 1, 1)
        == F.col("near")
    )
    reversed_pair = F.struct(
        F.col("near").alias("word"),
        F.col("word").alias("near"),
        F.col("n").alias("near_n"),
    )
    return verified.select(
        F.inline(F.array(F.struct("word", "near", "near_n"), reversed_pair))
    )
