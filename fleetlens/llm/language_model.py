"""N-gram language model scoring with a weighted backoff automaton (Allauzen, Mohri and Roark, 2003).

The model is built from all training documents without pruning, so it does not fit on a single machine. Instead, each
block of documents receives the global counts of only its own n-grams. These form the subset of the automaton that is
reachable from the block's documents, which is all that is needed to score them.

Smoothing is Witten-Bell, P(w | h) = (c(h w) + t(h) P(w | h')) / (c(h) + t(h)), where h' is h without its first word.
t(h) is the number of distinct followers of h, i.e. tokens seen after it. Each distinct n-gram is counted by one block,
which pre-aggregates by history before the shuffle so that frequent words do not become hot keys. Unigrams use add-one
smoothing with a single out-of-vocabulary token.
"""

from __future__ import annotations

import math
from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import (
    GOLDEN_GAMMA,
    bounds_of,
    mix64,
    factorize_keys,
    numbers,
    concat_ranges,
    mark_run_starts,
)
from fleetlens.llm.blocks import Blocks, counts_elsewhere
from fleetlens.llm.corpus import repartition_if_needed, select_text_columns
from fleetlens.llm.exchange import Columns, unpack_responses
from fleetlens.llm.words import split_words
from fleetlens.scratch import ScratchStorage

_END_TOKEN = np.uint64(1)
# Flag stored in the lowest bit of each key. It is cleared for occurrences in held-out documents.
_IN_TRAINING = np.uint64(1)
_LANE = 64
# Counting followers keeps the blocks, replies and partial counts on disk at once, so it runs in multiple passes.
_MOST_PASSES, _BLOCKS_PER_PASS = 3, 16
_SHARED_HISTORIES_SCHEMA = (
    "block long, payload binary, tokens long, distinct_tokens long"
)
_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"

UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ), ' end')) AS token
    FROM folded_documents
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""


def score_documents(
    docs: DataFrame, held_out: Column | None = None, order: int = 3
) -> DataFrame:
    """Score every row with an `order`-gram model trained on the rows that are not `held_out`.

    Each text is tokenised into its words plus an end token, so a null or empty text has one token. Returns `doc_id`,
    `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and the log10 probability of the
    text under the unigram model (`base_score`) and the full model (`score`).

    Duplicate rows and rows with a null id are counted and scored like any other. A null `held_out` is treated as
    false. If there are no training rows, all scores are 0. Long texts are not split across tasks. Extra columns are
    ignored regardless of name, and empty input returns no rows.
    """
    if order < 1:
        raise ValueError("order must be positive")
    scratch = ScratchStorage(docs.sparkSession, "language-model")
    texts = select_text_columns(
        docs, F.coalesce(F.lit(held_out), F.lit(False)).alias("held_out")
    )
    blocks = Blocks.of(repartition_if_needed(texts), scratch)
    replies = blocks.aggregate(
        partial(_count_local_ngrams, order=order),
        _count_in_other_blocks,
        order / 10,
        max(order - 1, 1),
    )
    num_passes = min(
        blocks.size // (_BLOCKS_PER_PASS * blocks.block_bytes) + 1, _MOST_PASSES
    )
    pass_outputs = blocks.visit_in_passes(
        replies,
        partial(_count_shared_history_followers, order=order),
        _SHARED_HISTORIES_SCHEMA,
        num_passes,
    )
    history_blocks = replace(blocks, table=reduce(DataFrame.union, pass_outputs))
    train_tokens, vocab_size = history_blocks.table.agg(
        F.sum("tokens"), F.sum("distinct_tokens")
    ).first()
    follower_replies = history_blocks.aggregate(
        lambda batch: list(map(numbers, batch.columns)),
        counts_elsewhere,
        (order - 1) / 20,
        num_passes,
    )
    scratch.drop(*pass_outputs)

    def score_block(rows: pa.RecordBatch, replies: pa.Table) -> dict:
        ngrams = NGrams(rows, order)
        remote_counts, *flags = unpack_responses(
            replies.filter(pc.invert(replies["of_followers"]))
        )
        counts, (followers, shared_histories) = (
            ngrams.counts + remote_counts,
            ngrams.followers(*flags),
        )
        followers[shared_histories] += unpack_responses(
            replies.filter(replies["of_followers"])
        )[0]
        automaton = BackoffAutomaton(
            ngrams, counts, followers, train_tokens + vocab_size + 1
        )
        token_counts = counts[ngrams.ending_at[0]]
        starts = ngrams.bounds[:-1]
        return {
            "doc_id": rows["doc_id"],
            "held_out": rows["held_out"],
            "n_tokens": np.diff(ngrams.bounds),
            "n_known": np.add.reduceat(token_counts > 0, starts, dtype=np.int64),
            "train_tokens": np.full(len(rows), train_tokens),
            "base_score": np.add.reduceat(
                np.log10((token_counts + 1) / (train_tokens + vocab_size + 1)), starts
            ),
            "score": np.add.reduceat(automaton.walk(ngrams.tokens), starts),
        }

    tagged_replies = [
        df.withColumn("of_followers", F.lit(df in follower_replies))
        for df in (*replies, *follower_replies)
    ]
    result = scratch.store(blocks.visit(tagged_replies, score_block, _SCORES_SCHEMA))
    scratch.drop(blocks.table, *follower_replies, *replies)
    return result


class NGrams:
    """The distinct n-grams of a block, with their sorted `keys` and their `counts` in its training documents.

    `ending_at[n - 1]` holds the index of the n-gram ending at each position in `tokens`, or -1 if there is none.
    The history of a document's first word is just the end token, so that token's count doubles as the history count.
    """

    def __init__(self, rows: pa.RecordBatch, order: int) -> None:
        self.tokens, self.bounds, has_ngram, keys = _extract_ngrams(rows, order)
        self.keys, key_indices = factorize_keys(keys | _IN_TRAINING)
        self.ending_at = np.full(has_ngram.shape, -1, np.int32)
        self.ending_at[has_ngram] = key_indices
        self.counts = np.bincount(
            key_indices[keys & _IN_TRAINING > 0], minlength=len(self.keys)
        )

    def followers(
        self, is_shared: np.ndarray, is_duplicate: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return partial distinct-follower counts per n-gram and the indices of histories shared with other blocks."""
        histories = np.full(len(self.keys), -1, np.int32)
        is_history = np.zeros(len(self.keys), bool)
        for lower_order, higher_order in zip(self.ending_at, self.ending_at[1:]):
            positions = np.flatnonzero(higher_order >= 0)
            histories[higher_order[positions]] = lower_order[positions - 1]
        is_history[histories[histories >= 0]] = True
        counted_histories = histories[
            (histories >= 0) & (self.counts > 0) & ~is_duplicate
        ]
        return np.bincount(counted_histories, minlength=len(self.keys)), np.flatnonzero(
            is_history & is_shared
        )


class BackoffAutomaton:
    """A weighted automaton whose states are histories and whose arcs are the n-grams seen in training.

    Each state has the same index as its n-gram, and the root comes last. A state's failure arc backs off to its
    history without the first word. The root has an arc for every word.
    """

    def __init__(
        self,
        ngrams: NGrams,
        counts: np.ndarray,
        followers: np.ndarray,
        unigram_mass: int,
    ) -> None:
        self._order = len(ngrams.ending_at)
        self._root = len(counts)
        self._state_keys = np.append(ngrams.keys, np.uint64(0))
        self._failure_targets = np.full(self._root, self._root, np.int32)
        # An unseen history passes all of its probability mass to the lower order.
        backoff_mass = np.maximum(followers, 1)
        self._failure_weights = np.log10(backoff_mass / (counts + backoff_mass))

        probabilities = (counts + 1) / unigram_mass
        for lower_order, higher_order in zip(ngrams.ending_at, ngrams.ending_at[1:]):
            seen = np.flatnonzero((higher_order >= 0) & (counts[higher_order] > 0))
            ngram = higher_order[seen]
            history = lower_order[seen - 1]
            suffix = lower_order[seen]
            mass = counts[ngram] + backoff_mass[history] * probabilities[suffix]
            probabilities[ngram] = mass / (counts[history] + backoff_mass[history])
            self._failure_targets[ngram] = suffix

        targets = np.arange(self._root, dtype=np.int32)
        highest_order = ngrams.ending_at[-1][ngrams.ending_at[-1] >= 0]
        targets[highest_order] = self._failure_targets[highest_order]
        end_ngrams = ngrams.ending_at[:, ngrams.bounds[1:] - 1]
        targets[end_ngrams[end_ngrams >= 0]] = targets[end_ngrams[0, 0]]

        is_arc = counts > 0
        is_arc[ngrams.ending_at[0]] = True
        self._arcs = _KeyIndex(ngrams.keys[is_arc])
        self._arc_targets = targets[is_arc]
        self._arc_weights = np.log10(probabilities[is_arc])

    def walk(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens.

        The tokens are split into lanes for vectorised processing. A state depends only on the last `order - 1`
        tokens, so warming up each lane on that many tokens gives the same result as a single sequential pass.
        """
        warmup = self._order - 1
        starts = np.arange(math.ceil(len(tokens) / _LANE)) * _LANE
        states = np.full(len(starts), self._root)
        weights = [
            self._advance(states, tokens.take(starts + step, mode="wrap"))
            for step in range(-warmup, _LANE)
        ]
        return np.column_stack(weights[warmup:]).ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each lane's state by one token, following failure arcs until an arc matches. Return the weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs, found = self._arcs.find(
                _extend_history_keys(self._state_keys[states[pending]], tokens[pending])
            )
            matched = pending[found]
            arcs = arcs[found]
            pending = pending[~found]
            weights[matched] += self._arc_weights[arcs]
            states[matched] = self._arc_targets[arcs]
            weights[pending] += self._failure_weights[states[pending]]
            states[pending] = self._failure_targets[states[pending]]
        return weights


class _KeyIndex:
    """Indexes sorted hash keys by their leading bits, so a lookup takes a probe or two instead of a binary search."""

    def __init__(self, keys: np.ndarray) -> None:
        bits = len(keys).bit_length()
        self._keys = np.append(keys, ~np.uint64(0))
        self._shift = np.uint64(64 - bits)
        self._starts = bounds_of(
            np.bincount((keys >> self._shift).view(np.int64), minlength=1 << bits)
        )

    def find(self, lookup_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positions = self._starts[(lookup_keys >> self._shift).view(np.int64)]
        pending = np.flatnonzero(self._keys[positions] < lookup_keys)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._keys[positions[pending]] < lookup_keys[pending]]
        return positions, self._keys[positions] == lookup_keys


def _extend_history_keys(histories: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Return the hash key of each history extended by one token. The empty history has key 0."""
    return mix64(histories * GOLDEN_GAMMA + tokens) | _IN_TRAINING


def _extract_ngrams(rows: pa.RecordBatch, order: int) -> tuple[np.ndarray, ...]:
    """Return a block's tokens, document offsets, mask of valid n-gram end positions per order, and n-gram keys."""
    words = split_words(rows["text"])
    tokens = np.insert(words.keys, words.bounds[1:], _END_TOKEN)
    bounds = words.bounds + np.arange(len(words.bounds))
    has_ngram = (
        concat_ranges(np.ones(len(rows), np.int64), np.diff(bounds))
        >= np.arange(order)[:, None]
    )
    held_out_bits = np.repeat(numbers(rows["held_out"]) * _IN_TRAINING, np.diff(bounds))
    keys, occurrences = np.zeros_like(tokens), []
    for length in range(order):
        keys = _extend_history_keys(np.roll(keys, 1), tokens)
        occurrences.append((keys ^ held_out_bits)[has_ngram[length]])
    return tokens, bounds, has_ngram, np.concatenate(occurrences)


def _count_local_ngrams(rows: pa.RecordBatch, order: int) -> Columns:
    """Compute the same keys and counts as `NGrams`, using only a value sort."""
    occurrences = np.sort(_extract_ngrams(rows, order)[-1])
    keys = occurrences | _IN_TRAINING
    is_run_end = np.roll(mark_run_starts(keys), -1)
    return keys[is_run_end], np.diff(
        np.cumsum(occurrences & _IN_TRAINING, dtype=np.int32)[is_run_end],
        prepend=np.int32(0),
    )


def _count_in_other_blocks(keys: np.ndarray, counts: np.ndarray) -> Columns:
    """Return each n-gram's count in other blocks, whether any contains it, and whether one counts it as a follower."""
    unique_keys, key_indices = factorize_keys(keys)
    seen = np.flatnonzero(counts)
    owners = np.zeros(len(unique_keys), np.int64)
    owners[key_indices[seen]] = seen
    is_duplicate = (counts > 0) & (owners[key_indices] != np.arange(len(keys)))
    return (
        np.bincount(key_indices, counts).astype(np.int64)[key_indices] - counts,
        np.bincount(key_indices)[key_indices] > 1,
        is_duplicate,
    )


def _count_shared_history_followers(
    rows: pa.RecordBatch, replies: pa.Table, order: int
) -> dict:
    """Build a block of partial follower counts for the histories that this block shares with others.

    The followers of the empty history are the distinct training tokens, so their partial count is included too.
    """
    ngrams, (_, is_shared, is_duplicate) = NGrams(rows, order), unpack_responses(
        replies
    )
    followers, shared_histories = ngrams.followers(is_shared, is_duplicate)
    batch = pa.record_batch(
        {
            "key": ngrams.keys[shared_histories],
            "followers": followers[shared_histories].astype(np.int32),
        }
    )
    is_unigram = np.zeros(len(ngrams.keys), bool)
    is_unigram[ngrams.ending_at[0]] = True
    return {
        "block": rows["block"][:1],
        "payload": [
            zstandard.compress(
                b"".join([batch.schema.serialize(), batch.serialize()]), 1
            )
        ],
        "tokens": [ngrams.counts[is_unigram].sum()],
        "distinct_tokens": [
            np.count_nonzero(ngrams.counts[is_unigram & ~is_duplicate])
        ],
    }
