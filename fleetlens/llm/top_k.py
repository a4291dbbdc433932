"""Exact top-k search by inner product, with the three-phase uniform threshold algorithm (Cao and Wang, 2004).

Vector components are sharded round-robin across a few separately stored lists, so no search task holds a full vector.
For a query, each list gives every row a partial score, and a row's score is their sum. No list is collected in full:

1. Every block emits the top entries of its lists. Partial scores can be negative, so their sums are not lower bounds,
   and the top candidates are scored exactly instead. The k-th best exact score is a safe cutoff.
2. The cutoff is sent to all blocks. A row that reaches it must score at least `cutoff / lists` in some list, so only
   entries at or above that threshold are needed. Rows seen in all lists raise the cutoff; the rest get an upper bound.
3. Missing partial scores are looked up only for rows whose upper bound reaches the raised cutoff.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import numbers
from fleetlens.llm.tiles import Tiles, to_exact_matrices, quantise_embeddings
from fleetlens.operators.keyed import broadcast_if_small, top_n_per_key
from fleetlens.scratch import ScratchStorage
from fleetlens.session import store

_PAIR_KEYS = ["query_id", "vec_id"]
_ENTRIES_SCHEMA = "query_id long, vec_id long, score long"
# The top `_HEAD_DEPTH * k` entries of each list are scored exactly. Larger values raise the cutoff and prune more.
_HEAD_DEPTH = 32
_SELF_MATCH_SCORE = np.iinfo(np.int64).min
_ROUNDING_FACTOR = 1 + 1e-9


def top_k(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: float = 256,
    lists: int = 2,
) -> DataFrame:
    """Return up to `k` rows with the highest inner product for each query, excluding self-matches.

    Both inputs need `vec_id` and `embedding`; other columns are ignored regardless of name. Each component x is
    quantised to `floor(scale * x)`, so scores are exact integers. Returns `query_id`, 1-based `rank`, `vec_id` and
    `score`, with ties broken by the smaller id. Rows with a null id or vector, or a null or non-finite component, are
    dropped. Duplicate ids keep their smallest vector. Vectors may have any length; shorter ones, including empty ones,
    are zero-padded. The result is empty if either input is empty.
    """
    if k < 1 or not 1 <= lists <= 30:
        raise ValueError("k must be positive, and lists from 1 to 30")
    scratch = ScratchStorage(embeddings.sparkSession, "top-k")
    query_vectors = scratch.store(quantise_embeddings(queries, scale))
    # Among rows with identical vectors, only the lowest ids can appear in any query's top k.
    rows = scratch.store(
        top_n_per_key(
            quantise_embeddings(embeddings, scale),
            ["vector"],
            ["vec_id"],
            k + 1,
            "copy",
        ).drop("copy")
    )
    shards = [
        Tiles.of(
            _select_list_components(query_vectors, list_index, lists),
            _select_list_components(rows, list_index, lists),
            scratch,
        )
        for list_index in range(lists)
    ]

    local_top_scores = (
        shard.scan(partial(_top_partial_scores, k=k), _ENTRIES_SCHEMA)
        for shard in shards
    )
    candidates = scratch.store(
        _union(_top_k_per_query(scores, _HEAD_DEPTH * k) for scores in local_top_scores)
        .select(*_PAIR_KEYS)
        .distinct()
    )
    phase1_top_k = scratch.store(
        _top_k_per_query(
            _sum_partial_scores(shard.inner_products(candidates) for shard in shards), k
        )
    )

    queries_with_cutoffs = query_vectors.join(
        _get_cutoffs(phase1_top_k, k).withColumnRenamed("query_id", "vec_id"), "vec_id"
    )
    entries = _union(
        shard.asking(_select_list_components(queries_with_cutoffs, list_index, lists))
        .scan(
            partial(_filter_partial_scores, lists=lists),
            f"{_ENTRIES_SCHEMA}, share long",
        )
        .withColumn("list_bit", F.lit(1 << list_index))
        for list_index, shard in enumerate(shards)
    )
    partial_sums = scratch.store(
        entries.groupBy(*_PAIR_KEYS).agg(
            F.sum("score").alias("score"),
            F.bit_or("list_bit").alias("seen_in"),
            (F.sum("score") + (lists - F.count("*")) * (F.max("share") - 1)).alias(
                "at_most"
            ),
        )
    )
    is_complete = F.bit_count("seen_in") == lists
    complete_scores = partial_sums.filter(is_complete).select(*_PAIR_KEYS, "score")
    phase2_top_k = scratch.store(
        _top_k_per_query(complete_scores.union(phase1_top_k.drop("rank")).distinct(), k)
    )

    required_score = F.col("cutoff") + (F.col("vec_id") > F.col("cutoff_id")).cast(
        "long"
    )
    unresolved = (
        partial_sums.filter(~is_complete)
        .join(_get_cutoffs(phase2_top_k, k), "query_id")
        .filter(F.col("at_most") >= required_score)
    )
    missing_scores = (
        shard.inner_products(
            unresolved.filter(F.getbit("seen_in", F.lit(list_index)) == 0)
        )
        for list_index, shard in enumerate(shards)
    )
    resolved = _sum_partial_scores(
        [unresolved.select(*_PAIR_KEYS, "score"), *missing_scores]
    )
    final_top_k = store(
        _top_k_per_query(resolved.union(phase2_top_k.drop("rank")).distinct(), k),
        "top-k",
    )
    scratch.clear()
    return final_top_k.select("query_id", "rank", "vec_id", "score")


def _select_list_components(
    vectors: DataFrame, list_index: int, lists: int
) -> DataFrame:
    """Keep only one list's components in `vector`, and add the L2 norm of the remaining components as `rest`."""

    def select_components(in_list: bool) -> Column:
        return F.filter(
            "vector", lambda _, index: (index % lists == list_index) == in_list
        )

    sum_of_squares = F.aggregate(
        select_components(False), F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return vectors.withColumns(
        {"vector": select_components(True), "rest": F.sqrt(sum_of_squares)}
    )


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def _sum_partial_scores(partial_scores: Iterable[DataFrame]) -> DataFrame:
    return (
        _union(partial_scores).groupBy(*_PAIR_KEYS).agg(F.sum("score").alias("score"))
    )


def _top_k_per_query(scores: DataFrame, k: int) -> DataFrame:
    return top_n_per_key(scores, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")


def _get_cutoffs(ranked: DataFrame, k: int) -> DataFrame:
    """Return each query's k-th score and id. Queries with fewer than `k` rows are complete and need no cutoff."""
    kth_results = ranked.filter(F.col("rank") == k).select(
        "query_id", "score", "vec_id"
    )
    return broadcast_if_small(kth_results.toDF("query_id", "cutoff", "cutoff_id"))


def _compute_partial_scores(queries: pa.Table, rows: pa.Table) -> np.ndarray:
    query_matrix, row_matrix = to_exact_matrices(queries, rows)
    scores = (query_matrix @ row_matrix.T).astype(np.int64)
    scores[numbers(queries["vec_id"])[:, None] == numbers(rows["vec_id"])] = (
        _SELF_MATCH_SCORE
    )
    return scores


def _top_partial_scores(queries: pa.Table, rows: pa.Table, k: int) -> Iterator[dict]:
    """Yield the `k` highest partial scores for each query."""
    scores = _compute_partial_scores(queries, rows)
    k = min(k, len(rows))
    kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
    is_above = scores > kth_score
    is_tied = (scores == kth_score) & (kth_score != _SELF_MATCH_SCORE)
    within_tie_limit = is_tied.cumsum(axis=1, dtype=np.int32) <= k - is_above.sum(
        axis=1, keepdims=True
    )
    yield _build_entries(
        queries, rows, scores, *np.nonzero(is_above | is_tied & within_tie_limit)
    )


def _filter_partial_scores(
    queries: pa.Table, rows: pa.Table, lists: int
) -> Iterator[dict]:
    """Yield partial scores that reach the per-list threshold, `share`. Ids above `cutoff_id` must exceed the cutoff."""
    required_scores = numbers(queries["cutoff"])[:, None] + (
        numbers(rows["vec_id"]) > numbers(queries["cutoff_id"])[:, None]
    )
    scores = _compute_partial_scores(queries, rows)
    thresholds = -(-required_scores // lists)
    query_idx, row_idx = np.nonzero(scores >= thresholds)
    # The other lists add at most the product of these norms (Cauchy-Schwarz), which prunes clusters of near-duplicates.
    max_remaining = (
        numbers(queries["rest"])[query_idx]
        * numbers(rows["rest"])[row_idx]
        * _ROUNDING_FACTOR
    )
    can_reach_cutoff = (
        max_remaining
        >= required_scores[query_idx, row_idx] - scores[query_idx, row_idx]
    )
    query_idx = query_idx[can_reach_cutoff]
    row_idx = row_idx[can_reach_cutoff]
    yield _build_entries(queries, rows, scores, query_idx, row_idx) | {
        "share": thresholds[query_idx, row_idx]
    }


def _build_entries(
    queries: pa.Table,
    rows: pa.Table,
    scores: np.ndarray,
    query_idx: np.ndarray,
    row_idx: np.ndarray,
) -> dict:
    return {
        "query_id": queries["vec_id"].take(query_idx),
        "vec_id": rows["vec_id"].take(row_idx),
        "score": scores[query_idx, row_idx],
    }
