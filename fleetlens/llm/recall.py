"""Recall measurement and beam width tuning for graph-based approximate nearest neighbour search.

At a fixed beam width, recall drops as the index grows, at a data-dependent rate. Ground truth for a bounded sample
of queries is therefore computed in one full scan, and the beam width is tuned on that sample's recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import numbers
from fleetlens.llm.cells import to_matrix
from fleetlens.llm.neighbours import (
    DEFAULT_BEAM_WIDTH,
    NeighbourGraph,
    exact_search,
    search,
    filter_valid_embeddings,
)
from fleetlens.operators.keyed import top_n_per_key
from fleetlens.scratch import ScratchStorage

# Floating-point tolerance: two computations of the same distance may differ by this factor.
_ROUNDING_FACTOR = 1 + 1e-9


class MeasuredSearch(NamedTuple):
    """Search results (`found`), the `beam` width used and the `recall` measured on the sample."""

    found: DataFrame
    beam: int | None
    recall: float


def search_to_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 10,
    least_recall: float = 0.92,
    sample_size: int = 200,
    beam: int = DEFAULT_BEAM_WIDTH,
    widest_beam: int = 32 * DEFAULT_BEAM_WIDTH,
) -> MeasuredSearch:
    """Run `search` for all queries, doubling `beam` until recall on `sample_size` of them reaches `least_recall`.

    If `widest_beam` misses the target, all queries fall back to exact search and the returned `beam` is None. Rows
    and queries are filtered as in `search`. Recall is 1 when there are no true neighbours.
    """
    scratch = ScratchStorage(queries.sparkSession, "recall")
    radii = scratch.store(compute_exact_radii(graph, queries, k, sample_size))
    sample = queries.join(
        F.broadcast(radii.select(F.col("query_id").alias("vec_id"))),
        "vec_id",
        "left_semi",
    )
    # If the query set is not much larger than the sample, tuning on all of it is cheaper than a separate final search.
    tuning_queries = sample if queries.count() > 4 * sample_size else queries
    results = scratch.store(search(graph, tuning_queries, k, beam))
    while (
        recall := compute_recall(results, radii)
    ) < least_recall and beam < widest_beam:
        beam = min(2 * max(beam, 2 * k), widest_beam)
        results = scratch.replace(results, search(graph, tuning_queries, k, beam))
    scratch.drop(radii)
    if recall < least_recall:
        all_rows = (
            graph.rows if graph.strays is None else graph.rows.union(graph.strays)
        )
        return MeasuredSearch(
            scratch.replace(results, exact_search(all_rows, queries, k)), None, 1.0
        )
    if tuning_queries is sample:
        results = scratch.replace(results, search(graph, queries, k, beam))
    return MeasuredSearch(results, beam, recall)


def compute_exact_radii(
    graph: NeighbourGraph, queries: DataFrame, k: int = 10, sample_size: int = 200
) -> DataFrame:
    """Compute by brute force the `radius` containing the `n_nearest` (at most `k`) rows of each sampled `query_id`.

    Sampling is deterministic, based on a hash of the ids. Ids with conflicting query vectors are excluded.
    """
    candidates = (
        filter_valid_embeddings(queries)
        .filter(F.size("vector") == graph.dimensions)
        .groupBy("vec_id")
    )
    candidates = candidates.agg(
        F.min("vector").alias("vector"), F.max("vector").alias("last")
    ).filter("vector = last")
    sample = (
        candidates.select("vec_id", "vector")
        .orderBy(F.xxhash64("vec_id"))
        .take(sample_size)
    )
    ids = np.array([row.vec_id for row in sample], np.int64)
    query_vectors = np.array([row.vector for row in sample], np.float64).reshape(
        len(ids), graph.dimensions
    )

    def compute_partition_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = np.full((len(ids), k), np.inf)
        for batch in batches:
            batch_top_k = _smallest_distances(
                query_vectors,
                to_matrix(batch["vector"]),
                ids[:, None] == numbers(batch["vec_id"]),
                k,
            )
            top_k = np.sort(np.hstack([top_k, batch_top_k]))[:, :k]
        query_indices, ranks = np.nonzero(top_k < np.inf)
        yield pa.record_batch(
            {"query_id": ids[query_indices], "distance": top_k[query_indices, ranks]}
        )

    distances = graph.rows.distinct().mapInArrow(
        compute_partition_top_k, "query_id long, distance double"
    )
    nearest = top_n_per_key(distances, ["query_id"], ["distance"], k, "place")
    return nearest.groupBy("query_id").agg(
        F.max("distance").alias("radius"), F.count("*").alias("n_nearest")
    )


def compute_recall(results: DataFrame, radii: DataFrame) -> float:
    """Return the fraction of the sample's true neighbours in `results`. Rows tied on distance are interchangeable."""
    hits = results.join(F.broadcast(radii), "query_id").filter(
        F.col("score") <= F.col("radius") * _ROUNDING_FACTOR
    )
    n_expected = radii.agg(F.sum("n_nearest")).first()[0]
    return hits.count() / n_expected if n_expected else 1.0


def _smallest_distances(
    queries: np.ndarray, vectors: np.ndarray, is_self_match: np.ndarray, k: int
) -> np.ndarray:
    """Select each query's `k` nearest vectors with one matrix product, then compute their distances directly."""
    centroid = vectors.mean(axis=0, dtype=np.float64)
    centred = vectors - centroid
    scores = np.where(
        is_self_match,
        np.inf,
        np.square(centred).sum(axis=1) - 2 * (queries - centroid) @ centred.T,
    )
    nearest_indices = np.argpartition(scores, min(k, len(vectors)) - 1)[:, :k]
    distances = np.linalg.norm(vectors[nearest_indices] - queries[:, None], axis=2)
    return np.where(
        np.take_along_axis(is_self_match, nearest_indices, axis=1), np.inf, distances
    )
