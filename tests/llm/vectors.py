"""Synthetic embeddings and brute-force reference implementations for vector search tests."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CLASHING_NAMES = (
    "vector",
    "score",
    "rank",
    "rows",
    "queries",
    "query_id",
    "bands",
    "row",
    "segments_2",
    "row_block",
)
INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]


def make_embeddings_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (vec_id, embedding[, label]) tuples, with extra columns to expose name collisions."""
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .coalesce(2)
        .withColumns({name: F.lit("extra") for name in CLASHING_NAMES})
    )


def get_valid_vectors(rows: list[tuple]) -> dict[int, tuple]:
    """Map each ID to its smallest quantised vector and that row's remaining fields, skipping invalid rows."""
    vectors_by_id = {}
    for vec_id, vector, *extra_fields in rows:
        if None not in (vec_id, vector, *extra_fields) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            row = [math.floor(256 * x) for x in vector], *extra_fields
            vectors_by_id[vec_id] = min(row, vectors_by_id.get(vec_id, row))
    return vectors_by_id


def rank_candidates(
    vector: list[int], candidates: dict[int, tuple]
) -> list[tuple[int, int]]:
    """Return (id, score) for all candidates, sorted by descending dot product with ties broken by ID."""
    scores = (
        (vec_id, sum(a * b for a, b in zip(vector, row[0])))
        for vec_id, row in candidates.items()
    )
    return sorted(scores, key=lambda pair: (-pair[1], pair[0]))


def brute_force_top_k(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    candidates = get_valid_vectors(rows)
    return sorted(
        (query_id, rank, *neighbor)
        for query_id, (vector,) in get_valid_vectors(queries).items()
        for rank, neighbor in enumerate(
            [
                pair
                for pair in rank_candidates(vector, candidates)
                if pair[0] != query_id
            ][:k],
            1,
        )
    )


def brute_force_negatives(
    rows: list[tuple], anchors: list[int], positives: int = 5, negatives: int = 5
) -> list[tuple]:
    vectors_by_id = get_valid_vectors(rows)
    triplets = []
    for anchor_id in set(anchors) & set(vectors_by_id):
        vector, label = vectors_by_id[anchor_id]
        neighbors = [
            pair
            for pair in rank_candidates(vector, vectors_by_id)
            if pair[0] != anchor_id
        ]
        for pos_id, pos_score in [
            pair for pair in neighbors if vectors_by_id[pair[0]][1] == label
        ][:positives]:
            hard_negatives = [
                pair
                for pair in neighbors
                if vectors_by_id[pair[0]][1] != label
                and 80 * pos_score <= 100 * pair[1] <= 100 * pos_score
            ]
            triplets += [
                (anchor_id, pos_id, rank, neg_id, pos_score, neg_score)
                for rank, (neg_id, neg_score) in enumerate(
                    hard_negatives[:negatives], 1
                )
            ]
    return sorted(triplets)
