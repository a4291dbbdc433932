import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlens.llm.neighbours import build_graph, search
from fleetlens.llm.recall import search_to_recall, compute_exact_radii


def make_embeddings_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    table = pa.table(
        [[row[0] for row in rows], [row[1] for row in rows]], schema=schema
    )
    return spark.createDataFrame(table).withColumns(
        {name: F.lit("extra") for name in ("vector", "node", "query")}
    )


def test_recall_against_brute_force_with_dense_cluster(spark):
    rng = np.random.default_rng(0)
    points = np.vstack(
        [rng.normal(size=(2000, 12)), 1 + rng.normal(size=(1000, 12)) / 100]
    ).astype(np.float32)
    unindexed_points = rng.normal(size=(20, 12)).astype(np.float32)
    queries = [*list(enumerate(points))[::50], *enumerate(unindexed_points, 5000)]
    graph = build_graph(make_embeddings_df(spark, list(enumerate(points))), degree=16)
    result = (
        search(graph, make_embeddings_df(spark, queries), beam=30)
        .orderBy("rank")
        .collect()
    )

    hits = 0
    for query_id, vector in queries:
        distances = np.linalg.norm(points.astype(float) - vector, axis=1)
        rows = [row for row in result if row.query_id == query_id]
        assert [row.rank for row in rows] == list(range(1, 11))
        assert [row.score for row in rows] == pytest.approx(
            sorted(distances[row.vec_id] for row in rows), rel=1e-12
        )
        hits += len(
            {row.vec_id for row in rows}
            & set([vec_id for vec_id in distances.argsort() if vec_id != query_id][:10])
        )
    assert hits >= 0.95 * 10 * len(queries)


def test_beam_width_increases_until_target_recall_is_met(spark):
    points = np.random.default_rng(1).normal(size=(1500, 40)).astype(np.float32)
    embeddings_df = make_embeddings_df(spark, list(enumerate(points)))
    graph = build_graph(embeddings_df, degree=8, max_passes=1)
    queries_df = embeddings_df.filter("vec_id % 25 = 0")
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, len(points), 25)
        for vec_id in np.linalg.norm(
            points.astype(float) - points[query_id], axis=1
        ).argsort()[1:11]
    }

    def compute_recall(result):
        return len(
            ground_truth
            & {(row.query_id, row.vec_id) for row in result.found.collect()}
        ) / len(ground_truth)

    baseline = search_to_recall(graph, queries_df, least_recall=0, beam=30)
    widened = search_to_recall(
        graph, queries_df, least_recall=baseline.recall + 0.02, beam=30
    )
    assert baseline.recall == compute_recall(baseline) < 0.92
    assert (
        widened.beam > 30
        and widened.recall == compute_recall(widened) >= baseline.recall + 0.02
    )

    capped = search_to_recall(graph, queries_df, beam=30, widest_beam=30)
    assert capped.beam is None and capped.recall == compute_recall(capped) == 1
    sample_tuned = search_to_recall(
        graph, queries_df, least_recall=0, sample_size=10, beam=30
    )
    assert compute_recall(sample_tuned) == baseline.recall


def test_handles_ties_duplicates_and_invalid_rows(spark):
    rows = [(vec_id, [1.0, 1.0]) for vec_id in range(100, 140)]
    rows += [
        (1, [5.0, 0.0]),
        (3, [5.0, 1.0]),
        (2, [5.0, -1.0]),
        (2, [5.0, -1.0]),
        (None, [5.0, 0.1]),
    ]
    rows += [
        (10, None),
        (11, [0.0, 0.0]),
        (12, [5.0, None]),
        (13, [math.nan, 1.0]),
        (14, [math.inf, 1.0]),
        (15, [5.0]),
    ]
    embeddings_df = make_embeddings_df(spark, [*rows, (16, [])])
    graph = build_graph(embeddings_df)

    neighbours = {}
    for row in search(graph, embeddings_df, k=4).orderBy("rank").collect():
        neighbours.setdefault(row.query_id, []).append(row.vec_id)
    assert set(neighbours) == {1, 2, 3, *range(100, 140)}
    assert (neighbours[1], neighbours[2], neighbours[101]) == (
        [2, 3, 100, 101],
        [1, 3, 100, 101],
        [100, 102, 103, 104],
    )
    assert search(graph, embeddings_df.filter("vec_id = 1"), k=100).count() == 42
    radii = {
        row.query_id: (row.radius, row.n_nearest)
        for row in compute_exact_radii(graph, embeddings_df, k=2).collect()
    }
    assert radii == {
        1: (1, 2),
        2: (2, 2),
        3: (2, 2),
        **dict.fromkeys(range(100, 140), (0, 2)),
    }


def test_search_only_matches_vectors_of_same_dimension(spark):
    rows = [(vec_id, [1.0, float(vec_id)]) for vec_id in range(5)]
    rows += [
        (10, [3.0]),
        (11, [4.0]),
        (12, [2.0]),
        (13, [2.0]),
        (20, [1.0, 1.0, 1.0]),
        (21, [1.0, 1.0, 3.0]),
    ]
    embeddings_df = make_embeddings_df(spark, [*rows, rows[-1], (30, [1.0] * 9)])
    result_df = search(
        build_graph(embeddings_df), embeddings_df.filter("vec_id % 10 = 0"), k=2
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 1),
        (0, 2, 2, 2),
        (10, 1, 11, 1),
        (10, 2, 12, 1),
        (20, 1, 21, 2),
    ]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(1, [2.0]), (2, [2.0])], [(1, 1, 2, 0), (2, 1, 1, 0)])],
)
def test_handles_empty_and_single_node_graphs(spark, rows, expected):
    embeddings_df = make_embeddings_df(spark, rows)
    result = search_to_recall(build_graph(embeddings_df), embeddings_df)
    assert (sorted(result.found.collect()), result.recall) == (expected, 1)
