import numpy as np
import pytest

from fleetlens.llm.tiles import BLOCK_VALUES_CONF, Tiles
from fleetlens.llm.top_k import top_k
from tests.llm.vectors import INVALID_VECTORS, make_embeddings_df, brute_force_top_k


def assert_matches_brute_force(spark, rows, queries, k, **options):
    result_df = top_k(
        make_embeddings_df(spark, rows),
        make_embeddings_df(spark, queries),
        k,
        **options
    )
    assert sorted(result_df.collect()) == brute_force_top_k(rows, queries, k)


@pytest.mark.parametrize(("lists", "block_rows"), [(2, 100), (3, 10)])
def test_ties_duplicates_and_edge_cases_match_brute_force(
    spark, configure, lists, block_rows
):
    configure(BLOCK_VALUES_CONF, 64 * block_rows)
    rng = np.random.default_rng(lists)
    rows = list(enumerate((rng.integers(-2, 3, (300, 6)) / 256).tolist()))
    rows += [(1000 + i, [0.01, 0.01, 0.0, 0.0, -0.01, 0.0]) for i in range(150)]
    rows += [
        (2000, []),
        (2001, [0.0] * 6),
        (2002, [0.02]),
        (2003, [-0.001] * 40),
        (None, [9.0]),
        rows[0],
        (1, [-1.0]),
    ]
    rows += list(enumerate(INVALID_VECTORS, 3000))
    assert_matches_brute_force(
        spark, rows, [*rows[::9], *rows[-11:], (-5, [-3.0, 2.0])], 4, lists=lists
    )


def test_block_scans_emit_few_rows_with_dense_cluster_and_zero_vector_queries(
    spark, monkeypatch
):
    original_scan, emitted_counts = Tiles.scan, []
    monkeypatch.setattr(
        Tiles,
        "scan",
        lambda *args: emitted_counts.append(original_scan(*args).count())
        or original_scan(*args),
    )
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3000, 16))
    points[2000:] = points[0] + points[2000:] / 50
    rows = list(enumerate(points.tolist()))
    queries = [*rows[::100], *((9000 + i, [0.0] * 16) for i in range(10))]
    assert_matches_brute_force(spark, rows, queries, 5)
    assert len(emitted_counts) == 4 and max(
        sum(emitted_counts[:2]), sum(emitted_counts[2:])
    ) < 0.04 * len(rows) * len(queries)


def test_finds_best_match_that_ranks_first_in_no_list_and_is_seen_in_only_one(spark):
    skewed_vectors = [
        [high / 256, (10 - high) / 256][::step]
        for high in range(100, 300)
        for step in (1, -1)
    ]
    rows = [
        *enumerate(skewed_vectors),
        (500, [40 / 256, 2 / 256]),
        (501, [15 / 256, 15 / 256]),
    ]
    queries = [(-1, [1 / 256, 1 / 256])]
    assert brute_force_top_k(rows, queries, 2) == [(-1, 1, 500, 42), (-1, 2, 501, 30)]
    assert_matches_brute_force(spark, rows, queries, 2)


def test_scores_are_exact_beyond_double_precision_and_k_may_exceed_row_count(spark):
    rows = [(vec_id, [2.0**21 + vec_id / 256, 1 / 256]) for vec_id in range(4)]
    assert_matches_brute_force(spark, rows, rows, 5)


@pytest.mark.parametrize(
    ("rows", "queries"),
    [([], [(1, [1.0])]), ([(1, [1.0])], []), ([(1, [1.0])], [(1, [1.0])])],
)
def test_empty_input_or_self_match_returns_no_rows(spark, rows, queries):
    assert (
        top_k(
            make_embeddings_df(spark, rows), make_embeddings_df(spark, queries)
        ).collect()
        == []
    )
