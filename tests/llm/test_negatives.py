import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm import negatives
from fleetlens.llm.negatives import (
    SegmentBounds,
    best_in_bands,
    mine_hard_negatives,
    compute_segment_stats,
)
from fleetlens.llm.tiles import BLOCK_VALUES_CONF
from tests.llm.vectors import INVALID_VECTORS, make_embeddings_df, brute_force_negatives

LENGTHS = (8, 4, 2, 1)


def block(vectors, **columns):
    vectors = pa.array(vectors, pa.list_(pa.int64()))
    segment_stats = {
        f"segments_{length}": compute_segment_stats(vectors, length)
        for length in LENGTHS
    }
    return pa.table({"vector": vectors, **segment_stats, **columns})


@pytest.mark.parametrize(("spread", "block_rows"), [(3, 1000), (300, 12)])
def test_matches_brute_force_with_ties_label_skew_and_edge_cases(
    spark, configure, spread, block_rows
):
    configure(BLOCK_VALUES_CONF, 64 * block_rows)
    rng = np.random.default_rng(spread)
    vectors = (rng.integers(-spread, spread + 1, (900, 11)) / 256).tolist()
    rows = [
        (vec_id, vector, min(vec_id % 9, 5)) for vec_id, vector in enumerate(vectors)
    ]
    rows += [(1000 + i, vectors[0], i % 2) for i in range(300)]
    rows += [
        (2000, [], 1),
        (2001, [0.0] * 11, 2),
        (2002, [0.5], 3),
        (2003, [0.01] * 70, 4),
        (2004, vectors[1], None),
    ]
    rows += [
        (2005, [1.0], 77),
        (2006, [-1.0], 77),
        (2007, [1.0], 78),
        (None, [1.0], 1),
        rows[0],
        (1, [-9.0], 2),
    ]
    rows += [(vec_id, vector, 1) for vec_id, vector in enumerate(INVALID_VECTORS, 3000)]
    anchor_ids = [*range(0, 1300, 25), 0, 1, *range(2000, 2008), 3000, 3001, 9999, None]
    result_df = mine_hard_negatives(
        make_embeddings_df(spark, rows),
        make_embeddings_df(spark, [(vec_id,) for vec_id in anchor_ids]),
        3,
        4,
    )
    assert (
        sorted(result_df.collect())
        == brute_force_negatives(rows, anchor_ids, 3, 4)
        != []
    )


def test_score_band_bounds_are_inclusive(spark):
    scores = {1: (1, 0), 2: (100, 0), 3: (101, 1), 4: (100, 1), 5: (80, 2), 6: (79, 2)}
    embeddings_df = make_embeddings_df(
        spark,
        [(vec_id, [score / 256], label) for vec_id, (score, label) in scores.items()],
    )
    result_df = mine_hard_negatives(embeddings_df, embeddings_df.filter("vec_id = 1"))
    assert sorted(result_df.collect()) == [
        (1, 2, 1, 4, 100, 100),
        (1, 2, 2, 5, 100, 80),
    ]


def test_handles_empty_input(spark):
    assert (
        mine_hard_negatives(
            make_embeddings_df(spark, []), make_embeddings_df(spark, [(1,)])
        ).collect()
        == []
    )


@settings(max_examples=200)
@given(*[st.lists(st.integers(-300, 300), max_size=20)] * 2)
def test_bounds_converge_monotonically_to_exact_score(left, right):
    indices = np.zeros(1, np.int64)
    score = sum(a * b for a, b in zip(left, right))
    bounds_by_level = [
        SegmentBounds(block([left]), block([right]), length).of(
            indices, indices, slice(0, 1)
        )
        for length in LENGTHS
    ]
    lower_bounds, upper_bounds = np.hstack(bounds_by_level)
    assert (np.diff(lower_bounds) > -1e-6).all() and (
        np.diff(upper_bounds) < 1e-6
    ).all()
    assert lower_bounds[-1] == upper_bounds[-1] == score


def test_bounds_prune_most_candidates_for_smooth_vectors(monkeypatch):
    original_offer = negatives._TopKPerBand.offer
    scored_counts = []
    monkeypatch.setattr(
        negatives._TopKPerBand,
        "offer",
        lambda *args: scored_counts.append(len(args[1])) or original_offer(*args),
    )
    vectors = np.random.default_rng(0).integers(-9, 10, (4000, 32)).cumsum(axis=1)
    candidates = block(vectors.tolist(), vec_id=np.arange(4000), label=["a"] * 4000)
    anchors = candidates[:20].append_column(
        "bands", pa.array([[{"name": 0, "low": -(10**9), "high": 10**9}]] * 20)
    )
    [result] = best_in_bands(anchors, candidates, 1, True, LENGTHS[:-1])
    scores = vectors[:20] @ vectors.T - 10**9 * np.eye(20, 4000)
    assert result["vec_id"].tolist() == scores.argmax(axis=1).tolist()
    assert sum(scored_counts) < 0.03 * scores.size
