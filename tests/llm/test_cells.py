from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fleetlens.llm.cells import KMeansCells, find_nearest_indices
from fleetlens.scratch import ScratchStorage

CLUSTERS, MEMBERS = 6, 200


@pytest.fixture(scope="module")
def nodes(spark):
    rng = np.random.default_rng(0)
    points = np.repeat(100 * np.eye(CLUSTERS), MEMBERS, axis=0) + rng.normal(
        size=(CLUSTERS * MEMBERS, CLUSTERS)
    )
    return spark.createDataFrame(
        pa.table({"node": np.arange(len(points)), "vector": list(points)})
    )


def test_nearest_indices_match_brute_force_far_from_origin():
    vectors = 1e6 + np.random.default_rng(0).normal(size=(700, 5)) / 1000
    expected = np.linalg.norm(vectors[:, None] - vectors, axis=2).argsort()
    assert (find_nearest_indices(vectors, vectors, 7) == expected[:, :7]).all()
    assert find_nearest_indices(vectors, vectors[:3], 7).shape == (700, 3)


def test_nodes_are_assigned_once_per_probe_without_mixing_clusters(spark, nodes):
    cells = KMeansCells.of(
        nodes,
        CLUSTERS * MEMBERS,
        count=48,
        probes=2,
        sample_size=1000,
        scratch=ScratchStorage(spark, "test"),
    )
    assignments = cells.pieces(MEMBERS)[0].collect()
    assert Counter(row.node for row in assignments) == dict.fromkeys(
        range(CLUSTERS * MEMBERS), 2
    )
    assert len({(row.block, row.node // MEMBERS) for row in assignments}) == len(
        {row.block for row in assignments}
    )


def test_single_oversized_cell_is_partitioned_evenly(spark, nodes):
    cells = KMeansCells.of(
        nodes,
        CLUSTERS * MEMBERS,
        count=48,
        probes=2,
        sample_size=16,
        scratch=ScratchStorage(spark, "test"),
    )
    partitioned_df, block_count = cells.pieces(MEMBERS)
    assert (len(cells.sizes), block_count) == (1, CLUSTERS)
    for assignments_df in (partitioned_df, cells.homes(CLUSTERS)):
        block_sizes = Counter(row.block for row in assignments_df.collect())
        assert (
            set(block_sizes) == set(range(CLUSTERS))
            and block_sizes.total() == CLUSTERS * MEMBERS
        )
        assert max(block_sizes.values()) < 1.3 * MEMBERS
