"""Partition vectors into k-means cells so that nearest neighbours are co-located in one task.

Centroids are fitted on a bounded sample, then every row is assigned. Cells only control partitioning: oversized cells
are split by a hash of the ids, so group size stays bounded regardless of skew in the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import bounds_of, to_list_array, flatten_lists
from fleetlens.scratch import ScratchStorage

_SAMPLES_PER_CENTROID = 16
_KMEANS_ITERATIONS = 4
_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class KMeansCells:
    """Materialized `nodes` with their `vector` and assigned `cells`, nearest first.

    For each cell, `sizes` counts all assigned nodes and `home_sizes` counts those for which it is the nearest cell.
    """

    nodes: DataFrame
    sizes: np.ndarray
    home_sizes: np.ndarray

    @classmethod
    def of(
        cls,
        nodes: DataFrame,
        node_count: int,
        count: int,
        probes: int,
        sample_size: int,
        scratch: ScratchStorage,
    ) -> KMeansCells:
        """Assign each node to its `probes` nearest of up to `count` k-means cells. Vectors must be of equal length."""
        count = max(min(count, sample_size // _SAMPLES_PER_CENTROID, node_count), 1)
        sample_limit = count * _SAMPLES_PER_CENTROID
        vector_hash = F.xxhash64("vector")
        sample = (
            nodes.filter(
                F.pmod(vector_hash, F.lit(max(node_count, 1))) < 4 * sample_limit
            )
            .orderBy(vector_hash)
            .limit(sample_limit)
        )
        centroids = (
            _fit_centroids(to_matrix(sample.toArrow()["vector"]), count)
            if node_count
            else None
        )

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = find_nearest_indices(
                    to_matrix(batch["vector"]), centroids, probes
                )
                yield batch.append_column(
                    "cells",
                    to_list_array(
                        cells.ravel(), bounds_of(np.full(len(cells), cells.shape[1]))
                    ),
                )

        schema = f"node long, vector {nodes.schema['vector'].dataType.simpleString()}, cells array<long>"
        assigned = scratch.store(
            nodes.select("node", "vector").mapInArrow(assign_cells, schema)
        )
        assignments = assigned.select(F.posexplode("cells").alias("choice", "cell"))
        sizes = np.zeros((2, count), np.int64)
        for cell, *counts in (
            assignments.groupBy("cell")
            .agg(F.count("*"), F.count_if(F.col("choice") == 0))
            .collect()
        ):
            sizes[:, cell] = counts
        return cls(assigned, *sizes)

    def pieces(self, max_block_size: int) -> tuple[DataFrame, int]:
        """Split cells into blocks of up to roughly `max_block_size` nodes.

        Returns one row of `node`, `vector` and `block` per cell assignment, and the number of blocks.
        """
        blocks_per_cell = -(-self.sizes // max_block_size)
        assignments = self.nodes.select(
            "node", "vector", F.explode("cells").alias("cell")
        )
        return self._placed(assignments, blocks_per_cell).withColumnRenamed(
            "place", "block"
        ), max(int(blocks_per_cell.sum()), 1)

    def homes(self, block_count: int) -> DataFrame:
        """Assign each `node` to one `block`, balancing block sizes and keeping each cell in as few blocks as possible."""
        assignments = self.nodes.select("node", F.col("cells")[0].alias("cell"))
        block_size = max(-(-int(self.home_sizes.sum()) // block_count), 1)
        return self._placed(assignments, self.home_sizes).select(
            "node", F.floor(F.col("place") / block_size).alias("block")
        )

    def _placed(self, assignments: DataFrame, counts: np.ndarray) -> DataFrame:
        """Allocate `counts[cell]` consecutive buckets per cell and hash each node into one, as column `place`."""
        bucket_ranges = pa.table(
            {
                "cell": np.arange(len(counts)),
                "first": np.cumsum(counts) - counts,
                "count": counts,
            }
        )
        bucket = F.col("first") + F.pmod(F.xxhash64("node", "cell"), F.col("count"))
        joined = assignments.join(
            F.broadcast(assignments.sparkSession.createDataFrame(bucket_ranges)), "cell"
        )
        return joined.withColumn("place", bucket).drop(*bucket_ranges.column_names)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return flatten_lists(vectors)[0].reshape(len(vectors), -1)


def find_nearest_indices(
    queries: np.ndarray, vectors: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of up to `count` nearest `vectors` for each query, nearest first."""
    # Mean-centring preserves the precision of small distances in clusters far from the origin.
    mean = vectors.mean(axis=0, dtype=np.float64)
    count = min(count, len(vectors))
    results = []
    centred = vectors - mean
    half_sq_norms = np.square(centred).sum(axis=1) / 2
    for start in range(0, len(queries), _ROWS_PER_BATCH):
        distance_scores = (
            half_sq_norms
            - (queries[start : start + _ROWS_PER_BATCH] - mean) @ centred.T
        )
        top_k = np.argpartition(distance_scores, count - 1)[:, :count]
        results.append(
            np.take_along_axis(
                top_k, np.take_along_axis(distance_scores, top_k, 1).argsort(), 1
            )
        )
    return np.vstack(results)


def _fit_centroids(sample: np.ndarray, count: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialized with the first `count` vectors. Empty clusters keep their centroid."""
    centroids = sample[:count].astype(np.float64)
    for _ in range(_KMEANS_ITERATIONS):
        cells = find_nearest_indices(sample, centroids, 1).ravel()
        sums = np.zeros_like(centroids)
        np.add.at(sums, cells, sample)
        sizes = np.bincount(cells, minlength=len(centroids))[:, None]
        np.divide(sums, sizes, out=centroids, where=sizes > 0)
    return centroids
