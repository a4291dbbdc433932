"""Graph algorithms implemented as iterative joins that converge in a logarithmic number of iterations.

Each iteration replaces the previous checkpoint in shared storage, which truncates lineage and survives executor loss.
Walks use sort-merge joins: once stored, they look small enough to broadcast, which would send all of them through the
driver on every iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.keyed import join_summary
from fleetlens.scratch import ScratchStorage


def find_roots(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Follow `node` -> `target` edges from each node to its root, a node with no outgoing edge.

    Each node must have at most one outgoing edge per group. Adds `root` and the number of `hops` to it;
    both are null for nodes on or leading into a cycle. Uses pointer jumping: each iteration doubles the
    distance covered, and nodes that have reached their root are not advanced again.
    """
    first_hop = {
        "root": F.col("target"),
        "hops": F.lit(1).cast("long"),
        "arrived": F.lit(False),
    }
    scratch = ScratchStorage(edges.sparkSession, "walks")
    walks = scratch.store(edges.withColumns(first_hop))
    active_count = walks.count()
    while active_count:
        successors = walks.select(
            *group_keys,
            F.col("node").alias("root"),
            F.struct("root", "hops", "arrived").alias("ahead"),
        )
        extended_walks = (
            walks.filter(~F.col("arrived"))
            .join(successors.hint("merge"), [*group_keys, "root"], "left")
            .withColumns(
                {
                    "root": F.coalesce("ahead.root", "root"),
                    "hops": F.col("hops") + F.coalesce("ahead.hops", F.lit(0)),
                    "arrived": F.coalesce("ahead.arrived", F.lit(True)),
                }
            )
        )
        walks = scratch.replace(
            walks, walks.filter("arrived").unionByName(extended_walks.drop("ahead"))
        )
        remaining_count = walks.filter(~F.col("arrived")).count()
        # The unresolved node closest to a root always resolves, so no progress means no remaining node has a root.
        if remaining_count == active_count:
            break
        active_count = remaining_count
    return walks.withColumns(
        {name: F.when(F.col("arrived"), F.col(name)) for name in ("root", "hops")}
    ).drop("arrived")


def find_cycles(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Find the nodes that are on or lead into a cycle of `node` -> `target` edges.

    Each node must have at most one outgoing edge per group. `cycle` is the lowest node of the cycle reached.
    `hops_to_lowest` is the distance to that node for cycle members, and null for nodes that only lead into the cycle.
    """
    max_edge_count = (
        edges.groupBy(*group_keys).count().agg(F.max("count")).first()[0] or 0
    )
    walks = edges.select(
        *group_keys,
        "node",
        "target",
        F.col("node").alias("lowest"),
        F.lit(0).cast("long").alias("offset"),
    )

    # A walk longer than the edge count has traversed its entire cycle. The inner join drops walks that terminate.
    scratch = ScratchStorage(edges.sparkSession, "walks")
    walk_length = 1
    while walk_length <= max_edge_count and not walks.isEmpty():
        successors = walks.select(
            *group_keys,
            F.col("node").alias("target"),
            F.struct("target", "lowest", "offset").alias("ahead"),
        )
        has_new_min = F.col("ahead.lowest") < F.col("lowest")
        extended_walks = walks.join(
            successors.hint("merge"), [*group_keys, "target"]
        ).select(
            *group_keys,
            "node",
            "ahead.target",
            F.least("lowest", "ahead.lowest").alias("lowest"),
            F.when(has_new_min, F.col("ahead.offset") + walk_length)
            .otherwise(F.col("offset"))
            .alias("offset"),
        )
        walks = (
            scratch.store(extended_walks)
            if walk_length == 1
            else scratch.replace(walks, extended_walks)
        )
        walk_length *= 2

    cycle_nodes = walks.select(*group_keys, F.col("target").alias("node")).distinct()
    cycle_walks = walks.join(cycle_nodes, [*group_keys, "node"], "left_semi")
    cycle_ids = cycle_walks.select(
        *group_keys, F.col("node").alias("target"), F.col("lowest").alias("cycle")
    )
    distances = cycle_walks.select(
        *group_keys, "node", F.col("offset").alias("hops_to_lowest")
    )
    labeled_nodes = join_summary(
        walks.select(*group_keys, "node", "target"),
        cycle_ids,
        [*group_keys, "target"],
        "inner",
    )
    return labeled_nodes.drop("target").join(distances, [*group_keys, "node"], "left")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected `node` to the lowest node in its `component`. The lowest node itself is omitted.

    `edges` contains undirected `node`, `other` pairs. Implements the alternating large-star and small-star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never
    increases the edge count and needs only the minimum of each neighborhood.
    """
    canonical_edges = edges.filter(F.col("node") != F.col("other")).select(
        F.greatest("node", "other").alias("high"), F.least("node", "other").alias("low")
    )
    scratch = ScratchStorage(edges.sparkSession, "edges")
    current_edges = scratch.store(canonical_edges.distinct())
    while not _is_star_forest(current_edges):
        current_edges = scratch.replace(
            current_edges, _small_star(_large_star(current_edges))
        )
    return current_edges.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbors to the minimum of its neighborhood, including the node itself."""
    min_neighbors = _min_neighbors(edges).withColumnRenamed("high", "low")
    return join_summary(edges, min_neighbors, ["low"]).select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbors to its minimum neighbor."""
    edges_with_min = join_summary(edges, _min_neighbors(edges), ["high"], "inner")
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return edges_with_min.select(
        high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbor has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("edges") > 1)).isEmpty()
