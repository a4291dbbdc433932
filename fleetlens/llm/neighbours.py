"""Approximate nearest neighbours using greedy search on an NN-descent graph (Dong, Charikar and Li, 2011).

Graph construction and search both run as iterative Spark joins over a single graph of all vectors, checkpointing each
pass to shared storage. Work is partitioned into blocks of bounded size. Each vector is joined once to every block that
needs it, and distances are computed per block with numpy. NN-descent co-locates nearby nodes in one block because they
need the same vectors. The search partitions both queries and nodes, and replicates queries more than nodes because
there are fewer of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.arrays import (
    bounds_of,
    to_list_array,
    factorize_keys,
    numbers,
    bounds_to_segment_ids,
    mark_run_starts,
    group_structs_by_row,
    flatten_lists,
)
from fleetlens.llm.blocks import make_table_builder
from fleetlens.llm.cells import KMeansCells, to_matrix, find_nearest_indices
from fleetlens.llm.exchange import group_round_robin, group_for_cogroup
from fleetlens.llm.tiles import Tiles, to_padded_matrices
from fleetlens.operators.keyed import top_n_per_key
from fleetlens.scratch import ScratchStorage

DEFAULT_BEAM_WIDTH = 160
# Maximum number of vector components per block.
_BLOCK_VALUES = 1 << 24
_VALUES_PER_BATCH = 1 << 17
# Initial neighbours come from a node's few nearest k-means cells. The cell size is an approximate upper limit.
_LEAST_CELLS, _CELL_SIZE = 64, 4096
_EDGES_PER_CELL = 8
_ENTRY_POINTS = 16
_ROUNDING_TOLERANCE = 1e-12
_NEAREST_SCHEMA = "query long, query_id long, vec_id long, score double"
_ADJACENCY_SCHEMA = (
    "node long, neighbours array<long>, distances array<float>, fresh array<boolean>"
)
_BEAM_TYPE = "array<struct<score: double, node: long>>"
_VISITED_SCHEMA = f"query long, met {_BEAM_TYPE}"


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph index over `rows` of `vec_id` and `vector`, deduplicated by vector into `size` `nodes`.

    Each node is identified by the lowest id with its vector. `strays` holds the rows whose vector length differs
    from `dimensions`, or is None if there are no such rows.
    """

    rows: DataFrame
    nodes: DataFrame
    links: DataFrame
    size: int
    degree: int
    dimensions: int
    strays: DataFrame | None


def build_graph(
    embeddings: DataFrame,
    degree: int = 32,
    max_passes: int = 8,
    min_update_rate: float = 0.1,
    sample_size: int = 16384,
) -> NeighbourGraph:
    """Use NN-descent to link every `embedding` to its `degree` approximate nearest neighbours by Euclidean distance.

    The graph is seeded with neighbours from the same k-means cells, whose centroids are fitted on at most
    `sample_size` vectors. Each pass compares every node's neighbours pairwise, until the fraction of new edges is at
    most `min_update_rate`.

    Rows are dropped if their `vec_id` is null, or their vector is null, zero, or contains a null or non-finite value.
    Duplicate rows count once, extra columns are ignored regardless of name, and empty input gives an empty graph.
    Distance is only defined between vectors of equal length, so the graph indexes those of the most common length and
    `search` falls back to an exact scan for the rest.
    """
    scratch = ScratchStorage(embeddings.sparkSession, "neighbours")
    rows = filter_valid_embeddings(embeddings)
    distinct_vectors = scratch.store(
        rows.groupBy("vector").agg(F.min("vec_id").alias("node"))
    )
    length_counts = distinct_vectors.groupBy(F.size("vector").alias("length")).count()
    (dimensions, size), *other_lengths = length_counts.orderBy(
        F.desc("count"), "length"
    ).take(2) or [(1, 0)]
    unindexed_rows = (
        rows.filter(F.size("vector") != dimensions) if other_lengths else None
    )
    rows, nodes = (
        df.filter(F.size("vector") == dimensions) for df in (rows, distinct_vectors)
    )
    block_count = _block_count(nodes, size * 2 * degree * dimensions)

    # Assign each node to at least two cells, otherwise the graph would be disconnected.
    probes = max(degree // _EDGES_PER_CELL, 2)
    cell_count = max(math.ceil(size * probes / _CELL_SIZE), _LEAST_CELLS)
    cells = KMeansCells.of(nodes, size, cell_count, probes, sample_size, scratch)
    candidates = _seed_candidates(cells, degree)
    block_assignments = cells.homes(block_count)
    graph = scratch.store(
        _update_neighbour_lists(candidates.limit(0), candidates, block_count, degree)
    )

    for _ in range(max_passes):
        radii = graph.select(
            "node",
            F.coalesce(F.get("distances", degree - 1), F.lit(math.inf)).alias("radius"),
        )
        candidates = _run_local_joins(
            _build_neighbourhoods(graph, block_assignments, degree),
            nodes.join(radii, "node"),
            block_count,
            degree,
        )
        graph = scratch.replace(
            graph, _update_neighbour_lists(graph, candidates, block_count, degree)
        )
        if (
            _explode_edges(graph).filter("fresh").count()
            <= min_update_rate * size * degree
        ):
            break

    # Add reverse edges for the search, keeping only the nearest incoming edges to limit the degree of hub nodes.
    incoming = top_n_per_key(
        _explode_edges(graph), ["neighbour"], ["distance", "node"], degree, "place"
    )
    reverse_edges = incoming.groupBy(F.col("neighbour").alias("node")).agg(
        F.collect_list("node").alias("backwards")
    )
    all_neighbours = F.coalesce(
        F.array_union("neighbours", "backwards"), "neighbours"
    ).alias("links")
    links = scratch.replace(
        graph, graph.join(reverse_edges, "node", "left").select("node", all_neighbours)
    )
    scratch.drop(cells.nodes)
    return NeighbourGraph(rows, nodes, links, size, degree, dimensions, unindexed_rows)


def search(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 10,
    beam: int = DEFAULT_BEAM_WIDTH,
) -> DataFrame:
    """Find the `k` approximate nearest rows for each query by greedy beam search, excluding its own `vec_id`.

    Each query keeps the `beam` nearest nodes visited so far. It starts from fixed entry points and from the node with
    the same vector, if any. Each hop expands the nodes newly added to the beam, and the search stops when a hop leaves
    the nearest `max(beam // 8, 2 * k)` nodes unchanged. Returns `query_id`, `rank` (1-based), `vec_id` and the
    double-precision distance as `score`, breaking ties by the smaller id. Queries are filtered and deduplicated like
    the rows in `build_graph`.
    """
    scratch = ScratchStorage(queries.sparkSession, "search")
    beam = max(beam, 2 * k)
    valid_queries = (
        filter_valid_embeddings(queries)
        .filter(F.size("vector") == graph.dimensions)
        .distinct()
    )
    valid_queries = valid_queries.join(graph.nodes, "vector", "left")
    valid_queries = scratch.store(
        valid_queries.withColumn("query", F.monotonically_increasing_id())
    )
    entry_points = [
        row.node
        for row in graph.nodes.select("node")
        .orderBy(F.xxhash64("node"))
        .take(_ENTRY_POINTS)
    ]
    hops = [
        valid_queries.select(
            "query",
            F.array().cast(_BEAM_TYPE).alias("beam"),
            F.array_compact(
                F.array_append(F.lit(entry_points).cast("array<long>"), F.col("node"))
            ).alias("frontier"),
        )
    ]
    while active_count := (
        active_queries := hops[-1].filter(F.size("frontier") > 0)
    ).count():
        visited = _expand_frontier(
            graph,
            active_queries.join(valid_queries.select("query", "vector"), "query"),
            active_count,
            beam,
        )
        hops.append(
            scratch.store(
                _advance(active_queries, visited, beam, watched=max(beam // 8, 2 * k))
            )
        )

    nearest = F.slice("beam", 1, k + 1)
    nearest_nodes = (
        reduce(DataFrame.unionByName, hops)
        .filter(F.size("frontier") == 0)
        .select("query", F.inline(nearest))
    )
    node_members = top_n_per_key(
        graph.rows.distinct(), ["vector"], ["vec_id"], k + 1, "place"
    )
    node_members = node_members.select(
        F.min("vec_id").over(Window.partitionBy("vector")).alias("node"), "vec_id"
    )
    candidates = (
        nearest_nodes.join(
            valid_queries.select("query", F.col("vec_id").alias("query_id")), "query"
        )
        .join(node_members, "node")
        .filter(F.col("vec_id") != F.col("query_id"))
    )
    if graph.strays is None:
        return _rank_neighbours(candidates, k)
    fallback_queries = queries.filter(F.size("embedding") != graph.dimensions)
    return _rank_neighbours(candidates, k).union(
        exact_search(graph.strays, fallback_queries, k)
    )


def exact_search(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Find exact nearest neighbours with a tiled brute-force scan of a graph's `rows`, in the format of `search`."""
    valid_queries = (
        filter_valid_embeddings(queries)
        .distinct()
        .withColumn("query", F.xxhash64("vec_id", "vector"))
    )
    tiles = Tiles.of(
        valid_queries,
        rows.distinct(),
        ScratchStorage(rows.sparkSession, "exact-search"),
    )
    return _rank_neighbours(
        tiles.scan(partial(_find_nearest_in_tile, k=k), _NEAREST_SCHEMA), k
    )


def filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return `vec_id` and `vector` for rows with a non-null id and a finite, non-zero embedding."""
    is_float32 = (
        embeddings.schema["embedding"].dataType.simpleString() == "array<float>"
    )
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    rows = embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector"))
    return rows.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )


def _rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    return top_n_per_key(candidates, ["query"], ["score", "vec_id"], k, "rank").select(
        "query_id", "rank", "vec_id", "score"
    )


def _find_nearest_in_tile(queries: pa.Table, rows: pa.Table, k: int) -> Iterator[dict]:
    """Select each query's top-k candidates with a matrix product, then rerank them by directly computed distance."""
    query_vectors, vectors = (
        matrix.astype(np.float64)
        for matrix in to_padded_matrices(queries["vector"], rows["vector"])
    )
    query_ids = numbers(queries["vec_id"])
    ids = numbers(rows["vec_id"])
    query_lengths, lengths = (
        np.diff(flatten_lists(table["vector"])[1]) for table in (queries, rows)
    )
    sq_norms = np.square(query_vectors).sum(axis=1)[:, None] + np.square(vectors).sum(
        axis=1
    )
    sq_distances = sq_norms - 2 * query_vectors @ vectors.T
    results = []
    for query, query_vector in enumerate(query_vectors):
        candidates = np.flatnonzero(
            (lengths == query_lengths[query]) & (ids != query_ids[query])
        )
        if len(candidates) > k:
            estimates = sq_distances[query, candidates]
            errors = _ROUNDING_TOLERANCE * sq_norms[query, candidates]
            candidates = candidates[
                estimates - errors <= np.partition(estimates + errors, k - 1)[k - 1]
            ]
        distances = np.linalg.norm(vectors[candidates] - query_vector, axis=1)
        top_k = np.argsort(distances, kind="stable")[:k]
        results.append(
            (np.full(len(top_k), query), ids[candidates[top_k]], distances[top_k])
        )
    query, nearest, distances = map(np.concatenate, zip(*results))
    yield {
        "query": queries["query"].take(query),
        "query_id": query_ids[query],
        "vec_id": nearest,
        "score": distances,
    }


def _block_count(rows: DataFrame, value_count: int) -> int:
    """Return the number of blocks needed to bound block size, with a minimum of two per core."""
    return max(
        math.ceil(value_count / _BLOCK_VALUES),
        2 * rows.sparkSession.sparkContext.defaultParallelism,
    )


def _assign_block(key: str, block_count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(block_count)).alias("block")


def _explode_edges(graph: DataFrame) -> DataFrame:
    zipped = F.arrays_zip("neighbours", "distances", "fresh")
    return graph.select("node", F.inline(zipped)).toDF(
        "node", "neighbour", "distance", "fresh"
    )


def _seed_candidates(cells: KMeansCells, degree: int) -> DataFrame:
    """Generate initial candidates from each node's nearest neighbours in every cell chunk that contains it."""
    as_table = make_table_builder(_ADJACENCY_SCHEMA)

    def find_nearest_in_chunk(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("node")
        vectors = to_matrix(chunk["vector"]).astype(np.float64)
        nearest = find_nearest_indices(vectors, vectors, degree + 1)
        src, column = np.nonzero(nearest != np.arange(len(nearest))[:, None])
        dst = nearest[src, column]
        distances = _pair_distances(vectors, vectors, src, dst).astype(np.float32)
        is_fresh = np.ones(len(src), bool)
        return as_table(
            _build_neighbour_lists(
                numbers(chunk["node"]), src << 32 | dst, distances, is_fresh, degree
            )
        )

    chunks, chunk_count = cells.pieces(_CELL_SIZE)
    return group_round_robin(chunks, "block", chunk_count).applyInArrow(
        find_nearest_in_chunk, _ADJACENCY_SCHEMA
    )


def _build_neighbourhoods(
    graph: DataFrame, block_assignments: DataFrame, degree: int
) -> DataFrame:
    """Return each `pivot`'s neighbours and up to `degree` reverse neighbours, if any of those edges is `fresh`."""
    incoming = top_n_per_key(
        _explode_edges(graph),
        ["neighbour"],
        [F.xxhash64("neighbour", "node")],
        degree,
        "place",
    )
    reverse = (
        incoming.groupBy("neighbour")
        .agg(F.collect_list(F.struct("node", "fresh")))
        .toDF("node", "reverse")
    )
    forward = F.arrays_zip(F.col("neighbours").alias("node"), "fresh")
    neighbourhoods = graph.join(reverse, "node", "left").select(
        "node", F.coalesce(F.concat(forward, "reverse"), forward).alias("members")
    )
    changed = neighbourhoods.filter(F.array_contains("members.fresh", True)).join(
        block_assignments, "node"
    )
    return changed.select("block", F.col("node").alias("pivot"), F.inline("members"))


def _run_local_joins(
    neighbourhoods: DataFrame, nodes: DataFrame, block_count: int, degree: int
) -> DataFrame:
    """Generate candidates for each `node` from the nodes that share a `pivot` with it and lie within its `radius`."""
    as_table = make_table_builder(_ADJACENCY_SCHEMA)
    memberships = neighbourhoods.groupBy("block", "node").agg(
        F.collect_list("pivot").alias("pivots"), F.collect_list("fresh").alias("fresh")
    )
    blocks = group_round_robin(memberships.join(nodes, "node"), "block", block_count)
    return blocks.applyInArrow(
        lambda block: as_table(_compare_neighbourhoods(block, degree)),
        _ADJACENCY_SCHEMA,
    )


def _compare_neighbourhoods(block: pa.Table, degree: int) -> dict:
    block = block.sort_by("node")
    vectors = to_matrix(block["vector"])
    radii = numbers(block["radius"])
    pivots, bounds = flatten_lists(block["pivots"])
    pivot_idx = factorize_keys(pivots)[1]
    order = np.argsort(pivot_idx, kind="stable")
    sizes = np.bincount(pivot_idx)
    is_member = np.arange(sizes.max()) < sizes[:, None]
    padded_members = np.full(is_member.shape, -1)
    is_fresh = np.zeros_like(is_member)
    padded_members[is_member], is_fresh[is_member] = (
        bounds_to_segment_ids(bounds)[order],
        flatten_lists(block["fresh"])[0][order],
    )

    candidates = []
    for start in range(0, len(padded_members), 64):
        members = padded_members[start : start + 64]
        fresh = is_fresh[start : start + 64]
        # Centre on one member to preserve the precision of small distances in clusters far from the origin.
        centred = vectors[members].astype(np.float64) - vectors[members[:, :1]]
        sq_norms = np.where(
            members >= 0, np.einsum("cmd,cmd->cm", centred, centred), np.nan
        )
        sq_distances = (
            sq_norms[:, :, None]
            + sq_norms[:, None, :]
            - 2 * (centred @ centred.swapaxes(1, 2))
        )
        # Two nodes that were both in this neighbourhood in the previous pass have already been compared.
        is_new_pair = (fresh[:, :, None] | fresh[:, None, :]) & (
            members[:, :, None] != members[:, None, :]
        )
        group, src, dst = np.nonzero(
            is_new_pair & (sq_distances <= np.square(radii[members])[:, :, None])
        )
        distances = np.sqrt(np.abs(sq_distances[group, src, dst])).astype(np.float32)
        candidates.append((members[group, src] << 32 | members[group, dst], distances))
    pairs, distances = map(np.concatenate, zip(*candidates))
    return _build_neighbour_lists(
        numbers(block["node"]), pairs, distances, np.ones(len(pairs), bool), degree
    )


def _update_neighbour_lists(
    graph: DataFrame, candidates: DataFrame, block_count: int, degree: int
) -> DataFrame:
    """Merge `candidates` into the graph, keeping the `degree` nearest per node and marking new edges as `fresh`."""
    as_table = make_table_builder(_ADJACENCY_SCHEMA)

    def merge(block: pa.Table) -> pa.Table:
        neighbours, bounds = flatten_lists(block["neighbours"])
        ids, indices = factorize_keys(
            np.concatenate([numbers(block["node"]), neighbours])
        )
        pairs = (
            indices[bounds_to_segment_ids(bounds)].astype(np.int64) << 32
            | indices[len(block) :]
        )
        is_candidate = np.repeat(numbers(block["is_offer"]), np.diff(bounds))
        return as_table(
            _build_neighbour_lists(
                ids, pairs, flatten_lists(block["distances"])[0], is_candidate, degree
            )
        )

    adjacency = graph.withColumn("is_offer", F.lit(False)).unionByName(
        candidates.withColumn("is_offer", F.lit(True))
    )
    blocks = adjacency.drop("fresh").withColumn(
        "block", _assign_block("node", block_count)
    )
    return group_round_robin(blocks, "block", block_count).applyInArrow(
        merge, _ADJACENCY_SCHEMA
    )


def _build_neighbour_lists(
    ids: np.ndarray,
    pairs: np.ndarray,
    distances: np.ndarray,
    is_fresh: np.ndarray,
    degree: int,
) -> dict:
    """Return the `degree` nearest distinct neighbours per node.

    Each pair packs two indices into `ids`: the node in the high 32 bits and the neighbour in the low 32 bits.
    """
    unique_idx = np.argsort(pairs << 1 | is_fresh)
    unique_idx = unique_idx[mark_run_starts(pairs[unique_idx])]
    # Distances are non-negative, so their bit patterns sort in numeric order.
    ranked = unique_idx[
        np.argsort(
            pairs[unique_idx] >> 32 << 32 | distances[unique_idx].view(np.int32),
            kind="stable",
        )
    ]
    nodes = pairs[ranked] >> 32
    starts = np.flatnonzero(mark_run_starts(nodes))
    sizes = np.diff(starts, append=len(ranked))
    nearest = ranked[np.arange(len(ranked)) - np.repeat(starts, sizes) < degree]
    bounds = bounds_of(np.minimum(sizes, degree))
    columns = {
        "neighbours": ids[pairs[nearest] & 0xFFFFFFFF],
        "distances": distances[nearest],
        "fresh": is_fresh[nearest],
    }
    return {
        "node": ids[nodes[starts]],
        **{name: to_list_array(values, bounds) for name, values in columns.items()},
    }


def _expand_frontier(
    graph: NeighbourGraph, active_queries: DataFrame, active_count: int, beam: int
) -> DataFrame:
    """Expand each query's frontier by one hop, returning as `met` the visited nodes close enough to enter its beam.

    Each tile pairs one hash partition of the queries with one of the nodes. Vector replication is lowest when the
    two partitions are the same size.
    """
    max_visited = beam * graph.degree
    tile_count = _block_count(
        active_queries, active_count * max_visited * graph.dimensions
    )
    node_blocks = min(
        math.ceil(math.sqrt(tile_count * graph.size / active_count)),
        tile_count,
        max_visited,
    )
    first_tile = (
        _assign_block("query", math.ceil(tile_count / node_blocks)) * node_blocks
    )

    neighbours_and_self = F.coalesce(
        F.array_append("links", F.col("node")), F.array("node")
    )
    candidates = (
        active_queries.select("query", F.explode("frontier").alias("node"))
        .join(graph.links, "node", "left")
        .select("query", F.explode(neighbours_and_self).alias("node"))
        .groupBy(
            (first_tile + _assign_block("node", node_blocks)).alias("tile"), "node"
        )
        .agg(F.array_distinct(F.collect_list("query")).alias("queries"))
        .join(graph.nodes, "node")
    )
    radius = F.coalesce(F.get("beam.score", beam - 1), F.lit(math.inf)).alias("radius")
    tiles = F.explode(F.sequence(first_tile, first_tile + node_blocks - 1)).alias(
        "tile"
    )
    tiled_queries = active_queries.select("query", "vector", radius, tiles)
    as_table = make_table_builder(_VISITED_SCHEMA)
    cogrouped = group_for_cogroup(tiled_queries, "tile").cogroup(
        group_for_cogroup(candidates, "tile")
    )
    visited = cogrouped.applyInArrow(
        lambda queries, nodes: as_table(_filter_within_radius(queries, nodes)),
        _VISITED_SCHEMA,
    )
    return visited.groupBy("query").agg(F.flatten(F.collect_list("met")).alias("met"))


def _filter_within_radius(queries: pa.Table, candidates: pa.Table) -> dict:
    """Return the candidate nodes within each query's `radius`, for one tile."""
    if not len(candidates):
        return {"query": [], "met": []}
    queries = queries.sort_by("query")
    query_keys, bounds = flatten_lists(candidates["queries"])
    order = np.argsort(query_keys, kind="stable")
    query_idx = np.searchsorted(numbers(queries["query"]), query_keys[order])
    node_idx = bounds_to_segment_ids(bounds)[order]
    scores = _pair_distances(
        to_matrix(queries["vector"]).astype(np.float64),
        to_matrix(candidates["vector"]),
        query_idx,
        node_idx,
    )
    in_radius = scores <= numbers(queries["radius"])[query_idx]
    matched_queries, row_idx = np.unique(query_idx[in_radius], return_inverse=True)
    visited = group_structs_by_row(
        row_idx,
        len(matched_queries),
        score=scores[in_radius],
        node=numbers(candidates["node"])[node_idx[in_radius]],
    )
    return {"query": queries["query"].take(matched_queries), "met": visited}


def _advance(
    active_queries: DataFrame, visited: DataFrame, beam: int, watched: int
) -> DataFrame:
    """Merge `visited` into each beam. New nodes form the next frontier, unless the `watched` nearest are unchanged."""
    new_nodes = F.filter(
        "met", lambda candidate: ~F.array_contains("known", candidate.node)
    )
    merged = F.slice(
        F.sort_array(F.coalesce(F.concat("beam", new_nodes), "beam")), 1, beam
    )
    beams = (
        active_queries.withColumn("known", F.col("beam.node"))
        .join(visited, "query", "left")
        .withColumn("beam", merged)
    )
    has_improved = F.size(F.array_except(F.slice("beam.node", 1, watched), "known")) > 0
    frontier = F.when(has_improved, F.array_except("beam.node", "known")).otherwise(
        F.array()
    )
    return beams.select("query", "beam", frontier.alias("frontier"))


def _pair_distances(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the Euclidean distance between each pair of rows `left[left_idx[i]]` and `right[right_idx[i]]`."""
    distances = np.empty(len(left_idx))
    batch_size = _VALUES_PER_BATCH // left.shape[1] + 1
    for batch in (
        slice(start, start + batch_size)
        for start in range(0, len(left_idx), batch_size)
    ):
        distances[batch] = np.linalg.norm(
            right[right_idx[batch]] - left[left_idx[batch]], axis=1
        )
    return distances
