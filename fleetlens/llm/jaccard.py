"""Exact Jaccard self-join on word shingles using grouped prefix filtering (Bouros, Ge and Mamoulis, 2012).

With every set sorted by ascending document frequency, two similar sets must share a shingle in their prefixes.
Sets with the same size and prefix form a group, and the filters are applied once per pair of groups. Candidate
group pairs are then expanded to member pairs and verified by computing their overlap.

Member pairs are never materialized as rows. Similar groups are co-located in cells of bounded size, which Spark joins
on their prefixes. Each task filters and verifies one pair of cells at a time and emits one row per linked member.

Counting the edges among n near-duplicates takes O(n^2) time, but finding their connected component does not. When only
components are needed, a few comparisons per cell first merge each large set of near-duplicates into a cluster
(`family`), whose cells are then compared only with cells outside it.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import (
    to_binary_array,
    bounds_of,
    to_byte_buffer,
    to_list_array,
    factorize_keys,
    numbers,
    bounds_to_segment_ids,
    mark_run_starts,
    flatten_lists,
)
from fleetlens.llm.blocks import Blocks, counts_elsewhere
from fleetlens.llm.corpus import repartition_if_needed, select_text_columns
from fleetlens.llm.exchange import Columns, unpack_responses
from fleetlens.llm.words import build_shingles, split_words
from fleetlens.operators.graphs import connected_components
from fleetlens.operators.keyed import join_summary, broadcast_if_small
from fleetlens.scratch import ScratchStorage
from fleetlens.session import get_shuffle_partitions

# Per-member overhead added to the size of its shingles, which bounds the number of members in a cell.
_MEMBER_BYTES = 2048
_SETS_SCHEMA = "doc_id long, size long, n_shared long, home long, prefix array<long>, shared binary"

LINK_COUNTS_SQL = r"""
WITH words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS shingle
    FROM (SELECT doc_id, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words)
    QUALIFY place >= least(total, 3)
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), pairs AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
)
SELECT own.doc_id, own.size AS n_shingles,
    count(*) FILTER (100 * common >= 90 * (own.size + others.size - common)) AS n_links
FROM sizes own LEFT JOIN pairs USING (doc_id) LEFT JOIN sizes others ON others.doc_id = pairs.other
GROUP BY own.doc_id, own.size
"""


def jaccard_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, count_links: bool = True
) -> DataFrame:
    """Cluster rows by linking those whose `width`-word shingle sets have a Jaccard similarity of at least `threshold`.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the connected component) and, if `count_links` is
    set, `n_links` (the number of other rows linked directly). A text shorter than `width` words is one shingle; null
    texts and texts without words have no shingles or links. Duplicate rows are linked to each other, and rows with a
    null id are excluded. Long texts are compared in full within one task. Other columns are ignored regardless of
    name, and empty input returns no rows.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    scratch = ScratchStorage(docs.sparkSession, "jaccard")
    blocks = Blocks.of(
        repartition_if_needed(
            select_text_columns(docs).filter(F.col("doc_id").isNotNull())
        ),
        scratch,
    )
    sets = _build_prefix_sets(blocks, width, min_similarity)

    # Shingles unique to one document never match, so equal-sized sets that differ only in those can be deduplicated.
    is_candidate = F.size("prefix") > 0
    first_aggs = (
        F.first(name).alias(name)
        for name in ("size", "n_shared", "home", "prefix", "shared")
    )
    by_digest = sets.filter(is_candidate).groupBy("digest")
    members = scratch.store(
        by_digest.agg(
            F.min("doc_id").alias("node"), F.count("*").alias("copies"), *first_aggs
        )
    )
    edges = (_find_all_edges if count_links else _find_spanning_edges)(
        members, blocks.block_bytes // 6, min_similarity, scratch
    )

    duplicate_links = F.when(
        _is_similar(F.col("n_shared"), 2 * F.col("size"), min_similarity),
        F.col("copies") - 1,
    ).otherwise(0)
    components = (
        members.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(edges), "node", "left")
        .withColumn("n_links", F.coalesce("links", F.lit(0)) + duplicate_links)
        .select(
            "digest",
            F.when(F.col("n_links") > 0, F.coalesce("component", "node")).alias(
                "component"
            ),
            "n_links",
        )
    )
    candidate_docs = join_summary(
        sets.filter(is_candidate).select("doc_id", "size", "digest"),
        components,
        ["digest"],
        "inner",
    )
    all_docs = candidate_docs.unionByName(
        sets.filter(~is_candidate).select("doc_id", "size"), allowMissingColumns=True
    )
    result = scratch.store(
        all_docs.select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("component", "doc_id").alias("component_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
    )
    scratch.drop(sets, members, edges)
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep rows with a null id or the smallest id in their `jaccard_components` component, preserving all columns."""
    components = jaccard_components(docs, width, threshold, count_links=False)
    duplicates = components.filter(F.col("doc_id") != F.col("component_id"))
    return docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    ).select(docs["*"])


def _is_similar(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, least: Fraction
) -> Column | np.ndarray:
    return overlap * (least.numerator + least.denominator) >= size_sum * least.numerator


def _build_prefix_sets(blocks: Blocks, width: int, least: Fraction) -> DataFrame:
    """Compute each shingle set's `size` and the part of its `prefix` that also occurs in other documents.

    Only sets with a non-empty `prefix` can match. For those, `shared` holds all shingles that occur in other
    documents, `digest` hashes `size` and `shared`, and `home` is the minimum shared fingerprint, a bucket key that
    similar sets are likely to have in common.
    """

    def index_shingles(
        rows: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shingles, bounds = build_shingles(split_words(rows["text"]), width)
        keys, key_idx = factorize_keys(shingles)
        return keys, *_distinct_pairs(bounds_to_segment_ids(bounds), key_idx)

    def count_local_frequencies(rows: pa.RecordBatch) -> Columns:
        keys, _, key_idx = index_shingles(rows)
        return keys, np.bincount(key_idx)

    def build_prefixes(rows: pa.RecordBatch, replies: pa.Table) -> dict:
        keys, doc_idx, key_idx = index_shingles(rows)
        frequencies = np.bincount(key_idx) + unpack_responses(replies)[0]
        is_shared = frequencies[key_idx] > 1
        sizes = np.bincount(doc_idx, minlength=len(rows))
        n_shared = np.bincount(doc_idx[is_shared], minlength=len(rows))
        min_overlap = np.maximum(-(-sizes * least.numerator // least.denominator), 1)
        prefix_sizes = np.maximum(n_shared - min_overlap + 1, 0)

        keep_mask = is_shared & (prefix_sizes > 0)[doc_idx]
        doc_idx = doc_idx[keep_mask]
        key_idx = key_idx[keep_mask]
        min_hashes = np.zeros(len(rows), np.uint64)
        min_hashes[prefix_sizes > 0] = keys[key_idx[mark_run_starts(doc_idx)]]
        shared = keys[key_idx[np.lexsort((frequencies[key_idx], doc_idx))]].view(
            np.int64
        )
        bounds = bounds_of(n_shared * (prefix_sizes > 0))
        in_prefix = np.arange(len(doc_idx)) - bounds[doc_idx] < prefix_sizes[doc_idx]
        return {
            "doc_id": rows["doc_id"],
            "size": sizes,
            "n_shared": n_shared,
            "home": min_hashes.view(np.int64),
            "prefix": to_list_array(shared[in_prefix], bounds_of(prefix_sizes)),
            "shared": to_binary_array(shared, bounds),
        }

    responses = blocks.aggregate(
        count_local_frequencies, counts_elsewhere, keys_per_byte=1 / 6
    )
    digest = F.unhex(
        F.sha2(F.concat(F.encode(F.concat("size", F.lit(" ")), "UTF-8"), "shared"), 256)
    )
    sets = blocks.scratch.store(
        blocks.visit(responses, build_prefixes, _SETS_SCHEMA).withColumn(
            "digest", digest
        )
    )
    blocks.scratch.drop(blocks.table, *responses)
    return sets


def _distinct_pairs(
    doc_idx: np.ndarray, key_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(doc_idx << 32 | key_idx)
    pairs = pairs[mark_run_starts(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _find_all_edges(
    members: DataFrame, cell_bytes: int, least: Fraction, scratch: ScratchStorage
) -> DataFrame:
    cells = scratch.store(_cells(members, cell_bytes))
    return scratch.replace(
        cells, _verified_links(cells, _find_candidate_cell_pairs(cells, least), least)
    )


def _find_spanning_edges(
    members: DataFrame, cell_bytes: int, least: Fraction, scratch: ScratchStorage
) -> DataFrame:
    """Return materialized edges that preserve the connected components but omit most edges within a family."""
    if _find_skewed_keys(members, "home", cell_bytes).isEmpty():
        return _find_all_edges(members, cell_bytes, least, scratch)
    salted_cells = scratch.store(
        _cells(members, cell_bytes, "home", "salt").filter(F.col("salt").isNotNull())
    )
    families = scratch.replace(
        salted_cells, _families(members, salted_cells, cell_bytes, least)
    )
    has_family = F.col("family").isNotNull()
    rekeyed = members.join(broadcast_if_small(families), "node", "left")
    rekeyed = rekeyed.withColumn(
        "home", F.when(has_family, F.xxhash64("family")).otherwise(F.col("home"))
    )
    cells = scratch.store(_cells(rekeyed, cell_bytes, "family"))

    pairs = _find_candidate_cell_pairs(cells.filter(~has_family), least).unionByName(
        _find_cross_family_pairs(cells, least)
    )
    family_edges = families.select(
        "node", F.col("family").alias("other"), F.lit(1).alias("links")
    )
    edges = scratch.store(
        _verified_links(cells, pairs, least).unionByName(family_edges)
    )
    scratch.drop(families, cells)
    return edges


def _families(
    members: DataFrame, salted_cells: DataFrame, cell_bytes: int, least: Fraction
) -> DataFrame:
    """Assign a `family` to each `node` of a skewed `home` key that is in a verified cluster larger than one cell.

    Each cell is compared with two earlier cells of the same `home`, and the first cells of all keys with each other.
    """
    earlier_cells = F.array(
        *(F.xxhash64("home", F.expr(f"salt div {divisor}")) for divisor in (2, 3))
    )
    pairs = salted_cells.select("cell", F.explode(earlier_cells).alias("other_cell"))
    pairs = pairs.unionByName(
        _find_candidate_cell_pairs(salted_cells.filter("salt = 0"), least)
    ).distinct()
    components = connected_components(_verified_links(salted_cells, pairs, least))
    components = components.select(
        F.explode(F.array("node", "component")).alias("node"),
        F.col("component").alias("family"),
    )
    components = components.distinct().join(members.select("node", "n_shared"), "node")
    return join_summary(
        components,
        _find_skewed_keys(components, "family", cell_bytes),
        ["family"],
        "left_semi",
    ).select("node", "family")


def _find_skewed_keys(members: DataFrame, key: str, cell_bytes: int) -> DataFrame:
    """Return the values of `key` whose estimated total size (`weight`) exceeds `cell_bytes`."""
    key_sizes = members.groupBy(key).agg(
        F.sum(8 * F.col("n_shared") + _MEMBER_BYTES).alias("weight")
    )
    return key_sizes.filter(F.col("weight") > cell_bytes)


def _cells(members: DataFrame, cell_bytes: int, *kept: str) -> DataFrame:
    """Collect the `groups` of each `cell` with the `kept` columns. Skewed `home` keys are salted into several cells."""
    return (
        members.join(
            broadcast_if_small(_find_skewed_keys(members, "home", cell_bytes)),
            "home",
            "left",
        )
        .withColumn(
            "salt", F.pmod(F.xxhash64("digest"), F.ceil(F.col("weight") / cell_bytes))
        )
        .withColumn("cell", F.xxhash64("home", "salt"))
        .repartition("cell")
        .groupBy("cell", *kept, "size", "n_shared", "prefix")
        .agg(F.collect_list(F.struct("node", "copies", "shared")).alias("members"))
        .groupBy("cell", *kept)
        .agg(
            F.collect_list(F.struct("size", "n_shared", "prefix", "members")).alias(
                "groups"
            )
        )
    )


def _find_candidate_cell_pairs(cells: DataFrame, least: Fraction) -> DataFrame:
    """Return all cell pairs that may contain similar sets, including self-pairs."""
    postings = _build_postings(cells)
    is_ordered_pair = F.expr("a.cell < b.cell OR a.cell = b.cell AND a.members > 1")
    return _apply_positional_filter(
        postings.alias("a")
        .join(postings.alias("b"), "shingle")
        .filter(is_ordered_pair),
        least,
    )


def _find_cross_family_pairs(cells: DataFrame, least: Fraction) -> DataFrame:
    """Return candidate pairs between each family's cells and the cells outside it.

    The families containing each shingle are looked up first, so the join never generates pairs within a family.
    """
    postings = _build_postings(cells, "family")
    family_postings = postings.filter(F.col("family").isNotNull()).withColumnRenamed(
        "family", "other_family"
    )
    probes = join_summary(
        postings,
        family_postings.select("shingle", "other_family").distinct(),
        ["shingle"],
        "inner",
    )
    probes = probes.filter("family IS NULL OR family < other_family")
    return _apply_positional_filter(
        probes.alias("a").join(family_postings.alias("b"), ["shingle", "other_family"]),
        least,
    )


def _build_postings(cells: DataFrame, *kept: str) -> DataFrame:
    """Build an inverted index with one row per prefix `shingle` and `cell`.

    Each row has the number of `members`, their minimum `size` and the maximum suffix length from that shingle (`rest`).
    """
    return (
        cells.select("cell", *kept, F.inline("groups"))
        .select(
            "cell",
            *kept,
            "size",
            "n_shared",
            F.size("members.node").alias("members"),
            F.posexplode("prefix"),
        )
        .groupBy(F.col("col").alias("shingle"), "cell", *kept)
        .agg(
            F.min("size").alias("size"),
            F.max(F.col("n_shared") - F.col("pos")).alias("rest"),
            F.sum("members").alias("members"),
        )
    )


def _apply_positional_filter(met: DataFrame, least: Fraction) -> DataFrame:
    """Return the cell pairs whose joined postings `a` and `b` have enough shingles remaining to reach the threshold."""
    can_match = _is_similar(
        F.least("a.rest", "b.rest"), F.col("a.size") + F.col("b.size"), least
    )
    return (
        met.filter(can_match)
        .select("a.cell", F.col("b.cell").alias("other_cell"))
        .distinct()
    )


def _verified_links(cells: DataFrame, pairs: DataFrame, least: Fraction) -> DataFrame:
    """Verify candidate cell pairs and return one row per linked `node` in each pair.

    `links` is the node's link count and `other` is the smallest node in its connected component within that pair.
    """

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                _find_similar_pairs(
                    _Cell(left.values),
                    _Cell(right.values) if right.is_valid else None,
                    least,
                )
                for left, right in zip(batch["groups"], batch["other_groups"])
            ]
            yield pa.record_batch(
                list(map(np.concatenate, zip(*results))), ["node", "other", "links"]
            )

    other_cells = cells.select(
        F.col("cell").alias("other_cell"), F.col("groups").alias("other_groups")
    )
    # Pairs are tiny but expensive to verify, so set the partition count explicitly to prevent AQE coalescing.
    joined = (
        pairs.repartition(get_shuffle_partitions(pairs), "cell", "other_cell")
        .join(other_cells, "other_cell")
        .withColumn(
            "other_groups",
            F.when(F.col("cell") != F.col("other_cell"), F.col("other_groups")),
        )
        .join(cells, "cell")
    )
    return joined.select("groups", "other_groups").mapInArrow(
        verify_pairs, "node long, other long, links long"
    )


class _Cell:
    def __init__(self, groups: pa.StructArray) -> None:
        self.sizes = numbers(groups.field("size"))
        self.n_shared = numbers(groups.field("n_shared"))
        self.prefixes = flatten_lists(groups.field("prefix"))
        self.group_of_member = bounds_to_segment_ids(
            numbers(groups.field("members").offsets)
        )
        members = groups.field("members").flatten()
        self.nodes = numbers(members.field("node"))
        self.copies = numbers(members.field("copies"))
        self._shared = members.field("shared")

    def shared(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = to_byte_buffer(self._shared.take(members))
        return data.view(np.int64), bounds // 8


def _find_similar_pairs(
    left: _Cell, other: _Cell | None, least: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Filter the group pairs of two cells, then expand and verify them. Self-joins `left` if `other` is None."""
    right = other or left
    size_sums = np.add.outer(left.sizes, right.sizes)
    can_match = _is_similar(
        np.minimum.outer(left.n_shared, right.n_shared), size_sums, least
    )
    group_pairs = can_match & (_intersection_sizes(left.prefixes, right.prefixes) > 0)

    group_idx = np.ix_(left.group_of_member, right.group_of_member)
    candidates = group_pairs[group_idx] if other else np.triu(group_pairs[group_idx], 1)
    left_idx = np.flatnonzero(candidates.any(axis=1))
    right_idx = np.flatnonzero(candidates.any(axis=0))
    overlaps = np.zeros(candidates.shape, np.int64)
    overlaps[np.ix_(left_idx, right_idx)] = _intersection_sizes(
        left.shared(left_idx), right.shared(right_idx)
    )
    left_idx, right_idx = np.nonzero(
        candidates & _is_similar(overlaps, size_sums[group_idx], least)
    )

    nodes, endpoints = factorize_keys(
        np.concatenate([left.nodes[left_idx], right.nodes[right_idx]])
    )
    link_counts = np.bincount(
        endpoints, np.concatenate([right.copies[right_idx], left.copies[left_idx]])
    ).astype(np.int64)
    return (
        nodes,
        nodes[
            _label_components(endpoints, np.roll(endpoints, len(left_idx)), len(nodes))
        ],
        link_counts,
    )


def _intersection_sizes(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Return the pairwise intersection sizes of two lists of sets, each given as (values, bounds)."""
    values, columns = factorize_keys(np.concatenate([left[0], right[0]]))
    indicators = [
        np.zeros((len(bounds) - 1, len(values))) for _, bounds in (left, right)
    ]
    indicators[0][bounds_to_segment_ids(left[1]), columns[: len(left[0])]] = 1
    indicators[1][bounds_to_segment_ids(right[1]), columns[len(left[0]) :]] = 1
    return indicators[0] @ indicators[1].T


def _label_components(src: np.ndarray, dst: np.ndarray, count: int) -> np.ndarray:
    labels = np.arange(count)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    return labels
