"""Exact hard negative mining for contrastive training, using segment summary filtering (Hwang, Han and Ahn, 2012).

Every vector is stored with the mean and standard deviation of each of its segments. Over a segment of length l, the
inner product of two vectors is bounded by l times the product of their means, plus or minus l times the product of
their standard deviations. Shorter segments give tighter bounds. A pair is scored exactly only if its bounds overlap
the anchor's target score range at every segment length. That range narrows as better candidates are found.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import (
    bounds_of,
    to_contiguous_array,
    to_list_array,
    numbers,
    bounds_to_segment_ids,
    concat_ranges,
    flatten_lists,
)
from fleetlens.llm.tiles import (
    Tiles,
    to_padded_matrices,
    to_exact_matrices,
    inner_product_bound,
    pair_inner_products,
    quantise_embeddings,
)
from fleetlens.operators.keyed import top_n_per_key
from fleetlens.scratch import ScratchStorage

_CANDIDATES_SCHEMA = "anchor_id long, band int, vec_id long, score long"
_SCORE_SENTINEL = 1 << 62
_INITIAL_BATCH_ROWS = 64
_ROUNDING_TOLERANCE = 1e-9
# Computing one pair individually costs about as much as this many cells of a dense matrix product.
_CELLS_PER_PAIR = 16


def mine_hard_negatives(
    embeddings: DataFrame,
    anchors: DataFrame,
    num_positives: int = 5,
    num_negatives: int = 5,
    band: tuple[float, float] = (0.8, 1),
    scale: float = 256,
    segment_lengths: Sequence[int] = (32, 8, 2),
) -> DataFrame:
    """Find the top `num_positives` positives per anchor and the top `num_negatives` hard negatives per positive.

    `embeddings` has `vec_id`, `embedding` and `label`, and `anchors` lists the anchor `vec_id`s. Extra columns are
    ignored regardless of name. Each component x is quantised to `floor(scale * x)`, and a row's score is its inner
    product with the anchor. Positives are other rows with the anchor's label. Negatives have a different label and a
    score within `band`, an inclusive range given as fractions of the positive's score. A positive that scores below
    zero has no negatives.

    Returns `anchor_id`, `positive_id`, `rank` (1-based), `negative_id`, `positive_score` and `negative_score`, breaking
    ties by the smaller id. Rows with a null id, label or vector, or with a null or non-finite component, are dropped.
    Rows are deduplicated by id, keeping the smallest vector and label. Vectors may have any length; shorter ones,
    including empty ones, are zero-padded. If either input is empty, the result is empty.
    """
    if (
        min(num_positives, num_negatives, *segment_lengths) < 1
        or not 0 <= band[0] < band[1]
    ):
        raise ValueError(
            "positives, negatives and segment_lengths must be positive, and band must rise from 0 or more"
        )
    scratch = ScratchStorage(embeddings.sparkSession, "negatives")
    labelled = embeddings.select(
        "vec_id", "embedding", F.col("label").cast("string")
    ).dropna(subset="label")
    stats_columns = {
        f"segments_{length}": _segment_stats_column(length)
        for length in segment_lengths
    }
    rows = scratch.store(
        quantise_embeddings(labelled, scale, "label").withColumns(stats_columns)
    )
    anchor_rows = rows.join(
        anchors.select(F.col("vec_id").cast("long")), "vec_id", "left_semi"
    )

    def find_top_k(tiles: Tiles, k: int, same_label: bool) -> DataFrame:
        candidates = tiles.scan(
            partial(best_in_bands, k=k, same_label=same_label, lengths=segment_lengths),
            _CANDIDATES_SCHEMA,
        )
        return top_n_per_key(
            candidates, ["anchor_id", "band"], [F.desc("score"), "vec_id"], k, "rank"
        )

    unbounded_bands = F.array(
        _make_band(F.lit(0), F.lit(-_SCORE_SENTINEL), F.lit(_SCORE_SENTINEL))
    )
    tiles = Tiles.of(anchor_rows.withColumn("bands", unbounded_bands), rows, scratch)
    positives = find_top_k(tiles, num_positives, same_label=True).select(
        "anchor_id", "rank", "vec_id", "score"
    )
    positives = scratch.store(
        positives.toDF("anchor_id", "band", "positive_id", "positive_score")
    )

    low, high = (
        F.col("positive_score") * F.lit(Decimal(str(fraction))) for fraction in band
    )
    bands = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(_make_band(F.col("band"), F.ceil(low), F.floor(high))).alias(
            "bands"
        )
    )
    negative_tiles = tiles.asking(rows.join(bands, "vec_id"))
    triplets = scratch.store(
        find_top_k(negative_tiles, num_negatives, same_label=False).join(
            positives, ["anchor_id", "band"]
        )
    )
    scratch.drop(rows, tiles.queries, tiles.rows, negative_tiles.queries, positives)
    negative_id = F.col("vec_id").alias("negative_id")
    negative_score = F.col("score").alias("negative_score")
    return triplets.select(
        "anchor_id",
        "positive_id",
        "rank",
        negative_id,
        "positive_score",
        negative_score,
    )


def compute_segment_stats(vectors: pa.Array, length: int) -> pa.StructArray:
    """Compute the `means` and `deviations` of each vector's segments of `length`, zero-padding the last segment."""
    values, bounds = flatten_lists(vectors)
    vector_idx = bounds_to_segment_ids(bounds)
    segment_bounds = bounds_of(-(-np.diff(bounds) // length))
    segments = np.zeros((segment_bounds[-1], length))
    segments.ravel()[
        segment_bounds[vector_idx] * length
        + np.arange(len(values))
        - bounds[vector_idx]
    ] = values
    moments = segments.mean(axis=1), segments.std(axis=1)
    return pa.StructArray.from_arrays(
        [to_list_array(moment, segment_bounds) for moment in moments],
        ["means", "deviations"],
    )


class SegmentBounds:
    """Bounds on the scores in a tile, derived from the precomputed statistics for one segment `length`."""

    def __init__(self, anchors: pa.Table, rows: pa.Table, length: int) -> None:
        self._length = length
        self._moments = [
            to_padded_matrices(
                *(
                    pc.struct_field(table[f"segments_{length}"], moment)
                    for table in (anchors, rows)
                )
            )
            for moment in ("means", "deviations")
        ]

    def of(
        self, anchor_idx: np.ndarray, row_idx: np.ndarray, batch: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper score bounds for each pair. `row_idx` is relative to the start of `batch`."""

        def compute_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_sparse = len(row_idx) * _CELLS_PER_PAIR < len(left) * len(right)
            return (
                pair_inner_products(left, right, anchor_idx, row_idx)
                if is_sparse
                else (left @ right.T)[anchor_idx, row_idx]
            )

        centre, slack = (
            self._length * compute_products(left, right[batch])
            for left, right in self._moments
        )
        return centre - slack, centre + slack


def best_in_bands(
    anchors: pa.Table, rows: pa.Table, k: int, same_label: bool, lengths: Sequence[int]
) -> Iterator[dict]:
    """Yield a tile's top `k` rows per anchor and band. Labels must match if `same_label`, and differ otherwise."""
    anchor_ids = numbers(anchors["vec_id"])
    row_ids = numbers(rows["vec_id"])
    labels = numbers(
        pa.concat_arrays(
            [to_contiguous_array(anchors["label"]), to_contiguous_array(rows["label"])]
        )
        .dictionary_encode()
        .indices
    )
    is_eligible = (labels[: len(anchors), None] == labels[len(anchors) :]) == same_label
    is_eligible &= anchor_ids[:, None] != row_ids
    anchor_vectors, row_vectors = to_exact_matrices(anchors, rows)
    levels = [SegmentBounds(anchors, rows, length) for length in lengths]
    margin = _ROUNDING_TOLERANCE * inner_product_bound(anchor_vectors, row_vectors)

    top_k = _TopKPerBand(anchors["bands"], k)
    batch = slice(0, _INITIAL_BATCH_ROWS)
    while batch.start < len(rows):
        (min_scores, max_scores), (anchor_idx, row_idx) = top_k.sought(), np.nonzero(
            is_eligible[:, batch]
        )
        for level in levels:
            lower, upper = level.of(anchor_idx, row_idx, batch)
            is_candidate = (upper + margin >= min_scores[anchor_idx]) & (
                lower - margin <= max_scores[anchor_idx]
            )
            anchor_idx = anchor_idx[is_candidate]
            row_idx = row_idx[is_candidate]
        top_k.offer(
            anchor_idx,
            row_ids[batch][row_idx],
            pair_inner_products(
                anchor_vectors, row_vectors[batch], anchor_idx, row_idx
            ).astype(np.int64),
        )
        batch = slice(batch.stop, 2 * batch.stop)
    yield top_k.columns(anchor_ids)


class _TopKPerBand:
    """The running top `k` rows per band. Ids arrive in ascending order, so a full band only accepts higher scores."""

    def __init__(self, bands: pa.ChunkedArray, k: int) -> None:
        self._k = k
        self._bounds = bounds_of(numbers(pc.list_value_length(bands)))
        flat_bands = to_contiguous_array(pc.list_flatten(bands))
        self._names, lows, self._highs = (
            numbers(flat_bands.field(name)) for name in ("name", "low", "high")
        )
        self._floors = lows.copy()
        self._held = np.zeros((3, 0), np.int64)

    def sought(self) -> tuple[np.ndarray, np.ndarray]:
        """Return, per anchor, the minimum and maximum score that any of its bands still accepts."""
        starts = self._bounds[:-1]
        return np.minimum.reduceat(self._floors, starts), np.maximum.reduceat(
            self._highs, starts
        )

    def offer(
        self, anchor_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        sizes = np.diff(self._bounds)[anchor_idx] * (
            scores >= self.sought()[0][anchor_idx]
        )
        band = concat_ranges(self._bounds[anchor_idx], sizes)
        scores = np.repeat(scores, sizes)
        ids = np.repeat(ids, sizes)
        in_band = (scores >= self._floors[band]) & (scores <= self._highs[band])
        band, scores, ids = merged = np.hstack(
            [self._held, np.stack([band, scores, ids])[:, in_band]]
        )
        band, scores, ids = merged = merged[:, np.lexsort((ids, -scores, band))]
        rank = np.arange(len(band)) - np.searchsorted(band, band) + 1
        self._held, self._floors[band[rank == self._k]] = (
            merged[:, rank <= self._k],
            scores[rank == self._k] + 1,
        )

    def columns(self, anchor_ids: np.ndarray) -> dict:
        band, scores, ids = self._held
        anchor_idx = bounds_to_segment_ids(self._bounds)[band]
        return {
            "anchor_id": anchor_ids[anchor_idx],
            "band": self._names[band],
            "vec_id": ids,
            "score": scores,
        }


def _segment_stats_column(length: int) -> Column:
    @F.arrow_udf("struct<means: array<double>, deviations: array<double>>")
    def segment_stats_udf(vectors: pa.Array) -> pa.Array:
        return compute_segment_stats(vectors, length)

    return segment_stats_udf("vector")


def _make_band(name: Column, low: Column, high: Column) -> Column:
    return F.struct(
        name.alias("name"),
        low.cast("long").alias("low"),
        high.cast("long").alias("high"),
    )
