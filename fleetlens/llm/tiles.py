"""Compare a set of query vectors against all rows, in tiles of bounded size.

Both sides are hash-partitioned into blocks by id, so frequent vectors or labels cause no skew. A tile pairs one query
block with one row block. Tasks process each tile with matrix multiplication and emit only the relevant pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import flatten_lists
from fleetlens.llm.blocks import make_table_builder
from fleetlens.llm.exchange import group_round_robin
from fleetlens.scratch import ScratchStorage
from fleetlens.session import get_shuffle_partitions

BLOCK_VALUES_CONF = "spark.fleetlens.llm.blockValues"
DEFAULT_BLOCK_VALUES = 1 << 18

_TILE_KEYS = ["query_block", "row_block"]
# Block sizing treats shorter vectors as having this length, which also bounds the number of pairs per tile.
_MIN_VECTOR_LENGTH = 64
_QUERY_BLOCKS_PER_ROW_BLOCK = 8
_MAX_BROADCAST_BLOCKS = 32
_VALUES_PER_BATCH = 1 << 17


def quantise_embeddings(
    embeddings: DataFrame, scale: float, *extra_cols: str
) -> DataFrame:
    """Quantise each `embedding` as `floor(scale * x)`, returning `vec_id`, the integer `vector` and `extra_cols`.

    Rows are dropped if the id or embedding is null, or if the embedding contains a null or non-finite value. Rows
    are deduplicated by id, keeping the smallest vector.
    """
    values = F.col("embedding").cast("array<double>")
    valid_rows = embeddings.filter(
        F.col("vec_id").isNotNull()
        & F.forall(values, lambda value: F.abs(value) < math.inf)
    )
    row = F.struct(
        F.transform(values, lambda value: F.floor(scale * value)).alias("vector"),
        *extra_cols,
    )
    by_id = valid_rows.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min(row).alias("row")).select("vec_id", "row.*")


@dataclass(frozen=True)
class Tiles:
    """The materialised blocks of `queries` and `rows`, with the block count of each side."""

    queries: DataFrame
    rows: DataFrame
    query_blocks: int
    row_blocks: int
    scratch: ScratchStorage

    @classmethod
    def of(cls, queries: DataFrame, rows: DataFrame, scratch: ScratchStorage) -> Tiles:
        """Pack both inputs into blocks, keeping all columns. Each needs `vec_id` and `vector`, and is read twice."""
        spark = rows.sparkSession
        values_per_block = int(
            spark.conf.get(BLOCK_VALUES_CONF, str(DEFAULT_BLOCK_VALUES))
        )
        num_query_blocks = _block_count(
            queries, values_per_block / _QUERY_BLOCKS_PER_ROW_BLOCK
        )
        num_row_blocks = max(
            _block_count(rows, values_per_block), spark.sparkContext.defaultParallelism
        )
        queries = scratch.store(
            _pack_blocks(queries, "query_block", num_query_blocks, "queries")
        )
        rows = scratch.store(_pack_blocks(rows, "row_block", num_row_blocks, "rows"))
        return cls(queries, rows, num_query_blocks, num_row_blocks, scratch)

    def asking(self, queries: DataFrame) -> Tiles:
        """Return a copy with the same rows and a subset of the original queries, which may have different columns."""
        return replace(
            self,
            queries=self.scratch.store(
                _pack_blocks(queries, "query_block", self.query_blocks, "queries")
            ),
        )

    def scan(
        self, tile_fn: Callable[[pa.Table, pa.Table], Iterable[dict]], schema: str
    ) -> DataFrame:
        """Apply `tile_fn` to each tile's queries and rows, both sorted by id. It must yield the columns of `schema`."""
        rows = self.rows.withColumn(
            "query_block", _explode_block_ids(self.query_blocks)
        )
        if self.query_blocks <= _MAX_BROADCAST_BLOCKS:
            tiles = rows.join(F.broadcast(self.queries), "query_block")
        else:
            queries = self.queries.withColumn(
                "row_block", _explode_block_ids(self.row_blocks)
            )
            tiles = rows.repartition(get_shuffle_partitions(rows), *_TILE_KEYS).join(
                queries.hint("merge"), _TILE_KEYS
            )
        return _map_tiles(tiles.select("queries", "rows"), tile_fn, schema)

    def inner_products(self, pairs: DataFrame) -> DataFrame:
        """Compute `score` for each (`query_id`, `vec_id`) pair. Pairs are shuffled to their tile without vectors."""
        by_tile = pairs.groupBy(
            _assign_block("query_id", self.query_blocks).alias("query_block"),
            _assign_block("vec_id", self.row_blocks).alias("row_block"),
        )
        tile_pairs = by_tile.agg(
            F.collect_list(F.struct("query_id", "vec_id")).alias("pairs")
        )
        can_broadcast = self.query_blocks <= _MAX_BROADCAST_BLOCKS
        tiles = tile_pairs.join(self.rows.hint("merge"), "row_block")
        tiles = tiles.join(
            self.queries.hint("broadcast" if can_broadcast else "merge"), "query_block"
        )
        return _map_tiles(
            tiles.select("queries", "rows", "pairs"),
            _score_pairs,
            "query_id long, vec_id long, score long",
        )


def to_padded_matrices(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> list[np.ndarray]:
    """Convert two list columns to matrices of the same width, zero-padding shorter lists."""
    flattened = [flatten_lists(column) for column in (left, right)]
    width = max(np.diff(bounds).max() for _, bounds in flattened)
    matrices = []
    for values, bounds in flattened:
        matrices.append(np.zeros((len(bounds) - 1, width), values.dtype))
        matrices[-1][np.arange(width) < np.diff(bounds)[:, None]] = values
    return matrices


def to_exact_matrices(queries: pa.Table, rows: pa.Table) -> list[np.ndarray]:
    """Convert a tile's vectors to matrices of the fastest dtype that keeps their inner products exact."""
    matrices = to_padded_matrices(queries["vector"], rows["vector"])
    upper_bound = inner_product_bound(*matrices)
    if upper_bound >= 2.0**62:
        raise OverflowError(
            "These inner products may not fit 64 bits; quantise with a smaller scale."
        )
    return (
        [matrix.astype(np.float64) for matrix in matrices]
        if upper_bound < 2.0**52
        else matrices
    )


def inner_product_bound(left: np.ndarray, right: np.ndarray) -> float:
    return np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max()


def pair_inner_products(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the row-wise inner products of `left[left_idx]` and `right[right_idx]`."""
    products = np.empty(len(left_idx), left.dtype)
    batch_size = _VALUES_PER_BATCH // (left.shape[1] + 1) + 1
    for chunk in (
        slice(start, start + batch_size)
        for start in range(0, len(left_idx), batch_size)
    ):
        products[chunk] = np.einsum(
            "ij,ij->i", left[left_idx[chunk]], right[right_idx[chunk]]
        )
    return products


def _block_count(rows: DataFrame, values_per_block: float) -> int:
    num_rows, max_length = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(
        min(
            math.ceil(
                num_rows * max(max_length or 0, _MIN_VECTOR_LENGTH) / values_per_block
            ),
            num_rows,
        ),
        1,
    )


def _assign_block(key_col: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key_col), F.lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _pack_blocks(
    rows: DataFrame, block_col: str, num_blocks: int, output_col: str
) -> DataFrame:
    by_block = group_round_robin(
        rows.withColumn(block_col, _assign_block("vec_id", num_blocks)),
        block_col,
        num_blocks,
    )
    return by_block.agg(F.collect_list(F.struct(*rows.columns)).alias(output_col))


def _map_tiles(
    tiles: DataFrame, tile_fn: Callable[..., Iterable[dict]], schema: str
) -> DataFrame:
    build_table = make_table_builder(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in (tile for batch in batches for tile in zip(*batch.columns)):
            for columns in tile_fn(
                *(
                    pa.Table.from_struct_array(block.values).sort_by("vec_id")
                    for block in tile
                )
            ):
                yield from build_table(columns).to_batches()

    return tiles.mapInArrow(process_batches, schema)


def _score_pairs(queries: pa.Table, rows: pa.Table, pairs: pa.Table) -> Iterator[dict]:
    indices = np.searchsorted(queries["vec_id"], pairs["query_id"]), np.searchsorted(
        rows["vec_id"], pairs["vec_id"]
    )
    scores = pair_inner_products(*to_exact_matrices(queries, rows), *indices)
    yield {"query_id": pairs["query_id"], "vec_id": pairs["vec_id"], "score": scores}
