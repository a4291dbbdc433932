"""Store a corpus in blocks of whole documents, for operators that need corpus-wide statistics for every word.

Each block pre-aggregates its keys before the shuffle, so a key that occurs in every document is shuffled only once
per block. Block and shard sizes are bounded; only their count grows with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlens.llm.arrays import factorize_keys, iter_batch_slices
from fleetlens.llm.exchange import Columns, exchange, group_for_cogroup
from fleetlens.scratch import ScratchStorage

BLOCK_BYTES_CONF = "spark.fleetlens.llm.blockBytes"
DEFAULT_BLOCK_BYTES = 3 << 20


@dataclass(frozen=True)
class Blocks:
    """A materialized `table` of `block` and `payload` columns. `size` is the total uncompressed size in bytes."""

    table: DataFrame
    size: int
    block_bytes: int
    scratch: ScratchStorage

    @classmethod
    def of(
        cls, docs: DataFrame, scratch: ScratchStorage, block_bytes: int | None = None
    ) -> Blocks:
        """Materialize rows with a `text` column as fixed blocks, so retried tasks produce the same requests."""
        block_bytes = block_bytes or int(
            docs.sparkSession.conf.get(BLOCK_BYTES_CONF, str(DEFAULT_BLOCK_BYTES))
        )

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch[part]
                for batch in batches
                for part in iter_batch_slices(batch["text"], block_bytes)
            )
            for block_id, chunk in enumerate(
                chunks, TaskContext.get().partitionId() << 24
            ):
                rows = chunk.append_column(
                    "block", pa.array(np.full(len(chunk), block_id))
                )
                payload = zstandard.compress(
                    b"".join([rows.schema.serialize(), rows.serialize()]), 1
                )
                yield pa.record_batch(
                    {"block": [block_id], "size": [chunk.nbytes], "payload": [payload]}
                )

        table = scratch.store_in_buckets(
            docs.mapInArrow(build_blocks, "block long, size long, payload binary"),
            "block",
        )
        return cls(
            table, table.agg(F.sum("size")).first()[0] or 0, block_bytes, scratch
        )

    def aggregate(
        self,
        map_fn: Callable[[pa.RecordBatch], Columns],
        reduce_fn: Callable[..., Columns],
        keys_per_byte: float,
        passes: int = 1,
    ) -> list[DataFrame]:
        """Aggregate the sorted 64-bit hash keys and values that `map_fn` emits per block, and materialize the results.

        `reduce_fn` receives all rows for a key together. `keys_per_byte` (of text) determines the shard count. With
        multiple `passes`, each shuffles a subset of the shards, which takes more time but less disk space.
        """
        shard_count = max(
            1, math.ceil(2 * keys_per_byte * self.size / self.block_bytes)
        )
        passes = min(passes, shard_count)

        def run_pass(pass_index: int) -> DataFrame:
            def map_to_shards(payload: bytes) -> Columns:
                columns = map_fn(rows_of(payload))
                shards = (
                    (columns[0] >> np.uint64(32)) * np.uint64(shard_count)
                    >> np.uint64(32)
                ).astype(np.int32)
                pass_slice = slice(
                    *np.searchsorted(
                        shards,
                        [
                            shard_count * i // passes
                            for i in (pass_index, pass_index + 1)
                        ],
                    )
                )
                return [column[pass_slice] for column in (shards, *columns)]

            return exchange(
                self.table,
                map_to_shards,
                lambda _, *columns: reduce_fn(*columns),
                shard_count,
                self.scratch,
            )

        return [run_pass(pass_index) for pass_index in range(passes)]

    def map(self, func: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
        """Apply `func` to each block's documents. It must return the columns of `schema`."""
        build_table = make_table_builder(schema)

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for payload in (
                payload for batch in batches for payload in batch["payload"]
            ):
                yield from build_table(func(rows_of(payload.as_py()))).to_batches()

        return self.table.select("payload").mapInArrow(process_batches, schema)

    def visit(
        self,
        side_dfs: Sequence[DataFrame],
        func: Callable[[pa.RecordBatch, pa.Table], dict],
        schema: str,
    ) -> DataFrame:
        """Like `map`, but `func` also receives the `side_dfs` rows cogrouped by `block`. Only those are shuffled."""
        build_table = make_table_builder(schema)

        def process_block(block: pa.Table, side_rows: pa.Table) -> pa.Table:
            return build_table(func(rows_of(block["payload"][0].as_py()), side_rows))

        cogrouped = group_for_cogroup(self.table, "block").cogroup(
            group_for_cogroup(reduce(DataFrame.unionByName, side_dfs), "block")
        )
        return cogrouped.applyInArrow(process_block, schema)

    def visit_in_passes(
        self,
        side_dfs: Sequence[DataFrame],
        func: Callable[[pa.RecordBatch, pa.Table], dict],
        schema: str,
        passes: int,
    ) -> list[DataFrame]:
        """Run `visit` on one subset of blocks at a time, materializing each result to limit shuffle disk usage."""

        def run_pass(pass_index: int) -> DataFrame:
            is_in_pass = F.pmod(F.xxhash64("block"), F.lit(passes)) == pass_index
            pass_blocks = replace(self, table=self.table.filter(is_in_pass))
            return self.scratch.store(
                pass_blocks.visit(
                    [df.filter(is_in_pass) for df in side_dfs], func, schema
                )
            )

        return [run_pass(pass_index) for pass_index in range(passes)]


def rows_of(payload: bytes) -> pa.RecordBatch:
    """Deserialize a block's payload into its documents, including the `block` id column."""
    return pa.ipc.open_stream(zstandard.decompress(payload)).read_next_batch()


def make_table_builder(schema: str) -> Callable[[dict], pa.Table]:
    """Return a function that converts a dict of arrays to an Arrow table with the given Spark schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return (
        lambda columns: pa.table(columns).select(arrow_schema.names).cast(arrow_schema)
    )


def counts_elsewhere(keys: np.ndarray, counts: np.ndarray) -> Columns:
    """Return each key's count in all other blocks, for `Blocks.aggregate`. Most are zero, so they compress well."""
    key_indices = factorize_keys(keys)[1]
    return [np.bincount(key_indices, counts).astype(np.int64)[key_indices] - counts]
