from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.blocks import BLOCK_BYTES_CONF

# Column names that the operators use internally.
CLASHING_NAMES = (
    "block",
    "size",
    "payload",
    "score",
    "spans",
    "ids",
    "words",
    "held_out",
    "row_key",
    "leak",
    "component_id",
    "statistics",
    "tokenizer",
    "n_tokens",
    "item_id",
    "digest",
)


@pytest.fixture
def corpus(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds documents from (doc_id, text) pairs, with extra columns to expose name collisions."""

    def make_corpus(rows: list[tuple[int | None, str | None]]) -> DataFrame:
        columns = {"doc_id": [row[0] for row in rows], "text": [row[1] for row in rows]}
        table = pa.table(
            columns, pa.schema({"doc_id": pa.int64(), "text": pa.string()})
        )
        return (
            spark.createDataFrame(table)
            .coalesce(2)
            .withColumns({name: F.lit("extra") for name in CLASHING_NAMES})
        )

    return make_corpus


@pytest.fixture
def small_blocks(configure) -> None:
    """Lower the block size so that a small test corpus spans many blocks, shards and cells."""
    configure(BLOCK_BYTES_CONF, 12_000)
