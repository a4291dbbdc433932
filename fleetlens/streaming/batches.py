"""Helpers for processing a stream's micro-batches with `foreachBatch`.

Exports can arrive hours late and be redelivered at any time. Jobs therefore keep historical state in tables, and each
micro-batch reads only the periods it affects. Every batch function is idempotent, because Spark may replay a
micro-batch after a restart.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators.keyed import join_summary
from fleetlens.plans.upkeep import MOST_WRITES, compact
from fleetlens.sources.table import Table

COMPACT_EVERY = 2 * MOST_WRITES


def start(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], object],
    every: timedelta | None,
    compacting: Sequence[str] = (),
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch` on each micro-batch.

    `every` is the trigger interval; if it is None, the query processes all available data and then stops. The
    checkpoint is stored in `output` alongside the tables, so a restarted job resumes where it left off. `compacting`
    lists frequently updated tables that need periodic compaction to drop superseded row versions.
    """

    def process_and_compact(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, batch_id)
        for table_name in compacting if (batch_id + 1) % COMPACT_EVERY == 0 else ():
            compact(Table(batch_df.sparkSession, f"{output}/{table_name}"), MOST_WRITES)

    writer = stream.writeStream.foreachBatch(process_and_compact).option(
        "checkpointLocation", f"{output}/progress"
    )
    return writer.trigger(**trigger(every)).start()


def trigger(every: timedelta | None) -> dict:
    return (
        {"availableNow": True}
        if every is None
        else {"processingTime": f"{every.total_seconds():.3f} seconds"}
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate or one fails."""
    while not all([query.awaitTermination(1) for query in queries]):
        pass


def read_affected_groups(
    table: Table, changed_df: DataFrame, keys: Sequence[str], periods: set[int] | None
) -> DataFrame:
    """Read all rows in the given periods of `table` whose `keys` match a row in `changed_df`."""
    return join_summary(
        table.read(periods), changed_df.select(*keys).distinct(), keys, "left_semi"
    )
