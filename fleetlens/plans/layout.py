"""Copy incoming exports into a layout optimized for data skipping over long histories.

Date partitions enable partition pruning for time windows. A capture index does the same for each server's latest
capture. Sessions are also bucketed by key, so deduplication and blocking-pair joins do not shuffle them.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators import logs
from fleetlens.session import get_shuffle_partitions
from fleetlens.sources.arrivals import unseen_rows
from fleetlens.sources.exports import BATCH_BYTES, BUCKET_KEYS, Exports
from fleetlens.sources.schemas import ROW_DATE, SNAPSHOT_ROWS
from fleetlens.sources.table import Table
from fleetlens.streaming.batches import start, trigger

DATED_EXPORTS = (
    "wait_stats",
    "host_polls",
    "slow_queries",
    "log_lines",
    "admin_log",
    "storage_snapshots",
    "session_captures",
)


def row_date(name: str, time_format: str = logs.EVENT_TIME_FORMAT) -> Column:
    """Return the partition date that jobs filter on: the event date, or the capture date for snapshot rows."""
    event_time_by_export = {
        "slow_queries": F.col("logged_at"),
        "log_lines": F.when(
            F.col("log_name") == "event", logs.event_time(time_format)
        ).otherwise(F.col("logged_at")),
        "admin_log": F.col("started_at"),
    }
    time_col = event_time_by_export.get(name, F.col("captured_at"))
    if name in SNAPSHOT_ROWS:
        time_col = F.coalesce(
            F.when(~F.expr(SNAPSHOT_ROWS[name]), time_col), "captured_at"
        )
    return time_col.cast("date")


def partition_export(
    exports: Exports,
    name: str,
    output: str,
    trigger_interval: timedelta | None = None,
    time_format: str = logs.EVENT_TIME_FORMAT,
    batch_bytes: int = BATCH_BYTES,
    num_buckets: int | None = None,
) -> StreamingQuery:
    """Stream the files in an export's subfolder into the exports folder `output`, partitioned by `row_date`.

    Sessions use `num_buckets` buckets (default: the shuffle partition count); the count is fixed by the first run.
    They are written at least once: an interruption may create duplicates, which all operators tolerate. The other
    exports are written exactly once.
    """
    target = Exports(exports.spark, output)
    with unseen_rows(exports, name, Table(exports.spark, f"{output}/_checked/{name}")):
        dated_df = exports.stream(name, batch_bytes).withColumn(
            ROW_DATE, row_date(name, time_format)
        )
    writer = dated_df.writeStream.option(
        "checkpointLocation", target.progress_path(name)
    ).trigger(**trigger(trigger_interval))
    if name not in BUCKET_KEYS:
        return writer.start(target.path(name), "parquet", partitionBy=ROW_DATE)

    num_buckets = target.declare_buckets(
        name, num_buckets or get_shuffle_partitions(dated_df)
    )
    table = target.bucketed_table(name)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        aligned_df = batch_df.select(*batch_df.sparkSession.table(table).columns)
        aligned_df.repartition(num_buckets, *BUCKET_KEYS[name]).write.insertInto(table)

    return writer.foreachBatch(write_batch).start()


def index_captures(
    exports: Exports,
    name: str,
    trigger_interval: timedelta | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Index the dates and files that contain each series of a partitioned export, for use by `Exports.latest`."""

    def index_batch(batch_df: DataFrame, _: int) -> None:
        Exports(batch_df.sparkSession, exports.folder).index(name).add(batch_df)

    index = exports.index(name)
    entries_df = index.sightings(exports.stream(index.series.export, batch_bytes))
    return start(
        entries_df,
        exports.index_path(name),
        index_batch,
        trigger_interval,
        compacting=index.TABLES,
    )
