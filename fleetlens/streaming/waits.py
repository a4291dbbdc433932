"""Streaming wait intervals and hourly health grades. The latest counter values are kept in Spark's state store."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.times import epoch_micros, hour_start
from fleetlens.operators import waits
from fleetlens.operators.hosts import SERVER_HOUR_KEYS
from fleetlens.operators.keyed import join_summary
from fleetlens.operators.waits import COUNTERS, READING_KEYS
from fleetlens.plans.wait_log import (
    upsert_intervals,
    read_unprocessed_intervals,
    update_top_waits,
)
from fleetlens.session import materialize, get_shuffle_partitions
from fleetlens.sources.files import FileStore
from fleetlens.sources.table import Table, get_batch_load_id
from fleetlens.streaming.batches import start
from fleetlens.streaming.counters import (
    pair_readings_on_arrival,
    pair_readings_on_hour_close,
)

WATERMARK_DELAY = timedelta(hours=2)


def stream_wait_intervals(
    wait_stats: DataFrame, output: str, every: timedelta | None = None
) -> StreamingQuery:
    """Append each new row's interval to table `intervals`. A late row also corrects the interval it splits."""
    pairs_df = pair_readings_on_arrival(
        wait_stats, _get_server_group_count(wait_stats, output)
    )
    return start(
        pairs_df,
        output,
        lambda batch_df, batch_id: _write_batch_intervals(batch_df, batch_id, output),
        every,
    )


def stream_wait_health(
    wait_stats: DataFrame, output: str, every: timedelta | None = None
) -> StreamingQuery:
    """Add each capture's top waits to table `top_waits` and recompute its hourly grade in table `hours`."""
    hour_column = {"hour_start": hour_start(F.col("captured_at"))}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        intervals_table = _write_batch_intervals(batch_df, batch_id, output)
        top_waits_table = Table(
            batch_df.sparkSession, f"{output}/top_waits", "captured_at"
        )
        update_top_waits(intervals_table, top_waits_table)

        hourly_table = Table(batch_df.sparkSession, f"{output}/hours", "hour_start")
        unprocessed_df, load_id = read_unprocessed_intervals(
            intervals_table, hourly_table
        )
        changed_keys_df = materialize(
            unprocessed_df.withColumns(hour_column).select(*SERVER_HOUR_KEYS).distinct()
        )
        top_waits_df = join_summary(
            top_waits_table.read(hourly_table.periods_of(changed_keys_df)).withColumns(
                hour_column
            ),
            changed_keys_df,
            SERVER_HOUR_KEYS,
            "left_semi",
        )
        hourly_table.upsert(
            waits.wait_health(waits.wait_categories(top_waits_df)),
            SERVER_HOUR_KEYS,
            removing=changed_keys_df,
            load=load_id,
        )

    pairs_df = pair_readings_on_arrival(
        waits.exclude_wait_types(wait_stats),
        _get_server_group_count(wait_stats, output),
    )
    return start(pairs_df, output, process_batch, every, compacting=["hours"])


def stream_closed_wait_hours(
    wait_stats: DataFrame,
    output: str,
    every: timedelta | None = None,
    delay: timedelta = WATERMARK_DELAY,
    most_ahead: timedelta | None = None,
) -> StreamingQuery:
    """Append one final grade per server and hour to table `hours`, for append-only sinks.

    An hour closes when the latest capture across the fleet is `delay` past its end. Its intervals are then written
    to table `intervals`. Later rows do not change the result: duplicates are dropped and new rows go to `quarantine`.

    A server whose clock is far ahead would advance the watermark for all others. If `most_ahead` is set, a capture
    dated more than that after its file's modification time does not advance the watermark and is also quarantined.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        incoming_df = materialize(batch_df)
        intervals_table = Table(spark, f"{output}/intervals", "captured_at")
        closed_df = waits.compute_counter_deltas(incoming_df.filter(~F.col("is_past")))
        intervals_table.append(closed_df, get_batch_load_id(batch_id))
        hourly_table = Table(spark, f"{output}/hours", "hour_start")
        periods = hourly_table.periods_of(
            closed_df.select(hour_start(F.col("captured_at")).alias("hour_start"))
        )
        hourly_table.append_new(
            waits.wait_health(waits.wait_categories(waits.top_waits(closed_df))),
            SERVER_HOUR_KEYS,
            periods,
        )

        quarantine_table = Table(spark, f"{output}/quarantine", "captured_at")
        rejected_df = incoming_df.filter("is_past").select(*READING_KEYS, *COUNTERS)
        if (
            periods := intervals_table.periods_of(rejected_df)
        ) or not quarantine_table.exists():
            quarantine_table.append_new(
                intervals_table.unstored(rejected_df.distinct(), READING_KEYS, periods),
                READING_KEYS,
                periods,
            )

    is_future_dated = (
        F.lit(False) if most_ahead is None else _is_ahead_of_file_time(most_ahead)
    )
    pairs_df = pair_readings_on_hour_close(
        wait_stats, _get_server_group_count(wait_stats, output), delay, is_future_dated
    )
    return start(pairs_df, output, process_batch, every)


def _is_ahead_of_file_time(most_ahead: timedelta) -> Column:
    clock_skew_micros = epoch_micros(F.col("captured_at")) - F.unix_micros(
        "_metadata.file_modification_time"
    )
    return clock_skew_micros > most_ahead // timedelta(microseconds=1)


def _get_server_group_count(wait_stats: DataFrame, output: str) -> int:
    """Return the number of server groups, which equals the state partition count. Both are fixed on the first run."""
    return FileStore(wait_stats.sparkSession, output).fixed_number(
        "_server_groups", get_shuffle_partitions(wait_stats)
    )


def _write_batch_intervals(batch_df: DataFrame, batch_id: int, output: str) -> Table:
    # State is only committed if the micro-batch is evaluated, so materialize it even on a replay.
    intervals_table = Table(batch_df.sparkSession, f"{output}/intervals", "captured_at")
    incoming_df = materialize(batch_df)
    upsert_intervals(
        intervals_table,
        incoming_df.filter(~F.col("is_past")),
        incoming_df.filter("is_past"),
        get_batch_load_id(batch_id),
    )
    return intervals_table
