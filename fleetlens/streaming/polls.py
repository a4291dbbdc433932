"""Counter history and sliding-window summaries from polls that may arrive out of order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.times import hour_start
from fleetlens.operators import hosts
from fleetlens.operators.hosts import SERVER_HOUR_KEYS
from fleetlens.operators.keyed import CAPTURE_KEYS
from fleetlens.session import materialize
from fleetlens.sources.table import Table
from fleetlens.streaming.batches import start, read_affected_groups

WINDOW_KEY = ["server", "window_start"]


def stream_counter(
    polls: DataFrame,
    output: str,
    every: timedelta | None = None,
    object_name: str = hosts.PLE_OBJECT,
    counter_name: str = hosts.PLE_COUNTER,
    value: str = "ple",
) -> StreamingQuery:
    """Append one performance counter from each new poll to table `samples`."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        samples_table = Table(batch_df.sparkSession, f"{output}/samples", "captured_at")
        samples_table.append_new(
            hosts.counter_samples(batch_df, object_name, counter_name, value),
            [*CAPTURE_KEYS, "counter_name"],
        )

    return start(polls, output, process_batch, every)


def stream_metric_summary(
    polls: DataFrame, output: str, every: timedelta | None = None, hours: int = 24
) -> StreamingQuery:
    """Maintain table `windows`: CPU and PLE per server over windows of `hours` hours that slide on the hour.

    Each poll updates one pre-aggregated row in table `hours`. Windows are computed from those rows, which avoids
    duplicating the poll into every window that contains it.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        spark = batch_df.sparkSession
        samples_table = Table(spark, f"{output}/samples", "hour_start")
        hourly_table = Table(spark, f"{output}/hours", "hour_start")
        windows_table = Table(spark, f"{output}/windows", "window_start")
        incoming_df = materialize(
            batch_df.distinct().withColumn(
                "hour_start", hour_start(F.col("captured_at"))
            )
        )
        periods = samples_table.periods_of(incoming_df)
        samples_table.append_new(incoming_df, CAPTURE_KEYS, periods)
        hourly_table.upsert(
            hosts.hourly_metrics(
                read_affected_groups(
                    samples_table, incoming_df, SERVER_HOUR_KEYS, periods
                )
            ),
            SERVER_HOUR_KEYS,
        )

        stale_windows_df = _get_neighbouring_hours(incoming_df, hours - 1, 0).toDF(
            "window_start"
        )
        required_periods = hourly_table.periods_of(
            _get_neighbouring_hours(incoming_df, hours - 1, hours - 1)
        )
        summary_df = hosts.sliding_window_summary(
            read_affected_groups(
                hourly_table, incoming_df, ["server"], required_periods
            ),
            hours,
        )
        windows_table.upsert(
            summary_df.join(stale_windows_df, "window_start", "left_semi").select(
                *summary_df.columns
            ),
            WINDOW_KEY,
        )

    return start(
        hosts.poll_metrics(polls),
        output,
        process_batch,
        every,
        compacting=["hours", "windows"],
    )


def _get_neighbouring_hours(
    df: DataFrame, hours_before: int, hours_after: int
) -> DataFrame:
    """Return the hours around each distinct hour in `df`, so a very late poll does not affect every hour since."""
    hour = F.col("hour_start")
    one_hour = F.lit(timedelta(hours=1))
    hour_range = F.sequence(
        hour - one_hour * hours_before, hour + one_hour * hours_after, one_hour
    )
    return df.select(hour).distinct().select(F.explode(hour_range).alias("hour_start"))
