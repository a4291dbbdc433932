"""Retention cutoffs and archive run summaries."""

from __future__ import annotations

from calendar import monthrange
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.times import midnight, moment
from fleetlens.operators.ordered import detect_skewed_groups, with_row_numbers


def archive_cutoff(as_of: date, months: int = 3) -> datetime:
    """Return midnight `months` calendar months before `as_of`, clamping the day to the end of the target month."""
    year, month_index = divmod(as_of.year * 12 + as_of.month - 1 - months, 12)
    return datetime(
        year, month_index + 1, min(as_of.day, monthrange(year, month_index + 1)[1])
    )


def expiry_cutoff(as_of: date, days: int) -> datetime:
    return midnight(as_of) - timedelta(days=days)


def is_before_cutoff(time_column: str, cutoff: datetime) -> Column:
    """Return whether `time_column` is strictly before `cutoff`. Null timestamps evaluate to false."""
    return F.col(time_column).isNotNull() & (F.col(time_column) < moment(cutoff))


def archival_summary(runs: DataFrame, day: date) -> DataFrame:
    """Return archive runs that moved rows and were last updated on `day`, numbered per server, newest first."""
    last_updated = F.col("last_updated")
    daily_runs = runs.filter(
        (last_updated >= moment(day))
        & (last_updated < moment(day + timedelta(days=1)))
        & (F.col("row_count") > 0)
    )
    return (
        with_row_numbers(
            daily_runs,
            detect_skewed_groups(daily_runs, ["server"]),
            line_no=[last_updated.desc(), F.desc("row_id")],
        )
        .select(
            "server",
            "line_no",
            "source_table",
            "target_table",
            "filter_text",
            "row_count",
            last_updated,
        )
        .fillna("No Filter", ["filter_text"])
    )
