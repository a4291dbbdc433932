"""Index that locates the latest state of each series in a date-partitioned export with a long history.

In a large fleet, nearly every date holds some server's last capture, so partition pruning alone is not enough. The
index also tracks the files containing each series' last capture of the day, so reports read only those files.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.times import moment
from fleetlens.session import materialize
from fleetlens.sources.schemas import ROW_DATE, SNAPSHOT_ROWS
from fleetlens.sources.table import Table

# Maximum number of files selected by name, oldest first. Date partitions beyond this limit are scanned in full.
MOST_PICKED_FILES = 10_000


@dataclass(frozen=True)
class Series:
    """A subset of `export`, filtered by `rows`, from which reports need only the latest records by `time` per `keys`."""

    export: str
    rows: str
    keys: tuple[str, ...] = ("server",)
    time: str = "captured_at"


INDEXED_SERIES = {name: Series(name, rows) for name, rows in SNAPSHOT_ROWS.items()} | {
    "backups": Series(
        "admin_log",
        "kind = 'backup' AND media_set_id IS NOT NULL",
        ("server", "database_name", "op_type"),
        "ended_at",
    ),
}


class LatestIndex:
    """Index keyed by series and `row_date`: table `days` stores `first_at`, and `closing` stores `last_at` and its files."""

    TABLES = ("days", "closing")

    def __init__(self, spark: SparkSession, path: str, series: Series) -> None:
        self.series = series
        self._day = [*series.keys, ROW_DATE]
        self.days = Table(spark, f"{path}/days", ROW_DATE, "month")
        self.closing = Table(spark, f"{path}/closing", ROW_DATE, "day")

    def sightings(self, export_df: DataFrame) -> DataFrame:
        """Select the keys, timestamps and file metadata that `add` needs from a batch or streaming read of the export."""
        modified_at = F.unix_micros("_metadata.file_modification_time").alias(
            "modified_at"
        )
        series_df = export_df.filter(self.series.rows)
        return series_df.select(
            *self._day,
            F.col(self.series.time).alias("at"),
            "_metadata.file_name",
            modified_at,
        ).dropna()

    def add(self, entries_df: DataFrame) -> None:
        """Merge entries into the index. Idempotent and order-independent; a capture may span several files and calls."""
        distinct_df = materialize(entries_df.distinct())
        first_at_df = distinct_df.select(*self._day, F.col("at").alias("first_at"))
        existing_df = self.days.matching(first_at_df, self._day)
        earliest_df = (
            first_at_df.unionByName(existing_df)
            .groupBy(*self._day)
            .agg(F.min("first_at").alias("first_at"))
        )
        self.days.append(earliest_df.subtract(existing_df))

        last_at_df = distinct_df.withColumnRenamed("at", "last_at")
        candidates_df = last_at_df.unionByName(
            self.closing.matching(last_at_df, self._day)
        )
        latest_df = candidates_df.groupBy(*self._day).agg(
            F.max("last_at").alias("last_at")
        )
        self.closing.upsert(
            candidates_df.join(latest_df, latest_df.columns, "left_semi").distinct(),
            self._day,
        )

    def prune(self, export_df: DataFrame, as_of: datetime) -> DataFrame:
        """Prune a scan of the export to a superset of each series' latest rows at or before `as_of`.

        Joining on the required dates enables dynamic partition pruning. Dates from the last indexed date onward are
        included in case the index is stale.
        """
        if (
            not self.closing.exists()
            or (last_indexed_date := self.days.read().agg(F.max(ROW_DATE)).first()[0])
            is None
        ):
            return export_df
        required_df, file_filter = self._places(as_of)
        day_offsets_df = export_df.sparkSession.range(
            (as_of.date() - last_indexed_date).days + 1, numPartitions=1
        )
        # Dynamic partition pruning applies only if the small side of the join has a filter.
        other_dates_df = required_df.filter(
            ~F.col(ROW_DATE).between(last_indexed_date, as_of.date())
        ).select(ROW_DATE)
        dates_df = other_dates_df.union(
            day_offsets_df.select(
                F.date_add(F.lit(last_indexed_date), F.col("id").cast("int"))
            )
        )
        # Safe to broadcast: there is at most one row per calendar day.
        return export_df.filter(file_filter).join(
            F.broadcast(dates_df.distinct()), ROW_DATE, "left_semi"
        )

    def _places(self, as_of: datetime) -> tuple[DataFrame, Column]:
        """Return the dates that may contain a series' latest rows, and a predicate Spark uses to prune their files.

        A date is scanned in full if a series continues past `as_of` on it. Files newer than the index are always read.
        """
        closing_df = self.closing.read()
        keys = list(self.series.keys)
        started_df = self.days.read().filter(F.col("first_at") <= moment(as_of))
        spans_df = started_df.join(closing_df, self._day, "left")
        has_ended = F.col("last_at") <= moment(as_of)
        latest_df = spans_df.groupBy(*keys).agg(
            F.max(F.coalesce(F.when(has_ended, F.col("last_at")), "first_at")).alias(
                "at"
            )
        )
        required_df = spans_df.join(latest_df, keys).filter(
            "last_at IS NULL OR last_at >= at"
        )
        required_df = materialize(
            required_df.select(
                ROW_DATE, F.when(has_ended, F.col("file_name")).alias("file")
            ).distinct()
        )

        selected = required_df.orderBy(ROW_DATE).take(MOST_PICKED_FILES + 1)
        partition_date = F.regexp_extract(
            "_metadata.file_path", rf"/{ROW_DATE}=([^/]+)/[^/]+$", 1
        )
        file_filter = (
            F.col("_metadata.file_name").isin([file for _, file in selected if file])
            | partition_date.isin([str(date) for date, file in selected if not file])
            | (
                F.unix_micros("_metadata.file_modification_time")
                >= (closing_df.agg(F.max("modified_at")).first()[0] or 0)
            )
        )
        return required_df, (
            file_filter | (partition_date >= str(selected[-1][ROW_DATE]))
            if len(selected) > MOST_PICKED_FILES
            else file_filter
        )
