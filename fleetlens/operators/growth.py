"""Database and table growth trends from daily size snapshots."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.times import moment
from fleetlens.operators.catalog import DATE_TYPES, temporal_columns
from fleetlens.operators.keyed import (
    CAPTURE_KEYS,
    join_summary,
    broadcast_if_small,
    first_per_key,
    top_n_per_key,
)
from fleetlens.operators.ordered import detect_skewed_groups, with_row_numbers
from fleetlens.session import materialize

TABLE_NAME_COLUMNS = ["database_name", "schema_name", "table_name"]

# System and administration databases, which are not relevant to capacity planning.
UNTRACKED_DATABASES = (
    "master",
    "model",
    "msdb",
    "tempdb",
    "DBADB",
    "ReportServerTempDB",
)


def get_recent_snapshot_dates(snapshots: DataFrame, n: int = 5) -> DataFrame:
    """Return each server's last `n` snapshot dates, which need not be consecutive. `slot` 1 is the latest."""
    dates = snapshots.select(
        "server", F.col("captured_at").cast("date").alias("capture_date")
    ).distinct()
    return top_n_per_key(dates, ["server"], [F.desc("capture_date")], n, "slot")


def collect_snapshot_dates(dates: DataFrame) -> DataFrame:
    """Collect the output of `get_recent_snapshot_dates` into one array per server, oldest first."""
    return dates.groupBy("server").agg(
        F.sort_array(F.collect_list("capture_date")).alias("dates")
    )


def size_trends(
    snapshots: DataFrame,
    as_of: datetime,
    n: int = 5,
    excluded_databases: Collection[str] = UNTRACKED_DATABASES,
    dates: DataFrame | None = None,
) -> DataFrame:
    """Return sizes over the last `n` snapshot dates for each database and table present on a server's latest date.

    The `dates` and `sizes_mb` columns are parallel arrays, oldest first, using the last snapshot of each day.
    Databases and tables (`is_table`) are ranked separately per server by their latest size. Pass the
    output of `get_recent_snapshot_dates` as `dates` to avoid recomputing it.
    """
    snapshots_as_of = snapshots.filter(F.col("captured_at") <= moment(as_of))
    dates = broadcast_if_small(
        get_recent_snapshot_dates(snapshots_as_of, n) if dates is None else dates
    )
    tracked_snapshots = (
        snapshots_as_of.filter(
            ~F.lower("database_name").isin(
                [name.lower() for name in excluded_databases]
            )
        )
        .withColumn("capture_date", F.col("captured_at").cast("date"))
        .join(dates, ["server", "capture_date"])
    )
    daily_snapshots = first_per_key(
        tracked_snapshots, ["server", "database_name", "slot"], [F.desc("captured_at")]
    )

    # Prepend the database to its table list as an entry with null names, so one pass aggregates both.
    database_entry = F.array(
        F.struct(F.lit(None), F.lit(None), F.lit(None), "size_mb")
    ).cast(daily_snapshots.schema["table_sizes"].dataType)
    object_sizes = daily_snapshots.select(
        "server",
        "database_name",
        "slot",
        F.inline(F.coalesce(F.concat(database_entry, "table_sizes"), database_entry)),
    )
    slot = F.col("slot")
    size_per_slot = (
        F.max(F.when(slot == slot_number, F.col("size_mb")))
        for slot_number in range(1, n + 1)
    )
    current_objects = (
        object_sizes.groupBy("server", *TABLE_NAME_COLUMNS)
        .agg(
            F.min(slot).alias("slot"),
            F.max(F.when(slot == 1, F.col("row_count"))).alias("row_count"),
            F.array(*size_per_slot).alias("newest_first"),
        )
        .filter(slot == 1)
    )

    trends = join_summary(
        current_objects, collect_snapshot_dates(dates), ["server"], "inner"
    ).select(
        "server",
        F.col("table_name").isNotNull().alias("is_table"),
        *TABLE_NAME_COLUMNS,
        "row_count",
        "dates",
        F.reverse(F.slice("newest_first", 1, F.size("dates"))).alias("sizes_mb"),
    )
    trends = materialize(trends)
    size_order = [F.element_at("sizes_mb", -1).desc(), *TABLE_NAME_COLUMNS]
    return with_row_numbers(
        trends,
        detect_skewed_groups(trends, ["server", "is_table"]),
        size_rank=size_order,
    )


def database_size_trend(trends: DataFrame, top: int | None = 10) -> DataFrame:
    """Return each server's `top` largest databases from `size_trends`, or all if `top` is None."""
    return _top_by_size(trends.filter(~F.col("is_table")), top)


def table_size_trend(trends: DataFrame, top: int | None = None) -> DataFrame:
    """Return each server's tables from `size_trends`, optionally only the `top` largest across its databases."""
    return _top_by_size(trends.filter("is_table"), top)


def _top_by_size(trends: DataFrame, top: int | None) -> DataFrame:
    top_trends = trends if top is None else trends.filter(F.col("size_rank") <= top)
    return top_trends.select(
        "server", "size_rank", *TABLE_NAME_COLUMNS, "row_count", "dates", "sizes_mb"
    )


def find_archive_candidates(
    snapshots: DataFrame, databases: DataFrame, as_of: datetime, top: int = 10
) -> DataFrame:
    """Return each server's fastest-growing tables that still exist and have a date column to archive by."""
    snapshots_as_of = snapshots.filter(F.col("captured_at") <= moment(as_of))
    growing_tables = (
        snapshots_as_of.select(
            *CAPTURE_KEYS, "database_id", "database_name", F.inline("table_sizes")
        )
        .dropna(subset="size_mb")
        .groupBy("server", *TABLE_NAME_COLUMNS)
        .agg(
            F.max("captured_at").alias("captured_at"),
            F.min("captured_at").alias("first_seen_at"),
            F.min_by("size_mb", "captured_at").alias("first_mb"),
            *(
                F.max_by(name, "captured_at").alias(name)
                for name in ("database_id", "size_mb", "row_count")
            ),
        )
        .withColumn(
            "growth_mb",
            (F.col("size_mb") - F.col("first_mb")).try_cast("decimal(18,2)"),
        )
        .filter(F.col("growth_mb") > 0)
    )
    latest_captures = snapshots_as_of.groupBy("server").agg(
        F.max("captured_at").alias("captured_at")
    )
    catalog_keys = ["server", "database_id", "schema_name", "table_name"]
    date_column_counts = (
        temporal_columns(databases, DATE_TYPES)
        .groupBy(*catalog_keys)
        .agg(F.count("*").cast("int").alias("date_columns"))
    )
    candidates = growing_tables.join(latest_captures, CAPTURE_KEYS).join(
        date_column_counts, catalog_keys
    )
    return top_n_per_key(
        candidates,
        ["server"],
        [F.desc("growth_mb"), *TABLE_NAME_COLUMNS],
        top,
        "growth_rank",
    ).select(
        "server",
        "growth_rank",
        *TABLE_NAME_COLUMNS,
        "size_mb",
        "row_count",
        "growth_mb",
        "first_seen_at",
        "date_columns",
    )
