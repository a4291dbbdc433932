"""Space usage of drives, volumes and database files, and the space reclaimed by shrinking files."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.logic import is_true, code_to_label
from fleetlens.functions.numbers import (
    BYTES_PER_GB,
    PAGES_PER_GB,
    PAGES_PER_MB,
    percentage,
    integer_divide,
    rounded_ratio,
)
from fleetlens.functions.text import concat
from fleetlens.operators.keyed import CAPTURE_KEYS, get_latest_capture
from fleetlens.operators.ordered import WindowColumns, detect_skewed_groups, running

FILE_KEYS = ["server", "database_name", "file_id"]
MIN_FREE_PCT = 10
SHRINK_FREE_PCT = 20

# Drive lines have the format `name|capacity%free*`, in MB. One decimal place is enough to round to whole MB.
_MEGABYTES_PATTERN = r" *([0-9]{1,15}(?:\.[0-9])?)(?:(?<=\.[0-9])[0-9]*)? *"
DRIVE_LINE_PATTERN = rf"^([A-Za-z]:[^|]*)\|{_MEGABYTES_PATTERN}%{_MEGABYTES_PATTERN}\*"
DRIVE_METRIC_COLUMNS = [
    "drive",
    "total_gb",
    "used_gb",
    "free_gb",
    "pct_full",
    "is_flagged",
]
DRIVE_LIMIT_PCT = 90


def drive_usage(
    log_lines: DataFrame, as_of: datetime, limit_pct: int = DRIVE_LIMIT_PCT
) -> DataFrame:
    """Return usage in whole GB from each server's latest drive listing, skipping malformed lines."""
    lines = get_latest_capture(log_lines.filter(F.col("log_name") == "drive"), as_of)
    valid_lines = (
        lines.filter(F.col("line_text").rlike(DRIVE_LINE_PATTERN))
        .select("server", "line_no", "line_text")
        .distinct()
    )
    return with_drive_metrics(valid_lines, limit_pct).drop("line_text")


def with_drive_metrics(lines: DataFrame, limit_pct: int = DRIVE_LIMIT_PCT) -> DataFrame:
    """Parse `line_text` and add the `DRIVE_METRIC_COLUMNS`, which are null for malformed lines."""
    drive_name, *sizes = (
        F.regexp_extract("line_text", DRIVE_LINE_PATTERN, group) for group in (1, 2, 3)
    )
    sizes = dict(
        zip(
            ("capacity_mb", "free_mb"),
            (size.try_cast("decimal(16,1)") for size in sizes),
        )
    )
    total_gb, free_gb = (
        rounded_ratio(F.floor(size), 1024, 0).cast("long") for size in sizes
    )
    capacity_mb, free_mb = (F.round(size).cast("long") for size in sizes)
    metrics = lines.withColumns(sizes).select(
        *lines.columns,
        F.nullif(F.rtrim(drive_name), F.lit("")).alias("drive"),
        total_gb.alias("total_gb"),
        (total_gb - free_gb).alias("used_gb"),
        free_gb.alias("free_gb"),
        percentage(capacity_mb - free_mb, capacity_mb, 0)
        .cast("long")
        .alias("pct_full"),
    )
    return metrics.withColumn(
        "is_flagged",
        F.when(F.col("drive").isNotNull(), is_true(F.col("pct_full") > limit_pct)),
    )


def explode_database_files(snapshots: DataFrame) -> DataFrame:
    """Explode storage snapshots into one row per database file, keeping duplicates."""
    return snapshots.select(
        *CAPTURE_KEYS,
        "database_id",
        "database_name",
        F.explode("db_files").alias("file"),
    ).select(*CAPTURE_KEYS, "database_id", "database_name", "file.*")


def volume_readings(snapshots: DataFrame) -> DataFrame:
    """Return the volume stats reported by each database file, with `free_pct`.

    Files on the same volume may report different values.
    """
    total = F.col("total_bytes")
    available = F.col("available_bytes")
    return (
        explode_database_files(snapshots)
        .filter(F.col("mount_point").isNotNull() & available.isNotNull() & (total > 0))
        .select(
            *CAPTURE_KEYS,
            "mount_point",
            total,
            available,
            percentage(available, total).alias("free_pct"),
        )
    )


def find_low_disk_volumes(
    snapshots: DataFrame, as_of: datetime, min_free_pct: float = MIN_FREE_PCT
) -> DataFrame:
    """Return distinct volume readings in each server's latest capture whose rounded `free_pct` is below `min_free_pct`."""
    total = F.col("total_bytes")
    available = F.col("available_bytes")
    return (
        volume_readings(get_latest_capture(snapshots, as_of))
        .filter(F.col("free_pct") < min_free_pct)
        .distinct()
        .select(
            "server",
            "mount_point",
            total,
            available,
            "captured_at",
            rounded_ratio(total, BYTES_PER_GB).alias("total_gb"),
            rounded_ratio(total - available, BYTES_PER_GB).alias("used_gb"),
            rounded_ratio(available, BYTES_PER_GB).alias("free_gb"),
            "free_pct",
        )
    )


def _usage_columns(limit_pct: float) -> list[Column]:
    size = F.col("size_pages")
    growth = F.col("growth")
    max_size = F.col("max_size_pages")
    pct_full = percentage(F.col("used_pages"), size)
    growth_mb = F.format_number(rounded_ratio(growth, PAGES_PER_MB, 0), 0)
    max_size_gb = F.format_number(rounded_ratio(max_size, PAGES_PER_GB), 2)
    return [
        F.col("physical_name"),
        rounded_ratio(size, PAGES_PER_GB).alias("size_gb"),
        rounded_ratio(size - F.col("used_pages"), PAGES_PER_GB).alias("free_gb"),
        pct_full.alias("pct_full"),
        is_true(pct_full > limit_pct).alias("is_flagged"),
        rounded_ratio(F.col("total_bytes"), BYTES_PER_GB).alias("disk_total_gb"),
        rounded_ratio(F.col("available_bytes"), BYTES_PER_GB).alias("disk_free_gb"),
        F.when(growth == 0, "OFF").otherwise("ON").alias("auto_growth"),
        F.when(F.col("is_percent_growth"), concat(growth, "%"))
        .otherwise(concat(growth_mb, " MB"))
        .alias("growth_step"),
        F.when(max_size == -1, "UNLIMITED")
        .otherwise(concat(max_size_gb, " GB"))
        .alias("max_size"),
    ]


def get_mounted_files(snapshots: DataFrame, as_of: datetime) -> DataFrame:
    """Return the distinct files that have a mount point in each server's latest capture."""
    return (
        explode_database_files(get_latest_capture(snapshots, as_of))
        .dropna(subset="mount_point")
        .distinct()
    )


def temp_file_usage(
    snapshots: DataFrame, as_of: datetime, limit_pct: float = 80
) -> DataFrame:
    """Return the size, utilization, disk space and growth settings of each tempdb file."""
    return compute_temp_file_usage(get_mounted_files(snapshots, as_of), limit_pct)


def user_file_usage(
    snapshots: DataFrame, databases: DataFrame, as_of: datetime, limit_pct: float = 80
) -> DataFrame:
    """Return the size, utilization, disk space and growth settings of each file in the online user databases."""
    return compute_user_file_usage(
        get_mounted_files(snapshots, as_of), databases, limit_pct
    )


def compute_temp_file_usage(files: DataFrame, limit_pct: float = 80) -> DataFrame:
    """Compute `temp_file_usage` from the output of `get_mounted_files`."""
    tempdb_files = files.filter(F.col("database_name") == "tempdb")
    return tempdb_files.select(
        "server", "file_id", "file_name", *_usage_columns(limit_pct)
    )


def compute_user_file_usage(
    files: DataFrame, databases: DataFrame, limit_pct: float = 80
) -> DataFrame:
    """Compute `user_file_usage` from the output of `get_mounted_files`."""
    online_databases = databases.filter(
        (F.col("database_id") > 4) & (F.col("state") == "ONLINE")
    )
    files = files.join(online_databases, ["server", "database_id"], "left_semi")
    file_type = code_to_label(F.col("file_type"), {0: "DATA", 1: "LOG"}).alias(
        "file_type"
    )
    return files.select(*FILE_KEYS, "file_name", file_type, *_usage_columns(limit_pct))


def _whole_mb_columns() -> list[Column]:
    return [
        integer_divide(F.col(f"{name}_pages"), PAGES_PER_MB).alias(f"{name}_mb")
        for name in ("size", "used")
    ]


def _target_free_mb(used_mb: Column, free_pct: float) -> Column:
    """Compute headroom in MB as a percentage of used space (not file size), rounded up."""
    return F.ceil(used_mb * F.lit(Decimal(str(free_pct)) / 100)).cast("long")


def shrink_candidates(
    snapshots: DataFrame, as_of: datetime, free_pct: float = SHRINK_FREE_PCT
) -> DataFrame:
    """Return files larger than their used space plus headroom, with the MB that shrinking would reclaim."""
    return (
        explode_database_files(get_latest_capture(snapshots, as_of))
        .select(*FILE_KEYS, "file_name", *_whole_mb_columns())
        .withColumn("target_free_mb", _target_free_mb(F.col("used_mb"), free_pct))
        .withColumn("target_size_mb", F.col("used_mb") + F.col("target_free_mb"))
        .withColumn("excess_mb", F.col("size_mb") - F.col("target_size_mb"))
        .filter(F.col("excess_mb") > 0)
        .distinct()
    )


def shrink_history(
    snapshots: DataFrame, free_pct: float = SHRINK_FREE_PCT
) -> DataFrame:
    """Return every capture in which a file's size, in whole MB, decreased since its previous reading."""
    file_sizes = (
        explode_database_files(snapshots)
        .dropna(subset="size_pages")
        .select(
            *FILE_KEYS, "captured_at", "file_name", "file_type", *_whole_mb_columns()
        )
    )
    size = F.col("size_mb")
    previous_size = F.col("previous.size_mb")
    window_columns = WindowColumns(
        ["captured_at"], latest={"previous": F.struct("size_mb", "used_mb")}
    )
    return (
        running(
            file_sizes,
            detect_skewed_groups(file_sizes, FILE_KEYS),
            window_columns,
            drop_copies=True,
        )
        .filter(size < previous_size)
        .select(
            *FILE_KEYS,
            "captured_at",
            "file_name",
            code_to_label(F.col("file_type"), {0: "ROWS", 1: "LOG"}).alias("file_type"),
            previous_size.alias("before_mb"),
            size.alias("after_mb"),
            (previous_size - size).alias("shrunk_mb"),
            "used_mb",
            _target_free_mb(F.col("previous.used_mb"), free_pct).alias(
                "target_free_mb"
            ),
        )
    )
