"""Per-server and per-volume baseline models, fitted using only aggregations."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.numbers import BYTES_PER_GB
from fleetlens.functions.times import moment, in_lookback_window
from fleetlens.operators.capacity import volume_readings
from fleetlens.operators.hosts import total_cpu
from fleetlens.operators.keyed import CAPTURE_KEYS, join_summary

# Fitted values below EPSILON are floating-point noise. A volume losing at most STABLE_GB_PER_DAY is considered stable.
EPSILON = 1e-6
STABLE_GB_PER_DAY = 0.001


def volume_full_forecast(
    snapshots: DataFrame, as_of: datetime, min_points: int = 3
) -> DataFrame:
    """Fit a linear regression to each volume's free space and forecast the days from `as_of` until it is full."""
    points = (
        volume_readings(snapshots.filter(F.col("captured_at") <= moment(as_of)))
        .groupBy(*CAPTURE_KEYS, "mount_point")
        .agg((F.min("available_bytes") / BYTES_PER_GB).alias("free"))
    )
    day_offset = (F.col("captured_at") - moment(as_of)).cast("decimal(19,6)").cast(
        "double"
    ) / 86_400

    def snap_to_zero(value: Column) -> Column:
        return F.when(F.abs(value) < EPSILON, 0.0).otherwise(value)

    trends = points.groupBy("server", "mount_point").agg(
        F.count("*").alias("points"),
        snap_to_zero(F.regr_slope("free", day_offset)).alias("gb_per_day"),
        snap_to_zero(F.regr_intercept("free", day_offset)).alias("free_gb"),
    )
    fill_rate = -F.col("gb_per_day")
    days_to_full = F.when(
        fill_rate > STABLE_GB_PER_DAY,
        F.greatest(F.col("free_gb") / fill_rate, F.lit(0.0)),
    )
    return trends.filter(F.col("points") >= min_points).withColumn(
        "days_to_full", days_to_full
    )


def cpu_anomalies(
    polls: DataFrame,
    as_of: datetime,
    hours: float = 24,
    min_samples: int = 3,
    z_threshold: float = 3,
) -> DataFrame:
    """Score polls in the lookback window against the server's historical mean CPU for that hour of day.

    `spread` is the root mean square of the server's historical deviations from those means, with a minimum of 1.
    """
    samples = (
        polls.select(
            *CAPTURE_KEYS,
            F.hour("captured_at").alias("hour"),
            total_cpu().alias("total_cpu"),
        )
        .dropna()
        .distinct()
    )
    hourly_stats = (
        samples.filter(F.col("captured_at") < moment(as_of - timedelta(hours=hours)))
        .groupBy("server", "hour")
        .agg(
            F.count("*").alias("samples"),
            F.avg("total_cpu").alias("expected_cpu"),
            F.var_pop("total_cpu").alias("variance"),
        )
    )
    # Each window partition has at most 24 rows, one per hour of day.
    server_window = Window.partitionBy("server")
    pooled_variance = F.sum(F.col("variance") * F.col("samples")).over(
        server_window
    ) / F.sum("samples").over(server_window)
    baseline = hourly_stats.withColumn(
        "spread", F.greatest(F.sqrt(pooled_variance), F.lit(1.0))
    ).filter(F.col("samples") >= min_samples)
    return join_summary(
        samples.filter(in_lookback_window("captured_at", as_of, hours)),
        baseline,
        ["server", "hour"],
        "inner",
    ).select(
        *CAPTURE_KEYS,
        "total_cpu",
        "expected_cpu",
        "spread",
        (
            F.col("total_cpu") - F.col("expected_cpu") > F.col("spread") * z_threshold
        ).alias("is_anomaly"),
    )
