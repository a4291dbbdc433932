"""Wait statistics analysis: interval deltas, top waits and hourly health status."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.logic import is_true, code_to_label
from fleetlens.functions.numbers import percentage, rounded_ratio
from fleetlens.functions.times import hour_start, moment
from fleetlens.operators.keyed import CAPTURE_KEYS
from fleetlens.operators.ordered import WindowColumns, detect_skewed_groups, running
from fleetlens.operators.windows import prune_date_partitions, filter_lookback_window
from fleetlens.session import materialize
from fleetlens.sources.schemas import ROW_DATE

SERIES_KEYS = ["server", "wait_type"]
READING_KEYS = [*SERIES_KEYS, "captured_at"]
COUNTERS = ["wait_ms", "signal_ms", "tasks"]
CUTOFF_PCT = 99.9
OK, WATCH, ACTION = range(3)

# Wait types from idle background tasks, which are unrelated to the workload.
BENIGN_WAITS = frozenset("""
    BROKER_EVENTHANDLER BROKER_RECEIVE_WAITFOR BROKER_TASK_STOP BROKER_TO_FLUSH BROKER_TRANSMITTER
    CHECKPOINT_QUEUE CHKPT CLR_AUTO_EVENT CLR_MANUAL_EVENT CLR_SEMAPHORE
    DBMIRRORING_CMD DBMIRROR_DBM_EVENT DBMIRROR_EVENTS_QUEUE DBMIRROR_WORKER_QUEUE
    DIRTY_PAGE_POLL DISPATCHER_QUEUE_SEMAPHORE EXECSYNC FSAGENT FT_IFTSHC_MUTEX FT_IFTS_SCHEDULER_IDLE_WAIT
    HADR_CLUSAPI_CALL HADR_FILESTREAM_IOMGR_IOCOMPLETION HADR_LOGCAPTURE_WAIT HADR_NOTIFICATION_DEQUEUE
    HADR_TIMER_TASK HADR_WORK_QUEUE KSOURCE_WAKEUP LAZYWRITER_SLEEP LOGMGR_QUEUE ONDEMAND_TASK_QUEUE
    PWAIT_ALL_COMPONENTS_INITIALIZED QDS_CLEANUP_STALE_QUERIES_TASK_MAIN_LOOP_SLEEP
    QDS_PERSIST_TASK_MAIN_LOOP_SLEEP QDS_SHUTDOWN_QUEUE REQUEST_FOR_DEADLOCK_SEARCH RESOURCE_QUEUE
    SERVER_IDLE_CHECK SLEEP_BPOOL_FLUSH SLEEP_DBSTARTUP SLEEP_DCOMSTARTUP SLEEP_MASTERDBREADY
    SLEEP_MASTERMDREADY SLEEP_MASTERUPGRADED SLEEP_MSDBSTARTUP SLEEP_SYSTEMTASK SLEEP_TASK SLEEP_TEMPDBSTARTUP
    SNI_HTTP_ACCEPT SP_SERVER_DIAGNOSTICS_SLEEP SQLTRACE_BUFFER_FLUSH SQLTRACE_INCREMENTAL_FLUSH_SLEEP
    SQLTRACE_WAIT_ENTRIES WAITFOR WAITFOR_TASKSHUTDOWN WAIT_FOR_RESULTS WAIT_XTP_CKPT_CLOSE WAIT_XTP_HOST_WAIT
    WAIT_XTP_OFFLINE_CKPT_NEW_LOG XE_DISPATCHER_JOIN XE_DISPATCHER_WAIT XE_TIMER_EVENT
""".split())

# Idle worker wait. Included in a capture's total, but excluded from the hourly health status.
DISPATCHER_WAIT = "SOS_WORK_DISPATCHER"

# LIKE patterns matching the wait types in each resource category.
WAIT_CATEGORIES = {
    "cpu": r"SOS\_SCHEDULER\_YIELD",
    "data_io": r"PAGEIOLATCH%",
    "log_io": r"WRITELOG",
    "memory": r"RESOURCE\_SEMAPHORE",
    "lock": r"LCK\_%",
    "network": r"ASYNC\_NETWORK\_IO",
}


def exclude_wait_types(
    waits: DataFrame, ignore: Collection[str] = BENIGN_WAITS
) -> DataFrame:
    """Filter out wait types. Each is an independent series, so filtering first reduces `wait_intervals` input."""
    return waits.filter(~F.col("wait_type").isin(sorted(ignore)))


def get_latest_counters(wait_stats: DataFrame) -> DataFrame:
    """Return the latest row of each series, which is the only state needed to compute later intervals."""
    return wait_stats.groupBy(*SERIES_KEYS).agg(
        F.max("captured_at").alias("captured_at"),
        *(F.max_by(name, "captured_at").alias(name) for name in COUNTERS),
    )


def wait_intervals(
    wait_stats: DataFrame, baseline: DataFrame | None = None
) -> DataFrame:
    """Convert cumulative counters to deltas from the previous capture in each series.

    `baseline` is the output of `get_latest_counters` for the history preceding `wait_stats`.
    """
    return compute_counter_deltas(with_previous_counters(wait_stats, baseline))


def with_previous_counters(
    wait_stats: DataFrame, baseline: DataFrame | None = None
) -> DataFrame:
    """Deduplicate rows and add `previous_` columns with the lagged timestamp and counters of each series."""
    value_cols = ["captured_at", *COUNTERS]
    readings = wait_stats.select(*SERIES_KEYS, *value_cols, F.lit(True).alias("is_new"))
    if baseline is not None:
        readings = readings.union(
            baseline.select(*SERIES_KEYS, *value_cols, F.lit(False))
        )
    lag_spec = WindowColumns(
        ["captured_at"], latest={f"previous_{name}": F.col(name) for name in value_cols}
    )
    return (
        running(
            readings,
            detect_skewed_groups(wait_stats, SERIES_KEYS),
            lag_spec,
            drop_copies=True,
        )
        .filter("is_new")
        .drop("is_new")
    )


def compute_counter_deltas(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Compute interval deltas for rows with the lagged timestamp and counters in `previous_` columns.

    A decrease in any counter indicates a server restart. Such rows keep their raw values, as does a series' first row.
    """
    deltas = {name: F.col(name) - F.col(f"previous_{name}") for name in COUNTERS}
    min_delta = F.least(*deltas.values())
    return df.select(
        *CAPTURE_KEYS,
        "wait_type",
        F.col("previous_captured_at").alias("previous_at"),
        is_true(min_delta < 0).alias("is_reset"),
        *(
            F.when(min_delta >= 0, deltas[name]).otherwise(F.col(name)).alias(name)
            for name in COUNTERS
        ),
        *extra_cols,
    )


def recent_wait_intervals(
    wait_stats: DataFrame, as_of: datetime, hours: float = 24
) -> DataFrame:
    """Return intervals ending in the lookback window, reducing older history to one row per series before the shuffle.

    For a partitioned export, the baseline scan goes back only to the previous day, unless a series is missing from it.
    """
    start = as_of - timedelta(hours=hours)
    recent_stats = filter_lookback_window(wait_stats, "captured_at", as_of, hours)
    prior_stats = wait_stats.filter(F.col("captured_at") < moment(start))
    day_before = start - timedelta(days=1)
    baseline = get_latest_counters(
        prune_date_partitions(prior_stats, day_before, start)
    )
    if ROW_DATE in wait_stats.columns:
        baseline = materialize(baseline)
        missing_series = materialize(
            recent_stats.select(*SERIES_KEYS)
            .distinct()
            .join(baseline, SERIES_KEYS, "left_anti")
        )
        if not missing_series.isEmpty():
            fallback_baseline = get_latest_counters(
                prior_stats.filter(F.col(ROW_DATE) < day_before.date())
            )
            baseline = baseline.unionByName(
                fallback_baseline.join(missing_series, SERIES_KEYS, "left_semi")
            )
    return wait_intervals(recent_stats, baseline)


def top_waits(
    intervals: DataFrame,
    cutoff_pct: float = CUTOFF_PCT,
    ignore: Collection[str] = BENIGN_WAITS,
) -> DataFrame:
    """Return each capture's top waits, up to and including the one that reaches `cutoff_pct` of its total wait time.

    A capture has one row per engine wait type (about a thousand), so window partitions stay small.
    """
    rank_window = Window.partitionBy(*CAPTURE_KEYS).orderBy(
        F.desc("wait_ms"), "wait_type"
    )
    cumulative_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = (
        exclude_wait_types(intervals, ignore)
        .filter(F.col("tasks") > 0)
        .withColumns(
            {
                "wait_rank": F.row_number().over(rank_window),
                "before_ms": F.sum("wait_ms").over(cumulative_window)
                - F.col("wait_ms"),
                "total_ms": F.sum("wait_ms").over(total_window),
            }
        )
    )
    total = F.col("total_ms")
    durations = {
        "wait": F.col("wait_ms"),
        "signal": F.col("signal_ms"),
        "resource": F.col("wait_ms") - F.col("signal_ms"),
    }
    return ranked.filter(
        F.col("before_ms") < total * F.lit(Decimal(str(cutoff_pct)) / 100)
    ).select(
        *CAPTURE_KEYS,
        "wait_type",
        "wait_rank",
        "tasks",
        *(
            rounded_ratio(millis, 1000, 2, 16).alias(f"{name}_s")
            for name, millis in durations.items()
        ),
        percentage(F.col("wait_ms"), total, 2, 5).alias("percentage"),
        *(
            rounded_ratio(millis, F.col("tasks") * 1000, 4, 16).alias(f"avg_{name}_s")
            for name, millis in durations.items()
        ),
    )


def in_category(category: str) -> Column:
    return F.col("wait_type").like(WAIT_CATEGORIES[category])


def category_shares() -> list[Column]:
    """Return aggregate expressions summing `percentage` per resource. Sums over multiple captures can exceed 100."""
    return [
        F.sum(
            F.when(in_category(category), F.col("percentage")).otherwise(
                F.lit(Decimal(0))
            )
        )
        .cast("decimal(18,2)")
        .alias(f"{category}_pct")
        for category in WAIT_CATEGORIES
    ]


def wait_categories(waits: DataFrame) -> DataFrame:
    """Sum the output of `top_waits` per server, clock hour and resource."""
    hour = hour_start(F.col("captured_at")).alias("hour_start")
    return (
        exclude_wait_types(waits, [DISPATCHER_WAIT])
        .groupBy("server", hour)
        .agg(*category_shares())
    )


def resource_severity_levels() -> dict[str, Column]:
    """Return the severity of each resource's hourly wait percentage. Memory waits never exceed WATCH."""
    cpu, data_io, log_io, memory, lock, network = (
        F.col(f"{category}_pct") for category in WAIT_CATEGORIES
    )
    return {
        "cpu": F.when(cpu > 40, ACTION).when(cpu >= 20, WATCH).otherwise(OK),
        "data_io": F.when(data_io > 40, ACTION)
        .when(data_io >= 25, WATCH)
        .otherwise(OK),
        "log_io": F.when(log_io >= 20, ACTION).otherwise(OK),
        "memory": F.when(memory > 0, WATCH).otherwise(OK),
        "lock": F.when(lock >= 10, ACTION).otherwise(OK),
        "network": F.when(network > 15, ACTION).when(network >= 5, WATCH).otherwise(OK),
    }


def wait_health(categories: DataFrame) -> DataFrame:
    """Add `status`, the highest severity across all resources for each hour."""
    max_severity = F.greatest(*resource_severity_levels().values())
    return categories.withColumn(
        "status",
        code_to_label(max_severity, {OK: "OK", WATCH: "WATCH", ACTION: "ACTION"}),
    )


def recent_wait_health(
    wait_stats: DataFrame, as_of: datetime, hours: float = 24
) -> DataFrame:
    """Compute each server's hourly health status from raw counters over the lookback window."""
    return wait_health(
        wait_categories(
            top_waits(
                recent_wait_intervals(exclude_wait_types(wait_stats), as_of, hours)
            )
        )
    )
