"""Scheduled job runs, steps and failures, and maintenance command status."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.logic import evaluate_once, code_to_label
from fleetlens.functions.numbers import integer_divide
from fleetlens.functions.text import normalize_name
from fleetlens.functions.times import (
    day_start,
    moment,
    packed_seconds,
    packed_time,
    try_add_interval,
    seconds_between,
    in_lookback_window,
)
from fleetlens.operators.keyed import first_per_key
from fleetlens.operators.ordered import (
    WindowColumns,
    detect_skewed_groups,
    with_row_numbers,
    running,
)
from fleetlens.operators.windows import filter_lookback_window

JOB_KEYS = ["server", "job_id"]
FAILED, SUCCEEDED = 0, 1

# Labels for the scheduler's status codes. The run archive and the step log spell them differently.
RUN_STATUSES = {
    0: "Failed",
    1: "Succeeded",
    2: "Retry",
    3: "Canceled",
    4: "In Progress",
}
STEP_STATUSES = {
    0: "FAILED",
    1: "SUCCEEDED",
    2: "RETRY",
    3: "CANCELLED",
    4: "IN PROGRESS",
}

MAINTENANCE_COMMANDS = ["ALTER_INDEX", "UPDATE_STATISTICS"]
ARCHIVAL_JOBS = ("DBA_ARCHIVAL",)
BLACKOUT_WINDOW = (time(5, 30), time(6, 0))


def decode_history(job_history: DataFrame) -> DataFrame:
    """Decode `started_at` and `duration_s` and drop rows with an invalid start time, without deduplicating."""
    return (
        job_history.withColumn(
            "started_at",
            evaluate_once(packed_time(F.col("run_date"), F.col("run_time"))),
        )
        .withColumn("duration_s", packed_seconds(F.col("run_duration")))
        .filter(F.col("started_at").isNotNull())
    )


def started_within(as_of: datetime, hours: float) -> Column:
    """Build a lookback filter on `started_at`, with bounds on the packed `run_date` for predicate pushdown."""
    first_day, last_day = (
        int(f"{bound:%Y%m%d}") for bound in (as_of - timedelta(hours=hours), as_of)
    )
    return F.col("run_date").between(first_day, last_day) & in_lookback_window(
        "started_at", as_of, hours
    )


def get_job_outcomes(
    job_history: DataFrame, condition: Column | bool = True
) -> DataFrame:
    """Return decoded, deduplicated job-level outcomes that match `condition`."""
    return (
        decode_history(job_history)
        .filter((F.col("step_no") == 0) & condition)
        .dropDuplicates(["row_id", *JOB_KEYS])
    )


def get_step_attempts(
    job_history: DataFrame, condition: Column | bool = True
) -> DataFrame:
    """Return decoded, deduplicated step attempts that match `condition`."""
    return (
        decode_history(job_history)
        .filter((F.col("step_no") > 0) & condition)
        .dropDuplicates(["row_id", *JOB_KEYS])
    )


def get_existing_jobs(
    agent_jobs: DataFrame, names: Collection[str] | None = None
) -> DataFrame:
    """Return jobs that are not deleted, optionally filtered to `names`."""
    existing_jobs = agent_jobs.filter(~F.col("is_deleted"))
    if names is None:
        return existing_jobs
    return existing_jobs.filter(
        normalize_name(F.col("job_name")).isin(
            [normalize_name(F.lit(name)) for name in names]
        )
    )


def hex_job_id() -> Column:
    return F.hex("job_id").alias("job_id")


def _step_name() -> Column:
    return F.try_element_at(F.map_from_entries("steps"), F.col("step_no"))


def get_latest_job_runs(
    job_history: DataFrame,
    agent_jobs: DataFrame,
    as_of: datetime,
    names: Collection[str] | None = None,
) -> DataFrame:
    """Return each job's latest run started at or before `as_of`, with its duration both packed and in seconds."""
    outcomes = decode_history(job_history).filter(
        (F.col("step_no") == 0) & (F.col("started_at") <= moment(as_of))
    )
    latest_runs = first_per_key(
        outcomes, JOB_KEYS, [F.desc("started_at"), F.desc("row_id")]
    )
    return latest_runs.join(get_existing_jobs(agent_jobs, names), JOB_KEYS).select(
        "row_id",
        "server",
        hex_job_id(),
        "job_name",
        code_to_label(F.col("run_status"), RUN_STATUSES).alias("run_status"),
        F.col("started_at").alias("run_at"),
        "run_duration",
        "duration_s",
    )


def enrich_step_attempts(attempts: DataFrame, agent_jobs: DataFrame) -> DataFrame:
    """Add the job name, step name and status label to decoded step attempts. Deleted steps have a null name."""
    return attempts.join(get_existing_jobs(agent_jobs), JOB_KEYS).select(
        "row_id",
        "server",
        "job_name",
        _step_name().alias("step_name"),
        "started_at",
        code_to_label(F.col("run_status"), STEP_STATUSES).alias("run_status"),
        "message",
    )


def job_step_log(
    job_history: DataFrame, agent_jobs: DataFrame, as_of: datetime, hours: float = 1
) -> DataFrame:
    """Return step attempts that started in the lookback window, for existing jobs only."""
    return enrich_step_attempts(
        get_step_attempts(job_history, started_within(as_of, hours)), agent_jobs
    )


def job_failures(
    job_history: DataFrame, agent_jobs: DataFrame, as_of: datetime, hours: float = 24
) -> DataFrame:
    """Summarize failed steps per server and job name, ranked with the most frequent, then most recent, first."""
    failed_steps = get_step_attempts(
        job_history, started_within(as_of, hours) & (F.col("run_status") == FAILED)
    )
    failures_by_step = failed_steps.groupBy(*JOB_KEYS, "step_no").agg(
        F.count("*").alias("failures"),
        F.min("started_at").alias("first_at"),
        F.max(F.struct("started_at", "row_id")).alias("last"),
    )
    failures_by_job_name = (
        failures_by_step.join(get_existing_jobs(agent_jobs), JOB_KEYS)
        .groupBy("server", "job_name")
        .agg(
            F.sum("failures").alias("failures"),
            F.min("first_at").alias("first_failed_at"),
            F.max("last.started_at").alias("last_failed_at"),
            F.max_by(_step_name(), "last").alias("last_failed_step"),
            F.max("job_owner").alias("job_owner"),
            F.max("category").alias("category"),
            F.when(F.bool_or("is_enabled"), "Enabled")
            .otherwise("Disabled")
            .alias("job_status"),
        )
    )
    rank_order = [F.desc("failures"), F.desc("last_failed_at"), "job_name"]
    ranked = with_row_numbers(
        failures_by_job_name,
        detect_skewed_groups(agent_jobs, ["server"]),
        line_no=rank_order,
    )
    return ranked.select(
        "server", "job_name", "line_no", *failures_by_job_name.columns[2:]
    )


def maintenance_status(
    admin_log: DataFrame, servers: DataFrame, as_of: datetime, hours: float = 24
) -> DataFrame:
    """Report whether each type of maintenance command started on each server in the lookback window."""
    is_maintenance = (F.col("kind") == "command") & F.col("op_type").isin(
        MAINTENANCE_COMMANDS
    )
    executed_commands = (
        filter_lookback_window(
            admin_log.filter(is_maintenance), "started_at", as_of, hours
        )
        .groupBy("server", F.col("op_type").alias("command_type"))
        .agg(
            F.count("*").alias("commands"),
            F.min("started_at").alias("first_started_at"),
            F.max("ended_at").alias("last_ended_at"),
        )
    )
    expected_commands = servers.select(
        "server", F.explode(F.lit(MAINTENANCE_COMMANDS)).alias("command_type")
    )
    return (
        expected_commands.join(executed_commands, ["server", "command_type"], "left")
        .fillna(0, ["commands"])
        .select(
            "server",
            "command_type",
            F.when(F.col("commands") > 0, "DONE").otherwise("NOT DONE").alias("status"),
            "commands",
            "first_started_at",
            "last_ended_at",
        )
    )


def find_jobs_in_blackout(
    agent_jobs: DataFrame,
    servers: DataFrame,
    names: Collection[str] = ARCHIVAL_JOBS,
    window: tuple[time, time] = BLACKOUT_WINDOW,
) -> DataFrame:
    """Return polls that found one of the named jobs running during the blackout window, in server local time.

    Both bounds are inclusive, and the window may span midnight. Servers with no known offset default to UTC.
    """
    start, end = (
        datetime.combine(datetime.min, bound) - datetime.min for bound in window
    )
    local_at = F.col("local_at")
    time_of_day = local_at - day_start(local_at)
    after_start = time_of_day >= F.lit(start)
    before_end = time_of_day <= F.lit(end)
    return (
        get_existing_jobs(agent_jobs, names)
        .select(*JOB_KEYS, F.inline("activity"))
        .filter(F.col("started_at").isNotNull() & F.col("stopped_at").isNull())
        .join(servers.select("server", "utc_offset_min"), "server", "left")
        .fillna(0, ["utc_offset_min"])
        .withColumn(
            "local_at",
            try_add_interval(
                F.col("captured_at"), F.col("utc_offset_min"), timedelta(minutes=1)
            ),
        )
        .filter(after_start & before_end if start <= end else after_start | before_end)
        .select(
            "server",
            hex_job_id(),
            "captured_at",
            "local_at",
            "started_at",
            seconds_between(F.col("started_at"), F.col("captured_at")).alias(
                "running_s"
            ),
        )
    )


def job_duration_regressions(
    job_history: DataFrame,
    agent_jobs: DataFrame,
    lookback_runs: int = 10,
    min_runs: int = 3,
    min_seconds: int = 60,
    slowdown_factor: float = 2,
) -> DataFrame:
    """Return successful runs that took over `slowdown_factor` times the median of the previous `lookback_runs`.

    Each job's runs are partitioned into overlapping blocks that repeat the last runs of the previous block,
    so a job with a very long history is distributed across tasks.
    """
    block_size = 100 * lookback_runs
    runs = get_job_outcomes(
        job_history,
        (F.col("run_status") == SUCCEEDED) & F.col("duration_s").isNotNull(),
    )
    runs = runs.select("row_id", *JOB_KEYS, "started_at", "duration_s")
    run_no = F.col("run_no")
    duration = F.col("duration_s")
    primary_block = integer_divide(run_no, block_size)
    baseline_window = (
        Window.partitionBy(*JOB_KEYS, "block")
        .orderBy(run_no)
        .rowsBetween(-lookback_runs, -1)
    )
    return (
        running(
            runs,
            detect_skewed_groups(job_history, JOB_KEYS),
            WindowColumns(["started_at", "row_id"], position="run_no"),
        )
        .withColumn(
            "block",
            F.explode(
                F.sequence(
                    primary_block, integer_divide(run_no + lookback_runs, block_size)
                )
            ),
        )
        .withColumn(
            "baseline", F.sort_array(F.collect_list(duration).over(baseline_window))
        )
        .withColumn("baseline_runs", F.size("baseline"))
        .withColumn(
            "baseline_s",
            F.get("baseline", integer_divide(F.col("baseline_runs") - 1, 2)),
        )
        .filter(
            (F.col("block") == primary_block) & (F.col("baseline_runs") >= min_runs)
        )
        .filter(
            (duration >= min_seconds)
            & (duration > F.col("baseline_s") * slowdown_factor)
        )
        .join(get_existing_jobs(agent_jobs), JOB_KEYS)
        .select(
            "row_id",
            "server",
            hex_job_id(),
            "job_name",
            "started_at",
            duration,
            "baseline_s",
            "baseline_runs",
        )
    )
