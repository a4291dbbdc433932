"""Rank the likely causes of server incidents by hour.

Server activity is aggregated into candidate causes per clock hour, so it can be matched to incidents
with an equi-join. A candidate is likely when the incident rate in the hours it is present exceeds the
server's base rate. This correlation is a lead for an administrator, not proof of causation.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import concat
from fleetlens.functions.times import (
    EPOCH,
    hour_start,
    moment,
    try_add_interval,
    seconds_between,
)
from fleetlens.models.log_templates import normalize_message
from fleetlens.operators import availability, hosts, jobs, logs, slow_queries, waits
from fleetlens.operators.hosts import SERVER_HOUR_KEYS
from fleetlens.operators.keyed import join_summary, top_n_per_key
from fleetlens.operators.windows import filter_lookback_window
from fleetlens.session import materialize

CAUSE_KEYS = ["cause_kind", "cause"]
HOUR = timedelta(hours=1)

# Prior weight, in hours, for smoothing a candidate's lift toward the fleet-wide lift of its kind.
PRIOR_HOURS = 3
# Evidence is measured in observations. A running operation counts as one observation per this many seconds.
SECONDS_PER_OBSERVATION = 600


def observed_window(wait_stats: DataFrame, polls: DataFrame) -> tuple[datetime, float]:
    """Return the end time and length in hours of an hour-aligned window covering every capture and poll."""
    hours = (
        wait_stats.select("captured_at")
        .union(polls.select("captured_at"))
        .select(hour_start(F.col("captured_at")))
    )
    first_hour, last_hour = (
        hour or EPOCH for hour in hours.agg(F.min(hours[0]), F.max(hours[0])).first()
    )
    return last_hour + HOUR, (last_hour + HOUR - first_hour) / HOUR


def get_hourly_symptoms(
    wait_stats: DataFrame, polls: DataFrame, as_of: datetime, hours: float
) -> DataFrame:
    """Return `symptoms` per observed server hour: resources that need action, or `outage`. Empty string if none."""
    critical_resources = F.array(
        *(
            F.when(level == waits.ACTION, name)
            for name, level in waits.resource_severity_levels().items()
        )
    )
    wait_symptoms = waits.recent_wait_health(wait_stats, as_of, hours).select(
        *SERVER_HOUR_KEYS, F.explode(critical_resources).alias("symptom")
    )
    probe_symptoms = filter_lookback_window(polls, "captured_at", as_of, hours).select(
        "server",
        hour_start(F.col("captured_at")),
        F.when(availability.probe_status() != availability.UP, "outage"),
    )
    symptoms = F.array_join(F.sort_array(F.collect_set("symptom")), ", ")
    return (
        wait_symptoms.union(probe_symptoms)
        .distinct()
        .groupBy(*SERVER_HOUR_KEYS)
        .agg(symptoms.alias("symptoms"))
    )


def get_hourly_candidate_causes(
    polls: DataFrame,
    job_history: DataFrame,
    admin_log: DataFrame,
    slow_query_log: DataFrame,
    log_lines: DataFrame,
    as_of: datetime,
    hours: float,
) -> DataFrame:
    """Sum the `evidence` per server hour for jobs, backups, maintenance, blockers, memory pressure and errors."""
    window_start = moment(as_of - timedelta(hours=hours))
    window_end = moment(as_of)

    def get_event_evidence(
        df: DataFrame, timestamp_col: str, kind: str, cause: Column
    ) -> DataFrame:
        return filter_lookback_window(df, timestamp_col, as_of, hours).select(
            "server", hour_start(F.col(timestamp_col)), F.lit(kind), cause, F.lit(1.0)
        )

    def get_interval_evidence(
        df: DataFrame, ended_at: Column, kind: str, cause: Column
    ) -> DataFrame:
        start = F.col("start")
        end = F.col("end")
        hour = F.col("hour_start")
        overlap_seconds = F.greatest(
            seconds_between(F.greatest(start, hour), F.least(end, hour + F.lit(HOUR))),
            F.lit(1),
        )
        return (
            df.dropna(subset="started_at")
            .withColumn("start", F.greatest("started_at", window_start))
            .withColumn("end", F.least(F.greatest(ended_at, "started_at"), window_end))
            .filter(start <= end)
            .withColumn(
                "hour_start",
                F.explode(F.sequence(hour_start(start), hour_start(end), F.lit(HOUR))),
            )
            .select(
                "server",
                hour,
                F.lit(kind),
                cause,
                overlap_seconds / SECONDS_PER_OBSERVATION,
            )
        )

    runs = jobs.get_job_outcomes(job_history)
    operation = F.concat_ws(" of ", "op_type", F.lower("database_name"))
    memory_pressure = (
        hosts.poll_metrics(polls).filter(F.col("ple") < hosts.MIN_PLE).distinct()
    )
    blocker = F.coalesce(
        slow_queries.normalize_query(F.col("sql_text")),
        concat("session ", F.col("session_id")),
    )
    errors = logs.get_distinct_error_entries(log_lines).filter(
        F.col("line_text").rlike(r"\S")
    )
    evidence = [
        get_interval_evidence(
            runs,
            try_add_interval(
                F.col("started_at"), F.col("duration_s"), timedelta(seconds=1)
            ),
            "job",
            F.hex("job_id"),
        ),
        get_interval_evidence(
            admin_log.filter(F.col("kind") == "backup"),
            F.col("ended_at"),
            "backup",
            operation,
        ),
        get_interval_evidence(
            admin_log.filter(F.col("kind") == "command"),
            F.col("ended_at"),
            "maintenance",
            operation,
        ),
        get_event_evidence(
            slow_queries.filter_blockers(slow_query_log),
            "logged_at",
            "blocker",
            blocker,
        ),
        get_event_evidence(
            memory_pressure,
            "captured_at",
            "memory_pressure",
            F.lit(f"page life expectancy under {hosts.MIN_PLE} s"),
        ),
        get_event_evidence(
            errors, "logged_at", "logged_error", normalize_message(F.col("line_text"))
        ),
    ]
    return (
        reduce(DataFrame.union, evidence)
        .toDF(*SERVER_HOUR_KEYS, *CAUSE_KEYS, "evidence")
        .groupBy(*SERVER_HOUR_KEYS, *CAUSE_KEYS)
        .agg(F.sum("evidence").alias("evidence"))
    )


def rank_causes(
    hourly_symptoms: DataFrame, candidates: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` candidate causes per incident hour. Hours without candidates get one row with a null cause.

    `lift` is the smoothed ratio of the server's incident rate with the candidate present to its base rate.
    `strength` is the candidate's evidence scaled from 0 to 1. `score` is their product.
    """
    hourly_symptoms = materialize(
        hourly_symptoms.withColumn("is_bad", (F.col("symptoms") != "").cast("int"))
    )
    base_rates = (
        hourly_symptoms.groupBy("server")
        .agg(F.avg("is_bad").alias("usual_rate"))
        .filter(F.col("usual_rate") > 0)
    )
    candidate_hours = materialize(
        join_summary(
            candidates.join(hourly_symptoms, SERVER_HOUR_KEYS),
            base_rates,
            ["server"],
            "inner",
        )
    )

    lift_by_kind = candidate_hours.groupBy("cause_kind").agg(
        (F.sum("is_bad") / F.sum("usual_rate")).alias("kind_lift")
    )
    cause_stats = candidate_hours.groupBy("server", *CAUSE_KEYS).agg(
        F.count("*").alias("hours_present"), F.sum("is_bad").alias("bad_hours_present")
    )
    hour_weighted_lift = F.col("bad_hours_present") / F.col("usual_rate")
    lift = (hour_weighted_lift + PRIOR_HOURS * F.col("kind_lift")) / (
        F.col("hours_present") + PRIOR_HOURS
    )
    strength = F.col("evidence") / (F.col("evidence") + 1)
    scored = (
        candidate_hours.filter(F.col("is_bad") == 1)
        .join(cause_stats, ["server", *CAUSE_KEYS])
        # Safe to broadcast: there is only one row per cause kind.
        .join(F.broadcast(lift_by_kind), "cause_kind")
        .withColumns(
            {
                "lift": F.round(lift, 4),
                "strength": F.round(strength, 4),
                "score": F.round(lift * strength, 4),
            }
        )
    )
    ranked = top_n_per_key(
        scored, SERVER_HOUR_KEYS, [F.desc("score"), *CAUSE_KEYS], top_n, "cause_rank"
    ).select(
        *SERVER_HOUR_KEYS,
        "cause_rank",
        *CAUSE_KEYS,
        "score",
        "lift",
        "strength",
        "hours_present",
        "bad_hours_present",
    )
    incidents = hourly_symptoms.filter(F.col("is_bad") == 1).select(
        *SERVER_HOUR_KEYS, "symptoms"
    )
    return incidents.join(ranked, SERVER_HOUR_KEYS, "left").fillna(1, ["cause_rank"])
