"""Server CPU and I/O usage, broken down by caller and execution plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numbers import integer_divide
from fleetlens.functions.times import hour_start
from fleetlens.operators import sessions
from fleetlens.operators.hosts import SERVER_HOUR_KEYS
from fleetlens.operators.keyed import join_summary, broadcast_if_small, first_per_key
from fleetlens.operators.ordered import WindowColumns, detect_skewed_groups, running
from fleetlens.operators.statements import (
    BATCH_KEYS,
    PLAN_KEYS,
    cached_plans,
    eviction_command,
    get_statement_executions,
)
from fleetlens.session import store

REQUEST_KEYS = ["server", "session_id", "start_time"]
REQUEST_COUNTERS = ["cpu_ms", *sessions.PAGE_COUNTERS]
STATEMENT_KEYS = [*BATCH_KEYS, "query_hash"]


def compute_request_usage(captures: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate request captures and convert each counter to a delta from its previous non-null value.

    A counter that has no previous value or has decreased keeps its raw value. Null counters become 0.
    """
    requests = captures.filter(~F.col("is_collector") & F.col("start_time").isNotNull())
    requests = requests.select(
        *REQUEST_KEYS, "captured_at", *REQUEST_COUNTERS, *extra_cols
    )
    lag_spec = WindowColumns(
        ["captured_at"],
        latest={f"previous_{name}": F.col(name) for name in REQUEST_COUNTERS},
    )
    deltas = {
        name: F.col(name) - F.col(f"previous_{name}") for name in REQUEST_COUNTERS
    }
    usage_cols = {
        name: F.coalesce(F.when(delta >= 0, delta), name, F.lit(0))
        for name, delta in deltas.items()
    }
    lagged = running(
        requests,
        detect_skewed_groups(requests, REQUEST_KEYS),
        lag_spec,
        drop_copies=True,
    )
    return lagged.withColumns(usage_cols).select(*requests.columns)


def aggregate_hourly_usage(
    captures: DataFrame, databases: DataFrame, agent_jobs: DataFrame
) -> DataFrame:
    """Aggregate `compute_request_usage` by server, hour, database, login and application.

    Each row includes its share of the server's CPU for that hour. Job steps use the job name as their application.
    """
    usage = compute_request_usage(captures, "database_id", "login_name", "program_name")
    enriched = sessions.with_job_program(
        sessions.with_database(usage, databases, captures), agent_jobs, captures
    )
    grouped = enriched.groupBy(
        "server",
        hour_start(F.col("captured_at")).alias("hour_start"),
        "database_id",
        "login_name",
        F.coalesce("job_name", "program_name").alias("application"),
        F.coalesce("database_name", F.lit(sessions.NOT_APPLICABLE)).alias(
            "database_name"
        ),
    )
    sums = (F.sum(name).alias(name) for name in REQUEST_COUNTERS)
    hourly_usage = store(
        grouped.agg(
            F.count_distinct("session_id", "start_time").alias("requests"), *sums
        ),
        "hourly-use",
    )
    totals = hourly_usage.groupBy(*SERVER_HOUR_KEYS).agg(
        F.sum("cpu_ms").alias("total_ms")
    )
    total_ms = F.col("total_ms")
    cpu_pct = F.when(total_ms > 0, 100.0 * F.col("cpu_ms") / total_ms).alias("cpu_pct")
    return join_summary(hourly_usage, totals, SERVER_HOUR_KEYS, "inner").select(
        *hourly_usage.columns, cpu_pct
    )


def find_plan_regressions(
    captures: DataFrame, plan_cache: DataFrame, factor: int = 2
) -> DataFrame:
    """Find statements whose most recently used plan averages over `factor` times the CPU of their best alternative.

    The result includes both plans' compiled parameter values, which often explain the difference.
    """
    executions = get_statement_executions(captures).dropna(
        subset=["sql_handle", "plan_handle", "cpu_ms"]
    )
    totals = executions.groupBy(*STATEMENT_KEYS, "plan_handle").agg(
        F.count("*").alias("executions"),
        F.sum(F.col("cpu_ms").cast("decimal(19,0)")).alias("total_ms"),
        F.max(F.struct("start_time", "session_id")).alias("last"),
    )
    plans = store(totals, "plan-totals")
    latest = first_per_key(plans, STATEMENT_KEYS, [F.desc("last")])
    current_plans = latest.select(
        *STATEMENT_KEYS,
        F.struct("plan_handle", "executions", "total_ms", "last").alias("current"),
    )
    alternatives = join_summary(plans, current_plans, STATEMENT_KEYS, "inner").filter(
        F.col("plan_handle") != F.col("current.plan_handle")
    )
    is_regressed = F.expr(
        f"current.total_ms * executions > {factor:d} * total_ms * current.executions"
    )
    regressions = store(
        first_per_key(
            alternatives.filter(is_regressed),
            STATEMENT_KEYS,
            [*_mean_sort_keys(), "plan_handle"],
        ),
        "regressions",
    )

    # Few batches regress, so filter to those before parsing the plan XML.
    batch_plans = cached_plans(
        plan_cache.join(
            broadcast_if_small(regressions.select(*BATCH_KEYS)), BATCH_KEYS, "left_semi"
        )
    )
    parameters = store(
        batch_plans.select(*PLAN_KEYS, "parameter_info"), "plan-parameters"
    )
    enriched = (
        regressions.withColumn("current_handle", F.col("current.plan_handle"))
        .join(parameters, PLAN_KEYS, "left")
        .join(
            parameters.toDF(*BATCH_KEYS, "current_handle", "current_parameters"),
            [*BATCH_KEYS, "current_handle"],
            "left",
        )
    )
    return enriched.select(
        "server",
        *(F.hex(name).alias(name) for name in ("sql_handle", "query_hash")),
        F.col("current.last.start_time").alias("last_started_at"),
        *_plan_columns("current", "current."),
        "current_parameters",
        *_plan_columns("best", ""),
        F.col("parameter_info").alias("best_parameters"),
        eviction_command("current_handle").alias("eviction_hint"),
    )


def _mean_sort_keys() -> list[Column]:
    """Return sort keys for mean CPU time: the integer part and 62 fractional bits, to avoid ties from double rounding."""
    count = F.col("executions")
    remainder = F.pmod("total_ms", count)
    return [
        integer_divide(F.col("total_ms") - remainder, count),
        integer_divide(remainder * 2**62, count),
    ]


def _plan_columns(label: str, prefix: str) -> list[Column]:
    count = F.col(f"{prefix}executions")
    total_ms = F.col(f"{prefix}total_ms").cast("double")
    plan = F.hex(f"{prefix}plan_handle")
    return [
        plan.alias(f"{label}_plan"),
        count.alias(f"{label}_executions"),
        (total_ms / count).alias(f"{label}_cpu_ms"),
    ]
