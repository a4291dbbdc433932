"""Hourly digests and job status from log and history exports with duplicate and late-arriving rows."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.logic import is_true, code_to_label
from fleetlens.functions.times import hour_start
from fleetlens.operators import digests, jobs, logs
from fleetlens.operators.documents import (
    Layout,
    aggregate_short_document_parts,
    concat_parts,
)
from fleetlens.operators.keyed import join_summary
from fleetlens.scratch import ScratchStorage
from fleetlens.session import materialize
from fleetlens.sources.table import Table, get_batch_load_id
from fleetlens.streaming.batches import start, read_affected_groups

DIGEST_KEY = ["server", "log_name", "hour_start"]
# `at` is determined by `position`, but comes first because it resolves most sort comparisons on its own.
ENTRY_KEY = ["at", "server", "log_name", "position"]
DIGEST_LAYOUTS = (digests.ERROR_DIGEST, digests.EVENT_DIGEST, digests.JOB_DIGEST)


def stream_log_digest(
    log_lines: DataFrame,
    job_history: DataFrame,
    agent_jobs: DataFrame,
    output: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append deduplicated entries to table `entries` and rebuild the affected hours' parts in table `digests`.

    `log_lines` and `job_history` are streams; `agent_jobs` is static. Both tables are partitioned by hour, and a
    micro-batch reads only the partitions it has entries for.
    """
    job_steps_df = jobs.enrich_step_attempts(
        jobs.decode_history(job_history).filter(F.col("step_no") > 0), agent_jobs
    )
    formatted_dfs = (
        digests.format_errors_as_xml(logs.filter_error_lines(log_lines)),
        digests.format_events_as_text(
            logs.filter_events_by_provider(logs.parse_event_log(log_lines))
        ),
        digests.format_job_steps_as_json(job_steps_df),
    )
    labeled_dfs = (
        df.withColumn("log_name", F.lit(digest.log_name))
        for df, digest in zip(formatted_dfs, DIGEST_LAYOUTS)
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        entries_table = Table(
            batch_df.sparkSession, f"{output}/entries", "hour_start", "hour"
        )
        scratch = ScratchStorage(batch_df.sparkSession, "entries")
        incoming_df = scratch.store(batch_df.dropDuplicates(ENTRY_KEY))
        periods = entries_table.periods_of(incoming_df)
        entries_table.append_new(incoming_df, ENTRY_KEY, periods)

        time_range_aggs = F.min("at").alias("first_at"), F.max("at").alias("last_at")
        changed_keys_df = incoming_df.select(*DIGEST_KEY).distinct()
        parts_df = aggregate_short_document_parts(
            entries_table.read(periods),
            changed_keys_df,
            DIGEST_KEY,
            "position",
            _get_layout_by_log_name(),
            *time_range_aggs,
        )
        digests_table = Table(
            batch_df.sparkSession, f"{output}/digests", "hour_start", "hour"
        )
        digests_table.upsert(parts_df, DIGEST_KEY)
        scratch.clear()

    stream_df = reduce(DataFrame.union, labeled_dfs).withColumn(
        "hour_start", hour_start(F.col("at"))
    )
    return start(stream_df, output, process_batch, every)


def assemble_digests(parts_df: DataFrame) -> DataFrame:
    """Concatenate the parts in table `digests` into one document per server, log and hour."""
    time_range_aggs = F.min("first_at").alias("first_at"), F.max("last_at").alias(
        "last_at"
    )
    hashed_df = parts_df.withColumn("sort_hash", F.xxhash64(*DIGEST_KEY))
    return concat_parts(
        hashed_df,
        ["sort_hash", *DIGEST_KEY],
        F.sum("line_count").alias("entry_count"),
        *time_range_aggs,
    ).drop("sort_hash")


def _get_layout_by_log_name() -> Layout:
    """Return a layout whose delimiters are selected by each row's `log_name`."""

    def lookup_field(field_name: str) -> Column:
        return code_to_label(
            F.col("log_name"),
            {
                digest.log_name: getattr(digest.layout, field_name)
                for digest in DIGEST_LAYOUTS
            },
        )

    return Layout(
        lookup_field("opening"), lookup_field("separator"), lookup_field("closing")
    )


def stream_job_status(
    job_history: DataFrame, output: str, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain each job's latest outcome and failure streak in table `status`.

    New outcomes are merged into their jobs' stored rows. Table `outcomes` is used for deduplication. Partitions
    outside the micro-batch's dates are read only when a late-arriving success shortens a stored streak.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        load_id = get_batch_load_id(batch_id)
        outcomes_table = Table(spark, f"{output}/outcomes", "started_at")
        status_table = Table(spark, f"{output}/status")
        incoming_df = jobs.get_job_outcomes(batch_df).select(
            "row_id", "server", jobs.hex_job_id(), "started_at", "run_status"
        )
        new_df = materialize(incoming_df)
        if outcomes_table.exists():
            new_df = materialize(
                new_df.join(
                    outcomes_table.read(outcomes_table.periods_of(new_df)),
                    "row_id",
                    "left_anti",
                )
            )
        # Counts are additive, so write the status first, with the load ID, to keep replays idempotent.
        if not status_table.has_load(load_id):
            spans_df = _outcomes_to_spans(new_df)
            if status_table.exists():
                spans_df = spans_df.unionByName(
                    _get_stored_spans(
                        read_affected_groups(status_table, new_df, jobs.JOB_KEYS, None),
                        spans_df,
                        outcomes_table,
                    )
                )
            status_table.upsert(_merge_spans(spans_df), jobs.JOB_KEYS, load=load_id)
        outcomes_table.append(new_df)

    return start(
        job_history.filter(F.col("step_no") == 0).drop("message"),
        output,
        process_batch,
        every,
        compacting=["status"],
    )


def _outcomes_to_spans(outcomes_df: DataFrame) -> DataFrame:
    run = F.struct("started_at", "row_id", "run_status")
    status = F.col("run_status")
    return outcomes_df.select(
        *jobs.JOB_KEYS,
        F.lit(1).alias("runs"),
        run.alias("last"),
        F.when(status == jobs.SUCCEEDED, run).alias("last_success"),
        (status == jobs.FAILED).cast("int").alias("failures_since"),
    )


def _get_stored_spans(
    status_df: DataFrame, incoming_df: DataFrame, outcomes_table: Table
) -> DataFrame:
    """Convert stored status rows to spans, expanding any streak split by an incoming success into individual runs."""
    last_run = F.struct(
        F.col("last_run_at").alias("started_at"), "last_row_id", "last_status"
    )
    successes_df = incoming_df.groupBy(*jobs.JOB_KEYS).agg(
        F.max("last_success").alias("success")
    )
    splits_streak = (F.col("success") < F.col("last")) & ~is_true(
        F.col("success") < F.col("last_success")
    )
    spans_df = materialize(
        status_df.withColumn("last", last_run.cast(incoming_df.schema["last"].dataType))
        .join(successes_df, jobs.JOB_KEYS)
        .select(
            *incoming_df.columns, F.when(splits_streak, F.col("success")).alias("cut")
        )
    )
    if (earliest_cutoff := spans_df.agg(F.min("cut.started_at")).first()[0]) is None:
        return spans_df.drop("cut")
    history_df = _outcomes_to_spans(
        outcomes_table.read(
            outcomes_table.periods_between(earliest_cutoff, datetime.max)
        )
    )
    streak_runs_df = history_df.join(
        spans_df.select(*jobs.JOB_KEYS, "cut"), jobs.JOB_KEYS
    ).filter(F.col("last") > F.col("cut"))
    adjusted_df = spans_df.withColumn(
        "failures_since",
        F.when(F.col("cut").isNull(), F.col("failures_since")).otherwise(0),
    )
    return adjusted_df.unionByName(streak_runs_df.withColumn("runs", F.lit(0))).drop(
        "cut"
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Aggregate spans per job. A span's counted failures must all precede or all follow the job's last success."""
    successes_df = spans_df.groupBy(*jobs.JOB_KEYS).agg(
        F.max("last_success").alias("final_success")
    )
    is_in_streak = ~is_true(F.col("last") < F.col("final_success"))
    last_run = F.max("last")
    return (
        join_summary(spans_df, successes_df, jobs.JOB_KEYS, "inner")
        .groupBy(*jobs.JOB_KEYS)
        .agg(
            last_run["row_id"].alias("last_row_id"),
            last_run["started_at"].alias("last_run_at"),
            last_run["run_status"].alias("last_status"),
            F.sum("runs").alias("runs"),
            F.max("last_success.started_at").alias("last_success_at"),
            F.sum(F.when(is_in_streak, F.col("failures_since"))).alias(
                "failures_since"
            ),
            F.max("last_success").alias("last_success"),
        )
    )
