"""Load raw exports into clean tables and quarantine rejected records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import logs
from fleetlens.operators.hosts import total_cpu
from fleetlens.operators.keyed import CAPTURE_KEYS
from fleetlens.session import materialize
from fleetlens.sources.exports import Exports, read_json_lines
from fleetlens.sources.table import Table

ACCEPTED = "accepted"
REPEAT = "repeat"
UNREADABLE = "unreadable"
LINE_KEYS = [*CAPTURE_KEYS, "line_no"]
ORIGIN_KEYS = [*CAPTURE_KEYS, "source_file"]


def load_event_log(
    exports: Exports, output: str, time_format: str = logs.EVENT_TIME_FORMAT
) -> DataFrame:
    """Load exported system events into a typed table and a quarantine table.

    New lines that parse are appended to `events`, and the rest to `quarantine` with their raw text. Returns every
    stored line with its verdict.
    """
    exports.require("log_lines")
    lines_df = (
        exports["log_lines"].select("log_name", *LINE_KEYS, "line_text").distinct()
    )
    parsed_df = materialize(logs.parse_event_log(lines_df, time_format))
    events, quarantine = (
        Table(exports.spark, f"{output}/{name}", "captured_at")
        for name in ("events", "quarantine")
    )
    is_parsed = F.col("verdict") == logs.VERDICT_OK
    events.append_new(
        parsed_df.filter(is_parsed).select(*LINE_KEYS, *logs.EVENT_RECORD_SCHEMA.names),
        LINE_KEYS,
    )
    quarantine.append_new(
        parsed_df.filter(~is_parsed).select(*LINE_KEYS, "verdict", "line_text"),
        LINE_KEYS,
    )

    loaded_df = (
        events.read()
        .withColumn("verdict", F.lit(logs.VERDICT_OK))
        .unionByName(quarantine.read(), allowMissingColumns=True)
    )
    return loaded_df.select(*LINE_KEYS, "verdict", *logs.EVENT_RECORD_SCHEMA.names)


def poll_verdict() -> Column:
    """Classify a poll as `bad_probe` (missing probe result), `bad_cpu` (CPU outside 0-100) or `accepted`."""
    cpu_cols = [F.col("engine_cpu"), F.col("other_cpu"), total_cpu()]
    return (
        F.when(
            F.col("ping_ok").isNull() | (F.col("ping_ok") & F.col("port_ok").isNull()),
            "bad_probe",
        )
        .when((F.least(*cpu_cols) < 0) | (F.greatest(*cpu_cols) > 100), "bad_cpu")
        .otherwise(ACCEPTED)
    )


def ingest_polls(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Validate JSON poll exports and load them into a clean table and a quarantine table.

    Returns the rows of `polls` and `quarantine` with their verdict.

    Only the first occurrence of a poll has its values validated. Duplicates are quarantined as one `repeat`
    row per file, with their count in `copies`. Every row keeps its `source_file`, which distinguishes
    a reloaded file from a redelivered poll.
    """
    polls, quarantine = (
        Table(spark, f"{output}/{name}", "captured_at")
        for name in ("polls", "quarantine")
    )
    records_df = read_json_lines(
        spark, files, "host_polls", required=[*CAPTURE_KEYS, "received_at"]
    )
    records_df = materialize(
        records_df.groupBy(*records_df.columns).agg(F.count("*").alias("copies"))
    )
    periods = polls.periods_of(records_df)
    verdict = F.col("verdict")

    existing_dfs = []
    if polls.exists():
        existing_dfs.append(polls.read(periods))
    if quarantine.exists():
        existing_dfs.append(
            quarantine.read(periods).filter(~verdict.isin(REPEAT, UNREADABLE))
        )
    validated_df = materialize(_with_verdicts(records_df, existing_dfs))
    polls.append_new(
        validated_df.filter(verdict == ACCEPTED).drop(
            "verdict", "copies", "unread_text"
        ),
        CAPTURE_KEYS,
        periods,
    )
    quarantine.append_new(
        validated_df.filter(verdict != ACCEPTED),
        [*ORIGIN_KEYS, "verdict", "unread_text"],
        periods,
    )

    accepted_df = polls.read().withColumns(
        {"verdict": F.lit(ACCEPTED), "copies": F.lit(1)}
    )
    return quarantine.read().unionByName(accepted_df, allowMissingColumns=True)


def _with_verdicts(
    records_df: DataFrame, existing_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Assign verdicts, splitting each file's `copies` of a poll into the first occurrence and its duplicates.

    A first occurrence already stored in `existing_dfs` takes precedence over new records.
    """
    parsed_df = records_df.filter(F.col("unread_text").isNull())
    candidates_df = parsed_df.select(*ORIGIN_KEYS, F.lit(True).alias("is_new"))
    for existing_df in existing_dfs:
        candidates_df = candidates_df.union(
            existing_df.select(*ORIGIN_KEYS, F.lit(False))
        )
    first_occurrences_df = candidates_df.groupBy(*CAPTURE_KEYS).agg(
        F.min(F.struct("is_new", "source_file")).alias("first")
    )

    first_occurrence_count = (F.col("source_file") == F.col("first.source_file")).cast(
        "long"
    )
    verdicts = F.array(
        F.struct(
            poll_verdict().alias("verdict"), first_occurrence_count.alias("copies")
        ),
        F.struct(
            F.lit(REPEAT).alias("verdict"),
            (F.col("copies") - first_occurrence_count).alias("copies"),
        ),
    )
    return (
        parsed_df.join(first_occurrences_df, CAPTURE_KEYS)
        .select(*records_df.drop("copies").columns, F.inline(verdicts))
        .filter(F.col("copies") > 0)
        .unionByName(
            records_df.dropna(subset="unread_text").withColumn(
                "verdict", F.lit(UNREADABLE)
            )
        )
    )


def ingest_summary(validated_df: DataFrame, late_after_hours: int = 1) -> DataFrame:
    """Summarize `ingest_polls` output per server and verdict: row, counter and late-arrival counts, and time range."""
    copies = F.col("copies")
    is_late = F.col("received_at") - F.col("captured_at") > F.make_dt_interval(
        F.lit(0), F.lit(late_after_hours)
    )
    return validated_df.groupBy("server", "verdict").agg(
        F.sum(copies).alias("row_count"),
        F.sum(copies * F.coalesce(F.array_size("counters"), F.lit(0))).alias(
            "counter_count"
        ),
        F.sum(F.when(is_late, copies).otherwise(0)).alias("late_rows"),
        F.min("captured_at").alias("first_at"),
        F.max("captured_at").alias("last_at"),
    )
