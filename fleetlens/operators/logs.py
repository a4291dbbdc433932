"""Engine error log and operating system event log analysis. Exports overlap, so the input contains duplicates."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from fleetlens.functions.logic import evaluate_once, is_true
from fleetlens.functions.text import contains_ignore_case
from fleetlens.functions.times import parse_time, try_add_interval, in_lookback_window
from fleetlens.operators import jobs
from fleetlens.operators.ordered import (
    WindowColumns,
    detect_skewed_groups,
    with_row_numbers,
    running,
)
from fleetlens.operators.windows import prune_date_partitions, filter_lookback_window
from fleetlens.session import materialize

ERROR_ENTRY_KEYS = ["server", "logged_at", "process_info", "line_text"]

# An exported event is one CSV record with these fields, each either empty or double-quoted.
EVENT_RECORD_SCHEMA = StructType(
    [
        StructField("event_at", TimestampNTZType()),
        StructField("provider", StringType()),
        StructField("message", StringType()),
    ]
)
EVENT_HEADER = "TimeCreated"
EVENT_TIME_FORMAT = "M/d/yyyy h:mm:ss a"
VERDICT_OK = "ok"

# Validate the default format strictly: Spark's parser also accepts lowercase `pm` and three-digit months.
_TIME_PATTERNS = {
    EVENT_TIME_FORMAT: r"^\d\d?/\d\d?/(?!0000)\d{4} \d\d?:\d\d:\d\d [AP]M\z"
}

# `from_csv` accepts unquoted and truncated fields, so match the full record with a regex instead.
_EVENT_FIELD_PATTERN = r'(?:"([^"]*+(?:""[^"]*+)*+)")?'
_EVENT_LINE_PATTERN = (
    "^" + ",".join(_EVENT_FIELD_PATTERN for _ in EVENT_RECORD_SCHEMA) + r"\z"
)


def filter_error_lines(log_lines: DataFrame) -> DataFrame:
    """Return error log lines that have a timestamp, without deduplicating."""
    return log_lines.filter(
        (F.col("log_name") == "error") & F.col("logged_at").isNotNull()
    ).select(*ERROR_ENTRY_KEYS)


def get_distinct_error_entries(log_lines: DataFrame) -> DataFrame:
    return filter_error_lines(log_lines).distinct()


def recent_error_log(
    log_lines: DataFrame, as_of: datetime, hours: float = 1
) -> DataFrame:
    """Return the distinct error log entries in the lookback window, regardless of severity."""
    return get_distinct_error_entries(
        filter_lookback_window(log_lines, "logged_at", as_of, hours)
    )


def error_log_summary(
    log_lines: DataFrame, as_of: datetime, hours: float = 24
) -> DataFrame:
    """Return each message's count and first and last timestamps per server, ranked by descending frequency."""
    message_stats = (
        recent_error_log(log_lines, as_of, hours)
        .dropna(subset="line_text")
        .groupBy("server", F.col("line_text").alias("message"))
        .agg(
            F.count("*").alias("occurrences"),
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
        )
    )
    server_skew = detect_skewed_groups(
        filter_lookback_window(log_lines, "logged_at", as_of, hours), ["server"]
    )
    ranked = with_row_numbers(
        message_stats, server_skew, line_no=[F.desc("occurrences"), "message"]
    )
    return ranked.select(
        "server", "line_no", "message", "occurrences", "first_at", "last_at"
    )


def find_frequent_errors(log_lines: DataFrame, min_share: float = 0.009) -> DataFrame:
    """Return messages that account for at least `min_share` of error log entries across the fleet.

    Deduplicating re-exported entries already requires a shuffle. After that, partial counts cost no more
    than a frequent-items sketch, so `estimated_entries` is an exact count.
    """
    entries = get_distinct_error_entries(log_lines).dropna(subset="line_text")
    message_counts = materialize(
        entries.groupBy(F.col("line_text").alias("message")).agg(
            F.count("*").alias("estimated_entries")
        )
    )
    total_entries = message_counts.agg(F.sum("estimated_entries")).first()[0] or 0
    return message_counts.filter(
        F.col("estimated_entries") >= total_entries * min_share
    ).withColumn("total_entries", F.lit(total_entries).cast("long"))


def parse_event_log(
    log_lines: DataFrame, time_format: str = EVENT_TIME_FORMAT
) -> DataFrame:
    """Apply `parse_event_records` to the event log lines of an export."""
    event_lines = log_lines.filter(F.col("log_name") == "event").select(
        "server", "captured_at", "line_no", "line_text"
    )
    return parse_event_records(event_lines, time_format)


def parse_event_records(
    lines: DataFrame, time_format: str = EVENT_TIME_FORMAT
) -> DataFrame:
    """Parse each `line_text`, adding a `verdict` and populating the `EVENT_RECORD_SCHEMA` fields for `ok` lines.

    The other verdicts are `blank`, `malformed`, `header` and `bad_time`. Invalid lines never fail the run.
    """
    line_text = F.col("line_text")
    raw_timestamp = F.col("fields")[0]
    event_at = F.col("event_at")
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line_text), F.lit(f",{_EVENT_FIELD_PATTERN}")
    )
    fields = F.when(line_text.rlike(_EVENT_LINE_PATTERN), raw_fields)
    verdict = (
        F.when(~is_true(line_text != ""), "blank")
        .when(event_at.isNotNull(), VERDICT_OK)
        .when(raw_timestamp == EVENT_HEADER, "header")
        .when(raw_timestamp.isNotNull(), "bad_time")
        .otherwise("malformed")
    )
    text_cols = (
        F.when(event_at.isNotNull(), _unquote(F.col("fields")[index])).alias(name)
        for index, name in enumerate(EVENT_RECORD_SCHEMA.names[1:], start=1)
    )
    return (
        lines.withColumn("fields", evaluate_once(fields))
        .withColumn(
            "event_at", evaluate_once(_try_parse_time(raw_timestamp, time_format))
        )
        .select(*lines.columns, verdict.alias("verdict"), event_at, *text_cols)
    )


def event_time(time_format: str = EVENT_TIME_FORMAT) -> Column:
    """Extract the same `event_at` timestamp from `line_text` as `parse_event_log` does."""
    return _try_parse_time(
        F.regexp_extract("line_text", _EVENT_LINE_PATTERN, 1), time_format
    )


def filter_event_lines_in_window(
    log_lines: DataFrame,
    as_of: datetime,
    hours: float = 1,
    time_format: str = EVENT_TIME_FORMAT,
) -> DataFrame:
    """Return event lines whose export time or leading timestamp is in the lookback window. Only these need parsing."""
    leading_timestamp = _try_parse_time(
        F.substring(F.substring_index("line_text", '"', 2), 2, 100), time_format
    )
    lines = prune_date_partitions(
        log_lines, as_of - timedelta(hours=hours), as_of
    ).filter(F.col("log_name") == "event")
    lines = lines.withColumn("claimed_at", evaluate_once(leading_timestamp))
    return lines.filter(
        in_lookback_window("captured_at", as_of, hours)
        | in_lookback_window("claimed_at", as_of, hours)
    ).drop("claimed_at")


def _try_parse_time(text: Column, time_format: str) -> Column:
    return F.when(
        text.rlike(_TIME_PATTERNS.get(time_format, r"\d")),
        parse_time(text, time_format),
    )


def _unquote(field: Column) -> Column:
    return F.nullif(F.replace(field, F.lit('""'), F.lit('"')), F.lit(""))


def filter_events_by_provider(events: DataFrame, provider: str = "SQL") -> DataFrame:
    """Return `parse_event_log` rows with a message and a provider name containing `provider`, without deduplicating."""
    is_match = (
        contains_ignore_case(F.col("provider"), provider) & F.col("message").isNotNull()
    )
    return events.filter(is_match).select("server", *EVENT_RECORD_SCHEMA.names)


def recent_events(
    events: DataFrame, as_of: datetime, hours: float = 1, provider: str = "SQL"
) -> DataFrame:
    """Return the distinct events from `filter_events_by_provider` in the lookback window."""
    return (
        filter_events_by_provider(events, provider)
        .filter(in_lookback_window("event_at", as_of, hours))
        .distinct()
    )


def job_failure_log_context(
    job_history: DataFrame,
    log_lines: DataFrame,
    grace_period: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Count the error log entries around each failed step and find the one nearest to its end.

    The range runs from the step's start to `grace_period` after its end. A range join would be quadratic
    on a busy server, so each step instead adds three marker rows to the server's log timeline. The
    difference in running count between `start` and `until` gives the number of entries, and the `end`
    marker picks up the previous and next entries.
    """
    failed_steps = materialize(
        jobs.get_step_attempts(job_history, F.col("run_status") == jobs.FAILED).select(
            "row_id",
            "server",
            jobs.hex_job_id(),
            "step_no",
            "started_at",
            try_add_interval(
                F.col("started_at"),
                F.coalesce("duration_s", F.lit(0)),
                timedelta(seconds=1),
            ).alias("ended_at"),
        )
    )
    entries_by_time = materialize(
        get_distinct_error_entries(log_lines)
        .groupBy("server", F.col("logged_at").alias("at"))
        .agg(F.count("*").alias("entries"), F.min("line_text").alias("text"))
    )
    started_at = F.col("started_at")
    ended_at = F.col("ended_at")
    until = F.col("ended_at") + F.lit(grace_period)
    log_stats = _compute_step_log_stats(
        failed_steps,
        entries_by_time,
        {"start": started_at, "end": ended_at, "until": until},
    )

    prev_at = F.when(F.col("before") >= started_at, F.col("before"))
    next_at = F.when(F.col("after") <= until, F.col("after"))
    nearest_at = F.when(next_at - ended_at < ended_at - prev_at, next_at).otherwise(
        F.coalesce(prev_at, next_at)
    )
    text_lookup = entries_by_time.select(
        "server", F.col("at").alias("nearest_at"), F.col("text").alias("nearest_text")
    )
    return (
        failed_steps.join(log_stats, "row_id")
        .withColumn("nearest_at", nearest_at)
        .join(text_lookup, ["server", "nearest_at"], "left")
        .select(*failed_steps.columns, "entry_count", "nearest_at", "nearest_text")
    )


def _compute_step_log_stats(
    steps: DataFrame, entries_by_time: DataFrame, markers: dict[str, Column]
) -> DataFrame:
    """Count each step's entries from `start` to `until` and find the nearest message times `before` and `after` its `end`."""
    marker_structs = F.array(
        *(
            F.struct(F.lit(name).alias("mark"), ts.alias("at"))
            for name, ts in markers.items()
        )
    )
    timeline = steps.select("row_id", "server", F.inline(marker_structs)).unionByName(
        entries_by_time.select(
            "server",
            "at",
            "entries",
            F.when(F.col("text").isNotNull(), F.col("at")).alias("text_at"),
        ),
        allowMissingColumns=True,
    )
    marker, text_at = F.col("mark"), F.col("text_at")
    # On timestamp ties, sort `start` before the entries and the other markers after, so both bounds are inclusive.
    order = [
        F.col("at"),
        F.when(marker == "start", 0).when(marker.isNull(), 1).otherwise(2),
        F.col("row_id"),
    ]
    timeline = running(
        timeline,
        detect_skewed_groups(timeline, ["server"]),
        WindowColumns(
            order, sums={"seen": F.col("entries")}, latest={"before": text_at}
        ),
        WindowColumns([key.desc() for key in order], latest={"after": text_at}),
    )
    return (
        timeline.filter(marker.isNotNull())
        .groupBy("row_id")
        .agg(
            (F.max("seen") - F.min("seen")).alias("entry_count"),
            *(
                F.max(F.when(marker == "end", F.col(name))).alias(name)
                for name in ("before", "after")
            ),
        )
    )
