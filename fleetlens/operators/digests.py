"""Format log entries as lines of XML, text and JSON digests.

Each `format_*` function returns `server`, the entry's timestamp `at`, its formatted `text`, and a `position`
that is both the entry's sort key and its unique key within a server and log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import concat, xml_element
from fleetlens.functions.times import EPOCH, iso_millis, format_iso_seconds, moment
from fleetlens.operators.documents import Layout, aggregate_lines_into_parts

_POSITION_SCHEMA = "struct<time: interval day to second, number: bigint, source: string, message: string>"


@dataclass(frozen=True)
class DigestSpec:
    """Configuration for a digest type: source log, subject suffix, layout and the message for an hour with no entries."""

    log_name: str
    title: str
    layout: Layout
    when_empty: str


ERROR_DIGEST = DigestSpec(
    "error",
    "Error Logs - Last 1 Hour",
    Layout("<ErrorLogs>", "", "</ErrorLogs>"),
    "No errors found in last hour.",
)
EVENT_DIGEST = DigestSpec(
    "event",
    "Windows Event Logs (Last 1 Hour)",
    Layout(separator="\r"),
    "No Windows event logs related to SQL Server in the last 1 hour.",
)
JOB_DIGEST = DigestSpec(
    "job",
    "SQL Agent Job Logs (Last 1 Hour)",
    Layout('{"AgentJobLogs":[', ",", "]}"),
    "No SQL Agent job events in the last 1 hour.",
)


def _build_digest_lines(
    entries: DataFrame, timestamp: Column, text: Column, *sort_keys: Column | str
) -> DataFrame:
    return entries.select(
        "server",
        timestamp.alias("at"),
        F.struct(*sort_keys).cast(_POSITION_SCHEMA).alias("position"),
        text.alias("text"),
    )


def format_errors_as_xml(entries: DataFrame) -> DataFrame:
    """Format error log entries as XML `log` elements, with a `position` that sorts oldest first."""
    logged_at = F.col("logged_at")
    fields = {
        "LogDate": iso_millis(logged_at),
        "ProcessInfo": F.col("process_info"),
        "Text": F.col("line_text"),
    }
    text = concat(
        "<log>", *(xml_element(name, value) for name, value in fields.items()), "</log>"
    )
    return _build_digest_lines(
        entries,
        logged_at,
        text,
        logged_at - moment(EPOCH),
        F.lit(0),
        "process_info",
        "line_text",
    )


def format_events_as_text(events: DataFrame) -> DataFrame:
    """Format events as text blocks, with a `position` that sorts oldest first."""
    event_at = F.col("event_at")
    fields = {
        "Time": format_iso_seconds(event_at),
        "Provider": F.col("provider"),
        "Message": F.col("message"),
    }
    text = concat(
        *(concat(f"{name}: ", value, "\r") for name, value in fields.items()),
        "-" * 49,
        "\r",
    )
    return _build_digest_lines(
        events,
        event_at,
        text,
        event_at - moment(EPOCH),
        F.lit(0),
        "provider",
        "message",
    )


def format_job_steps_as_json(steps: DataFrame) -> DataFrame:
    """Format enriched job steps as JSON objects, with a `position` that sorts newest first."""
    started_at = F.col("started_at")
    fields = F.struct(
        F.col("job_name").alias("JobName"),
        F.col("step_name").alias("StepName"),
        format_iso_seconds(started_at, "T").alias("RunDateTime"),
        F.col("run_status").alias("RunStatus"),
        F.col("message").alias("Message"),
    )
    text = F.to_json(fields, {"ignoreNullFields": "true"})
    return _build_digest_lines(
        steps,
        started_at,
        text,
        moment(EPOCH) - started_at,
        -F.col("row_id"),
        F.lit(""),
        F.lit(""),
    )


def build_digest_parts(
    lines: DataFrame,
    servers: DataFrame,
    digest: DigestSpec,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Build one digest for each server in `servers`, as parts with `subject`, `part_no`, `line_count` and `body`."""
    subject = F.concat_ws(
        " | ",
        F.coalesce("client", F.lit("")),
        "server",
        F.lit("MSSQL"),
        F.lit(digest.title),
    )
    documents = servers.select("server", subject.alias("subject"))
    parts = aggregate_lines_into_parts(
        lines, documents, ["server"], ["position"], digest.layout, sized_like=sized_like
    )
    body = F.when(F.col("is_empty"), digest.when_empty).otherwise(F.col("body"))
    return parts.select(
        "server", "subject", "part_no", "line_count", body.alias("body")
    )
