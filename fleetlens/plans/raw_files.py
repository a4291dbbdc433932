"""Load folders of raw command output into history tables and quarantine lines that cannot be parsed.

All tables are append-only and deduplicated by key, so files can be loaded in any order, across several runs or more
than once. Each run reads only files that earlier runs have not fully processed. See `sources.lines` for the layout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.times import epoch_micros
from fleetlens.operators import capacity, logs
from fleetlens.operators.keyed import CAPTURE_KEYS, get_latest_capture
from fleetlens.operators.records import merge_multiline_csv_records
from fleetlens.scratch import ScratchStorage
from fleetlens.session import materialize, run_concurrently
from fleetlens.sources.arrivals import IncrementalFileSource
from fleetlens.sources.lines import LINE_ENDING, LINE_KEY, read_lines
from fleetlens.sources.mounted import is_mounted, list_files
from fleetlens.sources.table import Table

REJECTED_VERDICTS = ("malformed", "bad_time", "bad_path")


def load_event_files(
    spark: SparkSession,
    files: str,
    output: str,
    time_format: str = logs.EVENT_TIME_FORMAT,
) -> None:
    """Load raw CSV exports of the system event log, which may contain multiline messages.

    Exports overlap, so `events` is deduplicated and `records` stores the file and line of every occurrence. Headers
    and empty lines are skipped. Other lines that do not start a record, or lack a valid timestamp, go to `quarantine`.
    """
    fields = logs.EVENT_RECORD_SCHEMA.names
    hash_input = F.struct(
        "server", epoch_micros(F.col("event_at")).alias("event_at"), *fields[1:]
    )

    def parse_lines(lines_df: DataFrame) -> DataFrame:
        records_df = logs.parse_event_records(
            merge_multiline_csv_records(lines_df, len(fields), LINE_ENDING), time_format
        )
        return records_df.withColumn(
            "event_id", F.unhex(F.sha2(F.to_json(hash_input), 256))
        )

    with _ingest_valid_lines(spark, files, output, parse_lines) as parsed_df:
        events, records = (
            Table(spark, f"{output}/{name}", "event_at")
            for name in ("events", "records")
        )
        run_concurrently(
            spark,
            lambda args: Table.append_new(*args),
            [
                (
                    events,
                    parsed_df.select("event_id", "server", *fields).distinct(),
                    ["event_id"],
                ),
                (
                    records,
                    parsed_df.select("event_id", "event_at", *LINE_KEY),
                    LINE_KEY,
                ),
            ],
        )


def read_loaded_events(spark: SparkSession, output: str) -> DataFrame:
    """Return each stored event's first occurrence with its occurrence count in `copies`, plus all quarantined lines."""
    events_df, records_df = (
        Table(spark, f"{output}/{name}").read() for name in ("events", "records")
    )
    first_occurrence = F.min(F.struct("captured_at", "file_line")).alias("first")
    enriched_df = events_df.join(
        records_df.groupBy("event_id").agg(
            first_occurrence, F.count("*").alias("copies")
        ),
        "event_id",
    )
    loaded_df = _union_with_quarantine(enriched_df.select("*", "first.*"), output)
    return loaded_df.select(
        *CAPTURE_KEYS, "file_line", "verdict", *logs.EVENT_RECORD_SCHEMA.names, "copies"
    )


def load_drive_files(spark: SparkSession, files: str, output: str) -> None:
    """Load raw drive listings into a capacity history.

    The `drives` table stores every reading with its file and line; all other non-empty lines go to `quarantine`.
    The `listings` table records every capture, including those with no readings.
    """
    drives, listings = (
        Table(spark, f"{output}/{name}", "captured_at")
        for name in ("drives", "listings")
    )

    def record_captures_and_parse(lines_df: DataFrame) -> DataFrame:
        listings.append_new(
            lines_df.select(*CAPTURE_KEYS).dropna().distinct(), CAPTURE_KEYS
        )
        verdict = F.when(F.col("drive").isNotNull(), logs.VERDICT_OK).otherwise(
            "malformed"
        )
        return capacity.with_drive_metrics(
            lines_df.filter(F.col("line_text") != "")
        ).withColumn("verdict", verdict)

    with _ingest_valid_lines(
        spark, files, output, record_captures_and_parse
    ) as readings_df:
        drives.append_new(readings_df, LINE_KEY)


def read_loaded_drives(spark: SparkSession, output: str) -> DataFrame:
    """Return all stored drive readings and quarantined lines."""
    loaded_df = _union_with_quarantine(Table(spark, f"{output}/drives").read(), output)
    return loaded_df.select(
        *CAPTURE_KEYS,
        "file_line",
        "line_text",
        "verdict",
        *capacity.DRIVE_METRIC_COLUMNS,
    )


def read_stored_drive_usage(
    spark: SparkSession, output: str, as_of: datetime
) -> DataFrame:
    """Return `capacity.drive_usage` from stored history, scanning only the dates of each server's latest listing."""
    latest_df = materialize(
        get_latest_capture(Table(spark, f"{output}/listings").read(), as_of)
    )
    readings_df = Table(spark, f"{output}/drives").matching(latest_df, CAPTURE_KEYS)
    return readings_df.select(
        "server", F.col("file_line").alias("line_no"), *capacity.DRIVE_METRIC_COLUMNS
    )


@contextmanager
def _ingest_valid_lines(
    spark: SparkSession,
    files: str,
    output: str,
    judge: Callable[[DataFrame], DataFrame],
) -> Iterator[DataFrame]:
    """Yield the new lines that the `judge` callback marks `ok`, and quarantine the rejected ones.

    Files are marked as processed only if the `with` block succeeds.
    """
    scratch = ScratchStorage(spark, "lines")
    listing_df = (
        scratch.store(list_files(spark, files)) if is_mounted(spark, files) else None
    )
    file_source = IncrementalFileSource(
        files, Table(spark, f"{output}/files"), listing_df
    )
    verdict = F.col("verdict")
    has_invalid_path = F.col("server").isNull() | F.col("captured_at").isNull()
    validated_df = judge(read_lines(spark, files, scratch, file_source))
    validated_df = scratch.store(
        validated_df.withColumn(
            "verdict", F.when(has_invalid_path, "bad_path").otherwise(verdict)
        )
    )
    rejected_df = validated_df.filter(verdict.isin(*REJECTED_VERDICTS)).select(
        *LINE_KEY, "source_file", "verdict", "line_text"
    )
    Table(spark, f"{output}/quarantine", "captured_at").append_new(
        rejected_df, LINE_KEY
    )
    yield validated_df.filter(verdict == logs.VERDICT_OK).drop("verdict")
    file_source.finish()
    scratch.clear()


def _union_with_quarantine(accepted_df: DataFrame, output: str) -> DataFrame:
    rejected_df = Table(accepted_df.sparkSession, f"{output}/quarantine").read()
    return accepted_df.withColumn("verdict", F.lit(logs.VERDICT_OK)).unionByName(
        rejected_df, allowMissingColumns=True
    )
