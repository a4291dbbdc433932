"""Move aged rows from a live table to its archive, with an audit trail.

A run copies, verifies, removes and closes, in that order, so every row is in at least one table at
all times. Its master row pins the cutoff and the live table version, and its writes are tagged with
the run ID. A restart therefore runs only the incomplete steps, and rows need no primary key.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.text import concat
from fleetlens.functions.times import midnight, moment
from fleetlens.operators.documents import (
    Section,
    render_html_documents,
    render_section_parts,
)
from fleetlens.operators.retention import (
    archival_summary,
    archive_cutoff,
    is_before_cutoff,
)
from fleetlens.plans.report_store import ReportStore
from fleetlens.session import get_observed_counts, run_concurrently
from fleetlens.sources.exports import Exports
from fleetlens.sources.table import PERIOD, WRITE, Table

# Audit log messages.
BATCH_NOTE = "Successfully - Archived"
CLOSING_NOTE = "No Records Found or Already Archived"


class ArchiveError(RuntimeError):
    """Raised when a run cannot remove rows safely. The live table is left unchanged."""


class AuditTrail:
    """Audit tables: `master` has one row per run; `log` has one per archived date, plus a closing entry."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.master = Table(spark, f"{base_path}/master")
        self.log = Table(spark, f"{base_path}/log")

    def last_run(self, live: Table) -> Row | None:
        """Return the master row of a table's latest run, if any. Its `row_count` is null until the run finishes."""
        if not self.master.exists():
            return None
        return (
            self.master.read()
            .filter(F.col("source_table") == live.path)
            .orderBy(F.desc("run_no"))
            .first()
        )

    def runs(self, server: str) -> DataFrame:
        """Return the master rows as archive runs labeled with `server`, for the daily report."""
        return self.master.read().withColumns(
            {"server": F.lit(server), "row_id": F.col("run_id")}
        )

    def entries(self) -> DataFrame:
        """Return the union of both tables as `master`, `batch` and `close` entries."""
        master_entries = self.master.read().withColumn("entry", F.lit("master"))
        return master_entries.unionByName(
            self.log.read(), allowMissingColumns=True
        ).select(
            "run_no", "entry", "batch_date", "cutoff", "row_count", "note", "run_id"
        )


@dataclass(frozen=True)
class ArchiveRun:
    """A single archive run. Each step is idempotent."""

    live: Table
    archive: Table
    audit: AuditTrail
    time_column: str
    as_of: datetime
    run_no: int
    run_id: str
    cutoff: datetime
    pinned: int

    @classmethod
    def open(
        cls,
        live: Table,
        archive: Table,
        audit: AuditTrail,
        time_column: str,
        as_of: datetime,
        months: int = 3,
    ) -> ArchiveRun:
        """Resume the live table's unfinished run with its original cutoff and ID, or start a new run."""
        if time_column not in live.read().columns:
            raise ValueError(f"{live.path} has no column {time_column}")
        if live.path == archive.path:
            raise ValueError(f"{live.path} cannot be its own archive")
        make_run = partial(cls, live, archive, audit, time_column, as_of)
        last_run = audit.last_run(live)

        if last_run is None or last_run.row_count is not None:
            run_no = last_run.run_no + 1 if last_run else 1
            run = make_run(
                run_no,
                str(uuid.uuid4()),
                archive_cutoff(as_of, months),
                live.commits.last().number,
            )
            run._write_master_row(total=None)
            return run

        if (last_run.target_table, last_run.time_column) != (archive.path, time_column):
            raise ArchiveError(
                f"Finish run {last_run.run_id} to {last_run.target_table} by {last_run.time_column} first"
            )
        run = make_run(
            last_run.run_no,
            last_run.run_id,
            midnight(last_run.cutoff),
            last_run.source_version,
        )
        if run._was_overtaken():
            # This run has not removed any live rows yet, so pin the latest version and copy only the missing rows.
            run = replace(run, pinned=live.commits.last().number)
            if archive.has_load(run.run_id):
                aged_rows = run._pinned_rows().filter(run._is_aged())
                archived_rows = (
                    run._archived()
                    .unionByName(aged_rows.limit(0), allowMissingColumns=True)
                    .select(*aged_rows.columns)
                )
                archive.commit(
                    archive.write(aged_rows.exceptAll(archived_rows), run.run_id)
                )
            run._write_master_row(total=None)
        return run

    def copy(self) -> list[int] | None:
        """Append aged rows to the archive. Return the observed retained and aged counts, or None if already copied."""
        if self.archive.has_load(self.run_id):
            return None
        observation = Observation()
        self.archive.append(
            self._pinned_rows()
            .observe(observation, *self._counts())
            .filter(self._is_aged()),
            self.run_id,
        )
        return get_observed_counts(observation)

    def remove(self, expected_counts: list[int] | None = None) -> None:
        """Delete aged rows from the live table after reconciling row counts.

        Only the cutoff's partition is rescanned. Aged rows are recounted only if `expected_counts` is missing
        (e.g. after a restart) or does not match (e.g. when a retried task was observed twice).
        """
        if self.live.has_load(self.run_id):
            return
        if self._was_overtaken():
            raise ArchiveError(
                f"{self.live.path} was rewritten during run {self.run_id}; run it again"
            )
        live_rows = self.live.read(self._affected(), with_partitions=True)
        is_newer_write = F.col(WRITE) > self.pinned
        if self.live.time_column == self.time_column:
            live_rows = live_rows.filter(
                is_newer_write | (F.col(PERIOD) == self.live.period_of(self.cutoff))
            )
        retained_rows = live_rows.filter(is_newer_write | ~self._is_aged()).drop(
            PERIOD, WRITE
        )
        commit = self.live.write(retained_rows, self.run_id, self._affected())

        dfs_to_count = [
            self.live.written([commit.number], commit),
            live_rows.filter(is_newer_write),
            self._archived(),
        ]
        retained_count, newer_count, archived_count = run_concurrently(
            self.live.spark, lambda df: df.count(), dfs_to_count
        )
        actual_counts = [retained_count - newer_count, archived_count]
        if actual_counts != expected_counts:
            expected_counts = list(self._pinned_rows().agg(*self._counts()).first())
        # The archive can have extra rows if live rows expired or changed while the run was interrupted.
        if (
            actual_counts[0] != expected_counts[0]
            or archived_count < expected_counts[1]
        ):
            raise ArchiveError(
                f"Run {self.run_id} should keep and move {expected_counts} rows, but wrote {actual_counts}"
            )
        self.live.commit(commit)

    def close(self) -> int:
        """Log the archived dates, record the total row count in the master row, and return that count."""
        archived_rows = self._archived()
        batch_entries = archived_rows.groupBy(
            F.col(self.time_column).cast("date").alias("batch_date")
        ).agg(
            F.lit("batch").alias("entry"),
            F.count("*").alias("row_count"),
            F.lit(BATCH_NOTE).alias("note"),
        )
        closing_entry = self._single_row().withColumns(
            {
                "entry": F.lit("close"),
                "row_count": F.lit(0),
                "note": F.lit(CLOSING_NOTE),
            }
        )
        self.audit.log.append(
            self._stamped(
                batch_entries.unionByName(closing_entry, allowMissingColumns=True)
            ),
            self.run_id,
        )

        total = archived_rows.count()
        self._write_master_row(total)
        return total

    def _was_overtaken(self) -> bool:
        """Check whether another write, such as a compaction, replaced affected partitions after the pinned version."""
        replaced_versions = self.live.commits.last().replaced
        is_replaced = any(
            replaced_versions.get(period, 0) > self.pinned
            for period in self._affected()
        )
        return is_replaced and not self.live.has_load(self.run_id)

    def _affected(self) -> list[int]:
        """Return the periods that may contain aged rows (all, unless the table is partitioned by the time column)."""
        is_time_partitioned = self.live.time_column == self.time_column
        return self.live.periods(
            self.live.periods_between(datetime.min, self.cutoff)
            if is_time_partitioned
            else None
        )

    def _pinned_rows(self) -> DataFrame:
        live_rows = self.live.read(self._affected(), with_partitions=True)
        return live_rows.filter(F.col(WRITE) <= self.pinned).drop(PERIOD, WRITE)

    def _is_aged(self) -> Column:
        return is_before_cutoff(self.time_column, self.cutoff)

    def _counts(self) -> list[Column]:
        return [
            F.count_if(~self._is_aged()).alias("kept"),
            F.count_if(self._is_aged()).alias("aged"),
        ]

    def _archived(self) -> DataFrame:
        return self.archive.written(self.archive.commits.of_load(self.run_id))

    def _single_row(self) -> DataFrame:
        return self.live.spark.range(1, numPartitions=1).select()

    def _stamped(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                "run_no": F.lit(self.run_no),
                "run_id": F.lit(self.run_id),
                "source_table": F.lit(self.live.path),
                "target_table": F.lit(self.archive.path),
                "cutoff": F.lit(self.cutoff.date()),
                "last_updated": moment(self.as_of),
            }
        )

    def _write_master_row(self, total: int | None) -> None:
        row = self._stamped(self._single_row()).withColumns(
            {
                "time_column": F.lit(self.time_column),
                "source_version": F.lit(self.pinned),
                "filter_text": F.lit(
                    f"{self.time_column} < '{self.cutoff}' | RunId={self.run_id}"
                ),
                "row_count": F.lit(total).cast("long"),
            }
        )
        self.audit.master.upsert(row, ["run_id"])


def archive_rows(
    live: Table,
    archive: Table,
    audit: AuditTrail,
    time_column: str,
    as_of: datetime,
    months: int = 3,
) -> int:
    """Archive rows older than the cutoff (midnight of `as_of` minus `months`) and return the row count.

    Rows with a null timestamp are retained. If an earlier run was interrupted, this resumes that run instead.
    """
    run = ArchiveRun.open(live, archive, audit, time_column, as_of, months)
    run.remove(run.copy())
    return run.close()


def read_with_archive(live: Table, archive: Table) -> DataFrame:
    """Return a table's full history, with `stored_in` set to `live` or `archive`. Only consistent between runs."""
    archived_rows = archive.read().withColumn("stored_in", F.lit("archive"))
    return (
        live.read()
        .withColumn("stored_in", F.lit("live"))
        .unionByName(archived_rows, allowMissingColumns=True)
    )


def run_archival_report(exports: Exports, output: str, day: date) -> DataFrame:
    """Summarize one day's archive runs for each server that has any."""
    exports.require("admin_log")
    return write_archival_report(
        exports["admin_log"].filter(F.col("kind") == "archival"), output, day
    )


def run_audit_report(
    spark: SparkSession, audit: str, output: str, day: date, label: str = "Archive"
) -> DataFrame:
    """Summarize one day's `archive` job runs from the audit trail, identifying source tables by directory name."""
    runs = (
        AuditTrail(spark, audit)
        .runs(label)
        .withColumn("source_table", F.substring_index("source_table", "/", -1))
    )
    return write_archival_report(runs, output, day)


def write_archival_report(runs: DataFrame, output: str, day: date) -> DataFrame:
    """Write `documents` and the day's `runs` summary from an export or `AuditTrail.runs`, and return the summary."""
    store = ReportStore(runs.sparkSession, output, midnight(day), grain="day")
    summary = store.publish("runs", archival_summary(runs, day))
    subject = concat(F.col("server"), f" - Post-Archival Summary Report ({day})")
    servers = summary.select("server", subject.alias("subject")).distinct()
    parts = render_section_parts(
        servers, {Section("runs", "Archive runs", ["line_no"]): summary}
    )
    store.publish("documents", render_html_documents(parts))
    return summary
