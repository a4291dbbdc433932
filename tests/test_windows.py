"""Time-window queries prune date partitions and return the same rows as on unpartitioned exports."""

import pytest

from fleetlens import Exports
from fleetlens.commands import partition_exports
from fleetlens.operators import logs, waits
from fleetlens.plans.layout import DATED_EXPORTS
from fleetlens.queries.index import QUERIES
from fleetlens.sources.schemas import SCHEMAS
from tests.fleet import NOW, FleetBuilder, ago, make_ple_counter, values

DAYS = [ago(days=age, minutes=10) for age in range(30)]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Return raw and date-partitioned folders of the same exports. Log lines are captured long after event time."""
    raw, partitioned = (
        FleetBuilder(spark, tmp_path_factory.mktemp(name)) for name in ("flat", "dated")
    )
    events = (f'"{ts:%m/%d/%Y %I:%M:%S} AM","SQL","paused"' for ts in DAYS)
    raw.deliver(
        "wait_stats",
        *(
            {"captured_at": ts, "wait_ms": n, "tasks": n}
            for n, ts in enumerate(reversed(DAYS))
        ),
    )
    readings = {"engine_cpu": 1, "other_cpu": 1, "counters": [make_ple_counter(1)]}
    raw.deliver("host_polls", *({"captured_at": ts, **readings} for ts in DAYS))
    raw.deliver(
        "slow_queries",
        *(
            {"logged_at": ts, "kind": kind}
            for ts in DAYS
            for kind in ("long", "blocker")
        ),
    )
    raw.deliver(
        "admin_log",
        *(
            {"started_at": ts, "kind": "command", "op_type": "ALTER_INDEX"}
            for ts in DAYS
        ),
    )
    raw.deliver(
        "log_lines",
        *(
            {"captured_at": ago(days=-5), "logged_at": ts, "line_text": "entry"}
            for ts in DAYS
        ),
        *(
            {"captured_at": ago(days=-5), "log_name": "event", "line_text": text}
            for text in events
        ),
    )
    for fleet in (raw, partitioned):
        fleet.deliver("fleet_servers", {})
    for _ in range(2):
        partition_exports(
            raw.exports, partitioned.exports.folder, only=DATED_EXPORTS[:5]
        )
    return raw.exports.folder, partitioned.exports.folder


def get_max_files_read(df):
    """Return the highest `number of files read` metric across scans. The DataFrame must be collected first."""
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = (
        scans.apply(index).metrics().get("numFiles") for index in range(scans.size())
    )
    return max(metric.get().value() for metric in metrics if metric.isDefined())


def recent_events(spark, folder):
    lines = logs.filter_event_lines_in_window(Exports(spark, folder)["log_lines"], NOW)
    return logs.recent_events(logs.parse_event_log(lines), NOW)


@pytest.mark.parametrize(
    "name",
    [
        "cpu_summary",
        "ple_summary",
        "long_query_histogram",
        "head_blockers",
        "maintenance_status",
        "recent_error_log",
        "recent_events",
        "error_log_summary",
        "hourly_wait_health",
    ],
)
def test_windowed_query_scans_at_most_two_date_partitions(
    spark, folders, configure, name
):
    configure("spark.sql.adaptive.enabled", False)
    raw_df, partitioned_df = (
        QUERIES.get(name, recent_events)(spark, folder) for folder in folders
    )
    assert sorted(partitioned_df.collect()) == sorted(raw_df.collect()) != []
    assert get_max_files_read(partitioned_df) <= 2


def test_wait_baseline_is_found_in_any_older_partition(fleet):
    raw_df = fleet(
        "wait_stats", {"captured_at": ago(days=40), "wait_ms": 1000}, {"wait_ms": 1010}
    )
    partitioned_df = raw_df.withColumn("row_date", raw_df["captured_at"].cast("date"))
    assert values(waits.recent_wait_intervals(partitioned_df, NOW), "wait_ms") == [10]


def test_expert_snapshot_and_cause_ranking_apply_no_time_filter(spark, fleet):
    timestamps = [ago(days=10), ago(hours=-3)]
    rows_by_export = {
        "host_polls": [{"captured_at": ts, "ping_ok": False} for ts in timestamps],
        "session_captures": [
            {"captured_at": ts, "cpu_ms": 10**6, "open_transactions": 1}
            for ts in timestamps
        ],
    }
    for name in SCHEMAS:
        fleet.deliver(name, *rows_by_export.get(name, []))
    assert (
        values(
            QUERIES["incident_cause_ranking"](spark, fleet.exports.folder), "hour_start"
        )
        == timestamps
    )
    assert (
        values(
            QUERIES["session_snapshot_expert"](spark, fleet.exports.folder),
            "captured_at",
        )
        == timestamps
    )
