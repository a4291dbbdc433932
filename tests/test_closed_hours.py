"""Tests for one-time grading of closed hourly wait windows and the wait streams' counters in Spark's state store."""

import random
from datetime import timedelta
from pathlib import Path

import pytest

from fleetlens import Table
from fleetlens.commands import run_stream
from fleetlens.operators import waits
from fleetlens.streaming.waits import stream_closed_wait_hours, stream_wait_intervals
from tests.fleet import NOW, ago, values
from tests.stops import corrupt_files, stopped_after


def make_wait_capture(minutes_ago, log_ms, other_ms, server="a"):
    common_fields = {"server": server, "captured_at": ago(minutes=minutes_ago)}
    wait_ms_by_type = {"WRITELOG": log_ms, "OTHER": other_ms}
    return [
        {**common_fields, "wait_type": name, "wait_ms": wait_ms, "tasks": wait_ms}
        for name, wait_ms in wait_ms_by_type.items()
    ]


def make_watermark_event(event_time):
    """Return a benign wait from another server that advances the watermark and is never graded."""
    return {
        "server": "other",
        "captured_at": event_time,
        "wait_type": "SLEEP_TASK",
        "wait_ms": 1,
    }


@pytest.fixture
def closed(spark, fleet, output):
    def deliver_and_run(*rows, **options):
        if rows:
            fleet.deliver("wait_stats", *rows)
        run_stream(fleet.exports, "closed-wait-hours", output, **options)
        return values(
            Table(spark, f"{output}/hours").read(), "hour_start", "log_io_pct"
        )

    return deliver_and_run


def test_idle_server_hour_closes_when_watermark_reaches_window_end(closed, configure):
    configure("spark.sql.session.timeZone", "Asia/Kolkata")
    assert (
        closed(
            *make_wait_capture(170, 15, 85),
            *make_wait_capture(120, 65, 135),
            make_watermark_event(ago(microseconds=1)),
        )
        == []
    )
    assert closed(make_watermark_event(NOW)) == [(ago(hours=3), 15)]
    assert closed(make_watermark_event(ago(days=-40))) == [
        (ago(hours=3), 15),
        (ago(hours=2), 50),
    ]


def test_open_hour_accepts_out_of_order_and_partial_captures(closed):
    later_rows = make_wait_capture(20, 25, 175)
    earlier_rows = make_wait_capture(50, 15, 85)
    assert closed(*later_rows, earlier_rows[0], delay=timedelta(minutes=30)) == []
    assert closed(
        earlier_rows[1],
        later_rows[0],
        make_watermark_event(ago(minutes=-30)),
        delay=timedelta(minutes=30),
    ) == [(ago(hours=1), 25)]


def test_far_future_rows_are_quarantined_without_closing_hours(spark, closed, output):
    future_rows = make_wait_capture(-400 * 24 * 60, 7, 8, server="b")
    skew_options = {"most_ahead": timedelta(days=1)}
    assert closed(*make_wait_capture(50, 15, 85), *future_rows, **skew_options) == []
    assert closed(
        *make_wait_capture(20, 25, 175),
        *future_rows,
        make_watermark_event(ago(hours=-2)),
        **skew_options,
    ) == [(ago(hours=1), 25)]
    assert values(spark.read.parquet(f"{output}/quarantine"), "wait_ms") == [7, 8]


@pytest.mark.parametrize("writes", [1, 2])
def test_closed_hour_is_immutable_and_only_unseen_late_rows_are_quarantined(
    spark, closed, output, writes
):
    old_rows = make_wait_capture(30 * 24 * 60, 10, 90)
    late_rows = make_wait_capture(30 * 24 * 60 - 5, 11, 91)
    assert closed(*old_rows, *make_wait_capture(50, 40, 160)) == [(ago(days=30), 10)]
    with stopped_after(writes):
        closed(*old_rows, *late_rows, *late_rows, make_watermark_event(ago(hours=-2)))
    assert closed() == [(ago(days=30), 10), (ago(hours=1), 30)]
    assert closed(*late_rows, *make_wait_capture(50, 40, 160)) == [
        (ago(days=30), 10),
        (ago(hours=1), 30),
    ]
    assert spark.read.parquet(f"{output}/hours").count() == 2
    assert values(spark.read.parquet(f"{output}/quarantine"), "wait_ms") == [11, 91]


def test_closed_hours_match_batch_job_for_any_micro_batch_split_and_only_open_rows_stay_buffered(
    spark, fleet, output
):
    rng, rows = random.Random(0), []
    for minutes_ago in range(600, -1, -25):
        for server in "abcdefghijkl":
            capture_rows = make_wait_capture(
                minutes_ago,
                *(rng.randint(0, 60) + 600 - minutes_ago for _ in range(2)),
                server,
            )
            rows += [
                row for row in capture_rows if rng.random() < 0.9 or not minutes_ago
            ]
    for start, end in [(0, 7), (7, 300), (300, 301), (301, len(rows))]:
        fleet.deliver("wait_stats", *rows[start:end], *rng.sample(rows[:end], 5))
    query = stream_closed_wait_hours(
        fleet.exports.stream("wait_stats", batch_bytes=1), output
    )
    query.awaitTermination()

    health_df = waits.wait_health(
        waits.wait_categories(
            waits.top_waits(waits.wait_intervals(fleet("wait_stats", *rows)))
        )
    )
    expected = [row for row in health_df.collect() if row.hour_start <= ago(hours=3)]
    assert (
        sorted(Table(spark, f"{output}/hours").read().collect())
        == sorted(expected)
        != []
    )
    assert Table(spark, f"{output}/quarantine").read().isEmpty()
    assert Table(spark, f"{output}/intervals").read().count() == sum(
        row["captured_at"] < ago(hours=2) for row in rows
    )
    assert {
        progress.stateOperators[0].numRowsDroppedByWatermark
        for progress in query.recentProgress
    } == {0}


def test_in_order_rows_update_only_their_own_state_without_table_reads(
    spark, fleet, output
):
    fleet.deliver(
        "wait_stats",
        *(row for server in "abc" for row in make_wait_capture(9000, 100, 100, server)),
    )
    run_stream(fleet.exports, "wait-intervals", output)
    corrupt_files(Path(output).rglob("*.parquet"))
    fleet.deliver("wait_stats", make_wait_capture(0, 250, 0)[0])
    query = stream_wait_intervals(fleet.exports.stream("wait_stats"), output)
    query.awaitTermination()

    assert values(Table(spark, f"{output}/intervals").written([2]), "wait_ms") == [150]
    assert query.recentProgress[0].stateOperators[0].numRowsUpdated == 1
    assert {path.name for path in Path(output).iterdir() if path.is_dir()} == {
        "intervals",
        "progress",
    }


def test_delay_is_rejected_for_job_without_watermark(fleet, output):
    with pytest.raises(ValueError, match="no watermark"):
        run_stream(fleet.exports, "ple", output, delay=timedelta(hours=1))
