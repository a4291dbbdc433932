from decimal import Decimal

import pytest

from fleetlens.operators import waits
from tests.fleet import NOW, ago, create_df, values


def test_intervals_handle_counter_resets_and_duplicates(fleet):
    readings = [
        {"captured_at": ago(hours=hours), "wait_ms": ms}
        for hours, ms in [(3, 100), (2, 250), (2, 250), (1, 40)]
    ]
    intervals = waits.wait_intervals(fleet("wait_stats", *readings))
    assert values(intervals, "previous_at", "wait_ms", "is_reset") == [
        (None, 100, False),
        (ago(hours=3), 150, False),
        (ago(hours=2), 40, True),
    ]


def test_decrease_in_any_counter_is_treated_as_reset(fleet):
    wait_stats = fleet(
        "wait_stats",
        {"captured_at": ago(hours=1), "wait_ms": 100, "tasks": 9},
        {"wait_ms": 300, "tasks": 2},
    )
    assert values(waits.wait_intervals(wait_stats), "wait_ms", "tasks") == [
        (100, 9),
        (300, 2),
    ]


def test_window_uses_last_preceding_capture_as_baseline(fleet):
    readings = [
        {"captured_at": ago(hours=hours), "wait_ms": ms}
        for hours, ms in [(90, 5), (60, 10), (24, 30), (-1, 99)]
    ]
    assert values(
        waits.recent_wait_intervals(fleet("wait_stats", *readings), NOW), "wait_ms"
    ) == [20]


@pytest.mark.parametrize(
    "millis, kept", [([9000, 990, 10], 2), ([9000, 989, 11], 3), ([0, 0], 0)]
)
def test_top_waits_end_at_first_wait_reaching_cutoff(fleet, millis, kept):
    rows = [
        {"wait_type": f"TYPE_{index}", "wait_ms": ms} for index, ms in enumerate(millis)
    ]
    ignored_rows = [
        {"wait_type": "SLEEP_TASK", "wait_ms": 10**9},
        {"wait_type": "NO_TASKS", "wait_ms": 10**9, "tasks": 0},
    ]
    assert values(
        waits.top_waits(fleet("wait_stats", *rows, *ignored_rows)), "wait_rank"
    ) == list(range(1, kept + 1))


def test_category_percentages_sum_across_captures_with_dispatcher_in_denominator(fleet):
    rows = [
        {"captured_at": ago(minutes=minutes), "wait_type": wait_type, "wait_ms": ms}
        for minutes in (10, 40)
        for wait_type, ms in [
            ("WRITELOG", 60),
            ("SOS_WORK_DISPATCHER", 30),
            ("LCKX", 10),
        ]
    ]
    categories = waits.wait_categories(waits.top_waits(fleet("wait_stats", *rows)))
    assert values(categories, "hour_start", "log_io_pct", "lock_pct") == [
        (ago(hours=1), 120, 0)
    ]


def test_wait_health_status_at_threshold_boundaries(spark):
    cases = {
        "cpu": {"19.99": "OK", "20": "WATCH", "40": "WATCH", "40.01": "ACTION"},
        "data_io": {"24.99": "OK", "25": "WATCH", "40.01": "ACTION"},
        "log_io": {"19.99": "OK", "20": "ACTION"},
        "memory": {"0.01": "WATCH", "100": "WATCH"},
        "lock": {"9.99": "OK", "10": "ACTION"},
        "network": {"4.99": "OK", "5": "WATCH", "15": "WATCH", "15.01": "ACTION"},
    }
    rows = [
        (status, *(Decimal(pct if name == resource else 0) for name in cases))
        for resource, status_by_pct in cases.items()
        for pct, status in status_by_pct.items()
    ]
    schema = "expected string, " + ", ".join(
        f"{name}_pct decimal(18,2)" for name in cases
    )
    assert (
        waits.wait_health(create_df(spark, schema, rows))
        .filter("NOT status <=> expected")
        .collect()
        == []
    )
