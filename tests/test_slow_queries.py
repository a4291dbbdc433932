from fleetlens.operators import slow_queries
from tests.fleet import NOW, ago, values


def test_histogram_deduplicates_long_queries_keeping_first_duration(fleet):
    slow_queries_df = fleet(
        "slow_queries",
        {"kind": "long", "logged_at": ago(hours=2), "elapsed": "00:04:59"},
        {"kind": "long", "sql_text": "select 1  ", "elapsed": "00:26:00"},
        {"kind": "long", "sql_text": "SELECT 2", "elapsed": "25:00:00"},
        {"kind": "long", "sql_text": "SELECT 3", "elapsed": "00:05:00"},
        {"kind": "long", "sql_text": None, "elapsed": "soon"},
    )
    histogram_df = slow_queries.long_query_histogram(
        slow_queries_df, fleet("fleet_servers", {}), NOW
    )
    assert values(histogram_df, *histogram_df.columns) == [("a", 1, 1, 0, 1, 4)]


def test_blockers_are_classified_by_duration_or_blocked_count(fleet):
    cases = [
        ("00:04:59", 1),
        ("00:09:59", 1),
        ("00:00:01", 5),
        ("25:00:00", 1),
        (None, 2),
        ("bad", None),
    ]
    rows = [
        {"session_id": i, "elapsed": elapsed, "blocked_count": count}
        for i, (elapsed, count) in enumerate(cases)
    ]
    session_statuses = values(
        slow_queries.head_blockers(fleet("slow_queries", *rows), NOW),
        "session_id",
        "status",
    )
    assert [status for _, status in session_statuses] == [
        "OK",
        "WATCH",
        "ACTION REQUIRED",
        "ACTION REQUIRED",
        "WATCH",
        "OK",
    ]


def test_excludes_maintenance_queries_before_selecting_latest_record(fleet):
    slow_queries_df = fleet(
        "slow_queries",
        {"logged_at": ago(hours=2), "sql_text": "index first, create later"},
        {"logged_at": ago(hours=1), "sql_text": "Create unique\nindex i"},
        {"sql_text": None},
    )
    assert values(slow_queries.head_blockers(slow_queries_df, NOW), "logged_at") == [
        ago(hours=2)
    ]


def test_query_patterns_mask_literals_but_not_identifiers(fleet):
    expected_patterns = {
        " SELECT  t1.A\r\nFROM T1 WHERE x=12.5 AND y='it''s 3' ": "select t1.a from t1 where x=? and y=?",
        "UPDATE Ärger SET n_22 = -7, s = 'open 4": "update Ärger set n_22 = -?, s = 'open ?",
        "SELECT '" + "''" * 50_000 + "'": "select ?",
    }
    slow_queries_df = fleet(
        "slow_queries",
        *({"kind": "long", "sql_text": sql_text} for sql_text in expected_patterns),
    )
    assert values(
        slow_queries.summarize_slow_query_patterns(slow_queries_df), "shape"
    ) == sorted(expected_patterns.values())


def test_host_context_uses_latest_complete_poll_within_one_hour(fleet):
    polls_df = fleet(
        "host_polls",
        {"captured_at": ago(hours=2), "engine_cpu": 30, "other_cpu": 5},
        {"captured_at": ago(hours=1.5), "engine_cpu": 99},
    )
    timestamps = [
        ago(hours=3),
        ago(hours=2),
        ago(hours=1),
        ago(hours=1, microseconds=-1),
        None,
    ]
    context_df = slow_queries.blocking_host_context(
        fleet("slow_queries", *({"logged_at": logged_at} for logged_at in timestamps)),
        polls_df,
    )
    assert values(context_df, "row_id", "total_cpu") == [
        (1, None),
        (2, 35),
        (3, 35),
        (4, None),
        (5, None),
    ]


def test_gap_of_exactly_ten_minutes_starts_new_episode(fleet):
    timestamps = [
        ago(minutes=30),
        ago(minutes=30),
        ago(minutes=20, microseconds=1),
        ago(minutes=10, microseconds=1),
    ]
    episodes_df = slow_queries.blocking_episodes(
        fleet("slow_queries", *({"logged_at": logged_at} for logged_at in timestamps))
    )
    assert values(episodes_df, "first_at", "sightings") == [
        (timestamps[0], 3),
        (timestamps[3], 1),
    ]
