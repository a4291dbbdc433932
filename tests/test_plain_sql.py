"""Tests that every query with a reference SQL statement matches the result of running that SQL in DuckDB."""

import pytest

from fleetlens.queries.index import QUERIES
from fleetlens.queries.plain_sql import has_sql_statement, load_sql_statement
from tests.comparison import assert_matches_sql

ORDERED_QUERIES = [
    "wait_intervals",
    "outage_episodes",
    "blocking_host_context",
    "file_shrink_audit",
    "size_trend_report",
    "backup_exposure",
    "restore_chains",
    "job_failures",
    "job_duration_regressions",
    "job_failure_log_context",
    "error_log_summary",
    "error_log_digest",
    "event_log_digest",
    "job_log_digest",
    "session_ranking",
    "date_column_inventory",
    "post_archival_report",
]
TIME_BASED_QUERIES = [
    "hourly_wait_health",
    "cpu_anomalies",
    "collector_gaps",
    "event_log_load",
    "blocking_episodes",
]


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql_statement(name)])
def test_query_matches_reference_sql(spark, sample_folder, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_folder), load_sql_statement(name), sample_folder
    )


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_query_matches_reference_sql_with_split_groups_and_documents(
    spark, sample_folder, small_limits, name
):
    assert_matches_sql(
        QUERIES[name](spark, sample_folder), load_sql_statement(name), sample_folder
    )


@pytest.mark.parametrize("name", TIME_BASED_QUERIES)
def test_query_matches_reference_sql_in_session_time_zone_with_dst(
    spark, tiny_folder, configure, name
):
    configure("spark.sql.session.timeZone", "America/New_York")
    assert_matches_sql(
        QUERIES[name](spark, tiny_folder), load_sql_statement(name), tiny_folder
    )
