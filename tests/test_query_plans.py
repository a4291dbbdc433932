"""Physical plan checks for all queries, including their intermediate writes."""

import re
from unittest.mock import patch

import pytest

from fleetlens.queries.index import QUERIES
from fleetlens.sources.schemas import SCHEMAS
from tests.fleet import FleetBuilder


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    fleet = FleetBuilder(spark, tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS:
        fleet.deliver(name)
    return fleet.exports.folder


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_queries_avoid_expensive_operators_and_handle_empty_exports(
    spark, empty_folder, name
):
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write

    def record_checkpoint(df):
        plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    def record_write(df):
        plans.append(get_executed_plan(df))
        return original_write.fget(df)

    with patch.multiple(
        df_class, checkpoint=record_checkpoint, write=property(record_write)
    ):
        result_df = QUERIES[name](spark, empty_folder)
    forbidden_operators = "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|SinglePartition, ENSURE_REQUIREMENTS"
    assert (
        re.findall(forbidden_operators, "".join([*plans, get_executed_plan(result_df)]))
        == []
    )
    assert result_df.collect() == []


@pytest.mark.parametrize(
    "name, pushed, unread",
    [
        ("cpu_summary", "GreaterThanOrEqual(captured_at", "counters"),
        ("job_failures", "GreaterThanOrEqual(run_date,20250309)", "message"),
        ("head_blockers", "EqualTo(kind,blocker)", "login_name"),
        ("shrink_candidates", "LessThanOrEqual(captured_at", "table_sizes"),
        ("session_snapshot", "IsNotNull(host_name)", "live_plan_xml"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, tiny_folder, configure, name, pushed, unread
):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    configure("spark.sql.debug.maxToStringFields", 200)
    scans = "".join(
        re.findall(
            "PushedFilters: .*", get_executed_plan(QUERIES[name](spark, tiny_folder))
        )
    )
    assert pushed in scans
    assert unread not in scans
