from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fleetlens import Exports
from fleetlens.plans.log_digests import run_error_digest
from fleetlens.queries.health import health_check_report
from fleetlens.session import CHECKPOINT_DIR_KEY, get_checkpoint_dir
from fleetlens.sources.exports import MissingColumnError
from fleetlens.sources.schemas import SCHEMAS
from tests.fleet import NOW, ago, values
from tests.stops import corrupt_files


@pytest.mark.parametrize("name", SCHEMAS)
def test_declared_schemas_match_sample_files(spark, tiny_folder, name):
    exports = Exports(spark, tiny_folder)
    assert exports[name].dtypes == spark.read.parquet(exports.path(name)).dtypes


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_every_file_format_round_trips(spark, fleet, output, file_format):
    df = fleet(
        "slow_queries",
        {"sql_text": 'SELECT "a,b"\nFROM t', "logged_at": ago(microseconds=1)},
        {"sql_text": None},
    )
    exports = Exports(spark, output, file_format)
    options = {
        "header": True,
        "escape": '"',
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    df.write.save(exports.path("slow_queries"), file_format, **options)
    exports.require("slow_queries")
    assert sorted(exports["slow_queries"].collect()) == df.collect()


def test_missing_column_is_reported(fleet):
    fleet("wait_stats", {}).drop("tasks").write.parquet(
        fleet.exports.path("wait_stats")
    )
    with pytest.raises(MissingColumnError, match="wait_stats.parquet lacks tasks"):
        fleet.exports.require("wait_stats")


def test_columns_missing_on_older_servers_are_read_as_null(fleet):
    fleet("session_captures", {}).drop("live_plan_xml").write.parquet(
        fleet.exports.path("session_captures")
    )
    fleet.exports.require("session_captures")
    assert values(fleet.exports["session_captures"], "live_plan_xml") == [None]


@pytest.mark.parametrize(
    "name, items, field",
    [
        ("storage_snapshots", "db_files", "available_bytes"),
        ("host_polls", "counters", "counter_value"),
    ],
)
def test_health_check_fails_when_latest_file_lacks_nested_field(
    spark, fleet, name, items, field
):
    for export in SCHEMAS:
        fleet.deliver(export)
    missing_field_df = fleet(name, {}).withColumn(
        items, F.transform(items, lambda item: item.dropFields(field))
    )
    missing_field_df.write.mode("append").parquet(fleet.exports.path(name))
    with pytest.raises(
        MissingColumnError, match=f"{name}.parquet lacks {items}.{field}"
    ):
        health_check_report(spark, fleet.exports.folder)


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_column_missing_from_middle_file_is_reported(spark, fleet, output, file_format):
    complete_df = fleet("storage_snapshots", {}).coalesce(1)
    exports = Exports(spark, output, file_format)
    missing_field_df = complete_df.withColumn(
        "db_files",
        F.transform("db_files", lambda item: item.dropFields("available_bytes")),
    )
    for index, df in enumerate([complete_df, missing_field_df, complete_df]):
        df.write.save(
            f"{exports.path('storage_snapshots')}/delivery={index}", file_format
        )
    with pytest.raises(MissingColumnError, match="lacks db_files.available_bytes$"):
        exports.require("storage_snapshots")


def test_incompatible_column_type_is_reported(fleet):
    df = fleet("wait_stats", {}).withColumns(
        {"tasks": F.lit("1"), "wait_ms": F.lit(1).cast("int")}
    )
    df.write.parquet(fleet.exports.path("wait_stats"))
    with pytest.raises(
        MissingColumnError, match=r"lacks tasks as long \(it is string\)$"
    ):
        fleet.exports.require("wait_stats")


def test_undeclared_partition_columns_are_excluded(spark, fleet, output):
    df = fleet("wait_stats", {"wait_ms": 1}, {"wait_ms": 2})
    exports = Exports(spark, output)
    regional_df = df.withColumn("region", F.lit("far north"))
    regional_df.write.partitionBy("region", "server").parquet(
        exports.path("wait_stats")
    )
    exports.require("wait_stats")
    assert sorted(exports["wait_stats"].columns) == sorted(df.columns)
    assert values(exports["wait_stats"], "wait_ms") == [1, 2]


def test_hourly_digest_validates_only_files_in_its_date_partition(fleet, output):
    fleet.deliver("fleet_servers", {})
    files = [
        fleet.deliver(
            "log_lines",
            {"logged_at": ts},
            file_name=f"row_date={ts.date()}/lines.parquet",
        )
        for ts in (ago(days=age) for age in range(30))
    ]
    corrupt_files(files[1:])
    assert values(run_error_digest(fleet.exports, output, NOW), "line_count") == [1]
    fleet("log_lines", {}).drop("line_text").write.mode("append").parquet(
        str(files[0].parent)
    )
    with pytest.raises(MissingColumnError, match="lacks line_text"):
        run_error_digest(fleet.exports, output, NOW)


def make_fake_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            make_fake_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(make_fake_cluster_session({}))
