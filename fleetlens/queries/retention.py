"""Queries for data retention, archive candidates and archival results."""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.times import moment
from fleetlens.operators import catalog, growth
from fleetlens.plans.archival import run_archival_report
from fleetlens.plans.database import update_database
from fleetlens.queries.defaults import AS_OF, REPORT_DAY
from fleetlens.scratch import ScratchDirectory
from fleetlens.session import materialize, new_work_dir
from fleetlens.sources.exports import Exports


def date_column_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return all date and time columns in the fleet's catalogs."""
    return catalog.column_inventory(
        catalog.temporal_columns(Exports(spark, folder)["server_databases"])
    )


def date_columns_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return each table's date and time columns as a single list."""
    return catalog.temporal_columns_by_table(
        catalog.temporal_columns(Exports(spark, folder)["server_databases"])
    )


def archive_candidates(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each server's ten fastest-growing tables that have a date column."""
    exports = Exports(spark, folder)
    return growth.find_archive_candidates(
        exports["storage_snapshots"], exports["server_databases"], as_of
    )


def post_archival_report(
    spark: SparkSession, folder: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return each server's archive runs for `day`."""
    return run_archival_report(
        Exports(spark, folder), new_work_dir(spark, "archival-report"), day
    )


def monitoring_database(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return a new monitoring database's inventory after each of three daily updates, running the last one twice."""
    exports = Exports(spark, folder)
    scratch_dir = ScratchDirectory(spark, "database")
    database_name = f"monitoring_{uuid.uuid4().hex}"
    inventories = []
    for days_ago, run_count in [(2, 1), (1, 1), (0, 2)]:
        run_time = as_of - timedelta(days=days_ago)
        for _ in range(run_count):
            database = update_database(
                exports,
                scratch_dir.path,
                run_time,
                name=database_name,
                reclaim=scratch_dir.remove,
            )
        inventories.append(
            materialize(
                database.inventory().select(moment(run_time).alias("collected_at"), "*")
            )
        )
    return reduce(DataFrame.union, inventories)
