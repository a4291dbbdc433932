"""Daily size report of each server's largest databases and tables over its most recent snapshot dates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numbers import size_label
from fleetlens.functions.text import concat
from fleetlens.functions.times import moment
from fleetlens.operators import growth
from fleetlens.operators.documents import (
    Section,
    render_html_documents,
    render_section_parts,
)
from fleetlens.plans.report_store import ReportStore
from fleetlens.session import materialize
from fleetlens.sources.exports import Exports


def date_labels() -> Column:
    return F.transform("dates", lambda day: F.date_format(day, "dd-MM-yyyy"))


def size_labels() -> Column:
    return F.transform("sizes_mb", size_label)


def run_size_report(
    exports: Exports, output: str, as_of: datetime, dates: int = 5, top: int = 10
) -> dict[str, DataFrame]:
    """Build each server's daily report of database and table sizes.

    Writes `documents` and three trend tables with numeric sizes, and returns the trends keyed by table name.
    Rerunning on the same day overwrites that day's rows.
    """
    exports.require("storage_snapshots")
    snapshots = exports["storage_snapshots"]
    store = ReportStore(exports.spark, output, as_of, grain="day")
    recent_dates = materialize(
        growth.get_recent_snapshot_dates(
            snapshots.filter(F.col("captured_at") <= moment(as_of)), dates
        )
    )
    trends = growth.size_trends(snapshots, as_of, dates, dates=recent_dates)
    published_trends = store.publish_all(
        {
            "top_databases": growth.database_size_trend(trends, top),
            "top_tables": growth.table_size_trend(trends, top),
            "all_tables": growth.table_size_trend(trends),
        }
    )

    def build_section(name: str, title: str, headings: dict[str, str]) -> Section:
        header = F.concat(F.lit(list(headings.values())), date_labels())
        return Section(
            name,
            title,
            order=["size_rank"],
            columns=[*headings, "sizes"],
            headings=header,
        )

    table_headings = {
        "database_name": "Database",
        "schema_name": "Schema",
        "table_name": "Table",
    }
    sections = [
        build_section(
            "top_databases",
            f"The {top} largest databases",
            {"database_name": "Database"},
        ),
        build_section("top_tables", f"The {top} largest tables", table_headings),
        build_section(
            "all_tables", "All tables", {**table_headings, "row_count": "Rows"}
        ),
    ]
    servers = growth.collect_snapshot_dates(recent_dates)
    subject = concat(
        F.col("server"), f" Database and Table Size Report | {as_of:%d-%m-%Y}"
    )
    section_dfs = {
        section: published_trends[section.name].withColumn("sizes", size_labels())
        for section in sections
    }
    store.publish(
        "documents",
        render_html_documents(
            render_section_parts(servers.withColumn("subject", subject), section_dfs)
        ),
    )
    return published_trends
