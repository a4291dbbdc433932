"""Builders for small test exports. All servers, logins, texts and values are synthetic."""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlens import Exports
from fleetlens.sources.schemas import SCHEMAS

NOW = datetime(2025, 3, 10, 8)
JOB_A = bytes(range(160, 176))
JOB_B = bytes(range(16))

DEFAULTS = {
    "wait_stats": {"wait_type": "WRITELOG", "signal_ms": 0, "tasks": 1},
    "host_polls": {"received_at": NOW, "ping_ok": True, "port_ok": True},
    "server_databases": {"database_id": 5, "database_name": "Sales", "state": "ONLINE"},
    "storage_snapshots": {"database_id": 5, "database_name": "Sales"},
    "agent_jobs": {
        "job_id": JOB_A,
        "job_name": "Nightly",
        "is_enabled": True,
        "is_deleted": False,
    },
    "job_history": {"job_id": JOB_A, "step_no": 0, "run_status": 1, "run_duration": 0},
    "slow_queries": {
        "kind": "blocker",
        "session_id": 51,
        "logged_at": NOW,
        "sql_text": "SELECT 1",
    },
    "admin_log": {"kind": "backup", "database_name": "Sales", "media_set_id": 1},
    "log_lines": {"log_name": "error"},
    "session_captures": {
        "is_collector": False,
        "status": "running",
        "host_name": "desk",
        "blocked_by": 0,
        "wait_ms": 0,
        "last_wait_type": "LCK_M_X   ",
        "last_request_start": NOW,
        "process_database_id": 5,
        "process_open_transactions": 0,
        "process_sql_handle": b"\0",
        "session_cpu_ms": 0,
        "session_logical_reads": 0,
        "session_physical_reads": 0,
        "session_page_writes": 0,
    },
}


def ago(**duration: float) -> datetime:
    return NOW - timedelta(**duration)


def started(at: datetime, **fields) -> dict:
    """Build a job history row with its start time encoded as YYYYMMDD and HHMMSS integers."""
    return {"run_date": int(f"{at:%Y%m%d}"), "run_time": int(f"{at:%H%M%S}"), **fields}


def make_ple_counter(
    value: int | None, object_name: str = "SQLServer:Buffer Manager"
) -> dict:
    return {
        "object_name": object_name,
        "counter_name": "Page life expectancy",
        "counter_value": value,
    }


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, nulls first. A single column is returned as scalars."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


class FleetBuilder:
    """Builds exports from partial rows. Row IDs, line numbers and session IDs auto-increment unless specified."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.spark = spark
        self.exports = Exports(spark, str(folder))
        self._clock = count(NOW.timestamp())

    def __call__(self, name: str, *rows: dict) -> DataFrame:
        return self.spark.createDataFrame(
            self._table(name, rows), StructType.fromDDL(SCHEMAS[name])
        )

    def deliver(self, name: str, *rows: dict, file_name: str | None = None) -> Path:
        """Write a Parquet file to the export's folder, with a later modification time than all previous files."""
        file_path = Path(
            self.exports.path(name), file_name or f"{uuid.uuid4().hex}.parquet"
        )
        file_path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(self._table(name, rows), file_path)
        os.utime(file_path, (modified_at := next(self._clock), modified_at))
        return file_path

    @staticmethod
    def _table(name: str, rows) -> pa.Table:
        defaults = {"server": "a", "captured_at": NOW, **DEFAULTS.get(name, {})}
        records = [
            {
                "row_id": row_number,
                "line_no": row_number,
                "session_id": 50 + row_number,
                **defaults,
                **row,
            }
            for row_number, row in enumerate(rows, start=1)
        ]
        return pa.Table.from_pylist(
            records, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        )
