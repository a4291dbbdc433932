"""Batch and streaming readers for a directory of exports."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.session import run_concurrently
from fleetlens.sources.catalog import run_statements, build_external_table_ddl
from fleetlens.sources.columns import find_schema_mismatches, read_parquet_schema
from fleetlens.sources.files import FileStore
from fleetlens.sources.latest import INDEXED_SERIES, LatestIndex
from fleetlens.sources.schemas import OPTIONAL_COLUMNS, ROW_DATE, SCHEMAS

FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
    },
}
BATCH_BYTES = 1 << 30
BUCKET_KEYS = {"session_captures": ["server", "captured_at", "session_id"]}
_BUCKETS_FILE = "_buckets"
_NUM_READERS = 8


class MissingColumnError(ValueError):
    """Raised when an export is missing a column from its declared schema."""


@dataclass(frozen=True)
class Exports:
    """Reader for a directory with one `<name>.<format>` file or subdirectory per export: `exports["wait_stats"]`.

    A subdirectory may be partitioned. With `row_date=YYYY-MM-DD` partitions, as written by `plans.layout`, the
    partition column is retained and used by time range filters. CSV only supports exports without nested columns.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.{self.file_format}"

    def progress_path(self, name: str) -> str:
        return f"{self.folder}/_progress/{name}"

    def index_path(self, name: str) -> str:
        return f"{self.folder}/_captures/{name}"

    def __getitem__(self, name: str) -> DataFrame:
        if name in BUCKET_KEYS and self._files(name).exists(_BUCKETS_FILE):
            return self.spark.table(self.bucketed_table(name))
        reader = self.spark.read.options(**self._options)
        return _drop_extra_partition_columns(
            reader.load(self.path(name), self.file_format, self._schema(name)), name
        )

    def latest(self, name: str, as_of: datetime) -> DataFrame:
        """Return at least the latest rows up to `as_of` for each series in `INDEXED_SERIES[name]`, regardless of age."""
        return self.index(name).prune(self[INDEXED_SERIES[name].export], as_of)

    def index(self, name: str) -> LatestIndex:
        return LatestIndex(self.spark, self.index_path(name), INDEXED_SERIES[name])

    def stream(self, name: str, batch_bytes: int | None = BATCH_BYTES) -> DataFrame:
        """Stream the files that land in the export's subdirectory, oldest first.

        Each micro-batch reads up to `batch_bytes`, or a single larger file, so a backlog is processed incrementally.
        """
        rate_limit_options = (
            {} if batch_bytes is None else {"maxBytesPerTrigger": batch_bytes}
        )
        reader = self.spark.readStream.options(**self._options, **rate_limit_options)
        return _drop_extra_partition_columns(
            reader.load(self.path(name), self.file_format, self._schema(name)), name
        )

    def declare_buckets(self, name: str, num_buckets: int) -> int:
        """Mark a new export as bucketed by its `BUCKET_KEYS` and return its stored bucket count."""
        file_store = self._files(name)
        if file_store.partitions(ROW_DATE) and not file_store.exists(_BUCKETS_FILE):
            raise ValueError(
                f"{self.path(name)} already holds files that are not in buckets"
            )
        return file_store.fixed_number(_BUCKETS_FILE, num_buckets)

    def bucketed_table(self, name: str) -> str:
        """Register a bucketed export and return its table name. Spark reads bucketing metadata only from the catalog."""
        file_store = self._files(name)
        table_name = f"fleetlens_{name}_{hashlib.sha256(file_store.uri.encode()).hexdigest()[:16]}"
        bucket_clause = f"CLUSTERED BY ({', '.join(BUCKET_KEYS[name])}) INTO {int(file_store.read_text(_BUCKETS_FILE))} BUCKETS"
        schema_ddl = f"{SCHEMAS[name]}, {ROW_DATE} date"
        run_statements(
            self.spark,
            build_external_table_ddl(
                table_name, schema_ddl, file_store, [ROW_DATE], bucket_clause
            ),
        )
        return table_name

    def require(
        self,
        *names: str,
        between: tuple[datetime, datetime] | None = None,
        files: Sequence[str] | None = None,
    ) -> None:
        """Raise if an export is missing a declared column or nested field, which Spark would silently read as null.

        Checks the footer or header of every file, or only of `files` if given, skipping date partitions outside the
        `between` time range. Copies made by `plans.layout` are skipped because they were validated on ingestion.
        JSON is not validated because omitting a field is the usual way to represent a null.
        """
        start_date, end_date = (
            str(timestamp.date())
            for timestamp in between or (datetime.min, datetime.max)
        )

        def is_in_date_range(file: str) -> bool:
            return all(
                start_date <= day <= end_date
                for day in re.findall(rf"/{ROW_DATE}=([\d-]+)/", file)
            )

        def find_missing_columns(name: str) -> list[str]:
            input_files = self[name].inputFiles() if files is None else files
            return self._missing_columns(
                name, sorted(filter(is_in_date_range, map(unquote, input_files)))
            )

        names = [
            name
            for name in names
            if self.file_format != "json" and not self._is_copy(name)
        ]
        missing_by_export = dict(
            zip(names, run_concurrently(self.spark, find_missing_columns, names))
        )
        errors = [
            f"{self.path(name)} lacks {', '.join(columns)}"
            for name, columns in missing_by_export.items()
            if columns
        ]
        if errors:
            raise MissingColumnError("; ".join(errors))

    @property
    def _options(self) -> dict[str, str]:
        return FORMAT_OPTIONS[self.file_format]

    def _files(self, name: str) -> FileStore:
        return FileStore(self.spark, self.path(name))

    def _is_copy(self, name: str) -> bool:
        return FileStore(self.spark, self.progress_path(name)).exists(".")

    def _schema(self, name: str) -> str:
        return (
            f"{SCHEMAS[name]}, {ROW_DATE} date"
            if self._is_copy(name)
            else SCHEMAS[name]
        )

    def _missing_columns(self, name: str, files: list[str]) -> list[str]:
        expected_schema = StructType.fromDDL(SCHEMAS[name])

        def find_batch_mismatches(batch: list[str]) -> set[str]:
            mismatches = (
                (file, field_path)
                for file in batch
                for field_path in find_schema_mismatches(
                    expected_schema, self._schema_of(file, expected_schema)
                )
            )
            return {
                field_path
                for file, field_path in mismatches
                if f"/{field_path}=" not in file
            }

        batches = [
            files[offset::_NUM_READERS]
            for offset in range(min(_NUM_READERS, len(files)))
        ]
        field_paths = set().union(
            *run_concurrently(self.spark, find_batch_mismatches, batches)
        )
        return sorted(field_paths.difference(OPTIONAL_COLUMNS.get(name, ())))

    def _schema_of(self, file: str, expected_schema: StructType) -> StructType:
        if self.file_format == "parquet":
            directory, _, file_name = file.rpartition("/")
            return read_parquet_schema(FileStore(self.spark, directory), file_name)
        actual_schema = self.spark.read.load(
            file, self.file_format, **self._options
        ).schema
        # A CSV header has column names but no types.
        header_fields = [
            field
            for field in expected_schema
            if field.name in map(str.lower, actual_schema.names)
        ]
        return StructType(header_fields) if self.file_format == "csv" else actual_schema


def _drop_extra_partition_columns(df: DataFrame, name: str) -> DataFrame:
    """Drop partition columns that are not in the declared schema, except `ROW_DATE`."""
    return df.drop(
        *set(df.columns) - {*StructType.fromDDL(SCHEMAS[name]).names, ROW_DATE}
    )


def read_json_lines(
    spark: SparkSession, path: str, name: str, required: Sequence[str]
) -> DataFrame:
    """Read an export from JSON Lines files that may contain corrupt records, adding each row's `source_file`.

    Lines that do not match the declared schema or are missing a `required` value are preserved in `unread_text`.
    """
    record = F.from_json(
        "value",
        f"{SCHEMAS[name]}, broken string",
        {"columnNameOfCorruptRecord": "broken"},
    )
    lines = spark.read.text(path).filter(F.col("value").rlike(r"\S"))
    records = lines.select(
        "value",
        F.col("_metadata.file_path").alias("source_file"),
        F.inline(F.array(record)),
    )
    is_invalid = F.greatest(
        F.col("broken").isNotNull(), *(F.col(column).isNull() for column in required)
    )
    return records.withColumn("unread_text", F.when(is_invalid, F.col("value"))).drop(
        "value", "broken"
    )
