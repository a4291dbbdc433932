"""SQL helpers for registering Parquet directories in the session catalog. No metastore is required."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetlens.sources.files import FileStore


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def get_column_types(df: DataFrame) -> dict[str, str]:
    """Return the SQL type of each column, with all nested fields made nullable."""
    return {
        field.name(): field.dataType().sql()
        for field in df._jdf.schema().asNullable().fields()
    }


def build_location_clause(file_store: FileStore) -> str:
    return "LOCATION '" + file_store.uri.replace("\\", "\\\\").replace("'", "\\'") + "'"


def build_external_table_ddl(
    name: str,
    schema_ddl: str,
    file_store: FileStore,
    partition_columns: Sequence[str],
    bucket_clause: str = "",
) -> list[str]:
    """Build DDL to create an external table if missing and sync its partitions. Dropping the table keeps its files."""
    layout_clause = (
        f"PARTITIONED BY ({', '.join(partition_columns)}) {bucket_clause}".rstrip()
    )
    return [
        f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet {layout_clause} {build_location_clause(file_store)}",
        f"REPAIR TABLE {name} SYNC PARTITIONS",
    ]


def run_statements(spark: SparkSession, statements: Iterable[str]) -> None:
    for statement in statements:
        spark.sql(statement)


def format_sql_script(statements: Iterable[str]) -> str:
    return "".join(f"{statement.strip()};\n" for statement in statements)
