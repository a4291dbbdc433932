"""Inventory of the date and time columns in the fleet's catalogs, used to choose retention columns."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import concat, concat_ordered
from fleetlens.operators.ordered import detect_skewed_groups, with_row_numbers
from fleetlens.session import materialize

# SQL Server types with a date component, and those with a date or time component.
DATE_TYPES = ("date", "datetime", "datetime2", "smalldatetime", "datetimeoffset")
TEMPORAL_TYPES = (*DATE_TYPES, "time")

CATALOG_KEYS = ["server", "database_id"]
TABLE_KEYS = [*CATALOG_KEYS, "object_id"]
TABLE_NAME_COLUMNS = ["database_name", "schema_name", "table_name"]


def temporal_columns(
    databases: DataFrame, data_types: Collection[str] = TEMPORAL_TYPES
) -> DataFrame:
    """Return table columns of the given data types, with their database, schema and table names.

    View columns match no table and are dropped. Types and schemas are small arrays that are looked up
    within each row, so only matching columns reach the single join.
    """
    type_names = F.map_from_entries(
        F.filter(
            "cat_types", lambda entry: F.lower(entry["name"]).isin(list(data_types))
        )
    )
    columns = (
        databases.select(*CATALOG_KEYS, type_names.alias("type_names"), "cat_columns")
        .select(*CATALOG_KEYS, "type_names", F.inline("cat_columns"))
        .select(
            *TABLE_KEYS,
            "column_id",
            F.col("name").alias("column_name"),
            F.try_element_at("type_names", "type_id").alias("data_type"),
        )
        .dropna(subset="data_type")
    )
    tables = (
        databases.select(
            *CATALOG_KEYS,
            "database_name",
            F.map_from_entries("cat_schemas").alias("schemas"),
            "cat_tables",
        )
        .select(*CATALOG_KEYS, "database_name", "schemas", F.inline("cat_tables"))
        .filter(F.array_contains(F.map_keys("schemas"), F.col("schema_id")))
        .select(
            *TABLE_KEYS,
            "database_name",
            F.try_element_at("schemas", "schema_id").alias("schema_name"),
            F.col("name").alias("table_name"),
        )
    )
    return columns.join(tables, TABLE_KEYS).select(
        *TABLE_KEYS, "column_id", *TABLE_NAME_COLUMNS, "column_name", "data_type"
    )


def column_inventory(columns: DataFrame) -> DataFrame:
    """Add row numbers to each database's `temporal_columns`, ordered by schema, table and column position."""
    columns = materialize(columns)
    order_by = ["schema_name", "table_name", "column_id", "object_id"]
    return with_row_numbers(
        columns, detect_skewed_groups(columns, CATALOG_KEYS), line_no=order_by
    )


def temporal_columns_by_table(columns: DataFrame) -> DataFrame:
    """Aggregate each table's `temporal_columns` into a comma-separated `name (type)` list, in column order.

    The list size is bounded by SQL Server's limit on columns per table.
    """
    column_label = concat(F.col("column_name"), " (", F.col("data_type"), ")")
    return (
        columns.dropna(subset="column_name")
        .groupBy(*TABLE_KEYS, *TABLE_NAME_COLUMNS)
        .agg(
            F.count("*").cast("int").alias("column_count"),
            concat_ordered(column_label, F.col("column_id"), ", ").alias(
                "date_columns"
            ),
        )
    )
