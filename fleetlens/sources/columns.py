"""Validation of file schemas against a declared schema."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NullType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from fleetlens.sources.files import FileStore

# Within a family, Spark either converts between the types on read or raises its own error.
_TYPE_FAMILIES = (
    NumericType,
    (StringType, BinaryType),
    (TimestampType, TimestampNTZType),
)


def read_parquet_schema(file_store: FileStore, file_name: str) -> StructType:
    """Read the schema directly from a Parquet footer to avoid launching a Spark job."""
    footer_length = int.from_bytes(file_store.read_tail(file_name, 8)[:4], "little")
    return from_arrow_schema(
        pq.read_schema(
            pa.BufferReader(file_store.read_tail(file_name, footer_length + 8))
        )
    )


def find_schema_mismatches(
    expected: DataType, actual: DataType, path: str = ""
) -> Iterator[str]:
    """Yield field paths, such as `db_files.mount_point`, that are missing from `actual` or have an incompatible type."""
    if isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        yield from find_schema_mismatches(
            expected.elementType, actual.elementType, path
        )
    elif isinstance(expected, StructType) and isinstance(actual, StructType):
        actual_types = {field.name.lower(): field.dataType for field in actual}
        for field in expected:
            field_path = f"{path}.{field.name}" if path else field.name
            yield from (
                find_schema_mismatches(
                    field.dataType, actual_types[field.name], field_path
                )
                if field.name in actual_types
                else [field_path]
            )
    elif actual not in (expected, NullType()):
        if not any(
            isinstance(expected, family) and isinstance(actual, family)
            for family in _TYPE_FAMILIES
        ):
            yield f"{path} as {expected.typeName()} (it is {actual.typeName()})"
