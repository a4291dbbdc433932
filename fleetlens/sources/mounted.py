"""List and read the files of a mounted directory on the executors.

Spark's readers keep every file's status on the driver and assign only a few dozen files to a task, however small they
are. With one file per server and capture, that overhead far exceeds the cost of reading the data. This module keeps the
file listing in a DataFrame instead.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator
from functools import partial
from itertools import islice
from pathlib import Path
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import get_shuffle_partitions
from fleetlens.sources.files import FileStore

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GLOB_CHARS_PATTERN = re.compile(r"[*?\[\]{}\\]")

_FILE_SCHEME = "file:"
# File names that Spark's readers skip, and characters that they escape in `_metadata.file_path`.
_HIDDEN_FILE_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)
_URI_UNSAFE_PATTERN = re.compile(r'[\x00-\x20\x7f-\x9f\s"#%<>?\[\\\]^`{|}]')
_FILE_ENTRY_SCHEMA = pa.schema(
    {"file_path": pa.string(), "length": pa.int64(), "millis": pa.int64()}
)
_BATCH_ROWS, _BATCH_BYTES = 10_000, 4 << 20


def is_mounted(spark: SparkSession, directory: str) -> bool:
    """Return whether `directory` is a single directory, not a glob pattern, on a locally mounted file system."""
    uri = FileStore(spark, directory).uri
    return (
        uri.startswith(_FILE_SCHEME)
        and not GLOB_CHARS_PATTERN.search(uri)
        and os.path.isdir(uri.removeprefix(_FILE_SCHEME))
    )


def to_local_path(file_uri: str) -> str:
    return unquote(file_uri.removeprefix(_FILE_SCHEME))


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """List the `file_path`, `length` and `modificationTime` of the files Spark would read under a mounted `directory`.

    Entries are repartitioned after each of the first two levels, so a large directory tree is spread across tasks.
    """
    root = F.lit(_escape_path(FileStore(spark, directory).uri)).alias("file_path")
    entries_df = spark.range(0, 1, 1, 1).select(
        root,
        *(
            F.lit(None).cast("long").alias(name)
            for name in _FILE_ENTRY_SCHEMA.names[1:]
        ),
    )
    for _ in range(2):
        entries_df = entries_df.mapInArrow(
            partial(_expand_directories, deep=False), entries_df.schema.toNullable()
        )
        entries_df = entries_df.repartition(
            get_shuffle_partitions(entries_df), "file_path"
        )
    files_df = entries_df.mapInArrow(
        partial(_expand_directories, deep=True), entries_df.schema
    )
    return files_df.select(
        "file_path", "length", F.timestamp_millis("millis").alias("modificationTime")
    )


def read_files(files_df: DataFrame) -> DataFrame:
    """Return the `file_path` and full `content` of each listed file. Each file must fit in a single binary value."""
    return files_df.select("file_path").mapInArrow(
        _read_file_contents, "file_path string, content binary"
    )


def _expand_directories(
    batches: Iterator[pa.RecordBatch], deep: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each directory entry, identified by a null length, with its contents. Recurse if `deep` is set."""
    input_entries = (
        entry for batch in batches for entry in zip(*batch.to_pydict().values())
    )
    expanded = (
        child
        for entry in input_entries
        for child in (_scan_directory(entry[0], deep) if entry[1] is None else [entry])
    )
    while entries := list(islice(expanded, _BATCH_ROWS)):
        yield pa.record_batch(list(zip(*entries)), schema=_FILE_ENTRY_SCHEMA)


def _scan_directory(
    directory: str, deep: bool
) -> Iterator[tuple[str, int | None, int | None]]:
    with os.scandir(to_local_path(directory)) as entries:
        for entry in (
            entry for entry in entries if not _HIDDEN_FILE_PATTERN.fullmatch(entry.name)
        ):
            path = f"{directory}/{_escape_path(entry.name)}"
            if entry.is_dir():
                yield from _scan_directory(path, deep) if deep else [(path, None, None)]
            elif entry.is_file() and (file_stat := entry.stat()).st_size:
                yield path, file_stat.st_size, file_stat.st_mtime_ns // 1_000_000


def _read_file_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    paths, contents, buffered_bytes = [], [], 0
    for path in (path for batch in batches for path in batch["file_path"].to_pylist()):
        paths.append(path)
        contents.append(Path(to_local_path(path)).read_bytes())
        buffered_bytes += len(path) + len(contents[-1])
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.record_batch({"file_path": paths, "content": contents})
            paths, contents, buffered_bytes = [], [], 0
    if paths:
        yield pa.record_batch({"file_path": paths, "content": contents})


def _escape_path(path: str) -> str:
    return _URI_UNSAFE_PATTERN.sub(lambda match: quote(match[0]), path)
