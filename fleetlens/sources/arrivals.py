"""Incremental batch reads of the unprocessed files in a directory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.session import materialize
from fleetlens.sources.exports import Exports
from fleetlens.sources.table import Table

# Maximum number of new files to select by path. Above this, read all files modified since the oldest new file.
MOST_NAMED_FILES = 10_000


class IncrementalFileSource:
    """Tracks the `files` under `path`, or in `listing`, that are new or modified since being recorded in `seen`.

    `is_wanted` is a predicate for a scan of `path`, which Spark uses to prune files before opening them. If `names`
    is set, the predicate matches exactly those paths. Otherwise it may also match already processed files.
    """

    def __init__(
        self, path: str, seen: Table, listing: DataFrame | None = None
    ) -> None:
        if listing is None:
            files = seen.spark.read.load(path, "binaryFile", recursiveFileLookup=True)
            listing = files.select("_metadata.file_path", "length", "modificationTime")
        self._seen, self.files = seen, listing
        self.names, self.is_wanted = None, F.lit(True)
        if not seen.exists():
            return
        self.files = materialize(
            self.files.join(seen.read(), self.files.columns, "left_anti")
        )
        if (
            len(
                new_paths := [
                    file.file_path for file in self.files.take(MOST_NAMED_FILES + 1)
                ]
            )
            <= MOST_NAMED_FILES
        ):
            self.names = new_paths
            self.is_wanted = F.col("_metadata.file_path").isin(new_paths)
        else:
            min_mtime_micros = self.files.agg(
                F.unix_micros(F.min("modificationTime"))
            ).first()[0]
            self.is_wanted = F.col(
                "_metadata.file_modification_time"
            ) >= F.timestamp_micros(F.lit(min_mtime_micros))

    def finish(self, pending_files: DataFrame | None = None) -> None:
        """Mark the files as processed, except those whose `file_path` is in `pending_files`."""
        self._seen.append(
            self.files
            if pending_files is None
            else self.files.join(pending_files, "file_path", "left_anti")
        )


@contextmanager
def unseen_rows(
    exports: Exports, name: str, seen: Table, due: Column | None = None
) -> Iterator[DataFrame]:
    """Validate the schema of an export's unprocessed files, then yield their rows that match `due`.

    Files are marked as processed when the block succeeds, except those containing rows that are not yet due.
    """
    source = IncrementalFileSource(exports.path(name), seen)
    exports.require(name, files=source.names)
    df = exports[name].filter(source.is_wanted)
    yield df if due is None else df.filter(due)
    source.finish(
        None
        if due is None
        else df.filter(~due).select("_metadata.file_path").distinct()
    )
