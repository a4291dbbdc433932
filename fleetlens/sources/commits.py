"""A commit log that uses marker files to track which of a table's numbered writes are committed."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import quote

from pyspark.sql import SparkSession

from fleetlens.sources.files import FileStore


@dataclass(frozen=True)
class Commit:
    """Commit metadata for write `number`; 0 represents a table with no commits.

    All writes up to `number` are visible, except aborted writes (`stopped`) and overwritten ones: `replaced` maps
    a period to its earliest visible write. `load` is the most recent load ID. The other fields describe the table.
    """

    number: int = 0
    stopped: Sequence[int] = ()
    replaced: Mapping[int, int] = field(default_factory=dict)
    load: str | None = None
    time_column: str | None = None
    grain: str | None = None
    keys: Sequence[str] = ()
    columns: Mapping[str, str] = field(default_factory=dict)

    def counts(self, period: int, write_number: int) -> bool:
        return (
            self.replaced.get(period, 0) <= write_number <= self.number
            and write_number not in self.stopped
        )


class CommitLog:
    """Manages the marker files in a table's `_commits` directory, which Spark's readers ignore."""

    def __init__(self, spark: SparkSession, table: str) -> None:
        self._files = FileStore(spark, f"{table}/_commits")

    def last(self) -> Commit:
        number = next(filter(self._is_finished, range(self._last_started(), 0, -1)), 0)
        if not number:
            return Commit()
        metadata = json.loads(self._files.read_text(f"{number}.json"))
        return Commit(
            **metadata
            | {
                "replaced": {
                    int(period): write_number
                    for period, write_number in metadata["replaced"].items()
                }
            }
        )

    def start(self, last: Commit, load: str | None) -> Commit:
        """Reserve the next write number. Other writes started since `last` are treated as aborted."""
        number = self._last_started() + 1
        self._files.create_text(f"{number}.started", "")
        if load is not None:
            self._files.create_text(f"{_get_load_dir(load)}/{number}", "")
        aborted_writes = [*last.stopped, *range(last.number + 1, number)]
        if any(map(self._is_finished, range(last.number + 1, number))):
            raise FileExistsError(
                f"Another job has written to {self._files.uri} meanwhile"
            )
        return replace(
            last, number=number, stopped=aborted_writes, load=load or last.load
        )

    def finish(self, commit: Commit) -> None:
        if self._files.exists(f"{commit.number + 1}.started"):
            raise FileExistsError(
                f"Another job has written to {self._files.uri} meanwhile"
            )
        self._files.create_text(f"{commit.number}.json", json.dumps(asdict(commit)))

    def of_load(self, load: str) -> list[int]:
        """Return the committed write numbers for the given load ID."""
        marker_names = self._files.names_in(_get_load_dir(load))
        return [
            int(name)
            for name in marker_names
            if name.isdigit() and self._is_finished(int(name))
        ]

    def _is_finished(self, number: int) -> bool:
        return self._files.exists(f"{number}.json")

    def _last_started(self) -> int:
        # Write numbers are contiguous, so use an exponential search instead of listing every marker.
        def is_unused(number: int) -> bool:
            return not self._files.exists(f"{number}.started")

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_unused
        )


def _get_load_dir(load: str) -> str:
    return f"loads/id-{quote(load, safe='')}"
