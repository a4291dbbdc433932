"""Append-only, partitioned Parquet output tables.

Each write adds `row_period=<time>/row_write=<number>` partitions and becomes visible once its commit marker exists.
Existing files are never rewritten or deleted. Updates are merge-on-read: a new version of the row is appended, and a
single SQL query selects the latest version per key. A table supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Container, Iterable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.keyed import null_safe_filter_join
from fleetlens.sources.catalog import get_column_types, identifier
from fleetlens.sources.commits import Commit, CommitLog
from fleetlens.sources.files import FileStore

# A period is a timestamp truncated to the grain and encoded as an integer, e.g. 20250310 at day grain.
PARTITION_GRAINS = ("year", "month", "day", "hour", "minute", "second")
GRAIN_CONF_KEY = "spark.fleetlens.grain"
UNDATED_PERIOD = 0
PERIOD = "row_period"
WRITE = "row_write"
CHANGE = "row_change"


class Table:
    """A table at `path`, created on first write and partitioned by `time_column` at the given `grain`.

    An existing table keeps its partitioning and can be opened by path alone. For a new table, `grain` defaults to
    `spark.fleetlens.grain`, or "day" if that is unset. Writes may add columns, which are null for older rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time_column: str | None = None,
        grain: str | None = None,
    ) -> None:
        self.spark, self.path = spark, path.rstrip("/")
        self.files, self.commits = FileStore(spark, self.path), CommitLog(
            spark, self.path
        )
        last_commit = self.commits.last()
        new_layout = (time_column, grain or spark.conf.get(GRAIN_CONF_KEY, "day"))
        self.time_column, self.grain = (
            (last_commit.time_column, last_commit.grain)
            if last_commit.number
            else new_layout
        )
        if time_column not in (None, self.time_column) or grain not in (
            None,
            self.grain,
        ):
            raise ValueError(
                f"{path} is already split by {self.grain} of {self.time_column}"
            )
        self._fields = PARTITION_GRAINS[: PARTITION_GRAINS.index(self.grain) + 1]

    def exists(self) -> bool:
        return self.commits.last().number > 0

    def has_load(self, load: str | None) -> bool:
        return load is not None and bool(self.commits.of_load(load))

    def period_of(self, timestamp: datetime) -> int:
        return int(
            "".join(f"{getattr(timestamp, field):02d}" for field in self._fields)
        )

    def periods_between(self, start: datetime, end: datetime) -> range:
        return range(self.period_of(start), self.period_of(end) + 1)

    def periods_of(self, df: DataFrame) -> set[int]:
        """Return the distinct periods in `df`. Safe to collect, as there is at most one row per calendar period."""
        if self.time_column is None:
            return {UNDATED_PERIOD}
        return {row[0] for row in df.select(self._period()).distinct().collect()}

    def periods(self, candidates: Container[int] | None = None) -> list[int]:
        """List the periods that have a partition directory, optionally limited to `candidates`."""
        if isinstance(candidates, set):
            return [
                period
                for period in candidates
                if self.files.exists(f"{PERIOD}={period}")
            ]
        return [
            period
            for period in map(int, self.files.partitions(PERIOD))
            if candidates is None or period in candidates
        ]

    def read(
        self, periods: Container[int] | None = None, with_partitions: bool = False
    ) -> DataFrame:
        """Read a snapshot of the current rows, optionally limited to `periods`. Later writes do not affect it."""
        last_commit = self.commits.last()
        if not last_commit.number:
            raise FileNotFoundError(f"There is no table at {self.path}")
        stored_df = self._scan(
            [f"{PERIOD}={period}" for period in self.periods(periods)], last_commit
        )
        return self.spark.sql(
            build_current_rows_sql(last_commit, "{stored}", with_partitions),
            stored=stored_df,
        )

    def written(
        self, write_numbers: Iterable[int], commit: Commit | None = None
    ) -> DataFrame:
        """Read the rows appended by the given writes. To read an uncommitted write, pass its pending `commit`."""
        commit = commit or self.commits.last()
        partition_dirs = [
            directory
            for number in write_numbers
            for directory in self.files.matching(f"{PERIOD}=*/{WRITE}={number}")
        ]
        return self._scan(partition_dirs, commit).drop(CHANGE, PERIOD, WRITE)

    def matching(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the existing rows whose key appears in `df`, searching only the periods that `df` covers."""
        if not self.exists():
            return df.limit(0)
        keys_df = df.select(*keys).distinct().hint("rebalance")
        return null_safe_filter_join(
            self.read(self.periods_of(df)), keys_df, keys, "left_semi"
        )

    def unstored(
        self, df: DataFrame, keys: Sequence[str], periods: Container[int] | None = None
    ) -> DataFrame:
        """Return the rows of `df` whose key is not in the table yet. Passing `periods` avoids an extra scan of `df`."""
        if not self.exists():
            return df
        return null_safe_filter_join(
            df,
            self.read(self.periods_of(df) if periods is None else periods),
            keys,
            "left_anti",
        )

    def append(self, df: DataFrame, load: str | None = None) -> None:
        """Append `df` atomically. Passing a `load` ID makes the append idempotent."""
        if not self.has_load(load):
            self.commit(self.write(df, load))

    def append_new(
        self, df: DataFrame, keys: Sequence[str], periods: Container[int] | None = None
    ) -> None:
        """Append the rows whose key is not in the table yet. `df` must have one row per key.

        A rerun completes an interrupted write, so the commit marker is written first and every file in the directory
        is visible to readers.
        """
        new_df = self.unstored(df, keys, periods)
        commit = self._start(df, None)
        self.commits.finish(commit)
        self._save(new_df, commit)

    def replace(
        self,
        df: DataFrame,
        periods: Container[int] | None = None,
        load: str | None = None,
    ) -> None:
        """Logically overwrite the given periods, or the whole table by default, with `df`."""
        self.commit(
            self.write(df, load, self.periods() if periods is None else periods)
        )

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        removing: DataFrame | None = None,
        load: str | None = None,
    ) -> None:
        """Append `df`, superseding all rows with the same key, and write a tombstone for each existing key in `removing`.

        A key must stay within one period. Passing a `load` ID makes the upsert idempotent.
        """
        if not self.exists() or self.has_load(load):
            return self.append(df, load)
        if (existing_keys := self.commits.last().keys) and set(existing_keys) != set(
            keys
        ):
            raise ValueError(
                f"{self.path} is already changed by {', '.join(existing_keys)}"
            )
        changes_df = df.withColumn(CHANGE, F.lit("replace"))
        if removing is not None:
            tombstones_df = (
                self.matching(removing, keys)
                .select(*{*keys, self.time_column} - {None})
                .distinct()
            )
            changes_df = changes_df.unionByName(
                tombstones_df.withColumn(CHANGE, F.lit("remove")),
                allowMissingColumns=True,
            )
        commit = replace(self._start(df, load), keys=list(keys))
        self._save(changes_df, commit)
        self.commit(commit)

    def write(
        self,
        df: DataFrame,
        load: str | None = None,
        replaced_periods: Container[int] | None = None,
    ) -> Commit:
        """Stage `df`, optionally superseding `replaced_periods`. The rows become visible only after `commit`."""
        commit = self._start(df, load)
        existing_periods = (
            [] if replaced_periods is None else self.periods(replaced_periods)
        )
        self._save(
            df,
            commit,
            regroup=not (
                isinstance(replaced_periods, set) and len(replaced_periods) == 1
            ),
        )
        return replace(
            commit,
            replaced={
                **commit.replaced,
                **dict.fromkeys(existing_periods, commit.number),
            },
        )

    def commit(self, commit: Commit) -> None:
        """Commit a staged write. Raises `FileExistsError` if another job has started a concurrent write."""
        self.commits.finish(commit)

    def _start(self, df: DataFrame, load: str | None) -> Commit:
        last_commit = self.commits.last()
        column_types = get_column_types(df)
        for name, dtype in column_types.items():
            if name in (PERIOD, WRITE, CHANGE):
                raise ValueError(
                    f"Column {name} has a name that the table needs for itself"
                )
            if last_commit.columns.get(name, dtype) != dtype:
                raise ValueError(
                    f"Column {name} is stored as {last_commit.columns[name].lower()}, not {dtype.lower()}"
                )
        layout = {
            "time_column": self.time_column,
            "grain": self.grain,
            "columns": {**last_commit.columns, **column_types},
        }
        return replace(self.commits.start(last_commit, load), **layout)

    def _save(self, df: DataFrame, commit: Commit, regroup: bool = True) -> None:
        output_df = df.withColumns(
            {PERIOD: self._period(), WRITE: F.lit(commit.number)}
        )
        # Without a shuffle by period, every task would write a file to every period partition.
        output_df = (
            output_df.hint("rebalance", PERIOD)
            if regroup and self.time_column
            else output_df
        )
        output_df.write.mode("append").partitionBy(PERIOD, WRITE).parquet(self.path)

    def _scan(self, partition_dirs: Sequence[str], commit: Commit) -> DataFrame:
        column_types = get_stored_columns(commit)
        if not partition_dirs:
            return self.spark.range(0).select(
                *(
                    F.lit(None).cast(dtype).alias(name)
                    for name, dtype in column_types.items()
                )
            )
        reader = self.spark.read.schema(
            ", ".join(
                f"{identifier(name)} {dtype}" for name, dtype in column_types.items()
            )
        )
        return reader.option("basePath", self.path).parquet(
            *(f"{self.path}/{directory}" for directory in partition_dirs)
        )

    def _period(self) -> Column:
        period = F.lit(UNDATED_PERIOD).cast("long")
        if self.time_column is not None:
            for field in self._fields:
                period = period * 100 + F.call_function(field, F.col(self.time_column))
        return F.coalesce(period, F.lit(UNDATED_PERIOD))


def get_stored_columns(commit: Commit) -> dict[str, str]:
    return {**commit.columns, CHANGE: "STRING", PERIOD: "BIGINT", WRITE: "BIGINT"}


def build_current_rows_sql(
    commit: Commit, relation: str, with_partitions: bool = False
) -> str:
    """Build the SQL that selects a table's current rows from `relation`, which contains all stored row versions."""
    conditions = [
        f"{WRITE} <= {commit.number}",
        *(f"{WRITE} <> {number}" for number in commit.stopped),
    ]
    if commit.replaced:
        min_write_by_period = ", ".join(
            f"{period}L, {write}" for period, write in commit.replaced.items()
        )
        conditions.append(
            f"{WRITE} >= coalesce(try_element_at(map({min_write_by_period}), {PERIOD}), 0)"
        )
    visible_rows_sql = f"{relation} WHERE {' AND '.join(conditions)}"
    columns = ", ".join(
        map(
            identifier, [*commit.columns, *((PERIOD, WRITE) if with_partitions else ())]
        )
    )
    if not commit.keys:
        return f"SELECT {columns} FROM {visible_rows_sql}"
    keys = list(map(identifier, commit.keys))
    return f"""
        SELECT {columns} FROM (SELECT * FROM {visible_rows_sql} AND {CHANGE} IS DISTINCT FROM 'remove') kept
        ANTI JOIN (
            SELECT /*+ REBALANCE */ {', '.join(keys)}, max({WRITE}) AS {WRITE}
            FROM {visible_rows_sql} AND {CHANGE} IS NOT NULL GROUP BY ALL
        ) latest ON {' AND '.join(f'kept.{key} <=> latest.{key}' for key in keys)} AND kept.{WRITE} < latest.{WRITE}
    """


def get_batch_load_id(batch_id: int) -> str:
    """Return the load ID for a streaming micro-batch."""
    return f"batch-{batch_id}"
