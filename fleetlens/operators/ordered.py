"""Skew-aware window functions: row numbers, running sums and previous values.

A window sorts each group in a single task, which becomes a straggler when one server produces a third
of a feed. Skewed groups are instead range-partitioned into slices that are windowed in parallel, and each
slice is then offset by the totals of the preceding slices. All other groups use a regular window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetlens.session import estimate_size_bytes, materialize, get_shuffle_partitions

SKEW_THRESHOLD_CONF = "spark.fleetlens.hotGroupRows"
DEFAULT_SKEW_THRESHOLD_ROWS = 100_000

_GROUP_HASH_COLUMN = "_group_hash"
_UNUSED_POSITION = "_position"
_TYPICAL_ROW_BYTES = 64


@dataclass(frozen=True)
class GroupSkew:
    """Grouping `keys` and the hashes of the groups that are too large for one task."""

    keys: Sequence[str]
    oversized: Sequence[int]


@dataclass(frozen=True, eq=False)
class WindowColumns:
    """Window columns to compute over the rows strictly preceding each row in `order`.

    `position` names the 1-based row number column. `sums` maps output names to integer expressions for
    running sums, which start at 0. `latest` maps output names to expressions whose last non-null value is taken.
    """

    order: Sequence[Column | str]
    position: str = _UNUSED_POSITION
    sums: Mapping[str, Column] = field(default_factory=dict)
    latest: Mapping[str, Column] = field(default_factory=dict)


def detect_skewed_groups(df: DataFrame, keys: Sequence[str]) -> GroupSkew:
    """Eagerly count rows per key to find skewed groups.

    The result only affects performance, so `df` may be a cheaper upstream input of the rows to be windowed.
    Returns at most as many groups as there are shuffle partitions, since no further group can exceed the
    average partition size. The count is skipped if `df` is small enough to sort in one task.
    """
    threshold = int(
        df.sparkSession.conf.get(SKEW_THRESHOLD_CONF, str(DEFAULT_SKEW_THRESHOLD_ROWS))
    )
    if estimate_size_bytes(df) < threshold * _TYPICAL_ROW_BYTES:
        return GroupSkew(keys, [])
    group_sizes = (
        df.groupBy(F.xxhash64(*keys).alias("group"))
        .count()
        .filter(F.col("count") > threshold)
    )
    return GroupSkew(
        keys,
        [
            row["group"]
            for row in group_sizes.orderBy(F.desc("count")).take(
                get_shuffle_partitions(df)
            )
        ],
    )


def running(
    rows: DataFrame,
    groups: GroupSkew,
    *passes: WindowColumns,
    drop_copies: bool = False,
) -> DataFrame:
    """Add the window columns defined by each of `passes`, computed per group.

    With `drop_copies`, rows that tie in the first pass's sort order are treated as duplicates and only one is kept.
    """
    rows = rows.withColumn(_GROUP_HASH_COLUMN, F.xxhash64(*groups.keys))
    is_skewed = F.col(_GROUP_HASH_COLUMN).isin(groups.oversized)

    regular_rows = (rows.filter(~is_skewed) if groups.oversized else rows).repartition(
        *groups.keys
    )
    if drop_copies:
        regular_rows = _drop_ties(regular_rows, groups.keys, passes[0])
    for window_cols in passes:
        regular_rows = _apply_window(regular_rows, groups.keys, window_cols)
    if not groups.oversized:
        return regular_rows.drop(_GROUP_HASH_COLUMN, _UNUSED_POSITION)

    # Tied rows land in the same slice, so drop exact duplicates first to keep the slices balanced.
    skewed_rows = (
        rows.filter(is_skewed).distinct() if drop_copies else rows.filter(is_skewed)
    )
    for window_cols in passes:
        skewed_rows = _apply_sliced_window(
            skewed_rows,
            groups.keys,
            window_cols,
            drop_copies and window_cols is passes[0],
        )
    return regular_rows.unionByName(skewed_rows).drop(
        _GROUP_HASH_COLUMN, _UNUSED_POSITION
    )


def with_row_numbers(
    rows: DataFrame, groups: GroupSkew, **orders: Sequence[Column | str]
) -> DataFrame:
    """Add a `row_number` column per keyword argument, e.g. `with_row_numbers(rows, groups, line_no=["name"])`."""
    numbered_rows = running(
        rows,
        groups,
        *(WindowColumns(order, position=name) for name, order in orders.items()),
    )
    return numbered_rows.withColumns({name: F.col(name).cast("int") for name in orders})


def _build_window_spec(keys: Sequence[str], window_cols: WindowColumns) -> WindowSpec:
    # Put the hash first: sorting is faster when the first key's leading bytes differ, and server names share a prefix.
    return Window.partitionBy(_GROUP_HASH_COLUMN, *keys).orderBy(*window_cols.order)


def _drop_ties(
    rows: DataFrame, keys: Sequence[str], window_cols: WindowColumns
) -> DataFrame:
    # The window sort already makes ties adjacent, so this is much cheaper than `distinct`.
    window = _build_window_spec(keys, window_cols)
    return (
        rows.withColumn("_first", F.row_number().over(window) == F.rank().over(window))
        .filter("_first")
        .drop("_first")
    )


def _apply_window(
    rows: DataFrame, keys: Sequence[str], window_cols: WindowColumns
) -> DataFrame:
    window = _build_window_spec(keys, window_cols)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumns(
        {
            window_cols.position: F.row_number().over(window).cast("long"),
            **{
                name: F.coalesce(F.sum(value).over(preceding), F.lit(0))
                for name, value in window_cols.sums.items()
            },
            **{
                name: F.last(value, ignorenulls=True).over(preceding)
                for name, value in window_cols.latest.items()
            },
        }
    )


def _apply_sliced_window(
    rows: DataFrame, keys: Sequence[str], window_cols: WindowColumns, drop_ties: bool
) -> DataFrame:
    partitioned = rows.repartitionByRange(
        get_shuffle_partitions(rows), *keys, *window_cols.order
    )
    slice_keys = ["_slice", *keys]
    slices = partitioned.withColumn("_slice", F.spark_partition_id())
    # Range bounds are sampled, so materialize the slices to keep them consistent across both reads.
    windowed = materialize(
        _apply_window(
            _drop_ties(slices, slice_keys, window_cols) if drop_ties else slices,
            slice_keys,
            window_cols,
        )
    )

    sums = {window_cols.position: F.lit(1), **window_cols.sums}
    slice_totals = windowed.groupBy(_GROUP_HASH_COLUMN, *slice_keys).agg(
        *(F.sum(value).alias(name) for name, value in sums.items()),
        *(
            F.max_by(
                value, F.when(value.isNotNull(), F.col(window_cols.position))
            ).alias(name)
            for name, value in window_cols.latest.items()
        ),
    )
    offset_cols = WindowColumns(
        ["_slice"],
        sums={f"_carried_{name}": F.col(name) for name in sums},
        latest={f"_carried_{name}": F.col(name) for name in window_cols.latest},
    )
    slice_offsets = _apply_window(slice_totals, keys, offset_cols).select(
        F.struct(*slice_keys).alias("_cell"), *offset_cols.sums, *offset_cols.latest
    )

    # Safe to broadcast: groups and slices are ranges of the same sort order, so offsets average under two rows per task.
    joined = windowed.join(
        F.broadcast(slice_offsets), F.struct(*slice_keys) == F.col("_cell")
    )
    return joined.withColumns(
        {
            **{name: F.col(name) + F.col(f"_carried_{name}") for name in sums},
            **{
                name: F.coalesce(name, f"_carried_{name}")
                for name in window_cols.latest
            },
        }
    ).drop("_slice", *slice_offsets.columns)
