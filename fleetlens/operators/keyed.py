"""Per-key selections and joins that handle data skew."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.times import moment
from fleetlens.operators.ordered import GroupSkew, detect_skewed_groups
from fleetlens.session import fits_broadcast, materialize, get_shuffle_partitions

CAPTURE_KEYS = ["server", "captured_at"]
MAX_BROADCAST_KEYS = 1_000_000


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`.

    Spark also applies the limit before the shuffle, so each task shuffles at most `n` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column | str]
) -> DataFrame:
    return top_n_per_key(df, keys, order, 1, "_rank").drop("_rank")


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join detail rows to a summary that was aggregated on the join keys.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and
    no shuffle follows an aggregate on the join keys. Rebalancing the summary adds that shuffle.
    """
    return df.join(summary.hint("rebalance"), list(keys), how)


def null_safe_filter_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a semi- or anti-join using null-safe equality on the join keys."""
    right_keys = right.select(*(F.col(key).alias(f"_other_{key}") for key in keys))
    return left.join(
        right_keys, [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys], how
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
    groups: GroupSkew | None = None,
) -> DataFrame:
    """Join to a `lookup` with one row per key, handling skewed keys in `df`.

    A small lookup is broadcast. Otherwise, rows in skewed `groups` (detected from `keys` by default) are
    salted with a hash of `salt_cols` and their lookup rows are replicated. Rows with a null key are also salted.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    groups = groups or detect_skewed_groups(df, keys)
    num_salts = 4 * get_shuffle_partitions(df)
    is_skewed = F.xxhash64(*groups.keys).isin(groups.oversized)
    needs_salt = F.greatest(is_skewed, *(F.col(key).isNull() for key in keys))
    salted_df = df.withColumn(
        "_share",
        F.when(needs_salt, F.pmod(F.hash(*salt_cols), F.lit(num_salts))).otherwise(0),
    )
    salted_lookup = lookup.withColumn(
        "_share",
        F.explode(F.sequence(F.lit(0), F.when(is_skewed, num_salts - 1).otherwise(0))),
    )
    return salted_df.join(salted_lookup, [*keys, "_share"], how).drop("_share")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a narrow DataFrame for broadcast if its estimated size or, failing that, an eager row count allows.

    Without the hint, Spark only discovers that it is small after shuffling the large history it filters.
    Above the row limit, fall back to a sort-merge join.
    """
    if fits_broadcast(df):
        return F.broadcast(df)
    df = materialize(df)
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_KEYS else df.hint("merge")


def get_latest_capture(snapshots: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows of each server's latest capture at or before `as_of`."""
    snapshots_as_of = snapshots.filter(F.col("captured_at") <= moment(as_of))
    latest_captures = snapshots_as_of.groupBy("server").agg(
        F.max("captured_at").alias("captured_at")
    )
    return snapshots_as_of.join(
        broadcast_if_small(latest_captures), CAPTURE_KEYS, "left_semi"
    )


def fill_missing_servers(
    servers: DataFrame, summary: DataFrame, zero: Sequence[str]
) -> DataFrame:
    """Return one row per server, including those missing from `summary`. Nulls in the `zero` columns become 0."""
    return (
        servers.select("server").join(summary, "server", "left").fillna(0, list(zero))
    )
