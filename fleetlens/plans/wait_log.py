"""Incremental loading of wait intervals and downstream tables, tolerating out-of-order and duplicate captures.

In-order rows need only the latest counters of their series and are appended. Only rows at or before the latest reading
are compared with stored rows, to distinguish duplicates from late arrivals and find the interval a late row splits.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.logic import is_true
from fleetlens.functions.times import moment
from fleetlens.operators import waits
from fleetlens.operators.keyed import CAPTURE_KEYS, join_summary
from fleetlens.operators.waits import COUNTERS, READING_KEYS, SERIES_KEYS
from fleetlens.session import materialize, store
from fleetlens.sources.table import Table


def to_stored_intervals(paired_df: DataFrame) -> DataFrame:
    """Convert readings with `previous_` columns to intervals, keeping the raw counters in `cumulative`."""
    return waits.compute_counter_deltas(
        paired_df, F.struct(*COUNTERS).alias("cumulative")
    )


def upsert_intervals(
    intervals: Table,
    paired_df: DataFrame,
    out_of_order_df: DataFrame,
    load_id: str | None = None,
) -> None:
    """Append intervals for `paired_df` and upsert those for `out_of_order_df`, skipping its duplicates."""
    if intervals.exists() and (periods := intervals.periods_of(out_of_order_df)):
        late_df = materialize(
            intervals.unstored(
                out_of_order_df.select(*READING_KEYS, *COUNTERS), READING_KEYS, periods
            )
        )
        if (
            min_captured_at := late_df.agg(F.min("captured_at")).first()[0]
        ) is not None:
            updates_df = to_stored_intervals(paired_df).unionByName(
                _recompute_late_intervals(intervals, late_df, min_captured_at)
            )
            return intervals.upsert(updates_df, READING_KEYS, load=load_id)
    intervals.append(to_stored_intervals(paired_df), load_id)


def log_batch(wait_stats: DataFrame, output_dir: str) -> Table:
    """Load a batch into the `intervals` table, tracking the latest counters per series in the `counters` table."""
    spark = wait_stats.sparkSession
    readings_df = wait_stats.select(*READING_KEYS, *COUNTERS)
    intervals = Table(spark, f"{output_dir}/intervals", "captured_at")
    counters = Table(spark, f"{output_dir}/counters")
    if not intervals.exists():
        intervals.append(to_stored_intervals(waits.with_previous_counters(readings_df)))
        return intervals

    unprocessed_df, load_id = read_unprocessed_intervals(intervals, counters)
    existing_df = (
        _select_cumulative_readings(unprocessed_df).unionByName(counters.read())
        if counters.exists()
        else _select_cumulative_readings(unprocessed_df)
    )
    counters.replace(waits.get_latest_counters(existing_df), load=load_id)
    latest_counters_df = counters.read()
    is_out_of_order = is_true(F.col("captured_at") <= F.col("stored_at"))
    # Rows newer than the global high watermark are in order, regardless of their series.
    high_watermark = latest_counters_df.agg(F.max("captured_at")).first()[0]
    may_be_out_of_order = (
        F.lit(False)
        if high_watermark is None
        else is_true(F.col("captured_at") <= moment(high_watermark))
    )
    series_watermarks_df = latest_counters_df.select(
        *SERIES_KEYS, F.col("captured_at").alias("stored_at")
    )
    candidates_df = store(
        readings_df.filter(may_be_out_of_order).join(
            series_watermarks_df, SERIES_KEYS, "left"
        ),
        "wait-readings",
    )
    in_order_df = readings_df.filter(~may_be_out_of_order).unionByName(
        candidates_df.filter(~is_out_of_order).drop("stored_at")
    )
    upsert_intervals(
        intervals,
        waits.with_previous_counters(in_order_df, latest_counters_df),
        candidates_df.filter(is_out_of_order),
    )
    return intervals


def read_unprocessed_intervals(
    intervals: Table, downstream: Table
) -> tuple[DataFrame, str]:
    """Return the intervals written since `downstream` was last loaded, and the load ID to commit them with."""
    last_commit = intervals.commits.last()
    last_processed = int(downstream.commits.last().load or 0)
    unprocessed_writes = set(
        range(last_processed + 1, last_commit.number + 1)
    ).difference(last_commit.stopped)
    is_compacted = last_processed < max(last_commit.replaced.values(), default=0)
    return (
        intervals.read()
        if is_compacted or not last_processed
        else intervals.written(unprocessed_writes)
    ), str(last_commit.number)


def update_top_waits(
    intervals: Table,
    history: Table,
    cutoff_pct: float = waits.CUTOFF_PCT,
    ignored_waits: Collection[str] = waits.BENIGN_WAITS,
) -> None:
    """Re-rank each capture with a new or corrected interval, since one changed wait affects all its percentages."""
    unprocessed_df, load_id = read_unprocessed_intervals(intervals, history)
    captures_df, late_df = (
        _find_changed_captures(intervals, history, unprocessed_df)
        if history.exists()
        else (unprocessed_df, None)
    )
    ranked_df = waits.top_waits(captures_df, cutoff_pct, ignored_waits)
    if late_df is None:
        history.append(ranked_df, load_id)
    else:
        history.upsert(ranked_df, CAPTURE_KEYS, removing=late_df, load=load_id)


def _find_changed_captures(
    intervals: Table, history: Table, unprocessed_df: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Return the complete captures to rank, and any unprocessed intervals whose capture may already be in `history`.

    Captures after the high watermark cannot be in `history`, so filtering by timestamp avoids a join.
    """
    captured_at = F.col("captured_at")
    last_period = set(sorted(history.periods())[-1:])
    high_watermark = history.read(last_period).agg(F.max(captured_at)).first()[0]
    is_new = (
        F.lit(False)
        if high_watermark is None
        else is_true(captured_at > moment(high_watermark))
    )
    start, end, late_count = unprocessed_df.agg(
        F.min(F.when(is_new, captured_at)), F.max(captured_at), F.count_if(~is_new)
    ).first()
    captures_df = intervals.read(
        set() if start is None else intervals.periods_between(start, end)
    ).filter(is_new)
    if not late_count:
        return captures_df, None
    late_df = unprocessed_df.filter(~is_new)
    return captures_df.unionByName(intervals.matching(late_df, CAPTURE_KEYS)), late_df


def _select_cumulative_readings(stored_df: DataFrame) -> DataFrame:
    return stored_df.select(*READING_KEYS, "cumulative.*")


def _recompute_late_intervals(
    intervals: Table, late_df: DataFrame, min_captured_at: datetime
) -> DataFrame:
    """Return the new or changed intervals for late-arriving rows and the rows that follow them."""
    recent_df = intervals.read(intervals.periods_between(min_captured_at, datetime.max))
    stored_df = materialize(
        join_summary(
            recent_df, late_df.select(*SERIES_KEYS).distinct(), SERIES_KEYS, "left_semi"
        )
    )
    # The first row read for each series identifies its predecessor through `previous_at`, however old it is.
    previous_keys_df = stored_df.select(
        *SERIES_KEYS, F.col("previous_at").alias("captured_at")
    ).dropna()
    predecessors_df = intervals.matching(
        previous_keys_df.join(stored_df, READING_KEYS, "left_anti"), READING_KEYS
    )
    recomputed_df = to_stored_intervals(
        waits.with_previous_counters(
            late_df.unionByName(_select_cumulative_readings(stored_df)),
            _select_cumulative_readings(predecessors_df),
        )
    )
    return recomputed_df.subtract(stored_df.select(*recomputed_df.columns))
