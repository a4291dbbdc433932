"""Pair each cumulative wait reading in a stream with the previous reading, using Spark's state store.

State is keyed by wait type and server hash bucket. This spreads a busy server's load across its wait types, and Python
is invoked per key rather than per row. Each key stores the latest counters of its servers and, when a watermark is
used, their buffered readings for hourly windows that are still open.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetlens.functions.times import epoch_micros, instant_to_ntz
from fleetlens.operators.waits import COUNTERS, SERIES_KEYS

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HOUR_MICROS = 3_600_000_000
_NEVER = np.iinfo(np.int64).min
_ALWAYS = np.iinfo(np.int64).max
# A reading's role in the state: last emitted for its series, buffered until its hourly window closes, newly arrived,
# or flagged as having an invalid timestamp.
_LAST, _OPEN, _ARRIVED, _MISDATED = range(4)

_VALUE_COLUMNS = ["captured_at", *COUNTERS]
_PREVIOUS_COLUMNS = [f"previous_{name}" for name in _VALUE_COLUMNS]
_STATE_SCHEMA = "server array<string>, role array<long>, " + ", ".join(
    f"{name} array<long>" for name in _VALUE_COLUMNS
)
_PAIR_SCHEMA = (
    "server string, wait_type string, is_past boolean, has_previous boolean, "
    + ", ".join(f"{name} long" for name in _VALUE_COLUMNS + _PREVIOUS_COLUMNS)
)


def pair_readings_on_arrival(wait_stats_df: DataFrame, num_buckets: int) -> DataFrame:
    """Deduplicate readings and add the timestamp and counters of the series' previous reading as `previous_` columns.

    State never times out, so a series may be idle indefinitely. A duplicate or late row, one at or before its series'
    latest reading, is emitted unpaired with `is_past` set.
    """
    return _pair_with_previous(
        wait_stats_df.withColumn("role", F.lit(_ARRIVED)), num_buckets, by_hour=False
    )


def pair_readings_on_hour_close(
    wait_stats_df: DataFrame,
    num_buckets: int,
    watermark_delay: timedelta,
    has_invalid_time: Column,
) -> DataFrame:
    """Like `pair_readings_on_arrival`, but buffer each row until the watermark closes its hourly window.

    The watermark trails the latest capture by `watermark_delay`. All rows of a window, including those of idle servers,
    are emitted in one micro-batch and may arrive in any order until then. Late rows for a closed window are emitted
    immediately with `is_past` set. So are rows matching `has_invalid_time`, which do not advance the watermark.
    """
    events_df = wait_stats_df.withColumns(
        {
            "event_time": F.timestamp_micros(
                F.when(has_invalid_time, 0).otherwise(
                    epoch_micros(F.col("captured_at"))
                )
            ),
            "role": F.when(has_invalid_time, _MISDATED).otherwise(_ARRIVED),
        }
    )
    events_df = events_df.withWatermark(
        "event_time", f"{watermark_delay // timedelta(milliseconds=1)} milliseconds"
    )
    # Spark would drop late rows before the stateful operator, so null out the event time after the watermark is computed.
    null_event_time = (
        F.lit(None)
        .cast("timestamp")
        .alias("event_time", metadata=events_df.schema["event_time"].metadata)
    )
    return _pair_with_previous(
        events_df.select(*wait_stats_df.columns, "role", null_event_time),
        num_buckets,
        by_hour=True,
    )


def _pair_with_previous(
    wait_stats_df: DataFrame, num_buckets: int, by_hour: bool
) -> DataFrame:
    bucketed_df = wait_stats_df.withColumns(
        {
            "captured_at": epoch_micros(F.col("captured_at")),
            "group": F.pmod(F.xxhash64("server"), F.lit(num_buckets)),
        }
    )
    timeout = (
        GroupStateTimeout.EventTimeTimeout if by_hour else GroupStateTimeout.NoTimeout
    )
    pairs_df = bucketed_df.groupBy("wait_type", "group").applyInPandasWithState(
        partial(_advance, by_hour=by_hour),
        _PAIR_SCHEMA,
        _STATE_SCHEMA,
        "append",
        timeout,
    )
    timestamp_cols = {
        name: instant_to_ntz(F.timestamp_micros(name))
        for name in ("captured_at", "previous_captured_at")
    }
    previous_cols = (
        F.when(F.col("has_previous"), F.col(name)).alias(name)
        for name in _PREVIOUS_COLUMNS
    )
    return pairs_df.withColumns(timestamp_cols).select(
        *SERIES_KEYS, *_VALUE_COLUMNS, *previous_cols, "is_past"
    )


def _advance(
    key: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState, by_hour: bool
) -> Iterator[pd.DataFrame]:
    servers, roles, *values = _concat_state_and_arrivals(arrivals, state)
    series_ids = pd.factorize(servers)[0]
    timestamps = values[0]
    open_window_start = (
        1000 * state.getCurrentWatermarkMs() // _HOUR_MICROS * _HOUR_MICROS
        if by_hour
        else _NEVER
    )

    last_timestamps = np.full(len(series_ids), _NEVER)
    last_timestamps[series_ids[roles == _LAST]] = timestamps[roles == _LAST]
    is_past = (roles == _MISDATED) | (roles == _ARRIVED) & (
        (timestamps <= last_timestamps[series_ids]) | (timestamps < open_window_start)
    )
    sorted_idx = np.lexsort((timestamps, series_ids))
    sorted_idx = sorted_idx[~is_past[sorted_idx]]
    distinct_idx = sorted_idx[
        (np.diff(series_ids[sorted_idx], prepend=-1) != 0)
        | (np.diff(timestamps[sorted_idx], prepend=0) != 0)
    ]
    is_ready = timestamps[distinct_idx] < (open_window_start if by_hour else _ALWAYS)
    ready_idx = distinct_idx[is_ready]
    buffered_idx = distinct_idx[~is_ready]

    has_previous = np.zeros(len(timestamps), bool)
    previous_idx = np.zeros(len(timestamps), np.int64)
    has_previous[ready_idx], previous_idx[ready_idx] = np.diff(
        series_ids[ready_idx], prepend=-1
    ) == 0, np.roll(ready_idx, 1)
    output_idx = np.concatenate(
        [ready_idx[roles[ready_idx] != _LAST], np.flatnonzero(is_past)]
    )

    roles[ready_idx], roles[buffered_idx] = _LAST, _OPEN
    state_idx = np.concatenate(
        [ready_idx[np.diff(series_ids[ready_idx], append=-1) != 0], buffered_idx]
    )
    state.update(
        tuple(column[state_idx].tolist() for column in (servers, roles, *values))
    )
    if len(buffered_idx):
        # Subtract 1 ms: a timeout fires once the watermark exceeds it, but a window closes when the watermark reaches its end.
        state.setTimeoutTimestamp(
            int(timestamps[buffered_idx].min() // _HOUR_MICROS + 1)
            * _HOUR_MICROS
            // 1000
            - 1
        )

    if len(output_idx):
        columns = {
            "server": servers,
            "is_past": is_past,
            "has_previous": has_previous,
            **dict(zip(_VALUE_COLUMNS, values)),
        }
        columns |= {
            name: column[previous_idx]
            for name, column in zip(_PREVIOUS_COLUMNS, values)
        }
        yield pd.DataFrame(
            {
                "wait_type": key[0],
                **{name: column[output_idx] for name, column in columns.items()},
            }
        )


def _concat_state_and_arrivals(
    arrivals: Iterable[pd.DataFrame], state: GroupState
) -> list[np.ndarray]:
    """Return one array per column, with the values from the state followed by those of the new rows."""
    chunks = [state.get] if state.exists else []
    chunks += [
        [pdf[name] for name in ("server", "role", *_VALUE_COLUMNS)] for pdf in arrivals
    ]
    dtypes = [object, *[np.int64] * (1 + len(_VALUE_COLUMNS))]
    return [
        np.concatenate([np.asarray(chunk, dtype) for chunk in column_chunks])
        for dtype, column_chunks in zip(dtypes, zip(*chunks))
    ]
