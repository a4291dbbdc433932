"""Time window filters with partition pruning.

Filters on timestamps without a time zone do not skip Parquet row groups, so these helpers also filter on the
export's date partition column when present. Pruning does not change which rows a window returns.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.times import in_lookback_window
from fleetlens.sources.schemas import ROW_DATE


def prune_date_partitions(df: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Keep the whole date partitions covering `start` through `end`, or all rows if `df` has no date partitions."""
    return (
        df.filter(F.col(ROW_DATE).between(start.date(), end.date()))
        if ROW_DATE in df.columns
        else df
    )


def filter_lookback_window(
    df: DataFrame, time_column: str, as_of: datetime, hours: float
) -> DataFrame:
    """Return rows whose `time_column` is within the `hours` up to `as_of`, inclusive of both bounds."""
    return prune_date_partitions(df, as_of - timedelta(hours=hours), as_of).filter(
        in_lookback_window(time_column, as_of, hours)
    )
