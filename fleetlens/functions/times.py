"""Arithmetic, parsing and formatting for UTC timestamps stored as `timestamp_ntz`.

`date_trunc`, `date_format` and `timestampdiff` convert through the session time zone and shift values
that fall into a daylight-saving gap. The expressions here avoid them.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.numbers import integer_divide

EPOCH = datetime(1970, 1, 1)
CLOCK_DURATION = r"^[0-9]{1,6}:[0-5][0-9]:[0-5][0-9]\z"


def moment(value: date) -> Column:
    """Convert a date or datetime to a `timestamp_ntz` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def midnight(value: date) -> datetime:
    """Return the start of the given day."""
    return datetime.combine(value, time())


def in_lookback_window(at: str, as_of: datetime, hours: float) -> Column:
    """Check whether column `at` is between `as_of - hours` and `as_of`, inclusive."""
    return F.col(at).between(moment(as_of - timedelta(hours=hours)), moment(as_of))


def try_add_interval(at: Column, count: Column, unit: timedelta) -> Column:
    """Add `count * unit` to `at`. Returns null on overflow."""
    return F.try_add(at, F.try_multiply(F.lit(unit), count))


def instant_to_ntz(instant: Column) -> Column:
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), moment(EPOCH))


def epoch_micros(at: Column) -> Column:
    return ((at - moment(EPOCH)).cast("decimal(20,6)") * 1_000_000).cast("long")


def day_start(at: Column) -> Column:
    return at.cast("date").cast("timestamp_ntz")


def hour_start(at: Column) -> Column:
    return day_start(at) + F.make_dt_interval(F.lit(0), F.hour(at))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from `start` to `end`, truncated toward zero."""
    return (end - start).cast("long")


def time_bucket_index(at: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing `at`. `width` must be whole seconds."""
    epoch_seconds = F.unix_date(at.cast("date")).cast(
        "long"
    ) * 86_400 + seconds_between(day_start(at), at)
    return F.floor(epoch_seconds / int(width.total_seconds()))


def format_iso_seconds(at: Column, separator: str = " ") -> Column:
    """Format a timestamp like `2025-03-10 07:05:09`."""
    return F.translate(F.substring(at.cast("string"), 1, 19), " ", separator)


def iso_millis(at: Column) -> Column:
    """Like `2025-03-10T07:05:09.120`, cut to three decimals."""
    return F.concat(
        format_iso_seconds(at, "T"),
        F.lit("."),
        F.rpad(F.substring(at.cast("string"), 21, 3), 3, "0"),
    )


def twelve_hour_label(at: Column) -> Column:
    """Format a timestamp like `Mar  9 2025  7:05PM`."""
    label = F.format_string(
        "%s %2d %d %2d:%02d%s",
        F.monthname(at.cast("date")),
        F.dayofmonth(at),
        F.year(at),
        (F.hour(at) + 11) % 12 + 1,
        F.minute(at),
        F.when(F.hour(at) < 12, "AM").otherwise("PM"),
    )
    return F.when(at.isNotNull(), label)


def parse_time(text: Column, pattern: str) -> Column:
    """Parse a timestamp using a Spark datetime pattern. Returns null for invalid input."""
    return instant_to_ntz(
        F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))
    )


def packed_seconds(hhmmss: Column) -> Column:
    """Convert an `hhmmss` integer to seconds (130 -> 90). Returns null if negative or minutes or seconds exceed 59."""
    hours = integer_divide(hhmmss, 10_000)
    minutes = integer_divide(hhmmss, 100) % 100
    seconds = hhmmss % 100
    return F.when(
        (hhmmss >= 0) & (minutes < 60) & (seconds < 60),
        hours * 3600 + minutes * 60 + seconds,
    )


def packed_time(yyyymmdd: Column, hhmmss: Column) -> Column:
    """Build a timestamp from packed date and time integers. Returns null if either is invalid."""
    fields = [
        part.cast("int")
        for packed in (yyyymmdd, hhmmss)
        for part in (
            integer_divide(packed, 10_000),
            integer_divide(packed, 100) % 100,
            packed % 100,
        )
    ]
    is_in_range = (
        yyyymmdd.between(10_000_000, 99_999_999) & (hhmmss >= 0) & (hhmmss % 100 < 60)
    )
    return F.when(is_in_range, F.try_make_timestamp_ntz(*fields))


def clock_seconds(text: Column) -> Column:
    """Parse an `H:MM:SS` duration into seconds. Hours may exceed 24. Returns null if malformed."""
    hours = F.substring_index(text, ":", 1)
    minutes = F.substring(text, -5, 2)
    seconds = F.substring(text, -2, 2)
    total_seconds = (
        hours.cast("long") * 3600 + minutes.cast("long") * 60 + seconds.cast("long")
    )
    return F.when(text.rlike(CLOCK_DURATION), total_seconds)


def duration_label(millis: Column) -> Column:
    """Format non-negative milliseconds as `DD:HH:MM:SS:mmm`, with as many day digits as needed."""
    label = F.format_string(
        "%02d:%02d:%02d:%02d:%03d",
        integer_divide(millis, 86_400_000),
        integer_divide(millis, 3_600_000) % 24,
        integer_divide(millis, 60_000) % 60,
        integer_divide(millis, 1000) % 60,
        millis % 1000,
    )
    return F.when(millis.isNotNull(), label)
