"""Exact division helpers and storage unit conversions for reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A page is 8 KB.
PAGES_PER_MB = 128
PAGES_PER_GB = 128 * 1024
BYTES_PER_MB = 1024**2
BYTES_PER_GB = 1024**3


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero. Returns null for a zero divisor."""
    divisor = (
        F.lit(divisor) if isinstance(divisor, int) else F.when(divisor != 0, divisor)
    )
    return F.call_function("div", dividend, divisor)


def rounded_ratio(
    dividend: Column,
    divisor: Column | int,
    scale: int = 2,
    precision: int = 18,
    times: int = 1,
) -> Column:
    """Compute `times * dividend / divisor` for integers as a decimal, rounding half away from zero.

    The quotient is truncated one digit past `scale` and then rounded, avoiding the double rounding of decimal
    or floating-point division. Slower decimal division is used only when the product overflows 64 bits.
    """
    factor = F.lit(times * 10 ** (scale + 1))
    scaled_quotient = F.coalesce(
        integer_divide(F.try_multiply(dividend.cast("long"), factor), divisor),
        integer_divide(dividend.cast("decimal(20,0)") * factor, divisor),
    )
    unit = F.lit(Decimal(1).scaleb(-scale - 1))
    return (scaled_quotient.cast("decimal(19,0)") * unit).try_cast(
        f"decimal({precision},{scale})"
    )


def percentage(
    part: Column, total: Column, scale: int = 2, precision: int = 18
) -> Column:
    return rounded_ratio(part, total, scale, precision, times=100)


def array_sum(integers: Column) -> Column:
    return F.aggregate(integers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def size_label(size_mb: Column) -> Column:
    """Format a size as `n.nn MB`, or `n.nn GB` at 1024 MB and above. Null is shown as a dash."""
    megabytes = size_mb.cast("decimal(18,2)")
    gigabytes = (megabytes * F.lit(1 / Decimal(1024))).cast("decimal(18,2)")
    return (
        F.when(megabytes.isNull(), "—")
        .when(megabytes >= 1024, F.concat(gigabytes.cast("string"), F.lit(" GB")))
        .otherwise(F.concat(megabytes.cast("string"), F.lit(" MB")))
    )
