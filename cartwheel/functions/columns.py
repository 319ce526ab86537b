"""Small ``Column -> Column`` helpers shared by the marts.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cartwheel.sources.schemas import MONEY

# Exported order times are text 'YYYY-MM-DD HH:MM:SS' without zone.
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
SECONDS_PER_DAY = 86400


def parse_time(text: Column) -> Column:
    """Text time to ``timestamp_ntz`` of the same wall-clock value.

    Null text stays null; text that is not a real calendar time in the export
    format (``0000-00-00 00:00:00``, 30 February, another layout) also gives null,
    so callers can tell bad text apart with :func:`is_bad_time`.
    """
    return F.when(text.rlike(TIME_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def is_bad_time(text: Column) -> Column:
    """True for non-null text that :func:`parse_time` cannot turn into a time."""
    return text.isNotNull() & parse_time(text).isNull()


def month_start(ts: Column) -> Column:
    """First day of the month of a time, as DATE."""
    return F.trunc(F.to_date(ts), "MM")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff("SECOND", start, end)


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down."""
    return F.floor(seconds_between(start, end) / F.lit(SECONDS_PER_DAY)).cast("int")


def next_midnight(day: Column) -> Column:
    """00:00 of the day after ``day`` (a DATE), as ``timestamp_ntz``."""
    return F.date_add(day, 1).cast("timestamp_ntz")


def money(value: Column) -> Column:
    """A money amount taken to 2 decimals, so that sums are exact and order independent."""
    return value.cast(MONEY)


def ratio_half_up(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` of two integers, rounded half away from zero to ``places``.

    Computed on integers only (no binary fractions, no intermediate rounding), so the
    result is exact and independent of partitioning.  Null when the denominator is
    0 or null.  Returns ``decimal(38, places)``; callers cast to the table type.
    """
    scale = 10**places
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    scaled = F.abs(num) * F.lit(2 * scale) + den
    quotient = F.call_function("div", scaled, den * F.lit(2))
    signed = F.when(num < 0, -quotient).otherwise(quotient)
    result = (signed / F.lit(scale)).cast(DecimalType(38, places))
    return F.when(den != 0, result)


def round_half_up(value: Column, places: int) -> Column:
    """Round a decimal half away from zero (Spark's ``round`` on decimals)."""
    return F.round(value, places)


def fraction_days(seconds_sum: Column, count: Column, places: int) -> Column:
    """Mean of durations in days with fractions, from their summed seconds and count."""
    return ratio_half_up(seconds_sum, count * F.lit(SECONDS_PER_DAY), places)


def nan_to_null(value: Column) -> Column:
    """Turn a floating NaN into null (Spark orders NaN above every number)."""
    return F.when(~F.isnan(value), value)
