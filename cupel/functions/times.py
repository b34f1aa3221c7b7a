"""UTC calendar arithmetic that does not depend on the session's time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(
        floor_divide(F.unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def first_full_utc_day(timestamp: Column) -> Column:
    """Return the first UTC date that begins at or after ``timestamp``."""
    return utc_day(F.timestamp_micros(F.unix_micros(timestamp) + (MICROS_PER_DAY - 1)))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, rounded down."""
    return floor_divide(F.unix_micros(end) - F.unix_micros(start), MICROS_PER_SECOND)


def run_timestamp(run_time: datetime | None = None) -> Column:
    """Return ``run_time`` as a literal, defaulting to the current timestamp."""
    return F.current_timestamp() if run_time is None else F.lit(run_time)


def days_before(timestamp: Column, days: int) -> Column:
    """Subtract a number of 24-hour days from ``timestamp``."""
    return F.timestamp_micros(F.unix_micros(timestamp) - days * MICROS_PER_DAY)
