"""Arithmetic and formatting for timezone-naive (``timestamp_ntz``) timestamps.

Spark's ``timestampdiff``, ``date_format`` and ``date_trunc`` convert even naive values through
the session time zone, which shifts them by an hour around a daylight-saving transition. These
helpers avoid that conversion, so results do not depend on the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    date_add,
    datediff,
    dayofyear,
    floor,
    isnull,
    least,
    lit,
    lpad,
    make_dt_interval,
    overlay,
    pmod,
    struct,
    substring,
    try_divide,
    weekday,
    year,
)

from offertrail.functions.columns import ColumnOrName, column, integer_divide

# A Monday that precedes all real dates, so offsets from it are never negative.
_ORIGIN = datetime(1, 1, 1)
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d\z"


def moment(when: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal with the wall-clock time of ``when``."""
    return lit(when.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with a space or T separator. Other input becomes null."""
    text = column(text)
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_iso_seconds(timestamp: ColumnOrName) -> Column:
    """Text such as ``2026-01-05T09:30:00``, without fractions of a second."""
    return overlay(substring(column(timestamp).cast("string"), 1, 19), lit("T"), 11)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact duration from ``start`` to ``end`` in seconds, as a decimal."""
    return (column(end) - column(start)).cast("decimal(18,6)")


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the duration from ``start`` to ``end`` in seconds, rounded down."""
    return floor(seconds_between(start, end)).cast("bigint")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the duration from ``start`` to ``end`` in fractional hours."""
    return seconds_between(start, end).cast("double") / 3600


def mean_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Aggregate the mean duration in seconds, summing decimals so row order cannot affect it."""
    seconds = seconds_between(start, end)
    return try_divide(F.sum(seconds).cast("double"), count(seconds))


def descending_time_key(timestamp: ColumnOrName) -> Column:
    """Return an ascending sort key that orders ``timestamp`` descending, with nulls last."""
    return struct(isnull(timestamp), moment(_ORIGIN) - column(timestamp))


def time_bucket(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the time bucket index. Timestamps in one bucket are less than ``width`` apart."""
    seconds = (column(timestamp) - moment(_ORIGIN)).cast("bigint")
    return integer_divide(seconds, int(width.total_seconds()))


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date."""
    return column(timestamp).cast("date")


def month_label(timestamp: ColumnOrName) -> Column:
    """Format as year and month, e.g. ``2026-02``."""
    return substring(day_of(timestamp).cast("string"), 1, 7)


def week_label(timestamp: ColumnOrName) -> Column:
    """Format as year and week, e.g. ``2026-W07``.

    Weeks start on Monday and never span two years: days before the first Monday of a year fall in
    week 00. These are not ISO weeks.
    """
    day = day_of(timestamp)
    week = integer_divide(dayofyear(day) + 6 - weekday(day), 7)
    return concat(lpad(year(day), 4, "0"), lit("-W"), lpad(week, 2, "0"))


def business_day_number(timestamp: ColumnOrName) -> Column:
    """Return a sequential business day index. Weekends map to the preceding Friday."""
    days = datediff(day_of(timestamp), day_of(moment(_ORIGIN)))
    return integer_divide(days, 7) * 5 + least(pmod(days, 7), lit(4))


def business_day_to_date(day_number: ColumnOrName) -> Column:
    """Convert a ``business_day_number`` index back to a date."""
    days = integer_divide(day_number, 5) * 7 + pmod(day_number, 5)
    return date_add(day_of(moment(_ORIGIN)), days.cast("int"))


def add_business_days(timestamp: ColumnOrName, days: ColumnOrName) -> Column:
    """Add a positive number of business days, keeping the time of day. Holidays are ignored."""
    target_date = business_day_to_date(business_day_number(timestamp) + column(days))
    return column(timestamp) + make_dt_interval(
        datediff(target_date, day_of(timestamp))
    )
