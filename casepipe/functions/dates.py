"""Date and time expressions. Dates use UTC regardless of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

EPOCH = date(1970, 1, 1)
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: date) -> Column:
    """Return the timestamp of midnight UTC on `day`. Comparisons with a timestamp column support predicate pushdown."""
    return timestamp_seconds(lit((day - EPOCH).days * SECONDS_PER_DAY))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days between two timestamps; negative if `end` precedes `start`."""
    return datediff(utc_date(end), utc_date(start))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds between two timestamps; negative if `end` precedes `start`."""
    return unix_micros(end) - unix_micros(start)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month. Much cheaper to group by than `month_label`."""
    return trunc(day, "month")


def month_label(day: Column | str) -> Column:
    """Format a date as `yyyy-MM`, e.g. `2020-03`."""
    return date_format(day, "yyyy-MM")
