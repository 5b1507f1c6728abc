"""Date and time arithmetic on `timestamp_ntz` columns.

`date_trunc`, `date_format` and `timestampdiff` convert these values through the session time zone,
which shifts timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    hour,
    lit,
    make_dt_interval,
    replace,
    to_date,
    trunc,
)

from casemart.functions.columns import ColumnOrName, as_column


def timestamp_literal(value: date) -> Column:
    """Return a `timestamp_ntz` literal, treating a plain date as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def in_date_range(
    timestamp: ColumnOrName, first_day: date | None, last_day: date | None = None
) -> Column:
    """Check whether `timestamp` is in the inclusive date range; None leaves that end unbounded.

    The column is compared directly to allow predicate pushdown to Parquet and JDBC sources.
    """
    timestamp = as_column(timestamp)
    condition = lit(True)
    if first_day is not None:
        condition &= timestamp >= timestamp_literal(first_day)
    if last_day is not None:
        condition &= timestamp < timestamp_literal(last_day + timedelta(days=1))
    return condition


def date_range(first_day: date, last_day: date) -> list[date]:
    """Return the dates from `first_day` to `last_day`, inclusive."""
    return [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the time from `start` to `end` in fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return seconds_between(start, end) / 3600


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the calendar days from `start` to `end`, so 23:59 to 00:01 counts as one day."""
    return datediff(end, start).cast("long")


def hour_start(timestamp: ColumnOrName) -> Column:
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the date of the week's Monday."""
    return trunc(to_date(timestamp), "week")


def month_start(timestamp: ColumnOrName) -> Column:
    return trunc(to_date(timestamp), "month")


def compact_date(day: ColumnOrName) -> Column:
    """Format a date as yyyyMMdd, the format used to report partitions."""
    return replace(as_column(day).cast("string"), lit("-"), lit(""))
