"""Date and time expressions that are independent of the session time zone.

Months are grouped by their start date, which is stored as a number, and formatted as strings only after aggregation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    hour,
    lit,
    make_dt_interval,
    month,
    now,
    timestamp_add,
    trunc,
    unix_micros,
    year,
)


def timestamp_to_date(timestamp_col: str) -> Column:
    return col(timestamp_col).cast("date")


def month_start(date_col: Column | str) -> Column:
    return trunc(date_col, "month")


def format_month(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date_col, "yyyy-MM")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def hour_start(timestamp_col: str) -> Column:
    """Truncate a ``timestamp_ntz`` column to the hour."""
    return col(timestamp_col).cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp_col)
    )


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("bigint")


def utc_now() -> Column:
    """Return the query start time in UTC as a ``timestamp_ntz``."""
    return timestamp_add(
        "microsecond", unix_micros(now()), lit("1970-01-01").cast("timestamp_ntz")
    )
