"""Conversions between epoch milliseconds, UTC dates and timezone-naive UTC timestamps."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 24 * MS_PER_HOUR
EPOCH = datetime(1970, 1, 1)

# Records before this year are sparse enough for the service to return them in a single response.
_YEARLY_PERIODS_FROM = 1950
_MONTHLY_PERIODS_FROM = 2020


def floor_div(value: Column, divisor: int) -> Column:
    """Divide and round towards negative infinity, so that times before 1970 fall in the correct bucket."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def as_utc(value: datetime) -> datetime:
    """Convert to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


def timestamp_literal(value: datetime) -> Column:
    """Return a `timestamp_ntz` literal in UTC."""
    return F.lit(as_utc(value).isoformat()).cast("timestamp_ntz")


def date_literal(value: date) -> Column:
    """Return a date literal, cast from a string to stay Gregorian before 1582 and ignore the system time zone."""
    return F.lit(value.isoformat()).cast("date")


def millis_to_timestamp(millis: Column) -> Column:
    return F.timestamp_add("MILLISECOND", millis, timestamp_literal(EPOCH))


def timestamp_to_millis(timestamp: Column) -> Column:
    """Convert a timestamp to epoch milliseconds, flooring any sub-millisecond part."""
    return F.floor(
        (timestamp - timestamp_literal(EPOCH)).cast("decimal(18,6)") * 1000
    ).cast("long")


def millis_to_date(millis: Column) -> Column:
    return F.date_from_unix_date(floor_div(millis, MS_PER_DAY).cast("int"))


def truncate_to_month(timestamp_or_date: Column) -> Column:
    """Return the first day of the month."""
    return F.trunc(timestamp_or_date.cast("date"), "month")


def partition_period(day: Column) -> Column:
    """Return a partition value such as '1800s', '1995' or '2023-10', with finer granularity for denser periods."""
    date_str = day.cast("string")
    return (
        F.when(
            F.year(day) < _YEARLY_PERIODS_FROM,
            F.concat(date_str.substr(1, 2), F.lit("00s")),
        )
        .when(F.year(day) < _MONTHLY_PERIODS_FROM, date_str.substr(1, 4))
        .otherwise(date_str.substr(1, 7))
    )


def date_to_millis(day: Column) -> Column:
    """Convert a date to epoch milliseconds at midnight UTC."""
    return F.unix_date(day).cast("long") * MS_PER_DAY


def to_millis(value: date | datetime) -> int:
    """Convert a Python date or datetime to epoch milliseconds, which allows Parquet predicate pushdown."""
    since_epoch = (
        as_utc(value) - EPOCH if isinstance(value, datetime) else value - EPOCH.date()
    )
    return since_epoch // timedelta(milliseconds=1)


def month_sequence(first_day: Column, last_day: Column) -> Column:
    """Return the start date of each month spanned by [first_day, last_day], or null if the range is reversed."""
    month_diff = (
        (F.year(last_day) - F.year(first_day)) * 12
        + F.month(last_day)
        - F.month(first_day)
    )
    months = F.transform(
        F.sequence(F.lit(0), month_diff),
        lambda i: F.add_months(truncate_to_month(first_day), i),
    )
    return F.when(first_day <= last_day, months)
