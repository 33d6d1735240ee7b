"""Date formatting and parsing for feed file names and user input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A window's file goes under year/month directories if its range was split by month, otherwise in the feed root.
MONTHLY_PATH = "feed/%s/%s/earthquake_%s_%s.ndjson"
SINGLE_PATH = "feed/earthquake_%s_%s.ndjson"

# Patterns for a date range within a file name, a complete feed file name, and a user-supplied date.
DATE_RANGE_PATTERN = r"(\d{4}-\d{2}-\d{2})_(\d{4}-\d{2}-\d{2})"
FILE_NAME_PATTERN = rf"\Aearthquake_{DATE_RANGE_PATTERN}\.ndjson\z"
INPUT_DATE_PATTERN = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"


def window_path(start: Column, end: Column, by_month: Column) -> Column:
    """Build a window's file path relative to the landing directory."""
    start = start.cast("string")
    end = end.cast("string")
    monthly_path = F.format_string(
        MONTHLY_PATH, start.substr(1, 4), start.substr(6, 2), start, end
    )
    return F.when(by_month, monthly_path).otherwise(
        F.format_string(SINGLE_PATH, start, end)
    )


def parse_window_from_path(
    path: Column, pattern: str = DATE_RANGE_PATTERN
) -> tuple[Column, Column]:
    """Extract the start and end date strings from the file name in `path`, or nulls if it does not match."""
    file_name = F.substring_index(path, "/", -1)
    start, end = (
        F.when(file_name.rlike(pattern), F.regexp_extract(file_name, pattern, group))
        for group in (1, 2)
    )
    return start, end


def try_parse_date(text: Column) -> Column:
    """Parse a year-month-day string, returning null unless the whole string is a valid calendar date."""
    return F.when(
        text.rlike(rf"\A(?!0000){INPUT_DATE_PATTERN}\z"), text.try_cast("date")
    )
