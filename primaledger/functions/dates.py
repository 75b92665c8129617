"""Day-first date parsing, send timestamps and calendar keys, independent of session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    date_format,
    hour,
    make_dt_interval,
    minute,
    quarter,
    reverse,
    split,
    when,
)

DATE_PATTERN = r"\A\d{1,2}/\d{1,2}/(?!0000)\d{4}\z"
PADDED_DATE_PATTERN = r"\A\d\d/\d\d/(?!0000)\d{4}\z"
_SEND_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"


def parse_date(text: Column, *, padded: bool = False) -> Column:
    """Parse a d/m/yyyy date, returning null if it is invalid or has surrounding characters.

    With `padded`, day and month must have two digits each, so 5/3/2024 returns null.
    """
    year_first = array_join(reverse(split(text, "/")), "-")
    pattern = PADDED_DATE_PATTERN if padded else DATE_PATTERN
    return when(text.rlike(pattern), year_first.try_cast("date"))


def parse_send_time(text: Column) -> Column:
    """Parse yyyy-MM-ddTHH:mm:ss with up to six fractional digits and no zone; null if invalid."""
    return when(text.rlike(_SEND_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def year_month(date: Column) -> Column:
    """Format a date as yyyy-MM, which sorts chronologically."""
    return date_format(date, "yyyy-MM")


def calendar_parts(date: Column | str, *parts: str) -> list[Column]:
    """Extract each requested part ("year", "quarter", "month") as an int column of that name."""
    extractors = {"year": F.year, "quarter": quarter, "month": F.month}
    return [extractors[part](date).alias(part) for part in parts]


def month_index(year: Column, month: Column) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return year * 12 + month - 1


def floor_time(timestamp: Column, minutes: int) -> Column:
    """Round a `timestamp_ntz` down to a multiple of `minutes` since midnight."""
    minute_of_day = hour(timestamp) * 60 + minute(timestamp)
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(mins=minute_of_day - minute_of_day % minutes)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds, including fractions, between two `timestamp_ntz` values."""
    return (end - start).cast("decimal(18,6)").cast("double")
