"""Helpers for the service's yyyyMMdd dates and for UTC times, in any session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    expr,
    floor,
    lit,
    replace,
    timestamp_add,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def is_eight_digits(text: Column) -> Column:
    """Check whether a string is exactly eight digits, without validating it as a date."""
    return text.rlike(r"\A[0-9]{8}\z")


def parse_date(text: Column) -> Column:
    """Parse a yyyyMMdd string as a date in year 1 or later. Invalid input returns null."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(is_eight_digits(text) & (text >= "0001"), iso_date.try_cast("date"))


def format_date(date: Column) -> Column:
    """Format a date as yyyyMMdd."""
    return replace(date.cast("string"), lit("-"))


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counted from the epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC as yyyy-MM-dd HH:mm:ss."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")
