"""Date arithmetic on local timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import datediff, lit, to_date, trunc, when

# Accounts receivable aging buckets: maximum age in days (inclusive) -> bucket label.
AGE_BUCKETS = {30: "0-30", 60: "31-60", 90: "61-90", 120: "91-120"}
OLDEST_BUCKET = "121+"


def to_timestamp_ntz(value: date) -> Column:
    """Convert a date or datetime to a `timestamp_ntz` literal. Dates map to midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_calendar_date(timestamp: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return to_date(timestamp)


def truncate_date(period: str, timestamp: Column | str) -> Column:
    """Truncate to the first day of the 'week' (Monday), 'month', 'quarter' or 'year'."""
    return trunc(to_calendar_date(timestamp), period)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from `start` to `end`, ignoring time of day."""
    return datediff(to_calendar_date(end), to_calendar_date(start))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact wall-clock seconds from `start` to `end` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def age_bucket(timestamp: Column | str, as_of: date) -> Column:
    """Return the aging bucket at `as_of`. Future dates get the first bucket, nulls 'unknown'."""
    age_days = days_between(timestamp, lit(as_of))
    bucket = when(age_days.isNull(), "unknown")
    for max_age_days, label in AGE_BUCKETS.items():
        bucket = bucket.when(age_days <= max_age_days, label)
    return bucket.otherwise(OLDEST_BUCKET)
