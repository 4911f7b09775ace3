"""Time buckets and labels. All are computed from the Unix epoch and are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    timestamp_add,
    unix_seconds,
)

BATCH_SECONDS = 15
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
BATCHES_PER_HOUR = HOUR_SECONDS // BATCH_SECONDS
BATCHES_PER_DAY = DAY_SECONDS // BATCH_SECONDS


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def batch_no(timestamp: Column | str) -> Column:
    """Return the number of the 15-second batch that contains the timestamp."""
    return period_number(timestamp, BATCH_SECONDS).alias("batch_no")


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the hours since 1970-01-01 UTC, used as the timeline key."""
    return period_number(timestamp, HOUR_SECONDS).alias("epoch_hour")


def hour_of_batch(batch_col: str = "batch_no") -> Column:
    return floor(col(batch_col) / BATCHES_PER_HOUR).alias("epoch_hour")


def day_of_batch(batch_col: str = "batch_no") -> Column:
    return floor(col(batch_col) / BATCHES_PER_DAY)


def date_of_day(epoch_day: Column) -> Column:
    return date_from_unix_date(epoch_day.cast("int"))


def date_of_hour(hour: Column) -> Column:
    return date_of_day(floor(hour / 24))


def utc_day(epoch_day: Column) -> Column:
    """Format an epoch day as ``yyyy-MM-dd``."""
    return date_of_day(epoch_day).cast("string").alias("utc_day")


def hour_label(hour: Column, time_zone: str = "UTC") -> Column:
    """The caption of a timeline bar in the viewer's time zone, such as ``2025-03-12 - 23:00 to 0:00``."""
    utc_start = timestamp_add("HOUR", hour, lit("1970-01-01").cast("timestamp_ntz"))
    local_start = convert_timezone(lit("UTC"), lit(time_zone), utc_start)
    parts = (
        local_start.cast("date").cast("string"),
        F.hour(local_start),
        (F.hour(local_start) + 1) % 24,
    )
    return format_string("%s - %d:00 to %d:00", *parts).alias("hour_label")
