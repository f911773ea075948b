"""Column expressions for dates and durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_format, date_from_unix_date, floor, unix_seconds

_SECONDS_PER_DAY = 86_400


def format_utc_date(timestamp: Column, pattern: str) -> Column:
    """Format a timestamp's UTC date, regardless of the session time zone."""
    epoch_days = floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    return date_format(date_from_unix_date(epoch_days), pattern)


def split_duration(seconds: Column) -> list[Column]:
    """Split a duration into ``hours``, ``minutes`` and ``seconds`` columns."""
    return [
        floor(seconds / 3600).cast("bigint").alias("hours"),
        floor(seconds % 3600 / 60).cast("int").alias("minutes"),
        (seconds % 60).cast("double").alias("seconds"),
    ]
