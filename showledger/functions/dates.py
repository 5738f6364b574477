"""Date and time helpers that are independent of the session time zone."""

from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
WEEK_OF_YEAR_SQL = "(dayofyear({day}) + 7 - dayofweek({day})) DIV 7"


def utc_now() -> datetime:
    """Return the current time as naive UTC, truncated to milliseconds to match file timestamps."""
    now = datetime.now(UTC)
    return now.replace(tzinfo=None, microsecond=now.microsecond // 1000 * 1000)


def instant(moment: datetime) -> Column:
    """Convert a naive UTC datetime to a ``timestamp_ntz`` literal."""
    return F.expr(f"TIMESTAMP_NTZ'{moment.isoformat()}'")


def timestamp_array(timestamps: Iterable[datetime]) -> Column:
    """Convert naive UTC datetimes to an array literal."""
    return F.array(*map(instant, timestamps)).cast("array<timestamp_ntz>")


def is_valid_at(moment: Column) -> Column:
    """Return whether a history row is effective as of ``moment`` (start inclusive, end exclusive)."""
    end = F.col("effective_end_date")
    return (F.col("effective_start_date") <= moment) & (end.isNull() | (end > moment))


def epoch_micros(column: str) -> Column:
    """Convert a ``timestamp_ntz`` column to microseconds since the Unix epoch."""
    seconds = f"CAST({column} - TIMESTAMP_NTZ'1970-01-01' AS DECIMAL(19, 6))"
    return F.expr(f"CAST({seconds} * 1000000 AS BIGINT)")


def hours_between(start: str, end: str) -> Column:
    """Return the fractional hours from timestamp column ``start`` to timestamp column ``end``."""
    return (epoch_micros(end) - epoch_micros(start)) / MICROS_PER_HOUR


def week_of_year(column: str) -> Column:
    """Return the week number (0-53), where week 1 starts on the year's first Sunday. Spark's built-in is ISO-based."""
    return F.expr(WEEK_OF_YEAR_SQL.format(day=column))


def week_start(column: Column | str) -> Column:
    """Return the Sunday on or before the date in ``column``."""
    return F.date_sub(column, F.dayofweek(column) - 1)
