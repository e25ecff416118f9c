"""Date and time helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS_PER_SECOND = 1_000_000


def time_slot(instant: Column | str, seconds: int) -> Column:
    """Return the timestamp's bucket index, for buckets of length `seconds` from the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / seconds)


def utc_day(instant: Column | str) -> Column:
    return F.date_from_unix_date(time_slot(instant, DAY).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.timestamp_seconds(time_slot(instant, HOUR) * HOUR)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def today() -> date:
    """Return the current date in UTC."""
    return datetime.now(UTC).date()


def as_of_year(as_of_date: date | None = None) -> int:
    """Return the year of `as_of_date`, which defaults to today in UTC.

    Each run calls this once and passes the result on, so its tables stay consistent even if the run
    crosses a year boundary.
    """
    return (as_of_date or today()).year
