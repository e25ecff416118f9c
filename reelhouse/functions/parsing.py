"""Parsers for dates, years and durations. Unparseable text yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Providers write dates like "September 9, 2021".
LONG_DATE_FORMAT = "MMMM d, yyyy"
MONTH_NAMES = "January|February|March|April|May|June|July|August|September|October|November|December"

# Fallback formats seen in the data with an unambiguous day and month, each mapped to its regex.
_YEAR_PATTERN = r"(?!0000)\d{4}"
_SHORT_MONTH_NAMES = "Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
FALLBACK_DATE_FORMATS = {
    "yyyy-MM-dd": rf"{_YEAR_PATTERN}-\d\d-\d\d",
    "MMM d, yyyy": rf"(?:{_SHORT_MONTH_NAMES}) \d\d?, {_YEAR_PATTERN}",
    "MMMM d yyyy": rf"(?:{MONTH_NAMES}) \d\d? {_YEAR_PATTERN}",
    "d MMMM yyyy": rf"\d\d? (?:{MONTH_NAMES}) {_YEAR_PATTERN}",
}

# Unit keywords that identify a duration as a running time or a season count.
MINUTES_UNIT = "min"
SEASONS_UNIT = "season"


def parse_long_date(text: Column | str) -> Column:
    """Parse a normalized date with a full month name (case-insensitive) and a four-digit year."""
    return _parse_date(
        text, LONG_DATE_FORMAT, rf"(?:{MONTH_NAMES}) \d\d?, {_YEAR_PATTERN}"
    )


def parse_fallback_dates(text: Column | str) -> dict[str, Column]:
    """Parse a normalized date with each of `FALLBACK_DATE_FORMATS`. At most one format matches."""
    return {
        date_format: _parse_date(text, date_format, pattern)
        for date_format, pattern in FALLBACK_DATE_FORMATS.items()
    }


def lenient_int(value: Column | str) -> Column:
    """Parse an optionally signed number as a 32-bit integer, truncating any fractional part."""
    return _to_int(F.regexp_extract(value, r"\A\s*([+-]?\d+)(?:\.\d*)?\s*\z", 1))


def extract_quantity(text: Column | str, unit: str) -> Column:
    """Extract the first integer if the text contains `unit` anywhere (case-insensitive).

    The digits need not be adjacent to the unit, so "1h 30min" parses as one minute.
    """
    return _to_int(F.regexp_extract(text, rf"(?is)\A(?=.*?\Q{unit}\E)\D*(\d+)", 1))


def extract_minutes(duration: Column | str) -> Column:
    return extract_quantity(duration, MINUTES_UNIT)


def extract_seasons(duration: Column | str) -> Column:
    return extract_quantity(duration, SEASONS_UNIT)


def _parse_date(text: Column | str, date_format: str, pattern: str) -> Column:
    # Check the regex first to avoid an internal parser exception for every non-matching value.
    return F.when(
        F.rlike(text, F.lit(rf"(?i)\A{pattern}\z")), F.try_to_date(text, date_format)
    )


def _to_int(digits: Column) -> Column:
    # Null out empty strings first: a failed cast throws inside Spark, and most values don't match.
    return F.nullif(digits, F.lit("")).try_cast("int")
