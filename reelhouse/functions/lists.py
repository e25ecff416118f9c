"""Parsers for the comma-separated lists in `director`, `cast`, `country` and `listed_in`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.schema import UNKNOWN

# Matches one comma-separated item, excluding leading and trailing spaces.
_LIST_ITEM_PATTERN = r"[^, ](?:[^,]*[^, ])?"


def list_entries(text: Column | str) -> Column:
    """Split into trimmed items, keeping order and duplicates. Drop empty items and UNKNOWN."""
    return F.array_remove(
        F.regexp_extract_all(text, F.lit(_LIST_ITEM_PATTERN), 0), UNKNOWN
    )


def distinct_entries(*texts: Column | str) -> Column:
    """Return the distinct items across all lists, or an empty array (never null) if none exist."""
    return F.array_distinct(list_entries(F.concat_ws(",", *texts)))
