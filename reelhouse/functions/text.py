"""Text normalization. Only ASCII whitespace counts as whitespace; non-breaking spaces do not."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters replaced with a straight double quote. Single curly quotes are kept.
CURLY_DOUBLE_QUOTES = ("“", "”")

# Matches any run of whitespace except a single space, where replacement would be a no-op.
_IRREGULAR_WHITESPACE = r"\s(?:\s+|(?<! ))"


def normalize_text(text: Column | str) -> Column:
    """Collapse each run of whitespace to one space, straighten double quotes and trim."""
    result = F.regexp_replace(text, _IRREGULAR_WHITESPACE, " ")
    # Two byte-wise replacements take half the time of one call to translate.
    for quote in CURLY_DOUBLE_QUOTES:
        result = F.replace(result, F.lit(quote), F.lit('"'))
    return F.trim(result)


def normalize_code(text: Column | str) -> Column:
    """Normalize and uppercase a code, such as a type or rating."""
    return F.upper(normalize_text(text))


def blank_to_null(text: Column | str) -> Column:
    """Convert empty or space-only text to null, leaving other values unchanged."""
    return F.when(F.trim(text) != "", F.col(text) if isinstance(text, str) else text)


def tidy_text(text: Column | str) -> Column:
    """Normalize text, returning null if the result is empty."""
    return F.nullif(normalize_text(text), F.lit(""))


def normalize_code_or_null(text: Column | str) -> Column:
    """Normalize and uppercase a code, returning null if the result is empty."""
    return F.upper(tidy_text(text))


def has_content(text: Column | str) -> Column:
    """Return whether the text contains a non-whitespace character. Null yields false."""
    return F.coalesce(F.rlike(text, F.lit(r"\S")), F.lit(False))


def text_shape(text: Column | str) -> Column:
    """Return a format mask with `a` for each run of ASCII letters and `9` for each digit."""
    return F.regexp_replace(F.regexp_replace(text, "[A-Za-z]+", "a"), "[0-9]", "9")


def row_digest(row: Column | str) -> Column:
    """Hash a struct with `digest` to distinguish rows that share a schema."""
    json_options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    return digest(F.to_json(row, json_options))


def digest(text: Column | str) -> Column:
    """Return a 32-byte SHA-256 hash, used to compare long text without shuffling it."""
    return F.unhex(F.sha2(text, 256))
