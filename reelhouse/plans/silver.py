"""Transform raw title rows into Silver and Quarantine rows.

All transformations are row-level, need no shuffle, and work in both batch and streaming jobs.
Columns other than the twelve title columns pass through unchanged.

Conversion has two steps: the few short columns needed for validation are converted first, and the
long text columns only after filtering. The Quarantine pass therefore avoids cleaning descriptions
in rows it discards, and the generated code for each step stays small enough for the JVM to
compile. The expressions are cached because building them takes a thousand JVM calls.
"""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.parsing import (
    extract_minutes,
    extract_seasons,
    lenient_int,
    parse_long_date,
)
from reelhouse.functions.text import normalize_code_or_null, tidy_text
from reelhouse.operators.columns import fill_defaults, move_to_end
from reelhouse.operators.rules import (
    Rule,
    quarantine_rows,
    rule_allowed_values,
    rule_in_range,
    rule_required,
    filter_valid_rows,
    with_validation_result,
)
from reelhouse.plans.audience import with_audience
from reelhouse.schema import (
    DEFAULTED_COLUMNS,
    DERIVED_COLUMNS,
    MOVIE,
    PARTITION_COLUMNS,
    TV_SHOW,
    UNKNOWN,
)

EARLIEST_RELEASE_YEAR = 1900

CODE_COLUMNS = ("type", "rating")

# Cleaned copies of two input columns. Quarantine keeps them to show what the parsers received.
HELPER_COLUMNS = {"date_added_raw": "date_added", "duration_raw": "duration"}

_CHECKED_TEXTS = ("show_id", "type", "title", "duration_raw")
_UNCHECKED_TEXTS = (*DEFAULTED_COLUMNS, "date_added_raw")


@cache
def tidied(column: str) -> Column:
    """Return the cleaning expression for a title column or helper column."""
    source = HELPER_COLUMNS.get(column, column)
    return (
        normalize_code_or_null(source) if column in CODE_COLUMNS else tidy_text(source)
    )


def clean_titles(
    raw: DataFrame, columns: Iterable[str] = (*_CHECKED_TEXTS, *_UNCHECKED_TEXTS)
) -> DataFrame:
    """Normalize the text and code columns and add the helper columns."""
    return raw.withColumns({name: tidied(name) for name in columns})


def derive_year_part(release_year: Column | str, date_added: Column | str) -> Column:
    """Return the release year, falling back to the year the title was added."""
    return F.coalesce(release_year, F.year(date_added))


def derive_type_part(title_type: Column | str) -> Column:
    return F.coalesce(title_type, F.lit(UNKNOWN))


@cache
def _parsed_numbers() -> dict[str, Column]:
    return {
        "release_year": lenient_int("release_year"),
        "duration_minutes": extract_minutes("duration_raw"),
        "seasons": extract_seasons("duration_raw"),
    }


def convert_checked_columns(raw: DataFrame) -> DataFrame:
    """Clean and parse the columns that `title_rules` validates (step 1)."""
    return clean_titles(raw, _CHECKED_TEXTS).withColumns(_parsed_numbers())


def convert_other_columns(df: DataFrame) -> DataFrame:
    """Clean the remaining columns, fill defaults and derive the partition columns (step 2)."""
    cleaned = clean_titles(df, _UNCHECKED_TEXTS)
    converted = (
        fill_defaults(cleaned, dict.fromkeys(DEFAULTED_COLUMNS, UNKNOWN))
        .withColumn("date_added", parse_long_date("date_added_raw"))
        .withColumns(
            {
                "year_part": derive_year_part("release_year", "date_added"),
                "type_part": derive_type_part("type"),
            }
        )
    )
    return move_to_end(converted, DERIVED_COLUMNS)


def convert_titles(raw: DataFrame) -> DataFrame:
    """Clean and parse raw rows, fill defaults and derive partition columns, without validating."""
    return convert_other_columns(convert_checked_columns(raw))


def rules_id_and_title() -> tuple[Rule, Rule]:
    return rule_required("MISSING_SHOW_ID", "show_id"), rule_required(
        "MISSING_TITLE", "title"
    )


def rule_title_type() -> Rule:
    return rule_allowed_values("INVALID_TYPE", "type", (MOVIE, TV_SHOW))


def rule_year_range(run_year: int) -> Rule:
    """Build the release year rule. Titles may be listed up to a year before their release."""
    return rule_in_range(
        "INVALID_RELEASE_YEAR", "release_year", EARLIEST_RELEASE_YEAR, run_year + 1
    )


def rule_movie_minutes() -> Rule:
    rule = rule_required("MISSING_DURATION_MINUTES", "duration_minutes")
    return rule.only_when(F.col("type") == MOVIE)


def rule_tv_seasons() -> Rule:
    return rule_required("MISSING_SEASONS", "seasons").only_when(
        F.col("type") == TV_SHOW
    )


@cache
def title_rules(run_year: int) -> tuple[Rule, ...]:
    """Return Silver's validation rules for converted rows, in the order failures are reported."""
    return (
        *rules_id_and_title(),
        rule_title_type(),
        rule_year_range(run_year),
        rule_movie_minutes(),
        rule_tv_seasons(),
    )


def validate_titles(raw: DataFrame, run_year: int, lossless: bool = False) -> DataFrame:
    """Convert all raw rows and add `is_valid` and `validation_error`; see `build_silver`."""
    validated = with_validation_result(
        convert_checked_columns(raw), title_rules(run_year), null_fails=lossless
    )
    return convert_other_columns(validated)


def valid_titles(raw: DataFrame, run_year: int) -> DataFrame:
    """Return the converted rows that pass every rule, for reports that need no audience group."""
    return convert_other_columns(
        filter_valid_rows(convert_checked_columns(raw), title_rules(run_year))
    )


def rejected_titles(raw: DataFrame, run_year: int, lossless: bool = False) -> DataFrame:
    """Return the Quarantine rows; see `build_silver`."""
    converted = convert_checked_columns(raw)
    return convert_other_columns(
        quarantine_rows(converted, title_rules(run_year), lossless)
    )


def rejected_raw_rows(raw: DataFrame, run_year: int) -> DataFrame:
    """Return invalid rows in their raw form, with all failure reasons in `validation_error`."""
    converted = convert_checked_columns(raw.withColumn("_delivered", F.struct("*")))
    rejected = quarantine_rows(converted, title_rules(run_year))
    return rejected.select("_delivered.*", "validation_error")


def drop_helper_columns(df: DataFrame) -> DataFrame:
    return df.drop(*HELPER_COLUMNS)


def to_silver_schema(valid: DataFrame) -> DataFrame:
    """Add the audience group to valid converted rows, drop helpers, put partition columns last."""
    return move_to_end(drop_helper_columns(with_audience(valid)), PARTITION_COLUMNS)


def silver_rows(raw: DataFrame, run_year: int) -> DataFrame:
    """Return the Silver rows; see `build_silver`."""
    return to_silver_schema(valid_titles(raw, run_year))


def build_silver(
    raw: DataFrame, run_year: int, lossless: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into Silver rows and Quarantine rows. Duplicates are kept.

    A row with a null type is never valid, but by default it is dropped from both tables unless it
    also fails another rule. With `lossless` it is quarantined as INVALID_TYPE.
    """
    return silver_rows(raw, run_year), rejected_titles(raw, run_year, lossless)
