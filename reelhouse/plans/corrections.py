"""Validate and apply editorial corrections, and repair quarantined rows.

A correction has a `correction_id`, a `show_id`, an `op` (`set` or `delete`) and an `issued_at`
timestamp. A `set` correction also has a `field_name` and its raw `new_value`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import has_content, normalize_code_or_null, tidy_text
from reelhouse.operators.joins import join_key_aggregates
from reelhouse.operators.rules import Rule, rule_allowed_values, with_validation_result
from reelhouse.plans.audience import audience_of
from reelhouse.plans.silver import CODE_COLUMNS, validate_titles, tidied
from reelhouse.schema import DEFAULTED_COLUMNS, DERIVED_COLUMNS, TITLE_COLUMNS, UNKNOWN

SET, DELETE = "set", "delete"
CORRECTABLE_FIELDS = tuple(name for name in TITLE_COLUMNS if name != "show_id")

# Matches a duration shifted into the rating column by a missing field in the provider's export.
_MISPLACED_DURATION_PATTERN = r"\A\d+ ?(?:MIN|SEASONS?)\z"


def correction_rules() -> list[Rule]:
    """Return the correction validation rules. `validate_corrections` adds `is_known_title`."""
    is_set = F.col("op") == SET
    return [
        Rule("MISSING_SHOW_ID", has_content("show_id")),
        rule_allowed_values("INVALID_OP", "op", (SET, DELETE)),
        rule_allowed_values(
            "INVALID_FIELD", "field_name", CORRECTABLE_FIELDS
        ).only_when(is_set),
        Rule("MISSING_VALUE", has_content("new_value")).only_when(is_set),
        Rule("UNKNOWN_TITLE", F.col("is_known_title")).only_when(
            has_content("show_id")
        ),
    ]


def validate_corrections(
    corrections: DataFrame, silver: DataFrame, raw: DataFrame
) -> DataFrame:
    """Deduplicate and validate corrections, adding `is_valid` and `validation_error`.

    A title is known if its ID appears in Silver or in any raw row, valid or not.
    """
    known_ids = silver.select("show_id").union(raw.select(tidied("show_id"))).distinct()
    flagged = join_key_aggregates(
        corrections.distinct(),
        known_ids.withColumn("is_known_title", F.lit(True)),
        "show_id",
        "left",
    )
    return with_validation_result(flagged, correction_rules()).drop("is_known_title")


def edits_per_title(corrections: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Aggregate corrections to one row per ID, with `withdrawn`, `edits` and `fields_set`.

    `edits` is a struct holding the latest `set` correction for each of `fields`, or null if the
    field was never set. A correction's `new_value` may itself be null.
    """
    is_set = (F.col("op") == SET) & F.col("field_name").isin(*fields)
    correction = F.struct("issued_at", "correction_id", "new_value")
    latest_edits = [
        F.max(F.when(is_set & (F.col("field_name") == name), correction))
        for name in fields
    ]
    return (
        corrections.filter(F.isnotnull("show_id") & (is_set | (F.col("op") == DELETE)))
        .groupBy("show_id")
        .agg(
            F.bool_or(F.col("op") == DELETE).alias("withdrawn"),
            F.struct(
                *(edit.alias(name) for name, edit in zip(fields, latest_edits))
            ).alias("edits"),
            F.array_size(F.array_compact(F.array(*latest_edits))).alias("fields_set"),
        )
    )


def build_silver_edits(corrections: DataFrame) -> DataFrame:
    """Build per-title edits for Silver's optional text columns, normalized like raw values."""
    is_code = F.col("field_name").isin(*CODE_COLUMNS)
    cleaned = F.when(is_code, normalize_code_or_null("new_value")).otherwise(
        tidy_text("new_value")
    )
    normalized_corrections = corrections.withColumn(
        "new_value", F.coalesce(cleaned, F.lit(UNKNOWN))
    )
    return edits_per_title(normalized_corrections, DEFAULTED_COLUMNS)


def apply_silver_edits(silver: DataFrame, edits: DataFrame) -> DataFrame:
    """Drop withdrawn titles from Silver and apply the edits from `build_silver_edits`."""
    joined = join_key_aggregates(silver, edits, "show_id", "left").filter(
        "withdrawn IS NOT TRUE"
    )
    audience = F.when(F.isnotnull("edits.rating"), audience_of(F.col("rating")))
    return (
        _apply_edits(joined, DEFAULTED_COLUMNS)
        .withColumn("audience_group", F.coalesce(audience, "audience_group"))
        .drop("withdrawn", "edits", "fields_set")
    )


def quarantine_to_raw(quarantine: DataFrame) -> DataFrame:
    """Convert quarantined rows back to raw rows, keeping their errors in `error_before`.

    The conversion round-trips, so the rows can be repaired without their raw files.
    """
    return quarantine.withColumns(
        {
            "date_added": F.col("date_added_raw"),
            "release_year": F.col("release_year").cast("string"),
            "error_before": F.col("validation_error"),
        }
    ).drop(*DERIVED_COLUMNS)


def has_misplaced_duration() -> Column:
    """Return a predicate for quarantined rows with no duration and a duration-like rating."""
    return F.isnull("duration_raw") & F.col("rating").rlike(
        _MISPLACED_DURATION_PATTERN
    ).eqNullSafe(True)


def repair_misplaced_durations(misaligned_rows: DataFrame, run_year: int) -> DataFrame:
    """Move misplaced durations from `rating` to `duration` and revalidate in lossless mode."""
    repaired = quarantine_to_raw(misaligned_rows).withColumns(
        {"duration": F.col("rating"), "rating": F.lit(UNKNOWN)}
    )
    return validate_titles(repaired, run_year, lossless=True)


def replay_corrections(
    quarantine: DataFrame, corrections: DataFrame, run_year: int
) -> DataFrame:
    """Apply corrections to quarantined rows by ID and revalidate every row in lossless mode.

    `fields_set` counts the replaced fields.
    """
    edits = edits_per_title(corrections, CORRECTABLE_FIELDS).drop("withdrawn")
    joined = join_key_aggregates(
        quarantine_to_raw(quarantine), edits, "show_id", "left"
    )
    corrected = _apply_edits(joined, CORRECTABLE_FIELDS).fillna({"fields_set": 0})
    return validate_titles(corrected.drop("edits"), run_year, lossless=True)


def _apply_edits(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {
            name: F.expr(f"nvl2(edits.`{name}`, edits.`{name}`.new_value, `{name}`)")
            for name in fields
        }
    )
