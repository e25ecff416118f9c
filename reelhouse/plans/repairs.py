"""Reapply the current rules to stored Silver rows whose raw files are no longer available."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.parsing import LONG_DATE_FORMAT
from reelhouse.operators.columns import evaluate_once, fill_defaults, move_to_end
from reelhouse.operators.rules import with_validation_result
from reelhouse.plans.audience import audience_of
from reelhouse.plans.silver import (
    clean_titles,
    derive_type_part,
    derive_year_part,
    tidied,
    title_rules,
)
from reelhouse.schema import (
    DEFAULTED_COLUMNS,
    DERIVED_COLUMNS,
    PARTITION_COLUMNS,
    SILVER_COLUMNS,
    UNKNOWN,
)

KEPT = "kept"
REPAIRED = "repaired"
QUARANTINED = "quarantined"


def repair_rows(silver: DataFrame, run_year: int) -> DataFrame:
    """Reapply cleaning, defaults, partition assignment and validation without dropping rows.

    Values parsed from the raw text are unchanged. `action` marks each row as kept, repaired or
    quarantined, `validation_error` lists any failures, and `_stored_in` is its original partition.
    """
    values = F.struct(*SILVER_COLUMNS)
    snapshot = silver.withColumns(
        {"_stored": values, "_stored_in": F.struct(*PARTITION_COLUMNS)}
    )
    cleaned = clean_titles(snapshot, ("show_id", "type", "title", *DEFAULTED_COLUMNS))
    repaired = fill_defaults(
        cleaned, dict.fromkeys(DEFAULTED_COLUMNS, UNKNOWN)
    ).withColumns(
        {
            "audience_group": audience_of(F.col("rating")),
            "year_part": derive_year_part("release_year", "date_added"),
            "type_part": derive_type_part("type"),
        }
    )
    action = F.when(~F.col("is_valid"), QUARANTINED).when(
        values == F.col("_stored"), KEPT
    )
    validated = with_validation_result(repaired, title_rules(run_year))
    return evaluate_once(validated, "action", action.otherwise(REPAIRED)).drop(
        "_stored", "is_valid"
    )


def to_quarantine_schema(rejected: DataFrame) -> DataFrame:
    """Convert invalid `repair_rows` rows to Quarantine's schema so corrections can release them."""
    helper_columns = {
        "date_added_raw": F.date_format("date_added", LONG_DATE_FORMAT),
        "duration_raw": tidied("duration_raw"),
    }
    quarantine = rejected.withColumns(helper_columns).drop(
        "audience_group", "action", "_stored_in"
    )
    return move_to_end(quarantine, DERIVED_COLUMNS)
