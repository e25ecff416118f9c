"""Quarantine rejected rows and release them to Silver once they pass validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.jobs.decisions import apply_decisions
from reelhouse.jobs.lake import Lake
from reelhouse.jobs.refresh import publish_with_markers
from reelhouse.operators.columns import conform_to_schema, quoted
from reelhouse.operators.joins import join_key_aggregates
from reelhouse.operators.materialize import (
    materialize,
    materialize_with_metric,
    materialized,
)
from reelhouse.operators.rules import REASON_SEPARATOR
from reelhouse.plans.corrections import (
    has_misplaced_duration,
    validate_corrections,
    repair_misplaced_durations,
    replay_corrections,
)
from reelhouse.plans.quality import flag_rejected_deliveries
from reelhouse.plans.silver import to_silver_schema, validate_titles
from reelhouse.schema import DEFAULTED_COLUMNS, RECORD_KEY, TITLE_COLUMNS

# Validation error assigned to every row of a delivery that fails the quality gate.
REJECTED_DROP = "REJECTED_DROP"

_NON_CORRECTABLE_COLUMNS = tuple(
    name for name in TITLE_COLUMNS if name not in DEFAULTED_COLUMNS
)


def publish_accepted_drops(
    lake: Lake, raw_df: DataFrame, run_year: int, max_invalid_percent: int = 20
) -> None:
    """Overwrite Silver with the valid records from deliveries within `max_invalid_percent`.

    All other records go to Quarantine. Redelivered records are deduplicated by record key.
    """
    deduplicated_df = raw_df.dropDuplicates(list(RECORD_KEY))
    with materialized(
        validate_titles(deduplicated_df, run_year, lossless=True)
    ) as validated_df:
        rejection_flags_df = materialize(
            flag_rejected_deliveries(validated_df, max_invalid_percent)
        )
        validation_error = F.concat_ws(
            REASON_SEPARATOR,
            "validation_error",
            F.when(F.col("rejected"), REJECTED_DROP),
        )
        flagged_df = (
            join_key_aggregates(validated_df, rejection_flags_df, "drop_id", "left")
            .withColumn("validation_error", validation_error)
            .drop("rejected", "is_valid")
        )
        is_accepted = F.col("validation_error") == ""
        accepted_df = to_silver_schema(
            flagged_df.filter(is_accepted).drop("validation_error")
        )
        publish_with_markers(lake, accepted_df, flagged_df.filter(~is_accepted))


def build_quality_gate_report(lake: Lake) -> DataFrame:
    """Summarize the `publish_accepted_drops` results per delivery from the stored tables."""
    validation_error = F.col("validation_error")
    df = lake.quarantine.read().select("drop_id", validation_error)
    df = df.unionByName(lake.silver.read().select("drop_id"), allowMissingColumns=True)
    return df.groupBy("drop_id").agg(
        F.count("*").alias("total_rows"),
        F.count_if(validation_error != REJECTED_DROP).alias("invalid_rows"),
        (F.count_if(validation_error.endswith(REJECTED_DROP)) == 0).alias("accepted"),
        F.count_if(validation_error.isNull()).alias("published_rows"),
        F.count(validation_error).alias("held_rows"),
    )


def validate_and_store_corrections(
    lake: Lake, corrections_df: DataFrame, silver_df: DataFrame, raw_df: DataFrame
) -> DataFrame:
    """Store valid corrections, quarantine invalid ones, and return both with validation results."""
    with materialized(
        validate_corrections(corrections_df, silver_df, raw_df)
    ) as validated_df:
        invalid_df = lake.publish(
            "corrections_quarantine", validated_df.filter("NOT is_valid")
        )
        return lake.publish("corrections", validated_df.filter("is_valid")).unionByName(
            invalid_df
        )


def release_repaired(lake: Lake, run_year: int) -> DataFrame:
    """Repair quarantined rows with a duration in the rating column, and release the valid ones.

    Returns the repaired rows, with `error_before`, `validation_error` and `is_valid`.
    """
    candidates_df, skipped_df = _split_quarantine(lake, has_misplaced_duration())
    repaired_df, repaired_count = materialize_with_metric(
        repair_misplaced_durations(candidates_df, run_year), F.count("*")
    )
    if repaired_count:
        _release_valid_rows(lake, repaired_df, skipped_df)
    return repaired_df


def release_corrected(
    lake: Lake, corrections_df: DataFrame, run_year: int
) -> DataFrame:
    """Apply editorial corrections to quarantined rows, and release the valid ones.

    Returns all revalidated rows, corrected or not, with `fields_set`,
    `error_before`, `validation_error` and `is_valid`.
    """
    candidates_df, skipped_df = _split_quarantine(lake, F.lit(True))
    row_hash = _row_hash(candidates_df.columns)
    revalidated_df, changed_count = materialize_with_metric(
        replay_corrections(
            candidates_df.withColumn("_stored", row_hash), corrections_df, run_year
        ),
        F.count_if(row_hash != F.col("_stored")),
    )
    if changed_count:
        _release_valid_rows(lake, revalidated_df, skipped_df)
    return revalidated_df.drop("_stored")


def _split_quarantine(lake: Lake, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """Split Quarantine into rows matching `predicate` and the rest. Rejected deliveries never match."""
    lake.quarantine.finish_interrupted_change()
    quarantine_df = lake.quarantine.read()
    is_candidate = predicate & ~F.col("validation_error").endswith(REJECTED_DROP)
    return quarantine_df.filter(is_candidate), quarantine_df.filter(~is_candidate)


def _row_hash(columns: list[str]) -> Column:
    return F.xxhash64(F.to_json(F.struct(*map(quoted, columns))))


def _release_valid_rows(
    lake: Lake, validated_df: DataFrame, skipped_df: DataFrame
) -> None:
    """Move valid rows to Silver, and rewrite Quarantine with the invalid and skipped rows.

    Silver is written first, and only missing rows are appended, so retrying after a failure
    between the two writes neither loses nor duplicates rows.
    """
    released_df = conform_to_schema(
        validated_df.filter("is_valid"), skipped_df.schema
    ).drop("validation_error")
    lake.ready_silver_for_change()
    released_df = apply_decisions(lake, to_silver_schema(released_df))
    # Rows quarantined by a Silver repair have no record key, so match on column values too.
    dedup_key = [
        name
        for name in (*RECORD_KEY, *_NON_CORRECTABLE_COLUMNS)
        if name in released_df.columns
    ]
    lake.silver.append_missing(released_df, dedup_key)
    invalid_df = conform_to_schema(
        validated_df.filter("NOT is_valid"), skipped_df.schema
    )
    lake.quarantine.replace(skipped_df.unionByName(invalid_df))
