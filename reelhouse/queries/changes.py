"""Queries for title version history and updates to a stored lake."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.jobs.change_feed import read_changes
from reelhouse.jobs.exports import export_rejects, read_rejects
from reelhouse.jobs.lake import Lake
from reelhouse.jobs.maintenance import (
    WAS_REPAIRED,
    backfill_years,
    compare_partition_sizes,
    count_rows_per_partition,
    repair_silver,
)
from reelhouse.jobs.merges import (
    apply_corrections,
    upsert_lake,
    upsert_silver,
    upsert_uploads,
)
from reelhouse.jobs.quarantine import release_corrected, release_repaired
from reelhouse.jobs.refresh import refresh_gold, refresh_silver
from reelhouse.jobs.rollback import retract_deliveries, retract_from_lake
from reelhouse.operators.joins import join_key_aggregates
from reelhouse.operators.materialize import materialize
from reelhouse.plans.gold import DIMENSIONS
from reelhouse.plans.quality import find_failing_delivery_ids
from reelhouse.plans.repairs import KEPT, QUARANTINED, REPAIRED
from reelhouse.plans.silver import silver_rows, valid_titles
from reelhouse.plans.versions import (
    compare_catalogs,
    current_versions_with_counts,
    merge_changes,
    rating_periods,
    weekly_snapshots,
)
from reelhouse.queries.files import ADDED_COLUMNS
from reelhouse.queries.inputs import (
    RUN_YEAR,
    lake_with_stored_silver,
    raw_titles,
    register_input_table,
    silver_titles,
)
from reelhouse.schema import RECORD_KEY, SILVER_COLUMNS, SILVER_SCHEMA, VERSION_ORDER
from reelhouse.sources.datasets import load_table
from reelhouse.sources.registry import get_provider_field


def latest_title_versions(
    spark: SparkSession, data_folder: str, run_year: int = RUN_YEAR
) -> DataFrame:
    """Deduplicate deliveries, keeping the latest valid row for each title."""
    versions = silver_rows(raw_titles(spark, data_folder), run_year)
    return current_versions_with_counts(versions).select(
        *SILVER_COLUMNS, *VERSION_ORDER, "versions"
    )


def rating_history(
    spark: SparkSession, data_folder: str, run_year: int = RUN_YEAR
) -> DataFrame:
    """Return each title's rating history as validity intervals."""
    return rating_periods(valid_titles(raw_titles(spark, data_folder), run_year))


def catalog_as_of_weeks(
    spark: SparkSession,
    data_folder: str,
    first_day: date = date(2025, 10, 6),
    weeks: int = 13,
    run_year: int = RUN_YEAR,
) -> DataFrame:
    """Count titles by type and audience as of the start of each week."""
    return weekly_snapshots(
        silver_rows(raw_titles(spark, data_folder), run_year), first_day, weeks
    )


def catalog_diff(
    spark: SparkSession, data_folder: str, run_year: int = RUN_YEAR
) -> DataFrame:
    """Preview which titles a full refresh would add, remove or change."""
    incoming_df = valid_titles(raw_titles(spark, data_folder), run_year)
    return compare_catalogs(silver_titles(spark, data_folder), incoming_df)


def silver_upsert(
    spark: SparkSession, data_folder: str, run_year: int = RUN_YEAR
) -> DataFrame:
    """Upsert deliveries into Silver by ID and return Silver with each row's merge action."""
    lake = lake_with_stored_silver(spark, data_folder, keep_empty_types=True)
    merge_result = upsert_silver(lake, raw_titles(spark, data_folder), run_year)
    return merge_result.label(
        lake.as_delivered(lake.silver.read()).select(*SILVER_COLUMNS)
    )


def silver_rollback(
    spark: SparkSession,
    data_folder: str,
    max_invalid_percent: int = 20,
    run_year: int = RUN_YEAR,
) -> DataFrame:
    """Upsert deliveries, roll back those over the invalid-row threshold, and return Silver."""
    lake = lake_with_stored_silver(spark, data_folder, keep_empty_types=True)
    raw_df = raw_titles(spark, data_folder)
    upsert_silver(lake, raw_df, run_year, keep_history=True)
    failing_delivery_ids = find_failing_delivery_ids(
        raw_df, run_year, max_invalid_percent
    )
    silver_df = retract_deliveries(lake, failing_delivery_ids).label(lake)
    return lake.as_delivered(silver_df).select(*SILVER_COLUMNS, "outcome")


def gold_after_rollback(
    spark: SparkSession,
    data_folder: str,
    max_invalid_percent: int = 20,
    run_year: int = RUN_YEAR,
) -> DataFrame:
    """Roll back upserted deliveries over the invalid-row threshold and return the Gold changes."""
    lake = lake_with_stored_silver(spark, data_folder, keep_empty_types=True)
    raw_df = raw_titles(spark, data_folder)
    upsert_lake(lake, raw_df, run_year, keep_history=True)
    retract_from_lake(
        lake, find_failing_delivery_ids(raw_df, run_year, max_invalid_percent)
    )
    return lake.gold.last_update().withColumnRenamed("added_rows", "restored_rows")


def silver_change_feed(
    spark: SparkSession,
    data_folder: str,
    first_commit: int = 2,
    last_commit: int | None = None,
    max_invalid_percent: int = 20,
    run_year: int = RUN_YEAR,
) -> DataFrame:
    """Return Silver's change feed after an upsert, corrections, a rollback and a second upsert."""
    lake = lake_with_stored_silver(spark, data_folder)
    raw_df = raw_titles(spark, data_folder)
    lake.register_silver()
    upsert_silver(lake, raw_df, run_year, keep_history=True)
    apply_corrections(lake, load_table(spark, data_folder, "title_corrections"))
    retract_deliveries(
        lake, find_failing_delivery_ids(raw_df, run_year, max_invalid_percent)
    )
    upsert_silver(lake, raw_df, run_year, keep_history=True)
    return read_changes(lake.silver, first_commit, last_commit, SILVER_SCHEMA)


def silver_as_of_commit(
    spark: SparkSession, data_folder: str, commit: int = 2, run_year: int = RUN_YEAR
) -> DataFrame:
    """Upsert and correct Silver, then read it by name as of `commit` (by default, the upsert)."""
    lake = lake_with_stored_silver(spark, data_folder, keep_empty_types=True)
    upsert_silver(lake, raw_titles(spark, data_folder), run_year)
    apply_corrections(lake, load_table(spark, data_folder, "title_corrections"))
    return lake.as_delivered(spark.table(lake.serve(lake.silver, commit))).select(
        *SILVER_COLUMNS
    )


def silver_repair(
    spark: SparkSession, data_folder: str, run_year: int = RUN_YEAR
) -> DataFrame:
    """Repair Silver to meet the current validation rules and return the action taken per row."""
    lake = lake_with_stored_silver(spark, data_folder)
    repair_silver(lake, run_year)
    combined_df = lake.silver.read().unionByName(
        lake.quarantine.read(), allowMissingColumns=True
    )
    was_repaired = (
        F.col(WAS_REPAIRED) if WAS_REPAIRED in combined_df.columns else F.lit(False)
    )
    action = F.when(F.isnotnull("validation_error"), QUARANTINED).when(
        was_repaired, REPAIRED
    )
    action = action.otherwise(KEPT).alias("action")
    return combined_df.select(*SILVER_COLUMNS, action, "validation_error")


def provider_reject_export(
    spark: SparkSession, data_folder: str, run_year: int = RUN_YEAR
) -> DataFrame:
    """Export each provider's rejected records to CSV and read them back."""
    lake = Lake.scratch(spark)
    export_rejects(lake, raw_titles(spark, data_folder), run_year)
    return read_rejects(lake)


def silver_schema_evolution(
    spark: SparkSession,
    data_folder: str,
    second_merge_from: datetime = datetime(2025, 11, 15, tzinfo=UTC),
    run_year: int = RUN_YEAR,
) -> DataFrame:
    """Upsert uploads into Silver in two batches, evolving the schema to include new columns."""
    lake = lake_with_stored_silver(spark, data_folder, keep_empty_types=True)
    uploads = load_table(spark, data_folder, "landing_files")
    is_first_batch = F.col("uploaded_at") < second_merge_from
    upsert_uploads(lake, uploads.filter(is_first_batch), run_year)
    merge_result = upsert_uploads(lake, uploads.filter(~is_first_batch), run_year)
    silver_df = lake.as_delivered(spark.table(lake.catalog_name("silver")))
    added_columns = (get_provider_field(silver_df, name) for name in ADDED_COLUMNS)
    return merge_result.label(silver_df.select(*SILVER_COLUMNS, *added_columns))


def gold_incremental_update(
    spark: SparkSession, data_folder: str, run_year: int = RUN_YEAR
) -> DataFrame:
    """Incrementally update Gold from a merge's row changes and return the old and new counts."""
    lake = Lake.scratch(spark)
    refresh_gold(lake, register_input_table(lake, data_folder, "silver_titles"))
    silver_df = silver_titles(spark, data_folder).select("show_id", *DIMENSIONS)
    removed, added = merge_changes(
        silver_df, silver_rows(raw_titles(spark, data_folder), run_year)
    )
    lake.gold.update("merge of raw_titles", removed, added)
    return lake.gold.last_update().drop("removed_rows", "added_rows")


def silver_apply_corrections(spark: SparkSession, data_folder: str) -> DataFrame:
    """Apply editorial corrections and withdrawals to Silver and return the updated table."""
    lake = lake_with_stored_silver(spark, data_folder, keep_empty_types=True)
    correction_counts = apply_corrections(
        lake, load_table(spark, data_folder, "title_corrections")
    )
    silver_df = lake.as_delivered(lake.silver.read())
    return join_key_aggregates(silver_df, correction_counts, "show_id", "left").fillna(
        {"corrected_fields": 0}
    )


def silver_partition_backfill(
    spark: SparkSession,
    data_folder: str,
    first_year: int = 2015,
    last_year: int = 2019,
    run_year: int = RUN_YEAR,
) -> DataFrame:
    """Backfill a range of release years in Silver; return partition row counts before and after."""
    lake = lake_with_stored_silver(spark, data_folder)
    counts_before = materialize(count_rows_per_partition(lake.silver.read()))
    backfill_years(
        lake, raw_titles(spark, data_folder), first_year, last_year, run_year
    )
    return compare_partition_sizes(
        counts_before, count_rows_per_partition(lake.silver.read())
    )


def quarantine_auto_repair(
    spark: SparkSession, data_folder: str, run_year: int = RUN_YEAR
) -> DataFrame:
    """Repair quarantined rows with a duration in the rating column and release those now valid."""
    repaired_df = release_repaired(
        _build_refreshed_lake(spark, data_folder, run_year), run_year
    )
    return _release_report(repaired_df, "duration", "duration_minutes", "seasons")


def quarantine_correction_replay(
    spark: SparkSession, data_folder: str, run_year: int = RUN_YEAR
) -> DataFrame:
    """Apply editorial corrections to quarantined records and release those now valid."""
    corrections = load_table(spark, data_folder, "title_corrections")
    corrected_df = release_corrected(
        _build_refreshed_lake(spark, data_folder, run_year), corrections, run_year
    )
    return _release_report(corrected_df, "fields_set").distinct()


def _build_refreshed_lake(spark: SparkSession, data_folder: str, run_year: int) -> Lake:
    lake = Lake.scratch(spark)
    refresh_silver(
        lake, register_input_table(lake, data_folder, "raw_titles"), run_year
    )
    return lake


def _release_report(validated_df: DataFrame, *detail_columns: str) -> DataFrame:
    return validated_df.select(
        *RECORD_KEY,
        "show_id",
        *detail_columns,
        "error_before",
        F.col("validation_error").alias("error_after"),
        F.col("is_valid").alias("released"),
    )
