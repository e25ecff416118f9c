"""Data quality queries for incoming deliveries and the stored catalog."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.text import tidy_text
from reelhouse.jobs.lake import Lake
from reelhouse.jobs.quarantine import (
    build_quality_gate_report,
    publish_accepted_drops,
    validate_and_store_corrections,
)
from reelhouse.plans import (
    countries,
    duplicates,
    estimates,
    gold,
    profiling,
    quality,
    summaries,
)
from reelhouse.plans.silver import rejected_titles, silver_rows
from reelhouse.queries.inputs import RUN_YEAR, raw_titles, silver_titles
from reelhouse.schema import RECORD_KEY
from reelhouse.sources.datasets import load_table

# Dates on either side of two year boundaries, where the maximum allowed release year changes.
RUN_DATES = (date(2024, 12, 31), date(2025, 1, 1), date(2025, 12, 31), date(2026, 1, 1))


def drop_reconciliation(
    spark: SparkSession, data_folder: str, run_year: int = RUN_YEAR
) -> DataFrame:
    """Reconcile each delivery's raw row count with its published, quarantined and lost rows."""
    return quality.reconcile_deliveries(raw_titles(spark, data_folder), run_year)


def rule_failure_summary(
    spark: SparkSession, data_folder: str, run_year: int = RUN_YEAR
) -> DataFrame:
    """Summarize failures by provider and rule, including how many rows fail only that rule."""
    return quality.rule_failures(raw_titles(spark, data_folder), run_year)


def drop_quality_gate(
    spark: SparkSession,
    data_folder: str,
    max_invalid_percent: int = 20,
    run_year: int = RUN_YEAR,
) -> DataFrame:
    """Publish only deliveries within the invalid-row threshold and report on each delivery."""
    lake = Lake.scratch(spark)
    publish_accepted_drops(
        lake, raw_titles(spark, data_folder), run_year, max_invalid_percent
    )
    return build_quality_gate_report(lake)


def validation_by_run_date(
    spark: SparkSession, data_folder: str, run_dates: Sequence[date | None] = RUN_DATES
) -> DataFrame:
    """Count valid, rejected and lost raw rows for each run date; None means the current date."""
    return quality.outcomes_by_run_date(raw_titles(spark, data_folder), run_dates)


def quarantine_backlog(
    spark: SparkSession, data_folder: str, run_year: int = RUN_YEAR
) -> DataFrame:
    """Track each rejected record until a later valid delivery resolves it."""
    raw_df = raw_titles(spark, data_folder)
    silver_df = silver_titles(spark, data_folder)
    return quality.rejection_backlog(raw_df, silver_df, run_year)


def gold_verification(spark: SparkSession, data_folder: str) -> DataFrame:
    """Recompute totals from Silver and list the groups that do not match the stored Gold totals."""
    gold_df = load_table(spark, data_folder, "gold_summaries")
    return gold.verify_totals(gold_df, silver_titles(spark, data_folder))


def validate_corrections(spark: SparkSession, data_folder: str) -> DataFrame:
    """Validate editorial corrections against the correction rules and quarantine failures."""
    validated_df = validate_and_store_corrections(
        Lake.scratch(spark),
        load_table(spark, data_folder, "title_corrections"),
        silver_titles(spark, data_folder),
        raw_titles(spark, data_folder),
    )
    return validated_df.select("correction_id", "is_valid", "validation_error")


def quarantine_review_sample(
    spark: SparkSession,
    data_folder: str,
    per_reason: int = 20,
    seed: int = 1,
    run_year: int = RUN_YEAR,
) -> DataFrame:
    """Return a reproducible sample of quarantined records, stratified by set of failure reasons."""
    rejected_df = rejected_titles(raw_titles(spark, data_folder), run_year)
    return quality.review_sample(rejected_df, per_reason, seed)


def year_rollover_release(
    spark: SparkSession, data_folder: str, run_year: int = RUN_YEAR
) -> DataFrame:
    """List the rows that become valid when the run year advances by one."""
    newly_valid_df = quality.find_newly_valid_rows(
        raw_titles(spark, data_folder), run_year, run_year + 1
    )
    return newly_valid_df.select(
        *RECORD_KEY,
        "show_id",
        "type",
        "title",
        "release_year",
        "rating",
        "audience_group"
    )


def unmapped_ratings(
    spark: SparkSession, data_folder: str, run_year: int = RUN_YEAR
) -> DataFrame:
    """List ratings missing from the audience lookup."""
    return quality.find_unmapped_ratings(raw_titles(spark, data_folder), run_year)


def conflicting_show_ids(
    spark: SparkSession, data_folder: str, run_year: int = RUN_YEAR
) -> DataFrame:
    """Find IDs assigned to more than one distinct movie or show."""
    return quality.find_conflicting_ids(raw_titles(spark, data_folder), run_year)


def silver_audit(
    spark: SparkSession, data_folder: str, run_year: int = RUN_YEAR
) -> DataFrame:
    """Audit Silver against the invariants its writer is expected to enforce."""
    return quality.audit_silver(silver_titles(spark, data_folder), run_year)


def normalize_long_text(spark: SparkSession, data_folder: str) -> DataFrame:
    """Apply the text cleaning used for titles to full documents and flag those that change."""
    documents = load_table(spark, data_folder, "documents")
    return documents.withColumn("clean_text", tidy_text("text")).select(
        "doc_id",
        "clean_text",
        (~F.col("clean_text").eqNullSafe(F.col("text"))).alias("changed"),
    )


def raw_column_profile(spark: SparkSession, data_folder: str) -> DataFrame:
    """Profile each raw title column: nulls, blanks, distinct values, length and mode."""
    return profiling.profile_text_columns(raw_titles(spark, data_folder))


def approx_hot_values(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find high-frequency raw values that indicate placeholders or cause downstream data skew."""
    return estimates.find_frequent_values(raw_titles(spark, data_folder))


def cleaning_impact(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the values that cleaning modifies or sets to null, per provider and column."""
    return profiling.cleaning_outcomes(raw_titles(spark, data_folder))


def unparsed_value_shapes(spark: SparkSession, data_folder: str) -> DataFrame:
    """Group unparseable dates, years and durations by format pattern."""
    return profiling.summarize_unparsed_formats(raw_titles(spark, data_folder))


def recoverable_dates(spark: SparkSession, data_folder: str) -> DataFrame:
    """List unambiguous date strings that Silver parses as null, with their recovered dates."""
    return profiling.find_recoverable_dates(raw_titles(spark, data_folder))


def unlisted_country_spellings(spark: SparkSession, data_folder: str) -> DataFrame:
    """List country spellings missing from the lookup, each with its closest match."""
    country_names = load_table(spark, data_folder, "country_names")
    return countries.find_unmapped_spellings(
        silver_titles(spark, data_folder), country_names
    )


def catalog_drift(
    spark: SparkSession, data_folder: str, run_year: int = RUN_YEAR
) -> DataFrame:
    """Measure distribution drift between incoming valid titles and the stored catalog."""
    incoming_df = silver_rows(raw_titles(spark, data_folder), run_year)
    return profiling.distribution_drift(silver_titles(spark, data_folder), incoming_df)


def runtime_outliers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Flag movies whose runtime is an outlier for their genre."""
    return summaries.find_runtime_outliers(silver_titles(spark, data_folder))


def duplicate_title_clusters(spark: SparkSession, data_folder: str) -> DataFrame:
    """Cluster IDs that refer to the same movie or show, including all transitive matches."""
    return duplicates.duplicate_clusters(silver_titles(spark, data_folder))


def near_duplicate_titles(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find pairs of IDs whose titles differ only by case or a minor misspelling."""
    return duplicates.near_duplicates(silver_titles(spark, data_folder))
