"""Queries that run each refresh step in isolation to inspect its effect on a dataset.

Row-wise steps return every raw record's key with the step's input and output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from reelhouse.functions import parsing, text
from reelhouse.jobs.lake import Lake
from reelhouse.operators import columns, rules
from reelhouse.plans import audience, gold, silver
from reelhouse.queries.inputs import (
    RUN_YEAR,
    lake_with_stored_silver,
    raw_titles,
    register_input_table,
    silver_titles,
)
from reelhouse.schema import DEFAULTED_COLUMNS, RECORD_KEY, SILVER_SCHEMA, UNKNOWN
from reelhouse.sinks.layout import compute_file_statistics


def _preview_transform(
    spark: SparkSession, data_folder: str, input_column: str, **output_columns: Column
) -> DataFrame:
    return raw_titles(spark, data_folder).select(
        *RECORD_KEY,
        input_column,
        *(column.alias(name) for name, column in output_columns.items()),
    )


def _load_checked_columns(spark: SparkSession, data_folder: str) -> DataFrame:
    return silver.convert_checked_columns(raw_titles(spark, data_folder))


def _apply_rules(
    spark: SparkSession,
    data_folder: str,
    validation_rules: Sequence[rules.Rule],
    *detail_columns: str,
) -> DataFrame:
    validated_df = rules.with_validation_result(
        _load_checked_columns(spark, data_folder), validation_rules, null_fails=False
    )
    return validated_df.select(
        *RECORD_KEY, *detail_columns, "is_valid", "validation_error"
    )


def _load_ratings_with_audience(spark: SparkSession, data_folder: str) -> DataFrame:
    valid_df = silver.valid_titles(raw_titles(spark, data_folder), RUN_YEAR)
    return audience.lookup_audience(valid_df.select("rating", *RECORD_KEY))


def _publish_and_read_summary(
    spark: SparkSession, data_folder: str, summary_name: str
) -> DataFrame:
    gold_layer = Lake.scratch(spark).gold
    gold_layer.table(summary_name).replace(
        gold.count_titles(silver_titles(spark, data_folder), summary_name)
    )
    return gold_layer.read_summary(summary_name)


def scan_raw_table(spark: SparkSession, data_folder: str) -> DataFrame:
    """Read the raw table by its registered name."""
    return spark.table(
        register_input_table(Lake.scratch(spark), data_folder, "raw_titles")
    )


def scan_silver_table(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write Silver as a partitioned table and read it by its registered name."""
    return spark.table(lake_with_stored_silver(spark, data_folder).register_silver())


def write_summary_partitioned(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write only the year and type summary, partitioned by year, and read it back."""
    return _publish_and_read_summary(spark, data_folder, "titles_by_year_type")


def write_summary_flat(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write only the country summary, unpartitioned, and read it back."""
    return _publish_and_read_summary(spark, data_folder, "country_summary")


def cap_file_rows(
    spark: SparkSession, data_folder: str, max_rows: int = 1_000
) -> DataFrame:
    """Write Silver titles with at most `max_rows` rows per file and return the file statistics."""
    table = Lake.scratch(spark).table("capped", SILVER_SCHEMA).capped(max_rows)
    table.replace(silver_titles(spark, data_folder))
    return compute_file_statistics(table.read(SILVER_SCHEMA))


def normalize_text(spark: SparkSession, data_folder: str) -> DataFrame:
    """Collapse whitespace, normalize double quotes and trim the descriptions."""
    return _preview_transform(
        spark, data_folder, "description", normalized=text.normalize_text("description")
    )


def normalize_code(spark: SparkSession, data_folder: str) -> DataFrame:
    """Normalize and uppercase the ratings."""
    return _preview_transform(
        spark, data_folder, "rating", normalized=text.normalize_code("rating")
    )


def blank_to_null(spark: SparkSession, data_folder: str) -> DataFrame:
    """Convert `director` values that are empty or contain only spaces to null."""
    return _preview_transform(
        spark, data_folder, "director", present=text.blank_to_null("director")
    )


def parse_long_date(spark: SparkSession, data_folder: str) -> DataFrame:
    """Parse `date_added` as a date."""
    parsed = parsing.parse_long_date(text.tidy_text("date_added"))
    return _preview_transform(spark, data_folder, "date_added", parsed=parsed)


def lenient_int(spark: SparkSession, data_folder: str) -> DataFrame:
    """Parse `release_year` as an integer."""
    return _preview_transform(
        spark, data_folder, "release_year", parsed=parsing.lenient_int("release_year")
    )


def extract_minutes(spark: SparkSession, data_folder: str) -> DataFrame:
    """Extract the runtime in minutes from `duration`."""
    return _preview_transform(
        spark,
        data_folder,
        "duration",
        duration_minutes=parsing.extract_minutes("duration"),
    )


def extract_seasons(spark: SparkSession, data_folder: str) -> DataFrame:
    """Extract the season count from `duration`."""
    return _preview_transform(
        spark, data_folder, "duration", seasons=parsing.extract_seasons("duration")
    )


def clean_titles(spark: SparkSession, data_folder: str) -> DataFrame:
    """Clean all text columns of the raw rows."""
    return silver.clean_titles(raw_titles(spark, data_folder))


def fill_defaults(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fill nulls in the optional columns with UNKNOWN after cleaning."""
    cleaned_df = silver.clean_titles(raw_titles(spark, data_folder)).select(
        *RECORD_KEY, *DEFAULTED_COLUMNS
    )
    return columns.fill_defaults(cleaned_df, dict.fromkeys(DEFAULTED_COLUMNS, UNKNOWN))


def derive_year_part(spark: SparkSession, data_folder: str) -> DataFrame:
    """Derive the year partition value for every raw row, including invalid rows."""
    converted_df = silver.convert_titles(raw_titles(spark, data_folder))
    return converted_df.select(*RECORD_KEY, "release_year", "date_added", "year_part")


def derive_type_part(spark: SparkSession, data_folder: str) -> DataFrame:
    """Derive the type partition value for every raw row, including invalid rows."""
    return _preview_transform(
        spark,
        data_folder,
        "type",
        type_part=silver.derive_type_part(silver.tidied("type")),
    )


def drop_helpers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Convert every raw row and drop the cleaned date and duration helper columns."""
    return silver.drop_helper_columns(
        silver.convert_titles(raw_titles(spark, data_folder))
    )


def rule_required(spark: SparkSession, data_folder: str) -> DataFrame:
    """Validate that each row has an ID and a title."""
    return _apply_rules(
        spark, data_folder, silver.rules_id_and_title(), "show_id", "title"
    )


def rule_allowed_values(spark: SparkSession, data_folder: str) -> DataFrame:
    """Validate each row's type. A null type is neither marked valid nor reported as an error."""
    return _apply_rules(spark, data_folder, [silver.rule_title_type()], "type")


def rule_year_range(
    spark: SparkSession, data_folder: str, run_year: int = RUN_YEAR
) -> DataFrame:
    """Validate that each row's release year is within the allowed range."""
    return _apply_rules(
        spark, data_folder, [silver.rule_year_range(run_year)], "release_year"
    )


def rule_movie_minutes(spark: SparkSession, data_folder: str) -> DataFrame:
    """Validate that each movie has a runtime."""
    return _apply_rules(
        spark, data_folder, [silver.rule_movie_minutes()], "type", "duration_minutes"
    )


def rule_tv_seasons(spark: SparkSession, data_folder: str) -> DataFrame:
    """Validate that each TV show has a season count."""
    return _apply_rules(
        spark, data_folder, [silver.rule_tv_seasons()], "type", "seasons"
    )


def failure_reasons(
    spark: SparkSession, data_folder: str, run_year: int = RUN_YEAR
) -> DataFrame:
    """List the error codes of all validation rules that each row fails."""
    return _apply_rules(spark, data_folder, silver.title_rules(run_year))


def valid_rows(
    spark: SparkSession, data_folder: str, run_year: int = RUN_YEAR
) -> DataFrame:
    """Return the converted rows that pass all validation rules."""
    return silver.valid_titles(raw_titles(spark, data_folder), run_year)


def quarantine_rows(
    spark: SparkSession, data_folder: str, run_year: int = RUN_YEAR
) -> DataFrame:
    """Return the converted rows that fail validation, with their failure reasons."""
    return silver.rejected_titles(raw_titles(spark, data_folder), run_year)


def lookup_audience(spark: SparkSession, data_folder: str) -> DataFrame:
    """Look up each valid row's audience group, returning null for unmapped ratings."""
    return _load_ratings_with_audience(spark, data_folder)


def lookup_audience_with_default(spark: SparkSession, data_folder: str) -> DataFrame:
    """Look up each valid row's audience group, defaulting to Unknown for unmapped ratings."""
    return audience.default_audience(_load_ratings_with_audience(spark, data_folder))


def build_silver(
    spark: SparkSession, data_folder: str, run_year: int = RUN_YEAR
) -> DataFrame:
    """Compute the Silver rows without writing them."""
    return silver.silver_rows(raw_titles(spark, data_folder), run_year)


def project_gold_input(spark: SparkSession, data_folder: str) -> DataFrame:
    """Select only the five Silver columns that Gold requires."""
    return gold.project_gold_input(silver_titles(spark, data_folder))


def trim_dimensions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Trim the text columns that Gold groups by."""
    return columns.trim_dimensions(
        project_gold_input(spark, data_folder), gold.TEXT_DIMENSIONS
    )


def filter_partition_keys(spark: SparkSession, data_folder: str) -> DataFrame:
    """Filter Gold's input to rows that have both the year and type partition keys."""
    return gold.filter_partition_keys(project_gold_input(spark, data_folder))


def rating_summary(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count Silver titles per rating."""
    return gold.count_titles(silver_titles(spark, data_folder), "rating_summary")


def audience_group_summary(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count Silver titles per audience group."""
    return gold.count_titles(
        silver_titles(spark, data_folder), "audience_group_summary"
    )


def country_summary(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count Silver titles per country list, without splitting it into individual countries."""
    return gold.count_titles(silver_titles(spark, data_folder), "country_summary")


def build_gold(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute all four Gold summaries in one pass without writing them."""
    return gold.gold_totals(silver_titles(spark, data_folder))
