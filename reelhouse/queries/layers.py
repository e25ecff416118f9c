"""Queries that build and serve the lake's layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.jobs.lake import Lake
from reelhouse.jobs.maintenance import count_rows_per_partition
from reelhouse.jobs.refresh import refresh_gold, refresh_lake, refresh_silver
from reelhouse.plans.silver import rejected_titles, valid_titles
from reelhouse.queries.inputs import (
    RUN_YEAR,
    lake_with_stored_silver,
    raw_titles,
    register_input_table,
)
from reelhouse.schema import MOVIE, PARTITION_COLUMNS, RECORD_KEY
from reelhouse.sinks.layout import compute_file_statistics, rebalance_output_files
from reelhouse.sources.datasets import load_table
from reelhouse.sources.landing import get_current_files
from reelhouse.storage import WorkFolder


def titles_by_year_type(
    spark: SparkSession, data_folder: str, run_year: int = RUN_YEAR
) -> DataFrame:
    """Count the valid raw titles per release year and type, without writing a lake."""
    valid_df = valid_titles(raw_titles(spark, data_folder), run_year)
    group_keys = (
        F.col("release_year").alias("year_part"),
        F.col("type").alias("type_part"),
    )
    return valid_df.groupBy(*group_keys).agg(F.count("*").alias("total_titles"))


def silver_refresh(
    spark: SparkSession, data_folder: str, run_year: int = RUN_YEAR
) -> DataFrame:
    """Publish Silver and Quarantine from the raw table, and return Silver."""
    lake = Lake.scratch(spark)
    refresh_silver(
        lake, register_input_table(lake, data_folder, "raw_titles"), run_year
    )
    return lake.silver.read()


def quarantine_refresh(
    spark: SparkSession, data_folder: str, run_year: int = RUN_YEAR
) -> DataFrame:
    """Publish raw rows that fail validation to Quarantine, with their failure reasons."""
    rejected_df = rejected_titles(raw_titles(spark, data_folder), run_year)
    return Lake.scratch(spark).publish(
        "quarantine", rebalance_output_files(rejected_df)
    )


def quarantine_even_files(
    spark: SparkSession, data_folder: str, num_files: int = 10, run_year: int = RUN_YEAR
) -> DataFrame:
    """Publish Quarantine as evenly sized files and return the file statistics."""
    rejected_df = rejected_titles(raw_titles(spark, data_folder), run_year)
    quarantine_df = Lake.scratch(spark).publish(
        "quarantine", rebalance_output_files(rejected_df, num_files)
    )
    return compute_file_statistics(quarantine_df).withColumnRenamed(
        "row_count", "total_rows"
    )


def lossless_validation(
    spark: SparkSession, data_folder: str, run_year: int = RUN_YEAR
) -> DataFrame:
    """Publish every raw row to either Silver or Quarantine and return its validation result."""
    lake = Lake.scratch(spark)
    refresh_silver(
        lake,
        register_input_table(lake, data_folder, "raw_titles"),
        run_year,
        lossless=True,
    )
    combined_df = lake.silver.read().unionByName(
        lake.quarantine.read(), allowMissingColumns=True
    )
    return combined_df.select(
        *RECORD_KEY,
        "show_id",
        F.isnull("validation_error").alias("is_valid"),
        "validation_error"
    )


def gold_refresh(spark: SparkSession, data_folder: str) -> DataFrame:
    """Publish the four Gold summaries of the Silver table."""
    lake = Lake.scratch(spark)
    refresh_gold(lake, register_input_table(lake, data_folder, "silver_titles"))
    return lake.gold.read()


def lake_full_refresh(
    spark: SparkSession, data_folder: str, run_year: int = RUN_YEAR
) -> DataFrame:
    """Run a full lake refresh from the current raw files and return Gold."""
    current_files = get_current_files(load_table(spark, data_folder, "landing_files"))
    return refresh_lake(
        spark, current_files, WorkFolder(spark, "lake").path, run_year
    ).gold.read()


def silver_partition_discovery(spark: SparkSession, data_folder: str) -> DataFrame:
    """Register a partitioned Silver directory and count the rows in each discovered partition."""
    lake = lake_with_stored_silver(spark, data_folder)
    return count_rows_per_partition(spark.table(lake.register_silver()))


def silver_partition_read(
    spark: SparkSession,
    data_folder: str,
    first_year: int = 2020,
    last_year: int = 2024,
    title_type: str = MOVIE,
) -> DataFrame:
    """Read a year range and title type from the registered Silver table using partition pruning."""
    silver_df = spark.table(
        lake_with_stored_silver(spark, data_folder).register_silver()
    )
    year_part, type_part = map(F.col, PARTITION_COLUMNS)
    return silver_df.filter(
        year_part.between(first_year, last_year) & (type_part == title_type)
    )
