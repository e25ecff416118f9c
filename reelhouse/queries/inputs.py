"""Shared input loaders for queries."""

from pyspark.sql import DataFrame, SparkSession

from reelhouse.jobs.lake import Lake
from reelhouse.sources.catalog import register_table
from reelhouse.sources.datasets import load_table, table_path

# Default reference year for release year validation, pinned so query results are reproducible.
RUN_YEAR = 2025


def raw_titles(spark: SparkSession, data_folder: str) -> DataFrame:
    return load_table(spark, data_folder, "raw_titles")


def silver_titles(spark: SparkSession, data_folder: str) -> DataFrame:
    return load_table(spark, data_folder, "silver_titles")


def register_input_table(lake: Lake, data_folder: str, table: str) -> str:
    """Register an input as an external table in the lake's database; return its qualified name."""
    qualified_name = lake.catalog_name(table)
    schema = load_table(lake.spark, data_folder, table).schema
    register_table(lake.spark, qualified_name, table_path(data_folder, table), schema)
    return qualified_name


def lake_with_stored_silver(
    spark: SparkSession, data_folder: str, keep_empty_types: bool = False
) -> Lake:
    """Create a scratch lake with a partitioned Silver table seeded from `silver_titles`."""
    lake = Lake.scratch(spark)
    lake.store_silver(silver_titles(spark, data_folder), keep_empty_types)
    return lake
