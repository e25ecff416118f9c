"""Analytical reports on the title catalog."""

from pyspark.sql import DataFrame, SparkSession

from reelhouse.jobs.lake import Lake
from reelhouse.plans import countries, estimates, people, summaries
from reelhouse.queries.inputs import raw_titles, silver_titles
from reelhouse.sources.datasets import load_table


def _load_country_names(spark: SparkSession, data_folder: str) -> DataFrame:
    return load_table(spark, data_folder, "country_names")


def gold_cube(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count titles for every combination of year, type, audience group and country."""
    return summaries.title_cube(silver_titles(spark, data_folder))


def genre_audience_matrix(spark: SparkSession, data_folder: str) -> DataFrame:
    """Cross-tabulate individual genres against audience groups, for movies and shows."""
    return summaries.genres_by_audience(silver_titles(spark, data_folder))


def frequent_genre_sets(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find frequently co-occurring genres and their lift."""
    return summaries.genre_sets(silver_titles(spark, data_folder))


def monthly_additions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report catalog growth by month."""
    return summaries.additions_by_month(silver_titles(spark, data_folder))


def release_to_catalog_lag(spark: SparkSession, data_folder: str) -> DataFrame:
    """Measure the lag between a title's release and its addition to the catalog."""
    return summaries.catalog_lag(silver_titles(spark, data_folder))


def length_by_decade(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare movie and show durations across release decades."""
    return summaries.lengths_by_decade(silver_titles(spark, data_folder))


def country_region_summary(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count titles per individual country and region."""
    return countries.titles_by_country(
        silver_titles(spark, data_folder), _load_country_names(spark, data_folder)
    )


def coproduction_pairs(spark: SparkSession, data_folder: str) -> DataFrame:
    """Summarize co-productions by country pair."""
    return countries.coproductions(
        silver_titles(spark, data_folder), _load_country_names(spark, data_folder)
    )


def top_cast_by_country(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find the ten most credited cast members per country."""
    return countries.top_cast_per_country(
        silver_titles(spark, data_folder), _load_country_names(spark, data_folder)
    )


def title_credits(spark: SparkSession, data_folder: str) -> DataFrame:
    """Publish the director and cast lists as a table with one row per title, role and person."""
    return Lake.scratch(spark).publish(
        "credits", people.credits(silver_titles(spark, data_folder))
    )


def director_cast_collaborations(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find recurring collaborations between directors and cast members."""
    return people.collaborations(silver_titles(spark, data_folder))


def similar_titles(spark: SparkSession, data_folder: str) -> DataFrame:
    """List the five most similar titles for each title, by director and cast overlap."""
    return people.find_titles_with_shared_people(silver_titles(spark, data_folder))


def cast_network_rank(spark: SparkSession, data_folder: str) -> DataFrame:
    """Rank cast members by centrality in the co-appearance graph."""
    return people.cast_centrality(silver_titles(spark, data_folder))


def approx_people_counts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate the distinct count of credited people per release year and type, and overall."""
    return estimates.estimate_people_counts(silver_titles(spark, data_folder))


def approx_runtime_quantiles(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute approximate movie runtime quantiles per genre."""
    return estimates.runtime_quantiles(silver_titles(spark, data_folder))


def approx_rolling_distinct_titles(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate distinct titles delivered per day and over rolling 7-day and 30-day windows."""
    return estimates.rolling_distinct_titles(raw_titles(spark, data_folder))
