"""Per-country summaries, with co-productions split and country names standardized.

`country_lookup` maps each unique `spelling` to a canonical `country` and a `region_name`. Joins
with it use no broadcast hint; Spark broadcasts it automatically based on its size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.lists import distinct_entries
from reelhouse.operators.edit_distance import edit_distance_self_join
from reelhouse.operators.graph import member_pairs
from reelhouse.operators.joins import join_key_aggregates
from reelhouse.operators.materialize import materialize
from reelhouse.operators.ranking import top_per_group
from reelhouse.schema import UNKNOWN

UNKNOWN_REGION = "Unknown"


def split_countries(df: DataFrame, country_lookup: DataFrame) -> DataFrame:
    """Explode `country` into one row per entry, with its canonical name and `region_name`.

    Unmapped spellings are kept as separate countries. Rows with no entries get a null country.
    """
    exploded = df.withColumn("spelling", F.explode_outer(distinct_entries("country")))
    return (
        exploded.drop("country")
        .join(
            country_lookup.select("spelling", "country", "region_name"),
            "spelling",
            "left",
        )
        .withColumns(
            {
                "country": F.coalesce("country", "spelling"),
                "region_name": F.coalesce("region_name", F.lit(UNKNOWN_REGION)),
            }
        )
        .drop("spelling")
    )


def find_unmapped_spellings(
    silver: DataFrame, country_lookup: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return spellings missing from the lookup, with row counts and the closest known country.

    Fuzzy matching is case-insensitive. The suggestion is null if no known spelling is within
    `max_distance` edits. Ties go to the country that sorts first.
    """
    unmapped = materialize(
        silver.select(F.explode(distinct_entries("country")).alias("spelling"))
        .groupBy("spelling")
        .agg(F.count("*").alias("row_count"))
        .join(country_lookup, "spelling", "anti")
        .withColumn("text", F.lower("spelling"))
    )
    mapped = country_lookup.select(F.lower("spelling").alias("listed"), "country")
    spellings = materialize(
        unmapped.select("text").union(mapped.select("listed")).distinct()
    )
    pairs = edit_distance_self_join(spellings, [], "text", max_distance).selectExpr(
        "stack(2, text_a, text_b, text_b, text_a) AS (text, listed)", "distance"
    )
    closest_matches = (
        pairs.unionByName(
            spellings.selectExpr("text", "text AS listed", "0 AS distance")
        )
        .join(mapped, "listed")
        .groupBy("text")
        .agg(F.min(F.struct("distance", "country")).alias("closest"))
    )
    return join_key_aggregates(unmapped, closest_matches, "text", "left").selectExpr(
        "spelling",
        "row_count",
        "closest.country AS suggested_country",
        "closest.distance",
    )


def titles_by_country(silver: DataFrame, country_lookup: DataFrame) -> DataFrame:
    """Return each country's row count, count apportioned among co-producers, and regional share."""
    # There are far fewer distinct country lists than rows, so aggregate before exploding.
    list_counts = (
        silver.groupBy("country").count().withColumn("listed_as", F.col("country"))
    )
    country_counts = (
        split_countries(list_counts, country_lookup)
        .withColumn("country", F.coalesce("country", F.lit(UNKNOWN)))
        .distinct()
        .withColumn("sharers", F.count("*").over(Window.partitionBy("listed_as")))
    )
    weighted = F.col("weighted_titles")
    return (
        country_counts.groupBy("country", "region_name")
        .agg(
            F.sum("count").alias("total_titles"),
            F.sum(F.col("count") / F.col("sharers")).alias("weighted_titles"),
        )
        .withColumn(
            "share_of_region",
            weighted / F.sum(weighted).over(Window.partitionBy("region_name")),
        )
    )


def coproductions(silver: DataFrame, country_lookup: DataFrame) -> DataFrame:
    """Return the shared title count and Jaccard similarity for each pair of co-producers."""
    # Set size is bounded by the number of countries. Group identical sets to pair each only once.
    country_sets = materialize(
        split_countries(silver.select("show_id", "country"), country_lookup)
        .groupBy("show_id")
        .agg(F.sort_array(F.collect_set("country")).alias("members"))
        .groupBy("members")
        .count()
    )
    totals = (
        country_sets.select(F.explode("members").alias("country"), "count")
        .groupBy("country")
        .agg(F.sum("count").alias("titles"))
    )
    pairs = (
        member_pairs(country_sets)
        .filter(F.col("node") < F.col("partner"))
        .groupBy(F.col("node").alias("country_a"), F.col("partner").alias("country_b"))
        .agg(F.sum("count").alias("shared_titles"))
    )
    for side in "ab":
        pairs = join_key_aggregates(
            pairs, totals.toDF(f"country_{side}", f"titles_{side}"), f"country_{side}"
        )
    shared = F.col("shared_titles")
    jaccard = shared / (F.col("titles_a") + F.col("titles_b") - shared)
    return pairs.select("country_a", "country_b", shared, jaccard.alias("overlap"))


def top_cast_per_country(
    silver: DataFrame, country_lookup: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` cast members per country, ranked by distinct title count."""
    credits = (
        split_countries(silver.select("show_id", "country", "cast"), country_lookup)
        .filter(F.isnotnull("country"))
        .select(
            "country", F.explode(distinct_entries("cast")).alias("person"), "show_id"
        )
    )
    title_counts = credits.groupBy("country", "person").agg(
        F.count_distinct("show_id").alias("titles")
    )
    top_cast = top_per_group(
        title_counts, ["country"], [F.desc("titles"), "person"], top_n
    )
    return top_cast.select("country", "place", "person", "titles")
