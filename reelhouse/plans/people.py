"""Cast and director credits and collaborations. Rows sharing a `show_id` count as one title."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.lists import distinct_entries, list_entries
from reelhouse.operators.columns import unpivot_columns
from reelhouse.operators.graph import clique_pagerank, member_pairs
from reelhouse.operators.joins import join_key_aggregates
from reelhouse.operators.materialize import materialize
from reelhouse.operators.parallelism import get_shuffle_partitions
from reelhouse.operators.set_overlap import most_similar_sets

ROLES = ("director", "cast")


def credits(silver: DataFrame) -> DataFrame:
    """Return one row per title, role and person, with their best `billing` and title count."""
    exploded = unpivot_columns(silver, ROLES, ["show_id"]).select(
        "show_id",
        F.col("column_name").alias("role"),
        F.posexplode(list_entries("value")).alias("place", "person"),
    )
    distinct_credits = materialize(
        exploded.groupBy("show_id", "role", "person").agg(
            (F.min("place") + 1).alias("billing")
        )
    )
    title_counts = distinct_credits.groupBy("person").agg(
        F.count_distinct("show_id").alias("person_titles")
    )
    return join_key_aggregates(distinct_credits, title_counts, "person")


def collaborations(silver: DataFrame, min_titles: int = 3) -> DataFrame:
    """Return director and cast member pairs that share at least `min_titles` titles.

    Directors with too few titles are filtered out before pairing. The remaining rows are
    repartitioned round-robin to avoid skew from long cast lists and prolific directors, regardless
    of the input partitioning.
    """
    director_credits = silver.select(
        "show_id",
        "release_year",
        "cast",
        F.explode(distinct_entries("director")).alias("director"),
    )
    eligible_directors = (
        director_credits.groupBy("director")
        .agg(F.count_distinct("show_id").alias("directed"))
        .filter(F.col("directed") >= min_titles)
    )
    return (
        join_key_aggregates(director_credits, eligible_directors, "director")
        .repartition(get_shuffle_partitions(silver))
        .withColumn("cast_member", F.explode(distinct_entries("cast")))
        .filter(F.col("director") != F.col("cast_member"))
        .groupBy("director", "cast_member", "directed")
        .agg(
            F.count_distinct("show_id").alias("titles"),
            F.min("release_year").alias("first_year"),
            F.max("release_year").alias("last_year"),
        )
        .filter(F.col("titles") >= min_titles)
        .withColumn("director_share", F.col("titles") / F.col("directed"))
        .drop("directed")
    )


def find_titles_with_shared_people(silver: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each title's `top_n` most similar titles by credits, sharing at least two people."""
    people = silver.select(
        F.col("show_id").alias("item"),
        F.explode(list_entries(F.concat_ws(",", *ROLES))).alias("member"),
    )
    return most_similar_sets(materialize(people.distinct()), top_n).toDF(
        "show_id", "place", "similar_show_id", "shared_people", "similarity"
    )


def cast_centrality(silver: DataFrame) -> DataFrame:
    """Return each cast member's degree (`partners`) and PageRank `score` in the co-star graph.

    Each edge is weighted by the number of titles that have both people in the same cast list.
    """
    cliques = materialize(_cast_cliques(silver))
    return clique_pagerank(cliques, with_partners=True).withColumnRenamed(
        "node", "person"
    )


def _cast_cliques(silver: DataFrame) -> DataFrame:
    """Build weighted cliques from cast lists, counting each title once per pair of people.

    Titles with multiple distinct cast lists are expanded into distinct pairs, to avoid
    double-counting pairs that appear in more than one list.
    """
    casts = materialize(
        silver.select(
            "show_id", F.sort_array(distinct_entries("cast")).alias("members")
        )
        .filter(F.size("members") > 1)
        .distinct()
    )
    multi_cast_ids = materialize(
        casts.groupBy("show_id").count().filter(F.col("count") > 1).drop("count")
    )
    pairs = (
        member_pairs(join_key_aggregates(casts, multi_cast_ids, "show_id", "semi"))
        .filter(F.col("node") < F.col("partner"))
        .select("show_id", F.array("node", "partner").alias("members"))
        .distinct()
    )
    single_casts = join_key_aggregates(casts, multi_cast_ids, "show_id", "anti")
    return (
        single_casts.unionByName(pairs)
        .groupBy("members")
        .agg(F.count("*").alias("weight"))
    )
