"""Detect duplicate titles listed under different IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import digest
from reelhouse.operators.edit_distance import edit_distance_self_join
from reelhouse.operators.graph import connected_components, link_by_shared_key
from reelhouse.operators.joins import join_key_aggregates
from reelhouse.operators.materialize import materialize
from reelhouse.operators.parallelism import tiled_join
from reelhouse.schema import UNKNOWN

_EDITION_COLUMNS = ("type", "release_year")


def _match_key(condition: Column, *columns: Column | str) -> Column:
    """Return a hash of `columns` where `condition` is true, and null otherwise."""
    return F.when(condition, digest(F.to_json(F.struct(*columns))))


def duplicate_clusters(silver: DataFrame) -> DataFrame:
    """Cluster duplicates with connected components, returning each ID's cluster and its size.

    Two rows match if they share a type, release year and lowercased title, or a director and
    description. `cluster_id` is the smallest ID in the cluster.
    """
    title_key = _match_key(
        F.isnotnull("type") & F.isnotnull("release_year") & F.isnotnull("title"),
        *_EDITION_COLUMNS,
        F.lower("title"),
    )
    description_key = _match_key(
        (F.col("director") != UNKNOWN) & (F.col("description") != UNKNOWN),
        "director",
        "description",
    )
    match_keys = materialize(
        silver.select(
            "show_id", F.explode(F.array(title_key, description_key)).alias("key")
        ).filter(F.isnotnull("key"))
    )
    components = connected_components(
        link_by_shared_key(match_keys, "show_id", "key")
    ).toDF("show_id", "cluster_id")
    sizes = components.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    assignments = (
        silver.select("show_id")
        .distinct()
        .join(components, "show_id", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "show_id"))
    )
    return join_key_aggregates(assignments, sizes, "cluster_id", "left").fillna(
        {"cluster_size": 1}
    )


def near_duplicates(silver: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return all ID pairs with the same type and year and titles within `max_distance` edits.

    Titles are lowercased and deduplicated before comparison; IDs are joined back only for matches.
    """
    listings = materialize(
        silver.select(*_EDITION_COLUMNS, F.lower("title").alias("text"), "show_id")
        .dropna()
        .distinct()
    )
    titles = materialize(listings.groupBy(*_EDITION_COLUMNS, "text").count())
    exact_matches = titles.filter(F.col("count") > 1).select(
        *_EDITION_COLUMNS,
        F.col("text").alias("text_a"),
        F.col("text").alias("text_b"),
        F.lit(0).alias("distance"),
    )
    pairs = edit_distance_self_join(
        titles, _EDITION_COLUMNS, "text", max_distance
    ).unionByName(exact_matches)
    ids_a, ids_b = (
        listings.withColumnsRenamed({"text": f"text_{side}", "show_id": f"id_{side}"})
        for side in "ab"
    )
    pairs = tiled_join(
        pairs.join(ids_a, [*_EDITION_COLUMNS, "text_a"]),
        ids_b,
        [*_EDITION_COLUMNS, "text_b"],
    )
    return (
        pairs.filter(F.col("id_a") != F.col("id_b"))
        .groupBy(
            F.least("id_a", "id_b").alias("show_id_a"),
            F.greatest("id_a", "id_b").alias("show_id_b"),
        )
        .agg(F.min("distance").alias("distance"))
    )
