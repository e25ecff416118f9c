"""Title version history, catalog diffs and upserts of new deliveries.

The input is Silver rows that still have their delivery metadata columns. The data can be heavily
skewed toward the placeholder id, so nothing here collects or sorts an id's rows in a single task.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.times import WEEK
from reelhouse.operators.columns import conform_to_schema
from reelhouse.operators.joins import join_key_aggregates
from reelhouse.operators.materialize import materialize
from reelhouse.operators.ranking import latest_per_key
from reelhouse.operators.timeline import build_validity_periods
from reelhouse.plans.audience import audience_of
from reelhouse.schema import RECORD_KEY, VERSION_ORDER

# Columns used for change detection, in the order they are reported.
COMPARED_COLUMNS = (
    "cast",
    "country",
    "date_added",
    "description",
    "director",
    "duration_minutes",
    "listed_in",
    "rating",
    "release_year",
    "seasons",
    "title",
    "type",
)


def current_versions(
    versions: DataFrame, order_by: Sequence[str] = VERSION_ORDER
) -> DataFrame:
    """Return the latest row per id, by default ordered by edit time and then by delivery."""
    return latest_per_key(versions, ["show_id"], order_by)


def current_versions_with_counts(versions: DataFrame) -> DataFrame:
    """Return `current_versions` with each id's distinct record count in a `versions` column."""
    counts = versions.groupBy("show_id").agg(
        F.count_distinct(*RECORD_KEY).alias("versions")
    )
    return current_versions(versions).join(counts, "show_id")


def rating_periods(versions: DataFrame) -> DataFrame:
    """Build each title's SCD Type 2 rating history by edit time, so late edits sort correctly."""
    edits = (
        versions.filter(F.isnotnull("updated_at"))
        .groupBy("show_id", "updated_at")
        .agg(F.max_by("rating", F.struct(*RECORD_KEY)).alias("rating"))
    )
    return build_validity_periods(
        materialize(edits), "show_id", "updated_at", "rating"
    ).select(
        "show_id",
        "version",
        "rating",
        audience_of(F.col("rating")).alias("audience_group"),
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def weekly_snapshots(
    versions: DataFrame, start_date: date, num_weeks: int
) -> DataFrame:
    """Count titles by type and audience as of 00:00 UTC on `start_date` and weekly thereafter.

    Rows are first reduced to one per id and arrival week. Each then counts from that week until the
    id's next arrival week, which avoids duplicating the input rows for every snapshot.
    """
    origin = int(datetime.combine(start_date, time(), UTC).timestamp())
    first_week = F.greatest(
        F.floor((F.unix_seconds("arrived_at") - origin) / WEEK) + 1, F.lit(0)
    )
    arrivals = (
        versions.withColumn("week", first_week)
        .filter(F.col("week") < num_weeks)
        .groupBy("show_id", "week")
        .agg(
            F.max(F.struct(*VERSION_ORDER, "type_part", "audience_group")).alias(
                "newest"
            )
        )
    )
    window = Window.partitionBy("show_id").orderBy("week")
    interval_counts = (
        arrivals.select(
            "week",
            F.max("newest").over(window).alias("known"),
            F.lead("week", default=num_weeks).over(window).alias("until"),
        )
        .groupBy("week", "until", "known.type_part", "known.audience_group")
        .count()
    )
    snapshot = F.explode(F.sequence("week", F.col("until") - 1))
    as_of = F.date_add(F.lit(start_date), (F.col("snapshot") * 7).cast("int"))
    return (
        interval_counts.withColumn("snapshot", snapshot)
        .groupBy(as_of.alias("as_of"), "type_part", "audience_group")
        .agg(F.sum("count").alias("total_titles"))
    )


def compare_catalogs(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Classify each id as added, removed, changed or unchanged, and list its changed columns.

    A column has changed if the id's sets of values differ, that is, if some value occurs on only
    one side. The comparison covers only ids present on both sides and groups on 64-bit hashes of
    the values, which avoids shuffling text or collecting sets.
    """

    def hash_columns(df: DataFrame, is_stored: bool) -> DataFrame:
        hashes = F.array(*map(F.xxhash64, COMPARED_COLUMNS))
        return df.select(
            "show_id", F.lit(is_stored).alias("is_stored"), hashes.alias("hashes")
        )

    hashed = materialize(
        hash_columns(stored, True).unionByName(hash_columns(new, False))
    )
    stored_rows = F.col("stored_rows")
    new_rows = F.col("new_rows")
    counts = hashed.groupBy("show_id").agg(
        F.count_if("is_stored").alias("stored_rows"),
        F.count_if(~F.col("is_stored")).alias("new_rows"),
    )
    differences = (
        join_key_aggregates(
            hashed, counts.filter((stored_rows > 0) & (new_rows > 0)), "show_id", "semi"
        )
        .select("show_id", "is_stored", F.posexplode("hashes").alias("place", "hash"))
        .groupBy("show_id", "place", "hash")
        .agg((F.min("is_stored") == F.max("is_stored")).alias("one_sided"))
        .filter("one_sided")
        .groupBy("show_id")
        .agg(F.expr("bit_or(shiftleft(1, place))").alias("differing"))
    )
    status = (
        F.when(stored_rows == 0, "added")
        .when(new_rows == 0, "removed")
        .when(F.isnull("differing"), "unchanged")
        .otherwise("changed")
    )
    changed_columns = [
        F.when(F.bit_get("differing", F.lit(index)) == 1, name)
        for index, name in enumerate(COMPARED_COLUMNS)
    ]
    return counts.join(differences, "show_id", "left").select(
        "show_id",
        status.alias("status"),
        F.nullif(F.concat_ws(",", *changed_columns), F.lit("")).alias(
            "changed_columns"
        ),
        stored_rows,
        new_rows,
    )


def merge_changes(
    stored: DataFrame, versions: DataFrame, order_by: Sequence[str] = VERSION_ORDER
) -> tuple[DataFrame, DataFrame]:
    """Return the rows to delete and insert to upsert deliveries into Silver, in the stored schema.

    Each delivered id's current version replaces all stored rows with that id.
    """
    inserts = materialize(
        conform_to_schema(current_versions(versions, order_by), stored.schema)
    )
    return (
        join_key_aggregates(stored, inserts.select("show_id"), "show_id", "semi"),
        inserts,
    )
