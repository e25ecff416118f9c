"""Single-pass approximate aggregations using mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.lists import distinct_entries
from reelhouse.functions.times import utc_day
from reelhouse.operators.materialize import materialize
from reelhouse.plans.gold import filter_partition_keys
from reelhouse.plans.people import ROLES
from reelhouse.plans.silver import tidied
from reelhouse.plans.summaries import filter_movies_with_runtime
from reelhouse.schema import PARTITION_COLUMNS, TITLE_COLUMNS

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
_HLL_BITS = 14
# The quantile sketch's relative rank error is 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Frequent-item sketches are merged in this many groups first, so no task merges them all.
_MERGE_GROUPS = 256


def _estimate_distinct_count(sketch: Column) -> Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketch)), F.lit(0))


def estimate_people_counts(silver: DataFrame) -> DataFrame:
    """Count rows and estimate distinct people by year and type, by type, and overall."""
    credits = filter_partition_keys(silver).select(
        *PARTITION_COLUMNS,
        F.posexplode_outer(distinct_entries(*ROLES)).alias("place", "person"),
    )
    partition_sketches = credits.groupBy(*PARTITION_COLUMNS).agg(
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("rows"),
        F.hll_sketch_agg("person", _HLL_BITS).alias("sketch"),
    )
    return (
        partition_sketches.rollup("type_part", "year_part")
        .agg(
            F.sum("rows").alias("total_titles"),
            _estimate_distinct_count(F.col("sketch")).alias("people"),
        )
        .select(*PARTITION_COLUMNS, "total_titles", "people")
    )


def rolling_distinct_titles(
    raw: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count rows per UTC arrival day and estimate distinct IDs over each trailing window.

    Rows are aggregated into one sketch per day; only the sketches are replicated across windows.
    """
    daily_sketches = materialize(
        raw.groupBy(utc_day("arrived_at").alias("day")).agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(tidied("show_id"), _HLL_BITS).alias("sketch"),
        )
    )
    calendar = daily_sketches.select(
        F.sequence(F.min("day"), F.max("day")).alias("days")
    ).select(F.explode("days").alias("arrival_day"))
    age = F.col("age")
    window_sketches = daily_sketches.withColumn(
        "age", F.explode(F.lit(list(range(max(window_days)))))
    ).withColumn("arrival_day", F.date_add("day", age))
    return (
        calendar.join(window_sketches, "arrival_day", "left")
        .groupBy("arrival_day")
        .agg(
            F.sum(F.when(age == 0, F.col("rows")).otherwise(0)).alias("row_count"),
            *(
                _estimate_distinct_count(F.when(age < days, F.col("sketch"))).alias(
                    f"titles_{days}d"
                )
                for days in window_days
            ),
        )
    )


def runtime_quantiles(
    silver: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Return the movie count and approximate runtime `percentiles` for each genre."""
    quantiles = [percentile / 100 for percentile in percentiles]
    genre_stats = (
        filter_movies_with_runtime(silver)
        .select(
            F.explode(distinct_entries("listed_in")).alias("genre"), "duration_minutes"
        )
        .groupBy("genre")
        .agg(
            F.count("*").alias("movies"),
            F.percentile_approx(
                "duration_minutes", quantiles, _QUANTILE_ACCURACY
            ).alias("minutes"),
        )
    )
    pairs = F.arrays_zip(F.lit(list(percentiles)).alias("percent"), "minutes")
    return genre_stats.select("genre", "movies", F.inline(pairs)).select(
        "genre", "percent", "movies", "minutes"
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str] = TITLE_COLUMNS, min_share: float = 0.01
) -> DataFrame:
    """Return each column's frequent values (heavy hitters) with estimated row counts.

    Includes every value in at least `min_share` of the rows, and none in less than half that share.
    Sketch error is below `0.1 * min_share`, so a threshold of `0.75 * min_share` guarantees both.
    """
    top_k = int(2 / min_share) + 1
    max_tracked = int(27 / min_share)
    sketches = df.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.count("*").alias("_rows"),
        *(
            F.call_function(
                "approx_top_k_accumulate", F.col(name), F.lit(max_tracked)
            ).alias(name)
            for name in columns
        ),
    )
    # Group by a constant so that empty input, which has no sketches to combine, yields no rows.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.sum("_rows").alias("_rows"),
        *(
            F.call_function(
                "approx_top_k_combine", F.col(name), F.lit(max_tracked)
            ).alias(name)
            for name in columns
        ),
    )
    top_values = merged.select(
        "_rows",
        *(
            F.call_function("approx_top_k_estimate", F.col(name), F.lit(top_k)).alias(
                name
            )
            for name in columns
        ),
    )
    return (
        top_values.unpivot("_rows", list(columns), "column_name", "top")
        .select("_rows", "column_name", F.inline("top"))
        .filter(
            F.isnotnull("item") & (F.col("count") >= 0.75 * min_share * F.col("_rows"))
        )
        .select(
            "column_name",
            F.col("item").alias("hot_value"),
            F.col("count").alias("estimated_rows"),
        )
    )
