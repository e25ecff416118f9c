"""Silver aggregations beyond the four Gold counts. Duplicates are counted unless noted."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.lists import distinct_entries, list_entries
from reelhouse.operators.itemsets import frequent_itemsets
from reelhouse.operators.joins import join_key_aggregates
from reelhouse.operators.materialize import materialize
from reelhouse.operators.ranking import cumulative_histogram, exact_quantiles
from reelhouse.plans.audience import KNOWN_AUDIENCES
from reelhouse.plans.gold import prepare_gold_input
from reelhouse.schema import MOVIE, PARTITION_COLUMNS, TV_SHOW, UNKNOWN

CUBE_DIMENSIONS = (*PARTITION_COLUMNS, "audience_group", "country")


def title_cube(silver: DataFrame) -> DataFrame:
    """Count rows and distinct ids over a cube of year, type, audience group and country.

    `level` is a bitmask of the rolled-up dimensions, from 8 for year down to 1 for country. Nearly
    all ids belong to a single cell and count once at every level, so they are pre-aggregated. Only
    ids that span multiple cells are expanded across the sixteen grouping sets.
    """
    cells = materialize(
        prepare_gold_input(silver).groupBy("show_id", *CUBE_DIMENSIONS).count()
    )
    multi_cell_ids = (
        cells.groupBy("show_id")
        .agg(F.when(F.count("*") > 1, F.col("show_id")).alias("straddler"))
        .filter(F.isnotnull("straddler"))
    )
    preaggregated = (
        join_key_aggregates(cells, multi_cell_ids, "show_id", "left")
        .groupBy(*CUBE_DIMENSIONS, "straddler")
        .agg(
            F.sum("count").alias("rows"),
            F.count_if(F.isnull("straddler")).alias("settled"),
        )
    )
    return (
        preaggregated.cube(*CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.sum("rows").alias("total_titles"),
            (F.sum("settled") + F.count_distinct("straddler")).alias("distinct_titles"),
        )
        .select("level", *CUBE_DIMENSIONS, "total_titles", "distinct_titles")
    )


def genres_by_audience(silver: DataFrame) -> DataFrame:
    """Count rows per type and individual genre, pivoted by audience group."""
    audience = F.trim("audience_group")
    audience_counts = {
        group.lower(): F.count_if(audience == group) for group in KNOWN_AUDIENCES
    }
    row_count = F.count("*")
    return (
        silver.withColumn("genre", F.explode(distinct_entries("listed_in")))
        .groupBy("type", "genre")
        .agg(
            *(count.alias(name) for name, count in audience_counts.items()),
            (row_count - sum(audience_counts.values())).alias("unknown"),
            row_count.alias("total_titles"),
        )
    )


def genre_sets(
    silver: DataFrame, min_support: Fraction = Fraction(5, 10_000)
) -> DataFrame:
    """Return the genre itemsets found in at least `min_support` of the titles, with their lift."""
    genres = silver.select(
        F.col("show_id").alias("basket"),
        F.explode(list_entries("listed_in")).alias("item"),
    )
    return frequent_itemsets(genres, min_support).select(
        F.array_join("items", ", ").alias("genres"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("titles"),
        "lift",
    )


def additions_by_month(silver: DataFrame) -> DataFrame:
    """Return zero-filled monthly additions per type, with running totals and prior-year counts."""
    counts = materialize(
        silver.filter(F.isnotnull("date_added"))
        .groupBy("type", F.trunc("date_added", "month").alias("month_start"))
        .agg(F.count("*").alias("added"))
    )
    months = counts.select(
        F.expr("sequence(min(month_start), max(month_start), INTERVAL 1 MONTH)")
    )
    date_spine = (
        counts.select("type")
        .distinct()
        .withColumn("months", months.scalar())
        .select(
            "type", F.explode("months").alias("month_start"), F.lit(0).alias("added")
        )
    )
    window = Window.partitionBy("type").orderBy("month_start")
    return (
        counts.unionByName(date_spine)
        .groupBy("type", "month_start")
        .agg(F.sum("added").alias("added"))
        .withColumns(
            {
                "running_total": F.sum("added").over(window),
                "added_year_before": F.lag("added", 12).over(window),
            }
        )
    )


def catalog_lag(silver: DataFrame) -> DataFrame:
    """Summarize the lag in years from release to catalog addition, per year added and type."""
    year_added = F.year("date_added")
    lags = silver.select(
        year_added.alias("year_added"),
        "type",
        (year_added.cast("long") - F.col("release_year")).alias("lag"),
    ).filter(F.isnotnull("lag"))
    count, lag = F.col("rows"), F.col("lag")
    return (
        cumulative_histogram(lags, ["year_added", "type"], "lag")
        .groupBy("year_added", "type")
        .agg(
            F.sum(count).alias("total_titles"),
            (F.sum(lag.cast("double") * count) / F.sum(count)).alias("mean_lag"),
            *exact_quantiles(
                "lag", {"median_lag": Fraction(1, 2), "p90_lag": Fraction(9, 10)}
            ),
            (F.sum(F.when(lag <= 1, count).otherwise(0)) / F.sum(count)).alias(
                "fresh_share"
            ),
        )
        .withColumns(
            {name: F.col(name).try_cast("int") for name in ("median_lag", "p90_lag")}
        )
    )


def title_length() -> Column:
    """Return the length in minutes for movies and in seasons for TV shows."""
    title_type = F.col("type")
    return F.when(title_type == MOVIE, F.col("duration_minutes")).when(
        title_type == TV_SHOW, F.col("seasons")
    )


def lengths_by_decade(silver: DataFrame) -> DataFrame:
    """Compute length statistics per type and release decade, with the previous decade's mean."""
    decade = (F.floor(F.col("release_year") / 10) * 10).try_cast("int")
    lengths = silver.select(
        "type", decade.alias("decade"), title_length().alias("length")
    )
    window = Window.partitionBy("type").orderBy("decade")
    is_consecutive = F.lag("decade").over(window) + 10 == F.col("decade")
    return (
        lengths.filter(F.isnotnull("decade") & F.isnotnull("length"))
        .groupBy("type", "decade")
        .agg(
            F.count("*").alias("total_titles"),
            F.avg("length").alias("mean_length"),
            F.stddev_samp("length").alias("stddev_length"),
            F.min("length").alias("min_length"),
            F.max("length").alias("max_length"),
        )
        .withColumn(
            "previous_mean", F.when(is_consecutive, F.lag("mean_length").over(window))
        )
    )


def filter_movies_with_runtime(silver: DataFrame) -> DataFrame:
    return silver.filter((F.col("type") == MOVIE) & F.isnotnull("duration_minutes"))


def find_runtime_outliers(
    silver: DataFrame, iqr_factor: int = 3, min_rows: int = 20
) -> DataFrame:
    """Find movies with runtimes over `iqr_factor` IQRs outside their first genre's quartiles."""
    genre = F.coalesce(F.get(list_entries("listed_in"), 0), F.lit(UNKNOWN))
    movies = filter_movies_with_runtime(silver).select(
        "show_id", genre.alias("genre"), "duration_minutes"
    )
    quartiles = materialize(
        cumulative_histogram(movies, ["genre"], "duration_minutes")
        .filter(F.col("group_rows") >= min_rows)
        .groupBy("genre")
        .agg(
            *exact_quantiles(
                "duration_minutes", {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
            )
        )
    )
    q1 = F.col("q1").cast("long")
    q3 = F.col("q3").cast("long")
    in_range = F.col("duration_minutes").between(
        q1 - iqr_factor * (q3 - q1), q3 + iqr_factor * (q3 - q1)
    )
    return join_key_aggregates(movies, quartiles, "genre").filter(~in_range).distinct()
