"""Map maturity ratings to audience groups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.schema import UNKNOWN

UNKNOWN_AUDIENCE = "Unknown"

# The maturity ratings of each audience group.
RATINGS_BY_AUDIENCE = {
    "Kids": ("G", "PG", "TV-Y", "TV-Y7", "TV-G"),
    "Teen": ("PG-13", "TV-PG", "TV-14"),
    "Adult": ("R", "NC-17", "TV-MA"),
    UNKNOWN_AUDIENCE: (UNKNOWN,),
}
KNOWN_AUDIENCES = tuple(
    group for group in RATINGS_BY_AUDIENCE if group != UNKNOWN_AUDIENCE
)
KNOWN_RATINGS = tuple(
    rating for ratings in RATINGS_BY_AUDIENCE.values() for rating in ratings
)


def rating_dimension(spark: SparkSession) -> DataFrame:
    """Build the `(rating, audience_group)` lookup table, broadcast as it has only twelve rows."""
    values_sql = ", ".join(
        f"('{rating}', '{group}')"
        for group, ratings in RATINGS_BY_AUDIENCE.items()
        for rating in ratings
    )
    return F.broadcast(
        spark.sql(f"VALUES {values_sql} AS ratings(rating, audience_group)")
    )


def lookup_audience(df: DataFrame, dimension: DataFrame | None = None) -> DataFrame:
    """Look up `audience_group` by `rating`, leaving it null for unmatched ratings.

    The join makes `rating` the first column. A custom `dimension` must be unique on `rating`.
    """
    if dimension is None:
        dimension = rating_dimension(df.sparkSession)
    return df.drop("audience_group").join(dimension, "rating", "left")


def default_audience(df: DataFrame) -> DataFrame:
    """Fill null `audience_group` values with `UNKNOWN_AUDIENCE`, leaving `rating` unchanged."""
    return df.withColumn(
        "audience_group", F.coalesce("audience_group", F.lit(UNKNOWN_AUDIENCE))
    )


def with_audience(df: DataFrame) -> DataFrame:
    return default_audience(lookup_audience(df))


def audience_of(rating: Column) -> Column:
    """Return the audience lookup as an expression, for use alongside a stored `audience_group`."""
    cases = (
        F.when(rating.isin(*ratings), group)
        for group, ratings in RATINGS_BY_AUDIENCE.items()
    )
    return F.coalesce(*cases, F.lit(UNKNOWN_AUDIENCE))
