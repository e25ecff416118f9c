"""Profile raw data before validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.parsing import parse_fallback_dates
from reelhouse.functions.text import has_content, normalize_text, text_shape, tidy_text
from reelhouse.operators.columns import unpivot_columns
from reelhouse.plans.silver import CODE_COLUMNS, convert_titles
from reelhouse.schema import DEFAULTED_COLUMNS, RECORD_KEY, TITLE_COLUMNS, UNKNOWN

CLEANED_COLUMNS = ("show_id", "type", "title", *DEFAULTED_COLUMNS)
DRIFT_DIMENSIONS = ("type", "rating", "audience_group", "release_year")


def _sum_where(condition: Column, weight: str = "count") -> Column:
    return F.sum(F.when(condition, F.col(weight)).otherwise(0))


def profile_text_columns(
    df: DataFrame, columns: Sequence[str] = TITLE_COLUMNS
) -> DataFrame:
    """Compute exact null, blank and distinct counts, maximum length and mode for each column."""
    value = F.col("value")
    value_counts = unpivot_columns(df, columns).groupBy("column_name", "value").count()
    # Ensure every column appears in the profile, even if the input is empty.
    placeholders = df.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias("column_name"), F.lit(0).alias("count")
    )
    mode = F.min(
        F.when(value.isNotNull(), F.struct((-F.col("count")).alias("rank"), value))
    )
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            _sum_where(value.isNull()).alias("null_rows"),
            _sum_where(value.isNotNull() & ~has_content(value)).alias("blank_rows"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            mode["value"].alias("top_value"),
            F.coalesce(-mode["rank"], F.lit(0)).alias("top_rows"),
        )
    )


def cleaning_outcomes(raw: DataFrame) -> DataFrame:
    """Count cleaning outcomes (null, emptied, rewritten, unchanged) per provider and column."""
    value, cleaned = F.col("value"), F.col("cleaned")
    is_code = F.col("column_name").isin(*CODE_COLUMNS)
    unpivoted = (
        unpivot_columns(raw, CLEANED_COLUMNS, keep=["provider"])
        .withColumn("cleaned", normalize_text(value))
        .withColumn("cleaned", F.when(is_code, F.upper(cleaned)).otherwise(cleaned))
    )
    return unpivoted.groupBy("provider", "column_name").agg(
        F.count_if(value.isNull()).alias("null_rows"),
        F.count_if(cleaned == "").alias("emptied_rows"),
        F.count_if((cleaned != "") & (cleaned != value)).alias("rewritten_rows"),
        F.count_if((cleaned != "") & (cleaned == value)).alias("unchanged_rows"),
    )


def summarize_unparsed_formats(raw: DataFrame) -> DataFrame:
    """Count the dates, years and durations that fail to parse, grouped by format pattern."""
    converted = convert_titles(
        raw.withColumn("release_year_raw", tidy_text("release_year"))
    )
    parsed = {
        "date_added": F.col("date_added"),
        "release_year": F.col("release_year"),
        "duration": F.coalesce("duration_minutes", "seasons"),
    }
    unparsed = converted.select(
        *(
            F.when(result.isNull(), F.col(f"{name}_raw")).alias(name)
            for name, result in parsed.items()
        )
    )
    return (
        unpivot_columns(unparsed, parsed)
        .filter(F.isnotnull("value"))
        .groupBy("column_name", text_shape("value").alias("shape"))
        .agg(F.count("*").alias("row_count"), F.min("value").alias("example"))
    )


def find_recoverable_dates(raw: DataFrame) -> DataFrame:
    """Return records whose date is left null by Silver but parses with a fallback format."""
    candidates = [
        F.struct(
            F.lit(format_name).alias("date_format"), parsed_date.alias("date_added")
        )
        for format_name, parsed_date in parse_fallback_dates("date_added_raw").items()
    ]
    return (
        raw.select(
            *RECORD_KEY, "provider", tidy_text("date_added").alias("date_added_raw")
        )
        .select("*", F.inline(F.array(*candidates)))
        .filter(F.isnotnull("date_added"))
        .distinct()
    )


def distribution_drift(
    stored: DataFrame, incoming: DataFrame, dimensions: Sequence[str] = DRIFT_DIMENSIONS
) -> DataFrame:
    """Return stored and incoming shares per value, and total variation `distance` per dimension."""

    def prepare_dimensions(df: DataFrame, is_stored: bool) -> DataFrame:
        dimension_values = (
            F.coalesce(F.trim(F.col(name).cast("string")), F.lit(UNKNOWN)).alias(name)
            for name in dimensions
        )
        return df.select(*dimension_values, F.lit(is_stored).alias("is_stored"))

    counts = (
        unpivot_columns(
            prepare_dimensions(stored, True).unionByName(
                prepare_dimensions(incoming, False)
            ),
            dimensions,
            ["is_stored"],
        )
        .groupBy(
            F.col("column_name").alias("dimension"),
            F.col("value").alias("dimension_value"),
        )
        .agg(
            F.count_if("is_stored").alias("stored"),
            F.count_if(~F.col("is_stored")).alias("incoming"),
        )
    )
    dimension_window = Window.partitionBy("dimension")
    shares = (
        F.coalesce(
            F.try_divide(name, F.sum(name).over(dimension_window)), F.lit(0.0)
        ).alias(f"{name}_share")
        for name in ("stored", "incoming")
    )
    abs_diff = F.abs(F.col("stored_share") - F.col("incoming_share"))
    return counts.select("dimension", "dimension_value", *shares).withColumn(
        "distance", F.sum(abs_diff).over(dimension_window) / 2
    )
