"""Aggregate Silver row counts into the four Gold summaries.

The summaries are combined in a single totals table. Its `summary` column identifies the summary
each row belongs to; dimensions that a summary does not group by are null.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.columns import trim_dimensions
from reelhouse.schema import PARTITION_COLUMNS

# Maps each summary's table name to its grouping columns.
SUMMARIES = {
    "titles_by_year_type": PARTITION_COLUMNS,
    "rating_summary": ("rating",),
    "audience_group_summary": ("audience_group",),
    "country_summary": ("country",),
}
TEXT_DIMENSIONS = ("rating", "audience_group", "country")
DIMENSIONS = (*PARTITION_COLUMNS, *TEXT_DIMENSIONS)
TOTALS_KEY = ("summary", *DIMENSIONS)


def project_gold_input(silver: DataFrame) -> DataFrame:
    return silver.select(*DIMENSIONS)


def filter_partition_keys(df: DataFrame) -> DataFrame:
    """Keep rows whose year and type partition keys are both non-null."""
    return df.filter(F.isnotnull("year_part") & F.isnotnull("type_part"))


def prepare_gold_input(silver: DataFrame) -> DataFrame:
    """Drop Silver rows with a null partition key and trim the text dimensions."""
    return trim_dimensions(filter_partition_keys(silver), TEXT_DIMENSIONS)


def count_titles(silver: DataFrame, summary: str) -> DataFrame:
    """Compute a single summary, without deduplicating rows or splitting country lists."""
    gold_input = prepare_gold_input(project_gold_input(silver))
    return gold_input.groupBy(*SUMMARIES[summary]).agg(
        F.count("*").alias("total_titles")
    )


def gold_totals(silver: DataFrame, weight: Column | None = None) -> DataFrame:
    """Compute all four summaries in one scan and one shuffle, summing `weight` (default 1)."""
    gold_input = prepare_gold_input(silver).select(
        *DIMENSIONS, (F.lit(1) if weight is None else weight).alias("_weight")
    )
    summary = F.coalesce(
        *(F.when(F.grouping(keys[0]) == 0, name) for name, keys in SUMMARIES.items())
    )
    return (
        gold_input.groupingSets(
            [list(keys) for keys in SUMMARIES.values()], *DIMENSIONS
        )
        .agg(summary.alias("summary"), F.sum("_weight").alias("total_titles"))
        .select(*TOTALS_KEY, "total_titles")
    )


def split_totals(totals: DataFrame) -> dict[str, DataFrame]:
    """Split the totals into one DataFrame per summary, each with only its own columns."""
    return {
        name: totals.filter(F.col("summary") == name).select(*keys, "total_titles")
        for name, keys in SUMMARIES.items()
    }


def combine_summaries(summaries: dict[str, DataFrame]) -> DataFrame:
    """Union the summaries into a single totals table. This is the inverse of `split_totals`."""
    labelled = (df.withColumn("summary", F.lit(name)) for name, df in summaries.items())
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled)
    return combined.select(*TOTALS_KEY, "total_titles")


def build_gold(silver: DataFrame) -> dict[str, DataFrame]:
    """Build the four Gold summaries, keyed by table name."""
    return split_totals(gold_totals(silver))


def apply_deltas_to_totals(
    totals: DataFrame, removed: DataFrame, added: DataFrame
) -> DataFrame:
    """Return `total_before`, `removed_rows`, `added_rows` and `total_after` for each group."""
    counts = {
        "total_before": totals,
        "removed_rows": gold_totals(removed),
        "added_rows": gold_totals(added),
    }
    renamed_counts = (
        df.withColumnRenamed("total_titles", name) for name, df in counts.items()
    )
    total_after = F.col("total_before") - F.col("removed_rows") + F.col("added_rows")
    return (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), renamed_counts)
        .groupBy(*TOTALS_KEY)
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts))
        .withColumn("total_after", total_after)
    )


def verify_totals(stored: DataFrame, silver: DataFrame) -> DataFrame:
    """Reconcile stored totals against Silver, returning mismatches with both totals and a `status`.

    Stored rows are summed per group without cleaning. The status is `missing` if the group has no
    stored rows, `orphaned` if it has no Silver rows, and `miscounted` otherwise.
    """
    stored_counts = stored.select(
        *TOTALS_KEY, F.coalesce("total_titles", F.lit(0)).alias("stored")
    )
    actual_counts = gold_totals(silver).withColumnRenamed("total_titles", "actual")
    comparison = (
        stored_counts.unionByName(actual_counts, allowMissingColumns=True)
        .groupBy(*TOTALS_KEY)
        .agg(F.sum("stored").alias("stored"), F.sum("actual").alias("actual"))
    )
    stored_total, actual_total = (
        F.coalesce(name, F.lit(0)) for name in ("stored", "actual")
    )
    status = F.when(F.isnull("stored"), "missing").when(F.isnull("actual"), "orphaned")
    return comparison.filter(stored_total != actual_total).select(
        *TOTALS_KEY,
        stored_total.alias("stored_total"),
        actual_total.alias("actual_total"),
        (stored_total - actual_total).alias("difference"),
        status.otherwise("miscounted").alias("status"),
    )
