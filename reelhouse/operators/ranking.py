"""Top-N rows, samples and exact quantiles per group, without sorting a whole group in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first `count` rows of each group, with a 1-based row number in `place`.

    Spark also pushes the limit down to each map task, so a skewed group shuffles at most `count`
    rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= count)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate to the latest row per key by `version_cols`, treating null as the oldest."""
    newest_first = [F.desc_nulls_last(name) for name in version_cols]
    return top_per_group(df, keys, newest_first, 1).drop("place")


def sample_per_group(
    df: DataFrame, keys: Sequence[str], id_cols: Sequence[str], count: int, seed: int
) -> DataFrame:
    """Sample `count` rows per group without replacement, with a 1-based row number in `place`.

    The sample depends only on `seed` and `id_cols`, which must be unique within a group, so it is
    deterministic regardless of input order or partitioning.
    """
    return top_per_group(df, keys, [F.xxhash64(F.lit(seed), *id_cols), *id_cols], count)


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute a cumulative histogram of `value_col` for each group.

    Each value has its count (`rows`), inclusive running count (`rows_up_to`) and group total
    (`group_rows`). Only a group's distinct values are sorted, never its rows, so this suits
    low-cardinality values such as years or minutes.
    """
    group_window = Window.partitionBy(*keys)
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("rows"))
    return counts.withColumns(
        {
            "rows_up_to": F.sum("rows").over(group_window.orderBy(value_col)),
            "group_rows": F.sum("rows").over(group_window),
        }
    )


def exact_quantiles(value_col: str, quantiles: Mapping[str, Fraction]) -> list[Column]:
    """Build cumulative histogram aggregates that select the value at rank ceil(n * quantile)."""
    return [
        F.min(
            F.when(
                F.col("rows_up_to") * quantile.denominator
                >= F.col("group_rows") * quantile.numerator,
                F.col(value_col),
            )
        ).alias(name)
        for name, quantile in quantiles.items()
    ]
