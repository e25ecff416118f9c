"""Joins that handle skewed keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_key_aggregates(
    df: DataFrame, aggregates: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to per-key aggregates. The join is null-safe, matching `groupBy` semantics.

    Adaptive query execution splits a skewed key across tasks, but only if both sides of the join
    come directly from a shuffle. A plain equi-join would reuse the aggregation's partitioning and
    leave the skewed key in one task; the null-safe condition forces a separate shuffle of the
    aggregates. Spark still broadcasts them if they are small enough.
    """
    keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_joined_{key}" for key in keys}
    join_condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(aliases[key])) for key in keys)
    )
    return df.join(aggregates.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )
