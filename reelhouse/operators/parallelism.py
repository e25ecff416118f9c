"""Partition sizing, concurrent jobs and salted joins for work Spark cannot balance on its own."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.joins import join_key_aggregates


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count. Passing it explicitly prevents coalescing."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(df: DataFrame, total_work: int, max_per_task: int) -> int:
    """Return the shuffle partition count, raised if needed to keep tasks within `max_per_task`."""
    return max(get_shuffle_partitions(df), -(-total_work // max_per_task))


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], object], max_workers: int = 8
) -> list:
    """Run independent steps concurrently. Once all have finished, return their results or raise."""
    with ThreadPoolExecutor(max_workers) as pool:
        # Copy Spark's local properties for each step so they don't clear each other's query id.
        wrapped_steps = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [pool.submit(copy_context().run, step) for step in wrapped_steps]
    return [future.result() for future in futures]


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = 256
) -> DataFrame:
    """Perform a salted inner join for many-to-many keys.

    Each key's right rows are hashed into tiles of about `tile_rows` rows, and its left rows are
    replicated to every tile. This spreads a skewed key's pairs across tasks. `right` is read twice.
    """
    tile_counts = right.groupBy(*keys).agg(
        F.ceil(F.count("*") / tile_rows).alias("_tiles")
    )
    hashed_salt = F.pmod(F.xxhash64(*right.columns), "_tiles")
    exploded_salts = F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1))
    left, right = (
        join_key_aggregates(df, tile_counts, keys)
        .withColumn("_tile", salt)
        .drop("_tiles")
        .repartition(get_shuffle_partitions(df), *keys, "_tile")
        for df, salt in ((left, exploded_salts), (right, hashed_salt))
    )
    return left.join(right, [*keys, "_tile"]).drop("_tile")
