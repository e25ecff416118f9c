"""Repartitioning helpers that control output file layout, and file statistics for tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.joins import join_key_aggregates
from reelhouse.operators.materialize import materialize_with_metric
from reelhouse.operators.parallelism import estimate_num_partitions


def cluster_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Co-locate rows by key so that a partitioned write produces few files per partition.

    Spark splits a key that exceeds the advisory partition size across several tasks.
    """
    return df.hint("rebalance", *keys)


def repartition_round_robin(df: DataFrame, num_partitions: int) -> DataFrame:
    """Distribute rows evenly across `num_partitions` write tasks, regardless of their values."""
    return df.repartition(num_partitions)


def rebalance_output_files(df: DataFrame, num_files: int | None = None) -> DataFrame:
    """Rebalance the small partitions left by a filter into evenly sized output files.

    If `num_files` is omitted, Spark chooses the file count based on the data size.
    """
    return repartition_round_robin(df, num_files) if num_files else df.hint("rebalance")


def bin_pack_into_files(
    source_df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame:
    """Repartition a file scan so that each key fills as few files of `max_rows` as possible.

    Each key gets one bucket per output file it needs. Buckets are assigned to tasks by cumulative
    row offset, with enough tasks that none gets more than about two files' worth of rows. A row's
    bucket is a hash of its source file path and row index, so duplicate rows do not cause skew
    and the assignment is deterministic across task retries.
    """
    # Materialize the per-key counts so Spark sees they are small and avoids shuffling text columns.
    key_counts_df, total_rows = materialize_with_metric(
        source_df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .withColumn(
            "_before", F.sum("_rows").over(Window.orderBy(*keys)) - F.col("_rows")
        ),
        F.sum("_rows"),
    )
    if not total_rows:
        return source_df
    num_partitions = estimate_num_partitions(source_df, total_rows, max_rows)
    num_buckets = F.ceil(F.col("_rows") / max_rows)
    hashed_df = source_df.withColumn(
        "_place", F.xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    bucket_offset = (
        F.col("_before") + F.pmod("_place", num_buckets) * F.col("_rows") / num_buckets
    )
    return (
        join_key_aggregates(hashed_df, F.broadcast(key_counts_df), keys)
        .repartitionById(
            num_partitions, (bucket_offset * num_partitions / total_rows).cast("int")
        )
        .drop("_place", "_rows", "_before")
    )


def compute_file_statistics(
    source_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the row count, non-empty file count and min/max rows per file, by key or overall."""
    rows_per_file_df = source_df.groupBy(*keys, "_metadata.file_path").count()
    return rows_per_file_df.groupBy(*keys).agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"),
        F.count("*").alias("file_count"),
        F.coalesce(F.min("count"), F.lit(0)).alias("smallest_file_rows"),
        F.coalesce(F.max("count"), F.lit(0)).alias("largest_file_rows"),
    )
