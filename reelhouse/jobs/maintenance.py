"""Partition-level maintenance of the Silver table: backfill, compaction and repair."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.jobs.decisions import apply_decisions
from reelhouse.jobs.lake import Lake
from reelhouse.jobs.refresh import commit_layers, refresh_gold_if_stale
from reelhouse.operators.columns import conform_to_schema
from reelhouse.operators.materialize import materialized
from reelhouse.plans.repairs import (
    KEPT,
    QUARANTINED,
    REPAIRED,
    to_quarantine_schema,
    repair_rows,
)
from reelhouse.plans.silver import silver_rows
from reelhouse.schema import PARTITION_COLUMNS
from reelhouse.sinks.gold import MAX_ROWS_PER_FILE
from reelhouse.sinks.layout import (
    compute_file_statistics,
    rebalance_output_files,
    bin_pack_into_files,
)
from reelhouse.sinks.versioned import Commit

# Flag column that is true for Silver rows modified by `repair_silver`.
WAS_REPAIRED = "_was_repaired"


def backfill_years(
    lake: Lake, raw_df: DataFrame, start_year: int, end_year: int, run_year: int
) -> None:
    """Rebuild the partitions for `start_year` through `end_year` (inclusive) from raw rows."""
    silver_df = lake.open_silver()
    stale_partitions = lake.silver.partitions_of(
        silver_df.filter(F.col("year_part").between(start_year, end_year))
    )
    # Valid rows are partitioned by release year, and Spark can push this filter below the cleaning.
    rebuilt_df = silver_rows(raw_df, run_year).filter(
        F.col("release_year").between(start_year, end_year)
    )
    lake.silver.rewrite(
        conform_to_schema(apply_decisions(lake, rebuilt_df), silver_df.schema),
        stale_partitions,
    )


def compact_silver(lake: Lake, max_rows_per_file: int = MAX_ROWS_PER_FILE) -> None:
    """Compact partitions with too many or oversized files, without changing their rows.

    Each partition ends up with fewer than twice the minimum file count, and usually the minimum.
    """
    silver = lake.silver.capped(max_rows_per_file)
    lake.ready_silver_for_change()
    if not silver.commit().partitions:
        return
    min_file_count = F.ceil(F.col("row_count") / max_rows_per_file)
    to_compact_df = compute_file_statistics(
        silver.read_partitions(with_files=True), PARTITION_COLUMNS
    ).filter(
        (F.col("file_count") >= 2 * min_file_count)
        | (F.col("largest_file_rows") > max_rows_per_file)
    )
    if partitions := silver.partitions_of(to_compact_df):
        df = silver.read_partitions(partitions, with_files=True)
        packed_df = bin_pack_into_files(df, PARTITION_COLUMNS, max_rows_per_file).drop(
            "_metadata"
        )
        silver.publish(silver.stage(packed_df, partitions, arranged=True))


def repair_silver(lake: Lake, run_year: int) -> None:
    """Reapply the current rules to Silver, quarantine invalid rows, and update Gold.

    No raw files are needed. Rows move to their correct partitions, and only partitions that held
    a bad row are rewritten. Quarantine is committed first and records the source Silver version,
    so an interrupted run neither loses nor duplicates rows. A second run is a no-op.
    """
    silver = lake.silver
    silver_df = lake.open_silver()
    silver_version = silver.version()

    def apply_repairs(df: DataFrame) -> DataFrame:
        return repair_rows(lake.as_delivered(df), run_year)

    def stage_silver(affected_df: DataFrame) -> Commit | None:
        affected_partitions = silver.partitions_of(affected_df.select("_stored_in.*"))
        previously_repaired = (
            F.col(WAS_REPAIRED) if WAS_REPAIRED in silver_df.columns else F.lit(False)
        )
        df = apply_repairs(silver.read_partitions(affected_partitions)).filter(
            F.col("action") != QUARANTINED
        )
        df = df.withColumn(
            WAS_REPAIRED, (F.col("action") == REPAIRED) | previously_repaired
        )
        df = df.drop("action", "validation_error", "_stored_in")
        return silver.stage(df, affected_partitions) if affected_partitions else None

    def stage_quarantine(affected_df: DataFrame) -> Commit | None:
        quarantine = lake.quarantine
        invalid_df = affected_df.filter(F.col("action") == QUARANTINED)
        quarantine.finish_interrupted_change()
        already_committed = quarantine.notes().get("repair_of") == silver_version
        if already_committed or quarantine.version() and invalid_df.isEmpty():
            return None
        return quarantine.stage(
            rebalance_output_files(to_quarantine_schema(invalid_df.drop(WAS_REPAIRED))),
            (),
        )

    with materialized(
        apply_repairs(silver_df).filter(F.col("action") != KEPT)
    ) as affected_df:
        stages = partial(stage_silver, affected_df), partial(
            stage_quarantine, affected_df
        )
        commit_layers(lake, *stages, repair_of=silver_version)
    refresh_gold_if_stale(lake)


def count_rows_per_partition(silver_df: DataFrame) -> DataFrame:
    """Return each partition's `row_count`. On stored Silver, this reads only file footers."""
    return silver_df.groupBy(*PARTITION_COLUMNS).agg(F.count("*").alias("row_count"))


def compare_partition_sizes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two `count_rows_per_partition` results, using 0 for missing partitions."""
    counts_df = before_df.withColumnRenamed("row_count", "rows_before").unionByName(
        after_df.withColumnRenamed("row_count", "rows_after"), allowMissingColumns=True
    )
    return (
        counts_df.fillna(0, ["rows_before", "rows_after"])
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.sum("rows_before").alias("rows_before"),
            F.sum("rows_after").alias("rows_after"),
        )
    )
