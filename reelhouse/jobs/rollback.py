"""Roll back bad deliveries from Silver using its merge history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.jobs.decisions import record_retractions, with_corrections
from reelhouse.jobs.lake import Lake
from reelhouse.jobs.merges import MERGES_WITH_HISTORY, ChangeSet, apply_change_to_gold
from reelhouse.operators.columns import conform_to_schema
from reelhouse.operators.joins import join_key_aggregates
from reelhouse.operators.materialize import materialize
from reelhouse.operators.places import (
    ROW_POSITION_COLUMNS,
    split_by_keys,
    with_row_positions,
)
from reelhouse.operators.ranking import latest_per_key
from reelhouse.schema import VERSION_ORDER


class RetractionResult(ChangeSet):
    """The rows removed and restored by a retraction. Restored rows include an `outcome`."""

    def outcomes(self) -> DataFrame:
        """Return each reverted `show_id` with its `outcome`: other_delivery or restored."""
        return self.added.select("show_id", "outcome").distinct()

    def label(self, lake: Lake) -> DataFrame:
        """Return Silver with an `outcome` column, without shuffling the untouched rows."""
        outcomes_df = materialize(self.outcomes())
        silver_df = with_row_positions(lake.silver.read_partitions(with_files=True))
        reverted_df, unmatched_df = split_by_keys(
            silver_df, outcomes_df.select("show_id")
        )
        untouched_df = unmatched_df.withColumn("outcome", F.lit("untouched"))
        return (
            join_key_aggregates(reverted_df, outcomes_df, "show_id")
            .unionByName(untouched_df)
            .drop(*ROW_POSITION_COLUMNS)
        )


def retract_deliveries(lake: Lake, deliveries_df: DataFrame) -> RetractionResult:
    """Roll back the deliveries with the given `drop_id`s, as if they had never been merged.

    Each affected title reverts to its latest version from another delivery or, failing that, to its
    rows from before its first merge. If neither exists, it is deleted. Editorial corrections are
    applied to restored rows, and later merges exclude the retracted deliveries. The merges must
    have run with `keep_history`. Retractions are cumulative and idempotent.
    """
    silver = lake.silver
    silver_df = lake.open_silver()
    merge_versions = silver.notes().get(MERGES_WITH_HISTORY)
    if not merge_versions:
        raise RuntimeError(f"No merge into {silver.path} has kept its history.")
    retractions_df = record_retractions(lake, deliveries_df)

    retracted_rows_df = join_key_aggregates(
        silver_df, retractions_df, "drop_id", "semi"
    ).select("show_id", "drop_id")
    affected_keys_df = materialize(retracted_rows_df.distinct())
    history_df = lake.silver_history.read().filter(F.col("merge").isin(merge_versions))
    versions_df, _ = split_by_keys(
        with_row_positions(history_df), affected_keys_df.select("show_id")
    )
    versions_df = materialize(versions_df.drop(*ROW_POSITION_COLUMNS))
    fallback_df = materialize(
        with_corrections(lake, _find_fallback_rows(versions_df, retractions_df))
    )

    # A fallback row may already be in Silver (e.g. released from Quarantine), so delete it too.
    delete_keys_df = affected_keys_df.union(
        fallback_df.select(*affected_keys_df.columns)
    )
    removed_df = materialize(
        lake.for_gold(
            join_key_aggregates(
                silver_df, delete_keys_df, delete_keys_df.columns, "semi"
            )
        )
    )
    restored_df = conform_to_schema(fallback_df, silver_df.schema)
    staged_commit = silver.stage_swap(
        delete_keys_df, restored_df, silver.partitions_of(removed_df)
    )
    silver.publish(staged_commit)
    return RetractionResult(staged_commit.number, removed_df, fallback_df)


def retract_from_lake(lake: Lake, deliveries_df: DataFrame) -> RetractionResult:
    """Retract deliveries from Silver and update Gold incrementally."""
    retraction = retract_deliveries(lake, deliveries_df)
    apply_change_to_gold(lake, retraction)
    return retraction


def _find_fallback_rows(history_df: DataFrame, retractions_df: DataFrame) -> DataFrame:
    """Return the rows that the titles in `history_df` revert to, with their `outcome`."""
    eligible_df = join_key_aggregates(history_df, retractions_df, "drop_id", "anti")
    latest_df = latest_per_key(
        eligible_df.filter("was_delivered"), ["show_id"], ("merge", *VERSION_ORDER)
    )
    first_merges_df = history_df.groupBy("show_id").agg(F.min("merge").alias("merge"))
    originals_df = join_key_aggregates(
        eligible_df.filter("NOT was_delivered"), first_merges_df, ["show_id", "merge"]
    )
    restored_df = join_key_aggregates(
        originals_df, latest_df.select("show_id"), "show_id", "anti"
    )
    return latest_df.withColumn("outcome", F.lit("other_delivery")).unionByName(
        restored_df.withColumn("outcome", F.lit("restored"))
    )
