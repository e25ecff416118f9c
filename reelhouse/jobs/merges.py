"""Upserts and corrections to Silver by ID. Only partitions containing those IDs are rewritten."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import row_digest
from reelhouse.jobs.decisions import (
    record_corrections,
    with_corrections,
    exclude_retracted,
)
from reelhouse.jobs.ingest import read_records_with_all_columns
from reelhouse.jobs.lake import Lake
from reelhouse.jobs.refresh import refresh_gold_if_stale, update_gold_incrementally
from reelhouse.operators.columns import conform_to_schema, merge_schemas
from reelhouse.operators.joins import join_key_aggregates
from reelhouse.operators.materialize import materialize
from reelhouse.operators.parallelism import run_concurrently
from reelhouse.operators.places import (
    ROW_POSITION_COLUMNS,
    rows_at,
    split_by_keys,
    with_row_positions,
)
from reelhouse.plans.corrections import apply_silver_edits, build_silver_edits
from reelhouse.plans.silver import build_silver
from reelhouse.plans.versions import current_versions
from reelhouse.schema import RECORD_KEY, VERSION_ORDER
from reelhouse.sinks.layout import rebalance_output_files
from reelhouse.sinks.versioned import Commit
from reelhouse.sources.landing import UPLOAD_ORDER

# Silver commit metadata key listing the merge commits recorded in `silver_history`.
MERGES_WITH_HISTORY = "merges_with_history"


@dataclass(frozen=True)
class ChangeSet:
    """The rows removed (ID and Gold dimensions only) and the rows added by a `commit`."""

    commit: int
    removed: DataFrame
    added: DataFrame


class MergeResult(ChangeSet):
    def label(self, merged_df: DataFrame) -> DataFrame:
        """Add an `action` column to the merged table: updated, inserted or kept."""
        actions_df = (
            self.added.select("show_id", F.lit(False).alias("replaces"))
            .unionByName(self.removed.select("show_id", F.lit(True).alias("replaces")))
            .groupBy("show_id")
            .agg(
                F.when(F.bool_or("replaces"), "updated")
                .otherwise("inserted")
                .alias("action")
            )
        )
        return join_key_aggregates(merged_df, actions_df, "show_id", "left").fillna(
            {"action": "kept"}
        )


def upsert_silver(
    lake: Lake,
    raw: DataFrame,
    run_year: int,
    *,
    order: Sequence[str] = VERSION_ORDER,
    record_key: Sequence[str] = RECORD_KEY,
    keep_history: bool = False,
) -> MergeResult:
    """Upsert the latest valid row for each incoming ID into Silver, and quarantine invalid rows.

    The latest row is the highest by `order`, and `record_key` uniquely identifies a record.
    New columns are added to Silver and Quarantine; columns missing from the input are set to null.
    With `keep_history`, the merge can later be rolled back by `rollback.retract_deliveries`.

    Retracted deliveries and withdrawn titles are excluded, and corrections are reapplied. Merging
    the same rows again is idempotent and rewrites no files. A failed merge leaves Silver unchanged.
    """
    silver = lake.silver
    valid_df, invalid_df = build_silver(raw, run_year)
    valid_df = exclude_retracted(lake, valid_df)
    schema = merge_schemas(lake.open_silver().schema, valid_df.schema)

    def stage_merge() -> tuple[Commit, MergeResult]:
        merge_version = silver.version() + 1
        if keep_history:
            incoming_df = with_row_positions(
                _write_merge_history(
                    lake, merge_version, conform_to_schema(valid_df, schema), True
                )
            )
        else:
            incoming_df = with_row_positions(materialize(valid_df))
        latest_df = with_corrections(
            lake, rows_at(incoming_df, current_versions(incoming_df, order))
        )
        matched_df, _ = split_by_keys(
            _read_silver_with_locations(lake), latest_df.select("show_id")
        )
        replaced_df = conform_to_schema(matched_df, schema)
        added_df = conform_to_schema(latest_df, schema)
        removed_df = materialize(lake.for_gold(replaced_df))
        changed_ids_df = _find_changed_ids(replaced_df, added_df)
        affected_partitions = silver.partitions_of(
            join_key_aggregates(removed_df, changed_ids_df, "show_id", "semi")
        )
        staged_commit = silver.stage_swap(
            changed_ids_df,
            conform_to_schema(split_by_keys(latest_df, changed_ids_df)[0], schema),
            affected_partitions,
        )
        if keep_history:
            _write_merge_history(
                lake,
                merge_version,
                conform_to_schema(_filter_without_history(lake, matched_df), schema),
                False,
            )
        return staged_commit, MergeResult(staged_commit.number, removed_df, added_df)

    quarantine_invalid_rows = partial(
        lake.quarantine.append_missing, rebalance_output_files(invalid_df), record_key
    )
    (staged_commit, merge_result), _ = run_concurrently(
        lake.spark, stage_merge, quarantine_invalid_rows
    )
    merge_versions = [
        *staged_commit.notes.get(MERGES_WITH_HISTORY, []),
        *[staged_commit.number] * keep_history,
    ]
    silver.publish(staged_commit, **{MERGES_WITH_HISTORY: merge_versions})
    return merge_result


def upsert_uploads(lake: Lake, uploads: DataFrame, run_year: int) -> MergeResult:
    """Upsert records from uploaded files with schema evolution, and register Silver.

    The latest valid record for each ID is chosen by upload order, then by line number.
    """
    raw_df = read_records_with_all_columns(lake, uploads, ["file_id", "uploaded_at"])
    order = (*UPLOAD_ORDER, "line_no")
    record_key = ("file_id", "line_no")
    merge_result = upsert_silver(
        lake, raw_df, run_year, order=order, record_key=record_key
    )
    lake.register_silver()
    return merge_result


def upsert_lake(
    lake: Lake, raw: DataFrame, run_year: int, keep_history: bool = False
) -> None:
    """Upsert deliveries into Silver and update Gold incrementally."""
    apply_change_to_gold(
        lake, upsert_silver(lake, raw, run_year, keep_history=keep_history)
    )


def apply_change_to_gold(lake: Lake, change: ChangeSet) -> None:
    """Apply a change set to Gold. If Gold was already stale, sync it to Silver's latest commit."""
    lake.gold.finish_interrupted_update()
    if lake.gold.silver_version() == change.commit - 1:
        lake.register_silver()
        update_gold_incrementally(lake, change.removed, change.added, change.commit)
    else:
        refresh_gold_if_stale(lake)


def apply_corrections(lake: Lake, corrections: DataFrame) -> DataFrame:
    """Apply editorial corrections that withdraw titles or overwrite their optional text columns.

    Corrections are persisted in the lake. The latest one issued for each field takes precedence,
    including for rows from later merges, retractions and refreshes. Reapplying the same corrections
    is idempotent. Returns each corrected `show_id` with its `corrected_fields` count.
    """
    lake.ready_silver_for_change()
    title_ids_df = corrections.select("show_id").distinct()
    title_corrections_df = join_key_aggregates(
        record_corrections(lake, corrections), title_ids_df, "show_id", "semi"
    )
    edits_df = materialize(build_silver_edits(title_corrections_df))
    silver = lake.silver
    edited_ids_df = edits_df.select("show_id")
    matched_df = split_by_keys(_read_silver_with_locations(lake), edited_ids_df)[
        0
    ].drop(*ROW_POSITION_COLUMNS)
    corrected_df = apply_silver_edits(matched_df, edits_df)
    silver.publish(
        silver.stage_swap(edited_ids_df, corrected_df, silver.partitions_of(matched_df))
    )
    return edits_df.select("show_id", F.col("fields_set").alias("corrected_fields"))


def _write_merge_history(
    lake: Lake, merge_version: int, rows: DataFrame, was_delivered: bool
) -> DataFrame:
    """Write rows to a merge's history partition and return a scan of it.

    Write incoming rows first: they overwrite any failed attempt and are the merge's only input copy.
    """
    flagged_df = rows.withColumn("was_delivered", F.lit(was_delivered))
    return lake.silver_history.write_partition(
        flagged_df, [merge_version], overwrite=was_delivered
    )


def _filter_without_history(lake: Lake, matched_df: DataFrame) -> DataFrame:
    """Return rows whose IDs have no earlier merge history; only these can be restored."""
    merge_versions = lake.silver.notes().get(MERGES_WITH_HISTORY)
    if not merge_versions:
        return matched_df
    history_ids_df = (
        lake.silver_history.read()
        .filter(F.col("merge").isin(merge_versions))
        .select("show_id")
    )
    return split_by_keys(matched_df, history_ids_df.distinct())[1]


def _read_silver_with_locations(lake: Lake) -> DataFrame:
    return with_row_positions(lake.silver.read_partitions(with_files=True))


def _find_changed_ids(replaced_df: DataFrame, added_df: DataFrame) -> DataFrame:
    """Return the IDs of added rows, excluding those whose only existing row is identical."""
    digest = F.substring(row_digest(F.struct("*")), 1, 16).alias("digest")
    before_df = replaced_df.select("show_id", digest).groupBy("show_id")
    before_df = before_df.agg(
        F.when(F.count("*") == 1, F.first("digest")).alias("digest")
    )
    after_df = added_df.select("show_id", digest)
    return materialize(
        join_key_aggregates(after_df, before_df, after_df.columns, "anti").select(
            "show_id"
        )
    )
