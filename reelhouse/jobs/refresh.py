"""Full and incremental refreshes from raw files: raw, then Silver and Quarantine, then Gold."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelhouse import storage
from reelhouse.functions.times import as_of_year
from reelhouse.jobs.decisions import apply_decisions
from reelhouse.jobs.ingest import (
    INFERRED_TYPES,
    IngestState,
    RawTable,
    get_last_arrival,
    ingest_file_changes,
    update_raw_table,
)
from reelhouse.jobs.lake import Lake
from reelhouse.operators.materialize import materialized
from reelhouse.operators.parallelism import run_concurrently
from reelhouse.plans.gold import gold_totals
from reelhouse.plans.silver import build_silver, rejected_titles, silver_rows
from reelhouse.sinks.layout import rebalance_output_files
from reelhouse.sinks.lots import FILE_GROUP_COLUMN
from reelhouse.sinks.versioned import Commit, VersionedTable
from reelhouse.sources.arrivals import FileTableSource, FolderSource, RawSource
from reelhouse.sources.registry import ColumnRules


@storage.one_run()
def refresh_lake(
    spark: SparkSession,
    raw_folder: str | DataFrame,
    lake_folder: str,
    run_year: int | None = None,
    *,
    database: str | None = None,
    lossless: bool = False,
) -> Lake:
    """Run a full refresh of the lake from the current contents of the raw directory.

    `raw_folder` is a directory path or a DataFrame of files with `object_key` and `body`. Only
    files changed since the last run are parsed. Silver, Quarantine and Gold are overwritten, so
    stale rows from modified or deleted files are removed; their columns remain as deprecated. If a
    stage fails, it raises, downstream stages are skipped, and all tables remain readable.
    """
    lake = Lake(spark, lake_folder, database)
    source = (
        FolderSource(spark, raw_folder)
        if isinstance(raw_folder, str)
        else FileTableSource(raw_folder)
    )
    _rebuild_layers(
        lake, ingest_file_changes(lake, source), run_year or as_of_year(), lossless
    )
    return lake


@storage.one_run()
def refresh_lake_if_changed(
    lake: Lake, raw_folder: str, run_year: int | None = None, *, lossless: bool = False
) -> bool:
    """Rebuild the lake if files were added, modified or deleted; return whether it was refreshed.

    A failed refresh resumes from the stage that failed.
    """
    ingest_state = ingest_file_changes(lake, FolderSource(lake.spark, raw_folder))
    if get_last_arrival(lake.silver) == ingest_state.arrival:
        return refresh_gold_if_stale(lake)
    _rebuild_layers(lake, ingest_state, run_year or as_of_year(), lossless)
    return True


@storage.one_run()
def apply_file_changes(
    lake: Lake,
    source: RawSource,
    run_year: int,
    *,
    lossless: bool = False,
    columns: ColumnRules = INFERRED_TYPES,
) -> None:
    """Refresh incrementally from changed files, producing the same tables as `refresh_lake`.

    Records from new and modified files are validated and appended. Only partitions with rows from
    replaced or deleted files are rewritten, and the delta is applied to Gold. The tables are fully
    rebuilt from the stored records only if the rules or a column's type have changed.
    """
    ingest_state = ingest_file_changes(lake, source)
    rules = [run_year, lossless]
    if (
        get_last_arrival(lake.silver) != ingest_state.arrival
        or lake.silver.notes()["rules"] != rules
    ):
        raw_table = update_raw_table(lake, ingest_state, columns)
        _append_to_layers(lake, ingest_state, raw_table, run_year, lossless)
    refresh_gold_if_stale(lake)


def refresh_from_table(
    lake: Lake, raw_table: str, run_year: int | None = None, *, lossless: bool = False
) -> None:
    """Rebuild Silver, Quarantine and Gold from a registered raw table.

    Safe to retry after a failure.
    """
    refresh_silver(lake, raw_table, run_year, lossless=lossless)
    refresh_gold_if_stale(lake)


def refresh_silver(
    lake: Lake,
    raw_table: str,
    run_year: int | None = None,
    *,
    lossless: bool = False,
    quarantine_files: int | None = None,
) -> None:
    """Overwrite Silver and Quarantine with the valid and invalid rows of a registered table.

    The raw table is scanned once per output, which is cheaper than caching it. `run_year` defaults
    to the current year.
    """
    layer_dfs = build_silver(
        _read_raw_rows(lake, raw_table), run_year or as_of_year(), lossless
    )
    publish_with_markers(lake, *layer_dfs, quarantine_files)


def publish_with_markers(
    lake: Lake,
    silver_df: DataFrame,
    quarantine_df: DataFrame,
    quarantine_files: int | None = None,
    **notes: object,
) -> None:
    """Overwrite Silver and Quarantine, then write their completion markers."""
    commit_layers(
        lake,
        partial(lake.silver.stage, apply_decisions(lake, silver_df)),
        partial(
            lake.quarantine.stage,
            rebalance_output_files(quarantine_df, quarantine_files),
        ),
        **notes,
    )


def commit_layers(
    lake: Lake,
    stage_silver: Callable[[], Commit | None],
    stage_quarantine: Callable[[], Commit | None],
    **notes: object,
) -> None:
    """Stage Silver and Quarantine concurrently, and publish them only if both writes succeed.

    Silver is published last, so its commit and marker imply that Quarantine is also complete.
    """
    staged_commits = run_concurrently(lake.spark, stage_quarantine, stage_silver)
    for table, commit in zip((lake.quarantine, lake.silver), staged_commits):
        if commit:
            table.publish(commit, **notes)


def refresh_gold(lake: Lake, silver_table: str) -> None:
    """Recompute and overwrite the four Gold aggregates from a registered Silver table."""
    with materialized(gold_totals(lake.spark.table(silver_table))) as totals_df:
        lake.gold.publish(totals_df)


def refresh_gold_if_stale(lake: Lake) -> bool:
    """Sync Gold to Silver's latest commit and return whether it was updated.

    Uncommitted data files do not trigger a refresh, so Gold keeps its last good state after a
    failed Silver run. If Silver was overwritten, Gold is fully recomputed. Otherwise it is updated
    incrementally from the file diff between the two commits, and only changed groups are emitted.
    """
    gold, commit = lake.gold, lake.silver.commit()
    gold.finish_interrupted_update()
    processed_version = gold.silver_version()
    if commit is None or processed_version == commit.number:
        return False
    lake.register_silver()
    if processed_version and processed_version >= commit.replaced_in:
        update_gold_incrementally(
            lake,
            *lake.silver.differences(processed_version, commit.number),
            commit.number,
        )
        return True
    with materialized(
        gold_totals(lake.as_delivered(lake.silver.read(commit.number)))
    ) as totals_df:
        # An external writer overwrites files in place, so the totals may already be stale.
        if not commit.folder and lake.silver.version() != commit.number:
            return False
        gold.publish(totals_df, commit.number)
    return True


def update_gold_incrementally(
    lake: Lake, removed_df: DataFrame, added_df: DataFrame, silver_version: int
) -> None:
    """Advance Gold to `silver_version` using the rows removed and added since its last update."""
    delta_dfs = lake.as_delivered(removed_df), lake.as_delivered(added_df)
    lake.gold.update(lake.gold.change_to(silver_version), *delta_dfs, silver_version)


def _read_raw_rows(lake: Lake, raw_table: str) -> DataFrame:
    return lake.spark.table(raw_table).drop(FILE_GROUP_COLUMN)


def _rebuild_layers(
    lake: Lake, ingest_state: IngestState, run_year: int, lossless: bool
) -> None:
    checkpoint = _build_checkpoint_metadata(
        ingest_state, update_raw_table(lake, ingest_state), run_year, lossless
    )
    layer_dfs = build_silver(
        _read_raw_rows(lake, lake.raw.catalog_name), run_year, lossless
    )
    publish_with_markers(lake, *layer_dfs, **checkpoint)
    refresh_gold_if_stale(lake)


def _append_to_layers(
    lake: Lake,
    ingest_state: IngestState,
    raw_table: RawTable,
    run_year: int,
    lossless: bool,
) -> None:
    checkpoint = _build_checkpoint_metadata(ingest_state, raw_table, run_year, lossless)

    def read_valid_since(arrival: int) -> DataFrame:
        return apply_decisions(
            lake, silver_rows(raw_table.rows_since(arrival), run_year)
        )

    def read_invalid_since(arrival: int) -> DataFrame:
        return rebalance_output_files(
            rejected_titles(raw_table.rows_since(arrival), run_year, lossless)
        )

    def stage_table(
        table: VersionedTable, read_since: Callable[[int], DataFrame]
    ) -> Commit | None:
        last_checkpoint = table.notes() if get_last_arrival(table) else checkpoint
        needs_rebuild = any(
            last_checkpoint[key] != checkpoint[key] for key in ("rules", "raw_layout")
        )
        return ingest_state.stage(table, read_since, needs_rebuild)

    stage_silver = partial(stage_table, lake.silver, read_valid_since)
    commit_layers(
        lake,
        stage_silver,
        partial(stage_table, lake.quarantine, read_invalid_since),
        **checkpoint,
    )


def _build_checkpoint_metadata(
    ingest_state: IngestState, raw_table: RawTable, run_year: int, lossless: bool
) -> dict[str, object]:
    """Build the Silver and Quarantine commit metadata that `apply_file_changes` resumes from."""
    return {
        "arrival": ingest_state.arrival,
        "rules": [run_year, lossless],
        "raw_layout": raw_table.rebuilt_in,
    }
