"""Event-driven pipeline: new data feeds Silver and Quarantine, and Silver commits feed Gold.

Streaming and batch jobs commit to the same tables, so a lake can switch between the two.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelhouse import storage
from reelhouse.jobs.decisions import apply_decisions
from reelhouse.jobs.ingest import INFERRED_TYPES
from reelhouse.jobs.lake import Lake
from reelhouse.jobs.refresh import (
    apply_file_changes,
    commit_layers,
    refresh_gold_if_stale,
)
from reelhouse.operators.materialize import materialize_with_metric
from reelhouse.plans.silver import to_silver_schema, validate_titles
from reelhouse.sinks.layout import rebalance_output_files
from reelhouse.sinks.versioned import Commit, VersionedTable
from reelhouse.sources.arrivals import FolderSource, UploadSource
from reelhouse.sources.registry import ColumnRules
from reelhouse.streaming.runner import (
    await_all,
    read_heartbeat_stream,
    start_foreach_batch,
    start_foreach_named_batch,
    read_file_stream,
)


def start_raw_ingest(
    raw: DataFrame,
    lake: Lake,
    run_year: int,
    every: str | None = None,
    lossless: bool = False,
) -> list[StreamingQuery]:
    """Append a stream of raw rows to Silver and Quarantine, split the same way as in the batch job.

    Each row is read and validated once. Each table records the batch key in its commit metadata,
    so retrying a batch after a failure is idempotent.
    """

    @storage.one_run()
    def ingest_batch(batch: DataFrame, batch_key: str) -> None:
        cached_df = batch.persist()
        try:
            valid_df = cached_df.filter("is_valid").drop("is_valid", "validation_error")
            invalid_df = cached_df.filter("validation_error IS NOT NULL").drop(
                "is_valid"
            )
            commit_layers(
                lake,
                partial(
                    _stage_if_uncommitted,
                    lake.silver,
                    apply_decisions(lake, to_silver_schema(valid_df)),
                    batch_key,
                ),
                partial(
                    _stage_if_uncommitted,
                    lake.quarantine,
                    rebalance_output_files(invalid_df),
                    batch_key,
                ),
                batch=batch_key,
            )
        finally:
            cached_df.unpersist()

    validated_df = validate_titles(raw, run_year, lossless)
    return [
        start_foreach_named_batch(validated_df, ingest_batch, lake, "raw_rows", every)
    ]


def start_batch_append(
    rows: DataFrame, table: VersionedTable, lake: Lake, every: str | None = None
) -> list[StreamingQuery]:
    """Append a stream of transformed rows to a table exactly once, with one commit per batch."""

    def append_batch(batch: DataFrame, batch_key: str) -> None:
        if staged_commit := _stage_if_uncommitted(table, batch, batch_key):
            table.publish(staged_commit, batch=batch_key)

    return [
        start_foreach_named_batch(
            rows, append_batch, lake, table.path.rpartition("/")[2], every
        )
    ]


def start_upload_ingest(
    uploads: DataFrame,
    lake: Lake,
    run_year: int,
    every: str | None = None,
    lossless: bool = False,
    columns: ColumnRules = INFERRED_TYPES,
) -> list[StreamingQuery]:
    """Sync all layers with a stream of uploads and deletions, which may arrive out of order.

    After each batch, the tables match the result of a full refresh of the current files.
    """

    def ingest_batch(batch: DataFrame) -> None:
        apply_file_changes(
            lake, UploadSource(batch), run_year, lossless=lossless, columns=columns
        )

    return [start_foreach_batch(uploads, ingest_batch, lake, "uploads", every)]


def start_folder_ingest(
    folder: str,
    lake: Lake,
    run_year: int,
    every: str | None = None,
    lossless: bool = False,
    columns: ColumnRules = INFERRED_TYPES,
    notices: DataFrame | None = None,
) -> list[StreamingQuery]:
    """Sync all layers with a folder in which files are added, overwritten and deleted.

    Spark's file source only detects new file names, so each batch diffs the folder against the
    lake's ledger instead. Changed files are read in blocks, never loaded whole. Any row in the
    `notices` stream triggers a batch, regardless of content. Without it, the folder is polled.
    """
    source = FolderSource(lake.spark, folder)

    def sync_folder(_: DataFrame | None) -> None:
        apply_file_changes(lake, source, run_year, lossless=lossless, columns=columns)

    if notices is not None:
        return [start_foreach_batch(notices, sync_folder, lake, "raw_notices", every)]
    if every:
        return [
            start_foreach_batch(
                read_heartbeat_stream(lake.spark),
                sync_folder,
                lake,
                "raw_folder",
                every,
            )
        ]
    sync_folder(None)
    return []


def start_notification_ingest(
    keys: DataFrame,
    folder: str,
    lake: Lake,
    run_year: int,
    every: str | None = None,
    lossless: bool = False,
    columns: ColumnRules = INFERRED_TYPES,
    sweep_every: int = 100,
) -> list[StreamingQuery]:
    """Like `start_folder_ingest`, but for a folder with too many files to list on every batch.

    `keys` is a stream of `object_key`s, such as `plans.notices.get_changed_object_keys`. A
    notification only identifies the file to check; the file's current state is the source of truth.
    Notifications may therefore be late, duplicated or out of order, and an empty batch is a no-op.
    They can also be lost, so the whole folder is reconciled with the ledger on the lake's first
    arrival and every `sweep_every` arrivals after that.
    """

    @storage.one_run()
    def ingest_batch(batch: DataFrame) -> None:
        keys_df, key_count = materialize_with_metric(
            batch.select("object_key").distinct(), F.count("*")
        )
        if key_count:
            is_full_scan = lake.ledger.arrival() % sweep_every == 0
            source = FolderSource(
                lake.spark, folder, keys=None if is_full_scan else keys_df
            )
            apply_file_changes(
                lake, source, run_year, lossless=lossless, columns=columns
            )

    return [start_foreach_batch(keys, ingest_batch, lake, "noticed_files", every)]


def refresh_gold_on_commit(
    lake: Lake, every: str | None = None
) -> list[StreamingQuery]:
    """Refresh the four Gold aggregates and their status after every Silver commit.

    The source is Silver's commit log, so files from an incomplete write are never counted. The
    query can start before the first commit. The Gold tables serve as its state: each batch adjusts
    the counts for inserted and deleted rows, and emits only the groups that changed.
    """
    storage.make_folder(lake.spark, lake.silver.log_folder)
    commits_df = read_file_stream(
        lake.spark, lake.silver.log_folder, "value string", "text"
    )
    return [
        start_foreach_batch(
            commits_df, lambda _: refresh_gold_if_stale(lake), lake, "gold", every
        )
    ]


def run_streaming_pipeline(
    ingest_queries: list[StreamingQuery], lake: Lake, every: str | None = None
) -> None:
    """Run the Gold refresh downstream of the `start_raw_ingest` queries and await termination.

    Each query has its own checkpoint. Without `every`, Gold starts once ingestion has caught up.
    With it, all queries run concurrently.
    """
    if not every:
        await_all(ingest_queries)
    await_all([*ingest_queries, *refresh_gold_on_commit(lake, every)])


def _stage_if_uncommitted(
    table: VersionedTable, rows: DataFrame, batch: str
) -> Commit | None:
    table.finish_interrupted_change()
    return None if table.notes().get("batch") == batch else table.stage(rows, ())
