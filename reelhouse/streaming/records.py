"""Streaming deduplication of records and titles."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelhouse import storage
from reelhouse.jobs.lake import Lake
from reelhouse.operators.columns import merge_schemas
from reelhouse.plans.silver import silver_rows
from reelhouse.plans.versions import current_versions
from reelhouse.schema import RAW_SCHEMA, RECORD_KEY, SILVER_SCHEMA
from reelhouse.streaming.runner import (
    start_append_stream,
    start_foreach_batch,
    use_rocksdb_state_store,
)

UNIQUE_RECORDS = "unique_records"
CURRENT_TITLES = "current_titles"


def drop_redelivered(
    raw: DataFrame, lake: Lake, every: str | None = None
) -> list[StreamingQuery]:
    """Deduplicate raw records into `unique_records`, no matter how late a duplicate arrives.

    The state holds the two numeric key fields of every record, retained on disk indefinitely.
    """
    table = lake.table(UNIQUE_RECORDS, raw.schema)
    with use_rocksdb_state_store(lake.spark):
        return [
            start_append_stream(
                raw.dropDuplicates(list(RECORD_KEY)), table, lake, every
            )
        ]


def keep_current_titles(
    raw: DataFrame,
    lake: Lake,
    run_year: int,
    every: str | None = None,
    compact_after: int = 16,
) -> list[StreamingQuery]:
    """Maintain the latest valid version of each ID in `current_titles`; see `read_current_titles`.

    Each batch appends its latest versions without modifying existing data files. The table is
    compacted to one row per ID after `compact_after` batches. Replaying a batch is idempotent.
    """
    versions_df = silver_rows(raw, run_year)
    table = lake.table(CURRENT_TITLES, versions_df.schema)
    # The counter is stored in the table folder, so compaction resets it.
    delta_count_path = f"{table.path}/_deltas"

    def merge_batch(batch: DataFrame) -> None:
        table.append(current_versions(batch))
        delta_count = int(storage.read_text(lake.spark, delta_count_path) or 0) + 1
        storage.write_text(lake.spark, delta_count_path, str(delta_count))
        if delta_count >= compact_after:
            table.rewrite(current_versions(table.read()))
        table.mark_complete()

    return [start_foreach_batch(versions_df, merge_batch, lake, CURRENT_TITLES, every)]


def read_current_titles(lake: Lake) -> DataFrame:
    """Return the latest row per ID from `current_titles`, which may hold several until compacted."""
    return current_versions(
        lake.table(CURRENT_TITLES, merge_schemas(SILVER_SCHEMA, RAW_SCHEMA)).read()
    )
