"""Ingest raw files into a registered raw table, parsing each file version only once.

The file ledger is updated first, and its commits define the arrival numbers. Each derived table
checkpoints its last processed arrival in its own commits and updates incrementally from there: rows
from files replaced or deleted since then are removed, and rows from new file versions are inserted.
A run can therefore be safely interrupted between any two table updates.
"""

import dataclasses
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.jobs.lake import Lake
from reelhouse.operators.materialize import materialize, materialized
from reelhouse.operators.parallelism import run_concurrently
from reelhouse.schema import ORIGIN_COLUMNS, TITLE_COLUMNS
from reelhouse.sinks.layout import rebalance_output_files
from reelhouse.sinks.versioned import Commit, VersionedTable
from reelhouse.sources.arrivals import RawSource
from reelhouse.sources.discovery import PROFILE_COLUMNS, profile_columns, profile_files
from reelhouse.sources.ledger import Ledger
from reelhouse.sources.records import malformed_records, read_records, records_to_table
from reelhouse.sources.registry import ColumnRules, RawLayout, update_registry

# Keep the title columns as strings so that an ID like 007 is not inferred as a number.
INFERRED_TYPES = ColumnRules(required=TITLE_COLUMNS, as_text=TITLE_COLUMNS)
ALL_TEXT = ColumnRules(required=TITLE_COLUMNS, as_text=None)


@dataclasses.dataclass(frozen=True)
class IngestState:
    """The `ledger` as of a given `arrival`, and the last arrival that replaced or deleted a file."""

    ledger: Ledger
    arrival: int
    replaced_in: int

    def stage(
        self,
        table: VersionedTable,
        get_rows_since: Callable[[int], DataFrame],
        rebuild: bool = False,
    ) -> Commit | None:
        """Stage a commit that updates `table` to this arrival.

        `get_rows_since` returns the table's rows for files ingested after a given arrival.
        Returns None if the table is already up to date, unless `rebuild` is set.
        """
        last_arrival = get_last_arrival(table)
        if rebuild:
            return table.stage(get_rows_since(0))
        if last_arrival == self.arrival:
            return None
        if not table.version() or 0 < last_arrival >= self.replaced_in:
            return table.stage(get_rows_since(last_arrival), ())
        changed_files = self.ledger.files(last_arrival, self.arrival)
        # A table populated by another job may contain rows from any file.
        stale_files = (
            changed_files.filter(F.col("replaced_in") > last_arrival)
            if last_arrival
            else changed_files
        )
        return table.stage_swap(
            materialize(stale_files.select("object_key")), get_rows_since(last_arrival)
        )

    def catch_up(
        self, table: VersionedTable, get_rows_since: Callable[[int], DataFrame]
    ) -> None:
        if staged_commit := self.stage(table, get_rows_since):
            table.publish(staged_commit, arrival=self.arrival)


@dataclasses.dataclass(frozen=True)
class RawTable:
    """The parsed `records` of the current files, and the layout that maps them to raw table rows.

    `rebuilt_in` is the last commit that fully rebuilt the raw table.
    """

    records: DataFrame
    layout: RawLayout
    rebuilt_in: int = 0

    def rows_since(self, arrival: int) -> DataFrame:
        return self.layout.table_of(
            _filter_after_arrival(self.records, arrival),
            _get_origin_columns(self.records),
        )


def get_last_arrival(table: VersionedTable) -> int:
    """Return the table's last processed arrival, or 0 if it was not built from the ledger's files."""
    table.finish_interrupted_change()
    return table.notes().get("arrival", 0)


def ingest_file_changes(lake: Lake, source: RawSource) -> IngestState:
    """Record source file changes in the ledger, and parse new and modified files."""
    ledger = lake.ledger
    while True:
        num_changed_files = ledger.note_changes(source)
        intake = IngestState(ledger, ledger.arrival(), ledger.replaced_in())
        intake.catch_up(lake.raw_records, partial(_parse_changed_files, source, intake))
        if num_changed_files != source.max_files:
            return intake


def update_raw_table(
    lake: Lake, intake: IngestState, rules: ColumnRules = INFERRED_TYPES
) -> RawTable:
    """Update the column registry, the registered raw table and the malformed records table.

    Each row includes its `line_no` and its source file's `object_key` and `drop_id`. New columns are
    added to the schema. If an arrival changes a column's type, the table is rebuilt from the records.
    """
    records = lake.raw_records.read()

    def get_malformed_since(arrival: int) -> DataFrame:
        return rebalance_output_files(
            malformed_records(_filter_after_arrival(records, arrival)).drop("arrival")
        )

    def profile_files_since(arrival: int) -> DataFrame:
        return profile_files(_filter_after_arrival(records, arrival), "object_key")

    def write_raw() -> RawTable:
        intake.catch_up(lake.raw_file_columns, profile_files_since)
        profile = profile_columns(lake.raw_file_columns.read(), "object_key")
        layout = update_registry(
            lake.column_registry, profile, rules, arrival=intake.arrival
        )
        last_arrival = get_last_arrival(lake.raw)
        rebuild = not last_arrival or not layout.extends(
            lake.raw.stored_schema(), last_arrival
        )
        if staged_commit := intake.stage(
            lake.raw, RawTable(records, layout).rows_since, rebuild
        ):
            _publish_raw(lake, staged_commit, layout, arrival=intake.arrival)
        lake.register(lake.raw)
        return RawTable(records, layout, lake.raw.commit().replaced_in)

    write_malformed = partial(intake.catch_up, lake.malformed, get_malformed_since)
    return run_concurrently(lake.spark, write_raw, write_malformed)[0]


def discover_raw_table(
    lake: Lake,
    source_records: DataFrame,
    file_key: str = "object_key",
    rules: ColumnRules = ColumnRules(),
) -> DataFrame:
    """Overwrite the raw table with the given records and register it, without using a ledger.

    `source_records` comes from `sources.folder.read_folder` or `sources.records.read_deliveries`.
    Columns from earlier runs are preserved. Malformed records are written to a separate table.
    Returns the `column_name`, `data_type`, `files` and `filled_values` of the discovered columns.
    """

    def write_raw(records: DataFrame) -> None:
        with materialized(profile_files(records, file_key)) as file_profiles:
            profile = profile_columns(file_profiles, file_key)
            layout = update_registry(lake.column_registry, profile, rules)
        _publish_raw(
            lake,
            lake.raw.stage(layout.table_of(records, _get_origin_columns(records))),
            layout,
        )

    _write_raw_and_malformed(lake, source_records, write_raw)
    lake.register(lake.raw)
    return lake.column_registry.read().filter("files > 0").select(*PROFILE_COLUMNS)


def ingest_titles(
    lake: Lake, files: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Write the files' records with only the title columns, and quarantine malformed records.

    Both tables include the files' `passthrough_columns`. Returns the stored titles.
    """

    def write_raw(records: DataFrame) -> None:
        lake.raw.replace(records_to_table(records, passthrough_columns, TITLE_COLUMNS))

    _write_raw_and_malformed(lake, read_records(files, passthrough_columns), write_raw)
    return lake.raw.read()


def read_records_with_all_columns(
    lake: Lake, files: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Read the files' well-formed records as strings, with all registered and newly found columns.

    Each row also includes its `line_no` and its file's `passthrough_columns`, the first of which
    identifies the file.
    """
    records = materialize(read_records(files, passthrough_columns, with_headers=True))
    with materialized(profile_files(records, passthrough_columns[0])) as file_profiles:
        profile = profile_columns(file_profiles, passthrough_columns[0])
        layout = update_registry(
            lake.column_registry, profile, ALL_TEXT, complete=False
        )
    return layout.table_of(records, [*passthrough_columns, "line_no"])


def _parse_changed_files(
    source: RawSource, intake: IngestState, since: int
) -> DataFrame:
    files = intake.ledger.files(since, intake.arrival).filter(F.isnotnull("drop_id"))
    return source.read(files).withColumn("arrival", F.lit(intake.arrival).cast("long"))


def _filter_after_arrival(df: DataFrame, arrival: int) -> DataFrame:
    return df.filter(F.col("arrival") > arrival)


def _get_origin_columns(records: DataFrame) -> list[str]:
    return [name for name in records.columns if name in ORIGIN_COLUMNS]


def _write_raw_and_malformed(
    lake: Lake, records: DataFrame, write_raw: Callable[[DataFrame], None]
) -> None:
    with materialized(records) as parsed_records:
        write_malformed = partial(
            lake.malformed.replace,
            rebalance_output_files(malformed_records(parsed_records)),
        )
        run_concurrently(
            lake.spark, partial(write_raw, parsed_records), write_malformed
        )


def _publish_raw(
    lake: Lake, staged_commit: Commit, layout: RawLayout, **metadata: int
) -> None:
    lake.raw.publish(
        dataclasses.replace(
            staged_commit, schema=layout.annotate(staged_commit.schema)
        ),
        **metadata,
    )
