"""Queries for raw file ingestion and upload reporting."""

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.jobs.file_accounts import reconcile_files
from reelhouse.jobs.ingest import (
    ALL_TEXT,
    discover_raw_table,
    ingest_titles,
    ingest_file_changes,
    update_raw_table,
)
from reelhouse.jobs.lake import Lake
from reelhouse.jobs.preview import preview_file_changes
from reelhouse.jobs.refresh import apply_file_changes
from reelhouse.plans.notices import extract_creation_events, publication_latency
from reelhouse.plans.uploads import audit_uploads, column_changes, malformed_by_provider
from reelhouse.queries.inputs import RUN_YEAR
from reelhouse.schema import TITLE_COLUMNS
from reelhouse.sources.arrivals import UploadSource
from reelhouse.sources.datasets import load_table
from reelhouse.sources.landing import get_current_files
from reelhouse.sources.records import is_csv, is_jsonl, read_deliveries
from reelhouse.sources.registry import column_history, get_provider_field

# Columns added by providers over time that are used in reports.
ADDED_COLUMNS = ("audio_language", "critic_score", "episodes")

# Default cutoffs for splitting the upload history into batches.
MID_NOVEMBER = datetime(2025, 11, 15, tzinfo=UTC)
MONTH_STARTS = (datetime(2025, 11, 1, tzinfo=UTC), datetime(2025, 12, 1, tzinfo=UTC))


def _load_uploads(spark: SparkSession, data_folder: str) -> DataFrame:
    return load_table(spark, data_folder, "landing_files")


def _iter_upload_batches(
    spark: SparkSession, data_folder: str, cutoffs: Sequence[datetime]
) -> Iterator[UploadSource]:
    """Split all uploads into batches by upload time, starting a new batch at each cutoff."""
    uploads = _load_uploads(spark, data_folder)
    batch_index = sum(
        ((F.col("uploaded_at") >= cutoff).cast("int") for cutoff in cutoffs), F.lit(0)
    )
    return (
        UploadSource(uploads.filter(batch_index == i)) for i in range(len(cutoffs) + 1)
    )


def _read_current_records(spark: SparkSession, data_folder: str) -> DataFrame:
    return read_deliveries(
        get_current_files(_load_uploads(spark, data_folder)), "file_id"
    )


def csv_ingest(spark: SparkSession, data_folder: str) -> DataFrame:
    """Ingest titles from CSV uploads using each file's header; quarantine malformed records."""
    files = _load_uploads(spark, data_folder).filter(is_csv())
    return ingest_titles(Lake.scratch(spark), files, ["file_id"])


def jsonl_ingest(spark: SparkSession, data_folder: str) -> DataFrame:
    """Ingest titles from JSON Lines uploads; quarantine malformed records."""
    files = _load_uploads(spark, data_folder).filter(is_jsonl())
    return ingest_titles(Lake.scratch(spark), files, ["file_id"])


def raw_table_discovery(spark: SparkSession, data_folder: str) -> DataFrame:
    """Register the current raw files as a table with an inferred schema and list its columns."""
    return discover_raw_table(
        Lake.scratch(spark), _read_current_records(spark, data_folder), "file_id"
    )


def schema_drift_union(spark: SparkSession, data_folder: str) -> DataFrame:
    """Register the current raw files as one table with a merged, all-string schema."""
    lake = Lake.scratch(spark)
    discover_raw_table(
        lake, _read_current_records(spark, data_folder), "file_id", ALL_TEXT
    )
    raw_df = spark.table(lake.raw.catalog_name)
    return raw_df.select(
        "file_id",
        *(get_provider_field(raw_df, name) for name in (*TITLE_COLUMNS, *ADDED_COLUMNS))
    )


def schema_change_log(spark: SparkSession, data_folder: str) -> DataFrame:
    """List when columns were added to or removed from each provider's CSV files."""
    return column_changes(_load_uploads(spark, data_folder))


def landing_file_audit(spark: SparkSession, data_folder: str) -> DataFrame:
    """List each upload's status, parsed and malformed record counts, and any file it duplicates."""
    return audit_uploads(_load_uploads(spark, data_folder))


def raw_file_ledger(
    spark: SparkSession,
    data_folder: str,
    second_arrival_from: datetime = MID_NOVEMBER,
    run_year: int = RUN_YEAR,
) -> DataFrame:
    """Ingest uploads in two batches and reconcile the record counts for each file."""
    lake = Lake.scratch(spark)
    for batch in _iter_upload_batches(spark, data_folder, [second_arrival_from]):
        apply_file_changes(lake, batch, run_year)
    return reconcile_files(lake)


def raw_file_history(
    spark: SparkSession, data_folder: str, cutoffs: Sequence[datetime] = MONTH_STARTS
) -> DataFrame:
    """Record upload batches (monthly by default) in the ledger and list all file versions."""
    ledger = Lake.scratch(spark).ledger
    for batch in _iter_upload_batches(spark, data_folder, cutoffs):
        ledger.note_changes(batch)
    return ledger.history().select(
        "object_key", "arrival", "file_id", "change", "until_arrival"
    )


def raw_column_history(
    spark: SparkSession, data_folder: str, cutoffs: Sequence[datetime] = MONTH_STARTS
) -> DataFrame:
    """Ingest upload batches (monthly by default) and list the raw table's schema changes."""
    lake = Lake.scratch(spark)
    for batch in _iter_upload_batches(spark, data_folder, cutoffs):
        update_raw_table(lake, ingest_file_changes(lake, batch))
    return column_history(lake.column_registry)


def file_change_preview(
    spark: SparkSession,
    data_folder: str,
    pending_from: datetime = MID_NOVEMBER,
    run_year: int = RUN_YEAR,
) -> DataFrame:
    """Build a lake from uploads before `pending_from` and preview each pending file's changes."""
    lake = Lake.scratch(spark)
    initial_batch, pending_batch = _iter_upload_batches(
        spark, data_folder, [pending_from]
    )
    apply_file_changes(lake, initial_batch, run_year)
    return preview_file_changes(lake, pending_batch, run_year)


def malformed_record_summary(spark: SparkSession, data_folder: str) -> DataFrame:
    """Summarize malformed records by provider and parse error, with an example location."""
    return malformed_by_provider(_load_uploads(spark, data_folder))


def upload_to_gold_latency(spark: SparkSession, data_folder: str) -> DataFrame:
    """Measure the latency from each upload to the next Silver run and the subsequent Gold run."""
    return publication_latency(
        extract_creation_events(load_table(spark, data_folder, "storage_events"))
    )
