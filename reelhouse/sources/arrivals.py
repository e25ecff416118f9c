"""Raw file sources with change detection against the ingestion ledger.

Each source receives the `ledger` state: one row per `object_key`, with the file's latest entry in
the `earlier` struct. Changes are detected by comparing metadata columns only, and then only the
changed files are read.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.materialize import materialize
from reelhouse.operators.ranking import latest_per_key
from reelhouse.sources.folder import list_raw_files, read_folder
from reelhouse.sources.landing import UPLOAD_ORDER
from reelhouse.sources.records import delivery_id, read_deliveries


class RawSource(Protocol):
    """A raw file source. `max_files` caps each arrival; the rest are deferred to the next one."""

    max_files: int | None

    def changes(self, ledger: DataFrame) -> DataFrame:
        """Return the new and `earlier` ledger entries for each added, rewritten or deleted file."""

    def read(self, files: DataFrame) -> DataFrame:
        """Read the records and headers of the files referenced by the given ledger rows."""


@dataclass(frozen=True)
class FolderSource:
    """A filesystem folder source. Detects changes by file size and modification time.

    If `keys` (a DataFrame of `object_key`s) is set, checks only those files and skips the listing.
    """

    spark: SparkSession
    path: str
    max_files: int | None = 200_000
    keys: DataFrame | None = None

    def changes(self, ledger: DataFrame) -> DataFrame:
        if self.keys is not None:
            ledger = ledger.join(self.keys, "object_key", "semi")
        return _detect_file_changes(
            list_raw_files(self.spark, self.path, self.keys), ledger
        )

    def read(self, files: DataFrame) -> DataFrame:
        return read_folder(self.spark, self.path, files)


@dataclass(frozen=True)
class FileTableSource:
    """A full folder snapshot as `object_key` and `body` rows. Detects changes by content hash."""

    files: DataFrame
    max_files: int | None = None

    def changes(self, ledger: DataFrame) -> DataFrame:
        current_files = self.files.filter(F.isnotnull("body"))
        return _detect_file_changes(
            current_files.select("object_key", delivery_id().alias("drop_id")), ledger
        )

    def read(self, files: DataFrame) -> DataFrame:
        return read_deliveries(_select_file_bodies(self.files, files, "object_key"))


@dataclass(frozen=True)
class UploadSource:
    """An unordered upload history source. Ignores uploads older than the file's ledger entry."""

    history: DataFrame
    max_files: int | None = None

    def changes(self, ledger: DataFrame) -> DataFrame:
        drop_id = F.when(F.isnotnull("body"), delivery_id()).alias("drop_id")
        uploads = self.history.select("object_key", drop_id, *UPLOAD_ORDER)
        last_seen_upload = F.struct(*(f"earlier.{name}" for name in UPLOAD_ORDER))
        return (
            latest_per_key(uploads, ["object_key"], UPLOAD_ORDER)
            .join(ledger, "object_key", "left")
            .filter(F.isnull("earlier") | (F.struct(*UPLOAD_ORDER) > last_seen_upload))
        )

    def read(self, files: DataFrame) -> DataFrame:
        return read_deliveries(
            _select_file_bodies(self.history, files, "file_id"), keep=["file_id"]
        )


def _detect_file_changes(current_files: DataFrame, ledger: DataFrame) -> DataFrame:
    joined = current_files.select("object_key", "drop_id").join(
        ledger, "object_key", "full"
    )
    return joined.filter(~F.col("drop_id").eqNullSafe(F.col("earlier.drop_id")))


def _select_file_bodies(
    bodies: DataFrame, files: DataFrame, join_key: str
) -> DataFrame:
    """Semi-join on materialized keys so Spark can broadcast a small set and not shuffle bodies."""
    return bodies.join(materialize(files.select(join_key)), join_key, "semi")
