"""Storage paths and catalog names for the data lake's tables."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from reelhouse import storage
from reelhouse.plans.gold import DIMENSIONS
from reelhouse.schema import PARTITION_COLUMNS, QUARANTINE_SCHEMA, SILVER_SCHEMA
from reelhouse.sinks.gold import GoldSink
from reelhouse.sinks.lots import FILES_PER_GROUP, FileGroupTable
from reelhouse.sinks.table import Table
from reelhouse.sinks.versioned import VersionedTable
from reelhouse.sources import catalog
from reelhouse.sources.ledger import LEDGER_SCHEMA, Ledger
from reelhouse.sources.registry import REGISTRY_SCHEMA

# Partition paths cannot distinguish an empty string from null, so this column flags empty strings.
EMPTY_TYPE = StructField("_type_part_is_empty", BooleanType())


@dataclass(frozen=True)
class Lake:
    """The tables under one root directory. `database` defaults to a name derived from that path.

    `files_per_lot` is the file group size, which determines how much of a raw table is rewritten
    when a raw file changes.
    """

    spark: SparkSession
    folder: str
    database: str | None = None
    files_per_lot: int = FILES_PER_GROUP

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the cluster's shared working directory."""
        return cls(spark, storage.WorkFolder(spark, "lake").path)

    @property
    def ledger(self) -> Ledger:
        """The version history of all raw files; see `sources.ledger`."""
        return Ledger(self.versioned("raw_files", StructType.fromDDL(LEDGER_SCHEMA)))

    @property
    def raw_records(self) -> VersionedTable:
        """Parsed records from the current raw files, each with its `arrival`."""
        return self.in_lots("raw_records")

    @property
    def raw_file_columns(self) -> VersionedTable:
        """The column names in each current raw file; see `discovery.profile_files`."""
        return self.in_lots("raw_file_columns")

    @property
    def column_registry(self) -> VersionedTable:
        """All column names ever seen in a raw file; see `sources.registry`."""
        return self.versioned("column_registry", StructType.fromDDL(REGISTRY_SCHEMA))

    @property
    def raw(self) -> VersionedTable:
        return self.in_lots("raw_titles")

    @property
    def malformed(self) -> VersionedTable:
        return self.in_lots("malformed_records")

    @property
    def silver(self) -> VersionedTable:
        return self.versioned("silver", SILVER_SCHEMA, PARTITION_COLUMNS)

    @property
    def silver_history(self) -> Table:
        """Incoming versions and replaced original rows for each `merge` with history enabled."""
        return self.table(
            "silver_history", StructType.fromDDL("merge long"), ("merge",)
        )

    @property
    def quarantine(self) -> VersionedTable:
        return self.versioned("quarantine", QUARANTINE_SCHEMA)

    @property
    def gold(self) -> GoldSink:
        return GoldSink(self.spark, self.path("gold"))

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"

    def table(
        self, name: str, schema: StructType, partition_by: tuple[str, ...] = ()
    ) -> Table:
        return Table(self.spark, self.path(name), schema, partition_by)

    def versioned(
        self, name: str, schema: StructType, partition_by: tuple[str, ...] = ()
    ) -> VersionedTable:
        identifiers = self._names(name)
        return VersionedTable(
            self.spark, self.path(name), schema, partition_by, **identifiers
        )

    def in_lots(self, name: str) -> FileGroupTable:
        identifiers = self._names(name)
        return FileGroupTable(
            self.spark, self.path(name), files_per_lot=self.files_per_lot, **identifiers
        )

    def versioned_tables(self) -> list[VersionedTable]:
        """Return Silver and all other tables with at least one commit."""
        table_names = storage.children(
            self.spark, self.silver.log_folder.rpartition("/")[0]
        )
        other_tables = (
            self.versioned(name, StructType())
            for name in table_names
            if name != "silver"
        )
        return [self.silver, *other_tables]

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned table, mark it complete and read it back."""
        table = self.table(name, rows.schema)
        table.replace(rows)
        table.mark_complete()
        return table.read(rows.schema)

    def store_silver(self, rows: DataFrame, keep_empty_types: bool = False) -> None:
        """Overwrite Silver with already processed rows, such as an earlier catalog snapshot.

        An empty `type_part` is stored as null. With `keep_empty_types`, `as_delivered` restores it.
        """
        self.silver.replace(self.noting_empty_types(rows) if keep_empty_types else rows)

    @staticmethod
    def noting_empty_types(rows: DataFrame) -> DataFrame:
        """Add a flag column that lets `as_delivered` restore empty `type_part` values."""
        return rows.withColumn(EMPTY_TYPE.name, F.col("type_part") == "")

    @staticmethod
    def as_delivered(silver_df: DataFrame) -> DataFrame:
        """Restore empty `type_part` values from the flag column, if present, and drop the flag."""
        if EMPTY_TYPE.name not in silver_df.columns:
            return silver_df
        type_part = F.when(F.col(EMPTY_TYPE.name), "").otherwise(F.col("type_part"))
        return silver_df.withColumn("type_part", type_part).drop(EMPTY_TYPE.name)

    @classmethod
    def for_gold(cls, silver_df: DataFrame) -> DataFrame:
        """Select `show_id` and the Gold dimension columns from stored Silver rows."""
        return cls.as_delivered(silver_df).select("show_id", *DIMENSIONS)

    def ready_silver_for_change(self) -> None:
        """Finish any interrupted Silver write, and raise if no refresh has completed."""
        self.silver.finish_interrupted_change()
        if self.silver.version() is None:
            raise RuntimeError(
                f"{self.silver.path} is not marked complete; refresh it first."
            )

    def open_silver(self) -> DataFrame:
        """Prepare Silver for a partial update and return its current rows."""
        self.ready_silver_for_change()
        return self.silver.read()

    def catalog_name(self, name: str) -> str:
        """Return a table's fully qualified name, creating the database if needed."""
        catalog.create_database(self.spark, self._database, self.path("_database"))
        return catalog.qualify_table_name(self._database, name)

    def register(self, table: VersionedTable) -> str:
        """Register a table and keep its partitions in sync; return its qualified name."""
        catalog.create_database(self.spark, self._database, self.path("_database"))
        table.register()
        return table.catalog_name

    def register_silver(self) -> str:
        return self.register(self.silver)

    def serve(self, table: VersionedTable, as_of: int | None = None) -> str:
        """Create a view over a consistent table snapshot and return the view's qualified name.

        The view is `<table>_latest`, which tracks new commits, or the pinned `<table>_as_of_<n>`.
        """
        table_name = self.register(table)
        view_name = (
            table.view_name
            if as_of is None
            else catalog.add_table_suffix(table_name, f"_as_of_{as_of}")
        )
        table.serve(view_name, as_of)
        return view_name

    def _names(self, table_name: str) -> dict[str, str]:
        qualified_name = catalog.qualify_table_name(self._database, table_name)
        return {
            "catalog_name": qualified_name,
            "view_name": catalog.add_table_suffix(qualified_name, "_latest"),
        }

    @property
    def _database(self) -> str:
        return (
            self.database
            or f"lake_{hashlib.sha256(self.folder.encode()).hexdigest()[:12]}"
        )
