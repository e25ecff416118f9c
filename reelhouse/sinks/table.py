"""A single-writer table backed by a directory of Snappy-compressed Parquet files."""

import dataclasses
import json
import secrets
from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse import storage
from reelhouse.operators.columns import conform_to_schema, merge_schemas
from reelhouse.sinks.layout import cluster_by_keys

SUCCESS_MARKER = "_SUCCESS"

# Partition values keyed by column name, such as {"year_part": 2020, "type_part": "MOVIE"}.
Partition = dict[str, object]


@dataclasses.dataclass(frozen=True)
class ParquetFolder:
    """Table location and write settings. `schema` types the partition columns and empty tables."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    max_rows_per_file: int = 0

    def capped(self, max_rows_per_file: int) -> Self:
        """Return a copy of this instance with the given row limit per file."""
        return dataclasses.replace(self, max_rows_per_file=max_rows_per_file)

    def clustered(self, df: DataFrame) -> DataFrame:
        """Cluster `df` by the partition columns, if any, to reduce the files per partition."""
        return cluster_by_keys(df, *self.partition_by) if self.partition_by else df

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Collect the distinct partition values in `df`, one small record per partition."""
        if not self.partition_by:
            return [] if df.isEmpty() else [{}]
        partition_rows = df.select(*self.partition_by).distinct().collect()
        return [
            {
                name: None if value == "" else value
                for name, value in row.asDict().items()
            }
            for row in partition_rows
        ]

    def in_partitions(self, partitions: Sequence[Partition]) -> Column:
        """Build a filter on the given partitions that Spark can use for partition pruning."""
        key_type = StructType(
            [self.schema[name] for name in self.partition_by]
        ).simpleString()
        partition_keys = F.from_json(
            F.lit(json.dumps(list(partitions))), f"array<{key_type}>"
        )
        return F.array_contains(partition_keys, F.struct(*self.partition_by))

    def _beside(self, dir_name: str) -> str:
        """Return an auxiliary path outside the table directory, unaffected by table overwrites."""
        parent, _, table_name = self.path.rstrip("/").rpartition("/")
        return f"{parent or '.'}/{dir_name}/{table_name}"

    def _partition_columns_last(self, schema: StructType) -> StructType:
        data_fields = [field for field in schema if field.name not in self.partition_by]
        return StructType(
            data_fields + [self.schema[name] for name in self.partition_by]
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.partitionBy(*self.partition_by).options(
            **storage.NO_CHECKSUM_FILES
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
        return writer.options(
            compression="snappy", maxRecordsPerFile=self.max_rows_per_file
        )


class Table(ParquetFolder):
    """A table that is updated in place, so any Parquet reader can read its directory directly.

    Only `rewrite` refreshes the success marker automatically. After other writes, the job calls
    `mark_complete` once all related writes have finished.
    """

    def stored_schema(self) -> StructType:
        """Return the merged schema of all files, with extra columns and partition columns last."""
        return self._partition_columns_last(self._written_schema() or self.schema)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the table, which is empty if never written. Pass `schema` to skip schema lookup."""
        schema = schema or self.stored_schema()
        if not storage.exists(self.spark, self.path):
            return conform_to_schema(self.spark.range(0), schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table, removing its success marker. `df` must not read from the table."""
        self.finish_interrupted_change()
        self._overwrite(df, "static")

    def append(self, df: DataFrame) -> None:
        self.finish_interrupted_change()
        self._writer(self.clustered(self._admit(df))).mode("append").parquet(self.path)

    def replace_partitions(self, df: DataFrame, *, arranged: bool = False) -> None:
        """Dynamically overwrite the partitions present in `df`, which must not read from them.

        If `arranged` is true, `df` is written without repartitioning.
        """
        self.finish_interrupted_change()
        self._overwrite(self._admit(df), "dynamic", arranged)

    def write_partition(
        self, df: DataFrame, values: Sequence[int], overwrite: bool
    ) -> DataFrame:
        """Overwrite or append to the partition identified by `values`, and return a scan of it.

        Rows are written without the partition columns, which avoids a shuffle and sort on them.
        """
        self.finish_interrupted_change()
        conformed_df = self._admit(df).drop(*self.partition_by)
        path_segments = (
            f"{name}={value}" for name, value in zip(self.partition_by, values)
        )
        path = "/".join((self.path, *path_segments))
        writer = dataclasses.replace(self, partition_by=())._writer(conformed_df)
        writer.mode("overwrite" if overwrite else "append").parquet(path)
        return self.spark.read.schema(conformed_df.schema).parquet(
            storage.escape_glob_path(path)
        )

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the table with a DataFrame that may read from it.

        The data is first fully written to a staging directory. A failure during staging leaves
        the table unchanged, and a later failure is recovered by `finish_interrupted_change`.
        Jobs must therefore call that method before reading the rows they intend to rewrite.
        """
        staging_dir = storage.WorkFolder(
            self.spark, "change", parent=self._beside("_staging")
        )
        df.write.parquet(f"{staging_dir.path}/rows")
        storage.write_text(self.spark, f"{staging_dir.path}/_STAGED")
        self._publish(staging_dir.path)
        staging_dir.remove()

    def finish_interrupted_change(self) -> None:
        """Publish any data that a previous run staged but did not publish."""
        staging_root = self._beside("_staging")
        for name in storage.children(self.spark, staging_root):
            markers = storage.children(self.spark, f"{staging_root}/{name}")
            if "_STAGED" in markers and "_PUBLISHED" not in markers:
                self._publish(f"{staging_root}/{name}")

    def mark_complete(self) -> None:
        storage.write_text(self.spark, f"{self.path}/{SUCCESS_MARKER}")

    @property
    def _schema_file(self) -> str:
        return f"{self.path}/_schema.json"

    def _publish(self, staging_path: str) -> None:
        self._overwrite(self.spark.read.parquet(f"{staging_path}/rows"), "static")
        self.mark_complete()
        storage.write_text(self.spark, f"{staging_path}/_PUBLISHED")

    def _written_schema(self) -> StructType | None:
        """Return the saved schema. Without one, all files are from one write, so sample any."""
        if schema_json := storage.read_text(self.spark, self._schema_file):
            return StructType.fromJson(json.loads(schema_json))
        sample_file = storage.find_first_data_file(self.spark, self.path)
        return sample_file and self.spark.read.parquet(sample_file).schema

    def _admit(self, df: DataFrame) -> DataFrame:
        """Evolve the saved schema with any new columns before a write, and conform `df` to it."""
        schema = merge_schemas(self._written_schema() or [], df.schema).toNullable()
        storage.write_text(self.spark, self._schema_file, schema.json())
        return conform_to_schema(df, schema)

    def _overwrite(
        self, df: DataFrame, partition_mode: str, arranged: bool = False
    ) -> None:
        writer = self._writer(df if arranged else self.clustered(df))
        writer.option("partitionOverwriteMode", partition_mode).mode(
            "overwrite"
        ).parquet(self.path)
        # An empty partitioned table has no data file to infer the schema from.
        if self.partition_by and partition_mode == "static":
            storage.write_text(
                self.spark, self._schema_file, df.schema.toNullable().json()
            )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # With the default attempt ID, the job commit would pick up files left by a failed write.
        attempt_id = secrets.randbelow(2**31)
        return (
            super()
            ._writer(df)
            .option("mapreduce.job.application.attempt.id", attempt_id)
        )
