"""Sink for the Gold layer: four summary tables and a status marker."""

import json
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from reelhouse import storage
from reelhouse.operators.parallelism import run_concurrently
from reelhouse.plans.gold import (
    DIMENSIONS,
    SUMMARIES,
    TOTALS_KEY,
    combine_summaries,
    apply_deltas_to_totals,
    split_totals,
)
from reelhouse.schema import SILVER_SCHEMA
from reelhouse.sinks.table import SUCCESS_MARKER, Table

# Contract with Gold consumers: status values, maximum rows per file and partition columns.
GOLD_STATUS = "GOLD_SUCCESS"
GOLD_INCOMPLETE = "GOLD_INCOMPLETE"
MAX_ROWS_PER_FILE = 500_000
PARTITIONING = {"titles_by_year_type": ("year_part",)}

_DELTA_COUNT_COLUMNS = ("total_before", "removed_rows", "added_rows", "total_after")


def write_status_text(spark: SparkSession, path: str, status: str) -> None:
    """Overwrite the directory at `path` with a single-line text file containing `status`."""
    status_df = spark.range(1, numPartitions=1).select(F.lit(status))
    status_df.write.mode("overwrite").text(path)


@dataclass(frozen=True)
class GoldSink:
    spark: SparkSession
    path: str

    def table(self, summary: str) -> Table:
        fields = [SILVER_SCHEMA[name] for name in SUMMARIES[summary]]
        schema = StructType([*fields, StructField("total_titles", LongType())])
        partition_by = PARTITIONING.get(summary, ())
        return Table(
            self.spark,
            f"{self.path}/{summary}",
            schema,
            partition_by,
            MAX_ROWS_PER_FILE,
        )

    def publish(self, totals_df: DataFrame, silver_version: int | None = None) -> None:
        """Invalidate the status, overwrite all four summaries, then write the success status.

        If this fails partway, the status stays GOLD_INCOMPLETE until a refresh succeeds.
        `totals_df` is read four times, so it should be materialized first.
        """
        self.finish_interrupted_update()
        self._record_silver_version(None)
        self._write(totals_df, SUMMARIES)
        self._record_silver_version(silver_version)

    def update(
        self,
        change_id: str,
        removed_df: DataFrame,
        added_df: DataFrame,
        silver_version: int | None = None,
    ) -> DataFrame:
        """Incrementally update the counts from removed and added Silver rows.

        Idempotent per `change_id`. The new counts are staged before any summary is modified, so
        an interrupted update can be recovered from them. Only summaries with changed counts are
        rewritten. Returns the update's `changes`.
        """
        self.finish_interrupted_update()
        if not self._is_applied(change_id):
            self._shifts("next").replace(
                apply_deltas_to_totals(self.read(), removed_df, added_df)
            )
            update_json = json.dumps([change_id, silver_version])
            storage.write_text(self.spark, self._last_update_file, update_json)
            self.finish_interrupted_update()
        return self.changes(change_id)

    def finish_interrupted_update(self) -> None:
        update_json = storage.read_text(self.spark, self._last_update_file)
        change_id, silver_version = (
            json.loads(update_json) if update_json else (None, None)
        )
        if change_id is None or self._is_applied(change_id):
            return
        staging_table = self._shifts("next")
        changes_table = self._changes(change_id)
        deltas_df = staging_table.read(staging_table.schema)
        changed_df = deltas_df.filter("total_before != total_after")
        summary_names = [
            row.summary for row in changed_df.select("summary").distinct().collect()
        ]
        totals_df = deltas_df.withColumnRenamed("total_after", "total_titles").filter(
            "total_titles > 0"
        )
        run_concurrently(
            self.spark,
            partial(
                self._write, totals_df, summary_names if self.status() else SUMMARIES
            ),
            partial(changes_table.replace, changed_df),
        )
        self._record_silver_version(silver_version)
        changes_table.mark_complete()

    @staticmethod
    def change_to(silver_version: int) -> str:
        """Return the `change_id` of the update that syncs Gold to the given Silver version."""
        return f"silver-{silver_version}"

    def changes(self, change_id: str) -> DataFrame:
        """Return only the groups whose count an update changed, in the `last_update` schema."""
        table = self._changes(change_id)
        return table.read(table.schema)

    def last_update(self) -> DataFrame:
        """Return `total_before`, `removed_rows`, `added_rows` and stored `total_after` by group."""
        table = self._shifts("next")
        totals_df = self.read().withColumnRenamed("total_titles", "total_after")
        deltas_df = table.read(table.schema).drop("total_after")
        return (
            deltas_df.unionByName(totals_df, allowMissingColumns=True)
            .groupBy(*TOTALS_KEY)
            .agg(
                *(
                    F.coalesce(F.sum(name), F.lit(0)).alias(name)
                    for name in _DELTA_COUNT_COLUMNS
                )
            )
        )

    def read_summary(self, summary: str) -> DataFrame:
        table = self.table(summary)
        return table.read(table.schema).select(*table.schema.names)

    def read(self) -> DataFrame:
        """Read all summary tables into a single DataFrame of totals."""
        return combine_summaries({name: self.read_summary(name) for name in SUMMARIES})

    def status(self) -> str | None:
        """Return the status text, or None if Gold has never been published."""
        status_file = storage.find_first_data_file(self.spark, self._status_folder)
        return status_file and storage.read_text(self.spark, status_file).strip()

    def silver_version(self) -> int | None:
        """Return the Silver version that the stored counts reflect, or None if unknown."""
        version_text = storage.read_text(self.spark, self._silver_version_file)
        return int(version_text) if version_text else None

    def _record_silver_version(self, version: int | None) -> None:
        storage.write_text(self.spark, self._silver_version_file, str(version or ""))

    @property
    def _silver_version_file(self) -> str:
        return f"{self.path}/_silver_commit"

    @property
    def _status_folder(self) -> str:
        return f"{self.path}/{SUCCESS_MARKER}"

    @property
    def _last_update_file(self) -> str:
        return f"{self.path}/_updates/last.json"

    def _shifts(self, name: str) -> Table:
        count_fields = [
            StructField(column, LongType()) for column in _DELTA_COUNT_COLUMNS
        ]
        dim_fields = [SILVER_SCHEMA[dimension] for dimension in DIMENSIONS]
        schema = StructType(
            [StructField("summary", StringType()), *dim_fields, *count_fields]
        )
        return Table(self.spark, f"{self.path}/_updates/{name}", schema)

    def _changes(self, change_id: str) -> Table:
        return self._shifts(f"change-{quote(change_id, safe='')}")

    def _is_applied(self, change_id: str) -> bool:
        return storage.exists(
            self.spark, f"{self._changes(change_id).path}/{SUCCESS_MARKER}"
        )

    def _write(self, totals_df: DataFrame, summary_names: Iterable[str]) -> None:
        summaries = split_totals(totals_df)
        if self.status():
            write_status_text(self.spark, self._status_folder, GOLD_INCOMPLETE)

        def overwrite_summary(summary: str) -> None:
            table = self.table(summary)
            table.replace(summaries[summary])
            table.mark_complete()

        run_concurrently(
            self.spark, *(partial(overwrite_summary, name) for name in summary_names)
        )
        write_status_text(self.spark, self._status_folder, GOLD_STATUS)
