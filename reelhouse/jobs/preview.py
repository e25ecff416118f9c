"""Dry run that reports how pending raw file changes would affect the lake."""

import math
from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.jobs.lake import Lake
from reelhouse.operators.joins import join_key_aggregates
from reelhouse.operators.materialize import materialize, materialize_with_metric
from reelhouse.plans.silver import validate_titles
from reelhouse.schema import TITLE_COLUMNS
from reelhouse.sources.arrivals import RawSource
from reelhouse.sources.ledger import classify_change
from reelhouse.sources.records import malformed_records, records_to_table

_COUNT_COLUMNS = (
    "silver_removed",
    "silver_added",
    "quarantine_removed",
    "quarantine_added",
    "malformed_records",
    "new_columns",
)


def preview_file_changes(
    lake: Lake, source: RawSource, run_year: int, *, lossless: bool = False
) -> DataFrame:
    """Return one row per file that differs from the ledger, with its `change` type and counts.

    - `silver_removed`, `quarantine_removed`: existing rows from the file that would be deleted.
    - `silver_added`, `quarantine_added`: valid and invalid records in the new version, before
      editorial corrections and retractions are applied.
    - `malformed_records`: records that cannot be parsed.
    - `new_columns`: column names not yet in the column registry.

    No table is modified. Only changed files are parsed, and only `object_key` is read from Silver
    and Quarantine.
    """
    changes_df, file_count = materialize_with_metric(
        lake.ledger.changes(source), F.count("drop_id")
    )
    records_df = _parsed(source, changes_df.filter(F.isnotnull("drop_id")), file_count)
    count_dfs = (
        *_count_removed_rows(lake),
        *_count_incoming_rows(lake, records_df, run_year, lossless),
    )
    all_counts_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
    )
    return (
        changes_df.join(all_counts_df, "object_key", "left")
        .groupBy(
            "object_key", classify_change(F.col("earlier.drop_id")).alias("change")
        )
        .agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNT_COLUMNS)
        )
    )


def _parsed(source: RawSource, files_df: DataFrame, file_count: int) -> DataFrame:
    """Parse all `file_count` files in batches of roughly `source.max_files`."""
    num_batches = (
        math.ceil(file_count / source.max_files)
        if file_count and source.max_files
        else 1
    )
    batch_id = F.pmod(F.xxhash64("object_key"), F.lit(num_batches))
    batch_dfs = (
        materialize(source.read(files_df.filter(batch_id == i)))
        for i in range(num_batches)
    )
    return reduce(DataFrame.unionByName, batch_dfs)


def _count_removed_rows(lake: Lake) -> Iterator[DataFrame]:
    for count_column, table in (
        ("silver_removed", lake.silver),
        ("quarantine_removed", lake.quarantine),
    ):
        df = table.read()
        object_key = (
            F.col("object_key")
            if "object_key" in df.columns
            else F.lit(None).cast("string")
        )
        yield df.groupBy(object_key.alias("object_key")).agg(
            F.count("*").alias(count_column)
        )


def _count_incoming_rows(
    lake: Lake, records_df: DataFrame, run_year: int, lossless: bool
) -> Iterator[DataFrame]:
    titles_df = records_to_table(records_df, ["object_key"], TITLE_COLUMNS)
    yield validate_titles(titles_df, run_year, lossless).groupBy("object_key").agg(
        F.count_if("is_valid").alias("silver_added"),
        F.count("validation_error").alias("quarantine_added"),
    )
    # Count distinct, since a record too long to reassemble produces one malformed row per line.
    malformed_count = F.count_distinct("line_no").alias("malformed_records")
    yield malformed_records(records_df).groupBy("object_key").agg(malformed_count)

    column_name = F.explode(F.map_keys("fields")).alias("column_name")
    file_columns_df = records_df.select("object_key", column_name).distinct()
    registered_columns_df = lake.column_registry.read().select("column_name")
    new_columns_df = join_key_aggregates(
        file_columns_df, registered_columns_df, "column_name", "anti"
    )
    yield new_columns_df.groupBy("object_key").agg(F.count("*").alias("new_columns"))
