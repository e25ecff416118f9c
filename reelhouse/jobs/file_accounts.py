"""File-level reconciliation: which files were received and which tables hold their records."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.jobs.lake import Lake
from reelhouse.operators.columns import conform_to_schema

_RECORD_SCHEMA = "object_key string, drop_id bigint, line_no int"
_COUNT_COLUMNS = ("raw_rows", "malformed_records", "silver_rows", "quarantine_rows")


def reconcile_files(lake: Lake) -> DataFrame:
    """Return one row per file ever recorded in the ledger, with its row count in each table.

    - `state`: `present` or `deleted`. `file_id` identifies the upload that set the state, if any.
    - `arrival`: the last arrival that changed the file.
    - `replaced_in`: the last arrival that superseded a version of the file.
    - `raw_rows`, `malformed_records`, `silver_rows`, `quarantine_rows`: current version counts.
    - `unplaced_rows`: raw rows in neither Silver nor Quarantine. These are missing only their type,
      were withdrawn or retracted, or have not been validated yet.
    - `stale_rows`: rows from other versions of the file still in those four tables. This is 0
      unless a run was interrupted.

    Only key columns are read, and counts are aggregated map-side.
    """
    key_schema = StructType.fromDDL(_RECORD_SCHEMA)
    raw_df, malformed_df, silver_df, quarantine_df = (
        conform_to_schema(table.read(), key_schema)
        for table in (lake.raw, lake.malformed, lake.silver, lake.quarantine)
    )
    # Deduplicate malformed rows: a record too long to reassemble produces one row per line.
    tables = zip(
        _COUNT_COLUMNS, (raw_df, malformed_df.distinct(), silver_df, quarantine_df)
    )
    tagged_df = reduce(
        DataFrame.union, (df.withColumn("of", F.lit(name)) for name, df in tables)
    )
    version_counts = tagged_df.groupBy(
        "object_key", F.col("drop_id").alias("version"), "of"
    ).count()

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    is_current = F.col("version").eqNullSafe(F.col("drop_id"))
    state = F.when(F.isnull("drop_id"), "deleted").otherwise("present").alias("state")
    file_counts = (
        lake.ledger.files()
        .join(version_counts, "object_key", "left")
        .groupBy("object_key", state, "file_id", "arrival", "replaced_in")
        .agg(
            *(
                count_rows_where(is_current & (F.col("of") == name)).alias(name)
                for name in _COUNT_COLUMNS
            ),
            count_rows_where(~is_current).alias("stale_rows"),
        )
    )
    return file_counts.withColumn(
        "unplaced_rows", F.expr("raw_rows - silver_rows - quarantine_rows")
    )
