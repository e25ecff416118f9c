"""Manual overrides: delivery retractions and editorial corrections.

Both are persisted in the lake and applied by every job that loads rows into Silver, so rerunning a
merge or a full refresh never restores a retracted delivery or reverts a correction.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reelhouse.jobs.lake import Lake
from reelhouse.operators.columns import conform_to_schema
from reelhouse.operators.joins import join_key_aggregates
from reelhouse.operators.materialize import materialize
from reelhouse.operators.places import ROW_POSITION_COLUMNS, split_by_keys
from reelhouse.plans.corrections import apply_silver_edits, build_silver_edits
from reelhouse.schema import CORRECTION_SCHEMA
from reelhouse.sinks.versioned import VersionedTable

RETRACTED_DROPS = "retracted_drops"
APPLIED_CORRECTIONS = "applied_corrections"


def record_retractions(lake: Lake, drop_ids_df: DataFrame) -> DataFrame:
    """Record the given `drop_id`s as retracted and return all retracted ids."""
    return _append_and_read(
        _retractions_table(lake), drop_ids_df.select("drop_id").dropna()
    )


def record_corrections(lake: Lake, corrections: DataFrame) -> DataFrame:
    """Append new corrections to the corrections table and return the full table."""
    return _append_and_read(_corrections_table(lake), corrections)


def exclude_retracted(lake: Lake, df: DataFrame) -> DataFrame:
    """Filter out rows from retracted deliveries."""
    retractions = _retractions_table(lake)
    if "drop_id" not in df.columns or not retractions.version():
        return df
    return join_key_aggregates(df, retractions.read(), "drop_id", "anti")


def with_corrections(lake: Lake, silver_df: DataFrame) -> DataFrame:
    """Apply editorial corrections to Silver rows and drop withdrawn titles.

    If the input has `ROW_POSITION_COLUMNS`, only rows with a correction go through the join.
    """
    corrections = _corrections_table(lake)
    if not corrections.version():
        return silver_df
    edits = materialize(build_silver_edits(corrections.read()))
    if not set(ROW_POSITION_COLUMNS) <= set(silver_df.columns):
        return apply_silver_edits(silver_df, edits)
    matched_df, unmatched_df = split_by_keys(silver_df, edits.select("show_id"))
    return unmatched_df.unionByName(apply_silver_edits(matched_df, edits))


def apply_decisions(lake: Lake, silver_df: DataFrame) -> DataFrame:
    return with_corrections(lake, exclude_retracted(lake, silver_df))


def _retractions_table(lake: Lake) -> VersionedTable:
    return lake.versioned(RETRACTED_DROPS, StructType.fromDDL("drop_id bigint"))


def _corrections_table(lake: Lake) -> VersionedTable:
    return lake.versioned(APPLIED_CORRECTIONS, StructType.fromDDL(CORRECTION_SCHEMA))


def _append_and_read(table: VersionedTable, df: DataFrame) -> DataFrame:
    table.append_missing(
        conform_to_schema(df, table.schema).distinct(), table.schema.names
    )
    return table.read()
