"""Select stored rows by file position to avoid shuffling full rows.

The selection is computed from a few narrow columns. The selected positions are packed into one
bitmask per block of 64 rows, and the masks are joined to a second scan of the same files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.joins import join_key_aggregates
from reelhouse.operators.materialize import materialize_with_metric

ROW_POSITION_COLUMNS = ("_in_file", "_at_row")

# Broadcast up to this many masks; above that, fall back to a shuffle join.
_MAX_BROADCAST_MASKS = 1_500_000


def with_row_positions(scan: DataFrame) -> DataFrame:
    """Add `ROW_POSITION_COLUMNS` (file path hash and row index) to a Parquet scan."""
    position_exprs = F.xxhash64("_metadata.file_path"), F.col("_metadata.row_index")
    return scan.withColumns(dict(zip(ROW_POSITION_COLUMNS, position_exprs))).drop(
        "_metadata"
    )


def rows_at(
    indexed_df: DataFrame, positions: DataFrame, label_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the rows listed in `positions`, along with its low-cardinality `label_cols`."""
    return (
        _join_position_masks(indexed_df, positions, label_cols, "inner")
        .filter(_is_mask_bit_set())
        .drop("_mask")
    )


def split_by_keys(
    indexed_df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into `(matched, unmatched)` by whether they match a row of `keys`."""
    masked_df = _join_position_masks(
        indexed_df,
        join_key_aggregates(indexed_df, keys, keys.columns, "semi"),
        (),
        "left",
    )
    return masked_df.filter(_is_mask_bit_set()).drop("_mask"), masked_df.filter(
        ~_is_mask_bit_set()
    ).drop("_mask")


def _join_position_masks(
    indexed_df: DataFrame, positions: DataFrame, label_cols: Sequence[str], how: str
) -> DataFrame:
    file_hash = F.col("_in_file")
    block_index = F.expr("_at_row DIV 64")
    mask = F.expr("bit_or(shiftleft(1L, int(_at_row % 64)))").alias("_mask")
    blocks = positions.groupBy(
        file_hash.alias("_mask_file"), block_index.alias("_mask_stretch"), *label_cols
    )
    masks, mask_count = materialize_with_metric(blocks.agg(mask), F.count("*"))
    if mask_count <= _MAX_BROADCAST_MASKS:
        masks = F.broadcast(masks)
    join_condition = (file_hash == F.col("_mask_file")) & (
        block_index == F.col("_mask_stretch")
    )
    return indexed_df.join(masks, join_condition, how).drop(
        "_mask_file", "_mask_stretch"
    )


def _is_mask_bit_set() -> Column:
    return F.expr("getbit(coalesce(_mask, 0L), int(_at_row % 64)) = 1")
