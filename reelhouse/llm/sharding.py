"""Shard assignment using vector bin packing to balance bytes, tokens and rows.

Items are assigned in descending size order to the shard whose residual capacity has the highest dot
product with the item's demand (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011). The
heuristic is sequential, so Spark first aggregates the corpus into a bounded number of items: each
heavy group of identical texts is its own item, and light groups are hashed into bundles. Only item
totals are collected to the driver, at most about `10 * bundles_per_shard * num_shards` rows
regardless of corpus size.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.words import WORD_PATTERN
from reelhouse.operators.materialize import materialize_with_metric

ROW_OVERHEAD_BYTES = 16

_DIMENSIONS = ["size", "tokens", "rows"]
_ITEM_KEY = ["heavy", "item"]
_CELL_KEY = [*_ITEM_KEY, "part"]


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    payload: Column | None = None,
    token_count: Column | None = None,
    bundles_per_shard: int = 256,
) -> DataFrame:
    """Assign each row to a shard and to a slot within that shard.

    Returns `doc_id`, `size`, `tokens`, `shard`, `slot`, `is_cut` and, if given, `payload`. The size
    is the text's UTF-8 byte length plus 16, with null text treated as empty. `token_count` is an
    expression for a row's token count and defaults to its word count. Slots are contiguous from 0.

    Bytes are the hard constraint: shards are nearly equal in size, and tokens and rows are balanced
    as far as that allows. Identical texts share a shard unless their total size exceeds a shard's
    capacity, in which case the group is split by id and its rows are flagged with `is_cut`.
    Duplicate rows and rows with a null id each get a slot, and long texts are never split. Ties go
    to the lowest shard number, so the assignment is deterministic.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    text = F.coalesce("text", F.lit(""))
    token_count = (
        F.regexp_count(text, F.lit(WORD_PATTERN))
        if token_count is None
        else token_count
    )
    payload_columns = [] if payload is None else ["payload"]
    doc_sizes = docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.coalesce(token_count.cast("long"), F.lit(0)).alias("tokens"),
        F.lit(1).alias("rows"),
        F.xxhash64(text).alias("group"),
        *(payload.alias(name) for name in payload_columns),
    )
    df, sums = materialize_with_metric(doc_sizes, F.array(*map(F.sum, _DIMENSIONS)))
    totals = np.array([total or 1 for total in sums], float)

    df = _with_cells(df, totals, num_shards * bundles_per_shard)
    cells = df.groupBy(*_CELL_KEY).agg(
        *(F.sum(name).alias(name) for name in _DIMENSIONS)
    )
    layout_pdf = _plan_shard_layout(
        cells.toArrow().to_pandas(), totals / num_shards, num_shards
    )
    layout_df = docs.sparkSession.createDataFrame(
        pa.Table.from_pandas(layout_pdf, preserve_index=False),
        "heavy boolean, item long, part long, shard int, first_slot long, is_cut boolean",
    )
    rank = F.row_number().over(
        Window.partitionBy(*_CELL_KEY).orderBy("doc_id", "group")
    )
    return df.join(F.broadcast(layout_df), _CELL_KEY).select(
        "doc_id",
        "size",
        "tokens",
        "shard",
        (F.col("first_slot") + rank - 1).alias("slot"),
        "is_cut",
        *payload_columns,
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write the corpus as Parquet to a new directory, partitioned by `shard` and sorted by `slot`.

    Each row contains `slot` and the full `document`. Large shards are written by multiple tasks.
    """
    sharded_df = assign_shards(docs, num_shards, payload=F.struct("*"))
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    output_df = sorted_df.select("shard", "slot", F.col("payload").alias("document"))
    output_df.write.partitionBy("shard").parquet(path)


def assign_items_to_shards(demands: np.ndarray, num_shards: int) -> np.ndarray:
    """Return each item's shard. Demand vectors are normalized by shard capacity, bytes first."""
    residual = np.ones((num_shards, demands.shape[1]))
    shard_ids = np.zeros(len(demands), int)
    for item in np.argsort(-demands[:, 0], kind="stable"):
        fits = residual[:, 0] >= demands[item, 0]
        score = (
            np.where(fits, residual @ demands[item], -np.inf)
            if fits.any()
            else residual[:, 0]
        )
        shard_ids[item] = score.argmax()
        residual[shard_ids[item]] -= demands[item]
    return shard_ids


def _with_cells(df: DataFrame, totals: np.ndarray, num_bundles: int) -> DataFrame:
    """Add the cell key columns, salting heavy groups into parts of about one bundle's weight."""
    weight = F.greatest(
        *(
            F.sum(name) * (num_bundles / total)
            for name, total in zip(_DIMENSIONS, totals.tolist())
        )
    )
    # In each dimension, fewer than `num_bundles` groups can exceed one bundle's share.
    heavy_groups = (
        df.groupBy("group").agg(F.ceil(weight).alias("parts")).where("parts > 1")
    )
    is_heavy = F.col("parts").isNotNull()
    return df.join(F.broadcast(heavy_groups), "group", "left").withColumns(
        {
            "heavy": is_heavy,
            "item": F.when(is_heavy, F.col("group")).otherwise(
                F.pmod("group", F.lit(num_bundles))
            ),
            "part": F.coalesce(F.pmod(F.xxhash64("doc_id"), "parts"), F.lit(0)),
        }
    )


def _plan_shard_layout(
    cells: pd.DataFrame, capacity: np.ndarray, num_shards: int
) -> pd.DataFrame:
    """Compute the shard and first slot of each cell."""
    cells = cells.sort_values(_CELL_KEY, ignore_index=True)
    is_oversized = cells.groupby(_ITEM_KEY)["size"].transform("sum") > capacity[0]
    items = cells.groupby(
        [*_ITEM_KEY, cells["part"].where(is_oversized, 0).rename("cut")]
    )
    shard_ids = assign_items_to_shards(
        items[_DIMENSIONS].sum().to_numpy(float) / capacity, num_shards
    )
    cells["shard"] = shard_ids[items.ngroup().to_numpy(int)]
    cells["first_slot"] = cells.groupby("shard")["rows"].cumsum() - cells["rows"]
    return cells[[*_CELL_KEY, "shard", "first_slot"]].assign(is_cut=is_oversized)
