"""Pack document pieces into a small number of training sequences using bin completion.

Pieces are hash-partitioned into groups of bounded size, so each group is representative of the
whole dataset, and `bin_completion` packs each group within a task. A group's last sequences are
often underfilled; a second pass regroups and repacks these across all groups. Packing operates only
on row ids and lengths.
"""

from collections import defaultdict
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import prepare_workers
from reelhouse.llm.bin_completion import complete_bins
from reelhouse.operators.materialize import materialize_with_metric

# Sequences with more than this fraction of their capacity unused are repacked in a second pass.
_UNDERFILL_THRESHOLD = 0.005
_LAYOUT_SCHEMA = "row long, length long, sequence_id long, offset long, loose boolean"


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    group_size: int = 2048,
    steps_per_piece: int = 2,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, keeping its other columns.

    Each row is a piece with a `length` from 1 to `capacity`; any other length raises an error.
    Every row is assigned, including duplicates and rows of equal length. Offsets have no gaps.
    Sequence ids are unique but not consecutive. Input columns named `sequence_id` or `offset` are
    replaced.

    `group_size` is the number of pieces packed together in a task, and `steps_per_piece` is the
    search budget. Increasing either may reduce the number of sequences; neither changes which
    pieces are packed.
    """
    prepare_workers(pieces.sparkSession)
    length = F.col("length").cast("long")
    indexed_pieces = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece"),
        length.alias("length"),
        F.monotonically_increasing_id().alias("row"),
    )
    materialized_pieces, (valid_count, total_count, repack_count) = (
        materialize_with_metric(
            indexed_pieces,
            F.array(
                F.count_if(length.between(1, capacity)),
                F.count("*"),
                F.count_if(length < capacity),
            ),
        )
    )
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces have no length between 1 and {capacity}."
        )
    # Start with one sequence per piece, using the row id as the sequence id.
    layout = materialized_pieces.selectExpr(
        "row",
        "length",
        "row AS sequence_id",
        "0L AS offset",
        f"length < {capacity} AS loose",
    )
    repack = partial(_repack, capacity, steps_per_piece)
    layout, repack_count = materialize_with_metric(
        _run_repack_pass(layout, repack_count, group_size, repack), F.count_if("loose")
    )
    layout = _run_repack_pass(layout, repack_count, group_size, repack)
    return materialized_pieces.join(layout, "row").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build each sequence's `ids`, `length` and `doc_ids` from packed `tokenize_into_pieces` rows."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("length")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        "length",
        F.col("pieces.doc_id").alias("doc_ids"),
    )


def _run_repack_pass(
    layout: DataFrame, repack_count: int, group_size: int, repack: partial
) -> DataFrame:
    """Hash-partition the underfilled sequences into groups by `sequence_id` and repack each group."""
    num_groups = max(round(repack_count / group_size), 1)
    group_id = F.pmod(F.xxhash64("sequence_id"), F.lit(num_groups))
    grouped = layout.filter("loose").withColumn("group", group_id).groupBy("group")
    return layout.filter("NOT loose").union(
        grouped.applyInArrow(lambda table: repack(table), _LAYOUT_SCHEMA)
    )


def _repack(capacity: int, steps_per_piece: int, group: pa.Table) -> pa.Table:
    group = group.drop_columns("group").sort_by("row")
    lengths = group["length"].to_pylist()
    bins = complete_bins(lengths, capacity, steps_per_piece * len(lengths) + 1000)
    if len(bins) > len(group["sequence_id"].unique()):
        return group
    row_ids_by_length = defaultdict(list)
    for row_id, length in zip(group["row"].to_pylist(), lengths):
        row_ids_by_length[length].append(row_id)
    assignments = []
    for piece_lengths in bins:
        row_ids = [row_ids_by_length[length].pop() for length in piece_lengths]
        offset = 0
        is_underfilled = sum(piece_lengths) < (1 - _UNDERFILL_THRESHOLD) * capacity
        for row_id, length in zip(row_ids, piece_lengths):
            assignments.append((row_id, length, row_ids[0], offset, is_underfilled))
            offset += length
    return pa.table(list(zip(*assignments)), names=group.column_names)
