"""Exact Hamming-distance matching of 64-bit fingerprints using pigeonring filtering.

Split the bits into m segments on a ring. If two fingerprints differ in at most d bits, there is a
starting segment from which every chain of l consecutive segments has at most l * d / m differing
bits (Qin and Xiao, "Pigeonring", 2018). With m = d + 1 the first segment matches exactly, so it
serves as the shuffle key. Longer chains then prune the candidates in a bucket before the full
distance is computed.

A bucket can be oversized because of near-duplicates or simply the size of the corpus. Its members
share the key, so the same argument applies to a new ring over their remaining bits. Oversized
buckets are split this way until none remain. Tasks therefore only compare within small buckets,
and no match is lost.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.arrays import lengths_to_run_ids
from reelhouse.llm.batches import map_batches
from reelhouse.operators.joins import join_key_aggregates
from reelhouse.operators.materialize import materialize, materialize_with_metric

_BUCKET_COLUMNS = ["ring", "key"]


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = 512
) -> DataFrame:
    """Return (node, target) edges spanning the connected components of near-duplicate fingerprints.

    Near-duplicates differ in at most `max_distance` bits. `fingerprints` must be materialized, with
    distinct longs in a `fingerprint` column. The edges form spanning trees instead of listing all
    pairs. `bucket_size` affects performance but never the components.
    """
    if not 0 <= max_distance < bucket_size.bit_length():
        raise ValueError(
            "max_distance must lie between 0 and the binary logarithm of bucket_size."
        )
    rings: list[list[int]] = []
    pending, free_masks, bucketed_dfs = (
        fingerprints.withColumn("free", F.lit(-1).cast("long")),
        [-1],
        [],
    )
    while free_masks:
        first_ring = len(rings)
        rings += [
            ring
            for mask in sorted(free_masks)
            for ring in _build_ring_masks(mask, max_distance + 1)
        ]
        entries = _assign_buckets(pending, rings, first_ring)
        oversized_buckets, free_masks = materialize_with_metric(
            entries.groupBy(*_BUCKET_COLUMNS, "free")
            .count()
            .filter(F.col("count") > bucket_size),
            F.collect_set("free"),
        )
        if free_masks:
            entries = join_key_aggregates(
                entries, oversized_buckets.drop("free"), _BUCKET_COLUMNS, "left"
            )
            to_rebucket = entries.filter(F.col("count").isNotNull()).select(
                "fingerprint", "free"
            )
            pending = materialize(to_rebucket.distinct())
            entries = entries.filter(F.col("count").isNull())
        bucketed_dfs.append(entries.select(*_BUCKET_COLUMNS, "fingerprint"))

    buckets = (
        reduce(DataFrame.union, bucketed_dfs)
        .groupBy(*_BUCKET_COLUMNS)
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
    )
    find_edges = partial(
        _link_buckets, np.array(rings, np.int64).view(np.uint64), max_distance
    )
    return map_batches(
        buckets.select("ring", "members"), find_edges, "node long, target long"
    )


def _build_ring_masks(free_mask: int, n_segments: int) -> list[list[int]]:
    """Split `free_mask` into segment masks (signed longs) and return every rotation of them."""
    bits = np.array(
        [1 << position for position in range(64) if free_mask >> position & 1],
        np.uint64,
    )
    masks = [
        int(segment.sum().view(np.int64))
        for segment in np.array_split(bits, n_segments)
    ]
    return [masks[start:] + masks[:start] for start in range(n_segments)]


def _assign_buckets(
    pending: DataFrame, rings: list[list[int]], first_ring: int
) -> DataFrame:
    """Emit each fingerprint once per ring over its free bits, keyed by all bits fixed so far."""
    # Each level has at most (max_distance + 1) times as many rings as the previous level.
    rings_df = pending.sparkSession.createDataFrame(
        pa.table(
            {
                "ring": range(first_ring, len(rings)),
                "free": [sum(ring) for ring in rings[first_ring:]],
                "rest": [sum(ring[1:]) for ring in rings[first_ring:]],
            }
        )
    )
    rings_by_mask = rings_df.groupBy("free").agg(
        F.collect_list(F.struct("ring", "rest")).alias("starts")
    )
    exploded = pending.join(F.broadcast(rings_by_mask), "free").select(
        "fingerprint", F.inline("starts")
    )
    return exploded.selectExpr(
        "fingerprint", "ring", "fingerprint & ~rest AS key", "rest AS free"
    )


def _link_buckets(
    rings: np.ndarray, max_distance: int, batch: pa.RecordBatch
) -> Iterator[dict]:
    sizes = batch["members"].value_lengths().to_numpy()
    fingerprints = batch["members"].flatten().to_numpy()
    bits = fingerprints.view(np.uint64)
    bucket_ids = lengths_to_run_ids(sizes)
    ring_ids = batch["ring"].to_numpy()[bucket_ids]
    bucket_ends = np.cumsum(sizes)[bucket_ids]
    n_segments = rings.shape[1]
    roots = np.arange(len(fingerprints))
    active = np.arange(len(fingerprints))
    for offset in range(1, sizes.max(initial=0)):
        left = active = active[active + offset < bucket_ends[active]]
        diff_bits = bits[left] ^ bits[left + offset]
        chain_distance = np.zeros(len(left), np.uint8)
        for length in range(2, n_segments):
            chain_distance += np.bitwise_count(
                diff_bits & rings[ring_ids[left], length - 1]
            )
            is_candidate = chain_distance <= length * max_distance // n_segments
            left = left[is_candidate]
            diff_bits = diff_bits[is_candidate]
            chain_distance = chain_distance[is_candidate]
        left = left[np.bitwise_count(diff_bits) <= max_distance]
        _union_pairs(roots, left, left + offset)
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    yield {"node": fingerprints[non_roots], "target": fingerprints[roots[non_roots]]}


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find sets of each pair in place, with full path compression."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = left[is_disjoint]
        right = right[is_disjoint]
        pair_roots = roots[left], roots[right]
        roots[np.maximum(*pair_roots)] = np.minimum(*pair_roots)
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
