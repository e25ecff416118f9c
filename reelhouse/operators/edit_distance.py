"""An exact self-join on Levenshtein distance that avoids all-pairs comparison within a block.

If a text is split into d + 1 segments, any text within d edits contains one of them unchanged at a
nearby position (Li et al., "Pass-Join", 2011). Texts are therefore bucketed by segment and compared
only within a bucket. Oversized buckets, such as when thousands of texts share a prefix, are split
by removing the shared segment and rebucketing on the remainder until every bucket is small.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.columns import quoted
from reelhouse.operators.materialize import materialize, materialize_with_metric


def edit_distance_self_join(
    df: DataFrame,
    blocking_keys: Sequence[str],
    text_column: str,
    max_distance: int = 2,
    max_bucket_size: int = 200,
) -> DataFrame:
    """Find pairs of distinct texts that share `blocking_keys` and are within `max_distance` edits.

    `df` must be deduplicated and should ideally be materialized. Each pair is returned once, with
    the blocking keys, `text_a`, `text_b` and `distance`. `max_bucket_size` only affects performance.
    """
    # Each text is indexed once and probes for indexed texts of the same or a shorter length.
    # `surplus` is the probe's length minus the target length; null marks an index entry.
    length_diff = F.explode(F.lit([None, *range(max_distance + 1)]))
    length = F.length(text_column) - F.coalesce("surplus", F.lit(0))
    entries = (
        df.select(
            *blocking_keys, text_column, _character_parity(text_column).alias("parity")
        )
        .withColumn("surplus", length_diff)
        .select(
            F.struct(F.lit(True).alias("_any"), *blocking_keys).alias("block"),
            F.col(text_column).alias("text"),
            "parity",
            F.col(text_column).alias("rest"),
            "surplus",
            length.alias("length"),
            F.xxhash64(*blocking_keys, length).alias("bucket"),
        )
        .filter(F.col("length") >= 0)
    )

    matches = []
    while True:
        entries = _bucket_by_segment(entries, max_distance)
        oversized, oversized_count = materialize_with_metric(
            _find_oversized_buckets(entries, max_distance, max_bucket_size),
            F.count("*"),
        )
        matches.append(
            _compare_within_buckets(
                entries.join(oversized, "bucket", "anti"), max_distance
            )
        )
        if not oversized_count:
            break
        entries = materialize(entries.join(oversized, "bucket", "semi"))
    pairs = reduce(DataFrame.unionByName, matches).distinct()
    return pairs.select(
        *(f"block.{name}" for name in blocking_keys), "text_a", "text_b", "distance"
    )


def _character_parity(text_column: str) -> Column:
    """Build a 64-bit signature where each character flips one bit, so an edit flips at most two."""
    flip_bit = "(bits, char) -> bits ^ shiftleft(1L, hash(char))"
    return F.expr(f"aggregate(split({quoted(text_column)}, ''), 0L, {flip_bit})")


def _bucket_by_segment(entries: DataFrame, max_distance: int) -> DataFrame:
    """Assign each entry to one bucket per candidate segment and remove that segment from `rest`.

    A matching pair shares some segment i with at most i edits before it and at most d - i after it,
    which bounds how far the segment can shift in the probe.
    """
    num_segments = max_distance + 1
    segment_shifts = [
        [segment, shift]
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
    ]
    segment = F.col("move")[0]
    shift = F.col("move")[1]
    length = F.col("length")
    base_start = F.floor(length * segment / num_segments).cast("int")
    size = F.floor(length * (segment + 1) / num_segments).cast("int") - base_start
    start = base_start + shift
    is_valid_shift = F.when(F.isnull("surplus"), shift == 0).otherwise(
        F.abs(F.col("surplus") - shift) <= max_distance - segment
    )
    return (
        entries.withColumn("move", F.explode(F.lit(segment_shifts)))
        .filter(is_valid_shift & (start >= 0) & (start + size <= F.length("rest")))
        .select(
            "block",
            "text",
            "parity",
            F.concat(F.left("rest", start), F.substr("rest", start + size + 1)).alias(
                "rest"
            ),
            "surplus",
            (length - size).alias("length"),
            F.xxhash64("bucket", segment, F.substr("rest", start + 1, size)).alias(
                "bucket"
            ),
        )
    )


def _find_oversized_buckets(
    entries: DataFrame, max_distance: int, max_size: int
) -> DataFrame:
    # With at most d characters left, all indexed texts in a bucket match, so splitting won't help.
    indexed = entries.filter(F.isnull("surplus") & (F.col("length") > max_distance))
    return (
        indexed.groupBy("bucket")
        .count()
        .filter(F.col("count") > max_size)
        .select("bucket")
    )


def _compare_within_buckets(entries: DataFrame, max_distance: int) -> DataFrame:
    indexed = entries.filter(F.isnull("surplus")).selectExpr(
        "bucket", "block AS block_a", "text AS text_a", "parity AS parity_a"
    )
    probes = entries.filter(F.isnotnull("surplus")).selectExpr(
        "bucket", "block", "surplus", "text AS text_b", "parity AS parity_b"
    )
    distance = F.levenshtein("text_a", "text_b", max_distance)
    # Evaluate cheap predicates first. Comparing blocks only guards against bucket hash collisions.
    is_candidate = F.expr(
        f"bit_count(parity_a ^ parity_b) <= {2 * max_distance}"
        " AND (surplus > 0 OR text_a < text_b) AND block = block_a"
    )
    return (
        probes.join(indexed, "bucket")
        .filter(F.when(is_candidate, distance >= 0))
        .select("block", "text_a", "text_b", distance.alias("distance"))
    )
