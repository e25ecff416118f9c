"""Exact top-k set similarity join that handles skewed member frequencies.

Self-joining all sets that contain a member is feasible only for rare members. A set's common
members form its signature, and sets that share only common members are matched by signature:

- For a given overlap, the smallest sets are the most similar. Only the few smallest sets of each
  signature, its representatives, can be top matches, so duplicate signatures add no cost.
- Short signatures are joined on their subsets, keeping only a few representatives per subset.
- Long signatures have too many subsets and use prefix filtering instead. A first probe on the
  rarest member gives each set the minimum overlap needed to improve its matches. A signature that
  needs n shared members can skip its n - 1 most frequent. The rest are probed with a salted join.

The split by size follows Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical
Guarantees" (2018), and the bound Xiao, Wang, Lin and Shang, "Top-k Set Similarity Joins" (2009).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.joins import join_key_aggregates
from reelhouse.operators.materialize import materialize, materialize_with_metric
from reelhouse.operators.parallelism import tiled_join
from reelhouse.operators.ranking import top_per_group

_CANDIDATE_COLUMNS = ("item", "size", "other", "other_size", "shared")
_SIGNATURE_PAIR_COLUMNS = ("signature", "other_signature")


def most_similar_sets(
    members: DataFrame,
    count: int,
    min_overlap: int = 2,
    rare_up_to: int = 100,
    max_short_size: int = 8,
) -> DataFrame:
    """Return each item's top `count` matches by Jaccard similarity.

    `members` must contain distinct `(item, member)` rows and is best read from storage. Matches
    share at least `min_overlap` members, and ties go to the smallest item. The result has `item`,
    `place`, `other`, `shared` and `similarity`. `rare_up_to` and `max_short_size` affect only
    performance, never the result.
    """
    member_frequencies = members.groupBy("member").agg(F.count("*").alias("holders"))
    members = materialize(join_key_aggregates(members, member_frequencies, "member"))
    is_common = F.col("holders") > rare_up_to

    # The signature is a 128-bit hash of the common members, computed without collecting them.
    hashes = [
        F.bit_xor(F.when(is_common, F.xxhash64(F.lit(seed), "member")))
        for seed in (0, 1)
    ]
    items = materialize(
        members.groupBy("item").agg(
            F.count("*").alias("size"),
            F.count_if(is_common).alias("commons"),
            F.concat(F.hex(hashes[0]), F.lit("-"), F.hex(hashes[1])).alias("signature"),
        )
    )
    is_short = F.col("commons") <= max_short_size
    frequency_window = Window.partitionBy("signature").orderBy("holders", "member")
    signatures, has_long_signatures = materialize_with_metric(
        members.filter(is_common)
        .join(items, "item")
        .select("signature", "member", "holders", "commons", is_short.alias("is_short"))
        .distinct()
        .withColumn("rank", F.row_number().over(frequency_window))
        .drop("holders"),
        F.bool_or(~F.col("is_short")),
    )
    short_signatures = (
        signatures.filter("is_short")
        .groupBy("signature")
        .agg(F.sort_array(F.collect_list("member")).alias("listed"))
    )
    rare_members = members.filter(~is_common & (F.col("holders") > 1)).select(
        "item", "member"
    )
    long_overlaps = _long_overlaps_for_rare_pairs(
        rare_members, items, signatures, max_short_size
    )
    rare_matches = _top_matches(
        _rare_member_candidates(
            rare_members, items, short_signatures, long_overlaps, min_overlap
        ),
        count,
    )

    query_items = items.filter(F.col("commons") >= min_overlap)
    representatives = _top_by_smallest_size(
        _alias_as_other(query_items.drop("commons")), ["other_signature"], count
    )
    candidates = _subset_candidates(
        short_signatures, representatives, count, min_overlap
    )
    top_matches = rare_matches
    if has_long_signatures:
        representatives = materialize(representatives)
        initial_prefixes = signatures.filter(~is_short & (F.col("rank") == 1)).select(
            "signature", F.lit(1).alias("prefix"), F.lit(min_overlap).alias("needed")
        )
        candidates = candidates.unionByName(
            _long_signature_candidates(signatures, initial_prefixes, representatives)
        )
        top_matches = materialize(
            _merge_top_matches(top_matches, query_items, candidates, count)
        )
        prefixes = materialize(
            _compute_prefixes(query_items, top_matches, count, min_overlap)
        )
        candidates = _long_signature_candidates(signatures, prefixes, representatives)
    top_matches = _merge_top_matches(top_matches, query_items, candidates, count)
    return top_matches.select("item", "place", "other", "shared", "similarity")


def _top_matches(candidates: DataFrame, count: int) -> DataFrame:
    scored = candidates.withColumn(
        "similarity", F.expr("shared / (size + other_size - shared)")
    )
    return top_per_group(scored, ["item"], [F.desc("similarity"), "other"], count)


def _alias_as_other(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rename all columns except those in `keep` for the other side of a self-join."""
    aliases = {
        name: "other" if name == "item" else f"other_{name}" for name in rows.columns
    }
    return rows.withColumnsRenamed(
        {old: new for old, new in aliases.items() if old not in keep}
    )


def _top_by_smallest_size(
    rows: DataFrame, keys: Sequence[str], count: int
) -> DataFrame:
    # Keep one extra row, since an item's candidates may include a self-match.
    return top_per_group(rows, keys, ["other_size", "other"], count + 1).drop("place")


def _add_uncounted_overlap(
    pairs: DataFrame, uncounted: DataFrame, signatures: DataFrame
) -> DataFrame:
    """Increase each pair's `overlap` by the number of `uncounted` members in both signatures."""
    other_members = signatures.select(
        F.col("signature").alias("other_signature"), "member", "rank"
    )
    probes = join_key_aggregates(
        pairs, uncounted.select("signature", "member"), "signature", "left"
    )
    return (
        join_key_aggregates(
            probes, other_members, ["other_signature", "member"], "left"
        )
        .groupBy(*pairs.columns)
        .agg(F.count("rank").alias("more"))
        .withColumn("overlap", F.col("overlap") + F.col("more"))
        .drop("more")
    )


def _long_overlaps_for_rare_pairs(
    rare_members: DataFrame,
    items: DataFrame,
    signatures: DataFrame,
    max_short_size: int,
) -> DataFrame:
    """Compute the `overlap` of signature pairs whose items share a rare member.

    Only pairs with at least one long signature are returned, in both directions.
    """
    memberships = rare_members.join(items.filter("commons > 0"), "item").select(
        "member", "signature", (F.col("commons") <= max_short_size).alias("is_short")
    )
    pairs = (
        memberships.filter("NOT is_short")
        .join(_alias_as_other(memberships, ["member"]), "member")
        .filter(
            F.col("other_is_short") | (F.col("signature") <= F.col("other_signature"))
        )
        .select(*_SIGNATURE_PAIR_COLUMNS, F.lit(0).alias("overlap"))
        .distinct()
    )
    directions = [
        F.struct(
            *(
                F.col(source).alias(name)
                for source, name in zip(order, _SIGNATURE_PAIR_COLUMNS)
            )
        )
        for order in (_SIGNATURE_PAIR_COLUMNS, _SIGNATURE_PAIR_COLUMNS[::-1])
    ]
    overlaps = _add_uncounted_overlap(pairs, signatures, signatures)
    return overlaps.select(F.inline(F.array_distinct(F.array(*directions))), "overlap")


def _rare_member_candidates(
    rare_members: DataFrame,
    items: DataFrame,
    short_signatures: DataFrame,
    long_overlaps: DataFrame,
    min_overlap: int,
) -> DataFrame:
    """Return item pairs that share a rare member, with their total overlap, in both directions."""
    enriched_items = join_key_aggregates(
        items.drop("commons"), short_signatures, "signature", "left"
    )
    memberships = rare_members.join(enriched_items, "item")
    pair_cols = [*enriched_items.columns, *_alias_as_other(enriched_items).columns]
    pairs = (
        memberships.join(_alias_as_other(memberships, ["member"]), "member")
        .filter(F.col("item") < F.col("other"))
        .groupBy(*pair_cols)
        .count()
    )
    signature_overlap = F.coalesce(
        "overlap", F.array_size(F.array_intersect("listed", "other_listed"))
    )
    candidates = (
        join_key_aggregates(pairs, long_overlaps, _SIGNATURE_PAIR_COLUMNS, "left")
        .withColumn("shared", F.col("count") + F.coalesce(signature_overlap, F.lit(0)))
        .filter(F.col("shared") >= min_overlap)
    )
    swapped_cols = ("other", "other_size", "item", "size", "shared")
    directions = [
        F.struct(
            *(
                F.col(source).alias(name)
                for source, name in zip(order, _CANDIDATE_COLUMNS)
            )
        )
        for order in (_CANDIDATE_COLUMNS, swapped_cols)
    ]
    return candidates.select(F.inline(F.array(*directions)))


def _subset_candidates(
    short_signatures: DataFrame,
    representatives: DataFrame,
    count: int,
    min_overlap: int,
) -> DataFrame:
    """Generate candidates for each short signature from the representatives of its subsets."""
    masks = F.expr("explode(sequence(1, shiftleft(1, size(listed)) - 1))")
    subset = F.filter("listed", lambda _, index: F.bit_get("mask", index) == 1)
    subsets = (
        short_signatures.withColumn("mask", masks)
        .filter(F.bit_count("mask") >= min_overlap)
        .select("signature", subset.alias("subset"))
    )
    candidates = _alias_as_other(subsets, ["subset"]).join(
        representatives, "other_signature"
    )
    return join_key_aggregates(
        subsets, _top_by_smallest_size(candidates, ["subset"], count), "subset"
    ).select("signature", F.size("subset").alias("overlap"), "other", "other_size")


def _compute_prefixes(
    query_items: DataFrame, top_matches: DataFrame, count: int, min_overlap: int
) -> DataFrame:
    """Compute each signature's overlap threshold (`needed`) and prefix length (`prefix`).

    The threshold is the minimum overlap required to be a top match for any of the signature's
    items. A set that meets it must contain one of the signature's `prefix` rarest members.
    Signatures shorter than their threshold are omitted.
    """
    # A union is at least as large as the item, so similarity s requires s * size shared members.
    union_size = F.expr("size + other_size - shared")
    required_overlap = F.call_function(
        "div", F.col("shared") * F.col("size") + union_size - 1, union_size
    )
    thresholds = top_matches.filter(F.col("place") == count).select(
        "item", required_overlap.alias("reach")
    )
    return (
        query_items.join(thresholds, "item", "left")
        .groupBy("signature", "commons")
        .agg(F.min(F.greatest("reach", F.lit(min_overlap))).alias("needed"))
        .selectExpr("signature", "commons - needed + 1 AS prefix", "needed")
        .filter("prefix > 0")
    )


def _long_signature_candidates(
    signatures: DataFrame, prefixes: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Return the representatives of signatures that pass the prefix filter and overlap threshold.

    Only pairs with at least one long signature are considered.
    """
    query_members = signatures.join(prefixes, "signature")
    other_is_short = F.explode(
        F.array_distinct(F.array(F.lit(False), ~F.col("is_short")))
    )
    probes = query_members.filter("rank <= prefix").select(
        "signature", "needed", "member", other_is_short.alias("other_is_short")
    )
    other_members = _alias_as_other(signatures.drop("rank"), ["member"])
    prefix_matches = (
        tiled_join(probes, other_members, ["member", "other_is_short"])
        .filter("other_commons >= needed")
        .groupBy(*_SIGNATURE_PAIR_COLUMNS, "needed")
        .agg(F.count("*").alias("overlap"))
    )
    overlaps = _add_uncounted_overlap(
        prefix_matches, query_members.filter("rank > prefix"), signatures
    ).filter("overlap >= needed")
    return join_key_aggregates(overlaps, representatives, "other_signature").select(
        "signature", "overlap", "other", "other_size"
    )


def _merge_top_matches(
    top_matches: DataFrame, query_items: DataFrame, candidates: DataFrame, count: int
) -> DataFrame:
    """Merge each item's current matches with its signature's candidates and keep the top `count`."""
    top_candidates = _top_by_smallest_size(
        candidates.distinct(), ["signature", "overlap"], count
    )
    item_candidates = (
        join_key_aggregates(query_items, top_candidates, "signature")
        .filter(F.col("item") != F.col("other"))
        .withColumnRenamed("overlap", "shared")
    )
    # Deduplicate: a pair that also shares rare members appears twice; the larger overlap is correct.
    pairs = (
        top_matches.select(*_CANDIDATE_COLUMNS)
        .unionByName(item_candidates.select(*_CANDIDATE_COLUMNS))
        .groupBy("item", "size", "other", "other_size")
        .agg(F.max("shared").alias("shared"))
    )
    return _top_matches(pairs, count)
