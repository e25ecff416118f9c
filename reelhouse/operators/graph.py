"""Iterative connected components and PageRank. Each iteration is persisted before the next."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.joins import join_key_aggregates
from reelhouse.operators.materialize import (
    IterationCheckpointer,
    materialize,
    materialize_with_metric,
)
from reelhouse.operators.pagerank import compute_pagerank_scores
from reelhouse.operators.parallelism import (
    get_shuffle_partitions,
    estimate_num_partitions,
)

# Large member arrays are split into slices of this size to spread pair generation across tasks.
_SLICE_SIZE = 32
# Target number of intra-clique pairs per task.
_PAIRS_PER_TASK = 2_000_000


def link_by_shared_key(df: DataFrame, node_col: str, key_col: str) -> DataFrame:
    """Return edges `(node, target)` that connect all nodes with the same key.

    Each node is linked only to its key's smallest node, so n nodes give n - 1 edges, not all pairs.
    """
    node_bounds = df.groupBy(key_col).agg(
        F.min(node_col).alias("target"), F.max(node_col).alias("_largest")
    )
    shared_keys = node_bounds.filter(F.col("target") != F.col("_largest")).drop(
        "_largest"
    )
    return join_key_aggregates(df, shared_keys, key_col).select(
        F.col(node_col).alias("node"), "target"
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    Takes edges `(node, target)`. The roots themselves have no row in the result.

    Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), which need about log n iterations regardless of graph diameter.
    """
    edges = input_edges.select(
        F.greatest("node", "target").alias("high"),
        F.least("node", "target").alias("low"),
    )
    checkpointer = IterationCheckpointer()
    edges = checkpointer.store(edges.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = checkpointer.store(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(F.col("high").alias("_node")).agg(
        F.min("low").alias("_lowest")
    )
    joined = join_key_aggregates(
        edges, min_neighbours.withColumnRenamed("_node", "low"), "low", "left"
    )
    return joined.select("high", F.coalesce("_lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("_lowest"))
    new_high = F.when(F.col("low") == F.col("_lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = join_key_aggregates(edges, min_neighbours, "high")
    return joined.select(
        new_high.alias("high"), F.col("_lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node has either a single, smaller neighbour or only larger ones."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_high").alias("smaller"), F.count("*").alias("all")
    )
    return degrees.filter((F.col("smaller") > 0) & (F.col("all") > 1)).isEmpty()


def member_pairs(groups: DataFrame) -> DataFrame:
    """Explode the `members` array into all ordered `(node, partner)` pairs, excluding self-pairs.

    Intended for results that require every pair. Other columns are preserved. Large arrays are
    sliced and repartitioned first to avoid skew.
    """
    slice_starts = F.sequence(
        F.lit(1), F.greatest(F.size("members"), F.lit(1)), F.lit(_SLICE_SIZE)
    )
    return (
        groups.withColumn("_start", F.explode(slice_starts))
        .repartition(get_shuffle_partitions(groups))
        .withColumn("node", F.explode(F.slice("members", F.col("_start"), _SLICE_SIZE)))
        .withColumn("partner", F.explode("members"))
        .filter(F.col("node") != F.col("partner"))
        .drop("members", "_start")
    )


def clique_pagerank(
    cliques: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.009,
    with_partners: bool = False,
) -> DataFrame:
    """Compute the PageRank `score` of each `node` in an undirected graph of weighted cliques.

    `cliques` must be read from storage. Each row adds its `weight` to the edge between every pair
    of its `members`, an array of at least two distinct nodes. An iteration shuffles at most two
    values per member and none per pair: a member receives its clique's total minus its own
    contribution. `with_partners` adds each node's distinct neighbour count as `partners`.

    On an undirected graph the scores solve a symmetric system, so this uses the single-pass
    conjugate gradient method of Chronopoulos and Gear (1989). It takes about a dozen iterations,
    versus forty for power iteration. It stops when no node's residual exceeds `tolerance` times
    the teleport term, which bounds the relative error of every score by `tolerance`.
    """
    memberships = cliques.withColumn("clique", F.monotonically_increasing_id()).select(
        "clique",
        "weight",
        (F.size("members") - 1).alias("others"),
        F.explode("members").alias("node"),
    )
    # Assign numeric ids, which are much cheaper to join and group on than names.
    nodes, (node_count, member_count, pair_count) = materialize_with_metric(
        memberships.groupBy("node")
        .agg(F.count("*").alias("cliques"), F.sum("others").alias("pairs"))
        .withColumn("id", F.monotonically_increasing_id()),
        F.array(F.count("*"), F.sum("cliques"), F.sum("pairs")),
    )
    indexed_cliques = materialize(
        memberships.join(nodes, "node")
        .groupBy("clique", "weight")
        .agg(F.collect_list("id").alias("members"))
    )
    scores = compute_pagerank_scores(
        indexed_cliques, member_count or 0, damping, tolerance
    )
    output_nodes = nodes.select("node", "id")
    if with_partners:
        num_partitions = estimate_num_partitions(
            cliques, pair_count or 0, _PAIRS_PER_TASK
        )
        output_nodes = output_nodes.join(
            _count_partners(indexed_cliques, num_partitions), "id"
        )
    scores = scores.withColumn("score", F.col("score") / max(node_count, 1))
    return output_nodes.join(scores, "id").drop("id")


def _count_partners(cliques: DataFrame, num_partitions: int) -> DataFrame:
    """Count each node's distinct neighbours, exploding pairs only after the shuffle by node."""
    return (
        cliques.select("members", F.explode("members").alias("id"))
        .repartition(num_partitions, "id")
        .select("id", F.explode("members").alias("partner"))
        .groupBy("id")
        .agg((F.count_distinct("partner") - 1).alias("partners"))
    )
