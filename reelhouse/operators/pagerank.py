"""Conjugate gradient PageRank solver over node and clique blocks with fixed partitioning.

Routing tables, built once, record which nodes each pair of blocks shares. Each iteration then
shuffles only numeric arrays in routing order, with no ids, rows or solver state. Functions that
run in tasks are nested so that executors need numpy but not this package.
"""

import math
from collections.abc import Callable
from types import SimpleNamespace

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from reelhouse.operators.materialize import materialize

_SCORES = "id long, score double"
_MAX_STEPS = 500
# Clique members per block. Aim for the upper bound, or fewer if cores would otherwise be idle.
_FEWEST_MEMBERS, _MOST_MEMBERS = 50_000, 1_000_000
# Reshuffle the state at this iteration interval to keep task lineage short.
_STEPS_PER_LINEAGE = 12


def compute_pagerank_scores(
    cliques: DataFrame, members: int, damping: float, tolerance: float
) -> DataFrame:
    """Compute the `score` of each `id`, scaled to a mean of 1 so the teleport term is 1 - damping.

    `cliques` holds each `clique`'s `weight` and the ids of its `members`; the `members` argument
    is the total membership count. In the solver state, `heading` is the search direction, and
    `effect` and `drift` are the system matrix times the residual and the direction, respectively.
    """
    spark = cliques.sparkSession
    teleport = 1 - damping
    min_blocks = min(spark.sparkContext.defaultParallelism, members // _FEWEST_MEMBERS)
    blocks = max(min_blocks, members // _MOST_MEMBERS + 1)

    def compute_block_stats(nodes: SimpleNamespace) -> tuple[float, float, float]:
        scaled_residual = nodes.residual / nodes.strength
        max_residual = np.abs(nodes.residual).max()
        return (
            max_residual,
            (scaled_residual * nodes.residual).sum(),
            (scaled_residual * nodes.effect).sum(),
        )

    def extract_scores(nodes: SimpleNamespace):
        return zip(nodes.ids.tolist(), (nodes.score + nodes.residual).tolist())

    clique_blocks = _build_clique_blocks(cliques, blocks).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    state = _build_node_blocks(clique_blocks, blocks, teleport)
    cached_states = []
    prev_norm = step_size = math.inf
    try:
        for iteration in range(1, _MAX_STEPS + 1):
            state = _propagate_residuals(state, clique_blocks, blocks, damping)
            cached_states.append(state.persist(StorageLevel.MEMORY_AND_DISK))
            block_stats = np.reshape(
                state.values().map(compute_block_stats).collect(), (-1, 3)
            )
            if iteration > 1:
                cached_states.pop(0).unpersist()
            if block_stats[:, 0].max(initial=0) <= tolerance * teleport:
                scores_rdd = state.values().flatMap(extract_scores)
                return materialize(
                    spark.createDataFrame(scores_rdd, _SCORES, verifySchema=False)
                )
            _, norm, curvature = block_stats.sum(axis=0)
            beta = norm / prev_norm
            step_size, prev_norm = norm / (curvature - beta * norm / step_size), norm
            state = state.mapValues(_make_state_updater(beta, step_size))
            if iteration % _STEPS_PER_LINEAGE == 0:
                state = state.map(tuple).partitionBy(blocks)
    finally:
        for cached_rdd in (clique_blocks, *cached_states):
            cached_rdd.unpersist()
    raise RuntimeError(f"PageRank did not settle within {_MAX_STEPS} steps.")


def _build_clique_blocks(cliques: DataFrame, blocks: int) -> RDD:
    """Build clique blocks, keyed by block id.

    `members` holds indices into `ids`, and `routes` maps each node block to its nodes' indices.
    """

    def build_block(block_id: int, rows):
        if not (rows := list(rows)):
            return
        weights, id_lists = zip(*rows)
        ids, members = np.unique(
            [id_ for ids in id_lists for id_ in ids], return_inverse=True
        )
        block_order = np.argsort(ids % blocks, kind="stable").astype(np.int32)
        node_block_ids, start_offsets = np.unique(
            ids[block_order] % blocks, return_index=True
        )
        yield block_id, SimpleNamespace(
            ids=ids,
            members=members.astype(np.int32),
            weights=np.array(weights, float),
            sizes=np.array([len(ids) for ids in id_lists], np.int32),
            routes=dict(
                zip(node_block_ids.tolist(), np.split(block_order, start_offsets[1:]))
            ),
        )

    partitioned = cliques.repartition(blocks, "clique").select("weight", "members")
    return partitioned.rdd.mapPartitionsWithIndex(build_block).partitionBy(blocks)


def _build_node_blocks(clique_blocks: RDD, blocks: int, teleport: float) -> RDD:
    """Build node blocks with the initial solver state, keyed by block id.

    `routes` maps each clique block to the indices of the nodes it references.
    """

    def emit_node_weights(block: tuple[int, SimpleNamespace]):
        block_id, cliques = block
        own_weight, strength = (
            np.bincount(cliques.members, np.repeat(values, cliques.sizes))
            for values in (cliques.weights, cliques.weights * (cliques.sizes - 1))
        )
        for target, indices in cliques.routes.items():
            yield target, (
                block_id,
                cliques.ids[indices],
                own_weight[indices],
                strength[indices],
            )

    def build_block(messages) -> SimpleNamespace:
        senders, id_lists, own_weights, strengths = zip(*messages)
        ids, indices = np.unique(np.concatenate(id_lists), return_inverse=True)
        end_offsets = np.cumsum([len(ids) for ids in id_lists])
        return SimpleNamespace(
            ids=ids,
            routes=dict(
                zip(senders, np.split(indices.astype(np.int32), end_offsets[:-1]))
            ),
            own_weight=np.bincount(indices, np.concatenate(own_weights)),
            strength=np.bincount(indices, np.concatenate(strengths)),
            residual=np.full(len(ids), teleport),
            score=0.0,
            heading=0.0,
            drift=0.0,
        )

    return (
        clique_blocks.flatMap(emit_node_weights)
        .groupByKey(blocks)
        .mapValues(build_block)
    )


def _propagate_residuals(
    state: RDD, clique_blocks: RDD, blocks: int, damping: float
) -> RDD:
    """Multiply the system matrix by the residual and store the product in `effect`.

    Nodes send their scaled residuals to their cliques and receive the weighted clique totals.
    """

    def send_residuals(block: tuple[int, SimpleNamespace]):
        block_id, nodes = block
        scaled_residual = nodes.residual / nodes.strength
        return (
            (target, (block_id, scaled_residual[indices]))
            for target, indices in nodes.routes.items()
        )

    def sum_messages(block: SimpleNamespace, messages) -> np.ndarray:
        values = np.zeros(len(block.ids))
        for sender, payload in sorted(messages, key=lambda message: message[0]):
            values[block.routes[sender]] += payload
        return values

    def send_clique_totals(block):
        block_id, ((cliques,), messages) = block
        contributions = sum_messages(cliques, messages)[cliques.members]
        clique_totals = (
            np.add.reduceat(contributions, np.cumsum(cliques.sizes) - cliques.sizes)
            * cliques.weights
        )
        node_totals = np.bincount(
            cliques.members, np.repeat(clique_totals, cliques.sizes)
        )
        return (
            (target, (block_id, node_totals[indices]))
            for target, indices in cliques.routes.items()
        )

    def apply_clique_totals(block) -> SimpleNamespace:
        (nodes,), messages = block
        inflow = (
            sum_messages(nodes, messages)
            - nodes.own_weight * nodes.residual / nodes.strength
        )
        return SimpleNamespace(
            **vars(nodes) | {"effect": nodes.residual - damping * inflow}
        )

    totals_rdd = clique_blocks.cogroup(
        state.flatMap(send_residuals).partitionBy(blocks), blocks
    ).flatMap(send_clique_totals)
    return state.cogroup(totals_rdd.partitionBy(blocks), blocks).mapValues(
        apply_clique_totals
    )


def _make_state_updater(
    turn: float, step_size: float
) -> Callable[[SimpleNamespace], SimpleNamespace]:
    def update_state(nodes: SimpleNamespace) -> SimpleNamespace:
        direction = nodes.residual + turn * nodes.heading
        matvec = nodes.effect + turn * nodes.drift
        score = nodes.score + step_size * direction
        residual = nodes.residual - step_size * matvec
        updates = {
            "score": score,
            "residual": residual,
            "heading": direction,
            "drift": matvec,
        }
        return SimpleNamespace(**vars(nodes) | updates)

    return update_state
