"""Build a trie of conversation prefixes and measure the savings from deduplicating them.

Each conversation is pivoted into blocks, which are rows with a few positional turn id columns. A
single ROLLUP over those columns aggregates the prefixes of all depths, and `grouping_id` identifies
the depth. Longer conversations span several blocks, each keyed by the node where the previous block
ends.

A node's key is the XOR of the 128-bit hashes of its (depth, turn) pairs. A block's key is therefore
a cumulative XOR over the preceding blocks, so all blocks are rolled up at once without iterating
over depth. Texts are read once and never shuffled, and hot prefixes are aggregated map-side.

Most nodes belong to a single conversation, and their subtree is just the rest of that conversation.
Child and subtree counts are therefore aggregated only for nodes shared by several conversations.
"""

import hashlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import add, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.batches import prepare_workers
from reelhouse.llm.conversations import normalize_turns
from reelhouse.operators.joins import join_key_aggregates
from reelhouse.operators.materialize import materialize, materialized

# A window partition sorts at most 2^12 turn numbers of a conversation; a row has at most 2^16 ids.
_STRETCH_BITS = 12
_ID_RANGE_BITS = 16
_DIGESTS_PER_BATCH = 10_000

_KEY_HALVES = ("high", "low")
_SHARED, _UNSHARED = "n_convs > 1", "n_convs = 1"


@dataclass(frozen=True)
class PrefixTrie:
    """`nodes` has one row per distinct prefix; `ends` maps each `conv_id` to its terminal `node`.

    A node's members are the conversations with that prefix. A subtree includes its own root.

    - `node`, `parent`: 16-byte keys; the root's parent is null.
    - `depth`: the number of turns in the prefix.
    - `conv_id`, `parent_conv_id`: the smallest member id of the node and of its parent. The prefix
      can be reconstructed from that conversation's turns.
    - `n_convs`, `n_children`, `n_leaves`: the number of members, children and leaves in the subtree.
    - `tokens`: the size of the last turn.
    - `saved_tokens`: the sum of `tokens * (n_convs - 1)` over the subtree.
    """

    nodes: DataFrame
    ends: DataFrame


class _Aggregator(NamedTuple):
    """A value with functions to aggregate it and merge partial results. Zero is the identity."""

    value: Column
    aggregate: Callable[[Column], Column] = F.sum
    merge: Callable[[Column, Column], Column] = add


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    tokens: Column | None = None,
    block_turns: int = 8,
) -> PrefixTrie:
    """Build the trie of the conversations in `turns`, plus empty ones listed only in `conv_ids`.

    Turns are compared by role and text. `tokens` is an expression over those two columns giving a
    turn's size, and defaults to the text's UTF-8 byte length. `block_turns` does not affect results.

    Turns are ordered by `turn`, nulls first, with ties broken by a digest of role and text. A null
    role or text is treated as empty, and duplicate rows count as separate turns. Rows with a null id
    form one conversation, which supplies `conv_id` only for nodes it does not share. Texts and
    conversations are never truncated, and other columns are ignored. If there are no conversations,
    the trie is empty and has no root.
    """
    if not 1 <= block_turns <= 32:
        raise ValueError("A block has from 1 to 32 turns.")
    turn_cols = [f"turn_{slot}" for slot in range(block_turns)]
    tokens = F.octet_length("text") if tokens is None else tokens
    blocks = materialize(
        _with_block_start_key(
            _build_blocks(turns, conv_ids, tokens, turn_cols), turn_cols
        )
    )
    with materialized(_build_nodes(blocks, turn_cols)) as prefixes:
        nodes = materialize(_with_parents(prefixes))
    unshared_stats = {
        "n_children": ~F.col("is_leaf"),
        "n_leaves": F.lit(1),
        "saved_tokens": F.lit(0),
    }
    unshared = nodes.filter(_UNSHARED).withColumns(
        {n: c.cast("long") for n, c in unshared_stats.items()}
    )
    nodes_with_stats = unshared.unionByName(
        materialize(_aggregate_shared_nodes(nodes, blocks, turn_cols))
    )
    last_blocks = blocks.filter(F.col("reach") <= F.col("base") + block_turns)
    ends = last_blocks.select(
        "conv_id", _node_key(turn_cols, F.lit(block_turns)).alias("node")
    )
    return PrefixTrie(nodes_with_stats.drop("is_leaf", "has_shared_parent"), ends)


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with `ends_sha256`, the hash of the conversation ids that end at each node.

    The ids are sorted ascending and comma-separated. Hashing is inherently sequential, so id ranges
    are serialized in parallel and each node's ranges are then streamed through the hash. No task
    has to hold all ids of a heavily duplicated conversation in memory.
    """
    ids_csv = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    shared = trie.nodes.filter(_SHARED)
    ranges = (
        join_key_aggregates(
            trie.ends.filter(F.isnotnull("conv_id")),
            shared.select("node"),
            "node",
            "semi",
        )
        .groupBy("node", F.shiftright("conv_id", _ID_RANGE_BITS).alias("range"))
        .agg(ids_csv.alias("ids"))
    )
    prepare_workers(ranges.sparkSession)
    sorted_ranges = ranges.repartition("node").sortWithinPartitions("node", "range")
    digests = sorted_ranges.mapInArrow(
        _digest_ranges, "node binary, ends_sha256 string"
    )
    leaf_conv_id = F.when(F.col("n_children") == 0, F.col("conv_id").cast("string"))
    unshared = trie.nodes.filter(_UNSHARED).withColumn(
        "ends_sha256", F.sha2(leaf_conv_id, 256)
    )
    joined = unshared.unionByName(shared.join(digests, "node", "left"))
    return joined.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def with_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the `role` and `text` of each node's last turn, from the `turns` used to build the trie.

    `nodes` may be a subset. With all nodes, the result is the prefix-deduplicated corpus: following
    the path from a conversation's terminal node to the root recovers its turns. Both columns are
    null only for the root. This is the only step that shuffles texts, and it takes each node's text
    from a single conversation.
    """
    turns_with_ids = normalize_turns(turns).withColumn("turn_id", _turn_id())
    depth = (F.col("place") + 1).alias("depth")
    texts = _with_turn_position(turns_with_ids).select("conv_id", depth, "role", "text")
    return join_key_aggregates(nodes, texts, ["conv_id", "depth"], "left")


def _turn_id() -> Column:
    return F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text")))


def _with_turn_position(turns: DataFrame) -> DataFrame:
    """Add `place`, the zero-based position of each turn in its conversation."""
    return _with_preceding_totals(
        turns, ["turn", "turn_id"], {"place": _Aggregator(F.lit(1))}
    )


def _build_blocks(
    turns: DataFrame,
    conv_ids: DataFrame | None,
    tokens: Column,
    turn_cols: Sequence[str],
) -> DataFrame:
    """Pivot turn ids and `sizes` into one row per `conv_id` and `base`, the depth before the block.

    `reach` is the conversation's length if it ends in this block, otherwise one turn past the block.
    """
    hashed_turns = normalize_turns(turns).select(
        "conv_id",
        "turn",
        _turn_id().alias("turn_id"),
        F.coalesce(tokens.cast("long"), F.lit(0)).alias("size"),
    )
    indexed_turns = _with_turn_position(materialize(hashed_turns))
    if conv_ids is not None:
        placeholders = conv_ids.select(
            F.col("conv_id").cast("long"), F.lit(0).alias("place")
        )
        indexed_turns = indexed_turns.unionByName(
            placeholders, allowMissingColumns=True
        )
    position = F.col("place")
    block_size = len(turn_cols)
    # Also assign a block's first turn to the previous block to mark that the conversation continues.
    bases = F.array(
        *(
            pos - pos % block_size
            for pos in (position, F.greatest(position - 1, F.lit(0)))
        )
    )
    slot = position - F.col("base")

    def pivot_by_slot(column: str) -> list[Column]:
        return [
            F.max(F.when(slot == i, F.col(column))).alias(name)
            for i, name in enumerate(turn_cols)
        ]

    max_depth = F.max(position + F.isnotnull("turn_id").cast("int")).alias("reach")
    return (
        indexed_turns.withColumn("base", F.explode(F.array_distinct(bases)))
        .groupBy("conv_id", "base")
        .agg(
            *pivot_by_slot("turn_id"),
            F.array(*pivot_by_slot("size")).alias("sizes"),
            max_depth,
        )
    )


def _with_block_start_key(blocks: DataFrame, turn_cols: Sequence[str]) -> DataFrame:
    """Add `high` and `low`, the two halves of the key of each block's starting node."""
    block_size = F.lit(len(turn_cols))
    aggregators = {
        half: _Aggregator(_prefix_xor(half, turn_cols, block_size), F.bit_xor, _xor)
        for half in _KEY_HALVES
    }
    return _with_preceding_totals(materialize(blocks), ["base"], aggregators)


def _rollup_by_node(
    blocks: DataFrame, turn_cols: Sequence[str], *aggregates: str
) -> DataFrame:
    """Compute `aggregates` over the members of each `node`. `level` is its depth within the block.

    Two kinds of group are not distinct nodes and are filtered out: level 0 of a later block, which
    duplicates the previous block's last node, and groups with a null turn id, which represent
    conversations that have already ended.
    """
    columns = ", ".join(turn_cols)
    prefixes = blocks.sparkSession.sql(
        f"""
        SELECT base, high, low, {columns}, {len(turn_cols)} - bit_count(grouping_id()) AS level,
            {", ".join(aggregates)}
        FROM {{blocks}}
        GROUP BY base, high, low, ROLLUP({columns})
        """,
        blocks=blocks,
    )
    level = F.col("level")
    non_null_count = sum(F.isnotnull(name).cast("int") for name in turn_cols)
    nodes = prefixes.filter(
        (level == non_null_count) & ((level > 0) | (F.col("base") == 0))
    )
    return nodes.withColumn("node", _node_key(turn_cols, level))


def _build_nodes(blocks: DataFrame, turn_cols: Sequence[str]) -> DataFrame:
    sizes_sql = ", ".join(f"max(sizes[{slot}])" for slot in range(len(turn_cols)))
    aggregates = (
        "min(conv_id) AS conv_id",
        "count(*) AS n_convs",
        f"array(0L, {sizes_sql}) AS sizes",
    )
    level = F.col("level")
    depth = F.col("base") + F.col("level")
    return _rollup_by_node(
        blocks, turn_cols, *aggregates, "max(reach) AS reach"
    ).select(
        "node",
        F.when(depth > 0, _node_key(turn_cols, level - 1)).alias("parent"),
        depth.alias("depth"),
        "conv_id",
        "n_convs",
        F.get("sizes", level).alias("tokens"),
        (F.col("reach") == depth).alias("is_leaf"),
    )


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add `parent_conv_id` and `has_shared_parent`. An unshared parent has its child's `conv_id`."""
    shared_parents = nodes.filter(_SHARED).selectExpr(
        "node AS parent", "conv_id AS parent_conv_id"
    )
    fallback_id = F.when(F.col("depth") > 0, F.col("conv_id"))
    return (
        join_key_aggregates(nodes, shared_parents, "parent", "left")
        .withColumn("has_shared_parent", F.isnotnull("parent_conv_id"))
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", fallback_id))
    )


def _aggregate_shared_nodes(
    nodes: DataFrame, blocks: DataFrame, turn_cols: Sequence[str]
) -> DataFrame:
    """Return the shared nodes with `n_children`, `n_leaves` and `saved_tokens`.

    To avoid traversing the trie, each node's contribution is attributed to its smallest member, and
    a conversation's first unshared node represents the leaf below it. A second ROLLUP over only the
    shared turns sums the contributions of all members. That sum covers the subtree plus any
    ancestors with the same smallest member, whose contributions are then subtracted.
    """
    is_unshared = F.expr(_UNSHARED)
    node_savings = (F.col("n_convs") - 1) * F.col("tokens")
    conv_totals = (
        nodes.filter(f"{_SHARED} OR has_shared_parent")
        .groupBy("conv_id")
        .agg(
            F.count_if(is_unshared | F.col("is_leaf")).alias("n_leaves"),
            F.sum(node_savings).alias("saved_tokens"),
            F.min(F.when(is_unshared, F.col("depth") - 1)).alias("shared_turns"),
        )
    )
    n_shared_slots = F.coalesce(
        F.col("shared_turns") - F.col("base"), F.lit(len(turn_cols))
    )
    shared_blocks = (
        join_key_aggregates(blocks, conv_totals, "conv_id")
        .filter(n_shared_slots >= 0)
        .withColumns(
            {
                name: F.when(n_shared_slots > slot, F.col(name))
                for slot, name in enumerate(turn_cols)
            }
        )
    )
    sum_cols = "n_leaves", "saved_tokens"
    node_totals = _rollup_by_node(
        shared_blocks, turn_cols, *(f"sum({name}) AS {name}" for name in sum_cols)
    )
    children = nodes.filter("has_shared_parent").groupBy(F.col("parent").alias("node"))
    return (
        _with_preceding_totals(
            nodes.filter(_SHARED), ["depth"], {"saved_above": _Aggregator(node_savings)}
        )
        .join(node_totals.select("node", *sum_cols), "node")
        .join(children.agg(F.count("*").alias("n_children")), "node", "left")
        .fillna({"n_children": 0})
        .withColumn("saved_tokens", F.col("saved_tokens") - F.col("saved_above"))
        .drop("saved_above")
    )


def _with_preceding_totals(
    rows: DataFrame, order: Sequence[str], aggregators: Mapping[str, _Aggregator]
) -> DataFrame:
    """Add a running total per `conv_id` for each aggregator, excluding the current row.

    Rows are sorted within range buckets of the first `order` column, and the totals of preceding
    buckets are carried forward. This spreads a very long conversation across many tasks.
    """

    def aggregate_preceding(
        agg: _Aggregator, value: Column, keys: list[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return agg.aggregate(value).over(window)

    keys = ["conv_id", "stretch"]
    zero = F.lit(0).cast("long")
    rows = rows.withColumn("stretch", F.shiftright(order[0], _STRETCH_BITS))
    bucket_totals = rows.groupBy(*keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregators.items())
    )
    offset_cols = {
        f"carried_{name}": aggregate_preceding(agg, F.col(name), keys[:1], keys[1:])
        for name, agg in aggregators.items()
    }
    bucket_offsets = (
        bucket_totals.withColumns(offset_cols)
        .drop(*aggregators)
        .dropna(subset=list(offset_cols))
    )
    local_totals = {
        name: aggregate_preceding(agg, agg.value, keys, order)
        for name, agg in aggregators.items()
    }
    merged_totals = {
        name: agg.merge(F.coalesce(name, zero), F.coalesce(f"carried_{name}", zero))
        for name, agg in aggregators.items()
    }
    joined = join_key_aggregates(
        rows.withColumns(local_totals), bucket_offsets, keys, "left"
    )
    return joined.withColumns(merged_totals).drop("stretch", *offset_cols)


def _prefix_xor(half: str, turn_cols: Sequence[str], level: Column) -> Column:
    """Return the XOR of the given half of the hashes of a block's first `level` turns."""
    hashes = (
        F.when(
            (level > slot) & F.isnotnull(name),
            F.xxhash64(F.lit(half), F.col("base") + slot, name),
        ).otherwise(0)
        for slot, name in enumerate(turn_cols)
    )
    return reduce(_xor, hashes)


def _node_key(turn_cols: Sequence[str], level: Column) -> Column:
    halves = (
        _xor(F.col(half), _prefix_xor(half, turn_cols, level)) for half in _KEY_HALVES
    )
    return F.unhex(F.concat(*(F.lpad(F.hex(half), 16, "0") for half in halves)))


def _xor(first: Column, second: Column) -> Column:
    return first.bitwiseXOR(second)


def _digest_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
    )
    buffer = []
    for node, ranges in groupby(rows, itemgetter(0)):
        digest = hashlib.sha256(next(ranges)[1].encode())
        for _, ids in ranges:
            digest.update(f",{ids}".encode())
        buffer.append({"node": node, "ends_sha256": digest.hexdigest()})
        if len(buffer) == _DIGESTS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer = []
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)
