"""All chat turns in this module are synthetic test data."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from reelhouse.llm import prefix_trie
from reelhouse.llm.prefix_trie import (
    build_prefix_trie,
    with_end_digests,
    with_last_turns,
)
from reelhouse.llm.queries import trie_report
from tests.llm.corpus import collect_sorted_tuples, sort_rows
from tests.llm.dialogues import group_sorted_turns, make_edge_case_turns, make_turns_df

REPORT_COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()


def expected_trie_rows(conversations: dict) -> list[tuple]:
    """Compute the expected `REPORT_COLUMNS` rows using a dict-based reference trie."""
    root = {
        "members": [],
        "ends": [],
        "children": {},
        "bytes": 0,
        "depth": 0,
        "parent": None,
    }
    nodes = [root]
    for conv_id in sorted(
        conversations, key=lambda conv_id: (conv_id is None, conv_id)
    ):
        node = root
        root["members"].append(conv_id)
        for turn in conversations[conv_id]:
            if turn not in node["children"]:
                attrs = {
                    "bytes": len(turn[1].encode()),
                    "depth": node["depth"] + 1,
                    "parent": node,
                }
                nodes.append({"members": [], "ends": [], "children": {}, **attrs})
                node["children"][turn] = nodes[-1]
            node = node["children"][turn]
            node["members"].append(conv_id)
        node["ends"] += [] if conv_id is None else [str(conv_id)]
    for node in reversed(nodes):
        children = node["children"].values()
        node["leaves"] = sum(child["leaves"] for child in children) or 1
        node["saved"] = (len(node["members"]) - 1) * node["bytes"] + sum(
            c["saved"] for c in children
        )
    return sort_rows(
        (
            node["members"][0],
            node["depth"],
            node["parent"] and node["parent"]["members"][0],
            len(node["members"]),
            len(node["children"]),
            node["leaves"],
            node["saved"],
            hashlib.sha256(",".join(node["ends"]).encode()).hexdigest(),
        )
        for node in nodes
    )


def by_digest(role: str, text: str) -> bytes:
    return hashlib.md5(f"{len(role)}:{role}:{text}".encode()).digest()


def test_small_trie_matches_hand_computed_values(spark):
    conversations = {7: ["hi", "yes é"], 8: ["hi", "no"], 9: ["hi"], 10: ["hi", "no"]}
    rows = [
        (conv_id, n, "user", text)
        for conv_id, turns in conversations.items()
        for n, text in enumerate(turns)
    ]
    trie = build_prefix_trie(
        make_turns_df(spark, rows), tokens=F.size(F.split("text", " "))
    )
    assert sorted(
        collect_sorted_tuples(trie.nodes, *REPORT_COLUMNS[:-1], "tokens"),
        key=lambda row: row[:2],
    ) == [
        (7, 0, None, 4, 1, 2, 4, 0),
        (7, 1, 7, 4, 2, 2, 4, 1),
        (7, 2, 7, 1, 0, 1, 0, 2),
        (8, 2, 7, 2, 0, 1, 1, 1),
    ]
    end_nodes = trie.ends.withColumnRenamed("conv_id", "whole").join(trie.nodes, "node")
    assert sorted(collect_sorted_tuples(end_nodes, "whole", "conv_id", "depth")) == [
        (7, 7, 2),
        (8, 8, 2),
        (9, 7, 1),
        (10, 8, 2),
    ]


@pytest.mark.parametrize("block_turns", [1, 3, 8])
def test_trie_matches_reference_for_any_block_size(spark, monkeypatch, block_turns):
    monkeypatch.setattr(prefix_trie, "_STRETCH_BITS", 3)
    monkeypatch.setattr(prefix_trie, "_ID_RANGE_BITS", 2)
    rng, sequences = random.Random(block_turns), [[]]
    choices = [
        ("user", "a"),
        ("assistant", "a"),
        ("user", "bé"),
        ("use", "ra"),
        ("user", ""),
    ]
    for _ in range(200):
        prefix = rng.choice(sequences)
        prefix = prefix[: rng.choice([len(prefix), rng.randint(0, len(prefix))])]
        sequences.append(prefix + rng.choices(choices, k=rng.choice([0, 0, 1, 2, 9])))
    # Identical blocks in a different order or after a different prefix must map to distinct nodes.
    a = [choices[0]] * block_turns
    b = [choices[2]] * block_turns
    sequences += [a + b + a, b + a + a, b + b + a, a * 40, a * 40 + b]
    conversations = dict(zip(rng.sample(range(-50, 500), len(sequences)), sequences))
    rows = [
        (c, 3 * n, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    conv_ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    trie = build_prefix_trie(
        make_turns_df(spark, rows), conv_ids, block_turns=block_turns
    )
    assert collect_sorted_tuples(
        with_end_digests(trie), *REPORT_COLUMNS
    ) == expected_trie_rows(conversations)


def test_edge_case_turns_match_reference(spark):
    expected = expected_trie_rows(group_sorted_turns(make_edge_case_turns(), by_digest))
    assert (
        collect_sorted_tuples(trie_report(make_turns_df(spark, make_edge_case_turns())))
        == expected
    )


@pytest.mark.parametrize("texts", [["abcd"], ["ab", "ab", "abc", "abcde", "abxy", "z"]])
def test_conversations_can_end_or_diverge_at_block_boundary(spark, texts):
    rows = [
        (c, n, "user", text)
        for c, turns in enumerate(texts)
        for n, text in enumerate(turns)
    ]
    trie = build_prefix_trie(make_turns_df(spark, rows), block_turns=2)
    assert collect_sorted_tuples(
        with_end_digests(trie), *REPORT_COLUMNS
    ) == expected_trie_rows(group_sorted_turns(rows))


def test_empty_input_has_no_root_node(spark):
    assert trie_report(make_turns_df(spark, [])).count() == 0


def test_trie_round_trips_conversations_and_root_reports_savings(spark):
    rows = make_edge_case_turns()
    rows += [
        (c, n, "user", text)
        for c in (7, 8, 9)
        for n, text in enumerate(["hé", str(c % 2)])
    ]
    turns = make_turns_df(spark, rows)
    trie = build_prefix_trie(turns)
    nodes_by_key = {
        row.node: row for row in with_last_turns(trie.nodes, turns).collect()
    }

    def reconstruct_turns(key: bytes) -> list[tuple]:
        node = nodes_by_key[key]
        return (
            [*reconstruct_turns(node.parent), (node.role, node.text)]
            if node.depth
            else []
        )

    assert {
        conv_id: reconstruct_turns(end) for conv_id, end in trie.ends.collect()
    } == group_sorted_turns(rows)
    input_bytes = sum(len(text.encode()) for *_, text in rows if text)
    stored_bytes = sum(
        len(node.text.encode()) for node in nodes_by_key.values() if node.depth
    )
    assert (
        input_bytes - stored_bytes
        == trie.nodes.filter("depth = 0").first().saved_tokens
        == 7
    )
