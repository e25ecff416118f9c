"""Multi-block PageRank converges to the exact scores without materializing each iteration."""

import random

import numpy as np
import pytest

from reelhouse.operators import materialize, pagerank
from reelhouse.operators.graph import clique_pagerank
from tests.builders import make_df, collect_tuples


def test_multi_block_pagerank_converges_without_materializing_iterations(
    spark, monkeypatch
):
    rng, num_nodes = random.Random(3), 60
    cliques = [([node, node + 1], 1) for node in range(num_nodes - 1)]
    cliques += [
        (rng.sample(range(num_nodes // 2), 5), rng.randint(1, 4)) for _ in range(12)
    ]
    adjacency = np.zeros((num_nodes, num_nodes))
    for members, weight in cliques:
        adjacency[np.ix_(members, members)] += weight
    np.fill_diagonal(adjacency, 0)
    coefficients = np.eye(num_nodes) - 0.85 * adjacency / adjacency.sum(axis=0)
    exact_scores = np.linalg.solve(coefficients, np.full(num_nodes, 0.15 / num_nodes))

    store_calls = []
    original_store = materialize._store
    monkeypatch.setattr(
        materialize,
        "_store",
        lambda *args: store_calls.append(1) or original_store(*args),
    )
    monkeypatch.setattr(pagerank, "_MOST_MEMBERS", 70)
    cliques_df = materialize.materialize(
        make_df(spark, cliques, "members array<int>, weight bigint")
    )
    scores = dict(
        collect_tuples(clique_pagerank(cliques_df, tolerance=1e-4), "node", "score")
    )
    assert [scores[node] for node in range(num_nodes)] == pytest.approx(
        exact_scores, rel=1e-4
    )
    assert len(store_calls) <= 4
