"""Check generic operators against brute force on random data with skew, duplicates and ties."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.functions.times import time_slot
from reelhouse.operators import set_overlap
from reelhouse.operators.edit_distance import edit_distance_self_join
from reelhouse.operators.graph import (
    clique_pagerank,
    connected_components,
    member_pairs,
)
from reelhouse.operators.itemsets import frequent_itemsets
from reelhouse.operators.joins import join_key_aggregates
from reelhouse.operators.parallelism import tiled_join
from reelhouse.operators.ranking import (
    cumulative_histogram,
    exact_quantiles,
    sample_per_group,
)
from reelhouse.operators.set_overlap import most_similar_sets
from reelhouse.operators.timeline import (
    forward_asof_join,
    build_validity_periods,
    with_previous,
)
from tests.builders import at, collect_multiset, make_df, collect_tuples


@pytest.fixture
def rng():
    return random.Random(7)


def test_join_key_aggregates_is_null_safe(spark):
    df = make_df(spark, [("a",), (None,), (None,)], "key string")
    assert collect_multiset(
        join_key_aggregates(df, df.groupBy("key").count(), "key")
    ) == {("a", 1): 1, (None, 2): 2}


def test_exact_quantiles_use_nearest_rank(spark, rng):
    groups = {
        size: [rng.randint(-5, 30) for _ in range(size)] for size in (1, 2, 10, 30, 101)
    }
    df = make_df(
        spark, [(g, v) for g, values in groups.items() for v in values], "g int, v int"
    )
    quantiles = exact_quantiles("v", {"low": Fraction(1, 10), "middle": Fraction(1, 2)})
    result_df = cumulative_histogram(df, ["g"], "v").groupBy("g").agg(*quantiles)
    assert sorted(collect_tuples(result_df)) == [
        (n, sorted(values)[-(-n // 10) - 1], sorted(values)[-(-n // 2) - 1])
        for n, values in groups.items()
    ]


def test_sample_per_group_is_deterministic_and_uniform(spark):
    df = spark.range(4000).selectExpr("id div 10 AS g", "id")
    sample_df = sample_per_group(df, ["g"], ["id"], 3, seed=1)
    assert collect_multiset(sample_df) == collect_multiset(
        sample_per_group(df.repartition(3), ["g"], ["id"], 3, seed=1)
    )
    assert collect_multiset(sample_df) != collect_multiset(
        sample_per_group(df, ["g"], ["id"], 3, seed=2)
    )
    assert collect_multiset(sample_df, "place") == {(1,): 400, (2,): 400, (3,): 400}
    assert all(
        80 < count < 160
        for count in Counter(
            n % 10 for (n,) in collect_tuples(sample_df, "id")
        ).values()
    )


def test_with_previous_carries_values_across_time_slots(spark, rng):
    rows = [
        (rng.choice("aab"), at(minutes=m), rng.choice([None, m]))
        for m in rng.sample(range(900), 120)
    ]
    result_df = with_previous(
        make_df(spark, rows, "key string, t timestamp, v int"),
        ["key"],
        ["t"],
        time_slot("t", 1800),
        F.col("v"),
        "before",
    )
    assert collect_multiset(result_df, "t", "before") == Counter(
        (
            t,
            max(
                (v for k, u, v in rows if k == key and u < t and v is not None),
                default=None,
            ),
        )
        for key, t, _ in rows
    )


@pytest.mark.parametrize("inclusive", [False, True])
def test_forward_asof_join_matches_next_event_at_any_distance(spark, rng, inclusive):
    def make_random_rows(count):
        return [
            (rng.choice("aabc"), at(minutes=10 * rng.randrange(90)))
            for _ in range(count)
        ]

    rows = [*make_random_rows(150), ("a", None)]
    events = [event for event in make_random_rows(40) if event[0] != "c"]
    result_df = forward_asof_join(
        make_df(spark, rows, "key string, t timestamp"),
        "t",
        make_df(spark, events, "key string, e timestamp"),
        "e",
        ["key"],
        inclusive,
    )
    assert collect_multiset(result_df) == Counter(
        (
            key,
            t,
            min(
                (
                    e
                    for k, e in events
                    if t and k == key and (e > t or inclusive and e == t)
                ),
                default=None,
            ),
        )
        for key, t in rows
    )


def test_validity_periods_are_merged_across_time_slots(spark, rng):
    readings = sorted(
        (key, at(minutes=minute), rng.choice(["x"] * 6 + ["y", None]))
        for key, count in (("hot", 300), ("few", 5), ("one", 1))
        for minute in rng.sample(range(3000), count)
    )
    expected = []
    for key, key_readings in groupby(readings, lambda reading: reading[0]):
        starts = [
            next(run) for _, run in groupby(key_readings, lambda reading: reading[2])
        ]
        ends = [start[1] for start in starts[1:]] + [None]
        expected += [
            (key, n, v, t, end)
            for n, ((_, t, v), end) in enumerate(zip(starts, ends), 1)
        ]
    result_df = build_validity_periods(
        make_df(spark, readings, "key string, t timestamp, v string"), "key", "t", "v"
    )
    assert collect_multiset(result_df) == Counter(expected)


def test_connected_components_handles_long_chains(spark, rng):
    chain = rng.sample(range(100, 200), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((n, n + 1) for n in range(40)),
        (60, 60),
        (71, 70),
        (70, 71),
    ]
    components = dict(
        collect_tuples(
            connected_components(make_df(spark, edges, "node int, target int"))
        )
    )
    assert components == {n: 100 for n in range(101, 200)} | {
        n: 0 for n in range(1, 41)
    } | {71: 70}


def test_member_pairs_returns_all_pairs_for_large_groups(spark):
    groups_df = make_df(
        spark, [(list(range(70)),), ([],), ([1],)], "members array<int>"
    )
    assert collect_multiset(member_pairs(groups_df)) == Counter(
        permutations(range(70), 2)
    )


def test_pagerank_scores_are_within_tolerance(spark, rng):
    cliques = [
        ([0, *rng.sample(range(1, 80), rng.randint(1, 4))], rng.randint(1, 3))
        for _ in range(60)
    ]
    cliques += [([n, n + 1], 1) for n in range(79, 110)] + [
        ([111, n], 1) for n in range(112, 160)
    ]
    adjacency = np.zeros((160, 160))
    for members, weight in cliques:
        for a, b in permutations(members, 2):
            adjacency[a, b] += weight
    nodes = np.flatnonzero(adjacency.sum(0))
    adjacency = adjacency[np.ix_(nodes, nodes)]
    exact_scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(0),
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    scores = dict(
        collect_tuples(
            clique_pagerank(
                make_df(spark, cliques, "members array<int>, weight bigint")
            )
        )
    )
    assert scores == pytest.approx(dict(zip(nodes.tolist(), exact_scores)), rel=0.009)


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("bucket_limit", [3, 1000])
def test_edit_distance_self_join_matches_brute_force(spark, rng, bucket_limit):
    def make_word(max_length):
        return "".join(rng.choices("ab😀", k=rng.randint(0, max_length)))

    texts = {(rng.randint(1, 2), make_word(5)) for _ in range(60)} | {
        (1, f"{make_word(2)}the end{make_word(4)}") for _ in range(120)
    }
    result_df = edit_distance_self_join(
        make_df(spark, texts, "block int, t string"), ["block"], "t", 2, bucket_limit
    )
    assert Counter(
        (block, *sorted([a, b]), d) for block, a, b, d in collect_tuples(result_df)
    ) == Counter(
        (block, a, b, levenshtein(a, b))
        for (block, a), (other_block, b) in combinations(sorted(texts), 2)
        if block == other_block and levenshtein(a, b) <= 2
    )


def expected_best_matches(sets):
    expected = {}
    for item, members in sets.items():
        matches = [
            (
                -len(members & other_members) / len(members | other_members),
                other,
                len(members & other_members),
            )
            for other, other_members in sets.items()
            if other != item and len(members & other_members) >= 2
        ]
        expected |= {
            (item, rank, other, overlap, -neg_jaccard): 1
            for rank, (neg_jaccard, other, overlap) in enumerate(sorted(matches)[:5], 1)
        }
    return expected


def make_memberships_df(spark, sets):
    rows = [(item, member) for item, members in sets.items() for member in members]
    return make_df(spark, rows, "item string, member string")


@pytest.mark.parametrize(
    ("rare_up_to", "short_up_to"), [(1000, 8), (6, 8), (6, 3), (0, 0)]
)
def test_most_similar_sets_is_exact_for_every_strategy(
    spark, rng, rare_up_to, short_up_to
):
    frequent_members = [f"star{n}" for n in range(7)]
    sets = {
        f"s{n}": {
            *rng.sample(frequent_members, rng.choice([0, 1, 2, 3, 6])),
            *(f"p{rng.randrange(90)}" for _ in range(rng.randint(1, 4))),
        }
        for n in range(110)
    } | {f"copy{n}": set(frequent_members[:4]) for n in range(12)}
    result_df = most_similar_sets(
        make_memberships_df(spark, sets), 5, 2, rare_up_to, short_up_to
    )
    assert collect_multiset(result_df) == expected_best_matches(sets)


def test_most_similar_sets_avoids_quadratic_join_on_common_members(spark, monkeypatch):
    common_members = {f"regular{n}" for n in range(10)}
    sets = {
        f"s{host}-{guest}": {*common_members, f"host{host}", f"guest{guest}"}
        for host in range(20)
        for guest in range(20)
    }
    joined_dfs = []

    def spy_tiled_join(*args):
        joined_dfs.append(tiled_join(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(set_overlap, "tiled_join", spy_tiled_join)
    assert collect_multiset(
        most_similar_sets(make_memberships_df(spark, sets), 5, rare_up_to=6)
    ) == expected_best_matches(sets)
    # Joining on every member would produce 400 * 400 rows for each of the ten common members.
    assert 0 < sum(df.count() for df in joined_dfs) <= 400 * 20 * 3


def test_frequent_itemsets_includes_itemsets_at_min_support(spark, rng):
    baskets = [set(rng.sample("abcdefg", rng.randint(1, 4))) for _ in range(69)] + [
        {"rare"}
    ]
    counts = defaultdict(int)
    for basket in baskets:
        for size in range(1, 5):
            for items in combinations(sorted(basket), size):
                counts[items] += 1
    basket_items_df = make_df(
        spark,
        [(n, item) for n, b in enumerate(baskets) for item in b] * 2,
        "basket int, item string",
    )
    actual = {
        tuple(items): metrics
        for items, *metrics in collect_tuples(
            frequent_itemsets(basket_items_df, Fraction(4, 70))
        )
    }
    assert actual == {
        items: [
            count,
            pytest.approx(count / 70 / np.prod([counts[(i,)] / 70 for i in items])),
        ]
        for items, count in counts.items()
        if len(items) > 1 and count >= 4
    }
