import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from reelhouse.llm import queries
from reelhouse.llm.sharding import assign_shards, assign_items_to_shards, write_shards
from tests.llm.corpus import (
    collect_sorted_tuples,
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_text,
)


def compute_shard_loads(assignments: list, metric) -> np.ndarray:
    """Sum `metric` per shard, asserting that each shard's slots are contiguous from 0."""
    slots, loads = defaultdict(list), Counter()
    for row in assignments:
        slots[row.shard].append(row.slot)
        loads[row.shard] += metric(row)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return np.array(list(loads.values()))


def test_assigns_item_to_shard_with_highest_dot_product():
    # Byte sizes are equal, so only the other dimensions can pair up complementary items.
    demands = np.array(
        [[0.5, 0.9, 0.1], [0.5, 0.1, 0.9], [0.5, 0.9, 0.1], [0.5, 0.1, 0.9]]
    )
    assert assign_items_to_shards(demands, 2).tolist() == [0, 1, 1, 0]


def test_balances_bytes_tokens_and_rows_and_colocates_duplicates(spark):
    rows = [
        (n, generate_text(n % 900, 5 + n % 900 % 90) if n % 3 else "x" * (n % 600))
        for n in range(2000)
    ]
    docs = documents(spark, rows)
    assignments = assign_shards(docs, 5, F.col("text"), bundles_per_shard=32).collect()
    for metric, max_skew in (
        (lambda r: r.size, 1.02),
        (lambda r: r.tokens, 1.1),
        (lambda r: 1, 1.1),
    ):
        loads = compute_shard_loads(assignments, metric)
        assert len(loads) == 5 and loads.max() <= max_skew * loads.mean()
    assert len({(row.payload, row.shard) for row in assignments}) == len(
        {text for _, text in rows}
    )
    repartitioned = assign_shards(
        docs.repartition(5), 5, F.col("text"), bundles_per_shard=32
    ).collect()
    assert sorted(repartitioned) == sorted(assignments)


def test_splits_group_larger_than_a_shard(spark):
    rows = [(n, generate_text(0 if n % 3 == 0 else n, 20)) for n in range(1500)]
    assignments = assign_shards(documents(spark, rows), 10).collect()
    sizes = compute_shard_loads(assignments, lambda row: row.size)
    assert len(sizes) == 10 and sizes.max() <= 1.03 * sizes.mean()
    assert all(row.is_cut == (row.doc_id % 3 == 0) for row in assignments)


def baseline_shard_loads(texts: list[str], num_shards: int) -> np.ndarray:
    """Return bytes, words and rows per shard, assigning each group of identical texts separately."""
    groups = [
        np.array([len(text.encode()) + 16, len(text.encode().split()), 1]) * count
        for text, count in Counter(texts).items()
    ]
    capacity = sum(groups) / num_shards
    loads = np.zeros((num_shards, 3), int)
    for group in sorted(groups, key=lambda group: -group[0]):
        candidates = [
            n for n in range(num_shards) if loads[n, 0] + group[0] <= capacity[0]
        ]
        scores = (1 - loads / capacity) @ (group / capacity)
        loads[
            max(candidates, key=scores.__getitem__, default=loads[:, 0].argmin())
        ] += group
    return loads


def test_bundled_shard_balance_is_close_to_unbundled_baseline(spark):
    def compute_actual_loads(texts: list[str], bundles: int) -> np.ndarray:
        docs = documents(spark, list(enumerate(texts)))
        assignments = (
            assign_shards(docs, 4, bundles_per_shard=bundles).orderBy("shard").collect()
        )
        metrics = (lambda row: row.size), (lambda row: row.tokens), (lambda row: 1)
        return np.column_stack(
            [compute_shard_loads(assignments, metric) for metric in metrics]
        )

    unbundled = [
        generate_text(n, 1 + n * 7 % 40).ljust(400 + 60 * n, "x") for n in range(60)
    ]
    assert (
        compute_actual_loads(unbundled, 256) == baseline_shard_loads(unbundled, 4)
    ).all()
    texts = [generate_text(n % 5000, 3 + n % 5000 % 60) for n in range(6000)]
    assert (
        compute_actual_loads(texts, 64).max(axis=0)
        <= 1.01 * baseline_shard_loads(texts, 4).max(axis=0)
    ).all()


def test_edge_case_rows_are_written_exactly_once(spark, tmp_path):
    docs = documents(spark, make_edge_case_rows())
    write_shards(docs, str(tmp_path / "shards"), 3)
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_tuples(stored.select("document.*")) == collect_sorted_tuples(
        docs
    )
    assert compute_shard_loads(stored.collect(), lambda row: 1).sum() == len(
        make_edge_case_rows()
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 4).count() == 0


def test_sharding_query_reports_sizes_and_balances_shards(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assignments = queries.balanced_shards(spark, data_dir).collect()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    texts = [(row.doc_id, (row.text or "").encode()) for row in docs]
    expected = sort_rows(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts
    )
    assert sort_rows(tuple(row[:3]) for row in assignments) == expected
    sizes = compute_shard_loads(assignments, lambda row: row.size)
    assert len(sizes) == 40 and sizes.max() <= 1.01 * sizes.min()
