import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from reelhouse.llm import queries
from reelhouse.llm.pigeonring import find_near_duplicate_edges
from reelhouse.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    collect_sorted_tuples,
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_text,
)


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def close(left: int, right: int, max_distance: int) -> bool:
    return ((left ^ right) % 2**64).bit_count() <= max_distance


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(0, 4), (2, 512), (2, 8), (3, 64)]
)
def test_edges_yield_same_components_as_all_pairs_comparison(
    spark, distance, bucket_size
):
    rng, values = random.Random(distance), set()
    # Generate dense clusters that overflow buckets at several levels, then random walks with
    # step sizes near the Hamming distance threshold.
    for centre in (0, rng.getrandbits(64)):
        values |= {
            centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            for _ in range(250)
        }
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(5):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randint(0, 1))
            )
            values.add(value)
    signed = [value - (value >> 63 << 64) for value in values]
    df = spark.createDataFrame([(value,) for value in signed], "fingerprint long")
    pairs = [(a, b) for a in signed for b in signed if a < b and close(a, b, distance)]
    edges = find_near_duplicate_edges(df, distance, bucket_size).collect()
    assert connected_components(signed, edges) == connected_components(signed, pairs)


def test_edge_case_rows_get_fingerprints_and_groups(spark):
    rows = [
        *make_edge_case_rows(),
        (6, "Two WORDS"),
        (7, "two\twords"),
        (8, "a b c d"),
        (9, generate_text(1, 70)),
    ]
    result = near_duplicate_groups(documents(spark, rows)).collect()
    fingerprints = sort_rows((row.doc_id, row.fingerprint % 2**64) for row in result)
    assert fingerprints == sort_rows(
        (row[0], reference_fingerprint(row[1])) for row in rows
    )
    duplicates = sort_rows(
        (row.doc_id, row.component_id)
        for row in result
        if row.doc_id != row.component_id
    )
    assert duplicates == sort_rows([(2, 1), (3, 1), (None, 1), (7, 6), (None, 9)])


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_text(6, 5000)
    near_duplicates = [
        (n, long_text if n % 2 else long_text + " more") for n in range(20, 60)
    ]
    same_id_rows = [
        (70, generate_text(7, 50)),
        (70, generate_text(7, 50).upper().replace("É", "é")),
    ]
    docs = documents(spark, [*make_edge_case_rows(), *near_duplicates, *same_id_rows])
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns and set(
        collect_sorted_tuples(deduped)
    ) <= set(collect_sorted_tuples(docs))
    assert collect_sorted_tuples(deduped, "doc_id") == sort_rows(
        (n,) for n in (1, None, 4, 5, 5, -7, 2**62, 20, 70)
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        near_duplicate_groups(docs).count() == drop_near_duplicates(docs).count() == 0
    )


def test_simhash_query_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    docs = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", F.col("text"))
        .collect()
    )
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in docs}
    component_ids = connected_components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if close(fingerprints[a], fingerprints[b], 2)
        ],
    )
    expected = sort_rows(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    )
    assert collect_sorted_tuples(queries.simhash_groups(spark, data_dir)) == expected
