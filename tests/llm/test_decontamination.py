import random

import pytest

from reelhouse.llm import qgram_filter, queries
from reelhouse.llm.decontamination import LeakRules, drop_contaminated, find_leaks
from reelhouse.llm.folding import fold_text
from tests.llm.corpus import (
    collect_sorted_tuples,
    documents,
    edit_distance,
    make_edge_case_rows,
    sort_rows,
    generate_text,
)

BENCHMARK_ITEMS = [
    (1, generate_text(101, 25)),
    (2, generate_text(102, 100)),
    (3, None),
    (4, ""),
    (5, "ba de"),
    (None, generate_text(103, 20)),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


def test_fold_text_normalizes_case_punctuation_and_whitespace():
    assert fold_text(" “Élan”,\n\tVITAL—x2\x00😀 ") == "élan vital x2"


@pytest.mark.parametrize("error_rate", [0, 0.1, 0.25])
def test_qgram_search_matches_full_alignment(monkeypatch, error_rate):
    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", 200)
    rng = random.Random(1)
    patterns = [generate_text(n, 6 + 2 * n) for n in range(5)] + ["ab" * 20]
    texts = [
        generate_text(n, n % 4)
        + apply_random_edits(
            pattern, rng.randint(0, int(len(pattern) * error_rate * 1.6) + 1), rng
        )
        + generate_text(n, n % 3)
        for n in range(20, 40)
        for pattern in patterns
    ]
    # A pattern split across adjacent texts must not match.
    texts += [patterns[4][:35], patterns[4][35:], ""]
    min_edits = {}
    for match in qgram_filter.QGramIndex(patterns, error_rate).search(texts):
        min_edits[match[:2]] = min(match.edits, min_edits.get(match[:2], match.edits))
    normalized_texts = [
        qgram_filter.fold_texts([text]).codes[1:-1].tobytes().decode("utf-32-le")
        for text in texts
    ]
    distances = {
        (pattern_idx, row): edit_distance(pattern, text, free_ends=True)
        for pattern_idx, pattern in enumerate(patterns)
        for row, text in enumerate(normalized_texts)
    }
    expected = {
        key: d
        for key, d in distances.items()
        if d <= len(patterns[key[0]]) * error_rate
    }
    assert min_edits == expected and 20 < len(expected) < len(texts)


@pytest.mark.parametrize("block_parts", [3, 4096])
def test_locates_leaks_and_drops_contaminated_documents(spark, block_parts):
    first_item = BENCHMARK_ITEMS[0][1]
    long_item = BENCHMARK_ITEMS[1][1]
    reformatted = first_item.upper().replace(" ", ",\n ")
    contaminated_rows = [
        (10, f"😀 {reformatted}!"),
        (
            11,
            f"{generate_text(11, 20_000)} {apply_random_edits(first_item, 8, random.Random(1))}",
        ),
        (12, long_item[100:450]),
        (None, BENCHMARK_ITEMS[5][1]),
    ]
    docs_df = documents(
        spark, [*make_edge_case_rows(), *contaminated_rows, contaminated_rows[0]]
    )
    rules = LeakRules(block_parts=block_parts)
    benchmark_df = benchmark(spark, [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[0]])
    leaks_df = find_leaks(docs_df, benchmark_df, rules).cache()
    assert set(collect_sorted_tuples(leaks_df, "doc_id", "item_id")) == {
        (10, 1),
        (11, 1),
        (12, 2),
        (None, None),
    }
    assert (
        collect_sorted_tuples(leaks_df.filter("doc_id = 10"))
        == [(10, 1, 0, 2, 2 + len(reformatted), 0)] * 2
    )
    assert collect_sorted_tuples(
        drop_contaminated(docs_df, benchmark_df, rules)
    ) == collect_sorted_tuples(documents(spark, make_edge_case_rows()))


def test_detects_excerpts_from_start_middle_and_end_of_item(spark):
    items = [(1, generate_text(201, 60)[:233]), (2, generate_text(202, 90)[:394])]
    spans = [
        (1, 0, 180),
        (1, 53, 233),
        (2, 47, 347),
        *((2, n, n + 79) for n in range(0, 315, 7)),
    ]
    excerpts = [items[item_id - 1][1][start:end] for item_id, start, end in spans]
    # Apply synthetic edits.
    excerpts[1] = apply_random_edits(excerpts[1], 9, random.Random(2))
    texts = [f"{'0' * 20}{excerpt}{'0' * 20}" for excerpt in excerpts]
    docs_df = documents(spark, [*enumerate(texts), (-1, items[1][1][100:140])])
    leaks = sorted(find_leaks(docs_df, benchmark(spark, items)).collect())
    assert [leak[:2] for leak in leaks] == [
        (n, span[0]) for n, span in enumerate(spans)
    ]
    for leak, text in zip(leaks, texts):
        assert leak.start < 20 + 16 and leak.end > len(text) - 20 - 16
        matched_text = fold_text(text[leak.start : leak.end])
        item_text = items[leak.item_id - 1][1]
        assert leak.edits == edit_distance(matched_text, item_text, free_ends=True)
    assert collect_sorted_tuples(
        drop_contaminated(docs_df, benchmark(spark, items)), "doc_id"
    ) == [(-1,)]


def test_short_items_require_exact_whole_word_match(spark):
    benchmark_df = benchmark(
        spark, [(1, "Who wrote the opera Carmen?"), (2, "Yes."), (3, "ba de fi")]
    )
    texts = [
        "😀 Quiz: “WHO wrote the opera, Carmen”? Go.",
        "who wrote the opera carmen",
        " (yes) ",
        "Who wrote the opera Carmencita? Yes, who wrote the opera Carman?",
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    assert collect_sorted_tuples(find_leaks(docs_df, benchmark_df)) == [
        (0, 1, 0, 9, 36, 0),
        (1, 1, 0, 0, 26, 0),
        (2, 2, 0, 2, 5, 0),
    ]
    assert collect_sorted_tuples(
        drop_contaminated(docs_df, benchmark_df), "doc_id"
    ) == [(3,)]

    rng = random.Random(1)
    texts = [
        " ".join(rng.choices(["ba", "de", "fi", "aba", "fie"], k=40))
        for _ in range(200)
    ]
    leaks = find_leaks(documents(spark, list(enumerate(texts))), benchmark_df).collect()
    expected = {n for n, text in enumerate(texts) if " ba de fi " in f" {text} "}
    assert {row.doc_id for row in leaks} == expected and 20 < len(expected) < 180
    assert {texts[row.doc_id][row.start : row.end] for row in leaks} == {"ba de fi"}


def test_handles_empty_documents_or_benchmark(spark):
    docs_df = documents(spark, make_edge_case_rows())
    assert find_leaks(documents(spark, []), benchmark(spark)).count() == 0
    assert find_leaks(docs_df, benchmark(spark, [])).count() == 0
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == len(
        make_edge_case_rows()
    )


def test_query_returns_exactly_the_leaked_items(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    docs, items = (
        spark.read.parquet(f"{data_dir}/{t}.parquet").collect()
        for t in ("documents", "benchmark")
    )
    expected = [
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text in doc.text
    ]
    leaks_df = (
        queries.benchmark_leaks(spark, data_dir).select("doc_id", "item_id").distinct()
    )
    assert expected and collect_sorted_tuples(leaks_df) == sort_rows(expected)
