"""Tests for detecting and collapsing periodic runs. All repetitive texts are synthetic."""

import hashlib
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelhouse.llm.periodic import (
    RunRules,
    collapse_periodic_runs,
    find_periodic_runs,
    periodic_runs,
)
from reelhouse.llm.queries import run_report
from reelhouse.llm.words import split_words
from tests.builders import get_final_plan
from tests.llm.corpus import (
    collect_sorted_tuples,
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_text,
)


def plain_runs(words: list, rules: RunRules = RunRules()) -> list[tuple]:
    """Return (start, length, period) for each run by brute force over all periods and positions."""
    hashes = np.array([hash(word) for word in words])
    runs = []
    for period in range(1, len(words) // rules.min_repeats + 1):
        match_mask = np.concatenate([[0], hashes[period:] == hashes[:-period], [0]])
        for start, end in np.flatnonzero(np.diff(match_mask)).reshape(-1, 2).tolist():
            if end + period - start >= max(rules.min_words, rules.min_repeats * period):
                run_words = words[start : end + period]
                if not any(
                    run_words[shift:] == run_words[:-shift]
                    for shift in range(1, period)
                ):
                    runs.append((start, len(run_words), period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def expected_report(doc_id: int | None, words: list[bytes]) -> tuple:
    runs = plain_runs(words)
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    collapsed_text = b" ".join(
        word for i, word in enumerate(words) if i not in dropped_positions
    )
    serialized_runs = "".join("{},{},{}\n".format(*run) for run in runs).encode()
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    digests = (
        hashlib.sha256(text).hexdigest() for text in (serialized_runs, collapsed_text)
    )
    return doc_id, len(runs), *top_run_stats, *digests


def generate_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    """Generate nested repeats over a three-word vocabulary, some ending in a partial repeat."""
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1)
    ]
    return unit * rng.randint(1, 5) + unit[: rng.randrange(len(unit))]


def found_in(texts: list[list[str]], rules: RunRules = RunRules()) -> list[list[tuple]]:
    return periodic_runs(
        split_words(pa.array(map(" ".join, texts), pa.string())), rules
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", max_size=60), max_size=3),
    st.integers(1, 12),
    st.integers(3, 4),
)
def test_short_runs_match_brute_force(texts, min_words, min_repeats):
    rules, texts = RunRules(min_words, min_repeats), list(map(list, texts))
    assert found_in(texts, rules) == [plain_runs(words, rules) for words in texts]


def test_nested_and_overlapping_runs_match_brute_force():
    rng, fibonacci = random.Random(1), ["a", "ab"]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [
        list(fibonacci[-1]),
        *(generate_nested_repeats(rng, 1 + n % 3) for n in range(300)),
    ]
    expected = list(map(plain_runs, texts))
    assert found_in(texts) == expected and sum(map(len, expected)) > 500


def test_minimum_run_length_is_exact_for_every_period():
    for period in range(1, 70):
        min_length = max(24, 3 * period)
        words = [f"w{pos % period}" for pos in range(min_length)]
        assert found_in([words[:-1], words]) == [[], [(0, min_length, period)]]


def test_multi_megabyte_single_word_runs_avoid_quadratic_time():
    unit = ["again"] * 300_000 + ["stop"]
    inner_runs = [(i * len(unit), 300_000, 1) for i in range(3)]
    assert found_in([unit * 3]) == [
        [inner_runs[0], (0, 3 * len(unit), len(unit)), *inner_runs[1:]]
    ]


def test_reports_and_collapses_runs_with_edge_case_rows_and_ties(spark):
    periodic_row = (8, "\tBuy  " + "it\nnow " * 20 + "or not ")
    tied_row = (
        9,
        "a b " * 24
        + "and "
        + "c " * 24
        + "x\xa0x " * 23
        + f"{generate_text(9, 700)} " * 3,
    )
    rows = [*make_edge_case_rows(), periodic_row, periodic_row, tied_row]
    report_df = run_report(documents(spark, rows))
    assert collect_sorted_tuples(report_df) == sort_rows(
        expected_report(row[0], (row[1] or "").encode().split()) for row in rows
    )
    assert get_final_plan(report_df).count("ArrowEvalPython") == 1
    collapsed_df = collapse_periodic_runs(documents(spark, rows[:-1]))
    expected = [*make_edge_case_rows(), *[(8, "\tBuy  it\nnow or not ")] * 2]
    assert collect_sorted_tuples(collapsed_df) == collect_sorted_tuples(
        documents(spark, expected)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_periodic_runs(documents(spark, [])).count() == 0
