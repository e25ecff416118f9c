import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelhouse.llm import queries
from reelhouse.llm.arrays import winnow
from reelhouse.llm.chaining import GAP_COST, Fragment, chain_fragments
from reelhouse.llm.passages import find_repeated_passages, remove_passages
from reelhouse.llm.qgram_filter import substring_edit_distance
from tests.llm.corpus import (
    collect_sorted_tuples,
    documents,
    edit_distance,
    make_edge_case_rows,
    generate_text,
)


@given(st.lists(st.integers(0, 9), min_size=1, max_size=40), st.integers(1, 12))
def test_winnow_selects_minima_of_every_window(values, window_size):
    windows = [
        range(i, min(i + window_size, len(values)))
        for i in range(max(len(values) - window_size, 0) + 1)
    ]
    minima = {
        i for span in windows for i in span if values[i] == min(values[j] for j in span)
    }
    assert winnow(np.array(values, np.uint64), window_size).tolist() == sorted(minima)


@settings(deadline=None)
@given(
    st.sets(
        st.builds(
            Fragment, st.integers(0, 200), st.integers(0, 200), st.integers(0, 30)
        ),
        min_size=1,
    )
)
def test_best_chain_score_matches_quadratic_reference(fragments):
    def gap_penalty(prev: Fragment, current: Fragment) -> float:
        dx = current.x - prev.x - prev.spread
        dy = current.y - prev.y - prev.spread
        return GAP_COST * (dx + dy) if min(dx, dy) > 0 else np.inf

    fragments, scores = sorted(fragments), {}
    for fragment in fragments:
        scores[fragment] = (
            fragment.spread
            + 8
            + max([0, *(scores[prev] - gap_penalty(prev, fragment) for prev in scores)])
        )
    chains = chain_fragments(fragments, 8)
    score = sum(fragment.spread + 8 for fragment in chains[0]) - sum(
        map(gap_penalty, chains[0], chains[0][1:])
    )
    assert score == pytest.approx(max(scores.values()))
    assert sorted(fragment for chain in chains for fragment in chain) == fragments


def test_minimum_passage_length_is_fifty_words(spark):
    rows, expected = [], []
    for n in range(60):
        length = 50 - n % 2
        shared = generate_text(1000 + n, length)
        rows += [
            (n, f"{f'x{n} ' * n}{shared} left"),
            (100 + n, f"{'y ' * 3}{shared.upper().replace('É', 'é')}"),
        ]
        if length == 50:
            expected.append((100 + n, n, 3, 53, n, n + 50, 0, 1.0))
    assert sorted(find_repeated_passages(documents(spark, rows)).collect()) == expected


def test_edited_passages_are_aligned(spark):
    rng = random.Random(1)
    words = generate_text(1, 400).split()
    edited = list(words)
    for pos in range(380, 10, -25):
        edited[pos : pos + 1] = rng.choice([[], ["new"], ["new", edited[pos]]])
    edited[200:200] = generate_text(2, 15).split()
    rows = [
        (1, " ".join(words)),
        (2, f"{generate_text(3, 30)} {' '.join(edited)} {generate_text(4, 30)}"),
    ]
    (match,) = find_repeated_passages(documents(spark, rows)).collect()
    assert match[:6] == (2, 1, 30, 30 + len(edited), 0, 400)
    assert (
        edit_distance(words, edited) <= match.edits <= edit_distance(words, edited) + 3
    )


def test_detects_edited_passages_down_to_similarity_threshold(spark):
    rng, rows, expected = random.Random(2), [], set()
    for n in range(300):
        words = generate_text(2000 + n, rng.randint(50, 100)).split()
        # Apply synthetic edits.
        edited = list(words)
        num_edits = len(words) * (5, 10, 15, 20)[n % 4] // 100
        for pos in sorted(
            rng.sample(range(2, len(words) - 2), num_edits), reverse=True
        ):
            edited[pos : pos + 1] = rng.choice([[], ["new"], ["new", edited[pos]]])
        rows += [
            (n, f"{f'x{n} ' * n}{' '.join(words)}"),
            (1000 + n, f"y {' '.join(edited)} z"),
        ]
        if edit_distance(words, edited) * 5 <= max(len(words), len(edited)):
            expected.add((1000 + n, n))
    matches = find_repeated_passages(documents(spark, rows)).collect()
    assert len(expected) == 300 and {row[:2] for row in matches} == expected
    words_by_doc = {doc_id: text.split() for doc_id, text in rows}
    for row in matches:
        source_words = words_by_doc[row.source_id][row.source_start : row.source_end]
        assert (
            edit_distance(words_by_doc[row.doc_id][row.start : row.end], source_words)
            <= row.edits
        )
        assert row.similarity >= 0.8


def test_common_passage_is_paired_only_with_earliest_document(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 40)} a{n} {generate_text(-1000, 60)} b{n} {generate_text(n + 500, 9)}",
        )
        for n in range(300)
    ]
    matches_df = find_repeated_passages(documents(spark, rows))
    assert sorted(matches_df.select("doc_id", "source_id").collect()) == [
        (n, 0) for n in range(1, 300)
    ]


def test_detects_single_word_run_despite_shorter_earlier_runs(spark):
    rows = [
        (n, f"{generate_text(n, 20)} a{n} {'la ' * length}b{n}")
        for n, length in enumerate((30, 49, 50, 70))
    ]
    matches_df = find_repeated_passages(documents(spark, rows))
    assert set(collect_sorted_tuples(matches_df, "doc_id", "source_id")) == {(3, 2)}


def test_finds_and_removes_duplicate_passages_in_edge_case_rows(spark):
    long_text = generate_text(5, 30_000)
    periodic_text = "again and " * 400
    extra_rows = [
        (10, f"Before\n{long_text}  after\n"),
        (11, periodic_text),
        (12, periodic_text),
        (13, generate_text(1, 70)),
    ]
    docs_df = documents(spark, [*make_edge_case_rows(), *extra_rows, extra_rows[2]])
    matches_df = find_repeated_passages(docs_df).cache()
    assert set(collect_sorted_tuples(matches_df, "doc_id", "source_id")) == {
        (2**62, 10),
        (12, 11),
    }
    expected = [
        *make_edge_case_rows()[:-1],
        (2**62, ""),
        *extra_rows[:2],
        (12, " "),
        (12, " "),
        extra_rows[3],
    ]
    assert collect_sorted_tuples(
        remove_passages(docs_df, matches_df)
    ) == collect_sorted_tuples(documents(spark, expected))


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_passages(documents(spark, [])).count() == 0


def test_query_covers_all_exact_duplicates_with_valid_matches(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    docs = sorted(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    words_by_doc = {doc_id: text.encode().lower().split() for doc_id, text in docs}
    first_doc_by_hash, duplicate_positions = {}, set()
    for doc_id, words in words_by_doc.items():
        for start in range(len(words) - 49):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words[start : start + 50])), doc_id
                )
                < doc_id
            ):
                duplicate_positions.add((doc_id, start + 25))
    matches = queries.repeated_passages(spark, data_dir).collect()
    assert duplicate_positions <= {
        (row.doc_id, pos) for row in matches for pos in range(row.start, row.end)
    }
    for row in (row for row in matches if row.end - row.start < 300):
        source_words = words_by_doc[row.source_id][row.source_start : row.source_end]
        assert (
            edit_distance(words_by_doc[row.doc_id][row.start : row.end], source_words)
            <= row.edits
        )
        assert row.similarity >= 0.8


def _repeated_words(texts: list[str], ngram_size: int = 50) -> set[tuple[int, int]]:
    """Brute-force the (row, position) of each word in an n-gram shared with an earlier text."""
    first_row_by_ngram = {}
    duplicate_positions = set()
    for row, words in enumerate(text.split() for text in texts):
        for start in range(len(words) - ngram_size + 1):
            if (
                first_row_by_ngram.setdefault(
                    tuple(words[start : start + ngram_size]), row
                )
                < row
            ):
                duplicate_positions.update(
                    (row, pos) for pos in range(start, start + ngram_size)
                )
    return duplicate_positions


def test_detects_passage_fully_covered_by_earlier_excerpts(spark):
    passage = generate_text(1, 90).split()
    excerpts = [" ".join(passage[start : start + 30]) for start in range(0, 70, 10)]
    texts = [
        f"{generate_text(10 + n, 60)} {excerpt} {generate_text(20 + n, 60)}"
        for n, excerpt in enumerate(excerpts)
    ]
    texts += [
        f"{generate_text(30, 7)} {' '.join(passage)}",
        f"{' '.join(passage)} {generate_text(31, 40)}",
    ]
    matches_df = find_repeated_passages(documents(spark, list(enumerate(texts))))
    assert collect_sorted_tuples(matches_df) == [(8, 7, 0, 90, 7, 97, 0, 1.0)]


def test_detects_edited_passage_fully_covered_by_earlier_excerpts(spark):
    passage = generate_text(1, 90).split()
    excerpts = [" ".join(passage[start : start + 30]) for start in range(0, 70, 10)] * 5
    texts = [
        f"{generate_text(50 + n, 60)} {excerpt} {generate_text(99 + n, 60)}"
        for n, excerpt in enumerate(excerpts)
    ]
    # Apply synthetic edits.
    edited = ["new" if pos % 30 == 15 else word for pos, word in enumerate(passage)]
    texts += [
        f"{generate_text(30, 7)} {' '.join(passage)}",
        f"{' '.join(edited)} {generate_text(31, 40)}",
    ]
    matches_df = find_repeated_passages(documents(spark, list(enumerate(texts))))
    assert collect_sorted_tuples(matches_df) == [(36, 35, 0, 90, 7, 97, 3, 1 - 3 / 90)]


def test_matches_cover_all_duplicate_spans_in_boilerplate_text(spark):
    rng = random.Random(3)
    phrases = [generate_text(n, rng.randint(9, 24)) for n in range(7)] + [
        "ha " * 23,
        "tick tock " * 9,
    ]
    texts = [" ".join(rng.choices(phrases, k=rng.randint(2, 14))) for _ in range(150)]
    matches = find_repeated_passages(documents(spark, list(enumerate(texts)))).collect()
    covered = {
        (match.doc_id, pos)
        for match in matches
        for pos in range(match.start, match.end)
    }
    assert set() < _repeated_words(texts) <= covered
    for match in matches:
        doc_words = texts[match.doc_id].split()[match.start : match.end]
        source_words = texts[match.source_id].split()[
            match.source_start : match.source_end
        ]
        assert (
            match.source_id < match.doc_id
            and max(len(doc_words), len(source_words)) >= 50
        )
        assert match.edits > 0 or doc_words == source_words


def test_finds_source_when_earlier_excerpt_contains_all_unedited_seeds(spark):
    passage = generate_text(1, 60).split()
    # The synthetic edits leave no 4-gram intact before the excerpt.
    edited = [
        "new" if pos < 24 and pos % 4 == 3 else w for pos, w in enumerate(passage)
    ]
    texts = [
        f"{generate_text(2, 30)} {' '.join(passage[24:])}",
        " ".join(passage),
        " ".join(edited),
    ]
    matches_df = find_repeated_passages(documents(spark, list(enumerate(texts))))
    assert collect_sorted_tuples(matches_df) == [(2, 1, 0, 60, 0, 60, 6, 0.9)]


def _links_by_brute_force(texts: list[list[str]]) -> set[tuple[int, int]]:
    """Return (doc, source) pairs where a 50-word window matches an earlier text within 10 edits."""
    char_by_word = {
        word: chr(0x10000 + n)
        for n, word in enumerate({w for text in texts for w in text})
    }
    encoded_texts = ["".join(map(char_by_word.get, text)) for text in texts]
    pairs = set()
    for doc_id, text in enumerate(encoded_texts):
        for source_id, source_vocab in enumerate(map(set, encoded_texts[:doc_id])):
            # Prune windows: each word missing from the source costs at least one edit.
            missing_cumsum = np.cumsum(
                [0, *(char not in source_vocab for char in text)]
            )
            starts = np.flatnonzero(missing_cumsum[50:] - missing_cumsum[:-50] <= 10)
            if any(
                substring_edit_distance(text[n : n + 50], encoded_texts[source_id])
                <= 10
                for n in starts
            ):
                pairs.add((doc_id, source_id))
    return pairs


def test_alignment_extends_regardless_of_distance_from_seeds(spark):
    words = [f"w{pos}" for pos in range(1000)]
    # Apply synthetic edits. After word 300, all seeds resolve to the first document.
    edited = ["new" if pos % 20 == 10 else word for pos, word in enumerate(words)]
    texts = map(" ".join, (words[300:], words, edited))
    assert collect_sorted_tuples(
        find_repeated_passages(documents(spark, list(enumerate(texts))))
    ) == [
        (1, 0, 300, 1000, 0, 700, 0, 1.0),
        (2, 0, 300, 1000, 0, 700, 35, 0.95),
        (2, 1, 0, 1000, 0, 1000, 50, 0.95),
    ]
