import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelhouse.llm import queries
from reelhouse.llm.folding import fold_text
from reelhouse.llm.license_templates import TEMPLATES, LicenseTemplate
from reelhouse.llm.licenses import TemplateIndex, align_locally, find_licenses
from tests.llm.corpus import (
    collect_sorted_tuples,
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_text,
)

INDEX = TemplateIndex(TEMPLATES, min_coverage=0.6)
_WORDS = st.lists(st.sampled_from("abcd"), min_size=1, max_size=12)


@given(_WORDS, _WORDS)
def test_full_width_band_matches_smith_waterman_score(pattern, text):
    row, best_score = [0] * (len(text) + 1), 0
    for pattern_word in pattern:
        prev_row, row = row, [0]
        for pos, text_word in enumerate(text):
            row.append(
                max(
                    0,
                    prev_row[pos] + (2 if pattern_word == text_word else -1),
                    prev_row[pos + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score = max(best_score, *row)
    assert align_locally(pattern, text, -len(pattern), len(text))[0] == best_score


def test_each_template_matches_its_own_license():
    texts = [
        f"{generate_text(n, n % 9)} {template.text.upper()} {generate_text(n, n % 4)}"
        for n, template in enumerate(TEMPLATES)
    ]
    actual = [
        (match.row, match.license, match.coverage) for match in INDEX.search(texts)
    ]
    assert actual == [
        (row, template.license, 1.0) for row, template in enumerate(TEMPLATES)
    ]


def test_fingerprint_search_matches_full_alignment_on_edited_templates():
    rng, match_count = random.Random(1), 0
    for template in (t for t in TEMPLATES if len(t.text.split()) >= 30):
        index = TemplateIndex([LicenseTemplate(template.license, template.text)], 0.6)
        pattern = fold_text(template.text).split()
        for edit_rate in (0.1, 0.2, 0.3, 0.7):
            # Apply synthetic edits.
            edits = (rng.choice([[], ["new"], ["new", word]]) for word in pattern)
            edited = (
                edit if rng.random() < edit_rate else [w]
                for w, edit in zip(pattern, edits)
            )
            text = [
                *generate_text(1, 20).split(),
                *(word for words in edited for word in words),
            ]
            matched_word_count = align_locally(pattern, text, -len(pattern), len(text))[
                1
            ]
            is_match = matched_word_count >= 0.6 * len(pattern)
            assert bool(index.search([" ".join(text)])) == is_match
            match_count += is_match
    assert match_count > 25


def test_breaks_ties_by_license_name():
    index = TemplateIndex(
        [LicenseTemplate(name, TEMPLATES[0].text) for name in ("B", "A", "C")], 0.6
    )
    assert [match.license for match in index.search([TEMPLATES[0].text])] == ["A"]


def test_full_license_span_includes_disclaimer():
    text = f"""{TEMPLATES[0].text}
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
        INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
        PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE
        FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
        OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE"""
    (match,) = INDEX.search([f"{text}. {generate_text(1, 30)}"])
    assert (match.license, match.start, match.end, match.coverage) == (
        "MIT",
        0,
        len(text),
        1.0,
    )


def test_reports_span_and_coverage_for_edited_license():
    words = TEMPLATES[0].text.split()
    edited = "\n// ".join([*words[:20], "added", "words", *words[20:40], *words[50:]])
    (match,) = INDEX.search([f"😀 {edited} {generate_text(1, 30)}"])
    assert (match.license, match.start, match.end) == ("MIT", 2, 2 + len(edited) - 1)
    assert match.coverage == pytest.approx(1 - 10 / len(words), abs=0.02)


@pytest.mark.parametrize(
    "text",
    [
        "Released under the Zlib License.",
        "Permission is hereby granted to park here.",
        "All rights",
    ],
)
def test_similar_wording_does_not_match(text):
    assert INDEX.search([text, "reserved"]) == []


def test_handles_edge_case_rows_and_repeated_notices(spark):
    notice = "All rights reserved. "
    rows = [
        *make_edge_case_rows(),
        (None, notice),
        (8, notice * 3),
        (9, f"{generate_text(9, 20_000)} {notice}"),
    ]
    matches_df = find_licenses(documents(spark, [*rows, rows[-1]]))
    notice_offset = len(rows[-1][1]) - len(notice)
    expected = [
        (None, 0),
        (8, 0),
        (8, 21),
        (8, 42),
        (9, notice_offset),
        (9, notice_offset),
    ]
    assert collect_sorted_tuples(matches_df, "doc_id", "start") == sort_rows(expected)
    assert find_licenses(documents(spark, [])).count() == 0


def test_rejects_template_too_short_to_fingerprint():
    with pytest.raises(ValueError, match="at least"):
        TemplateIndex([LicenseTemplate("X", "too short")], 0.6)


def test_query_finds_license_notices_in_dataset(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    license_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
    }
    license_by_phrase |= {
        "Public License, version 3": "GPL-3.0",
        "All rights reserved": TEMPLATES[8].license,
    }
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    expected = [
        (doc.doc_id, license_by_phrase[phrase])
        for doc in docs
        for phrase in license_by_phrase
        for _ in range(doc.text.count(phrase))
    ]
    assert expected and collect_sorted_tuples(
        queries.license_matches(spark, data_dir), "doc_id", "license"
    ) == sort_rows(expected)
