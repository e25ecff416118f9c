"""All addresses and numbers in this module are synthetic test data."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelhouse.llm import queries
from reelhouse.llm.pii import PII_KINDS, find_pii, mask_pii, find_pii_spans
from tests.llm.corpus import (
    collect_sorted_tuples,
    documents,
    make_edge_case_rows,
    sort_rows,
)

OBFUSCATED_PII = [
    ("email", "jo [at] example [dot] com"),
    ("email", "jo(AT)mail.example(.)org"),
    ("email", "jo dot doe at example dot com"),
    ("email", "jо​＠exаmple．com"),
    ("ip", "one nine two dot zero dot two dot one"),
    ("ip", "192[.]0[.]2[.]1"),
    ("card", "four one one one 1111 1111 eins eins eins eins"),
    ("card", "４１１１–１１１１–１１１１–１１１１"),
    ("phone", "plus one five five five zero one zero zero one nine nine"),
]


def passes_luhn_check(digits: str) -> bool:
    doubled = "".join(
        str(int(d) * (1 + index % 2)) for index, d in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


def reference_scan(text: str) -> list[tuple]:
    def digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda s: 14 <= len(digits(s)) <= 19 and passes_luhn_check(digits(s)),
        ),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    ]
    matches = sorted(
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )
    return [(PII_KINDS[rule_index], start, end) for start, rule_index, end in matches]


_TEXT_FRAGMENTS = [
    *"@._- +a(1",
    "a@b.c",
    "1.2",
    ".255",
    ".0256",
    "4111 1111",
    "11111111",
    "+1 555",
    " dot ",
    "é",
]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=14).map("".join))
def test_unobfuscated_spans_match_reference_scan(text):
    assert [
        span[:3] for span in find_pii_spans(text) if not span.disguised
    ] == reference_scan(text)


def test_obfuscated_spans_map_to_original_offsets(spark):
    prefix = "😀 ﬁve​, two two: "
    rows = [(n, f"{prefix}{text}, so") for n, (_, text) in enumerate(OBFUSCATED_PII)]
    rows += [(n, f"{text};") for n, (_, text) in enumerate(OBFUSCATED_PII, len(rows))]
    spans_by_doc = dict(find_pii(documents(spark, rows)).collect())
    for (doc_id, doc_text), (kind, text) in zip(rows, OBFUSCATED_PII * 2):
        assert [
            (s.kind, doc_text[s.start : s.end])
            for s in spans_by_doc[doc_id]
            if s.disguised
        ] == [(kind, text)]


@pytest.mark.parametrize(
    "text",
    [
        "look at the dot on the map",
        "we met at example.com",
        "one or two, un deux",
        "1.2.3",
    ],
)
def test_ordinary_text_is_not_flagged(text):
    assert find_pii_spans(text) == []


def test_long_character_runs_scan_in_linear_time():
    assert find_pii_spans("a" * 500_000 + "@ " + "1" * 500_000 + ".1.1.1 ") == []


def test_masking_changes_only_pii_spans_and_text_length(spark):
    rows = [
        *make_edge_case_rows(),
        (9, "é jo@example.com or +1 (555) 010-0199, +4111 1111 1111 116."),
    ]
    docs = documents(spark, rows)
    masked = mask_pii(docs)
    expected = documents(
        spark, [*make_edge_case_rows(), (9, "é [EMAIL] or [PHONE], [PHONE].")]
    )
    assert masked.columns == docs.columns and collect_sorted_tuples(
        masked
    ) == collect_sorted_tuples(expected)
    assert collect_sorted_tuples(find_pii(masked)) == sort_rows(
        (row[0], []) for row in rows
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert find_pii(docs).count() == mask_pii(docs).count() == 0


def test_pii_query_matches_reference_scan(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for row in (
        queries.personal_data_spans(spark, data_dir).join(docs, "doc_id").collect()
    ):
        spans = reference_scan(row.text or "")
        assert row.spans == ",".join("{}:{}:{}".format(*span) for span in spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PII_KINDS
        ]
