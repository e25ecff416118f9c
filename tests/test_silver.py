"""Tests for raw-to-silver transformation and validation."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from reelhouse.operators.rules import (
    Rule,
    quarantine_rows,
    rule_in_range,
    filter_valid_rows,
)
from reelhouse.plans.silver import build_silver
from reelhouse.schema import QUARANTINE_SCHEMA, SILVER_SCHEMA, TITLE_COLUMNS
from tests.builders import (
    RUN_YEAR,
    collect_multiset,
    make_df,
    make_raw_df,
    collect_tuples,
)

BLANK_OPTIONAL_FIELDS = {
    "director": None,
    "cast": "",
    "country": " ",
    "rating": None,
    "listed_in": "\t",
    "description": None,
}

# Each case is (overrides for a valid raw row, expected values in the silver row).
ACCEPTED_CASES = [
    (
        {},
        {
            "type": "MOVIE",
            "date_added": date(2021, 9, 9),
            "duration_minutes": 90,
            "seasons": None,
        },
    ),
    ({}, {"year_part": 2020, "type_part": "MOVIE", "audience_group": "Teen"}),
    (
        {"type": " tv   show ", "duration": "2 Seasons", "rating": "tv-ma"},
        {
            "type": "TV SHOW",
            "seasons": 2,
            "duration_minutes": None,
            "audience_group": "Adult",
        },
    ),
    ({"title": "\t“Night”\n  Train "}, {"title": '"Night" Train'}),
    (
        {"title": "\u00a0", "director": "O’Neil"},
        {"title": "\u00a0", "director": "O’Neil"},
    ),
    (
        BLANK_OPTIONAL_FIELDS,
        dict.fromkeys(BLANK_OPTIONAL_FIELDS, "UNKNOWN") | {"audience_group": "Unknown"},
    ),
    ({"rating": "nr"}, {"rating": "NR", "audience_group": "Unknown"}),
    ({"rating": "PG"}, {"audience_group": "Kids"}),
    ({"rating": "TV-PG"}, {"audience_group": "Teen"}),
    ({"country": "France,  Japan"}, {"country": "France, Japan"}),
    ({"date_added": " september  09, 2021"}, {"date_added": date(2021, 9, 9)}),
    ({"date_added": "2021-09-09"}, {"date_added": None}),
    ({"release_year": "1900"}, {"year_part": 1900}),
    ({"release_year": "2026"}, {"year_part": 2026}),
    ({"release_year": " 2020.7 "}, {"release_year": 2020}),
    ({"duration": " 90   MIN "}, {"duration": " 90   MIN ", "duration_minutes": 90}),
    ({"duration": "1h 30min"}, {"duration_minutes": 1}),
    ({"duration": "2 Seasons, 45 min"}, {"duration_minutes": 2, "seasons": 2}),
    ({"duration": "0 min"}, {"duration_minutes": 0}),
]
REJECTED_CASES = [
    ({"show_id": "  "}, "MISSING_SHOW_ID", {"show_id": None}),
    ({"title": None}, "MISSING_TITLE", {}),
    ({"type": "Short", "duration": None}, "INVALID_TYPE", {"type_part": "SHORT"}),
    ({"release_year": "1899"}, "INVALID_RELEASE_YEAR", {"year_part": 1899}),
    ({"release_year": "2027"}, "INVALID_RELEASE_YEAR", {}),
    (
        {"release_year": "abc"},
        "INVALID_RELEASE_YEAR",
        {"release_year": None, "year_part": 2021},
    ),
    (
        {"release_year": None, "date_added": None},
        "INVALID_RELEASE_YEAR",
        {"year_part": None},
    ),
    ({"duration": " min "}, "MISSING_DURATION_MINUTES", {"duration_raw": "min"}),
    ({"duration": "99999999999 min"}, "MISSING_DURATION_MINUTES", {}),
    (
        {"rating": "74 min", "duration": None},
        "MISSING_DURATION_MINUTES",
        {"rating": "74 MIN"},
    ),
    ({"type": "TV Show"}, "MISSING_SEASONS", {"duration_minutes": 90}),
    (
        {"show_id": None, "title": "", "release_year": "1", "duration": ""},
        "MISSING_SHOW_ID;MISSING_TITLE;INVALID_RELEASE_YEAR;MISSING_DURATION_MINUTES",
        {},
    ),
    ({"type": None, "title": None}, "MISSING_TITLE", {"type_part": "UNKNOWN"}),
]
MISSING_TYPE_CASES = [
    {"type": None},
    {"type": " ", "duration": None},
    {"type": None, "title": None},
]


def test_valid_rows_are_normalized_into_silver(spark):
    silver_df, quarantine_df = build_silver(
        make_raw_df(spark, *(raw for raw, _ in ACCEPTED_CASES)), RUN_YEAR
    )
    assert quarantine_df.isEmpty()
    for row, (_, expected) in zip(
        silver_df.orderBy("line_no").collect(), ACCEPTED_CASES, strict=True
    ):
        assert {name: row[name] for name in expected} == expected


def test_invalid_rows_are_quarantined_with_all_error_codes(spark):
    silver_df, quarantine_df = build_silver(
        make_raw_df(spark, *(case[0] for case in REJECTED_CASES)), RUN_YEAR
    )
    assert silver_df.isEmpty()
    for row, (_, error_codes, expected) in zip(
        quarantine_df.orderBy("line_no").collect(), REJECTED_CASES, strict=True
    ):
        assert row.validation_error == error_codes
        assert {name: row[name] for name in expected} == expected


@pytest.mark.parametrize(
    ("lossless", "expected"),
    [
        (False, [(3, "MISSING_TITLE")]),
        (
            True,
            [
                (1, "INVALID_TYPE"),
                (2, "INVALID_TYPE"),
                (3, "MISSING_TITLE;INVALID_TYPE"),
            ],
        ),
    ],
)
def test_missing_type_is_reported_only_in_lossless_mode(spark, lossless, expected):
    silver_df, quarantine_df = build_silver(
        make_raw_df(spark, *MISSING_TYPE_CASES), RUN_YEAR, lossless
    )
    assert silver_df.isEmpty()
    assert (
        sorted(collect_tuples(quarantine_df, "line_no", "validation_error")) == expected
    )


def test_outputs_match_declared_schemas(spark):
    silver_df, quarantine_df = build_silver(
        make_raw_df(spark, {}).select(*TITLE_COLUMNS), RUN_YEAR
    )
    assert silver_df.schema.simpleString() == SILVER_SCHEMA.simpleString()
    assert quarantine_df.schema.simpleString() == QUARANTINE_SCHEMA.simpleString()


def test_accepts_extra_columns_and_inferred_types(spark):
    raw_df = make_raw_df(spark, {}, {}).withColumns(
        {
            "release_year": F.lit(2020).cast("bigint"),
            "score.v2": F.lit(" 7 "),
            "audience_group": F.lit("x"),
        }
    )
    silver_df, _ = build_silver(raw_df, RUN_YEAR)
    assert collect_multiset(
        silver_df, "release_year", "`score.v2`", "audience_group"
    ) == {(2020, " 7 ", "Teen"): 2}


def test_validation_rules_are_schema_agnostic(spark):
    df = make_df(spark, [(1, 5), (2, 50), (3, None)], "id int, size int")
    rules = [rule_in_range("BAD_ID", "id", 1, 2), Rule("TOO_BIG", F.col("size") < 10)]
    assert collect_tuples(filter_valid_rows(df, rules)) == [(1, 5)]
    assert collect_tuples(quarantine_rows(df, rules), "validation_error") == [
        ("TOO_BIG",),
        ("BAD_ID;TOO_BIG",),
    ]
    assert collect_tuples(
        quarantine_rows(df, rules, null_fails=False), "validation_error"
    ) == [("TOO_BIG",), ("BAD_ID",)]
