"""Edge-case tests for the reports, using handcrafted rows."""

from collections import Counter
from datetime import date

import pytest

from reelhouse.plans import countries, duplicates, notices, summaries, uploads, versions
from reelhouse.plans.gold import build_gold
from reelhouse.plans.profiling import profile_text_columns
from reelhouse.plans.quality import audit_silver
from reelhouse.plans.silver import silver_rows
from reelhouse.schema import EVENT_SCHEMA, UPLOAD_SCHEMA
from tests.builders import (
    RUN_YEAR,
    at,
    collect_multiset,
    make_df,
    make_upload_event,
    make_raw_df,
    make_silver_df,
    collect_tuples,
)

COUNTRY_NAMES = [
    ("France", "France", "West"),
    ("FR", "France", "West"),
    ("Peru", "Peru", None),
]
COUNTRY_NAMES_SCHEMA = "spelling string, country string, region_name string"


def test_gold_distinguishes_null_from_empty_and_trims_only_spaces(spark):
    ratings = [None, "", " ", " R ", "R", "r", "R\u00a0"]
    silver_df = make_silver_df(
        spark, *({"rating": r} for r in ratings), {"year_part": None}
    )
    gold_tables = build_gold(silver_df)
    assert dict(collect_tuples(gold_tables["rating_summary"])) == {
        None: 1,
        "": 2,
        "R": 2,
        "r": 1,
        "R\u00a0": 1,
    }
    assert collect_tuples(gold_tables["titles_by_year_type"]) == [(2020, "MOVIE", 7)]


def test_title_cube_counts_distinct_ids_per_group(spark):
    silver_df = make_silver_df(
        spark, {}, {"show_id": "s1", "country": None}, {"show_id": "s1"}, {}
    )
    cube_df = summaries.title_cube(silver_df).filter("level IN (14, 15)")
    assert collect_multiset(
        cube_df, "level", "country", "total_titles", "distinct_titles"
    ) == Counter([(14, "France", 3, 2), (14, None, 1, 1), (15, None, 4, 2)])


def test_snapshot_includes_only_earlier_arrivals(spark):
    raw_df = make_raw_df(
        spark,
        {"rating": "G", "arrived_at": at(days=-30), "updated_at": at(days=1)},
        {"rating": "R", "arrived_at": at(days=7), "updated_at": at(days=2)},
        {"rating": "PG-13", "arrived_at": at(days=15), "updated_at": at(days=0)},
    )
    snapshots_df = versions.weekly_snapshots(
        silver_rows(raw_df, RUN_YEAR), date(2025, 10, 1), 4
    )
    assert [
        group
        for _, group in sorted(collect_tuples(snapshots_df, "as_of", "audience_group"))
    ] == [
        "Kids",
        "Kids",
        "Adult",
        "Adult",
    ]


def test_catalog_diff_compares_distinct_values_per_column(spark):
    a = {"title": "A", "rating": "G"}
    b = {"title": "B", "rating": "R"}
    swapped_rows = [{"title": "A", "rating": "R"}, {"title": "B", "rating": "G"}]
    stored_df = make_silver_df(
        spark, *(row | {"show_id": "same"} for row in (a, a, b)), {}, {}
    )
    new_df = make_silver_df(
        spark,
        *(row | {"show_id": "same"} for row in swapped_rows),
        {},
        {"cast": None, "seasons": 0},
    )
    assert sorted(collect_tuples(versions.compare_catalogs(stored_df, new_df))) == [
        ("s3", "added", None, 0, 1),
        ("s4", "changed", "cast,seasons", 1, 1),
        ("s5", "removed", None, 1, 0),
        ("same", "unchanged", None, 3, 2),
    ]


def test_runtime_outliers_exceed_iqr_bounds_and_exclude_small_genres(spark):
    minutes = [100] * 9 + [110] * 9 + [140, 141, 2**31 - 1]
    drama_rows = [
        {"listed_in": ",Drama, Other", "duration_minutes": m} for m in minutes
    ]
    small_genre_rows = [
        {"listed_in": "Small", "duration_minutes": m} for m in minutes[2:]
    ]
    outliers_df = summaries.find_runtime_outliers(
        make_silver_df(spark, *drama_rows, *small_genre_rows)
    )
    assert sorted(
        collect_tuples(outliers_df, "genre", "duration_minutes", "q1", "q3")
    ) == [
        ("Drama", 141, 100, 110),
        ("Drama", 2**31 - 1, 100, 110),
    ]


def test_country_aliases_map_to_canonical_name(spark):
    silver_df = make_silver_df(
        spark, {"country": "FR, France, Peru"}, {"country": "Frence"}, {"country": ","}
    )
    lookup_df = make_df(spark, COUNTRY_NAMES, COUNTRY_NAMES_SCHEMA)
    assert sorted(
        collect_tuples(countries.titles_by_country(silver_df, lookup_df))
    ) == [
        ("France", "West", 1, 0.5, 1.0),
        ("Frence", "Unknown", 1, 1.0, pytest.approx(0.4)),
        ("Peru", "Unknown", 1, 0.5, pytest.approx(0.2)),
        ("UNKNOWN", "Unknown", 1, 1.0, pytest.approx(0.4)),
    ]
    assert collect_tuples(countries.coproductions(silver_df, lookup_df)) == [
        ("France", "Peru", 1, 1.0)
    ]
    assert collect_tuples(countries.find_unmapped_spellings(silver_df, lookup_df)) == [
        ("Frence", 1, "France", 1)
    ]


def test_duplicate_clusters_use_both_match_keys_and_ignore_missing_values(spark):
    silver_df = make_silver_df(
        spark,
        {"title": "ONE", "description": "first"},
        {"title": "One", "description": "second"},
        {"title": "Two", "description": "second"},
        {"title": "One", "release_year": None, "description": "UNKNOWN"},
        {"title": "One", "release_year": None, "description": "UNKNOWN"},
    )
    assert sorted(collect_tuples(duplicates.duplicate_clusters(silver_df))) == [
        *((show_id, "s1", 3) for show_id in ("s1", "s2", "s3")),
        ("s4", "s4", 1),
        ("s5", "s5", 1),
    ]


def test_publication_latency_matches_strictly_later_event_at_each_stage(spark):
    events = [
        make_upload_event(1, at(), "raw/a"),
        make_upload_event(1, at(), "raw/a"),
        make_upload_event(2, at(), "silver/_SUCCESS"),
        make_upload_event(3, at(days=3), "silver/_SUCCESS"),
        make_upload_event(4, at(days=3), "gold/_SUCCESS/part-0"),
        make_upload_event(5, at(days=3, seconds=1.9), "gold/_SUCCESS"),
        make_upload_event(6, at(days=4), "raw/b"),
    ]
    creation_events_df = notices.extract_creation_events(
        make_df(spark, events, EVENT_SCHEMA)
    )
    assert sorted(
        collect_tuples(
            notices.publication_latency(creation_events_df),
            "event_id",
            "latency_seconds",
        )
    ) == [
        (1, 3 * 86_400 + 1),
        (6, None),
    ]


def test_column_changes_skip_files_without_a_header(spark):
    bodies = ["a,b\n", "\r\n", None, '\n"B", A\r\n', "b,c"]
    history = [
        (n, f"{n}.csv", "p", at(days=n // 2), body) for n, body in enumerate(bodies)
    ]
    changes_df = uploads.column_changes(make_df(spark, history, UPLOAD_SCHEMA))
    assert sorted(
        collect_tuples(
            changes_df, "column_name", "change", "file_id", "previous_file_id"
        )
    ) == [
        ("a", "deprecated", 4, 3),
        ("c", "added", 4, 3),
    ]


def test_audit_and_profile_report_all_checks_and_columns_for_empty_tables(spark):
    assert collect_multiset(
        audit_silver(make_silver_df(spark), RUN_YEAR), "failed_rows"
    ) == {(0,): 8}
    assert collect_tuples(profile_text_columns(make_raw_df(spark), ["title"])) == [
        ("title", 0, 0, 0, None, None, 0)
    ]
