"""Tests for reports using small synthetic datasets and hand-calculated expected results."""

from collections import Counter
from datetime import date
from fractions import Fraction

import pytest

from reelhouse.plans import (
    countries,
    duplicates,
    people,
    profiling,
    quality,
    summaries,
    versions,
)
from tests.builders import (
    RUN_YEAR,
    at,
    collect_multiset,
    get_final_plan,
    make_df,
    make_raw_df,
    make_silver_df,
    collect_tuples,
)


def test_credits_keep_highest_billing_and_count_distinct_titles(spark):
    silver_df = make_silver_df(
        spark,
        {"director": "Ana", "cast": "Bo, Ana"},
        {"show_id": "s1", "director": None, "cast": "Ana"},
        {"director": None, "cast": "Bo"},
    )
    assert collect_multiset(
        people.credits(silver_df),
        "show_id",
        "role",
        "person",
        "billing",
        "person_titles",
    ) == {
        ("s1", "director", "Ana", 1, 1): 1,
        ("s1", "cast", "Ana", 1, 1): 1,
        ("s1", "cast", "Bo", 1, 2): 1,
        ("s3", "cast", "Bo", 1, 2): 1,
    }


def test_collaborations_require_three_distinct_titles_and_repartition_before_pairing(
    spark,
):
    silver_df = make_silver_df(
        spark,
        {"director": "Ana", "cast": "Bo, Cy, Ana", "release_year": 2001},
        {"director": "Ana, Di", "cast": "Bo, Cy, Ana", "release_year": 2005},
        {"director": "Ana, Di", "cast": "Bo, Bo, Ana", "release_year": 2003},
        {"director": "Ana", "cast": None},
        {"show_id": "s1", "director": "Ana", "cast": "Cy"},
    )
    collaborations_df = people.collaborations(silver_df)
    assert collect_tuples(collaborations_df) == [("Ana", "Bo", 3, 2001, 2005, 0.75)]
    assert "RoundRobinPartitioning" in get_final_plan(collaborations_df)


def test_similar_titles_share_at_least_two_people_in_any_role(spark):
    casts = ["Bo, Cy", "Bo, Cy, Di", "Di, Ed"]
    silver_df = make_silver_df(
        spark, *({"director": "Ana", "cast": cast} for cast in casts)
    )
    assert sorted(collect_tuples(people.find_titles_with_shared_people(silver_df))) == [
        ("s1", 1, "s2", 3, 3 / 4),
        ("s2", 1, "s1", 3, 3 / 4),
        ("s2", 2, "s3", 2, 2 / 5),
        ("s3", 1, "s2", 2, 2 / 5),
    ]


def test_top_cast_normalizes_country_aliases_and_breaks_ties_by_name(spark):
    aliases = [("France", "France"), ("FR", "France")]
    lookup_df = make_df(
        spark,
        [(*pair, "West") for pair in aliases],
        "spelling string, country string, region_name string",
    )
    silver_df = make_silver_df(
        spark, {"cast": "Di, Cy"}, {"country": "FR, France", "cast": "Di, Bo"}
    )
    assert sorted(
        collect_tuples(countries.top_cast_per_country(silver_df, lookup_df, 2))
    ) == [
        ("France", 1, "Di", 2),
        ("France", 2, "Bo", 1),
    ]


def test_near_duplicates_match_on_year_within_edit_distance_two(spark):
    titles = ["Night Train", "NIGHT TRAIN", "Night Trian", "Light Brain Too"]
    silver_df = make_silver_df(
        spark, *({"title": title} for title in titles), {"release_year": 1999}
    )
    assert sorted(collect_tuples(duplicates.near_duplicates(silver_df))) == [
        ("s1", "s2", 0),
        ("s1", "s3", 2),
        ("s2", "s3", 2),
    ]


def test_cleaning_outcomes_assign_each_value_to_one_category(spark):
    raw_df = make_raw_df(
        spark, *({"title": title} for title in (None, " \t", "A  B", " A", "A B"))
    )
    outcomes_df = profiling.cleaning_outcomes(raw_df).filter("column_name = 'title'")
    assert collect_tuples(outcomes_df) == [("north", "title", 1, 1, 2, 1)]


def test_unparsed_values_are_grouped_by_format(spark):
    raw_df = make_raw_df(
        spark, {"date_added": "2021-09-09"}, {"date_added": "2019-01-31"}, {}
    )
    formats_df = profiling.summarize_unparsed_formats(raw_df)
    assert collect_tuples(formats_df, "column_name", "row_count", "example") == [
        ("date_added", 2, "2019-01-31")
    ]
    recovered_df = profiling.find_recoverable_dates(raw_df)
    assert dict(collect_tuples(recovered_df, "line_no", "date_added")) == {
        1: date(2021, 9, 9),
        2: date(2019, 1, 31),
    }


def test_drift_equals_total_variation_distance(spark):
    baseline_df = make_silver_df(
        spark, *({"rating": rating} for rating in ("R", " R", "G", None))
    )
    incoming_df = make_silver_df(spark, {"rating": "R"})
    assert sorted(
        collect_tuples(
            profiling.distribution_drift(baseline_df, incoming_df, ["rating"])
        )
    ) == [
        ("rating", "G", 0.25, 0.0, 0.5),
        ("rating", "R", 0.5, 1.0, 0.5),
        ("rating", "UNKNOWN", 0.25, 0.0, 0.5),
    ]


def test_delivery_reconciliation_accounts_for_every_row(spark):
    raw_df = make_raw_df(
        spark, {}, {"line_no": 1}, {"title": " "}, {"type": None}, {"drop_id": 2}
    )
    assert sorted(collect_tuples(quality.reconcile_deliveries(raw_df, RUN_YEAR))) == [
        (1, 4, 2, 1, 1, 1),
        (2, 1, 1, 0, 0, 0),
    ]
    # Two of the first delivery's three distinct records are invalid (66.7%).
    assert collect_tuples(quality.find_failing_delivery_ids(raw_df, RUN_YEAR, 66)) == [
        (1,)
    ]
    assert collect_tuples(quality.find_failing_delivery_ids(raw_df, RUN_YEAR, 67)) == []


def test_rule_is_sole_cause_only_when_no_other_rule_fails(spark):
    raw_df = make_raw_df(
        spark, {}, {}, {"title": None}, {"title": None, "release_year": "1899"}
    )
    assert sorted(
        collect_tuples(
            quality.rule_failures(raw_df, RUN_YEAR).filter("failed_rows > 0")
        )
    ) == [
        ("north", "INVALID_RELEASE_YEAR", 1, 0, 0.25),
        ("north", "MISSING_TITLE", 2, 1, 0.5),
    ]


def test_rows_become_valid_in_new_year_only_if_release_year_was_sole_error(spark):
    year_overrides = ({"release_year": year} for year in ("2026", "2027", "2028"))
    raw_df = make_raw_df(
        spark, *year_overrides, {"release_year": "2027", "title": None}
    )
    assert collect_tuples(
        quality.find_newly_valid_rows(raw_df, 2025, 2026), "release_year"
    ) == [(2027,)]


def test_unmapped_ratings_and_conflicting_ids_count_valid_rows_only(spark):
    raw_df = make_raw_df(
        spark,
        {"rating": "x1", "arrived_at": at(days=2)},
        {
            "rating": "X1",
            "title": "NIGHT TRAIN",
            "provider": "south",
            "arrived_at": at(days=1),
        },
        {"rating": "X2", "release_year": "1899"},
        {"show_id": "s2"},
        {"show_id": "s2", "title": "Day Boat"},
    )
    assert collect_tuples(quality.find_unmapped_ratings(raw_df, RUN_YEAR)) == [
        ("X1", 2, 1, 2, at(days=1))
    ]
    assert collect_tuples(quality.find_conflicting_ids(raw_df, RUN_YEAR)) == [
        ("s2", 2, 2, 1, "Day Boat", "Night Train")
    ]


def test_counts_genres_once_per_row_and_genre_sets_once_per_title(spark):
    silver_df = make_silver_df(
        spark,
        {"listed_in": "A, B, A"},
        {"listed_in": "B, A", "audience_group": " Kids "},
        {"listed_in": "A", "audience_group": None},
        {"listed_in": "C"},
    )
    pivot_df = summaries.genres_by_audience(silver_df)
    assert collect_multiset(
        pivot_df, "genre", "kids", "teen", "unknown", "total_titles"
    ) == Counter([("A", 1, 1, 1, 3), ("B", 1, 1, 0, 2), ("C", 0, 1, 0, 1)])
    pairs_df = summaries.genre_sets(silver_df, Fraction(1, 2)).filter("set_size > 1")
    assert collect_tuples(pairs_df) == [
        ("A, B", 2, 2, pytest.approx((2 / 4) / (3 / 4 * 2 / 4)))
    ]


def test_monthly_additions_fill_gaps_and_compare_year_over_year(spark):
    added_dates = [date(2020, 1, 5), date(2020, 1, 31), date(2021, 1, 1), None]
    silver_df = make_silver_df(
        spark, *({"date_added": date_added} for date_added in added_dates)
    )
    columns = ("month_start", "added", "running_total", "added_year_before")
    monthly_rows = sorted(
        collect_tuples(summaries.additions_by_month(silver_df), *columns)
    )
    assert len(monthly_rows) == 13
    assert monthly_rows[1] == (date(2020, 2, 1), 0, 2, None)
    assert monthly_rows[12] == (date(2021, 1, 1), 1, 3, 2)


def test_catalog_lag_is_measured_in_calendar_years(spark):
    silver_df = make_silver_df(
        spark, *({"release_year": year} for year in (2021, 2020, 2010, None))
    )
    assert collect_tuples(summaries.catalog_lag(silver_df)) == [
        (2021, "MOVIE", 3, 4.0, 1, 11, 2 / 3)
    ]


def test_mean_duration_is_compared_only_between_consecutive_decades(spark):
    durations = [(1980, 80), (1989, 100), (1990, 120), (2010, 60)]
    silver_df = make_silver_df(
        spark,
        *(
            {"release_year": year, "duration_minutes": minutes}
            for year, minutes in durations
        )
    )
    decades_df = summaries.lengths_by_decade(silver_df)
    assert sorted(
        collect_tuples(decades_df, "decade", "mean_length", "previous_mean")
    ) == [
        (1980, 90.0, None),
        (1990, 120.0, 90.0),
        (2010, 60.0, None),
    ]


def test_rating_periods_order_late_updates_by_event_time(spark):
    updates = [("G", 0), ("G", 9), ("R", 5), ("G", 1)]
    raw_df = make_raw_df(
        spark,
        *({"rating": rating, "updated_at": at(days=day)} for rating, day in updates)
    )
    periods_df = versions.rating_periods(raw_df)
    assert sorted(
        collect_tuples(periods_df, "version", "rating", "valid_from", "valid_to")
    ) == [
        (1, "G", at(days=0), at(days=5)),
        (2, "R", at(days=5), at(days=9)),
        (3, "G", at(days=9), None),
    ]
