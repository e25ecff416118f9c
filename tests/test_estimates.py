"""Tests comparing sketches, samples and rankings with exact results."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from reelhouse.plans import estimates
from reelhouse.plans.people import cast_centrality
from reelhouse.plans.quality import review_sample
from tests.builders import (
    at,
    collect_multiset,
    make_df,
    make_raw_df,
    make_silver_df,
    collect_tuples,
)


def approx_count(true_count: int):
    return pytest.approx(true_count, rel=0.05, abs=2 if true_count else 0)


def test_people_are_counted_once_per_rollup_group(spark):
    rng = random.Random(1)
    rows = [
        {
            "year_part": rng.choice([2019, 2020, None]),
            "type_part": rng.choice(["MOVIE", "TV SHOW"]),
            "director": rng.choice([None, "UNKNOWN", "p1"]),
            "cast": ", ".join(f"p{rng.randrange(30_000)}" for _ in range(25)),
        }
        for _ in range(3_000)
    ] + [
        {"year_part": 1950, "type_part": "MOVIE", "director": None, "cast": " ,UNKNOWN"}
    ]
    row_counts = Counter()
    people_by_group = defaultdict(set)
    for row in rows:
        names = {
            name.strip() for name in f"{row['director'] or ''},{row['cast']}".split(",")
        } - {"", "UNKNOWN"}
        if row["year_part"]:
            for group in (
                (row["year_part"], row["type_part"]),
                (None, row["type_part"]),
                (None, None),
            ):
                row_counts[group] += 1
                people_by_group[group] |= names
    actual = {
        (year, title_type): counts
        for year, title_type, *counts in collect_tuples(
            estimates.estimate_people_counts(make_silver_df(spark, *rows))
        )
    }
    assert actual == {
        group: [count, approx_count(len(people_by_group[group]))]
        for group, count in row_counts.items()
    }


def test_rolling_counts_include_empty_days(spark):
    rng = random.Random(2)
    days = [*range(10), 12, 50]
    arrivals = [
        (
            rng.choice(days),
            rng.choice(
                [None, " ", f"s{rng.randrange(4000)}", f" s{rng.randrange(4000)}\t"]
            ),
        )
        for _ in range(9_000)
    ]
    raw_df = make_raw_df(
        spark,
        *(
            {"arrived_at": at(days=day, hours=23), "show_id": show_id}
            for day, show_id in arrivals
        ),
    )

    def count_distinct_ids(end_day: int, window_days: int) -> int:
        return len(
            {
                i.strip()
                for day, i in arrivals
                if end_day - window_days < day <= end_day and i and i.strip()
            }
        )

    assert sorted(collect_tuples(estimates.rolling_distinct_titles(raw_df))) == [
        (
            date(2025, 10, 1) + timedelta(day),
            sum(d == day for d, _ in arrivals),
            *(
                approx_count(count_distinct_ids(day, window_days))
                for window_days in (1, 7, 30)
            ),
        )
        for day in range(51)
    ]


def test_quantile_rank_error_is_within_half_a_percent(spark):
    rng = random.Random(3)
    minutes_by_genre = {
        "Drama": [rng.randrange(5_000) for _ in range(20_000)],
        "Few": [3, 1, 2, 2, 900, 7, 8, 9, 10, 11],
        "One": [5],
    }
    rows = [
        {"listed_in": f"{genre}, {genre},", "duration_minutes": m}
        for genre, values in minutes_by_genre.items()
        for m in values
    ]
    excluded_rows = [
        {"listed_in": None},
        {"listed_in": "Few", "duration_minutes": None},
        {"listed_in": "Few", "type": "TV SHOW"},
    ]
    quantiles = collect_tuples(
        estimates.runtime_quantiles(
            make_silver_df(spark, *rows, *excluded_rows).repartition(4)
        )
    )
    assert len(quantiles) == 3 * 6
    for genre, percentile, movie_count, value in quantiles:
        values = minutes_by_genre[genre]
        assert movie_count == len(values) and value in values
        assert sum(v < value for v in values) <= (percentile + 0.5) / 100 * movie_count
        assert sum(v <= value for v in values) >= (percentile - 0.5) / 100 * movie_count


def test_finds_frequent_values_in_high_cardinality_column(spark):
    values = ["é😀"] * 400 + [""] * 13_000 + ["lukewarm"] * 199 + [None] * 1_000
    values += [f"rare{n}" for n in range(40_000 - len(values))]
    random.Random(4).shuffle(values)
    df = make_df(
        spark, [(value, None) for value in values], "a string, b string"
    ).repartition(3)
    assert sorted(collect_tuples(estimates.find_frequent_values(df, ["a", "b"]))) == [
        ("a", "", pytest.approx(13_000, abs=200)),
        ("a", "é😀", pytest.approx(400, abs=200)),
    ]
    assert estimates.find_frequent_values(df.limit(0), ["a", "b"]).isEmpty()


def test_review_sample_deduplicates_records(spark):
    rows = [("BIG", 1, line_no) for line_no in range(50)] * 2 + [
        ("SMALL", 2, 1),
        ("SMALL", 2, 2),
    ]
    sample_df = review_sample(
        make_df(spark, rows, "validation_error string, drop_id bigint, line_no int")
    )
    assert collect_multiset(
        sample_df, "validation_error", "sample_no", "group_rows"
    ) == Counter(
        [("BIG", n, 50) for n in range(1, 21)] + [("SMALL", 1, 2), ("SMALL", 2, 2)]
    )
    assert len(collect_multiset(sample_df, "drop_id", "line_no")) == 22


def test_cast_centrality_deduplicates_edges_per_title(spark):
    # Edges a-b and b-c each have weight 1, even though three rows of s1 list both a and b.
    casts = [
        ("s1", "a, b"),
        ("s1", "b, a, a"),
        ("s1", "b, c"),
        ("s1", "a, b"),
        ("s2", "alone, UNKNOWN"),
        ("s3", None),
    ]
    centrality_df = cast_centrality(
        make_silver_df(
            spark, *({"show_id": show_id, "cast": cast} for show_id, cast in casts)
        )
    )
    center_score = (0.05 + 0.85 * 0.1) / (1 - 0.85**2)
    leaf_score = pytest.approx((1 - center_score) / 2, rel=0.01)
    assert sorted(collect_tuples(centrality_df)) == [
        ("a", 1, leaf_score),
        ("b", 2, pytest.approx(center_score, rel=0.01)),
        ("c", 1, leaf_score),
    ]
