"""Tests for the machine learning jobs, evaluated on held-out titles."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from reelhouse.learning import anomalies, audience, genres, runtime, themes
from reelhouse.learning.features import is_held_out
from reelhouse.sources.datasets import load_table
from tests.builders import RUN_YEAR, at, make_raw_df, make_silver_df, collect_tuples

NULL_FEATURES = dict.fromkeys(
    (
        "description",
        "listed_in",
        "country",
        "rating",
        "release_year",
        "audience_group",
        "duration_minutes",
    )
)


@pytest.fixture(scope="module")
def catalog(spark, data_root):
    return load_table(spark, f"{data_root}/sf0.01", "silver_titles")


def split(df, label_col):
    """Collect the labelled rows and split them into training and held-out lists."""
    labelled_rows = [row for row in df.collect() if row[label_col] is not None]
    return [row for row in labelled_rows if not row.held_out], [
        row for row in labelled_rows if row.held_out
    ]


def test_audience_model_beats_majority_class_baseline(spark, catalog, tmp_path):
    examples_df = audience.audience_examples(catalog)
    audience.train_audience_model(examples_df, str(tmp_path / "model"))
    predictions_df = audience.suggest_audience(
        examples_df, PipelineModel.load(str(tmp_path / "model"))
    )
    train_rows, test_rows = split(predictions_df, "label")
    majority_label = statistics.mode(row.label for row in train_rows)
    accuracy = statistics.mean(row.predicted == row.label for row in test_rows)
    assert (
        accuracy
        >= statistics.mean(row.label == majority_label for row in test_rows) + 0.15
    )
    assert statistics.mean(row.confidence for row in test_rows) == pytest.approx(
        accuracy, abs=0.08
    )

    relabelled_df = catalog.withColumn(
        "audience_group",
        F.when(is_held_out(), "Kids").otherwise(F.col("audience_group")),
    )
    examples_df = audience.audience_examples(relabelled_df)
    retrained_predictions_df = audience.suggest_audience(
        examples_df, audience.train_audience_model(examples_df, str(tmp_path / "again"))
    )
    assert dict(
        collect_tuples(retrained_predictions_df, "show_id", "predicted")
    ) == dict(collect_tuples(predictions_df, "show_id", "predicted"))


def test_genre_model_beats_most_frequent_genre_baseline(spark, catalog, tmp_path):
    examples_df = genres.genre_examples(catalog)
    genres.train_genre_model(examples_df, str(tmp_path / "model"))
    train_rows, test_rows = split(
        genres.suggest_genre(
            examples_df, genres.GenreModel.load(spark, str(tmp_path / "model"))
        ),
        "genres",
    )
    most_frequent_genre = statistics.mode(
        genre for row in train_rows for genre in row.genres.split(", ")
    )
    hit_rate = statistics.mean(
        row.predicted in row.genres.split(", ") for row in test_rows
    )
    assert (
        hit_rate
        >= statistics.mean(
            most_frequent_genre in row.genres.split(", ") for row in test_rows
        )
        + 0.25
    )


def test_any_genre_can_be_predicted_from_a_word_in_any_row(spark, tmp_path):
    def encode_as_word(number: int) -> str:
        return "".join("abcdefghij"[int(digit)] for digit in str(number))

    generic_fields = {
        "title": "A Title",
        "description": "the long story of nothing in particular",
    }
    generic_rows = [
        generic_fields | {"show_id": f"s{n}1", "listed_in": f"genre {n}"}
        for n in range(1200)
    ]
    keyword_rows = [
        row | {"description": f"x{encode_as_word(n)}"}
        for n, row in enumerate(generic_rows)
    ]
    test_rows = [row | {"show_id": f"s{n}5"} for n, row in enumerate(keyword_rows)]
    examples_df = genres.genre_examples(
        make_silver_df(spark, *generic_rows, *keyword_rows, *test_rows)
    ).cache()
    model = genres.train_genre_model(examples_df, str(tmp_path / "model"))
    predictions_df = genres.suggest_genre(examples_df.filter("held_out"), model)
    assert predictions_df.filter("predicted = genres").count() == 1200


def test_runtime_predictions_are_unclamped_and_robust_to_outliers(spark, tmp_path):
    genre_runtimes = [("Epics", 400), ("Shorts", 6)] * 300 + [
        ("Shorts", 90_000),
        ("Epics", 0),
    ] * 5
    silver_df = make_silver_df(
        spark, *({"listed_in": g, "duration_minutes": m} for g, m in genre_runtimes)
    )
    examples_df = runtime.runtime_examples(silver_df).cache()
    model = runtime.train_runtime_model(examples_df, str(tmp_path / "model"))
    predictions = dict(
        collect_tuples(
            runtime.suggest_runtime(examples_df, model), "show_id", "predicted_minutes"
        )
    )
    assert (predictions["s1"], predictions["s2"]) == pytest.approx((400, 6), rel=0.2)


def test_runtime_model_beats_median_baseline(catalog, tmp_path):
    examples_df = runtime.runtime_examples(catalog)
    runtime.train_runtime_model(examples_df, str(tmp_path / "model"))
    train_rows, test_rows = split(
        runtime.suggest_runtime(
            examples_df, PipelineModel.load(str(tmp_path / "model"))
        ),
        "known_minutes",
    )
    median = statistics.median(row.known_minutes for row in train_rows)
    mae = statistics.mean(
        abs(row.predicted_minutes - row.known_minutes) for row in test_rows
    )
    assert mae <= 0.85 * statistics.mean(
        abs(median - row.known_minutes) for row in test_rows
    )


def test_models_fall_back_to_defaults_without_training_data(spark, tmp_path):
    silver_df = make_silver_df(
        spark,
        NULL_FEATURES,
        {"show_id": "s1", "audience_group": "Kids"}
        | {"listed_in": None, "duration_minutes": None},
        {"show_id": "s5"},
    )

    examples_df = audience.audience_examples(silver_df)
    audience_predictions_df = audience.suggest_audience(
        examples_df, audience.train_audience_model(examples_df, str(tmp_path / "a"))
    )
    assert sorted(
        collect_tuples(audience_predictions_df, "label", "confidence"), key=str
    ) == [("Teen", 0.3333), (None, 0.3333)]

    examples_df = genres.genre_examples(silver_df)
    assert (
        collect_tuples(
            genres.suggest_genre(
                examples_df, genres.train_genre_model(examples_df, str(tmp_path / "g"))
            ),
            "predicted",
        )
        == [(None,)] * 2
    )

    examples_df = runtime.runtime_examples(silver_df)
    runtime_predictions_df = runtime.suggest_runtime(
        examples_df, runtime.train_runtime_model(examples_df, str(tmp_path / "r"))
    )
    assert (
        collect_tuples(runtime_predictions_df, "predicted_minutes")
        == [(pytest.approx(runtime.TYPICAL_MINUTES),)] * 2
    )

    examples_df = themes.theme_examples(make_silver_df(spark, NULL_FEATURES, {}))
    assert (
        collect_tuples(
            themes.assign_themes(
                examples_df, themes.train_theme_model(examples_df, str(tmp_path / "t"))
            ),
            "theme",
        )
        == [(None,)] * 2
    )


def test_theme_model_recovers_synthetic_topics(spark, tmp_path):
    rng = random.Random(5)
    topics = "abcdefghijkl"
    rows = [
        {
            "title": topic,
            "description": "The story of "
            + " ".join(topic + suffix for suffix in rng.sample("pqrstuvwxy", 4)),
        }
        for topic in rng.choices(topics, k=900)
    ]
    silver_df = make_silver_df(
        spark, *rows, {"title": "none", "description": "UNKNOWN"}
    )
    examples_df = themes.theme_examples(silver_df)
    assignments_df = themes.assign_themes(
        examples_df,
        themes.train_theme_model(examples_df, str(tmp_path / "model"), themes=24),
    )
    topic_counts_by_theme = defaultdict(Counter)
    for topic, theme, theme_words in collect_tuples(
        assignments_df.join(silver_df, "show_id"), "title", "theme", "theme_words"
    ):
        topic_counts_by_theme[theme, theme_words][topic] += 1
    assert topic_counts_by_theme.pop((None, None)) == {"none": 1}
    assert sum(
        topic_counts[theme_words[0]]
        for (_, theme_words), topic_counts in topic_counts_by_theme.items()
    ) >= 0.9 * len(rows)


def test_delivery_anomalies_are_scored_against_per_provider_history(spark):
    rng = random.Random(6)

    def make_delivery(drop_id, provider, director_null_rate):
        common_fields = {
            "drop_id": drop_id,
            "provider": provider,
            "arrived_at": at(days=drop_id % 100),
            "updated_at": at(days=drop_id % 100),
        }
        return [
            common_fields
            | {"director": None if rng.random() < director_null_rate else "A"}
            for _ in range(60)
        ]

    baseline_rows = [
        row
        for day in range(20)
        for row in (
            *make_delivery(day, "careful", 0.05),
            *make_delivery(100 + day, "sloppy", 0.6),
        )
    ]
    single_row_delivery = make_delivery(21, "careful", 1)[:1]
    large_anomalous_delivery = [
        row for _ in range(15) for row in make_delivery(20, "careful", 0.6)
    ]
    raw_df = make_raw_df(
        spark,
        *baseline_rows,
        *large_anomalous_delivery,
        *single_row_delivery,
        *make_delivery(22, "careful", 0),
    )
    scores_df = anomalies.score_drops(raw_df, RUN_YEAR)
    assert collect_tuples(scores_df.filter("is_anomalous"), "drop_id", "signal") == [
        (20, "no_director")
    ]
    assert scores_df.count() == 43
