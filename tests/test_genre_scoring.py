"""Tests that genre scoring produces one row per word, regardless of how many genres it maps to."""

from reelhouse.learning import genres
from tests.builders import make_silver_df, collect_tuples
from tests.measuring import counts, get_executed_plan_nodes


def test_scoring_avoids_title_genre_row_explosion(spark, tmp_path):
    title_count = 200
    rows = (
        {
            "show_id": f"s{n}1",
            "title": "the",
            "description": None,
            "listed_in": f"genre {n % 20}",
        }
        for n in range(title_count)
    )
    examples_df = genres.genre_examples(make_silver_df(spark, *rows)).localCheckpoint()
    predictions_df = genres.suggest_genre(
        examples_df, genres.train_genre_model(examples_df, str(tmp_path / "model"))
    )
    assert (
        max(counts(get_executed_plan_nodes(predictions_df), "numOutputRows"))
        <= 2 * title_count
    )
    assert collect_tuples(predictions_df, "predicted") == [("genre 0",)] * title_count
