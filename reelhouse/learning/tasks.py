"""Registry of ML tasks and their feature extraction, training and prediction steps."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from reelhouse import storage
from reelhouse.learning import audience, genres, runtime, themes
from reelhouse.operators.materialize import materialize


@dataclass(frozen=True)
class Task:
    examples: Callable[[DataFrame], DataFrame]
    train: Callable[[DataFrame, str], Any]
    suggest: Callable[[DataFrame, Any], DataFrame]
    load: Callable[[SparkSession, str], Any] = lambda _, folder: PipelineModel.load(
        folder
    )

    def run(self, silver: DataFrame, model_folder: str) -> DataFrame:
        """Score Silver rows with the saved model, first training one on them if none exists."""
        examples = self.examples(silver)
        if storage.exists(silver.sparkSession, model_folder):
            return self.suggest(examples, self.load(silver.sparkSession, model_folder))
        examples = materialize(examples)
        return self.suggest(examples, self.train(examples, model_folder))


TASKS = {
    "audience": Task(
        audience.audience_examples,
        audience.train_audience_model,
        audience.suggest_audience,
    ),
    "genre": Task(
        genres.genre_examples,
        genres.train_genre_model,
        genres.suggest_genre,
        genres.GenreModel.load,
    ),
    "runtime": Task(
        runtime.runtime_examples, runtime.train_runtime_model, runtime.suggest_runtime
    ),
    "theme": Task(
        themes.theme_examples, themes.train_theme_model, themes.assign_themes
    ),
}
