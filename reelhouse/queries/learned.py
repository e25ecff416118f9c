"""Queries for machine learning predictions and anomaly scores.

Models are trained and saved to `model_folder`, by default a new folder in `spark.checkpoint.dir`.
If the folder already contains a model, it is reused without retraining.
"""

from pyspark.sql import DataFrame, SparkSession

from reelhouse.learning.anomalies import score_drops
from reelhouse.learning.tasks import TASKS
from reelhouse.queries.inputs import RUN_YEAR, raw_titles, silver_titles
from reelhouse.storage import WorkFolder


def _run_ml_task(
    spark: SparkSession, data_folder: str, task: str, model_folder: str | None
) -> DataFrame:
    model_folder = model_folder or WorkFolder(spark, f"{task}-model").path
    return TASKS[task].run(silver_titles(spark, data_folder), model_folder)


def predict_audience_group(
    spark: SparkSession, data_folder: str, model_folder: str | None = None
) -> DataFrame:
    """Predict each title's audience group using a model trained on rated titles."""
    return _run_ml_task(spark, data_folder, "audience", model_folder)


def predict_genres(
    spark: SparkSession, data_folder: str, model_folder: str | None = None
) -> DataFrame:
    """Predict each title's genre from its name and description."""
    return _run_ml_task(spark, data_folder, "genre", model_folder)


def impute_runtime(
    spark: SparkSession, data_folder: str, model_folder: str | None = None
) -> DataFrame:
    """Predict each movie's runtime using a model trained on movies with a known runtime."""
    return _run_ml_task(spark, data_folder, "runtime", model_folder)


def description_themes(
    spark: SparkSession, data_folder: str, model_folder: str | None = None
) -> DataFrame:
    """Extract topics from the descriptions and assign each title its best-matching topic."""
    return _run_ml_task(spark, data_folder, "theme", model_folder)


def drop_anomaly_scores(
    spark: SparkSession, data_folder: str, run_year: int = RUN_YEAR
) -> DataFrame:
    """Compute each delivery's anomaly score relative to its provider's previous deliveries."""
    return score_drops(raw_titles(spark, data_folder), run_year)
