"""Estimate a movie's running time from its genres, countries, rating, decade and description."""

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.lists import distinct_entries
from reelhouse.learning.features import (
    NUM_FEATURES,
    is_held_out,
    saved,
    prefix_tokens,
    tokens_per_title,
    words,
)
from reelhouse.operators.materialize import materialized
from reelhouse.schema import MOVIE

TYPICAL_MINUTES = 100

# Huber loss threshold on the log-scale residual (about 20%): quadratic below it, linear above.
TYPICAL_RESIDUAL = 0.2
_NUM_FITS = 3

# Weight of a metadata token relative to a description word, so metadata is regularized less.
_METADATA_WEIGHT = 10


def runtime_examples(silver: DataFrame) -> DataFrame:
    """Return each movie's `tokens`, `held_out` flag and minimum runtime as `known_minutes`."""
    movies = silver.filter(F.col("type") == MOVIE).withColumn(
        "genres", distinct_entries("listed_in")
    )
    genres = F.col("genres")
    metadata_tokens = F.concat(
        # Each genre matters less when more are listed, and the first one matters most.
        prefix_tokens(F.concat(F.lit("genre of "), F.size(genres)), genres),
        prefix_tokens("first genre", F.slice(genres, 1, 1)),
        prefix_tokens("country", distinct_entries("country")),
        prefix_tokens("rating", F.array(F.trim("rating"))),
        prefix_tokens("decade", F.array(F.floor(F.col("release_year") / 10))),
    )
    return (
        movies.groupBy("show_id")
        .agg(F.min("duration_minutes").alias("known_minutes"))
        .join(tokens_per_title(movies, metadata_tokens, "facts"), "show_id")
        .join(tokens_per_title(movies, words("description"), "words"), "show_id")
        .select(
            "show_id",
            "known_minutes",
            is_held_out().alias("held_out"),
            F.concat(
                F.flatten(F.array_repeat("facts", _METADATA_WEIGHT)), "words"
            ).alias("tokens"),
        )
    )


def train_runtime_model(examples: DataFrame, folder: str) -> PipelineModel:
    """Fit a linear regression on log runtime and save the model.

    Huber loss caps the influence of outliers such as mistyped runtimes, so none are dropped.
    The loss is minimized by iteratively reweighted least squares.
    """
    minutes = F.col("known_minutes").cast("double")
    log_ratio = F.signum(minutes) * F.log1p(F.abs(minutes)) - math.log1p(
        TYPICAL_MINUTES
    )
    train_df = examples.filter(minutes.isNotNull() & ~F.col("held_out")).select(
        "tokens", log_ratio.alias("target")
    )
    # Add one empty example with the typical runtime, so the model fits even with no known runtimes.
    prior = examples.sparkSession.range(1, numPartitions=1).select(
        F.array().cast("array<string>").alias("tokens"), F.lit(0.0).alias("target")
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES
    )
    regression = LinearRegression(
        labelCol="target",
        weightCol="weight",
        regParam=0.05,
        standardization=False,
        maxIter=20,
        tol=1e-3,
    )
    huber_weight = TYPICAL_RESIDUAL / F.greatest(
        F.expr("abs(target - prediction)"), F.lit(TYPICAL_RESIDUAL)
    )
    features_df = hashing_tf.transform(train_df.unionByName(prior))
    with materialized(features_df.select("features", "target")) as materialized_df:
        scored = materialized_df.withColumn("prediction", F.lit(0.0))
        for _ in range(_NUM_FITS):
            model = regression.fit(
                scored.select("features", "target", huber_weight.alias("weight"))
            )
            scored = model.transform(materialized_df)
    return saved(PipelineModel([hashing_tf, model]), folder)


def suggest_runtime(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Return each movie's `predicted_minutes`, which is always positive."""
    minutes = TYPICAL_MINUTES * F.exp("prediction")
    return model.transform(examples).select(
        "show_id", "known_minutes", "held_out", minutes.alias("predicted_minutes")
    )
