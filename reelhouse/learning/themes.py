"""Cluster titles into themes using spherical k-means on hashed, IDF-weighted description words."""

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, IndexToString
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.learning.features import build_hashing_tf, saved, tokens_per_title, words
from reelhouse.operators.joins import join_key_aggregates
from reelhouse.operators.ranking import top_per_group

WORDS_PER_THEME = 6

# Document frequency at which a word's weight is halved. Rarer words are mostly names.
_SHRINKAGE_TITLES = 10


def theme_examples(silver: DataFrame) -> DataFrame:
    """Build one example per title, with the words from all its descriptions as `tokens`."""
    return tokens_per_title(silver, words("description"))


def train_theme_model(
    examples: DataFrame, folder: str, themes: int = 40, seed: int = 1
) -> PipelineModel | None:
    """Fit up to `themes` clusters and save the model. Return None if no two titles share a word."""
    train_df = examples.filter(F.size("tokens") > 0)
    hashing_tf = build_hashing_tf(vectors="counts")
    if train_df.isEmpty():
        return None
    idf_model = IDF(inputCol="counts").fit(hashing_tf.transform(train_df))
    doc_freq = np.maximum(idf_model.docFreq, 1)
    if doc_freq.max() < 2:
        return None
    # All weights are positive, so every title with a word has a nonzero vector and gets a theme.
    idf = np.log((idf_model.numDocs + 1) / doc_freq)
    weights = idf**2 * doc_freq / (doc_freq + _SHRINKAGE_TITLES)
    scaler = ElementwiseProduct(
        scalingVec=weights, inputCol="counts", outputCol="features"
    )
    features_df = scaler.transform(hashing_tf.transform(train_df))
    # Euclidean distance would assign all short descriptions to one centroid near the origin.
    kmeans_model = KMeans(
        k=themes, distanceMeasure="cosine", seed=seed, maxIter=15
    ).fit(features_df)
    top_words = _get_top_words(kmeans_model.transform(features_df))
    label_converter = IndexToString(
        inputCol="prediction",
        outputCol="theme_words",
        labels=[top_words.get(theme, "") for theme in range(themes)],
    )
    return saved(
        PipelineModel([hashing_tf, scaler, kmeans_model, label_converter]), folder
    )


def assign_themes(examples: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return each title's `theme` and its top words, or nulls without a description or model."""
    null_theme_exprs = (
        "show_id",
        "CAST(NULL AS INT) AS theme",
        "CAST(NULL AS STRING) AS theme_words",
    )
    if not model:
        return examples.selectExpr(*null_theme_exprs)
    has_words = F.size("tokens") > 0
    predictions = model.transform(examples.filter(has_words))
    return predictions.select(
        "show_id", F.col("prediction").alias("theme"), "theme_words"
    ).unionByName(examples.filter(~has_words).selectExpr(*null_theme_exprs))


def _get_top_words(predictions: DataFrame) -> dict[int, str]:
    """Return each theme's top words, ranked by frequency in and exclusivity to that theme."""
    theme_words = predictions.select("prediction", F.explode("tokens").alias("word"))
    counts = theme_words.groupBy("prediction", "word").count()
    totals = counts.groupBy("word").agg(F.sum("count").alias("total"))
    order = [F.desc(F.pow("count", 3) / F.pow("total", 2)), "word"]
    top_words = top_per_group(
        join_key_aggregates(counts, totals, "word"),
        ["prediction"],
        order,
        WORDS_PER_THEME,
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return dict(
        top_words.groupBy("prediction").agg(F.array_join(sorted_words, ", ")).collect()
    )
