"""Predict a title's audience group from its words, genres and type using logistic regression."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.lists import distinct_entries
from reelhouse.learning.features import (
    build_hashing_tf,
    is_held_out,
    saved,
    prefix_tokens,
    tokens_per_title,
    words,
)
from reelhouse.plans.audience import KNOWN_AUDIENCES

# Total L2 penalty. It is divided by the example count, so regularization weakens with more data.
REGULARIZATION_STRENGTH = 7.0


def audience_examples(silver: DataFrame) -> DataFrame:
    """Build one example per title with `tokens`, `held_out` and `label`.

    The label is null unless all of the title's rows have the same known audience group.
    """
    group = F.coalesce(F.trim("audience_group"), F.lit(""))
    label = F.when(
        (F.min(group) == F.max(group)) & F.min(group).isin(*KNOWN_AUDIENCES),
        F.min(group),
    )
    tokens = F.concat(
        words("title", "description"),
        prefix_tokens("genre", distinct_entries("listed_in")),
        prefix_tokens("type", F.array("type")),
    )
    labels = silver.groupBy("show_id").agg(label.alias("label"))
    titles = labels.join(tokens_per_title(silver, tokens), "show_id")
    return titles.withColumn("held_out", is_held_out())


def train_audience_model(examples: DataFrame, folder: str) -> PipelineModel:
    """Train on the labelled titles outside the holdout set and save the model."""
    target = F.array_position(F.lit(list(KNOWN_AUDIENCES)), F.col("label")) - 1
    train_df = examples.filter(F.isnotnull("label") & ~F.col("held_out")).select(
        "tokens", target.alias("target")
    )
    # Add one empty example per class as a weak prior, so every class is represented.
    prior = examples.sparkSession.range(len(KNOWN_AUDIENCES), numPartitions=1).select(
        F.array().cast("array<string>").alias("tokens"), F.col("id").alias("target")
    )
    train_df = train_df.unionByName(prior)
    # Disable standardization so that rare words, which are mostly names, are penalized most.
    classifier = LogisticRegression(
        labelCol="target",
        family="multinomial",
        regParam=REGULARIZATION_STRENGTH / train_df.count(),
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    model = Pipeline(stages=[build_hashing_tf(), classifier]).fit(train_df)
    return saved(model, folder)


def suggest_audience(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Return each title's `predicted` audience group, with its probability as `confidence`."""
    return model.transform(examples).select(
        "show_id",
        "label",
        "held_out",
        F.get(F.lit(list(KNOWN_AUDIENCES)), F.col("prediction").cast("int")).alias(
            "predicted"
        ),
        F.round(F.array_max(vector_to_array(F.col("probability"))), 4).alias(
            "confidence"
        ),
    )
