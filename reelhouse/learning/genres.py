"""Predict a title's genre from its name and description using naive Bayes.

The model is stored as two tables and scored with a join, so the number of genres and the
vocabulary size are unbounded.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.lists import list_entries
from reelhouse.learning.features import is_held_out, words
from reelhouse.operators.joins import join_key_aggregates
from reelhouse.operators.materialize import (
    materialize,
    materialize_with_metric,
    materialized,
)
from reelhouse.operators.parallelism import estimate_num_partitions

# Pseudocount, in titles, that smooths each word's genre distribution towards the prior.
SMOOTHING_TITLES = 40
_EVIDENCE_SHRINKAGE_TITLES = 5

# Broadcast up to this many log-odds entries for the most frequent tokens; join the rest by token.
_MAX_BROADCAST_ENTRIES = 2_000_000
# Target number of (title, genre) scores aggregated per task.
_SUMS_PER_TASK = 1_000_000
# Target number of log-odds entries packed into blocks per task.
_ENTRIES_PER_TASK = 250_000
# Maximum number of genres whose values are stored in one row, as a block.
_GENRES_PER_BLOCK = 32


@dataclass(frozen=True)
class GenreModel:
    """Naive Bayes tables: `priors` (share per genre) and `evidence` (token-genre log odds)."""

    priors: DataFrame
    evidence: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "GenreModel":
        return cls(
            *(
                spark.read.parquet(f"{folder}/{table}")
                for table in ("priors", "evidence")
            )
        )


def genre_examples(silver: DataFrame) -> DataFrame:
    """Return one row per title and distinct `token`, plus a null-token row for each title.

    Every row has `held_out` and the sorted `genres` from all of the title's rows. Tokens stay
    exploded, so a heavily skewed id keeps all of its tokens without overloading a single task.
    """
    titles = materialize(
        silver.select(
            "show_id",
            F.posexplode_outer(list_entries("listed_in")).alias("at", "genre"),
        )
        .groupBy("show_id")
        .agg(
            F.sort_array(F.collect_set("genre")).alias("genres"),
            (F.count_if(F.coalesce("at", F.lit(0)) == 0) > 1).alias("has_versions"),
        )
    )
    words_with_null = F.array_append(
        words("title", "description"), F.lit(None).cast("string")
    )
    tokens = join_key_aggregates(
        silver.select("show_id", "title", "description"), titles, "show_id"
    )
    tokens = tokens.select(
        "show_id", F.explode(words_with_null).alias("token"), "genres", "has_versions"
    )
    # Words are already distinct within a row, so only multi-row ids need a shuffle to deduplicate.
    examples = tokens.filter("NOT has_versions").union(
        tokens.filter("has_versions").distinct()
    )
    return examples.drop("has_versions").withColumn("held_out", is_held_out())


def train_genre_model(examples: DataFrame, folder: str) -> GenreModel | None:
    """Train on non-holdout titles and save the model. Return None if none of them has a genre."""
    # A multi-genre title yields one example per genre, with its weight split evenly among them.
    train_df = examples.filter(~F.col("held_out") & (F.size("genres") > 0)).select(
        "token",
        (1 / F.size("genres")).alias("weight"),
        F.explode("genres").alias("genre"),
    )
    weight_sum = F.sum("weight").alias("weight")
    per_genre = train_df.filter(F.isnull("token")).groupBy("genre").agg(weight_sum)
    genre_weights, num_titles = materialize_with_metric(per_genre, weight_sum)
    if not num_titles:
        return None
    priors = genre_weights.select(
        "genre", (F.col("weight") / num_titles).alias("share")
    )
    token_genre_weights = (
        train_df.filter(F.isnotnull("token")).groupBy("token", "genre").agg(weight_sum)
    )
    with materialized(
        join_key_aggregates(token_genre_weights, priors, "genre")
    ) as counts:
        _compute_weighted_log_odds(counts).write.parquet(f"{folder}/evidence")
    priors.write.parquet(f"{folder}/priors")
    return GenreModel.load(examples.sparkSession, folder)


def suggest_genre(examples: DataFrame, model: GenreModel | None) -> DataFrame:
    """Return each title's listed `genres` as a comma-separated string and its `predicted` genre."""
    titles = examples.filter(F.isnull("token"))
    if model:
        scored = titles.join(_predict_top_genre(examples, model), "show_id")
    else:
        scored = titles.withColumn("predicted", F.lit(None).cast("string"))
    listed_genres = F.when(F.size("genres") > 0, F.array_join("genres", ", "))
    return scored.select(
        "show_id", listed_genres.alias("genres"), "held_out", "predicted"
    )


def _compute_weighted_log_odds(counts: DataFrame) -> DataFrame:
    """Compute log odds, weighted by the KL divergence of each token's genres from the prior.

    This gives stop words and very rare words near-zero weight without filtering them out.
    """
    num_titles = F.sum("weight")
    log_likelihood_ratio = F.sum(
        F.expr("weight * ln(weight / share)")
    ) - num_titles * F.log(num_titles)
    divergence = F.greatest(log_likelihood_ratio, F.lit(0)) / (
        num_titles + _EVIDENCE_SHRINKAGE_TITLES
    )
    token_weights = counts.groupBy("token").agg(
        (2 * divergence / (divergence + 1)).alias("trust")
    )
    log_odds = F.col("trust") * F.log1p(
        F.col("weight") / F.col("share") / SMOOTHING_TITLES
    )
    return join_key_aggregates(counts, token_weights, "token").select(
        "token", "genre", log_odds.alias("log_odds")
    )


def _predict_top_genre(examples: DataFrame, model: GenreModel) -> DataFrame:
    """Return the highest-scoring genre for each title.

    Among genres with no token evidence, only the one with the highest prior can rank first, so it
    is the only extra candidate.

    Tokens are partitioned by title. Each task sums log odds per block of genres and keeps only each
    block's top genre, so no step produces a row per title and genre. A title's tokens are distinct,
    so even a heavily skewed id sends at most one model's worth of data to its task.
    """
    genre_index = F.row_number().over(Window.orderBy("genre")) - 1
    indexed_priors = model.priors.withColumn("genre_no", genre_index)
    priors, num_genres = materialize_with_metric(indexed_priors, F.count("*"))
    block_size = min(num_genres, _GENRES_PER_BLOCK)
    block, offset = divmod(
        priors.orderBy(F.desc("share"), "genre").first().genre_no, block_size
    )
    fallback_block = F.array_append(
        F.array_repeat(F.lit(None).cast("double"), offset), 0.0
    )
    fallback_odds = F.create_map(F.lit(block).cast("long"), fallback_block).alias(
        "odds"
    )

    tokens = examples.filter(F.isnotnull("token")).select("show_id", "token")
    token_odds = _collect_odds_per_token(model.evidence, priors, tokens, block_size)
    most_frequent = token_odds.orderBy(F.desc("uses"), "token").limit(
        _MAX_BROADCAST_ENTRIES // num_genres
    )
    common_tokens = F.broadcast(materialize(most_frequent.select("token")))
    common_odds = token_odds.join(common_tokens, "token").select(
        "token", F.col("odds").alias("common_odds")
    )
    rare_odds = token_odds.join(common_tokens, "token", "anti").drop("uses")
    rare_matches = join_key_aggregates(
        tokens.join(common_tokens, "token", "anti"), rare_odds, "token"
    )
    titles = examples.filter(F.isnull("token"))
    block_scores = (
        tokens.join(common_tokens, "token", "semi")
        .unionByName(rare_matches.drop("token"), allowMissingColumns=True)
        .unionByName(titles.select("show_id", fallback_odds), allowMissingColumns=True)
        .repartition(
            estimate_num_partitions(
                titles, titles.count() * num_genres, _SUMS_PER_TASK
            ),
            "show_id",
        )
        .join(F.broadcast(common_odds), "token", "left")
        .select(
            "show_id",
            F.explode(F.coalesce("odds", "common_odds")).alias("block", "odds"),
        )
        .groupBy("show_id", "block")
        .agg(
            F.array(*(F.sum(F.get("odds", i)) for i in range(block_size))).alias(
                "log_odds"
            )
        )
    )
    prior_blocks = _group_into_blocks(
        priors.withColumn("prior", F.struct("share", "genre")), "prior", block_size
    )
    best = F.array_min(F.zip_with("log_odds", "prior", _genre_sort_key)).alias("best")
    best_per_block = block_scores.join(materialize(prior_blocks), "block").select(
        "show_id", best
    )
    return best_per_block.groupBy("show_id").agg(
        F.min("best")["genre"].alias("predicted")
    )


def _genre_sort_key(log_odds: Column, prior: Column) -> Column:
    """Build a sort key: descending score (to nine decimals), then genre. Null without log odds."""
    rank = -F.rint((log_odds + F.log(prior["share"])) * 1e9)
    return F.when(
        log_odds.isNotNull(),
        F.struct(rank.alias("rank"), prior["genre"].alias("genre")),
    )


def _collect_odds_per_token(
    evidence: DataFrame, priors: DataFrame, tokens: DataFrame, block_size: int
) -> DataFrame:
    """Return the frequency (`uses`) and per-block `odds` of each in-vocabulary input `token`."""
    num_partitions = estimate_num_partitions(
        evidence, evidence.count(), _ENTRIES_PER_TASK
    )
    indexed_evidence = join_key_aggregates(evidence, priors, "genre").repartition(
        num_partitions, "token"
    )
    odds = F.map_from_entries(F.collect_list(F.struct("block", "log_odds"))).alias(
        "odds"
    )
    token_odds = (
        _group_into_blocks(indexed_evidence, "log_odds", block_size, "token")
        .groupBy("token")
        .agg(odds)
    )
    token_counts = tokens.groupBy("token").agg(F.count("*").alias("uses"))
    return materialize(token_odds.join(token_counts, "token"))


def _group_into_blocks(
    df: DataFrame, value_col: str, block_size: int, *keys: str
) -> DataFrame:
    """Pack `value_col` into one array per key and genre `block`, with nulls for missing genres."""
    elements = (
        F.max(F.when(F.col("genre_no") % block_size == i, F.col(value_col)))
        for i in range(block_size)
    )
    block = F.expr(f"genre_no DIV {block_size}").alias("block")
    return df.groupBy(*keys, block).agg(F.array(*elements).alias(value_col))
