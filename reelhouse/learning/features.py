"""Feature extraction helpers that aggregate Silver rows into one example per title."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.schema import UNKNOWN

NUM_FEATURES = 2**14

# A title's tokens are deduplicated by hash bucket, as in feature hashing. This caps the example
# size for a skewed id, such as the placeholder, that accounts for a large share of all rows.
_TOKEN_HASH_BUCKETS = 2**20


def is_held_out() -> Column:
    """Flag the 20% of titles that are held out of training for model evaluation."""
    return F.right("show_id", F.lit(1)).isin("0", "5")


def words(*text_cols: str) -> Column:
    """Tokenize the columns' full text into distinct lowercase words, treating UNKNOWN as null."""
    texts = (F.nullif(name, F.lit(UNKNOWN)) for name in text_cols)
    return F.array_distinct(
        F.regexp_extract_all(F.lower(F.concat_ws(" ", *texts)), F.lit(r"\p{L}+"), 0)
    )


def prefix_tokens(prefix: Column | str, values: Column) -> Column:
    """Build `prefix=value` tokens that cannot collide with words or other columns' values."""
    prefix_col = F.lit(prefix) if isinstance(prefix, str) else prefix
    return F.transform(values, lambda value: F.concat_ws("=", prefix_col, value))


def build_hashing_tf(vectors: str = "features") -> HashingTF:
    """Build a fixed-size binary HashingTF, which avoids collecting or truncating a vocabulary."""
    return HashingTF(
        inputCol="tokens", outputCol=vectors, numFeatures=NUM_FEATURES, binary=True
    )


def tokens_per_title(
    silver: DataFrame, tokens: Column, output_col: str = "tokens"
) -> DataFrame:
    """Collect the sorted, distinct `tokens` from all rows of each `show_id` into `output_col`."""
    bucket = F.pmod(F.xxhash64("token"), F.lit(_TOKEN_HASH_BUCKETS))
    return (
        silver.select("show_id", F.explode_outer(tokens).alias("token"))
        .groupBy("show_id", bucket)
        .agg(F.min("token").alias("token"))
        .groupBy("show_id")
        .agg(F.sort_array(F.collect_list("token")).alias(output_col))
    )


def saved(model: PipelineModel, folder: str) -> PipelineModel:
    """Save and return the model. `folder` must not exist yet; reload with `PipelineModel.load`."""
    model.save(folder)
    return model
