"""Join narrow per-document results back to the corpus without shuffling its text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from reelhouse.operators.materialize import materialize_with_metric

# With a few numeric columns per row, this many rows take about 100 MB as a hash table.
BROADCAST_ROWS = 2_000_000


def prepare_lookup_table(
    df: DataFrame, max_broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Materialize a narrow lookup table and choose a join hint based on its row count.

    Tables of up to `max_broadcast_rows` rows are broadcast to avoid shuffling the corpus text.
    Larger tables use a sort-merge join, which shuffles both sides and relies on adaptive query
    execution to handle skewed keys. The join result is the same either way.
    """
    lookup, count = materialize_with_metric(df, F.count("*"))
    return (
        F.broadcast(lookup)
        if count <= max_broadcast_rows
        else lookup.hint("shuffle_merge")
    )


def row_digest(columns: Sequence[str]) -> Column:
    """Return a hash of `columns` that distinguishes rows whose `doc_id` is null or duplicated."""
    return F.xxhash64(
        *(expr for name in columns for expr in (F.isnull(name), F.col(name)))
    )


def filter_by_doc_keys(
    docs: DataFrame, lookup: DataFrame, digest: Column, how: str
) -> DataFrame:
    """Filter documents with a `semi` or `anti` join against `lookup` on (doc_id, digest)."""
    keys = lookup.select(
        F.col("doc_id").alias("listed_id"), F.col("digest").alias("listed_digest")
    )
    keyed_docs = docs.select(
        "doc_id", digest.alias("digest"), F.struct("*").alias("row")
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("listed_id")) & (
        F.col("digest") == F.col("listed_digest")
    )
    return keyed_docs.join(keys, join_condition, how).select("row.*")


def apply_text_updates(df: DataFrame) -> DataFrame:
    """Flatten the `row` struct, updating `text` and any `n_chars` where `new_text` is not null."""
    updates = {"text": F.col("new_text"), "n_chars": F.length("new_text")}

    def update_column(field: StructField) -> Column:
        original = F.col("row")[field.name]
        return (
            F.coalesce(updates[field.name].cast(field.dataType), original)
            if field.name in updates
            else original
        )

    return df.select(
        *(update_column(field).alias(field.name) for field in df.schema["row"].dataType)
    )
