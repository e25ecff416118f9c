"""Conversation table schema: one row per turn, with `conv_id`, `turn`, `role` and `text`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"


def normalize_turns(turns: DataFrame) -> DataFrame:
    """Select `conv_id` and `turn` as longs, and `role` and `text` with nulls as empty strings."""
    return turns.select(
        *(F.col(name).cast("long") for name in ("conv_id", "turn")),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
