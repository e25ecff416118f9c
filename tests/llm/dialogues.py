"""Small conversation datasets for the tests. All turns are synthetic."""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import generate_text

COLUMNS = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "turns marked targets ends first n_turns node depth place base size odd.name".split()


def make_turns_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build an unordered DataFrame from (conv_id, turn, role, text), plus `CONFLICTING_COLUMNS`."""
    table = pa.Table.from_pylist(
        [dict(zip(COLUMNS.names, row)) for row in rows], COLUMNS
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def make_edge_case_turns() -> list[tuple]:
    """Return turns with nulls in every column, empty and very long text, duplicates, ties and gaps."""
    return [
        (1, 0, "user", None),
        (1, 1, "assistant", None),
        (1, 1, "assistant", None),
        (2, 7, "assistant", "b"),
        (2, 7, "assistant", "a"),
        (2, None, None, "first"),
        (2, -3, "user", ""),
        (None, 0, "user", None),
        (None, 5, "assistant", "nobody's"),
        (-3, 2**40, "user", "never answered 😀"),
        (2**62, 0, "user", generate_text(1, 500) * 1500),
        (2**62, 1, "assistant", "One\x00two\r\n"),
    ]


def group_sorted_turns(
    rows: list[tuple], tiebreaker=lambda role, text: (role, text)
) -> dict:
    """Group (role, text) pairs by conversation, ordered by `turn` with nulls first."""
    conversations = defaultdict(list)
    normalized = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    for row in sorted(
        normalized, key=lambda row: (row[1] is not None, row[1], tiebreaker(*row[2:]))
    ):
        conversations[row[0]].append(row[2:])
    return dict(conversations)
