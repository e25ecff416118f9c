"""Small test corpora. All text is synthetic."""

import random
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

COLUMNS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row digest listed_id new_text spans kept distance stratum counts fingerprint root count block "
    "candidates group item size payload length piece start ids seed place key words odd.name"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate words of one to four syllables. Different seeds share no long word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 2) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang, source]) tuples, plus `CONFLICTING_COLUMNS`."""
    full_rows = [(*row, "en", "web")[:4] + (len(row[1] or ""),) for row in rows]
    table = pa.Table.from_pylist(
        [dict(zip(COLUMNS.names, row)) for row in full_rows], COLUMNS
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(partitions)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, blank and very long text, and duplicate rows and IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (None, generate_text(1, 70)),
        (None, None, None, None),
        (4, generate_text(2, 80), None, None),
        (4, generate_text(2, 80), None, None),
        (5, generate_text(3, 60)),
        (5, generate_text(4, 60)),
        (-7, "One\x00two three 😀 İ ΣΑΣ é <|endoftext|>"),
        (2**62, generate_text(5, 30_000)),
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order, independent of the query plan."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def load_reference_sql(name: str) -> str:
    return (resources.files("reelhouse.llm") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def edit_distance(source, target, free_ends: bool = False) -> int:
    """Compute the Levenshtein distance using dynamic programming.

    With `free_ends`, `source` may match any contiguous span of `target`.
    """
    row = [0] * (len(target) + 1) if free_ends else list(range(len(target) + 1))
    for i, source_item in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_item in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_item != target_item),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if free_ends else row[-1]
