"""Test DataFrame builders. All titles, people and providers in the tests are fictional."""

from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelhouse.schema import CORRECTION_SCHEMA, RAW_SCHEMA, SILVER_SCHEMA
from reelhouse.sinks.versioned import VersionedTable

RUN_YEAR = 2025
START = datetime(2025, 10, 1, tzinfo=UTC)

RAW_ROW = {
    "show_id": "s1",
    "type": "Movie",
    "title": "Night Train",
    "director": "A. Rivera",
    "cast": "B. Chen",
    "country": "France",
    "date_added": "September 9, 2021",
    "release_year": "2020",
    "rating": "PG-13",
    "duration": "90 min",
    "listed_in": "Dramas",
    "description": "A long night.",
    "updated_at": START,
    "provider": "north",
    "drop_id": 1,
    "arrived_at": START,
}
SILVER_ROW = RAW_ROW | {
    "type": "MOVIE",
    "date_added": date(2021, 9, 9),
    "release_year": 2020,
    "duration_minutes": 90,
    "audience_group": "Teen",
    "year_part": 2020,
    "type_part": "MOVIE",
}


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from START."""
    return START + timedelta(**offset)


def make_df(
    spark: SparkSession, rows: Iterable[dict | Sequence], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from dictionaries or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_raw_df(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one raw row per dict of overrides to the valid defaults; `line_no` starts at 1."""
    rows = (
        RAW_ROW | {"line_no": line} | override
        for line, override in enumerate(overrides, 1)
    )
    return make_df(spark, rows, RAW_SCHEMA)


def make_silver_df(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one Silver row per dict of field overrides; IDs start at s1."""
    rows = (
        SILVER_ROW | {"show_id": f"s{n}"} | override
        for n, override in enumerate(overrides, 1)
    )
    return make_df(spark, rows, SILVER_SCHEMA)


def corrections(spark: SparkSession, *requests: tuple, first: int = 0) -> DataFrame:
    """Build correction requests from `(show_id, op, field_name, new_value)`, issued in order."""
    rows = [(n, *request, at(hours=n)) for n, request in enumerate(requests, first)]
    return make_df(spark, rows, CORRECTION_SCHEMA)


def make_upload_event(
    event_id: int,
    event_time: datetime,
    key: str | None,
    size: int | None = 1,
    **overrides,
) -> dict:
    """Build an "Object Created" event for the lake's bucket."""
    detail = {"bucket": {"name": "title-lake"}, "object": {"key": key, "size": size}}
    event = {"event_id": event_id, "event_time": event_time, "detail": detail}
    return (
        event
        | {"event_source": "object_store", "detail_type": "Object Created"}
        | overrides
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, with timestamps converted to UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    values = (
        [
            v.astimezone(UTC) if isinstance(v, datetime) else v
            for v in column.to_pylist()
        ]
        for column in table.columns
    )
    return list(zip(*values))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset for order-insensitive comparisons."""
    return Counter(collect_tuples(df, *columns))


def get_data_file_mtimes(folder: str) -> dict[Path, int]:
    """Map each Parquet file under a folder to its modification time."""
    return {file: file.stat().st_mtime_ns for file in Path(folder).rglob("*.parquet")}


def list_active_files(table: VersionedTable) -> set[str]:
    """Return the data files visible to readers at the table's latest commit."""
    return set(table.read().inputFiles())


def stop(*_: object, **__: object) -> None:
    """Simulate an application crash in the step that this stub replaces."""
    raise OSError("stopped")


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
