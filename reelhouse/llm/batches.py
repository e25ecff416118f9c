"""Run NumPy and Arrow functions over a corpus in batches of a few megabytes of text."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reelhouse import storage

CHUNK_BYTES = 2 * 2**20
BATCH_BYTES = 8 * 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_prepared_sessions = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size and distribute this package to Python workers.

    Spark holds several off-heap copies of each batch, which can be 64 MB by default. A limit set
    by the user takes precedence. The package is shipped once, so executors need no installation.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    sc = spark.sparkContext
    if sc in _prepared_sessions or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for file in _PACKAGE_DIR.rglob("*.py"):
            archive.write(file, file.relative_to(_PACKAGE_DIR.parent))
    folder = storage.WorkFolder(spark, "package")
    path = f"{folder.path}/{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    storage.write_bytes(spark, path, zip_buffer.getvalue())
    folder.remove_at_exit()
    sc.addPyFile(path)
    _prepared_sessions.add(sc)


def count_text_bytes(docs: DataFrame) -> int:
    """Return the corpus size in bytes, counting one terminator byte per document."""
    return (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0]
        or 0
    )


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, pa.Array]]:
    """Yield (start row, chunk) pairs with about `chunk_bytes` of text each.

    Individual texts are never split. Nulls become empty strings.
    """
    texts = pc.fill_null(texts, "")
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1).tolist(),
        len(texts),
    ]
    for start, end in zip(boundaries, boundaries[1:]):
        if start < end:
            yield start, texts.slice(start, end - start)


def apply_text_udf(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to chunks of `text` as an Arrow UDF; it must return one value per text."""
    prepare_workers(docs.sparkSession)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_chunks(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(texts, chunk_bytes)
        results = [pa.array(func(chunk), arrow_type) for _, chunk in chunks]
        return pa.concat_arrays(results) if results else pa.array([], arrow_type)

    return F.arrow_udf(process_chunks, spark_type)(F.col("text"))


def map_tasks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Mapping[str, Sequence]]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's batches; it must yield column dicts matching `schema`."""
    prepare_workers(df.sparkSession)
    spark_type = DataType.fromDDL(schema)
    arrow_schema = pa.schema(list(to_arrow_type(spark_type)))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_batches, spark_type)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[Mapping[str, Sequence]]],
    schema: str,
) -> DataFrame:
    """Like `map_tasks`, but call `func` once per batch."""
    return map_tasks(
        df, lambda batches: chain.from_iterable(map(func, batches)), schema
    )


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array, pa.Array], Mapping[str, Sequence]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk's document ids and texts to produce rows matching `schema`."""

    def process_chunks(batch: pa.RecordBatch) -> Iterator[Mapping[str, Sequence]]:
        for start, texts in iter_text_chunks(batch["text"], chunk_bytes):
            yield func(batch["doc_id"].slice(start, len(texts)), texts)

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"), process_chunks, schema
    )


def rows_to_batches(rows: Sequence[tuple], schema: str) -> Iterator[dict]:
    """Convert tuples in `schema` order to a `map_batches` column dict. Yield nothing if empty."""
    if rows:
        yield dict(zip((field.split()[0] for field in schema.split(",")), zip(*rows)))


def binary_slices(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array of the slices `values[offsets[i]:offsets[i + 1]]`."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
