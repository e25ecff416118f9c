"""Shuffling an entry per word of the corpus without paying for a row per word.

Entries are NumPy records. Those that a chunk has for one bucket travel as a single binary value, a
pack, with like bytes side by side so that small numbers compress well. A bucket is one task, and
callers choose their number from the size of the corpus, so a task's memory does not grow with it.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PACK_SCHEMA = "bucket int, pack binary"


def compute_num_buckets(amount: int, per_bucket: int) -> int:
    return max(-(-amount // per_bucket), 1)


def assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each well-mixed 64-bit key. It leaves the keys' top bits evenly spread."""
    return ((keys & np.uint64(2**32 - 1)) * np.uint64(buckets) >> np.uint64(32)).view(
        np.int64
    )


def pack_by_bucket(records: np.ndarray, buckets: np.ndarray) -> dict:
    """The `PACKS` of records, given the bucket of each. They keep their order within a pack."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(np.diff(buckets[order], prepend=-1))
    table = records.view(np.uint8).reshape(-1, records.itemsize)
    packs = [
        table.take(rows, axis=0).T.tobytes() for rows in np.split(order, starts)[1:]
    ]
    return {"bucket": buckets[order[starts]], "pack": packs}


def unpack(packs: Iterable[pa.BinaryScalar], dtype: np.dtype) -> np.ndarray:
    """The records of some packs, end to end."""
    table = bytearray()
    for pack in packs:
        table += (
            np.frombuffer(pack.as_buffer(), np.uint8)
            .reshape(dtype.itemsize, -1)
            .T.tobytes()
        )
    return np.frombuffer(table, dtype)


def build_records(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, values in zip(dtype.names, columns, strict=True):
        records[name] = values
    return records


def repartition_by_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    return rows.repartitionById(buckets, "bucket")
