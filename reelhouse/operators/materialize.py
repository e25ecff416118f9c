"""Materialize intermediate results as Parquet in shared storage.

This truncates the lineage, survives executor loss, and gives the optimizer accurate size
statistics. Small results are then broadcast where an estimate would have caused the large side of
a join to be shuffled, and large results are not broadcast by mistake.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation

from reelhouse.storage import WorkFolder


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to storage and read them back. The files last until the application exits."""
    return IterationCheckpointer().store(rows)


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like `materialize`, but also return an aggregate metric computed in the same pass."""
    return IterationCheckpointer().store_measuring(rows, metric)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the `with` block exits."""
    folder = WorkFolder(rows.sparkSession, "intermediate")
    try:
        yield _store(rows, folder)
    finally:
        folder.remove()


class IterationCheckpointer:
    """Checkpoints loop iterations. Each checkpoint is deleted once the next one is written."""

    def __init__(self) -> None:
        self._folder: WorkFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        folder = WorkFolder(rows.sparkSession, "intermediate")
        checkpoint_df = _store(rows, folder)
        folder.remove_at_exit()
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return checkpoint_df

    def store_measuring(self, rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Like `store`, but also return an aggregate metric computed in the same pass."""
        observation = Observation()
        checkpoint_df = self.store(rows.observe(observation, metric.alias("measure")))
        return checkpoint_df, observation.get["measure"]


def _store(rows: DataFrame, folder: WorkFolder) -> DataFrame:
    rows.write.parquet(folder.path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
