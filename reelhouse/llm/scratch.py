"""Temporary storage for corpus-sized intermediate results, which must be cleaned up after use."""

from pyspark.sql import DataFrame, SparkSession

from reelhouse.storage import WorkFolder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Context manager in which Spark deletes a query's shuffle files as soon as the query ends.

    Materialize every result inside the block so that no later query needs those files, even after
    executor loss. Data that `store` writes to the shared folder is deleted on exit.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[WorkFolder] = []

    def __enter__(self) -> "Scratch":
        self._setting = self._spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
        return self

    def __exit__(self, *_: object) -> None:
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, self._setting)
        for folder in self._folders:
            folder.remove()

    def store(self, df: DataFrame) -> DataFrame:
        """Write `df` to temporary Parquet files and return a DataFrame that reads them back."""
        self._folders.append(WorkFolder(self._spark, "intermediate"))
        df.write.parquet(self._folders[-1].path)
        return self._spark.read.schema(df.schema).parquet(self._folders[-1].path)
