"""Load input tables from a data folder, where each is a `<name>.parquet` file or folder."""

from pyspark.sql import DataFrame, SparkSession


def table_path(data_folder: str, name: str) -> str:
    return f"{data_folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_folder, name))
