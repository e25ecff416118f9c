"""Sources, sinks and query lifecycle helpers shared by the streaming jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from reelhouse.jobs.lake import Lake
from reelhouse.sinks.table import Table

# A backlog is processed in batches of this size, which also caps the data per batch for a hot key.
MAX_BYTES_PER_BATCH = 64 * 2**30

SMALL_STATE_STORES = 16
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    file_format: str = "parquet",
    **options: object,
) -> DataFrame:
    """Read new files in a folder as a stream, using an explicit schema."""
    # By default Spark skips files that are a week older than the newest it has seen.
    defaults = {"maxBytesPerTrigger": MAX_BYTES_PER_BATCH, "maxFileAge": "36500d"}
    return (
        spark.readStream.schema(schema)
        .options(**(defaults | options))
        .format(file_format)
        .load(folder)
    )


def read_heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Return a stream with one row per micro-batch, used to drive polling jobs."""
    return spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()


def start_append_stream(
    df: DataFrame, table: Table, lake: Lake, every: str | None
) -> StreamingQuery:
    """Append a stream to a table exactly once. Readers see only files in the table's commit log."""
    writer = (
        table.clustered(df)
        .writeStream.format("parquet")
        .options(path=table.path, compression="snappy")
        .partitionBy(*table.partition_by)
    )
    return _start(writer, lake, table.path.rpartition("/")[2], every)


def start_foreach_batch(
    df: DataFrame,
    handler: Callable[[DataFrame], object],
    lake: Lake,
    name: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `handler` on each micro-batch. A batch may be replayed after a failure."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(
        lambda batch, _: handler(batch)
    )
    return _start(writer, lake, name, every)


def start_foreach_named_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, str], object],
    lake: Lake,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Like `start_foreach_batch`, but also pass a unique batch key that is stable across retries."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        handler(batch, f"{query_id}/{batch_id}")

    return _start(df.writeStream.foreachBatch(process_batch), lake, name, every)


def publish_streaming_aggregate(
    aggregate_df: DataFrame, lake: Lake, name: str, every: str | None
) -> StreamingQuery:
    """Overwrite a table with the full result of a small streaming aggregate after each batch."""
    return start_foreach_batch(
        aggregate_df,
        lambda batch: lake.publish(name, batch),
        lake,
        name,
        every,
        "complete",
    )


def limit_state_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap state partitions for queries started in this context, for state far smaller than the data.

    A query permanently keeps one state store per shuffle partition and commits each after every
    batch, so a partition count tuned for large tables would create thousands of near-empty stores.
    """
    conf_key = "spark.sql.shuffle.partitions"
    return _override_settings(
        spark, {conf_key: min(int(spark.conf.get(conf_key)), SMALL_STATE_STORES)}
    )


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Store state on disk in RocksDB instead of on the heap for queries started in this context."""
    return _override_settings(spark, _ROCKSDB_SETTINGS)


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings.

    A query copies the settings when it starts, so they can be restored immediately afterwards.
    """
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def await_all(queries: Iterable[StreamingQuery], poll_seconds: float = 5) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(poll_seconds)
            ]
    finally:
        for query in running:
            query.stop()


def _start(
    writer: DataStreamWriter, lake: Lake, name: str, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_path = lake.path(f"_checkpoints/{name}")
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )
