"""Helpers for reading file streams and starting streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tillroll.settings import is_local
from tillroll.sources.scratch import scratch_scope

# Late data is never dropped, so state has no watermark and outgrows the heap. Keep it on disk.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = Lock()


def create_file_stream_reader(
    spark: SparkSession, max_files_per_trigger: int | None = None
) -> DataStreamReader:
    """Create a stream reader that recursively picks up every new file, regardless of age.

    By default, Spark silently skips files more than a week older than the newest one it has seen.
    """
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    )


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet files under ``input_dir`` as a stream with an explicit schema."""
    return (
        create_file_stream_reader(spark, max_files_per_trigger)
        .schema(schema)
        .parquet(input_dir)
    )


def run_stream(
    stream_df: DataFrame,
    checkpoint_location: str,
    write_batch: Callable[[DataFrame, str], None],
    output_mode: str = "append",
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and a load id that is stable across replays.

    By default, process all available data and block until it is written. With a
    ``trigger_interval`` such as ``"5 minutes"``, return a query that keeps running.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            write_batch(batch_df, f"{query_id}-{batch_id}")

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with _apply_default_settings(
        stream_df.sparkSession, _get_state_store_settings(stream_df.sparkSession)
    ):
        query = writer.start(checkpointLocation=checkpoint_location)
    if not trigger_interval:
        query.awaitTermination()
    return query


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings, with one shuffle partition per core in local mode.

    Each shuffle partition opens a state store, and Spark's default of 200 overloads one machine.
    """
    if not is_local(spark):
        return _STATE_STORE_SETTINGS
    num_cores = spark.sparkContext.defaultParallelism
    return _STATE_STORE_SETTINGS | {"spark.sql.shuffle.partitions": str(num_cores)}


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply settings not already set on the session. A query copies them at startup."""
    with _query_start_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
