"""Helpers for reading input tables as streams and starting queries with a Parquet or foreachBatch sink."""

from collections.abc import Callable, Iterator, Mapping
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from areapulse.feeds import Feed
from areapulse.functions.clock import batch_epoch_seconds
from areapulse.functions.values import evaluate_once
from areapulse.session import defaults
from areapulse.sources.folders import Folder
from areapulse.sources.inputs import PAYLOAD_SCHEMA, PAYLOADS, locate_table, text_schema

# Spark's watermark starts at 1970 and would drop any older row. Event time is therefore the batch
# timestamp plus exactly 2000 years, which keeps it readable in progress reports.
_EVENT_TIME_SHIFT_SECONDS = 730_485 * 86_400

# Keep state on disk, since it grows with the number of keys and with the backlog during catch-up.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Start queries one at a time so that none inherits another query's temporary session settings.
_START_LOCK = Lock()


def stream_payloads(
    spark: SparkSession, data_dir: str, files_per_delivery: int | None = None
) -> DataFrame:
    """Read the raw payloads as a stream, oldest file first."""
    return _stream(spark, data_dir, PAYLOADS, PAYLOAD_SCHEMA, files_per_delivery)


def stream_bronze(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    files_per_delivery: int | None = None,
) -> DataFrame:
    """Read the declared columns of a bronze table as a stream, oldest file first."""
    return _stream(
        spark, data_dir, feed.table, text_schema(feed.columns), files_per_delivery
    )


def _stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    schema: StructType,
    max_files: int | None,
) -> DataFrame:
    file_name, file_format = locate_table(spark, data_dir, table)
    reader = (
        spark.readStream.option("maxFilesPerTrigger", max_files)
        if max_files
        else spark.readStream
    )
    if Folder(spark, f"{data_dir}/{file_name}").is_file():
        # The streaming file source only accepts a single file as a glob pattern.
        file_name = f"{{{file_name}}}"
    return reader.load(f"{data_dir}/{file_name}", file_format, schema, mode="FAILFAST")


def deduplicate_arrow_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side deduplication and shuffles all duplicates of a row to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def with_event_time(df: DataFrame, delay: str) -> DataFrame:
    """Add the shifted batch timestamp as ``event_time``, drop rows without a valid one, and watermark by ``delay``."""
    event_time = evaluate_once(
        F.timestamp_seconds(batch_epoch_seconds() + _EVENT_TIME_SHIFT_SECONDS)
    )
    return (
        df.withColumn("event_time", event_time)
        .dropna(subset="event_time")
        .withWatermark("event_time", delay)
    )


def append_to_table(
    df: DataFrame,
    target_dir: str,
    interval: str | None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Append to a Parquet table with exactly-once semantics, storing the data and checkpoint in ``target_dir``."""
    writer = df.writeStream.format("parquet").option("path", f"{target_dir}/rows")
    return _start_query(
        df.sparkSession,
        writer,
        f"{target_dir}/checkpoint",
        interval,
        {**_ROCKSDB_STATE_SETTINGS, **(settings or {})},
    )


def read_appended(spark: SparkSession, target_dir: str) -> DataFrame:
    """Read the rows committed by ``append_to_table``."""
    return spark.read.parquet(f"{target_dir}/rows")


def for_each_micro_batch(
    df: DataFrame,
    handler: Callable[[DataFrame], object],
    checkpoint: str,
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch. It must be idempotent, as a restart may replay the last batch."""
    writer = df.writeStream.outputMode(mode).foreachBatch(
        lambda batch_df, _: handler(batch_df)
    )
    return _start_query(df.sparkSession, writer, checkpoint, interval, {})


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    interval: str | None,
    settings: Mapping[str, str],
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` or, if it is unset, processes the available files and stops."""
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    # State partitions are never coalesced, so one per core is a better default than Spark's 200.
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    # A query copies the session settings when it starts.
    with _START_LOCK, defaults(spark, {**shuffle_settings, **settings}):
        return writer.option("checkpointLocation", checkpoint).start()
