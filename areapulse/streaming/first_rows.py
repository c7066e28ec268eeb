"""Two strategies for hourly deduplication of a bronze stream.

``start_windowed_dedup_stream`` is append-only, but waits for the watermark and drops late rows.
``start_upsert_stream`` updates immediately and accepts any late row, but rewrites hourly partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from areapulse.feeds import BIKE, PARKING, Feed
from areapulse.operators.dedup import first_row_per_group
from areapulse.plans.dedup import merge_hours
from areapulse.sources.scratch import new_scratch_folder
from areapulse.sources.warehouse import Warehouse
from areapulse.streaming.runner import (
    append_to_table,
    for_each_micro_batch,
    read_appended,
    stream_bronze,
    with_event_time,
)


def start_windowed_dedup_stream(
    output_path: str,
    stream_df: DataFrame,
    feed: Feed,
    watermark_delay: str = "2 hours",
    interval: str | None = None,
) -> StreamingQuery:
    """Append the earliest row per key and hour once event time is ``watermark_delay`` past the end of that hour.

    Uses a windowed aggregation because ``dropDuplicates`` would keep the first row to arrive,
    not the one with the earliest timestamp. State holds one row per key and open window.
    """
    hourly_groups = with_event_time(stream_df, watermark_delay).groupBy(
        F.window("event_time", "1 hour"), *feed.key
    )
    deduplicated_df = first_row_per_group(
        hourly_groups, feed.columns, feed.key, feed.columns
    ).select(*feed.columns)
    # With multiple stateful operators allowed, Spark accepts late rows for one more micro-batch after a window closes.
    strict_watermark_conf = {
        "spark.sql.streaming.statefulOperator.allowMultiple": "false"
    }
    return append_to_table(
        deduplicated_df, output_path, interval, strict_watermark_conf
    )


def start_upsert_stream(
    warehouse: Warehouse, stream_df: DataFrame, feed: Feed, interval: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch into the affected hourly partitions. The merge is idempotent."""

    def upsert(batch_df: DataFrame) -> None:
        with warehouse.change() as txn:
            merge_hours(txn, feed, batch_df)

    return for_each_micro_batch(
        stream_df, upsert, warehouse.checkpoint(feed.table), interval
    )


def run_stream_dedup_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bike dock rows and return each dock's earliest row per closed hourly window."""
    output_path = new_scratch_folder(spark).uri
    start_windowed_dedup_stream(
        output_path, stream_bronze(spark, data_dir, BIKE), BIKE
    ).awaitTermination()
    return read_appended(spark, output_path)


def run_stream_dedup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the parking rows into a deduplicated table, and return that table."""
    warehouse = Warehouse.in_scratch(spark)
    start_upsert_stream(
        warehouse, stream_bronze(spark, data_dir, PARKING), PARKING
    ).awaitTermination()
    return warehouse.read(PARKING.table)
