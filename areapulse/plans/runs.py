"""Track the collector's runs against its hourly schedule."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areapulse.feeds import BATCH_TIMESTAMP_COLUMN
from areapulse.functions.clock import (
    format_batch_timestamp,
    epoch_hour_to_timestamp,
    batch_epoch_seconds,
)
from areapulse.sources.inputs import read_payloads
from areapulse.sources.landing import land_payloads
from areapulse.sources.scratch import checkpoint, new_scratch_folder
from areapulse.sources.warehouse import Warehouse

RUN_LOG = "run_log"


def build_run_log(payloads: DataFrame) -> DataFrame:
    """Return one row per batch with its size, timestamp, duration, scheduled hour and run number within that hour.

    If the hours immediately before the batch's scheduled hour had no run, ``missed_since`` is the first
    of them. The duration and schedule columns are null for a batch with no valid fetch time.
    """
    fetch_time = batch_epoch_seconds("fetched_at")
    scheduled_hour = F.col("due")
    batches = payloads.groupBy("batch_id").agg(
        F.count("*").alias("documents"),
        F.coalesce(F.sum(F.octet_length("body")), F.lit(0)).alias("body_bytes"),
        F.max("fetched_at").alias(BATCH_TIMESTAMP_COLUMN),
        (F.max(fetch_time) - F.min(fetch_time)).alias("seconds"),
        F.min(fetch_time).alias("start"),
    )
    batches = checkpoint(batches.withColumn("due", F.floor(F.col("start") / 3600)))

    # The unpartitioned window is safe: it has one row per hour, regardless of document and batch counts.
    hours = batches.select("due").dropna().distinct()
    hours = hours.withColumn("next_due", F.lag("due").over(Window.orderBy("due")) + 1)
    run_number = F.row_number().over(
        Window.partitionBy("due").orderBy("start", "batch_id")
    )
    schedule_columns = {
        "due_at": _format_hour(scheduled_hour),
        "run_no": F.when(scheduled_hour.isNotNull(), run_number),
        "missed_since": F.when(
            F.col("next_due") < scheduled_hour, _format_hour(F.col("next_due"))
        ),
    }
    return (
        batches.join(hours, "due", "left")
        .withColumns(schedule_columns)
        .drop("due", "start", "next_due")
    )


def _format_hour(hour: Column) -> Column:
    return format_batch_timestamp(epoch_hour_to_timestamp(hour))


def run_land_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the input payloads to a landing directory, one delivery per batch, then store and return the run log."""
    landing_dir = new_scratch_folder(spark).uri
    land_payloads(read_payloads(spark, data_dir), landing_dir)
    return Warehouse.in_scratch(spark).store(
        RUN_LOG, build_run_log(read_payloads(spark, landing_dir))
    )
