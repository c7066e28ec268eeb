"""Operational reports for the hourly job: rejected documents, incomplete batches and areas missing from silver."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areapulse.feeds import AREA_COLUMN, FEEDS, BATCH_TIMESTAMP_COLUMN, Feed
from areapulse.functions.clock import (
    epoch_hour_to_timestamp,
    is_valid_batch_timestamp,
    with_epoch_hour,
)
from areapulse.operators.documents import OK, with_defects
from areapulse.operators.latest import scalar_aggregate
from areapulse.operators.layout import (
    repartition_scan,
    union_by_name,
    union_feed_tables,
)
from areapulse.operators.series import median_of, same_hour_history
from areapulse.plans.silver import MODELS, Model
from areapulse.sources.inputs import read_areas, read_bronze_tables, read_payloads
from areapulse.sources.scratch import checkpoint


def rejection_summary(payloads: DataFrame, areas: DataFrame) -> DataFrame:
    """Summarize the documents and sections a load would quarantine, to distinguish recurring errors from one-offs.

    ``section`` is null when the whole document is rejected. This is a dry run: nothing is loaded.
    """
    document_rejection = F.array(
        F.struct(
            F.lit(None).cast("string").alias("section"), F.col("status").alias("reason")
        )
    )
    rejections = F.inline(
        F.when(F.col("status") == OK, F.col("defects")).otherwise(document_rejection)
    )
    return (
        with_defects(repartition_scan(payloads, "fetch_id"), areas, FEEDS)
        .select("area_id", "batch_id", "fetched_at", rejections)
        .groupBy("area_id", "section", "reason")
        .agg(
            F.count("*").alias("documents"),
            F.count_distinct("batch_id").alias("batches"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def hourly_completeness(
    tables: Mapping[Feed, DataFrame], min_ratio: float = 0.8, lookback_days: int = 7
) -> DataFrame:
    """Compare the area count per table and hour with the same-hour median over the previous ``lookback_days``.

    Each table gets a row for every hour in the combined time range of all tables, with 0 areas where it
    has no data. An outage of all tables is reported only for its first ``lookback_days``. ``hours_skipped``
    is the number of consecutive preceding hours in which the table received no rows.

    Some feeds are idle at night, so the baseline is the same hour of day rather than the previous hour.
    ``is_short`` is true if the area count is below ``min_ratio`` of the baseline, or if the table has had no
    rows for a full day, so that a failed feed stays flagged even after its baseline drops to zero.
    """
    area_rows = with_epoch_hour(
        union_feed_tables(
            tables, lambda feed: [AREA_COLUMN, BATCH_TIMESTAMP_COLUMN]
        ).filter(F.col(AREA_COLUMN).isNotNull())
    )
    counts = checkpoint(
        area_rows.groupBy("table_name", "hour").agg(
            F.count_distinct(AREA_COLUMN).alias("areas")
        )
    )
    hour = F.col("hour")
    area_count = F.col("areas")
    hours_skipped = F.col("hours_skipped")
    min_hour, max_hour = (
        F.lit(bound).cast("int")
        for bound in counts.agg(F.min(hour), F.max(hour)).first()
    )
    hours = counts.select(
        F.explode(F.sequence(hour, F.least(hour + 24 * lookback_days, max_hour))).alias(
            "hour"
        )
    ).distinct()
    time_spine = hours.withColumn(
        "table_name", F.explode(F.lit([feed.table for feed in tables]))
    )

    preceding_window = (
        Window.partitionBy("table_name")
        .orderBy(hour)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_hour_with_data = F.coalesce(
        F.max(F.when(area_count > 0, hour)).over(preceding_window), min_hour - 1
    )
    is_incomplete = (area_count < min_ratio * F.col("usual_areas")) | (
        (area_count == 0) & (hours_skipped >= 23)
    )
    return (
        time_spine.join(counts, ["table_name", "hour"], "left")
        .fillna(0)
        .withColumn(
            "earlier", same_hour_history(area_count, ["table_name"], lookback_days)
        )
        .select(
            "table_name",
            epoch_hour_to_timestamp(hour).alias("snap_hour"),
            "areas",
            median_of(F.col("earlier")).alias("usual_areas"),
            (hour - last_hour_with_data - 1).alias("hours_skipped"),
        )
        .withColumn("is_short", is_incomplete.eqNullSafe(True))
    )


def areas_missing_from_silver(
    tables: Mapping[Feed, DataFrame], areas: DataFrame
) -> DataFrame:
    """Return the listed areas each silver model omits because they are absent from its left table's latest batch.

    ``last_seen`` is the area's latest valid batch timestamp in that table, or null if it has none.
    """

    def find_missing_areas(model: Model) -> DataFrame:
        area_batches = (
            tables[model.sources[0]]
            .filter(F.col(AREA_COLUMN).isNotNull())
            .select(AREA_COLUMN, BATCH_TIMESTAMP_COLUMN)
            .distinct()
        )
        latest_per_area = area_batches.groupBy(F.col(AREA_COLUMN).alias("area_id")).agg(
            F.max(BATCH_TIMESTAMP_COLUMN).alias("greatest"),
            F.max(
                F.when(is_valid_batch_timestamp(), F.col(BATCH_TIMESTAMP_COLUMN))
            ).alias("last_seen"),
        )
        return (
            areas.join(latest_per_area, "area_id", "left")
            .withColumn(
                "newest_batch",
                scalar_aggregate(area_batches, F.max(BATCH_TIMESTAMP_COLUMN)),
            )
            .filter(
                F.col("greatest").isNull() | (F.col("greatest") < F.col("newest_batch"))
            )
            .select(
                F.lit(model.name).alias("model"),
                "area_id",
                "area_name",
                "last_seen",
                "newest_batch",
            )
        )

    return union_by_name(map(find_missing_areas, MODELS))


def run_rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what a load would quarantine by area, section and reason."""
    return rejection_summary(
        read_payloads(spark, data_dir), read_areas(spark, data_dir)
    )


def run_hourly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the area count of each bronze table and hour against its historical baseline."""
    return hourly_completeness(read_bronze_tables(spark, data_dir))


def run_silver_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the listed areas missing from each silver table and when they were last seen."""
    tables = read_bronze_tables(spark, data_dir, [model.sources[0] for model in MODELS])
    return areas_missing_from_silver(tables, read_areas(spark, data_dir))
