"""Reports on public events: event catalog, crowd lift and nearby parking."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areapulse.feeds import (
    AREA_COLUMN,
    EVENT,
    PARKING,
    POPULATION,
    BATCH_TIMESTAMP_COLUMN,
)
from areapulse.functions.clock import (
    epoch_hour_to_date,
    parse_date_range,
    with_epoch_hour,
)
from areapulse.functions.geo import position
from areapulse.functions.values import is_known_key
from areapulse.operators.latest import newest_batch
from areapulse.operators.layout import union_by_name
from areapulse.operators.proximity import nearest_targets
from areapulse.plans.population import hourly_head_counts
from areapulse.sources.inputs import read_bronze


def event_catalog(events_df: DataFrame) -> DataFrame:
    """Return one row per event name and place, with listing statistics and the latest non-null period."""
    timestamped_period = F.when(
        F.col("event_period").isNotNull(),
        F.struct(BATCH_TIMESTAMP_COLUMN, "event_period"),
    )
    catalog_df = (
        with_epoch_hour(events_df.filter(F.col("event_nm").isNotNull()))
        .groupBy(*EVENT.key)
        .agg(
            F.min(BATCH_TIMESTAMP_COLUMN).alias("first_seen"),
            F.max(BATCH_TIMESTAMP_COLUMN).alias("last_seen"),
            F.count_distinct("hour").alias("hours_listed"),
            F.count_distinct(AREA_COLUMN).alias("areas"),
            F.max(timestamped_period)["event_period"].alias("event_period"),
        )
    )
    return catalog_df.withColumn("dates", parse_date_range("event_period")).select(
        *catalog_df.columns, "dates.*"
    )


def event_crowd_lift(events_df: DataFrame, population_df: DataFrame) -> DataFrame:
    """Compare each area's mean head count on event days and non-event days.

    To avoid a range join, days and event periods are unioned and sorted by date within each area.
    A day has an event if the running maximum of the end dates is on or after that day.
    """
    periods_df = (
        events_df.select(AREA_COLUMN, "event_period")
        .distinct()
        .select(AREA_COLUMN, F.inline(F.array(parse_date_range("event_period"))))
        .dropna()
        .groupBy(AREA_COLUMN, F.col("start_date").alias("day"))
        .agg(F.max("end_date").alias("end_date"))
    )
    daily_counts_df = (
        hourly_head_counts(population_df)
        .groupBy(AREA_COLUMN, epoch_hour_to_date(F.col("hour")).alias("day"))
        .agg(F.count("*").alias("hours"), F.sum("people").alias("people"))
    )
    running_max_end_date = F.max("end_date").over(
        Window.partitionBy(AREA_COLUMN).orderBy("day")
    )
    calendar_df = union_by_name([daily_counts_df, periods_df]).withColumn(
        "has_event", (running_max_end_date >= F.col("day")).eqNullSafe(True)
    )

    def sum_by_event_flag(column: str, has_event: bool) -> Column:
        return F.sum(
            F.when(F.col("has_event") == has_event, F.col(column)).otherwise(0)
        )

    return (
        calendar_df.filter(F.col("hours").isNotNull())
        .groupBy(AREA_COLUMN)
        .agg(
            sum_by_event_flag("hours", True).alias("event_hours"),
            sum_by_event_flag("hours", False).alias("other_hours"),
            F.try_divide(
                sum_by_event_flag("people", True), sum_by_event_flag("hours", True)
            ).alias("event_mean"),
            F.try_divide(
                sum_by_event_flag("people", False), sum_by_event_flag("hours", False)
            ).alias("other_mean"),
        )
        .withColumn("lift", F.col("event_mean") / F.col("other_mean"))
    )


def parking_near_events(
    events_df: DataFrame,
    parking_df: DataFrame,
    radius_metres: float = 500.0,
    max_lots: int = 3,
) -> DataFrame:
    """Find the nearest parking lots within ``radius_metres`` of each event in the latest batch, regardless of area."""
    venues_df = newest_batch(events_df).filter(is_known_key("event_nm"))
    lots_df = newest_batch(parking_df).filter(is_known_key("prk_cd"))
    nearest_df = nearest_targets(
        venues_df.select(
            *EVENT.key, position("event_x", "event_y").alias("position")
        ).dropna(subset="position"),
        lots_df.select("prk_cd", position("lng", "lat").alias("position")).dropna(
            subset="position"
        ),
        radius_metres,
        max_lots,
    )
    return nearest_df.select(*EVENT.key, "rank_no", "prk_cd", "metres")


def run_event_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the hourly event listings into one row per event."""
    return event_catalog(read_bronze(spark, data_dir, EVENT))


def run_event_crowd_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lift in each area's mean head count on event days."""
    return event_crowd_lift(
        read_bronze(spark, data_dir, EVENT), read_bronze(spark, data_dir, POPULATION)
    )


def run_parking_near_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest parking lots within 500 metres of each current event."""
    return parking_near_events(
        read_bronze(spark, data_dir, EVENT), read_bronze(spark, data_dir, PARKING)
    )
