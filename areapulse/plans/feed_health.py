"""Data quality checks for the feeds: gaps, stale readings and invalid population rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areapulse.feeds import (
    AREA_COLUMN,
    COMMERCE,
    POPULATION,
    ROAD,
    ROAD_TIME_COLUMN,
    BATCH_TIMESTAMP_COLUMN,
    WEATHER,
    Feed,
)
from areapulse.functions.clock import (
    epoch_hour_to_timestamp,
    is_valid_batch_timestamp,
    reading_epoch_seconds,
    batch_epoch_seconds,
    with_epoch_hour,
)
from areapulse.functions.values import congestion_rank, number
from areapulse.operators.area_lists import flag_listed
from areapulse.operators.latest import scalar_aggregate
from areapulse.operators.layout import union_by_name, union_feed_tables
from areapulse.session import map_in_parallel
from areapulse.sources.inputs import read_areas, read_bronze, read_bronze_tables
from areapulse.sources.warehouse import Warehouse

# The event-time column of each area-level feed.
READING_TIME_COLUMNS = {
    POPULATION: "ppltn_time",
    ROAD: ROAD_TIME_COLUMN,
    WEATHER: "weather_time",
    COMMERCE: "cmrcl_time",
}
STALE_AFTER_SECONDS = 3600

TYPED_POPULATION = "typed_population"
REJECTED_POPULATION = "rejected_population"


def feed_gaps(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Find ranges of consecutive hours in which a listed area has no rows in a bronze table.

    Data is expected from an area's first hour, or the global first hour if the area has no
    data, through the global last hour. Gaps are derived from the observed hours, which
    avoids generating the full sequence of expected hours.
    """
    listed_areas = areas.select(F.col("area_id").alias(AREA_COLUMN))
    observed_hours = (
        with_epoch_hour(df)
        .select(AREA_COLUMN, "hour")
        .distinct()
        .join(listed_areas, AREA_COLUMN, "left_semi")
    )
    hour_bounds = scalar_aggregate(
        observed_hours,
        F.struct(F.min("hour").alias("first"), F.max("hour").alias("last")),
    )
    next_hour = F.lead("hour").over(Window.partitionBy(AREA_COLUMN).orderBy("hour"))
    gap_start = F.col("first_missing")
    gap_end = F.col("last_missing")
    return (
        listed_areas.join(observed_hours, AREA_COLUMN, "left")
        .withColumns({"next_hour": next_hour, "span": hour_bounds})
        .withColumn("first_missing", F.coalesce(F.col("hour") + 1, "span.first"))
        .withColumn("last_missing", F.coalesce(F.col("next_hour") - 1, "span.last"))
        .filter(gap_start <= gap_end)
        .select(
            AREA_COLUMN,
            epoch_hour_to_timestamp(gap_start).alias("gap_start"),
            epoch_hour_to_timestamp(gap_end).alias("gap_end"),
            (gap_end - gap_start + 1).cast("long").alias("hours_missing"),
            F.col("next_hour").isNull().alias("is_open"),
        )
    )


def feed_freshness(tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Aggregate the lag in seconds between event time and collection time per table and area."""
    readings = union_feed_tables(
        tables,
        lambda feed: [
            AREA_COLUMN,
            BATCH_TIMESTAMP_COLUMN,
            F.col(READING_TIME_COLUMNS[feed]).alias("taken_at"),
        ],
    )
    lag = F.col("lag")
    return (
        readings.filter(F.col(AREA_COLUMN).isNotNull() & is_valid_batch_timestamp())
        .distinct()
        .withColumn("lag", batch_epoch_seconds() - reading_epoch_seconds("taken_at"))
        .groupBy("table_name", AREA_COLUMN)
        .agg(
            F.count("*").alias("readings"),
            F.count_if(lag.isNull()).alias("undated"),
            F.count_if(lag > STALE_AFTER_SECONDS).alias("stale"),
            F.avg(lag).alias("mean_lag"),
            F.max(lag).alias("max_lag"),
        )
    )


def typed_population(population: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the area and batch timestamp with the numeric congestion rank and population range."""
    return population.select(
        AREA_COLUMN,
        BATCH_TIMESTAMP_COLUMN,
        congestion_rank().alias("congest_rank"),
        number("area_ppltn_min").alias("people_min"),
        number("area_ppltn_max").alias("people_max"),
        *extra_columns,
    )


def validate_population(
    warehouse: Warehouse, population: DataFrame, areas: DataFrame
) -> None:
    """Write valid rows with typed columns, and rejected rows unchanged with the first matching ``reason``."""
    people_min = number("area_ppltn_min")
    people_max = number("area_ppltn_max")
    reason = (
        F.when(F.col(AREA_COLUMN).isNull(), "no_area")
        .when(~F.col("listed"), "unlisted")
        .when(~is_valid_batch_timestamp(), "bad_stamp")
        .when(congestion_rank().isNull(), "bad_level")
        .when(~((people_min >= 0) & (people_max >= 0)).eqNullSafe(True), "bad_count")
        .when(people_min > people_max, "min_above_max")
    )
    flagged_df = flag_listed(
        population.withColumn("area_id", F.col(AREA_COLUMN)), areas
    )
    validated_df = flagged_df.withColumn("reason", reason).drop("area_id", "listed")
    tables = {
        TYPED_POPULATION: typed_population(
            validated_df.filter(F.col("reason").isNull())
        ),
        REJECTED_POPULATION: validated_df.filter(F.col("reason").isNotNull()),
    }
    with warehouse.change() as change:
        map_in_parallel(
            warehouse.spark, lambda name: change.replace(name, tables[name]), tables
        )


def run_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hour ranges in which a listed area has no population readings."""
    return feed_gaps(
        read_bronze(spark, data_dir, POPULATION), read_areas(spark, data_dir)
    )


def run_feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of source readings at collection time, per table and area."""
    return feed_freshness(
        read_bronze_tables(spark, data_dir, list(READING_TIME_COLUMNS))
    )


def run_population_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the population table and return all rows typed, with ``ok`` or the rejection reason as ``status``."""
    warehouse = Warehouse.in_scratch(spark)
    validate_population(
        warehouse, read_bronze(spark, data_dir, POPULATION), read_areas(spark, data_dir)
    )
    valid_df = warehouse.read(TYPED_POPULATION).withColumn("status", F.lit("ok"))
    rejected_df = warehouse.read(REJECTED_POPULATION).withColumnRenamed(
        "reason", "status"
    )
    return union_by_name([valid_df, typed_population(rejected_df, "status")])
