"""Congestion and population reports, all based on the first reading per area and hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areapulse.feeds import AREA_COLUMN, POPULATION
from areapulse.functions.clock import (
    epoch_hour_to_date,
    hour_of_day,
    epoch_hour_to_timestamp,
    is_weekend,
)
from areapulse.functions.values import (
    CROWDED_RANK,
    congestion_rank,
    parse_positive_number,
)
from areapulse.operators.dedup import get_hourly_readings
from areapulse.operators.joins import with_area_name
from areapulse.operators.layout import union_by_name
from areapulse.operators.ranking import top_n_per_group
from areapulse.operators.series import (
    join_forecasts_to_actuals,
    median_of,
    consecutive_run_id,
    same_hour_history,
)
from areapulse.sources.inputs import read_areas, read_bronze


def hourly_crowds(population: DataFrame) -> DataFrame:
    """Return ``congest_rank`` and ``people`` (the head count's upper bound, null unless positive) per area and hour."""
    return get_hourly_readings(
        population, POPULATION, "area_congest_lvl", "area_ppltn_max"
    ).select(
        AREA_COLUMN,
        "hour",
        congestion_rank().alias("congest_rank"),
        parse_positive_number("area_ppltn_max").alias("people"),
    )


def hourly_head_counts(population: DataFrame) -> DataFrame:
    """Return the ``hourly_crowds`` rows with a non-null head count."""
    return hourly_crowds(population).filter(F.col("people").isNotNull())


def congestion_episodes(population: DataFrame) -> DataFrame:
    """Group each area's consecutive crowded hours into episodes. A missing hour ends an episode."""
    crowded_hours = hourly_crowds(population).filter(
        F.col("congest_rank") >= CROWDED_RANK
    )
    return (
        crowded_hours.withColumn("run", consecutive_run_id([AREA_COLUMN]))
        .groupBy(AREA_COLUMN, "run")
        .agg(
            epoch_hour_to_timestamp(F.min("hour")).alias("start_hour"),
            epoch_hour_to_timestamp(F.max("hour")).alias("end_hour"),
            F.count("*").alias("hours"),
            F.max("congest_rank").alias("peak_rank"),
            F.max("people").alias("peak_people"),
        )
        .drop("run")
    )


def top_crowded_areas(
    population: DataFrame, areas: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each day's ``top_n`` areas by peak head count, with the earliest hour of each peak."""
    peak = F.min(F.struct(-F.col("people"), "hour", "people"))
    daily_peaks = (
        hourly_head_counts(population)
        .groupBy(epoch_hour_to_date(F.col("hour")).alias("snap_date"), AREA_COLUMN)
        .agg(
            peak["people"].alias("peak_people"),
            epoch_hour_to_timestamp(peak["hour"]).alias("peak_hour"),
        )
    )
    top_areas = top_n_per_group(
        daily_peaks, ["snap_date"], [F.desc("peak_people"), AREA_COLUMN], top_n
    )
    return with_area_name(top_areas, areas).select(
        "snap_date", "rank_no", AREA_COLUMN, "area_name", "peak_people", "peak_hour"
    )


def hour_profile(population: DataFrame) -> DataFrame:
    """Roll up head count statistics by area, day type and hour of day, with subtotals and a grand total."""
    hour = F.col("hour")
    readings = hourly_head_counts(population).withColumns(
        {
            "day_type": F.when(is_weekend(hour), "weekend").otherwise("weekday"),
            "hour_of_day": hour_of_day(hour),
        }
    )
    # A rollup over empty input has no grand total. Force one with a null row that the aggregates ignore.
    null_row = population.sparkSession.range(1, numPartitions=1).select(
        F.lit(None).cast("string").alias(AREA_COLUMN)
    )
    return (
        union_by_name([readings, null_row])
        .rollup(AREA_COLUMN, "day_type", "hour_of_day")
        .agg(
            F.count("people").alias("readings"),
            F.avg("people").alias("mean_people"),
            F.max("people").alias("max_people"),
            F.try_divide(
                F.count_if(F.col("congest_rank") >= CROWDED_RANK), F.count("people")
            ).alias("crowded_share"),
            (F.grouping(AREA_COLUMN) == 1).alias("is_total"),
        )
        .filter((F.col("readings") > 0) | F.col("is_total"))
        .drop("is_total")
    )


def detect_surges(
    population: DataFrame, min_ratio: float = 1.5, lookback_days: int = 7
) -> DataFrame:
    """Find hours with at least ``min_ratio`` times the same-hour median head count of the previous ``lookback_days``."""
    people = F.col("people")
    history = F.col("earlier")
    return (
        hourly_head_counts(population)
        .withColumn("earlier", same_hour_history(people, [AREA_COLUMN], lookback_days))
        .withColumn("baseline", median_of(history))
        .filter(people >= min_ratio * F.col("baseline"))
        .select(
            AREA_COLUMN,
            epoch_hour_to_timestamp(F.col("hour")).alias("snap_hour"),
            "people",
            "baseline",
            F.size(history).alias("baseline_days"),
            (people / F.col("baseline")).alias("ratio"),
        )
    )


def forecast_accuracy(population: DataFrame) -> DataFrame:
    """Evaluate the source's own forecasts against actual readings, by area and forecast horizon."""
    forecasts_with_actuals = join_forecasts_to_actuals(
        population,
        POPULATION,
        "fcst_ppltn",
        members=["FCST_CONGEST_LVL", "FCST_PPLTN_MAX"],
        outcomes=["area_congest_lvl", "area_ppltn_max"],
    )
    abs_error = F.abs(
        parse_positive_number("forecast.FCST_PPLTN_MAX")
        - parse_positive_number("area_ppltn_max")
    )
    is_level_match = F.col("error").isNotNull() & (
        F.col("forecast.FCST_CONGEST_LVL") == F.col("area_congest_lvl")
    )
    return (
        forecasts_with_actuals.withColumn("error", abs_error)
        .groupBy(AREA_COLUMN, "horizon")
        .agg(
            F.count("error").alias("pairs"),
            F.avg("error").alias("mean_abs_error"),
            F.count_if(is_level_match).alias("level_hits"),
        )
        .filter(F.col("pairs") > 0)
    )


def run_congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each area's episodes of consecutive crowded hours, with their peaks."""
    return congestion_episodes(read_bronze(spark, data_dir, POPULATION))


def run_top_crowded_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's top ten areas by peak head count."""
    return top_crowded_areas(
        read_bronze(spark, data_dir, POPULATION), read_areas(spark, data_dir)
    )


def run_population_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report head count statistics by area, day type and hour of day, with subtotals."""
    return hour_profile(read_bronze(spark, data_dir, POPULATION))


def run_population_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hours in which an area's head count was far above its baseline for that time of day."""
    return detect_surges(read_bronze(spark, data_dir, POPULATION))


def run_population_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the source's head count forecasts against actual readings."""
    return forecast_accuracy(read_bronze(spark, data_dir, POPULATION))
