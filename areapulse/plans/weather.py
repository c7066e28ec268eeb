"""Weather reports: forecast accuracy, warning history and air quality exposure."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areapulse.feeds import AREA_COLUMN, POPULATION, BATCH_TIMESTAMP_COLUMN, WEATHER
from areapulse.functions.clock import epoch_hour_to_date, with_epoch_hour
from areapulse.functions.lists import parse_object_array
from areapulse.functions.values import has_precipitation, number, parse_positive_number
from areapulse.operators.dedup import combine_feeds_by_area_hour
from areapulse.operators.joins import join_group_summary
from areapulse.operators.series import join_forecasts_to_actuals
from areapulse.sources.inputs import read_bronze

# The source's labels for "bad" and "very bad" air quality.
BAD_AIR_LEVELS = ("나쁨", "매우나쁨")


def forecast_accuracy(weather: DataFrame) -> DataFrame:
    """Compute mean absolute temperature error and precipitation hits, misses and false alarms per horizon."""
    forecasts_with_actuals = join_forecasts_to_actuals(
        weather,
        WEATHER,
        "fcst24hours",
        members=["TEMP", "PRECPT_TYPE"],
        outcomes=["temp", "precpt_type"],
    )
    precip_predicted = has_precipitation("forecast.PRECPT_TYPE")
    precip_observed = has_precipitation("precpt_type")
    return forecasts_with_actuals.groupBy("horizon").agg(
        F.count("*").alias("pairs"),
        F.avg(F.abs(number("forecast.TEMP") - number("temp"))).alias("temp_error"),
        F.count_if(precip_predicted & precip_observed).alias("hits"),
        F.count_if(~precip_predicted & precip_observed).alias("misses"),
        F.count_if(precip_predicted & ~precip_observed).alias("false_alarms"),
    )


def warning_log(weather: DataFrame) -> DataFrame:
    """Return one row per area and warning, with when it was seen and whether it is in the area's latest batch."""
    df = with_epoch_hour(weather.filter(F.col(AREA_COLUMN).isNotNull()))
    entries = F.inline(
        parse_object_array("news_list", ["WARN_VAL", "WARN_STRESS", "ANNOUNCE_TIME"])
    )
    warnings = (
        df.select(
            AREA_COLUMN,
            BATCH_TIMESTAMP_COLUMN,
            "hour",
            entries.alias("warning", "grade", "announced"),
        )
        .filter(F.col("warning").isNotNull())
        .groupBy(AREA_COLUMN, "warning", "grade", "announced")
        .agg(
            F.min(BATCH_TIMESTAMP_COLUMN).alias("first_seen"),
            F.max(BATCH_TIMESTAMP_COLUMN).alias("last_seen"),
            F.count_distinct("hour").alias("hours_listed"),
        )
    )
    latest_timestamps = df.groupBy(AREA_COLUMN).agg(
        F.max(BATCH_TIMESTAMP_COLUMN).alias("newest")
    )
    is_current = F.col("last_seen") == F.col("newest")
    return (
        join_group_summary(warnings, latest_timestamps, [AREA_COLUMN])
        .withColumn("is_current", is_current)
        .drop("newest")
    )


def air_quality_exposure(weather: DataFrame, population: DataFrame) -> DataFrame:
    """Aggregate PM2.5 exposure per area and day.

    Includes the unweighted, population-weighted and peak rolling 24-hour means, plus the hours
    and person-hours of bad air quality.
    """
    hourly = combine_feeds_by_area_hour(
        {
            "air": (weather, WEATHER, ["pm25_index", "pm25"]),
            "crowd": (population, POPULATION, ["area_ppltn_max"]),
        }
    )
    pm25 = F.col("dust")
    population_count = F.col("people")
    is_bad_air = F.col("air.pm25_index").isin(*BAD_AIR_LEVELS)
    readings = hourly.withColumns(
        {
            "dust": number("air.pm25"),
            "people": parse_positive_number("crowd.area_ppltn_max"),
        }
    )
    readings = readings.filter(pm25 >= 0).select(
        AREA_COLUMN, "hour", pm25, population_count, is_bad_air.alias("is_bad")
    )
    rolling_24h_window = (
        Window.partitionBy(AREA_COLUMN).orderBy("hour").rangeBetween(-23, 0)
    )
    return (
        readings.withColumn("running_mean", F.avg(pm25).over(rolling_24h_window))
        .groupBy(AREA_COLUMN, epoch_hour_to_date(F.col("hour")).alias("snap_date"))
        .agg(
            F.count("*").alias("hours"),
            F.avg(pm25).alias("mean_pm25"),
            (F.sum(pm25 * population_count) / F.sum(population_count)).alias(
                "weighted_pm25"
            ),
            F.max("running_mean").alias("peak_24h"),
            F.count_if("is_bad").alias("bad_hours"),
            F.coalesce(
                F.sum(F.when(F.col("is_bad"), population_count)), F.lit(0.0)
            ).alias("exposed_person_hours"),
        )
    )


def run_air_quality_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily PM2.5 levels and population exposure to bad air quality per area."""
    return air_quality_exposure(
        read_bronze(spark, data_dir, WEATHER), read_bronze(spark, data_dir, POPULATION)
    )


def run_weather_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the source's temperature and precipitation forecasts against actual readings."""
    return forecast_accuracy(read_bronze(spark, data_dir, WEATHER))


def run_weather_warning_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each weather warning once per area, with how long it was listed."""
    return warning_log(read_bronze(spark, data_dir, WEATHER))
