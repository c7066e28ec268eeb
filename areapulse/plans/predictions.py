"""Head count and road speed models, trained on historical data with the last day held out for testing.

Both predict log ratios, so one small linear model works for areas of any size. Area-specific
behavior is captured by features derived from each area's own hourly time series.
"""

from math import log, pi

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areapulse.feeds import AREA_COLUMN, POPULATION, ROAD, ROAD_SPEED_COLUMN, WEATHER
from areapulse.functions.clock import hour_of_day, epoch_hour_to_timestamp, is_weekend
from areapulse.functions.values import RAIN, SNOW, parse_positive_number
from areapulse.operators.dedup import combine_feeds_by_area_hour
from areapulse.operators.regression import fit_linear
from areapulse.operators.series import (
    value_at_hour_offset,
    median_of,
    same_hour_history,
)
from areapulse.plans.population import hourly_head_counts
from areapulse.sources.inputs import read_bronze
from areapulse.sources.scratch import checkpoint

TEST_HOURS = 24
_HISTORY_DAYS = 14

# A reading more than twice or less than half its reference value is treated as an outlier.
# Outliers are excluded from training labels and features, but are still predicted and evaluated.
_OUTLIER_LOG_RATIO = log(2)

# Head counts are clamped to these multiples of the area's mean to cap their effect on predicted speed.
_CROWD_RANGE = (0.1, 3.0)


def predict_people_next_hour(population: DataFrame) -> DataFrame:
    """Return the last day's head counts, each with the previous hour's count and a prediction from past data only.

    The hour-over-hour change is modelled from three features: the median change at this hour of day,
    the previous count's distance from this hour's median level, and the residual of the previous change.
    """

    def same_hour_median(column: str, *extra_keys: str) -> Column:
        return median_of(
            same_hour_history(column, [AREA_COLUMN, *extra_keys], _HISTORY_DAYS)
        )

    def zero_outliers_and_nulls(value: Column) -> Column:
        return F.when(F.abs(value) <= _OUTLIER_LOG_RATIO, value).otherwise(0.0)

    previous_people = F.col("previous_people")
    features = {
        "usual_change": F.col("usual_change"),
        "distance_to_usual": F.log(F.col("usual_people") / previous_people),
        "last_surprise": F.col("last_surprise"),
    }
    samples = checkpoint(
        hourly_head_counts(population)
        .withColumns(
            {
                "previous_people": value_at_hour_offset("people", [AREA_COLUMN], -1),
                "weekend": is_weekend(F.col("hour")),
            }
        )
        .withColumn("change", F.log(F.col("people") / previous_people))
        .withColumns(
            {
                "usual_change": same_hour_median("change"),
                "usual_people": same_hour_median("people", "weekend"),
            }
        )
        .withColumn(
            "last_surprise",
            value_at_hour_offset(
                F.col("change") - F.col("usual_change"), [AREA_COLUMN], -1
            ),
        )
        .filter(previous_people.isNotNull())
        .select(
            AREA_COLUMN,
            "hour",
            "people",
            previous_people,
            "change",
            *(zero_outliers_and_nulls(v).alias(k) for k, v in features.items())
        )
    )
    is_test = _in_test_period(samples)
    predicted_log_ratio = fit_linear(
        samples.filter(~is_test & (F.abs("change") <= _OUTLIER_LOG_RATIO)),
        list(features),
        "change",
    )
    return samples.filter(is_test).select(
        AREA_COLUMN,
        epoch_hour_to_timestamp(F.col("hour")).alias("snap_hour"),
        "people",
        previous_people,
        (previous_people * _bounded_ratio(predicted_log_ratio)).alias("predicted"),
    )


def predict_road_speed(
    roads: DataFrame, population: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return the last day's road speeds with the area's training mean and a prediction without that day's road data.

    Speed relative to that mean is modelled from crowding, precipitation and time of day. Missing
    head counts are imputed with the area's training mean for that hour of day.
    """
    feed_inputs = {
        "road": (roads, ROAD, [ROAD_SPEED_COLUMN]),
        "crowd": (population, POPULATION, ["area_ppltn_max"]),
        "weather": (weather, WEATHER, ["precpt_type"]),
    }
    hourly_readings = checkpoint(
        combine_feeds_by_area_hour(feed_inputs).select(
            AREA_COLUMN,
            "hour",
            parse_positive_number(F.col("road")[ROAD_SPEED_COLUMN]).alias("speed"),
            parse_positive_number("crowd.area_ppltn_max").alias("people"),
            "weather.precpt_type",
        )
    )
    has_speed = F.col("speed").isNotNull()
    is_test = _in_test_period(hourly_readings.filter(has_speed))

    def training_mean(value: Column, *extra_keys: Column) -> Column:
        return F.avg(F.when(~is_test, value)).over(
            Window.partitionBy(AREA_COLUMN, *extra_keys)
        )

    people = F.col("people")
    time_of_day = hour_of_day(F.col("hour"))
    crowding = F.coalesce(
        F.coalesce(people, training_mean(people, time_of_day)) / training_mean(people),
        F.lit(1.0),
    )
    features = {
        "crowding": F.col("crowding"),
        "log_crowding": F.log("crowding"),
        "rain": F.col("precpt_type").eqNullSafe(RAIN).cast("double"),
        "snow": F.col("precpt_type").eqNullSafe(SNOW).cast("double"),
        "day_sine": F.sin(time_of_day * pi / 12),
        "day_cosine": F.cos(time_of_day * pi / 12),
        "half_day_sine": F.sin(time_of_day * pi / 6),
        "half_day_cosine": F.cos(time_of_day * pi / 6),
    }
    samples = checkpoint(
        hourly_readings.withColumn("baseline", training_mean(F.col("speed")))
        .withColumn("crowding", _clamp(crowding, *_CROWD_RANGE))
        .filter(has_speed & F.col("baseline").isNotNull())
        .withColumns(
            {name: value - training_mean(value) for name, value in features.items()}
        )
        .withColumn("deviation", F.log(F.col("speed") / F.col("baseline")))
    )
    predicted_log_ratio = fit_linear(
        samples.filter(~is_test & (F.abs("deviation") <= 2 * _OUTLIER_LOG_RATIO)),
        list(features),
        "deviation",
    )
    return samples.filter(is_test).select(
        AREA_COLUMN,
        epoch_hour_to_timestamp(F.col("hour")).alias("snap_hour"),
        "speed",
        "baseline",
        (F.col("baseline") * _bounded_ratio(predicted_log_ratio)).alias("predicted"),
    )


def _in_test_period(samples: DataFrame) -> Column:
    """Return a predicate for the test period: the last ``TEST_HOURS`` up to and including the latest sample."""
    max_hour = samples.agg(F.max("hour")).first()[0]
    return F.lit(False) if max_hour is None else F.col("hour") > max_hour - TEST_HOURS


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _bounded_ratio(log_ratio: Column) -> Column:
    """Convert a predicted log ratio to a ratio, clamped to stay finite and positive when the model extrapolates."""
    return F.exp(_clamp(log_ratio, -2 * _OUTLIER_LOG_RATIO, 2 * _OUTLIER_LOG_RATIO))


def run_predict_people_next_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last day's head counts with their one-hour-ahead predictions."""
    return predict_people_next_hour(read_bronze(spark, data_dir, POPULATION))


def run_predict_road_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last day's road speeds with predictions usable as a fallback during a road feed outage."""
    return predict_road_speed(
        *(read_bronze(spark, data_dir, feed) for feed in (ROAD, POPULATION, WEATHER))
    )
