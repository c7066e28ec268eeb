"""Operations on hourly time series: DataFrames with at most one row per key and epoch ``hour``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areapulse.feeds import AREA_COLUMN, BATCH_TIMESTAMP_COLUMN, Feed
from areapulse.functions.clock import hour_of_day, reading_epoch_hour
from areapulse.functions.lists import parse_object_array
from areapulse.functions.values import evaluate_once
from areapulse.operators.dedup import get_hourly_readings


def consecutive_run_id(key: Sequence[str]) -> Column:
    """Return an ID, unique within a key, for each run of consecutive hours (gaps and islands)."""
    return F.col("hour") - F.row_number().over(Window.partitionBy(*key).orderBy("hour"))


def value_at_hour_offset(
    value: Column | str, key: Sequence[str], offset: int
) -> Column:
    """Return the key's value exactly ``offset`` clock hours later (earlier if negative), or null if that hour is missing."""
    return F.first(value).over(
        Window.partitionBy(*key).orderBy("hour").rangeBetween(offset, offset)
    )


def same_hour_history(
    value: Column | str, key: Sequence[str], lookback_days: int
) -> Column:
    """Return the key's non-null values at this hour of day over the previous ``lookback_days``, as a sorted array."""
    lookback_window = (
        Window.partitionBy(*key, hour_of_day(F.col("hour")))
        .orderBy("hour")
        .rangeBetween(-24 * lookback_days, -24)
    )
    return F.sort_array(F.collect_list(value).over(lookback_window))


def median_of(sorted_values: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    size = F.size(sorted_values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2


def join_forecasts_to_actuals(
    df: DataFrame,
    feed: Feed,
    forecast_column: str,
    members: Sequence[str],
    outcomes: Sequence[str],
) -> DataFrame:
    """Join each ``forecast`` entry to the actual ``outcomes`` that its area reported ``horizon`` hours later.

    Forecasts for the hour of issue or earlier are dropped, as are those with no reading for the target hour.
    """
    forecast_entry = F.explode(
        parse_object_array(forecast_column, ["FCST_TIME", *members])
    ).alias("forecast")
    forecasts_df = (
        get_hourly_readings(df, feed, forecast_column)
        .select(AREA_COLUMN, F.col("hour").alias("issued"), forecast_entry)
        .withColumn("hour", evaluate_once(reading_epoch_hour("forecast.FCST_TIME")))
        .select(
            AREA_COLUMN,
            "hour",
            (F.col("hour") - F.col("issued")).alias("horizon"),
            F.col("forecast").dropFields("FCST_TIME").alias("forecast"),
        )
    )
    # Spark cannot estimate the size after the explode and may broadcast the forecasts without this hint.
    actuals_df = (
        get_hourly_readings(df, feed, *outcomes)
        .drop(BATCH_TIMESTAMP_COLUMN)
        .hint("shuffle_hash")
    )
    return forecasts_df.filter(F.col("horizon") >= 1).join(
        actuals_df, ["hour", AREA_COLUMN]
    )
