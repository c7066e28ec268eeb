"""Road traffic reports: link speeds, travel times, and how speed varies with population and weather."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areapulse.feeds import (
    AREA_COLUMN,
    POPULATION,
    ROAD,
    ROAD_SPEED_COLUMN,
    BATCH_TIMESTAMP_COLUMN,
    WEATHER,
)
from areapulse.functions.clock import (
    epoch_hour_to_timestamp,
    batch_epoch_seconds,
    with_epoch_hour,
)
from areapulse.functions.lists import parse_object_array
from areapulse.functions.values import (
    DRY,
    RAIN,
    SNOW,
    evaluate_once,
    congestion_rank,
    parse_positive_number,
)
from areapulse.operators.dedup import combine_feeds_by_area_hour
from areapulse.operators.latest import newest_batch
from areapulse.operators.layout import repartition_scan
from areapulse.operators.routes import shortest_paths
from areapulse.operators.series import value_at_hour_offset
from areapulse.sources.inputs import read_bronze
from areapulse.sources.scratch import checkpoint
from areapulse.sources.warehouse import Warehouse

_LINKS = "road_traffic_stts"

# Limits the quantile sketch's relative rank error to 1/1000 within each hour.
_QUANTILE_ACCURACY = 1000


def _link_readings(roads: DataFrame) -> DataFrame:
    """Explode link entries with a valid speed into ``hour``, ``seconds`` (batch time), ``link_id`` and ``speed``."""
    df = with_epoch_hour(
        repartition_scan(roads.select(BATCH_TIMESTAMP_COLUMN, _LINKS))
    ).withColumn("seconds", batch_epoch_seconds())
    entries = F.inline(parse_object_array(_LINKS, ["LINK_ID", "SPD"])).alias(
        "link_id", "speed"
    )
    readings = df.select("hour", "seconds", entries).withColumn(
        "speed", evaluate_once(parse_positive_number("speed"))
    )
    return readings.filter(F.col("speed").isNotNull())


def link_speeds(roads: DataFrame) -> DataFrame:
    """Compute speed statistics per road link, including the hours at or below half of its maximum speed.

    Readings are deduplicated across areas to one per link and hour, keeping the earliest and
    breaking ties by lowest speed.
    """
    hourly = (
        _link_readings(roads)
        .filter(F.col("link_id").isNotNull())
        .groupBy("hour", "link_id")
        .agg(F.min(F.struct("seconds", "speed"))["speed"].alias("speed"))
    )
    return (
        hourly.withColumn(
            "top_speed", F.max("speed").over(Window.partitionBy("link_id"))
        )
        .groupBy("link_id")
        .agg(
            F.count("*").alias("hours"),
            F.avg("speed").alias("mean_speed"),
            F.median("speed").alias("median_speed"),
            F.max("speed").alias("top_speed"),
            F.count_if(2 * F.col("speed") <= F.col("top_speed")).alias("slow_hours"),
        )
    )


def link_speed_quantiles(roads: DataFrame) -> DataFrame:
    """Estimate the hourly 10th, 50th and 90th percentiles of all link speeds using a mergeable sketch."""
    quantiles = F.percentile_approx("speed", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY)
    hourly = (
        _link_readings(roads)
        .groupBy("hour")
        .agg(F.count("*").alias("speeds"), quantiles.alias("quantiles"))
    )
    quantile_columns = [
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(["p10", "p50", "p90"])
    ]
    return hourly.select(
        epoch_hour_to_timestamp(F.col("hour")).alias("snap_hour"),
        "speeds",
        *quantile_columns
    )


def area_travel_times(roads: DataFrame, max_seconds: float = 600.0) -> DataFrame:
    """Compute the shortest junction-to-junction travel time for each pair of areas at the latest link speeds."""
    entries = F.inline(
        parse_object_array(_LINKS, ["START_ND_CD", "END_ND_CD", "DIST", "SPD"])
    )
    links = checkpoint(
        newest_batch(roads)
        .select(AREA_COLUMN, entries.alias("start", "end", "metres", "speed"))
        .select(
            AREA_COLUMN,
            "start",
            "end",
            (
                3.6 * parse_positive_number("metres") / parse_positive_number("speed")
            ).alias("cost"),
        )
        .dropna()
    )
    junctions = links.select(
        AREA_COLUMN, F.explode(F.array("start", "end")).alias("node")
    ).distinct()
    return (
        shortest_paths(
            junctions.withColumnRenamed(AREA_COLUMN, "origin"), links, max_seconds
        )
        .join(junctions, "node")
        .filter(F.col("origin") != F.col(AREA_COLUMN))
        .groupBy(
            F.col("origin").alias("from_area"), F.col(AREA_COLUMN).alias("to_area")
        )
        .agg(F.min("cost").alias("seconds"))
    )


def traffic_population_history(roads: DataFrame, population: DataFrame) -> DataFrame:
    """Match each hourly road speed to the latest population reading available at that time.

    This as-of join avoids a range join by aligning both feeds by hour. It uses the same hour's
    reading unless that is missing or later than the road row, then falls back to the previous one.
    """
    hourly = combine_feeds_by_area_hour(
        {
            "road": (roads, ROAD, [ROAD_SPEED_COLUMN]),
            "crowd": (population, POPULATION, ["area_congest_lvl", "area_ppltn_max"]),
        }
    )
    preceding_window = (
        Window.partitionBy(AREA_COLUMN)
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_available = (
        F.col("crowd")[BATCH_TIMESTAMP_COLUMN] <= F.col("road")[BATCH_TIMESTAMP_COLUMN]
    )
    as_of_population = F.when(is_available, F.col("crowd")).otherwise(
        F.last("crowd", ignorenulls=True).over(preceding_window)
    )
    return (
        hourly.withColumn("known", as_of_population)
        .filter(F.col("road").isNotNull())
        .select(
            AREA_COLUMN,
            F.col("road")[BATCH_TIMESTAMP_COLUMN].alias(BATCH_TIMESTAMP_COLUMN),
            F.col("road")[ROAD_SPEED_COLUMN].alias("road_traffic_spd"),
            F.col("known")[BATCH_TIMESTAMP_COLUMN].alias("population_at"),
            congestion_rank("known.area_congest_lvl").alias("congest_rank"),
            "known.area_ppltn_min",
            "known.area_ppltn_max",
        )
    )


def rain_speed_effect(weather: DataFrame, roads: DataFrame) -> DataFrame:
    """Compute each area's mean road speed in dry, rainy and snowy hours, and its ratio to the dry mean."""
    hourly = combine_feeds_by_area_hour(
        {
            "weather": (weather, WEATHER, ["precpt_type"]),
            "road": (roads, ROAD, [ROAD_SPEED_COLUMN]),
        }
    )
    dry_speed = F.max(F.when(F.col("precpt_type") == DRY, F.col("mean_speed"))).over(
        Window.partitionBy(AREA_COLUMN)
    )
    return (
        hourly.select(
            AREA_COLUMN,
            "weather.precpt_type",
            parse_positive_number(F.col("road")[ROAD_SPEED_COLUMN]).alias("speed"),
        )
        .filter(F.col("speed").isNotNull() & F.col("precpt_type").isin(DRY, RAIN, SNOW))
        .groupBy(AREA_COLUMN, "precpt_type")
        .agg(F.count("*").alias("hours"), F.avg("speed").alias("mean_speed"))
        .withColumn("relative_speed", F.col("mean_speed") / dry_speed)
    )


def crowd_speed_correlation(
    population: DataFrame, roads: DataFrame, max_lag: int = 3, min_pairs: int = 12
) -> DataFrame:
    """Compute each area's Pearson correlation between population and road speed 0 to ``max_lag`` hours later."""
    hourly = combine_feeds_by_area_hour(
        {
            "crowd": (population, POPULATION, ["area_ppltn_max"]),
            "road": (roads, ROAD, [ROAD_SPEED_COLUMN]),
        }
    )
    series = hourly.select(
        AREA_COLUMN,
        "hour",
        parse_positive_number("crowd.area_ppltn_max").alias("people"),
        parse_positive_number(F.col("road")[ROAD_SPEED_COLUMN]).alias("speed"),
    )
    lead_speeds = F.array(
        *(
            value_at_hour_offset("speed", [AREA_COLUMN], lag)
            for lag in range(max_lag + 1)
        )
    )
    # Floating-point rounding can give a constant series a tiny variance, so compare min and max instead.
    both_nonconstant = (F.min("people") < F.max("people")) & (
        F.min("speed") < F.max("speed")
    )
    pearson = F.try_divide(
        F.covar_pop("people", "speed"), F.stddev_pop("people") * F.stddev_pop("speed")
    )
    return (
        series.withColumn("later_speeds", lead_speeds)
        .select(
            AREA_COLUMN,
            "people",
            F.posexplode("later_speeds").alias("lag_hours", "speed"),
        )
        .dropna()
        .groupBy(AREA_COLUMN, "lag_hours")
        .agg(
            F.count("*").alias("pairs"),
            F.when(both_nonconstant, pearson).alias("correlation"),
        )
        .filter(F.col("pairs") >= min_pairs)
    )


def run_road_link_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report speed statistics and slow hours per road link to identify bottlenecks."""
    return link_speeds(read_bronze(spark, data_dir, ROAD))


def run_approx_link_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate hourly link speed quantiles across all areas."""
    return link_speed_quantiles(read_bronze(spark, data_dir, ROAD))


def run_area_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shortest travel times at current speeds between areas at most ten minutes apart."""
    return area_travel_times(read_bronze(spark, data_dir, ROAD))


def run_traffic_population_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the hourly road speed history with point-in-time population readings."""
    history = traffic_population_history(
        read_bronze(spark, data_dir, ROAD), read_bronze(spark, data_dir, POPULATION)
    )
    return Warehouse.in_scratch(spark).store("traffic_population_history", history)


def run_rain_speed_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect of rain and snow on road speed in each area."""
    return rain_speed_effect(
        read_bronze(spark, data_dir, WEATHER), read_bronze(spark, data_dir, ROAD)
    )


def run_crowd_speed_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the correlation between each area's population and its road speed up to three hours later."""
    return crowd_speed_correlation(
        read_bronze(spark, data_dir, POPULATION), read_bronze(spark, data_dir, ROAD)
    )
