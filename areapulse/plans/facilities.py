"""Reports on parking lots, bike docks, charging stations and subway stations."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areapulse.feeds import (
    AREA_COLUMN,
    BIKE,
    CHARGER,
    EVENT,
    FACILITY_FEEDS,
    PARKING,
    BATCH_TIMESTAMP_COLUMN,
    SUBWAY,
    Feed,
)
from areapulse.functions.clock import (
    epoch_hour_to_date,
    epoch_hour_to_timestamp,
    batch_epoch_seconds,
    with_epoch_hour,
)
from areapulse.functions.lists import parse_object_array
from areapulse.functions.values import is_known_key, number, parse_positive_number
from areapulse.operators.dedup import get_hourly_readings
from areapulse.operators.latest import get_latest_row_per_key, scalar_aggregate
from areapulse.operators.layout import repartition_scan, union_feed_tables
from areapulse.operators.ranking import top_n_per_group
from areapulse.operators.series import value_at_hour_offset, consecutive_run_id
from areapulse.sources.inputs import read_bronze, read_bronze_tables
from areapulse.sources.warehouse import Warehouse

FEE_COLUMNS = ("pay_yn", "rates", "time_rates", "add_rates", "add_time_rates")

# The source's status labels for free and charging connectors.
CONNECTOR_FREE = "사용가능"
CONNECTOR_CHARGING = "충전중"

# A sketch of 2^16 registers has a standard error of 0.4%.
_HLL_LG_CONFIG_K = 16


def latest_row_per_lot(parking: DataFrame) -> DataFrame:
    """Return the latest row per lot, with its age in seconds relative to the latest row overall."""
    valid_df = parking.filter(
        F.col("prk_cd").isNotNull() & F.col(AREA_COLUMN).isNotNull()
    )
    output_columns = [
        "prk_cd",
        AREA_COLUMN,
        BATCH_TIMESTAMP_COLUMN,
        "prk_nm",
        "cpcty",
        "cur_prk_cnt",
        "cur_prk_yn",
    ]
    age = (
        scalar_aggregate(
            valid_df.select(BATCH_TIMESTAMP_COLUMN).distinct(),
            F.max(batch_epoch_seconds()),
        )
        - batch_epoch_seconds()
    )
    return get_latest_row_per_key(valid_df, PARKING.key, output_columns).withColumn(
        "age_seconds", age
    )


def parking_fee_versions(parking: DataFrame) -> DataFrame:
    """Build an SCD Type 2 fee history per lot, where each version is valid until the next one starts."""
    lot_window = Window.partitionBy("prk_cd").orderBy("hour")
    unbounded_window = lot_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fees = F.struct(*FEE_COLUMNS)
    snapshots = get_hourly_readings(parking, PARKING, *FEE_COLUMNS).withColumns(
        {
            "changed": ~fees.eqNullSafe(F.lag(fees).over(lot_window)),
            "position": F.row_number().over(lot_window),
            "end_position": F.count("*").over(unbounded_window) + 1,
        }
    )
    return snapshots.filter("changed").select(
        "prk_cd",
        F.row_number().over(lot_window).alias("version"),
        *FEE_COLUMNS,
        F.col(BATCH_TIMESTAMP_COLUMN).alias("valid_from"),
        F.lead(BATCH_TIMESTAMP_COLUMN).over(lot_window).alias("valid_to"),
        (
            F.coalesce(F.lead("position").over(lot_window), "end_position")
            - F.col("position")
        ).alias("snapshots"),
    )


def parking_occupancy(parking: DataFrame) -> DataFrame:
    """Compute occupancy per area and hour from lots that report live counts."""
    spaces = parse_positive_number("cpcty")
    cars = number("cur_prk_cnt")
    is_live = (F.col("cur_prk_yn") == "Y") & spaces.isNotNull() & (cars >= 0)
    return (
        get_hourly_readings(
            parking, PARKING, AREA_COLUMN, "cpcty", "cur_prk_cnt", "cur_prk_yn"
        )
        .withColumns({"spaces": F.when(is_live, spaces), "cars": F.when(is_live, cars)})
        .groupBy(AREA_COLUMN, epoch_hour_to_timestamp(F.col("hour")).alias("snap_hour"))
        .agg(
            F.count("*").alias("lots"),
            F.count("spaces").alias("live_lots"),
            F.count_if(F.col("cars") >= F.col("spaces")).alias("full_lots"),
            F.sum("spaces").alias("spaces"),
            F.sum("cars").alias("cars"),
        )
        .withColumn("occupancy", F.col("cars") / F.col("spaces"))
    )


def bike_dock_flows(docks: DataFrame) -> DataFrame:
    """Sum hour-over-hour bike gains and losses and count empty hours per dock and day."""
    bikes, delta = F.col("bikes"), F.col("change")
    return (
        get_hourly_readings(docks, BIKE, "sbike_parking_cnt")
        .withColumn("bikes", number("sbike_parking_cnt"))
        .filter(bikes >= 0)
        .withColumn("change", bikes - value_at_hour_offset(bikes, BIKE.key, -1))
        .groupBy("sbike_spot_id", epoch_hour_to_date(F.col("hour")).alias("snap_date"))
        .agg(
            F.count("*").alias("readings"),
            F.count_if(bikes == 0).alias("empty_hours"),
            F.sum(F.greatest(delta, F.lit(0.0))).alias("gained"),
            F.sum(F.greatest(-delta, F.lit(0.0))).alias("lost"),
        )
    )


def charger_availability(chargers: DataFrame) -> DataFrame:
    """Count free and charging connectors per area, hour and connector type."""
    connectors = F.inline(
        parse_object_array("charger_details", ["CHARGER_TYPE", "CHARGER_STAT"])
    )
    return (
        get_hourly_readings(chargers, CHARGER, AREA_COLUMN, "charger_details")
        .select(
            AREA_COLUMN,
            epoch_hour_to_timestamp(F.col("hour")).alias("snap_hour"),
            connectors.alias("charger_type", "state"),
        )
        .groupBy(AREA_COLUMN, "snap_hour", "charger_type")
        .agg(
            F.count("*").alias("connectors"),
            F.count_if(F.col("state") == CONNECTOR_FREE).alias("free"),
            F.count_if(F.col("state") == CONNECTOR_CHARGING).alias("charging"),
        )
        .withColumn(
            "utilisation", F.try_divide("charging", F.col("free") + F.col("charging"))
        )
    )


def subway_lift_outages(stations: DataFrame) -> DataFrame:
    """Compute downtime hours, outage count and longest outage per lift or escalator."""
    lift_key = ["sub_stn_nm", "lift"]
    valid_df = with_epoch_hour(
        repartition_scan(
            stations.select("sub_stn_nm", BATCH_TIMESTAMP_COLUMN, "sub_faciinfo")
        ).filter(is_known_key("sub_stn_nm"))
    )
    lifts = F.inline(parse_object_array("sub_faciinfo", ["ELVTR_NM", "USE_YN"])).alias(
        "lift", "in_use"
    )
    hourly_status = (
        valid_df.select("sub_stn_nm", "hour", lifts)
        .filter(F.col("lift").isNotNull())
        .groupBy(*lift_key, "hour")
        .agg(F.bool_or(F.col("in_use").eqNullSafe("N")).alias("out"))
    )
    run_lengths = (
        hourly_status.withColumn("run", consecutive_run_id([*lift_key, "out"]))
        .groupBy(*lift_key, "out", "run")
        .count()
    )
    outage_hours = F.when(F.col("out"), F.col("count")).otherwise(0)
    return run_lengths.groupBy(*lift_key).agg(
        F.sum("count").alias("hours_seen"),
        F.sum(outage_hours).alias("hours_out"),
        F.count_if("out").alias("outages"),
        F.max(outage_hours).alias("longest_outage"),
    )


def approx_distinct_keys(tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Compute row counts and approximate distinct key counts for each table, per day and overall.

    Builds one HyperLogLog sketch per day and merges the daily sketches for the totals.
    """
    keys_df = with_epoch_hour(
        union_feed_tables(
            tables,
            lambda feed: [BATCH_TIMESTAMP_COLUMN, F.array(*feed.key).alias("key")],
        )
    )
    daily_sketches = (
        keys_df.filter(F.col("key")[0].isNotNull())
        .groupBy("table_name", epoch_hour_to_date(F.col("hour")).alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64("key"), _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    return (
        daily_sketches.withColumn("snap_date", F.explode(F.array("day", F.lit(None))))
        .groupBy("table_name", "snap_date")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_keys"),
        )
    )


def subway_waits(stations: DataFrame) -> DataFrame:
    """Aggregate hourly next-train wait times and headways per station, line and direction.

    Uses the earliest batch with a valid arrival in each hour. Only the first two distinct
    arrivals per hour are needed, so the top-N limit is applied before the ranking shuffle.
    """
    platform_key = ["sub_stn_nm", "sub_stn_line", "direction"]
    seconds = F.col("seconds")
    trains = F.inline(
        parse_object_array("sub_detail", ["SUB_DIR", "SUB_ARV_SEC"])
    ).alias("direction", "seconds")
    arrivals = with_epoch_hour(stations.filter(is_known_key("sub_stn_nm"))).select(
        *platform_key[:2], "hour", BATCH_TIMESTAMP_COLUMN, trains
    )
    arrivals = (
        arrivals.withColumn("seconds", number(seconds)).filter(seconds >= 0).distinct()
    )
    first_two_arrivals = top_n_per_group(
        arrivals, [*platform_key, "hour"], [BATCH_TIMESTAMP_COLUMN, "seconds"], 2
    ).groupBy(*platform_key, "hour")
    has_headway = (F.count("*") == 2) & (
        F.min(BATCH_TIMESTAMP_COLUMN) == F.max(BATCH_TIMESTAMP_COLUMN)
    )
    headway = F.when(has_headway, F.max(seconds) - F.min(seconds))
    return (
        first_two_arrivals.agg(
            F.min_by(seconds, "rank_no").alias("wait"), headway.alias("gap")
        )
        .groupBy(*platform_key)
        .agg(
            F.count("*").alias("hours"),
            F.avg("wait").alias("mean_wait"),
            F.get(
                F.sort_array(F.collect_list("wait")),
                F.expr("int((9 * count(*) - 1) div 10)"),
            ).alias("p90_wait"),
            F.avg("gap").alias("mean_gap"),
        )
    )


def run_subway_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report typical next-train wait times and headways per subway platform."""
    return subway_waits(read_bronze(spark, data_dir, SUBWAY))


def run_latest_row_per_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parking lot's latest row and its age, including lots missing from the latest batch."""
    return latest_row_per_lot(read_bronze(spark, data_dir, PARKING))


def run_parking_fee_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each lot's fee history, with the validity interval of each version."""
    versions = parking_fee_versions(read_bronze(spark, data_dir, PARKING))
    return Warehouse.in_scratch(spark).store("parking_fee_versions", versions)


def run_parking_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly parking occupancy per area, using lots with live counts."""
    return parking_occupancy(read_bronze(spark, data_dir, PARKING))


def run_bike_dock_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dock's daily gains, losses and empty hours to help plan restocking."""
    return bike_dock_flows(read_bronze(spark, data_dir, BIKE))


def run_charger_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report free and busy charging connectors per area, hour and type."""
    return charger_availability(read_bronze(spark, data_dir, CHARGER))


def run_subway_lift_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outage counts and durations for each subway lift or escalator."""
    return subway_lift_outages(read_bronze(spark, data_dir, SUBWAY))


def run_approx_distinct_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct facilities and events, per day and overall."""
    return approx_distinct_keys(
        read_bronze_tables(spark, data_dir, [EVENT, *FACILITY_FEEDS])
    )
