"""Area-level reports: hourly snapshots, card payments, facility counts and overlap groups."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areapulse.feeds import (
    AREA_COLUMN,
    BIKE,
    CHARGER,
    COMMERCE,
    FACILITY_FEEDS,
    PARKING,
    POPULATION,
    ROAD,
    ROAD_SPEED_COLUMN,
    SUBWAY,
    WEATHER,
    Feed,
)
from areapulse.functions.clock import (
    epoch_hour_to_date,
    epoch_hour_to_timestamp,
    batch_epoch_seconds,
)
from areapulse.functions.lists import parse_object_array
from areapulse.functions.values import (
    congestion_rank,
    is_known_key,
    number,
    parse_positive_number,
)
from areapulse.operators.components import connected_components
from areapulse.operators.dedup import combine_feeds_by_area_hour, get_hourly_readings
from areapulse.operators.joins import join_group_summary, with_area_name
from areapulse.operators.layout import union_feed_tables
from areapulse.sources.inputs import read_areas, read_bronze, read_bronze_tables
from areapulse.sources.scratch import checkpoint
from areapulse.sources.warehouse import Warehouse

_FACILITY_COUNTS = {
    PARKING: "lots",
    BIKE: "docks",
    CHARGER: "chargers",
    SUBWAY: "stations",
}

# Maps each segment to its payer percentage column and the visitor percentage columns that sum to the same demographic.
SEGMENTS = {
    "male": ("cmrcl_male_rate", ["male_ppltn_rate"]),
    "female": ("cmrcl_female_rate", ["female_ppltn_rate"]),
    "age_10": ("cmrcl_10_rate", ["ppltn_rate_0", "ppltn_rate_10"]),
    **{
        f"age_{age}": (f"cmrcl_{age}_rate", [f"ppltn_rate_{age}"])
        for age in (20, 30, 40, 50)
    },
    "age_60": ("cmrcl_60_rate", ["ppltn_rate_60", "ppltn_rate_70"]),
}


def area_hour_snapshot(
    tables: Mapping[Feed, DataFrame], areas_df: DataFrame
) -> DataFrame:
    """Combine the population, road, weather and payment tables into one typed row per area and hour."""
    feed_specs = {
        "crowd": (
            tables[POPULATION],
            POPULATION,
            ["area_congest_lvl", "area_ppltn_max"],
        ),
        "road": (tables[ROAD], ROAD, [ROAD_SPEED_COLUMN]),
        "weather": (tables[WEATHER], WEATHER, ["temp"]),
        "trade": (tables[COMMERCE], COMMERCE, ["area_sh_payment_cnt"]),
    }
    return with_area_name(combine_feeds_by_area_hour(feed_specs), areas_df).select(
        AREA_COLUMN,
        epoch_hour_to_timestamp(F.col("hour")).alias("snap_hour"),
        "area_name",
        congestion_rank("crowd.area_congest_lvl").alias("congest_rank"),
        number("crowd.area_ppltn_max").alias("people"),
        number(F.col("road")[ROAD_SPEED_COLUMN]).alias("road_speed"),
        number("weather.temp").alias("temperature"),
        number("trade.area_sh_payment_cnt").alias("payments"),
        sum(F.col(name).isNotNull().cast("int") for name in feed_specs).alias("feeds"),
    )


def commerce_by_industry(commerce_df: DataFrame) -> DataFrame:
    """Aggregate card payments by area, day and industry, with each industry's share of the area's daily total."""
    fields = [
        "RSB_LRG_CTGR",
        "RSB_MID_CTGR",
        "RSB_PAYMENT_CNT",
        "RSB_AMT_MIN",
        "RSB_AMT_MAX",
    ]
    daily_total = F.sum("payments").over(Window.partitionBy(AREA_COLUMN, "snap_date"))
    return (
        get_hourly_readings(commerce_df, COMMERCE, "cmrcl_rsb")
        .select(
            AREA_COLUMN,
            epoch_hour_to_date(F.col("hour")).alias("snap_date"),
            F.inline(parse_object_array("cmrcl_rsb", fields)),
        )
        .withColumn("payments", number("RSB_PAYMENT_CNT"))
        .filter(F.col("payments") >= 0)
        .groupBy(
            AREA_COLUMN,
            "snap_date",
            F.col("RSB_LRG_CTGR").alias("sector"),
            F.col("RSB_MID_CTGR").alias("industry"),
        )
        .agg(
            F.sum("payments").alias("payments"),
            F.sum(number("RSB_AMT_MIN")).alias("amount_min"),
            F.sum(number("RSB_AMT_MAX")).alias("amount_max"),
        )
        .withColumn("share", F.try_divide("payments", daily_total))
    )


def _facility_id(feed: Feed) -> Column:
    return F.when(is_known_key(feed.key[0]), F.col(feed.key[0])).alias("facility")


def facility_counts(tables: Mapping[Feed, DataFrame], areas_df: DataFrame) -> DataFrame:
    """Count the parking lots, bike docks, charging stations and subway stations in each listed area's latest batches.

    A facility is in the latest batch if and only if it was last seen at the area's latest timestamp
    for that feed, so three aggregations suffice and no join back to the source rows is needed.
    """
    last_seen_df = (
        union_feed_tables(
            tables,
            lambda feed: [
                AREA_COLUMN,
                _facility_id(feed),
                batch_epoch_seconds().alias("seen"),
            ],
        )
        .groupBy("table_name", AREA_COLUMN, "facility")
        .agg(F.max("seen").alias("seen"))
    )
    batch_counts_df = last_seen_df.groupBy("table_name", AREA_COLUMN, "seen").agg(
        F.count("facility").alias("facilities")
    )
    latest_counts_df = batch_counts_df.groupBy(F.col(AREA_COLUMN).alias("area_id")).agg(
        *(
            F.max_by(
                "facilities", F.when(F.col("table_name") == feed.table, F.col("seen"))
            ).alias(name)
            for feed, name in _FACILITY_COUNTS.items()
        )
    )
    return areas_df.join(latest_counts_df, "area_id", "left").fillna(
        0, list(_FACILITY_COUNTS.values())
    )


def overlap_groups(tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Assign each area to its connected component in the graph of areas that share facilities.

    Areas that report the same facility are linked to the one with the lowest area code rather than
    pairwise, so there is at most one edge per area and facility.
    """
    facility_key = ["table_name", "facility"]
    facilities_df = union_feed_tables(
        tables, lambda feed: [AREA_COLUMN, _facility_id(feed)]
    )
    facilities_df = checkpoint(
        facilities_df.filter(F.col(AREA_COLUMN).isNotNull()).distinct()
    )
    valid_df = facilities_df.filter(F.col("facility").isNotNull())
    shared_df = (
        valid_df.groupBy(*facility_key)
        .agg(F.min(AREA_COLUMN).alias("a"), F.count("*").alias("areas"))
        .filter("areas > 1")
    )
    components_df = connected_components(
        join_group_summary(valid_df, shared_df, facility_key).select(
            "a", F.col(AREA_COLUMN).alias("b")
        )
    )

    members_df = (
        facilities_df.select(AREA_COLUMN)
        .distinct()
        .join(components_df.withColumnRenamed("node", AREA_COLUMN), AREA_COLUMN, "left")
    )
    members_df = checkpoint(
        members_df.withColumn("component", F.coalesce("component", AREA_COLUMN))
    )
    groups_df = members_df.groupBy("component").agg(
        F.min(AREA_COLUMN).alias("group_cd"), F.count("*").alias("group_size")
    )
    return join_group_summary(members_df, groups_df, ["component"]).drop("component")


def visitor_payer_mix(population_df: DataFrame, commerce_df: DataFrame) -> DataFrame:
    """Compute each segment's share of visitors and payments per area, using only hours that report both."""
    population_spec = (
        population_df,
        POPULATION,
        [
            "area_ppltn_max",
            *(
                column
                for _, visitor_columns in SEGMENTS.values()
                for column in visitor_columns
            ),
        ],
    )
    commerce_spec = (
        commerce_df,
        COMMERCE,
        [
            "area_sh_payment_cnt",
            *(payer_column for payer_column, _ in SEGMENTS.values()),
        ],
    )
    people = parse_positive_number("crowd.area_ppltn_max")
    payments = parse_positive_number("trade.area_sh_payment_cnt")

    def parse_percentage(text: Column) -> Column:
        return F.when(number(text).between(0, 100), number(text))

    segment_structs = [
        F.struct(
            F.lit(name).alias("segment"),
            F.array(
                *(F.col("crowd")[column] for column in visitor_columns), F.lit("0")
            ).alias("visitors"),
            F.col("trade")[payer_column].alias("payers"),
        )
        for name, (payer_column, visitor_columns) in SEGMENTS.items()
    ]
    rates_df = combine_feeds_by_area_hour(
        {"crowd": population_spec, "trade": commerce_spec}
    ).select(
        AREA_COLUMN,
        people.alias("people"),
        payments.alias("payments"),
        F.inline(F.array(*segment_structs)),
    )
    visitor_percent = parse_percentage(F.col("visitors")[0]) + parse_percentage(
        F.col("visitors")[1]
    )
    return (
        rates_df.withColumns(
            {"visitors": visitor_percent, "payers": parse_percentage(F.col("payers"))}
        )
        .dropna()
        .groupBy(AREA_COLUMN, "segment")
        .agg(
            F.count("*").alias("hours"),
            (F.sum(F.col("visitors") * F.col("people")) / F.sum("people")).alias(
                "visitor_percent"
            ),
            (F.sum(F.col("payers") * F.col("payments")) / F.sum("payments")).alias(
                "payer_percent"
            ),
        )
        .withColumn("affinity", F.try_divide("payer_percent", "visitor_percent"))
    )


def run_visitor_payer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare visitor and payer demographics in each area by sex and age group."""
    return visitor_payer_mix(
        read_bronze(spark, data_dir, POPULATION), read_bronze(spark, data_dir, COMMERCE)
    )


def run_area_hour_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return one typed row per area and hour with its population, road, weather and payment readings."""
    tables = read_bronze_tables(spark, data_dir, [POPULATION, ROAD, WEATHER, COMMERCE])
    snapshot_df = area_hour_snapshot(tables, read_areas(spark, data_dir))
    return Warehouse.in_scratch(spark).store("area_hour_snapshot", snapshot_df)


def run_commerce_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily card payments by area and industry to show each area's main industries."""
    return commerce_by_industry(read_bronze(spark, data_dir, COMMERCE))


def run_area_facility_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current parking lots, bike docks, charging stations and subway stations in each listed area."""
    return facility_counts(
        read_bronze_tables(spark, data_dir, FACILITY_FEEDS), read_areas(spark, data_dir)
    )


def run_area_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of areas that share facilities, where summing across areas would double-count."""
    return overlap_groups(read_bronze_tables(spark, data_dir, FACILITY_FEEDS))
