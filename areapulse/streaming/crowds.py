"""Streaming jobs for the population feed: current area state, congestion alerts and the join with road readings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from areapulse.feeds import (
    AREA_COLUMN,
    POPULATION,
    ROAD,
    ROAD_SPEED_COLUMN,
    BATCH_TIMESTAMP_COLUMN,
)
from areapulse.functions.clock import epoch_hour_to_timestamp, with_epoch_hour
from areapulse.functions.values import VERY_CROWDED_RANK, congestion_rank
from areapulse.operators.latest import get_latest_row_per_key
from areapulse.operators.layout import union_by_name
from areapulse.operators.series import consecutive_run_id
from areapulse.sources.inputs import text_schema
from areapulse.sources.scratch import checkpoint, new_scratch_folder
from areapulse.sources.warehouse import Warehouse
from areapulse.streaming.runner import (
    append_to_table,
    for_each_micro_batch,
    read_appended,
    stream_bronze,
    deduplicate_arrow_batches,
    with_event_time,
)

AREA_STATE = "area_state"
CONGESTION_RUNS = "packed_runs"
CONGESTION_ALERTS = "congestion_alerts"

# The state table keeps every column up to the reading time, since any of them can be a tiebreaker.
_STATE_COLUMNS = POPULATION.columns[: POPULATION.columns.index("ppltn_time") + 1]
_RUN_SCHEMA = (
    StructType()
    .add(AREA_COLUMN, "string")
    .add("hour", "integer")
    .add("since", "integer")
)

# Rows may arrive up to two hours late. Spark drops rows exactly on the watermark, hence the extra second.
_JOIN_WATERMARK_DELAY = "2 hours 1 second"


def start_area_state_stream(
    warehouse: Warehouse, population: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert each area's latest population row into ``area_state``. An older row never replaces a newer one."""

    def upsert(batch_df: DataFrame) -> None:
        with warehouse.change() as txn:
            txn.create(AREA_STATE, text_schema(_STATE_COLUMNS))
            combined_df = union_by_name(
                [
                    txn.read(AREA_STATE),
                    batch_df.select(*_STATE_COLUMNS).dropna(subset=AREA_COLUMN),
                ]
            )
            txn.replace(AREA_STATE, get_latest_row_per_key(combined_df, [AREA_COLUMN]))

    return for_each_micro_batch(
        population, upsert, warehouse.checkpoint(AREA_STATE), interval
    )


def current_readings(warehouse: Warehouse) -> DataFrame:
    """Return each area's congestion rank and population, as last written by ``start_area_state_stream``."""
    return warehouse.read(AREA_STATE).select(
        AREA_COLUMN,
        BATCH_TIMESTAMP_COLUMN,
        congestion_rank().alias("congest_rank"),
        "area_ppltn_min",
        "area_ppltn_max",
        "ppltn_time",
    )


def raise_alerts(
    warehouse: Warehouse, population: DataFrame, threshold_hours: int = 3
) -> None:
    """Append one alert whenever an area reaches ``threshold_hours`` consecutive very crowded hours.

    Input must arrive in batch timestamp order. ``packed_runs`` tracks each area's last very crowded
    hour and the start of that run (``since``). It is committed together with the alerts, and hours
    up to the stored one are ignored, so replayed rows do not raise duplicate alerts.
    """
    congested_df = with_epoch_hour(
        population.filter(
            F.col(AREA_COLUMN).isNotNull() & (congestion_rank() == VERY_CROWDED_RANK)
        )
    )
    congested_hours = congested_df.groupBy(AREA_COLUMN, "hour").agg(
        F.min(BATCH_TIMESTAMP_COLUMN).alias("alert_at")
    )
    hour = F.col("hour")
    run_start = F.col("since")
    is_new = F.col("alert_at").isNotNull()
    with warehouse.change() as txn:
        txn.create(CONGESTION_RUNS, _RUN_SCHEMA)
        runs = checkpoint(
            union_by_name([txn.read(CONGESTION_RUNS), congested_hours])
            .withColumn(
                "remembered",
                F.max(F.when(~is_new, hour)).over(Window.partitionBy(AREA_COLUMN)),
            )
            .filter(
                ~is_new | F.col("remembered").isNull() | (hour > F.col("remembered"))
            )
            .withColumn("run", consecutive_run_id([AREA_COLUMN]))
            .withColumn(
                "since",
                F.min(F.coalesce(run_start, hour)).over(
                    Window.partitionBy(AREA_COLUMN, "run")
                ),
            )
        )
        new_alerts = runs.filter(is_new & (hour - run_start + 1 == threshold_hours))
        txn.append(
            CONGESTION_ALERTS,
            new_alerts.select(
                AREA_COLUMN,
                epoch_hour_to_timestamp(run_start).alias("since_hour"),
                "alert_at",
            ),
        )
        txn.replace(
            CONGESTION_RUNS,
            runs.groupBy(AREA_COLUMN).agg(
                F.max(hour).alias("hour"), F.max(run_start).alias("since")
            ),
        )


def start_congestion_alert_stream(
    warehouse: Warehouse, population: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Run ``raise_alerts`` on each micro-batch. The stream must arrive in batch timestamp order."""
    checkpoint_dir = warehouse.checkpoint(CONGESTION_ALERTS)
    return for_each_micro_batch(
        population,
        lambda batch_df: raise_alerts(warehouse, batch_df),
        checkpoint_dir,
        interval,
    )


def start_traffic_population_stream(
    output_path: str,
    roads: DataFrame,
    population: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Join road and population readings on area and batch timestamp, and append the distinct pairs.

    Both sides are deduplicated before the stream-stream join, so a large area's paginated rows do not fan out.
    The query uses the later of the two watermarks, so a stalled stream cannot cause unbounded state growth.
    """
    speed_df = roads.select(
        AREA_COLUMN,
        BATCH_TIMESTAMP_COLUMN,
        F.col(ROAD_SPEED_COLUMN).alias("road_traffic_spd"),
    )
    congestion_df = population.select(
        AREA_COLUMN,
        BATCH_TIMESTAMP_COLUMN,
        congestion_rank().alias("congest_rank"),
        "area_ppltn_min",
        "area_ppltn_max",
    )
    left, right = (
        with_event_time(
            deduplicate_arrow_batches(df.dropna(subset=AREA_COLUMN)),
            _JOIN_WATERMARK_DELAY,
        ).dropDuplicates()
        for df in (speed_df, congestion_df)
    )
    joined_df = left.join(
        right, [AREA_COLUMN, BATCH_TIMESTAMP_COLUMN, "event_time"]
    ).drop("event_time")
    return append_to_table(
        joined_df,
        output_path,
        interval,
        {"spark.sql.streaming.multipleWatermarkPolicy": "max"},
    )


def run_stream_latest_area_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the population rows into a state table and return each area's latest reading."""
    warehouse = Warehouse.in_scratch(spark)
    start_area_state_stream(
        warehouse, stream_bronze(spark, data_dir, POPULATION)
    ).awaitTermination()
    return current_readings(warehouse)


def run_stream_congestion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the population rows and return one alert per run of three or more very crowded hours."""
    warehouse = Warehouse.in_scratch(spark)
    start_congestion_alert_stream(
        warehouse, stream_bronze(spark, data_dir, POPULATION)
    ).awaitTermination()
    return warehouse.read(CONGESTION_ALERTS)


def run_stream_traffic_population_pairs(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Stream the road and population rows and return them joined on area and batch timestamp."""
    output_path = new_scratch_folder(spark).uri
    roads = stream_bronze(spark, data_dir, ROAD)
    population = stream_bronze(spark, data_dir, POPULATION)
    start_traffic_population_stream(output_path, roads, population).awaitTermination()
    return read_appended(spark, output_path)
