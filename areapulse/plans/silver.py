"""Silver tables, each built by joining the latest batches of two bronze tables on area.

By default, the latest batch is selected across the whole table, so areas missing from it are dropped.
After a rerun within the same hour, deduplication leaves only new keys under the latest batch timestamp,
so the silver tables contain only those keys. With ``per_area``, a model uses the latest batches for each
area instead, which retains every area, and adds two columns with the source batch timestamps.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areapulse.descriptions import COLUMN_DESCRIPTIONS
from areapulse.feeds import (
    AREA_COLUMN,
    CHARGER,
    EVENT,
    POPULATION,
    ROAD,
    ROAD_SPEED_COLUMN,
    ROAD_TIME_COLUMN,
    BATCH_TIMESTAMP_COLUMN,
    WEATHER,
    Feed,
)
from areapulse.functions.values import congestion_rank
from areapulse.operators.joins import skew_aware_left_join
from areapulse.operators.latest import (
    deduplicate_latest_hours,
    read_latest_hours,
    newest_batch,
    get_latest_batch_per_area,
)
from areapulse.operators.layout import union_by_name
from areapulse.session import map_in_parallel
from areapulse.sources.inputs import read_bronze_tables
from areapulse.sources.tables import Snapshot
from areapulse.sources.warehouse import Warehouse

# ISO 3166-2 code of the region that contains the areas.
COUNTRY_CODE = "KR-11"

# Bronze columns that the models read, in addition to the area and batch timestamp.
SOURCE_COLUMNS = {
    CHARGER: ("stat_id", "stat_usetime"),
    EVENT: ("event_nm", "event_period", "event_place"),
    POPULATION: ("area_congest_lvl", "area_ppltn_min", "area_ppltn_max"),
    ROAD: (ROAD_SPEED_COLUMN, ROAD_TIME_COLUMN),
    WEATHER: ("temp", "wind_spd"),
}

# Output column order for the union of all four models.
_MODEL_COLUMNS = """
    area_cd charger_id use_time road_speed traffic_time event_nm event_period event_place road_traffic_spd
    road_traffic_time area_congest_lvl area_ppltn_min area_ppltn_max country_code temp wind_spd event_count
""".split()


def charger_traffic(
    chargers: DataFrame, roads: DataFrame, per_area: bool = False
) -> DataFrame:
    """Join the latest charging stations to their area's road speed."""
    stations = _select_join_side(
        chargers, charger_id=F.col("stat_id"), use_time=F.col("stat_usetime")
    )
    speeds = _select_join_side(
        roads, road_speed=F.col(ROAD_SPEED_COLUMN), traffic_time=F.col(ROAD_TIME_COLUMN)
    )
    return _join_latest_batches({"charger_at": stations, "road_at": speeds}, per_area)


def event_population(
    events: DataFrame, population: DataFrame, per_area: bool = False
) -> DataFrame:
    """Join the latest events to their area's congestion level and population."""
    event_details = _select_join_side(events, "event_nm", "event_period", "event_place")
    population_readings = _select_join_side(
        population, "area_congest_lvl", "area_ppltn_min", "area_ppltn_max"
    )
    return _join_latest_batches(
        {"event_at": event_details, "population_at": population_readings}, per_area
    )


def traffic_population(
    roads: DataFrame, population: DataFrame, per_area: bool = False
) -> DataFrame:
    """Join the latest road speeds to their area's numeric congestion rank and population."""
    speeds = _select_join_side(
        roads,
        road_traffic_spd=F.col(ROAD_SPEED_COLUMN),
        road_traffic_time=F.col(ROAD_TIME_COLUMN),
    )
    ranked = population.withColumn("area_congest_lvl", congestion_rank())
    population_readings = _select_join_side(
        ranked, "area_congest_lvl", "area_ppltn_min", "area_ppltn_max"
    )
    joined = _join_latest_batches(
        {"road_at": speeds, "population_at": population_readings}, per_area
    )
    return joined.withColumn("country_code", F.lit(COUNTRY_CODE))


def weather_event(
    weather: DataFrame, events: DataFrame, per_area: bool = False
) -> DataFrame:
    """Join the latest temperature and wind readings to their area's event names."""
    readings = _select_join_side(weather, "temp", "wind_spd")
    event_names = _select_join_side(events, event_count=F.col("event_nm"))
    return _join_latest_batches(
        {"weather_at": readings, "event_at": event_names}, per_area, hot_right=True
    )


def _select_join_side(
    df: DataFrame, *columns: str, **aliased_columns: Column
) -> DataFrame:
    return df.select(
        AREA_COLUMN,
        BATCH_TIMESTAMP_COLUMN,
        *columns,
        *(column.alias(name) for name, column in aliased_columns.items()),
    )


def _join_latest_batches(
    join_sides: Mapping[str, DataFrame], per_area: bool, hot_right: bool = False
) -> DataFrame:
    """Left join the latest batches of two DataFrames on area and return distinct rows.

    The keys of ``join_sides`` name the batch timestamp columns in ``per_area`` output.

    Each side is deduplicated before the join. This makes the result distinct and avoids a
    many-to-many row explosion when a paginated response repeats an area's rows.
    """
    if not per_area:
        left, right = (
            newest_batch(df).drop(BATCH_TIMESTAMP_COLUMN).distinct()
            for df in join_sides.values()
        )
        return skew_aware_left_join(left, right, AREA_COLUMN, hot_right)
    left, right = (
        get_latest_batch_per_area(df).withColumnRenamed(BATCH_TIMESTAMP_COLUMN, name)
        for name, df in join_sides.items()
    )
    joined = skew_aware_left_join(left, right, AREA_COLUMN, hot_right)
    return joined.select(
        *(name for name in joined.columns if name not in join_sides), *join_sides
    )


@dataclass(frozen=True)
class Model:
    """A silver table definition: its build function and the source feeds whose tables are passed to it."""

    name: str
    description: str
    build: Callable[[DataFrame, DataFrame, bool], DataFrame]
    sources: tuple[Feed, Feed]
    per_area: bool = False

    def for_every_area(self) -> "Model":
        """Return a variant of this model that uses the latest batches for each area."""
        description = f"{self.description}, from each area's own newest batches"
        return replace(
            self, name=f"{self.name}_per_area", description=description, per_area=True
        )


CHARGER_TRAFFIC = Model(
    "silver_charger_traffic",
    "Charging stations with road speed",
    charger_traffic,
    (CHARGER, ROAD),
)
EVENT_POPULATION = Model(
    "silver_event_population",
    "Events with crowding and head count",
    event_population,
    (EVENT, POPULATION),
)
TRAFFIC_POPULATION = Model(
    "silver_traffic_population",
    "Road speed with crowding and head count",
    traffic_population,
    (ROAD, POPULATION),
)
WEATHER_EVENT = Model(
    "silver_weather_event",
    "Temperature and wind with events",
    weather_event,
    (WEATHER, EVENT),
)

MODELS = (CHARGER_TRAFFIC, EVENT_POPULATION, TRAFFIC_POPULATION, WEATHER_EVENT)
PER_AREA_MODELS = tuple(model.for_every_area() for model in MODELS)


def source_feeds(models: Iterable[Model]) -> list[Feed]:
    return list(dict.fromkeys(feed for model in models for feed in model.sources))


def rebuild(
    warehouse: Warehouse,
    bronze_tables: Mapping[Feed, DataFrame],
    models: Sequence[Model] = MODELS,
) -> None:
    """Overwrite the models' tables, including table and column descriptions, in a single transaction."""

    def write_model(model: Model) -> None:
        df = model.build(
            *(bronze_tables[feed] for feed in model.sources), model.per_area
        )
        transaction.replace(model.name, df)
        transaction.describe(model.name, model.description, COLUMN_DESCRIPTIONS)

    with warehouse.change() as transaction:
        map_in_parallel(warehouse.spark, write_model, models)


def refresh_silver(warehouse: Warehouse, models: Sequence[Model] = MODELS) -> None:
    """Rebuild models from the warehouse's bronze tables, pruning to the latest hourly partitions where possible."""
    snapshot = warehouse.snapshot()
    full_scan_feeds = source_feeds(model for model in models if model.per_area)

    def read_source(feed: Feed) -> DataFrame:
        if feed in full_scan_feeds:
            return snapshot.read(feed.table, feed.columns)
        latest_df = read_latest_hours(
            snapshot.table(feed.table).hours,
            partial(snapshot.read_hours, feed.table, columns=feed.columns),
        )
        return latest_df.unionByName(snapshot.read_unmerged(feed.table, feed.columns))

    rebuild(
        warehouse,
        map_in_parallel(warehouse.spark, read_source, source_feeds(models)),
        models,
    )


def rebuild_from_history(
    warehouse: Warehouse, history: Mapping[Feed, DataFrame]
) -> None:
    """Rebuild the four models as if the bronze ``history`` had been deduplicated first.

    Each hour is deduplicated independently, so only the latest hours need to be processed.
    """

    def deduplicate_latest(feed: Feed) -> DataFrame:
        return deduplicate_latest_hours(
            history[feed],
            feed.key,
            [AREA_COLUMN, BATCH_TIMESTAMP_COLUMN, *SOURCE_COLUMNS[feed]],
        )

    rebuild(
        warehouse,
        map_in_parallel(warehouse.spark, deduplicate_latest, source_feeds(MODELS)),
    )


def all_model_rows(snapshot: Snapshot) -> DataFrame:
    """Union the four silver tables, casting all columns to strings and tagging each row with its ``model``."""
    tables = {model.name: snapshot.read(model.name) for model in MODELS}
    combined = union_by_name(
        df.select(
            F.lit(name).alias("model"),
            *(F.col(column).cast("string") for column in df.columns),
        )
        for name, df in tables.items()
    )
    return combined.select("model", *_MODEL_COLUMNS)


def _rebuild_and_read(spark: SparkSession, data_dir: str, model: Model) -> DataFrame:
    warehouse = Warehouse.in_scratch(spark)
    rebuild(warehouse, read_bronze_tables(spark, data_dir, model.sources), [model])
    return warehouse.read(model.name)


def run_silver_charger_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest batch of charging stations to their area's road speed."""
    return _rebuild_and_read(spark, data_dir, CHARGER_TRAFFIC)


def run_silver_event_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest batch of events to their area's congestion level and population."""
    return _rebuild_and_read(spark, data_dir, EVENT_POPULATION)


def run_silver_traffic_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest batch of road speeds to their area's congestion rank and population."""
    return _rebuild_and_read(spark, data_dir, TRAFFIC_POPULATION)


def run_silver_weather_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest batch of temperature and wind readings to their area's event names."""
    return _rebuild_and_read(spark, data_dir, WEATHER_EVENT)


def run_silver_charger_traffic_per_area(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Join charging stations to road speed, using the latest batches for each area."""
    return _rebuild_and_read(spark, data_dir, CHARGER_TRAFFIC.for_every_area())


def run_silver_event_population_per_area(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Join events to congestion level and population, using the latest batches for each area."""
    return _rebuild_and_read(spark, data_dir, EVENT_POPULATION.for_every_area())


def run_silver_traffic_population_per_area(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Join road speed to congestion rank and population, using the latest batches for each area."""
    return _rebuild_and_read(spark, data_dir, TRAFFIC_POPULATION.for_every_area())


def run_silver_weather_event_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join temperature and wind readings to event names, using the latest batches for each area."""
    return _rebuild_and_read(spark, data_dir, WEATHER_EVENT.for_every_area())


def run_silver_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four tables from the deduplicated history and return all their rows."""
    warehouse = Warehouse.in_scratch(spark)
    rebuild_from_history(
        warehouse, read_bronze_tables(spark, data_dir, source_feeds(MODELS))
    )
    return all_model_rows(warehouse.snapshot())
