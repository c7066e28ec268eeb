"""Deduplicate the bronze tables, keeping the first row per natural key and clock hour."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areapulse.feeds import (
    BIKE,
    CHARGER,
    COMMERCE,
    EVENT,
    FEEDS,
    PARKING,
    POPULATION,
    ROAD,
    BATCH_TIMESTAMP_COLUMN,
    SUBWAY,
    WEATHER,
    Feed,
)
from areapulse.functions.clock import epoch_hour_to_timestamp, batch_epoch_hour
from areapulse.operators.dedup import first_rows_by_hour, collect_distinct_hours
from areapulse.operators.layout import union_by_name, union_feed_tables
from areapulse.plans.ingest import load_documents
from areapulse.session import SMALL_SPLIT_SETTINGS, defaults, map_in_parallel
from areapulse.sources.inputs import (
    register_bronze_history,
    create_bronze,
    read_areas,
    read_payloads,
)
from areapulse.sources.tables import Transaction, Snapshot
from areapulse.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


def deduplicate(
    warehouse: Warehouse, feeds: Sequence[Feed] = FEEDS, keep_late_columns: bool = False
) -> None:
    """Merge the rows appended since the last run into the deduplicated tables.

    Only the affected hourly partitions are read and rewritten, so an hourly run processes an hour of
    data rather than the full history. The result matches deduplicating from scratch. Late-added
    columns are dropped unless ``keep_late_columns`` is set.

    Scans use small input splits unless the session sets a split size: a task that shuffles to hundreds
    of partitions buffers its rows, and spilling that buffer would write them to disk twice.
    """
    with defaults(warehouse.spark, SMALL_SPLIT_SETTINGS), warehouse.change() as change:
        pending_feeds = [
            feed
            for feed in feeds
            if feed.table in change.tables and change.tables[feed.table].unmerged
        ]
        map_in_parallel(
            change.spark,
            partial(merge_hours, change, keep_late_columns=keep_late_columns),
            pending_feeds,
        )


def merge_hours(
    change: Transaction,
    feed: Feed,
    arrived: DataFrame | None = None,
    keep_late_columns: bool = False,
) -> None:
    """Merge a table's unmerged rows, and any new rows in ``arrived``, into the affected hourly partitions."""
    create_bronze(change, feed)
    columns = None if keep_late_columns else feed.columns
    df = change.read_unmerged(feed.table, columns)
    if arrived is not None:
        df = union_by_name([df, arrived.select(*columns or "*")])
    if change.table(feed.table).hours:
        affected_hours = collect_distinct_hours(df)
        _log.info("merging %d hours of %s", len(affected_hours), feed.table)
        df = union_by_name([change.read_hours(feed.table, affected_hours, columns), df])
    change.replace_hours(feed.table, first_rows_by_hour(df, feed.key))


def hourly_row_counts(snapshots: Mapping[str, Snapshot]) -> DataFrame:
    """Count rows per bronze table and hour, with one count column per named warehouse snapshot."""

    def read_batch_timestamps(name: str, snapshot: Snapshot) -> DataFrame:
        tables = map_in_parallel(
            snapshot.spark,
            lambda feed: snapshot.read(feed.table, [BATCH_TIMESTAMP_COLUMN]),
            FEEDS,
        )
        return union_feed_tables(
            tables, lambda feed: [BATCH_TIMESTAMP_COLUMN, F.lit(name).alias("version")]
        )

    timestamps_df = union_by_name(
        read_batch_timestamps(name, snapshot) for name, snapshot in snapshots.items()
    )
    batch_counts_df = timestamps_df.groupBy("table_name", BATCH_TIMESTAMP_COLUMN).agg(
        *(F.count_if(F.col("version") == name).alias(name) for name in snapshots)
    )
    return batch_counts_df.groupBy(
        "table_name", epoch_hour_to_timestamp(batch_epoch_hour()).alias("snap_hour")
    ).agg(*(F.sum(name).alias(name) for name in snapshots))


def _build_deduplicated_warehouse(
    spark: SparkSession, data_dir: str, feed: Feed, keep_late_columns: bool = False
) -> Warehouse:
    warehouse = Warehouse.in_scratch(spark)
    register_bronze_history(warehouse, data_dir, [feed])
    deduplicate(warehouse, [feed], keep_late_columns)
    return warehouse


def run_dedup_all_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate all nine bronze tables and return their hourly row counts before and after."""
    warehouse = Warehouse.in_scratch(spark)
    register_bronze_history(warehouse, data_dir)
    snapshot_before = warehouse.snapshot()
    deduplicate(warehouse)
    return hourly_row_counts(
        {"rows_before": snapshot_before, "rows_after": warehouse.snapshot()}
    )


def run_merge_touched_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed bike records into the deduplicated history and return the rows of the rewritten hours."""
    warehouse = _build_deduplicated_warehouse(spark, data_dir, BIKE)
    previous_writes = warehouse.snapshot().tables[BIKE.table].hours
    load_documents(
        warehouse, read_payloads(spark, data_dir), read_areas(spark, data_dir), [BIKE]
    )
    deduplicate(warehouse, [BIKE])
    snapshot_after = warehouse.snapshot()
    rewritten_hours = [
        hour
        for hour, write in snapshot_after.tables[BIKE.table].hours.items()
        if previous_writes.get(hour) != write
    ]
    return snapshot_after.read_hours(BIKE.table, rewritten_hours)


def run_dedup_keep_late_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the bike dock table and return it with its late-added columns."""
    return _build_deduplicated_warehouse(
        spark, data_dir, BIKE, keep_late_columns=True
    ).read(BIKE.table)


def run_dedup_charger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the charging station table and return it."""
    return _build_deduplicated_warehouse(spark, data_dir, CHARGER).read(CHARGER.table)


def run_dedup_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event table and return it."""
    return _build_deduplicated_warehouse(spark, data_dir, EVENT).read(EVENT.table)


def run_dedup_commerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the card payment table and return it."""
    return _build_deduplicated_warehouse(spark, data_dir, COMMERCE).read(COMMERCE.table)


def run_dedup_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the population table and return it."""
    return _build_deduplicated_warehouse(spark, data_dir, POPULATION).read(
        POPULATION.table
    )


def run_dedup_parking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the parking lot table and return it."""
    return _build_deduplicated_warehouse(spark, data_dir, PARKING).read(PARKING.table)


def run_dedup_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the road traffic table and return it."""
    return _build_deduplicated_warehouse(spark, data_dir, ROAD).read(ROAD.table)


def run_dedup_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the bike dock table and return it."""
    return _build_deduplicated_warehouse(spark, data_dir, BIKE).read(BIKE.table)


def run_dedup_subway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the subway station table and return it."""
    return _build_deduplicated_warehouse(spark, data_dir, SUBWAY).read(SUBWAY.table)


def run_dedup_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the weather table and return it."""
    return _build_deduplicated_warehouse(spark, data_dir, WEATHER).read(WEATHER.table)
