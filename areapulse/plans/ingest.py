"""Exactly-once ingestion of landed documents into the bronze tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areapulse.feeds import (
    AREA_COLUMN,
    BIKE,
    BRONZE_PREFIX,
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
from areapulse.operators.columns import count_populated_values
from areapulse.operators.documents import OK, with_records, with_root
from areapulse.operators.layout import union_by_name, union_feed_tables
from areapulse.operators.ledger import IncrementalLoad, is_pending
from areapulse.session import SMALL_SPLIT_SETTINGS, cached, defaults
from areapulse.sources.inputs import (
    register_bronze_history,
    create_bronze,
    read_areas,
    read_payloads,
)
from areapulse.sources.scratch import staged
from areapulse.sources.tables import EXTRA_FIELDS, Snapshot
from areapulse.sources.warehouse import Warehouse

DOCUMENTS = "documents"
QUARANTINE = "quarantine"

# Columns that identify the source of a stored or rejected document.
LINEAGE_COLUMNS = ("fetch_id", "batch_id", "area_id", BATCH_TIMESTAMP_COLUMN)


def extract_documents(
    warehouse: Warehouse, payloads: DataFrame, areas: DataFrame
) -> None:
    """Append the root objects of new valid documents to ``documents`` and route invalid ones to ``quarantine``."""
    with warehouse.change() as change:
        load = IncrementalLoad(change, payloads, [DOCUMENTS, QUARANTINE])
        if not load.is_needed:
            return
        with cached(with_root(load.documents(), areas)) as validated_df:
            valid_df = validated_df.filter(
                (F.col("status") == OK) & is_pending(DOCUMENTS)
            )
            documents = valid_df.select(
                *LINEAGE_COLUMNS, F.col("root").alias("content")
            )
            load.append(
                validated_df,
                {DOCUMENTS: documents, QUARANTINE: quarantine_rows(validated_df)},
            )


def load_documents(
    warehouse: Warehouse,
    payloads: DataFrame,
    areas: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
    listings: DataFrame | None = None,
) -> None:
    """Append records from all documents not yet loaded into the feeds' tables.

    ``areas`` is the area list or its change log. Tables are created on first load, and their schemas
    evolve to include any number of new fields. Invalid documents, sections and fields go to
    ``quarantine`` with the reason. The tables and the ledger are committed atomically, so reruns
    and restarts are idempotent. Given ``listings`` from ``list_batches``, unchanged batches
    are skipped without being scanned.

    Documents are parsed once and staged with one column per section, so each table's write reads
    only its own records. With a cache that has spilled to disk, each write would read every section.
    Scans use small splits, which also keeps the appended files small enough for the tasks that shuffle them.
    """
    with defaults(warehouse.spark, SMALL_SPLIT_SETTINGS), warehouse.change() as change:
        load = IncrementalLoad(
            change, payloads, [*(feed.table for feed in feeds), QUARANTINE], listings
        )
        if not load.is_needed:
            return
        for feed in feeds:
            create_bronze(change, feed)
        with staged(with_records(load.documents(), areas, feeds)) as validated_df:
            records_by_table = {
                feed.table: bronze_rows(validated_df, feed) for feed in feeds
            }
            load.append(
                validated_df,
                {**records_by_table, QUARANTINE: quarantine_rows(validated_df)},
            )


def quarantine_rows(validated_df: DataFrame) -> DataFrame:
    """Build quarantine rows for invalid documents (null ``section``) and any ``defects`` in valid ones.

    A defect is emitted only when its section's table is pending. The output is small, so it is rebalanced into few files.
    """
    null_location_fields = (
        F.lit(None).cast("string").alias(name) for name in ("section", "path")
    )
    document_rejection = F.array(
        F.struct(
            *null_location_fields,
            F.col("status").alias("reason"),
            F.col("body").alias("content")
        )
    )
    defects = F.col("defects") if "defects" in validated_df.columns else None
    rejections = F.inline(
        F.when(F.col("status") != OK, document_rejection).otherwise(defects)
    )
    target_table = F.coalesce(
        F.concat(F.lit(BRONZE_PREFIX), F.lower("section")), F.lit(QUARANTINE)
    )
    return (
        validated_df.select(*LINEAGE_COLUMNS, "tables", rejections)
        .filter(is_pending(target_table))
        .drop("tables")
        .hint("rebalance")
    )


def bronze_rows(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Select the feed's declared columns, plus a map of extra fields that table reads expose as string columns."""
    records = validated_df.filter(is_pending(feed.table)).select(
        "area_id", BATCH_TIMESTAMP_COLUMN, F.inline(feed.section)
    )
    flattened_df = records.select(
        "area_id", BATCH_TIMESTAMP_COLUMN, "declared.*", "further"
    ).toDF(AREA_COLUMN, BATCH_TIMESTAMP_COLUMN, *feed.members, "further")
    return flattened_df.select(*feed.columns, F.col("further").alias(EXTRA_FIELDS))


def column_completeness(existing_df: DataFrame, appended_df: DataFrame) -> DataFrame:
    """Count populated values per column in existing and appended rows, and flag columns added by schema evolution."""
    existing_counts = count_populated_values(existing_df).select(
        "column_name", F.col("filled").alias("old_filled")
    )
    return (
        count_populated_values(appended_df)
        .join(existing_counts, "column_name", "left")
        .withColumns(
            {"is_new": F.col("old_filled").isNull(), "new_filled": F.col("filled")}
        )
        .select("column_name", "is_new", "old_filled", "new_filled")
        .fillna(0)
    )


def _load_snapshot(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> Snapshot:
    warehouse = Warehouse.in_scratch(spark)
    load_documents(
        warehouse, read_payloads(spark, data_dir), read_areas(spark, data_dir), feeds
    )
    return warehouse.snapshot()


def _ingest(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return _load_snapshot(spark, data_dir, [feed]).read(feed.table, feed.columns)


def run_extract_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landed document with its batch timestamp and status: OK or the rejection reason."""
    warehouse = Warehouse.in_scratch(spark)
    extract_documents(
        warehouse, read_payloads(spark, data_dir), read_areas(spark, data_dir)
    )
    all_documents = union_by_name(
        [warehouse.read(DOCUMENTS), warehouse.read(QUARANTINE)]
    )
    status = F.coalesce("reason", F.lit(OK)).alias("status")
    return all_documents.select(
        "fetch_id", "batch_id", "area_id", BATCH_TIMESTAMP_COLUMN, status
    )


def run_ingest_all_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load of all nine tables and return their row counts per area and batch timestamp."""
    snapshot = _load_snapshot(spark, data_dir, FEEDS)
    combined_df = union_feed_tables(
        {feed: snapshot.read(feed.table, feed.columns) for feed in FEEDS},
        lambda feed: [AREA_COLUMN, BATCH_TIMESTAMP_COLUMN],
    )
    return combined_df.groupBy("table_name", AREA_COLUMN, BATCH_TIMESTAMP_COLUMN).agg(
        F.count("*").alias("row_count")
    )


def run_append_with_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed parking records to the parking history and report column completeness."""
    feed = PARKING
    warehouse = Warehouse.in_scratch(spark)
    register_bronze_history(warehouse, data_dir, [feed])
    snapshot_before = warehouse.snapshot()
    load_documents(
        warehouse, read_payloads(spark, data_dir), read_areas(spark, data_dir), [feed]
    )
    return column_completeness(
        snapshot_before.read(feed.table),
        warehouse.snapshot().appended_since(snapshot_before).read(feed.table),
    )


def run_ingest_charger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the charging station records into a new table and return its declared columns."""
    return _ingest(spark, data_dir, CHARGER)


def run_ingest_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event records into a new table and return its declared columns."""
    return _ingest(spark, data_dir, EVENT)


def run_ingest_commerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the card payment records into a new table and return its declared columns."""
    return _ingest(spark, data_dir, COMMERCE)


def run_ingest_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the population records into a new table and return its declared columns."""
    return _ingest(spark, data_dir, POPULATION)


def run_ingest_parking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the parking lot records into a new table and return its declared columns."""
    return _ingest(spark, data_dir, PARKING)


def run_ingest_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the road traffic records into a new table and return its declared columns."""
    return _ingest(spark, data_dir, ROAD)


def run_ingest_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bike dock records into a new table and return its declared columns."""
    return _ingest(spark, data_dir, BIKE)


def run_ingest_subway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the subway station records into a new table and return its declared columns."""
    return _ingest(spark, data_dir, SUBWAY)


def run_ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weather records into a new table and return its declared columns."""
    return _ingest(spark, data_dir, WEATHER)
