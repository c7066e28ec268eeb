"""Streaming jobs for landed payloads: bronze ingestion, silver refresh and source health monitoring."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from areapulse.feeds import AREA_COLUMN, FEEDS, BATCH_TIMESTAMP_COLUMN, Feed
from areapulse.functions.clock import epoch_hour_to_timestamp, batch_epoch_hour
from areapulse.operators.documents import validate_documents
from areapulse.operators.layout import union_feed_tables
from areapulse.operators.ledger import Batches
from areapulse.plans.ingest import load_documents
from areapulse.plans.refresh import hourly_refresh
from areapulse.plans.silver import EVENT_POPULATION, MODELS, Model
from areapulse.sources.inputs import AREA_LIST, read_areas, read_payloads
from areapulse.sources.tables import Snapshot
from areapulse.sources.warehouse import Warehouse
from areapulse.streaming.runner import for_each_micro_batch, stream_payloads

FETCH_HEALTH = "fetch_health"


def start_ingest_stream(
    warehouse: Warehouse,
    data_dir: str,
    interval: str | None = None,
    files_per_delivery: int | None = None,
) -> StreamingQuery:
    """Ingest payloads into the nine bronze tables as they land. The ledger makes replays idempotent."""
    load_batch = partial(load_documents, warehouse)
    return _start_payload_stream(
        warehouse.spark,
        data_dir,
        load_batch,
        warehouse.checkpoint("load"),
        interval,
        files_per_delivery,
    )


def start_refresh_stream(
    warehouse: Warehouse,
    data_dir: str,
    feeds: Sequence[Feed] = FEEDS,
    models: Sequence[Model] = MODELS,
    keep_late_columns: bool = False,
    interval: str | None = None,
    files_per_delivery: int | None = None,
) -> StreamingQuery:
    """Run the hourly refresh on each micro-batch: load and deduplicate ``feeds``, then overwrite ``models``."""

    def refresh(batch_df: DataFrame, areas: DataFrame) -> None:
        hourly_refresh(
            warehouse,
            batch_df,
            warehouse.store(AREA_LIST, areas),
            feeds,
            models,
            keep_late_columns,
        )

    return _start_payload_stream(
        warehouse.spark,
        data_dir,
        refresh,
        warehouse.checkpoint("refresh"),
        interval,
        files_per_delivery,
    )


def _start_payload_stream(
    spark: SparkSession,
    data_dir: str,
    batch_handler: Callable[[DataFrame, DataFrame], None],
    checkpoint_dir: str,
    interval: str | None,
    files_per_delivery: int | None,
) -> StreamingQuery:
    """Call ``batch_handler`` with each micro-batch and the current area list.

    A file limit could split a landed batch, so when one is set, each ``batch_id`` in the micro-batch is read in full.
    """

    def process_batch(batch_df: DataFrame) -> None:
        if files_per_delivery:
            batch_df = Batches(batch_df.select("batch_id").distinct()).pick(
                read_payloads(spark, data_dir)
            )
        batch_handler(batch_df, read_areas(spark, data_dir))

    return for_each_micro_batch(
        stream_payloads(spark, data_dir, files_per_delivery),
        process_batch,
        checkpoint_dir,
        interval,
    )


def fetch_health(payloads: DataFrame) -> DataFrame:
    """Count ok, empty and malformed responses and total bytes per fetch hour. Also accepts a batch DataFrame."""
    status = F.col("status")
    return (
        validate_documents(
            payloads.select(
                "fetched_at",
                "body",
                F.coalesce(F.octet_length("body"), F.lit(0)).alias("bytes"),
            )
        )
        .groupBy(
            epoch_hour_to_timestamp(batch_epoch_hour("fetched_at")).alias("fetch_hour")
        )
        .agg(
            F.count("*").alias("fetches"),
            *(
                F.count_if(status == name).alias(f"{name}_count")
                for name in ("ok", "empty", "malformed")
            ),
            F.sum("bytes").alias("body_bytes"),
        )
    )


def start_fetch_health_stream(
    warehouse: Warehouse, payloads: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Keep the ``fetch_health`` table up to date. State is one row per hour, so late data is never dropped."""
    return for_each_micro_batch(
        fetch_health(payloads),
        lambda counts: warehouse.store(FETCH_HEALTH, counts),
        warehouse.checkpoint(FETCH_HEALTH),
        interval,
        mode="complete",
    )


def rows_per_batch(snapshot: Snapshot) -> DataFrame:
    """Count rows and distinct areas per bronze table and batch timestamp."""
    bronze_df = union_feed_tables(
        {feed: snapshot.read(feed.table, feed.columns) for feed in FEEDS},
        lambda feed: [BATCH_TIMESTAMP_COLUMN, AREA_COLUMN],
    )
    return bronze_df.groupBy("table_name", BATCH_TIMESTAMP_COLUMN).agg(
        F.count("*").alias("row_count"), F.count_distinct(AREA_COLUMN).alias("areas")
    )


def run_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the payloads into new bronze tables and return their row and area counts per batch timestamp."""
    warehouse = Warehouse.in_scratch(spark)
    start_ingest_stream(warehouse, data_dir).awaitTermination()
    return rows_per_batch(warehouse.snapshot())


def run_stream_silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the payloads through the hourly refresh and return the event and population silver table."""
    warehouse = Warehouse.in_scratch(spark)
    start_refresh_stream(
        warehouse, data_dir, EVENT_POPULATION.sources, [EVENT_POPULATION]
    ).awaitTermination()
    return warehouse.read(EVENT_POPULATION.name)


def run_stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the payloads and return hourly counts of ok, empty and malformed responses."""
    warehouse = Warehouse.in_scratch(spark)
    start_fetch_health_stream(
        warehouse, stream_payloads(spark, data_dir)
    ).awaitTermination()
    return warehouse.read(FETCH_HEALTH)
