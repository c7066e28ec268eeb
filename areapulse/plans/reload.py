"""Reprocess quarantined documents whose areas were added to the area list after the original load."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areapulse.feeds import AREA_COLUMN, FEEDS, BATCH_TIMESTAMP_COLUMN
from areapulse.operators.area_lists import flag_listed
from areapulse.operators.documents import UNLISTED, with_records
from areapulse.operators.layout import (
    repartition_scan,
    union_by_name,
    union_feed_tables,
)
from areapulse.operators.ledger import LOADED_BATCHES, Batches, loaded_tables_by_key
from areapulse.plans.ingest import (
    LINEAGE_COLUMNS,
    QUARANTINE,
    bronze_rows,
    load_documents,
    quarantine_rows,
)
from areapulse.session import cached, map_in_parallel
from areapulse.sources.inputs import read_area_edits, read_areas, read_payloads
from areapulse.sources.tables import Snapshot
from areapulse.sources.warehouse import Warehouse


def reload_quarantined(warehouse: Warehouse, areas: DataFrame) -> None:
    """Release and load the documents quarantined as ``unlisted`` whose areas are now listed.

    Records keep their original batch timestamp and are appended to the tables that already loaded that
    batch. Invalid content is quarantined again with its new reason. The quarantine and bronze tables
    are updated in one transaction, so repeating or restarting a reload is idempotent.
    """
    with warehouse.change() as txn:
        quarantine = txn.read(QUARANTINE)
        flagged = flag_listed(quarantine, areas)
        is_reloadable = F.col("listed") & (F.col("reason") == UNLISTED)
        reloadable = flagged.filter(is_reloadable).select(
            *LINEAGE_COLUMNS, F.col("content").alias("body")
        )
        loaded_tables = loaded_tables_by_key(
            txn.read(LOADED_BATCHES), "batch_id"
        ).withColumnRenamed("had", "tables")
        if not (
            batches := Batches(
                loaded_tables.join(reloadable.select("batch_id").distinct(), "batch_id")
            )
        ):
            return

        feeds = [feed for feed in FEEDS if feed.table in txn.tables]
        with cached(
            with_records(
                batches.attach(repartition_scan(reloadable, "fetch_id")), None, feeds
            )
        ) as parsed:
            new_quarantine = union_by_name(
                [
                    flagged.filter(~is_reloadable).select(*quarantine.columns),
                    quarantine_rows(parsed),
                ]
            )
            writes = [
                partial(txn.append, feed.table, bronze_rows(parsed, feed))
                for feed in feeds
            ]
            map_in_parallel(
                txn.spark,
                lambda write: write(),
                [*writes, partial(txn.replace, QUARANTINE, new_quarantine)],
            )


def counts_by_destination(before: Snapshot, after: Snapshot) -> DataFrame:
    """Count each snapshot's bronze rows by table and quarantined documents by status, per area and batch timestamp."""

    def read_destinations(snapshot: Snapshot) -> DataFrame:
        tables = {feed: snapshot.read(feed.table, feed.columns) for feed in FEEDS}
        quarantined = (
            snapshot.read(QUARANTINE)
            .filter(F.col("section").isNull())
            .select("reason", "area_id", BATCH_TIMESTAMP_COLUMN)
        )
        destinations = (
            union_feed_tables(
                tables, lambda feed: [AREA_COLUMN, BATCH_TIMESTAMP_COLUMN]
            )
            .union(quarantined)
            .toDF("place", AREA_COLUMN, BATCH_TIMESTAMP_COLUMN)
        )
        return destinations.withColumn("is_after", F.lit(snapshot is after))

    counts = F.count_if(~F.col("is_after")).alias("count_before"), F.count_if(
        "is_after"
    ).alias("count_after")
    return (
        union_by_name(map(read_destinations, (before, after)))
        .groupBy("place", AREA_COLUMN, BATCH_TIMESTAMP_COLUMN)
        .agg(*counts)
    )


def run_reload_quarantined_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load batches with their point-in-time area lists, reload, and return before and after counts by destination."""
    warehouse = Warehouse.in_scratch(spark)
    load_documents(
        warehouse, read_payloads(spark, data_dir), read_area_edits(spark, data_dir)
    )
    before = warehouse.snapshot()
    reload_quarantined(warehouse, read_areas(spark, data_dir))
    return counts_by_destination(before, warehouse.snapshot())
