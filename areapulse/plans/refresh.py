"""The hourly job: load new documents, deduplicate the bronze tables, rebuild the silver tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from areapulse.feeds import FEEDS, Feed
from areapulse.plans.dedup import deduplicate, hourly_row_counts
from areapulse.plans.ingest import load_documents
from areapulse.plans.silver import MODELS, Model, all_model_rows, refresh_silver
from areapulse.sources.inputs import (
    register_bronze_history,
    list_batches,
    read_areas,
    read_payloads,
)
from areapulse.sources.warehouse import Warehouse


def hourly_refresh(
    warehouse: Warehouse,
    payloads: DataFrame,
    areas: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
    models: Sequence[Model] = MODELS,
    keep_late_columns: bool = False,
    listings: DataFrame | None = None,
) -> None:
    """Bring the warehouse up to date with the landed documents.

    Each of the three steps is a single warehouse transaction and processes only pending work.
    Rerunning after a failure at any point completes the job without losing or duplicating rows.
    The raw rows appended by this run are deleted as soon as the deduplicated rows are committed.
    """
    with warehouse.without_leftovers():
        load_documents(warehouse, payloads, areas, feeds, listings)
        deduplicate(warehouse, feeds, keep_late_columns)
    refresh_silver(warehouse, models)


def run_hourly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly job on top of the existing bronze history and return the rows of all silver tables."""
    warehouse = Warehouse.in_scratch(spark)
    register_bronze_history(warehouse, data_dir)
    listings = list_batches(spark, data_dir)
    hourly_refresh(
        warehouse,
        read_payloads(spark, data_dir),
        read_areas(spark, data_dir),
        listings=listings,
    )
    return all_model_rows(warehouse.snapshot())


def run_load_and_dedup_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly job without silver and return existing, loaded and retained row counts per table and hour."""
    warehouse = Warehouse.in_scratch(spark)
    register_bronze_history(warehouse, data_dir)
    before = warehouse.snapshot()
    load_documents(
        warehouse, read_payloads(spark, data_dir), read_areas(spark, data_dir)
    )
    loaded = warehouse.snapshot().appended_since(before)
    deduplicate(warehouse)
    return hourly_row_counts(
        {
            "rows_before": before,
            "rows_loaded": loaded,
            "rows_kept": warehouse.snapshot(),
        }
    )
