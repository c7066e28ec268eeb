"""Warehouse maintenance: table compaction, data retention and schema documentation."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areapulse.feeds import FEEDS, BATCH_TIMESTAMP_COLUMN
from areapulse.functions.clock import (
    INVALID_HOUR,
    epoch_hour_to_date,
    batch_epoch_hour_or_invalid,
    batch_epoch_hour,
)
from areapulse.functions.values import quoted
from areapulse.operators.layout import (
    TASK,
    TASK_BYTES,
    gather,
    estimate_row_bytes,
    union_by_name,
    text_bytes,
)
from areapulse.plans.dedup import hourly_row_counts
from areapulse.session import map_in_parallel
from areapulse.sources.inputs import register_bronze_history
from areapulse.sources.tables import Transaction, Snapshot, Table, partition_value
from areapulse.sources.warehouse import Warehouse

_DAY = "snap.day"
_RETENTION_DAYS = 3

# Each file is sorted and written by a single task.
_TEXT_BYTES_PER_FILE = TASK_BYTES


def compact(
    warehouse: Warehouse, text_bytes_per_file: int = _TEXT_BYTES_PER_FILE
) -> None:
    """Compact appended rows into a few files per day in every table with a batch timestamp.

    Each load adds a directory per table, and readers must list and open all of them. Days with no
    new rows are not rewritten, so a second run is a no-op. Deduplicated rows already have few files
    per hour and are skipped. A day's file count never increases. All rows, duplicates and columns
    are preserved, and all tables are committed atomically.
    """
    with warehouse.change() as change:
        timestamped_tables = [
            name
            for name, table in change.tables.items()
            if BATCH_TIMESTAMP_COLUMN in table.schema.names
        ]
        map_in_parallel(
            warehouse.spark,
            partial(_compact_table, change, text_bytes_per_file),
            timestamped_tables,
        )


def expire(warehouse: Warehouse, cutoff_date: date) -> None:
    """Atomically remove rows with a batch timestamp before ``cutoff_date`` from all bronze tables.

    Rows with invalid timestamps are retained. Dropping deduplicated hourly partitions and compacted
    daily partitions is metadata-only. If the other appends contain expired rows, they are compacted
    without those rows. No files are deleted; ``unused_paths`` lists the unreferenced ones. The ledger
    is preserved, so expired batches are not reloaded.
    """
    with warehouse.change() as change:
        table_names = [feed.table for feed in FEEDS if feed.table in change.tables]
        map_in_parallel(
            warehouse.spark,
            partial(_expire_table, change, (cutoff_date - date(1970, 1, 1)).days),
            table_names,
        )


def run_expire_bronze_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retain only the last three calendar days in all nine tables and return hourly row counts before and after."""
    warehouse = Warehouse.in_scratch(spark)
    register_bronze_history(warehouse, data_dir)
    snapshot_before = warehouse.snapshot()
    batch_timestamps = union_by_name(
        snapshot_before.read(feed.table, [BATCH_TIMESTAMP_COLUMN]) for feed in FEEDS
    ).distinct()
    if cutoff_date := batch_timestamps.agg(
        epoch_hour_to_date(F.max(batch_epoch_hour())) - (_RETENTION_DAYS - 1)
    ).first()[0]:
        expire(warehouse, cutoff_date)
    return hourly_row_counts(
        {"rows_before": snapshot_before, "rows_after": warehouse.snapshot()}
    )


def _expire_table(change: Transaction, first_day: int, name: str) -> None:
    table = change.table(name)
    compacted_paths, uncompacted_paths = _split_paths_by_compaction(table)
    day_by_path = {path: hour // 24 for hour, path in table.hours.items()}
    day_by_path |= {path: partition_value(path) for path in compacted_paths}
    change.drop_parts(
        name,
        {
            path
            for path, day in day_by_path.items()
            if INVALID_HOUR // 24 < day < first_day
        },
    )

    is_expired = F.coalesce(batch_epoch_hour() < 24 * first_day, F.lit(False))
    if (
        uncompacted_paths
        and not change.read_stored(name, uncompacted_paths).filter(is_expired).isEmpty()
    ):
        _compact_table(change, _TEXT_BYTES_PER_FILE, name, without=is_expired)


def _split_paths_by_compaction(table: Table) -> tuple[list[str], list[str]]:
    """Split the unmerged paths into compacted daily partitions and uncompacted paths."""
    compacted_paths = [path for path in table.folders if f"/{_DAY}=" in path]
    return compacted_paths, [
        path for path in table.unmerged if path not in compacted_paths
    ]


def _compact_table(
    change: Transaction,
    text_bytes_per_file: int,
    name: str,
    without: Column | None = None,
) -> None:
    compacted_paths, uncompacted_paths = _split_paths_by_compaction(change.table(name))
    epoch_day = F.floor(batch_epoch_hour_or_invalid() / 24)
    if not uncompacted_paths:
        return
    affected_days = (
        change.read_stored(name, uncompacted_paths)
        .agg(F.collect_set(epoch_day))
        .first()[0]
        if compacted_paths
        else []
    )
    paths_to_rewrite = [
        *uncompacted_paths,
        *(path for path in compacted_paths if partition_value(path) in affected_days),
    ]
    df = change.read_stored(name, paths_to_rewrite)
    if without is not None:
        df = df.filter(~without)

    columns = df.columns
    df_with_day = df.withColumn(_DAY, epoch_day)
    num_files = F.greatest(F.ceil(F.sum("text") / text_bytes_per_file), F.lit(1))
    if without is None:
        # Cap the file count only for compaction. Expiry may need to split a full history stored in a few files.
        num_files = F.least(num_files, F.count_distinct("file"))
    size_columns = (
        text_bytes(columns).alias("text"),
        estimate_row_bytes(columns).alias("bytes"),
        F.input_file_name().alias("file"),
    )
    sizes = df.select(BATCH_TIMESTAMP_COLUMN, *size_columns).groupBy(
        BATCH_TIMESTAMP_COLUMN, "file"
    )
    sizes = sizes.agg(F.sum("text").alias("text"), F.sum("bytes").alias("bytes"))
    sizes = sizes.groupBy(epoch_day).agg(F.sum("bytes"), num_files).collect()

    row_hash = F.xxhash64(*(F.col(quoted(column)).cast("string") for column in columns))
    change.append_parts(
        name,
        gather(df_with_day, _DAY, sizes, row_hash).drop(TASK),
        _DAY,
        set(paths_to_rewrite),
    )


def describe(snapshot: Snapshot) -> str:
    """Render the snapshot's tables with their columns, types and descriptions as Markdown."""
    lines = [f"# Version {snapshot.version} of {snapshot.root}"]
    for name, table in sorted(snapshot.tables.items()):
        lines += [
            "",
            f"## {name}",
            *(["", table.description] if table.description else []),
        ]
        lines += ["", "| column | type | description |", "| --- | --- | --- |"]
        lines += [
            f"| {column.name} | {column.dataType.simpleString()} | {column.metadata.get('comment', '')} |"
            for column in table.schema
        ]
    return "\n".join(lines)
