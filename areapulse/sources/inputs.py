"""Readers for the input tables, with declared schemas.

A *data directory* stores each table as ``<name>.parquet``, either a file or a directory. The area
list and the payloads may instead be JSON Lines, as ``<name>.jsonl``. A warehouse root is also a
valid data directory, so reports can run against the live tables.
"""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from areapulse.descriptions import COLUMN_DESCRIPTIONS, TABLE_DESCRIPTIONS
from areapulse.feeds import AREA_COLUMN, FEEDS, BATCH_TIMESTAMP_COLUMN, Feed
from areapulse.session import map_in_parallel
from areapulse.sources.folders import Folder
from areapulse.sources.tables import Transaction
from areapulse.sources.warehouse import Warehouse

AREA_LIST = "area_list"
AREA_EDITS = "area_list_changes"
PAYLOADS = "area_payloads"


def text_schema(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


AREA_SCHEMA = text_schema(["area_id", "area_name"])

# batch_id may be a partition column. Spark puts those last, and column order must stay stable for a running stream.
PAYLOAD_SCHEMA = StructType(
    [
        StructField("fetch_id", LongType()),
        *text_schema(["area_id", "fetched_at", "body"]),
        StructField("batch_id", LongType()),
    ]
)


def locate_table(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Return a table's file or directory name within ``data_dir``, and its format."""
    for file_name, file_format in (
        (f"{name}.parquet", "parquet"),
        (f"{name}.jsonl", "json"),
    ):
        if Folder(spark, f"{data_dir}/{file_name}").exists():
            return file_name, file_format
    raise FileNotFoundError(f"{data_dir} has no table {name}")


def read_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the areas to collect, one row per area."""
    return _read(spark, data_dir, AREA_LIST, AREA_SCHEMA)


def read_area_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the area list change log, which lets ingestion resolve the list as of each batch timestamp."""
    return _read(
        spark, data_dir, AREA_EDITS, text_schema(["area_id", "changed_at", "action"])
    )


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed payloads, one row per source response."""
    return _read(spark, data_dir, PAYLOADS, PAYLOAD_SCHEMA)


def list_batches(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Return each ``batch_id`` with a hash of its file ``listing``, or None if not partitioned by batch.

    Opens no files. Call this before reading the payloads, so a file that lands in between changes the next listing.
    """
    path = f"{data_dir}/{locate_table(spark, data_dir, PAYLOADS)[0]}"
    if not Folder(spark, path).last_name("batch_id=*"):
        return None
    files_by_batch = spark.read.load(path, "binaryFile").groupBy(
        F.col("batch_id").cast("long").alias("batch_id")
    )
    return files_by_batch.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("listing")
    )


def read_bronze(
    spark: SparkSession, data_dir: str, feed: Feed, late_columns: bool = False
) -> DataFrame:
    """Read a bronze table's declared columns or, with ``late_columns``, every column in its files."""
    return _read(
        spark, data_dir, feed.table, None if late_columns else text_schema(feed.columns)
    )


def read_bronze_tables(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[Feed] = FEEDS,
    late_columns: bool = False,
) -> dict[Feed, DataFrame]:
    """Call ``read_bronze`` for several feeds, listing their files in parallel."""
    return map_in_parallel(
        spark, partial(read_bronze, spark, data_dir, late_columns=late_columns), feeds
    )


def create_bronze(txn: Transaction, feed: Feed) -> None:
    """Create a feed's table with its declared schema if it does not exist, and set its descriptions."""
    txn.create(feed.table, text_schema(feed.columns))
    txn.describe(feed.table, TABLE_DESCRIPTIONS[feed], COLUMN_DESCRIPTIONS)


def register_bronze_history(
    warehouse: Warehouse, data_dir: str, feeds: Iterable[Feed] = FEEDS
) -> None:
    """Bootstrap missing bronze tables from those in ``data_dir``, without copying the data."""
    with warehouse.change() as txn:
        missing_feeds = [feed for feed in feeds if feed.table not in txn.tables]
        for feed, df in read_bronze_tables(
            warehouse.spark, data_dir, missing_feeds, late_columns=True
        ).items():
            if missing_columns := {
                *feed.key,
                AREA_COLUMN,
                BATCH_TIMESTAMP_COLUMN,
            } - set(df.columns):
                raise ValueError(
                    f"{feed.table} in {data_dir} lacks the columns {sorted(missing_columns)}"
                )
            file_name, _ = locate_table(warehouse.spark, data_dir, feed.table)
            create_bronze(txn, feed)
            txn.adopt(feed.table, f"{data_dir}/{file_name}", text_schema(df.columns))


def _read(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None
) -> DataFrame:
    snapshot = Warehouse(spark, data_dir).snapshot()
    if name in snapshot.tables:
        return snapshot.read(name, schema and schema.names)
    file_name, file_format = locate_table(spark, data_dir, name)
    if schema is None:
        return spark.read.parquet(f"{data_dir}/{file_name}", mergeSchema=True)
    return spark.read.load(
        f"{data_dir}/{file_name}", file_format, schema, mode="FAILFAST"
    )
