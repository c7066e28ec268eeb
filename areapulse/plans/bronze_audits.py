"""Data quality audits of the bronze tables: columns, keys and rows dropped by deduplication."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from areapulse.feeds import (
    AREA_COLUMN,
    CHARGER,
    EVENT,
    FACILITY_FEEDS,
    POPULATION,
    ROAD,
    BATCH_TIMESTAMP_COLUMN,
    WEATHER,
    Feed,
)
from areapulse.functions.clock import HOUR
from areapulse.functions.values import quoted
from areapulse.operators.columns import count_populated_values
from areapulse.operators.dedup import HourlyPartitionPlan
from areapulse.operators.joins import join_group_summary
from areapulse.operators.layout import (
    TASK,
    TASK_BYTES,
    union_by_name,
    union_feed_tables,
)
from areapulse.sources.inputs import read_bronze_tables

# Columns listed in the source documentation for the silver tables.
DOCUMENTED_COLUMNS = {
    CHARGER: ("area_cd", "stat_id", "stat_usetime"),
    ROAD: ("area_cd", "avg_road_traffic_spd", "avg_road_traffic_time"),
    EVENT: ("area_cd", "event_nm", "event_period", "event_place"),
    POPULATION: ("area_cd", "area_congest_lvl", "area_ppltn_min", "area_ppltn_max"),
    WEATHER: ("area_cd", "temp", "wind_spd"),
}

# Placeholder strings that represent a missing value.
PLACEHOLDERS = ("", "-", "None", "nan")

# Maximum size of a plain TEXT column in a relational database.
TEXT_COLUMN_BYTES = 65_535

_DIGEST_LENGTH = 64


def documented_columns(
    tables: Mapping[Feed, DataFrame],
    expected_columns: Mapping[Feed, tuple[str, ...]] = DOCUMENTED_COLUMNS,
) -> DataFrame:
    """Classify each documented or actual column as ``ok``, ``missing`` or ``undocumented`` and count its nulls."""

    def check_columns(feed: Feed, df: DataFrame) -> DataFrame:
        actual_columns = [name.lower() for name in df.columns]
        missing_columns = [
            name for name in expected_columns[feed] if name not in actual_columns
        ]
        padded_df = df.toDF(*actual_columns).select(
            "*", *(F.lit(None).alias(name) for name in missing_columns)
        )
        is_missing = F.col("column_name").isin(missing_columns)
        is_documented = F.col("column_name").isin(*expected_columns[feed])
        return count_populated_values(padded_df).select(
            F.lit(feed.table).alias("table_name"),
            "column_name",
            F.when(is_missing, "missing")
            .when(is_documented, "ok")
            .otherwise("undocumented")
            .alias("status"),
            F.when(~is_missing, F.col("rows") - F.col("filled")).alias("null_count"),
        )

    return union_by_name(check_columns(feed, df) for feed, df in tables.items())


def column_profile(tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count each column's nulls, placeholders, distinct values and values too long for a TEXT column.

    Each table is scanned once and aggregated by column and value. Long values are compared by their
    SHA-256 digest to avoid shuffling the serialized lists, which account for most of the bytes.
    """
    value = F.col("value")
    size_bytes = F.col("bytes")
    row_count = F.col("rows")
    unpivoted_df = union_by_name(
        df.select(
            F.lit(feed.table).alias("table_name"),
            F.posexplode(F.array("*")).alias("position", "value"),
        )
        for feed, df in tables.items()
    ).withColumn("bytes", F.octet_length(value).cast("long"))
    value_or_digest = (
        F.when(size_bytes > _DIGEST_LENGTH, F.sha2(value, 256))
        .otherwise(value)
        .alias("value")
    )
    value_counts_df = unpivoted_df.groupBy(
        "table_name", "position", "bytes", value_or_digest
    ).agg(F.count("*").alias("rows"))
    profile_df = value_counts_df.groupBy("table_name", "position").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(value.isNull(), row_count)).alias("null_count"),
        F.sum(F.when(value.isin(*PLACEHOLDERS), row_count)).alias("placeholder_count"),
        F.count(value).alias("distinct_count"),
        F.max(size_bytes).alias("max_bytes"),
        F.sum(F.when(size_bytes > TEXT_COLUMN_BYTES, row_count)).alias(
            "oversize_count"
        ),
    )
    single_row_df = unpivoted_df.sparkSession.range(1, numPartitions=1)
    column_names_df = union_by_name(
        single_row_df.select(
            F.lit(feed.table).alias("table_name"), F.posexplode(F.lit(df.columns))
        )
        for feed, df in tables.items()
    ).toDF("table_name", "position", "column_name")
    count_columns = [name for name in profile_df.columns if name.endswith("_count")]
    return (
        column_names_df.join(profile_df, ["table_name", "position"], "left")
        .drop("position")
        .fillna(0, count_columns)
    )


def dedup_conflicts(
    tables: Mapping[Feed, DataFrame], task_bytes: int = TASK_BYTES // 3
) -> DataFrame:
    """Count the rows dropped by deduplication per table, area and reason.

    A row is dropped because it is ``later`` than the retained row or, at the same timestamp, because an
    ``other_area`` or the ``same_area`` also reported the key. Keys are sized first, then shuffled once into
    partitions of about ``task_bytes``; counting and sorting need three times that in memory. Only hours
    with a hot key are instead pre-aggregated before the shuffle and joined with their retained rows.
    """

    def select_columns(feed: Feed) -> list[Column | str]:
        return [
            BATCH_TIMESTAMP_COLUMN,
            AREA_COLUMN,
            *(F.col(name).alias(f"key_{index}") for index, name in enumerate(feed.key)),
        ]

    keys_df = union_feed_tables(tables, select_columns)
    key_columns = [name for name in keys_df.columns if name.startswith("key_")]
    partition_plan = HourlyPartitionPlan(
        keys_df, [*key_columns, "table_name"], task_bytes
    )
    group_columns = [*key_columns, "table_name", quoted(HOUR)]
    first_row = F.min(F.struct(BATCH_TIMESTAMP_COLUMN, AREA_COLUMN))
    row_count = F.count("*").alias("rows")

    counts_df = (
        partition_plan.gather(partition_plan.even)
        .groupBy(*group_columns, quoted(TASK), BATCH_TIMESTAMP_COLUMN, AREA_COLUMN)
        .agg(row_count)
    )
    counts_df = counts_df.withColumn(
        "kept", first_row.over(Window.partitionBy(*group_columns, quoted(TASK)))
    )
    if partition_plan.crowded is not None:
        skewed_df = (
            partition_plan.crowded.groupBy(
                *group_columns, BATCH_TIMESTAMP_COLUMN, AREA_COLUMN
            )
            .agg(row_count)
            .withColumnRenamed(HOUR, "hour")
        )
        join_keys = [*key_columns, "table_name", "hour"]
        counts_df = union_by_name(
            [
                counts_df,
                join_group_summary(
                    skewed_df,
                    skewed_df.groupBy(*join_keys).agg(first_row.alias("kept")),
                    join_keys,
                ),
            ]
        )
    reason = (
        F.when(
            F.col(BATCH_TIMESTAMP_COLUMN) != F.col("kept")[BATCH_TIMESTAMP_COLUMN],
            "later",
        )
        .when(F.col(AREA_COLUMN).eqNullSafe(F.col("kept")[AREA_COLUMN]), "same_area")
        .otherwise("other_area")
    )
    dropped_count = F.col("rows") - (reason == "same_area").cast("int")
    return (
        counts_df.groupBy("table_name", AREA_COLUMN, reason.alias("reason"))
        .agg(F.sum(dropped_count).alias("dropped_rows"))
        .where(F.col("dropped_rows") > 0)
    )


@F.pandas_udf(StringType())
def _normalize_nfc(text: pd.Series) -> pd.Series:
    """Normalize text to Unicode NFC, for which Spark has no built-in function."""
    return text.str.normalize("NFC")


def key_spelling_variants(tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Find keys that deduplication misses because they differ only in Unicode form, surrounding spaces or ASCII case.

    Rows are aggregated by spelling first, so the pandas UDF processes each spelling once.
    """
    keys_df = union_feed_tables(
        tables, lambda feed: [F.col(feed.key[0]).alias("spelling")]
    )
    spelling_counts_df = (
        keys_df.where(F.col("spelling").isNotNull())
        .groupBy("table_name", "spelling")
        .count()
    )
    normalized_key = F.translate(
        F.trim(_normalize_nfc("spelling")), ascii_uppercase, ascii_lowercase
    )
    return (
        spelling_counts_df.withColumn("folded_key", normalized_key)
        .groupBy("table_name", "folded_key")
        .agg(
            F.count("*").alias("spellings"),
            F.sum("count").alias("row_count"),
            F.min(F.struct(-F.col("count"), "spelling"))["spelling"].alias(
                "main_spelling"
            ),
        )
        .where(F.col("spellings") > 1)
    )


def run_documented_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the documented and actual columns of the silver tables' sources."""
    return documented_columns(
        read_bronze_tables(spark, data_dir, list(DOCUMENTED_COLUMNS), late_columns=True)
    )


def run_bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, placeholders, distinct values and value sizes of every bronze column."""
    return column_profile(read_bronze_tables(spark, data_dir, late_columns=True))


def run_dedup_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows deduplication drops per table, area and reason."""
    return dedup_conflicts(read_bronze_tables(spark, data_dir))


def run_key_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event and facility keys with spelling variants that deduplication misses."""
    return key_spelling_variants(
        read_bronze_tables(spark, data_dir, [EVENT, *FACILITY_FEEDS])
    )
