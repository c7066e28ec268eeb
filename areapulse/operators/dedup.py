"""Deduplicate rows by natural key and clock hour.

The row with the earliest batch timestamp is kept. Ties are broken by comparing the columns left to
right, ascending with nulls first, so the result never depends on row order. The row is selected with
``min`` over a struct. Unlike a window, this supports partial aggregation before the shuffle, so a key
with millions of duplicates shuffles one row per task. Rows that are already repartitioned are only
sorted and ranked.
"""

from collections.abc import Mapping, Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from areapulse.feeds import AREA_COLUMN, BATCH_TIMESTAMP_COLUMN, Feed
from areapulse.functions.clock import (
    HOUR,
    batch_epoch_hour_or_invalid,
    batch_epoch_hour,
    with_epoch_hour,
)
from areapulse.functions.values import is_known_key, quoted
from areapulse.operators.layout import (
    TASK,
    TASK_BYTES,
    gather,
    estimate_row_bytes,
    union_by_name,
)

# Number of hash buckets per hour used to detect skew. An oversized bucket indicates a hot key.
_SALT_BUCKETS = 64

_RANK_COLUMN = "dedup.rank"
_HOUR_LOOKUP_SCHEMA = pa.schema(
    [("known.stamp", pa.string()), ("known.hour", pa.int32())]
)


class HourlyPartitionPlan:
    """Plan size-bounded partitions from hourly size estimates, with few hours each and no key split within an hour.

    ``crowded`` holds the rows of skewed hours, where a single key may exceed the target partition size,
    or is None. These must be pre-aggregated before repartitioning. ``even`` holds all other rows.
    Both include the ``HOUR`` column.
    """

    def __init__(self, df: DataFrame, key: Sequence[str], task_bytes: int = TASK_BYTES):
        self._hash = F.xxhash64(*key)
        self._task_bytes = task_bytes
        buckets = df.groupBy(
            BATCH_TIMESTAMP_COLUMN,
            F.pmod(self._hash, F.lit(_SALT_BUCKETS)).alias("lane"),
        )
        buckets = buckets.agg(F.sum(estimate_row_bytes(df.columns)).alias("bytes"))
        dominant_ts = F.max_by(BATCH_TIMESTAMP_COLUMN, "bytes").alias(
            BATCH_TIMESTAMP_COLUMN
        )
        buckets = buckets.groupBy(
            batch_epoch_hour_or_invalid().alias("hour"), "lane"
        ).agg(F.sum("bytes").alias("bytes"), dominant_ts)
        hourly_stats = (
            buckets.groupBy("hour")
            .agg(F.sum("bytes"), F.max("bytes"), dominant_ts)
            .collect()
        )
        self._sizes = [
            (hour, size, ceil(size / task_bytes)) for hour, size, *_ in hourly_stats
        ]

        self.even = _with_hours(df, {ts: hour for hour, *_, ts in hourly_stats})
        self.crowded = None
        if skewed_hours := [
            hour
            for hour, size, max_bucket_size, _ in hourly_stats
            if max_bucket_size - size / _SALT_BUCKETS > task_bytes
        ]:
            is_skewed = F.col(quoted(HOUR)).isin(skewed_hours)
            self.even, self.crowded = self.even.filter(~is_skewed), self.even.filter(
                is_skewed
            )

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition a subset of the planned rows so that rows with the same key and hour share a ``TASK``."""
        return gather(df, HOUR, self._sizes, self._hash, self._task_bytes)


def _with_hours(
    df: DataFrame, hour_by_timestamp: Mapping[str | None, int]
) -> DataFrame:
    """Add ``HOUR``. Rows in a batch share a timestamp, so use a lookup and parse only the unmatched timestamps."""
    timestamp, hour = (F.col(quoted(name)) for name in _HOUR_LOOKUP_SCHEMA.names)
    lookup_df = df.sparkSession.createDataFrame(
        pa.table(
            [list(hour_by_timestamp), list(hour_by_timestamp.values())],
            schema=_HOUR_LOOKUP_SCHEMA,
        )
    )
    joined_df = df.join(
        F.broadcast(lookup_df), F.col(BATCH_TIMESTAMP_COLUMN) == timestamp, "left"
    )
    return joined_df.withColumn(
        HOUR, F.coalesce(hour, batch_epoch_hour_or_invalid())
    ).drop(*_HOUR_LOOKUP_SCHEMA.names)


def dedup_sort_key(
    columns: Sequence[str], key: Sequence[str], output_columns: Sequence[str]
) -> Column:
    """Build a struct that orders the rows of a key by batch timestamp, then by ``columns``.

    Columns after the last output column could only break ties between rows with identical output.
    They are pruned, which keeps the large list columns out of most scans.
    """
    sort_columns = columns[: max(map(columns.index, output_columns), default=-1) + 1]
    return F.struct(
        BATCH_TIMESTAMP_COLUMN,
        *(
            quoted(name)
            for name in sort_columns
            if name != BATCH_TIMESTAMP_COLUMN and name not in key
        ),
    )


def first_row_per_group(
    grouped: GroupedData,
    columns: Sequence[str],
    key: Sequence[str],
    output_columns: Sequence[str],
) -> DataFrame:
    """Return the grouping columns and the fields of each group's minimum ``dedup_sort_key``."""
    first_df = grouped.agg(
        F.min(dedup_sort_key(columns, key, output_columns)).alias("_first")
    )
    return first_df.select(*map(quoted, first_df.columns[:-1]), "_first.*")


def deduplicate_hourly(
    df: DataFrame, key: Sequence[str], output_columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the first row per key and clock hour, selecting ``output_columns`` (all by default).

    Keys are compared exactly, and nulls compare equal. Rows with invalid timestamps form one extra group per key.
    """
    output_columns = output_columns or df.columns
    grouped = df.groupBy(batch_epoch_hour().alias(HOUR), *key)
    return first_row_per_group(grouped, df.columns, key, output_columns).select(
        *map(quoted, output_columns)
    )


def first_rows_by_hour(
    df: DataFrame, key: Sequence[str], task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Return the rows of ``deduplicate_hourly`` with ``HOUR``, each hour in as few partitions as its size allows.

    A single shuffle serves both deduplication and the hour-partitioned write. Only hours with a
    hot key are pre-aggregated in an extra shuffle. ``task_bytes`` affects performance, not results.
    """
    plan = HourlyPartitionPlan(df, key, task_bytes)
    candidates_df = plan.even
    if plan.crowded is not None:
        candidates_df = union_by_name(
            [
                candidates_df,
                deduplicate_hourly(plan.crowded.drop(HOUR), key).withColumn(
                    HOUR, batch_epoch_hour_or_invalid()
                ),
            ]
        )
    tiebreakers = (
        quoted(name)
        for name in df.columns
        if name != BATCH_TIMESTAMP_COLUMN and name not in key
    )
    window = Window.partitionBy(quoted(HOUR), quoted(TASK), *key).orderBy(
        BATCH_TIMESTAMP_COLUMN, *tiebreakers
    )
    ranked_df = plan.gather(candidates_df).withColumn(
        _RANK_COLUMN, F.row_number().over(window)
    )
    return ranked_df.filter(F.col(quoted(_RANK_COLUMN)) == 1).select(
        *map(quoted, [*df.columns, HOUR])
    )


def collect_distinct_hours(df: DataFrame) -> list[int]:
    """Collect the distinct epoch hours. The result size depends on the time range, not the row count."""
    return [
        hour
        for (hour,) in df.select(batch_epoch_hour_or_invalid()).distinct().collect()
    ]


def get_hourly_readings(df: DataFrame, feed: Feed, *output_columns: str) -> DataFrame:
    """Return deduplicated report input: the key, epoch ``hour``, batch timestamp and ``output_columns``.

    Rows without a known key or a valid timestamp are dropped. The result has at most one row per
    key and hour, regardless of duplicates in the input, so windows partitioned by key are bounded
    by the length of the history and cannot be skewed.
    """
    has_key = (
        F.col(AREA_COLUMN).isNotNull()
        if feed.key == (AREA_COLUMN,)
        else is_known_key(feed.key[0])
    )
    grouped = with_epoch_hour(df.filter(has_key)).groupBy("hour", *feed.key)
    return first_row_per_group(grouped, feed.columns, feed.key, output_columns).select(
        "hour", *feed.key, BATCH_TIMESTAMP_COLUMN, *output_columns
    )


def combine_feeds_by_area_hour(
    readings: Mapping[str, tuple[DataFrame, Feed, Sequence[str]]],
) -> DataFrame:
    """Combine area-level feeds into one row per ``area_cd`` and ``hour`` present in any of them.

    ``readings`` maps a name to a table, its feed and the output columns. Each name becomes a struct
    with that table's first row of the hour, or null. A single shuffle deduplicates and aligns the feeds.
    """
    feed_dfs = [
        with_epoch_hour(df.filter(F.col(AREA_COLUMN).isNotNull())).select(
            AREA_COLUMN,
            "hour",
            dedup_sort_key(feed.columns, feed.key, output_columns).alias(name),
        )
        for name, (df, feed, output_columns) in readings.items()
    ]
    return (
        union_by_name(feed_dfs)
        .groupBy("hour", AREA_COLUMN)
        .agg(*(F.min(name).alias(name) for name in readings))
    )
