"""Partition layout helpers: unions, scan parallelism, size-based repartitioning and size-checked broadcasts."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areapulse.feeds import Feed
from areapulse.functions.values import quoted

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

# Target uncompressed size of the data sorted by one task.
TASK_BYTES = 128 << 20

# Partition ID column added by ``gather``.
TASK = "layout.task"

# Prevents a small input on a large cluster from being split into thousands of tasks and files.
_MAX_BUCKETS_PER_TASK = 16

_BYTES_PER_FIELD = 16
_TASK_ASSIGNMENT_SCHEMA = pa.schema(
    [(f"layout.{name}", pa.int64()) for name in ("group", "first", "pieces")]
)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_feed_tables(
    tables: Mapping[Feed, DataFrame], columns: Callable[[Feed], list[Column | str]]
) -> DataFrame:
    """Union the selected ``columns`` of each feed table, tagged with ``table_name``, into a single query plan."""
    return union_by_name(
        df.select(F.lit(feed.table).alias("table_name"), *columns(feed))
        for feed, df in tables.items()
    )


def repartition_scan(df: DataFrame, *partition_columns: Column | str) -> DataFrame:
    """Repartition a scan that is expensive to parse so that it uses idle cores.

    JSON text compresses so well that one Parquet row group, which cannot be split, may take minutes
    to process. A scan with more partitions than cores is returned unchanged. Otherwise its
    non-empty partitions are counted, which does not read the JSON text.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > parallelism:
        return df
    num_non_empty = len(df.select(F.spark_partition_id()).distinct().take(parallelism))
    return (
        df.repartition(
            min(parallelism, num_non_empty * _MAX_BUCKETS_PER_TASK), *partition_columns
        )
        if 0 < 2 * num_non_empty <= parallelism
        else df
    )


def text_bytes(columns: Sequence[str]) -> Column:
    """Sum the UTF-8 byte lengths of ``columns`` per row, using a balanced expression tree to support wide schemas."""
    if len(columns) > 1:
        return text_bytes(columns[::2]) + text_bytes(columns[1::2])
    return F.expr(f"coalesce(octet_length(CAST({quoted(columns[0])} AS STRING)), 0L)")


def estimate_row_bytes(columns: Sequence[str]) -> Column:
    """Estimate the in-memory size of ``columns`` for each row, in bytes."""
    return text_bytes(columns) + _BYTES_PER_FIELD * len(columns)


def gather(
    df: DataFrame,
    group_column: str,
    group_sizes: Iterable[tuple[int, int, int]],
    hash_expr: Column,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Repartition ``df`` by data size and add the partition ID as ``TASK``.

    ``group_sizes`` lists each integer in ``group_column``, such as an hour, with its size in bytes and its
    number of splits by ``hash_expr``. Each split is a partition; unsplit groups are bin-packed up to
    ``task_bytes``. AQE cannot do this: it sees compressed sizes, and text may be many times larger
    during a sort. A later grouping that includes ``TASK`` needs no further shuffle.
    """
    spark, group_sizes = df.sparkSession, sorted(group_sizes)
    target_bytes = min(
        task_bytes,
        sum(size for _, size, _ in group_sizes) / spark.sparkContext.defaultParallelism,
    )
    assignments = []
    num_partitions = 0
    remaining_bytes = -1
    for group_id, size, num_splits in group_sizes:
        if num_splits > 1 or size > remaining_bytes:
            num_partitions = num_partitions + num_splits
            remaining_bytes = target_bytes if num_splits == 1 else -1
        remaining_bytes -= size
        assignments.append(
            dict(
                zip(
                    _TASK_ASSIGNMENT_SCHEMA.names,
                    (group_id, num_partitions - num_splits, num_splits),
                    strict=True,
                )
            )
        )

    group_id, first_partition, num_splits = (
        F.col(quoted(name)) for name in _TASK_ASSIGNMENT_SCHEMA.names
    )
    assignments = F.broadcast(
        spark.createDataFrame(
            pa.Table.from_pylist(assignments, _TASK_ASSIGNMENT_SCHEMA)
        )
    )
    assigned_df = df.join(assignments, F.col(quoted(group_column)) == group_id, "left")
    assigned_df = assigned_df.withColumn(
        TASK,
        (
            first_partition
            + F.when(num_splits > 1, F.pmod(hash_expr, num_splits)).otherwise(0)
        ).cast("int"),
    )
    return assigned_df.drop(*_TASK_ASSIGNMENT_SCHEMA.names).repartitionById(
        max(num_partitions, 1), quoted(TASK)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df``, serialized as JSON, fits within the broadcast limit."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits within the limit; otherwise fall back to a shuffle join.

    AQE also detects small join sides, but only after the large side's shuffle has started.
    """
    return F.broadcast(df) if fits_broadcast(df) else df
