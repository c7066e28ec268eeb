"""Size-balanced sharding using longest-processing-time (LPT) scheduling (Graham, 1969).

Groups of rows that must be co-located are processed in descending size order, and a min-heap assigns
each to the least-loaded shard. Groups are hashed into buckets that are scheduled in parallel, each
with its own heap. The few groups too large to balance within a bucket are assigned first, and every
bucket starts from its share of the resulting shard loads.
"""

import heapq
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areapulse.llm.frames import unique_column_names, with_row_number
from areapulse.llm.tasks import prepare_workers
from areapulse.operators.joins import join_group_summary
from areapulse.sources.scratch import materialize


def assign_shards(
    df: DataFrame,
    shard_count: int,
    group: str,
    size: str = "size",
    order: Sequence[str] = ("doc_id",),
    groups_per_heap: int = 20_000,
) -> DataFrame:
    """Add ``shard``, which is the same for all rows in a ``group``, and ``slot``, the 0-based row number per shard.

    Shards have roughly equal total ``size``, unless a single group exceeds the average shard size.
    Slots are ordered by a hash of the ``order`` columns, so each shard is shuffled deterministically.
    At most ``groups_per_heap`` groups are preassigned, and a bucket holds up to about twice that many.

    Null is treated as a regular group, and a null size counts as 0. Ties on size are broken by a hash of
    the group. Duplicate rows get separate slots. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if shard_count < 1:
        raise ValueError("shard_count must be at least 1")
    spark, (key_col,) = df.sparkSession, unique_column_names(df, "key")
    prepare_workers(spark)
    df = df.withColumn(key_col, F.xxhash64(group))
    group_size = F.coalesce(F.sum(size).cast("long"), F.lit(0))
    groups = materialize(
        df.groupBy(F.col(key_col).alias("key")).agg(group_size.alias("size"))
    )

    group_count, total_size = groups.agg(
        F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
    ).first()
    num_buckets = max(1, group_count // groups_per_heap)
    is_large = F.col("size") > total_size / (4 * num_buckets * shard_count)
    large_groups = (
        groups.filter(is_large)
        .orderBy(F.desc("size"), "key")
        .limit(groups_per_heap)
        .toArrow()
    )
    shards, loads = assign_least_loaded(
        large_groups["size"].to_pylist(), [0] * shard_count
    )
    assignments = spark.createDataFrame(_build_assignment_table(large_groups, shards))

    def schedule_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([("size", "descending"), ("key", "ascending")])
        initial_loads = [load / num_buckets for load in loads]
        return _build_assignment_table(
            bucket,
            assign_least_loaded(
                bucket["size"].to_pylist(), initial_loads, bucket["lane"][0].as_py()
            )[0],
        )

    unassigned = groups.join(F.broadcast(assignments), "key", "left_anti").withColumn(
        "lane", F.pmod("key", F.lit(num_buckets))
    )
    assignments = assignments.union(
        unassigned.groupBy("lane").applyInArrow(schedule_bucket, "key long, shard int")
    )
    sharded = join_group_summary(
        df.drop("shard", "slot"),
        materialize(assignments.toDF(key_col, "shard")),
        [key_col],
    ).drop(key_col)
    return with_row_number(sharded, "shard", order, "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` as Parquet, partitioned by shard and sorted by slot."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def assign_least_loaded(
    sizes: Iterable[int], loads: Sequence[float], start_shard: int = 0
) -> tuple[list[int], list[float]]:
    """Assign each size, in order, to the least-loaded shard and return the assignments and final loads.

    Ties are broken in cyclic shard order, beginning at ``start_shard``.
    """
    loads, shards = list(loads), []
    heap = [
        (load, (shard - start_shard) % len(loads), shard)
        for shard, load in enumerate(loads)
    ]
    heapq.heapify(heap)
    for size in sizes:
        _, tiebreaker, shard = heap[0]
        loads[shard] += size
        shards.append(shard)
        heapq.heapreplace(heap, (loads[shard], tiebreaker, shard))
    return shards, loads


def _build_assignment_table(groups: pa.Table, shards: list[int]) -> pa.Table:
    return pa.table(
        {"key": groups["key"].to_numpy(), "shard": pa.array(shards, pa.int32())}
    )
