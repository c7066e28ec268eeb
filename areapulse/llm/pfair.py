"""Compute a proportionate-fair (Pfair) schedule of any length, in parallel over slot ranges.

Based on Baruah, Cohen, Plaxton and Varvel, "Proportionate progress" (Algorithmica, 1996). Block ``j``
of a source with weight ``w`` is released at slot ``floor(j / w)`` and is due before slot
``ceil((j + 1) / w)``. Each slot is assigned the released block with the earliest deadline. After any
``t`` slots, each source's count of served blocks differs from ``w * t`` by less than one.

A range can be scheduled without waiting for the previous one. At its start, only each source's latest
block can be pending, and the *backlog* (the number of pending blocks) depends only on the weights.
Blocks with the latest deadlines wait longest, so a block is still pending if and only if, at every
slot since its release, the backlog was large enough to include it and the lower-priority pending
blocks. The first pass computes these minimum backlogs, a window function propagates them across the
ranges spanned by a low-weight source's block, and the second pass assigns the slots. The result is
identical to a sequential run.
"""

import heapq
from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areapulse.llm.frames import num_partitions_for
from areapulse.llm.tasks import prepare_workers


def build_schedule(
    spark: SparkSession, shares: Sequence[int], num_slots: int, slots_per_task: int
) -> DataFrame:
    """Return the ``source`` (an index into ``shares``) and ``block`` for each ``position`` below ``num_slots``."""
    prepare_workers(spark)

    def compute_backlogs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start in (start for batch in batches for start in batch["id"].to_pylist()):
            backlog_minima = (
                min_backlogs(shares, range(start - slots_per_task, start))
                if start
                else [0] * len(shares)
            )
            columns = (
                [start] * len(shares),
                np.arange(len(shares)),
                count_released_before(shares, start),
                backlog_minima,
            )
            yield pa.record_batch(
                list(columns), names=["start", "source", "released", "least"]
            )

    def schedule_range(source_backlogs: pa.Table) -> pa.Table:
        start = source_backlogs["start"][0].as_py()
        served = count_served_before(
            shares, start, source_backlogs.sort_by("source")["least"].to_pylist()
        )
        slots = range(start, min(start + slots_per_task, num_slots))
        sources, blocks = zip(
            *earliest_deadline_first(shares, slots, served), strict=True
        )
        return pa.table(
            {
                "position": np.arange(slots.start, slots.stop),
                "source": sources,
                "block": blocks,
            }
        )

    num_tasks = num_partitions_for(num_slots, slots_per_task)
    starts = spark.range(0, num_slots, slots_per_task, num_tasks)
    backlogs = starts.mapInArrow(
        compute_backlogs, "start long, source long, released long, least long"
    )
    release_window = Window.partitionBy("source", "released").orderBy("start")
    backlogs = backlogs.withColumn("least", F.min("least").over(release_window))

    # These few rows are expensive to process, so repartition explicitly to stop AQE from coalescing by size.
    slot_ranges = backlogs.repartition(num_tasks, "start").groupBy("start")
    return slot_ranges.applyInArrow(
        schedule_range, "position long, source long, block long"
    )


def count_released_before(shares: Sequence[int], slot: int) -> list[int]:
    """Return the number of blocks released before ``slot`` for each source."""
    period = sum(shares)
    return [-(-slot * share // period) for share in shares]


def min_backlogs(shares: Sequence[int], slots: range) -> list[int]:
    """Return, for each source, the minimum end-of-slot backlog within ``slots`` since its latest release."""
    period = sum(shares)
    first_blocks = count_released_before(shares, slots.start)
    end_blocks = count_released_before(shares, slots.stop)
    release_offsets = [
        block * period // share - slots.start
        for share, first, end in zip(shares, first_blocks, end_blocks, strict=True)
        for block in range(first, end)
    ]
    arrivals = np.bincount(np.array(release_offsets, np.int64), minlength=len(slots))
    backlogs = sum(first_blocks) - slots.start + np.cumsum(arrivals - 1)
    suffix_minima = np.minimum.accumulate(backlogs[::-1])[::-1]
    latest_releases = (
        (end - 1) * period // share
        for share, end in zip(shares, end_blocks, strict=True)
    )
    return [
        int(suffix_minima[max(release - slots.start, 0)]) for release in latest_releases
    ]


def count_served_before(
    shares: Sequence[int], slot: int, backlog_minima: Sequence[int]
) -> list[int]:
    """Count each source's blocks served before ``slot``, given the minimum backlog since its latest release."""
    period = sum(shares)
    served = count_released_before(shares, slot)
    deadlines = [
        (num_partitions_for(served[source] * period, share), source)
        for source, share in enumerate(shares)
    ]
    free_positions = list(range(1, len(shares) + 1))
    for _, source in sorted(deadlines, reverse=True):
        if num_eligible := bisect_right(free_positions, backlog_minima[source]):
            del free_positions[num_eligible - 1]
            served[source] -= 1
    return served


def earliest_deadline_first(
    shares: Sequence[int], slots: range, served: Sequence[int]
) -> Iterator[tuple[int, int]]:
    """Yield ``(source, block)`` for each slot, resuming from the ``served`` counts. Ties go to the lower source."""
    period, ready = sum(shares), []
    unreleased = sorted(
        (block * period // shares[source], source, block)
        for source, block in enumerate(served)
    )
    for slot in slots:
        while unreleased and unreleased[0][0] <= slot:
            _, source, block = heapq.heappop(unreleased)
            heapq.heappush(
                ready,
                (
                    num_partitions_for((block + 1) * period, shares[source]),
                    source,
                    block,
                ),
            )
        _, source, block = heapq.heappop(ready)
        heapq.heappush(
            unreleased, ((block + 1) * period // shares[source], source, block + 1)
        )
        yield source, block
