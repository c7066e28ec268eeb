"""Pack document chunks into training sequences using best-fit decreasing and swap-based local search.

Chunks are hashed into buckets of bounded size (the ``lane`` column), each a representative sample of
the length distribution, and the buckets are packed in parallel. Best-fit decreasing produces the
initial packing. Local search then swaps chunks between non-full bins (one for none, one for one, or
two for one) whenever that increases the sum of squared loads. Each swap makes the loads more uneven,
so free space concentrates in a few bins until they are empty.

Each bucket is left with free space that only chunks from other buckets can fill. Its least-filled
bins are therefore carried over, and the search repeats on them in fewer buckets until one remains.
"""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areapulse.llm.frames import unique_column_names, num_partitions_for
from areapulse.llm.tasks import prepare_workers
from areapulse.operators.joins import join_group_summary
from areapulse.operators.layout import union_by_name
from areapulse.sources.scratch import materialize

# Merge fan-in: this many buckets send their least-filled bins to one bucket, each with an equal quota.
_BUCKETS_PER_MERGE = 64


def pack_chunks(
    chunks: DataFrame, capacity: int, pieces_per_lane: int = 20_000
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks (``doc_id``, ``piece``, ``length`` from 1 to ``capacity``).

    The chunks in a sequence are contiguous from offset 0 and total at most ``capacity`` tokens.
    The search shuffles only the lengths, not the payload.

    Ties on length are broken by ``doc_id`` and ``piece``, which may be null or duplicated.
    An out-of-range length raises an error. Existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    prepare_workers(chunks.sparkSession)
    (row_id_col,) = unique_column_names(chunks, "row")
    chunks = materialize(
        chunks.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    num_buckets = num_partitions_for(chunks.count(), pieces_per_lane)

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        lengths = bucket["length"].fill_null(0).to_numpy()
        if not 0 < lengths.min() <= lengths.max() <= capacity:
            raise ValueError(f"a piece must have 1 to {capacity} tokens")
        bins = improve_by_swaps(lengths, best_fit(lengths, capacity), capacity)
        return build_placements(bucket, bins * num_buckets + bucket["lane"][0].as_py())

    def repack_merged_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        sequence_ids, bins = np.unique(
            bucket["sequence_id"].to_numpy(), return_inverse=True
        )
        return build_placements(
            bucket,
            sequence_ids[improve_by_swaps(bucket["length"].to_numpy(), bins, capacity)],
        )

    def build_placements(bucket: pa.Table, sequence_ids: np.ndarray) -> pa.Table:
        """Return each chunk's sequence and offset, with ``lane`` set to its next bucket if it is carried over."""
        order = np.argsort(sequence_ids, kind="stable")
        sequence_ids = sequence_ids[order]
        lengths = bucket["length"].to_numpy()[order]
        starts = np.cumsum(lengths) - lengths
        offsets = starts - starts[np.searchsorted(sequence_ids, sequence_ids)]
        carry_over = _least_filled_bins_mask(
            lengths,
            sequence_ids,
            capacity,
            num_partitions_for(pieces_per_lane, _BUCKETS_PER_MERGE),
        )
        next_bucket = pa.array(
            bucket["lane"].to_numpy() // _BUCKETS_PER_MERGE, mask=~carry_over
        )
        columns = {
            row_id_col: bucket[row_id_col].take(order),
            "sequence_id": sequence_ids,
            "offset": offsets,
        }
        return pa.table({**columns, "length": lengths, "lane": next_bucket})

    schema = f"{row_id_col} long, sequence_id long, offset long, length long, lane long"
    lengths = chunks.select(row_id_col, "doc_id", "piece", F.col("length").cast("long"))
    placements = materialize(
        _with_bucket(lengths, row_id_col, num_buckets)
        .groupBy("lane")
        .applyInArrow(pack_bucket, schema)
    )
    finalized, remaining_buckets = [], num_buckets
    while remaining_buckets > 1:
        finalized.append(placements.filter("lane IS NULL"))
        placements = materialize(
            placements.filter("lane IS NOT NULL")
            .groupBy("lane")
            .applyInArrow(repack_merged_bucket, schema)
        )
        remaining_buckets = num_partitions_for(remaining_buckets, _BUCKETS_PER_MERGE)
    return chunks.join(
        union_by_name([*finalized, placements]).drop("length", "lane"), row_id_col
    ).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    members = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "members"
    )
    ids = F.aggregate("members.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
        "ids"
    )
    doc_ids = F.col("members.doc_id").alias("doc_ids")
    offsets = F.col("members.offset").alias("offsets")
    return (
        packed.groupBy("sequence_id")
        .agg(members)
        .select("sequence_id", ids, doc_ids, offsets)
    )


def _with_bucket(chunks: DataFrame, row_id_col: str, num_buckets: int) -> DataFrame:
    """Bucket chunks by a hash of their key so runs are reproducible. Duplicate keys are salted with the row ID."""
    key_cols = ["doc_id", "piece"]
    duplicate_keys = chunks.groupBy(*key_cols).count().filter("count > 1")
    salt = F.when(F.col("count").isNotNull(), F.col(row_id_col))
    bucket = F.pmod(F.xxhash64(*key_cols, salt), F.lit(num_buckets))
    return (
        join_group_summary(chunks, duplicate_keys, key_cols, "left")
        .withColumn("lane", bucket)
        .drop("count")
    )


def _least_filled_bins_mask(
    lengths: np.ndarray, sequence_ids: np.ndarray, capacity: int, quota: int
) -> np.ndarray:
    """Return an item mask selecting whole non-full bins, least filled first, until ``quota`` items are covered."""
    _, bins, item_counts = np.unique(
        sequence_ids, return_inverse=True, return_counts=True
    )
    loads = np.bincount(bins, lengths)
    order = np.argsort(loads, kind="stable")
    is_selected = (np.cumsum(item_counts[order]) - item_counts[order] < quota) & (
        loads[order] < capacity
    )
    return np.isin(bins, order[is_selected])


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item, in order, to the tightest bin that fits it, opening a new bin if none does."""
    bins = np.empty(len(lengths), np.int64)
    num_bins = 0
    residuals: list[int] = []
    bins_by_residual: dict[int, list[int]] = defaultdict(list)
    for item, length in enumerate(lengths.tolist()):
        idx = bisect_left(residuals, length)
        if idx == len(residuals):
            residual = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        else:
            residual = residuals[idx]
            bin_id = bins_by_residual[residuals[idx]].pop()
            if not bins_by_residual[residual]:
                del residuals[idx]
        if not bins_by_residual[residual - length]:
            insort(residuals, residual - length)
        bins_by_residual[residual - length].append(bin_id)
        bins[item] = bin_id
    return bins


def improve_by_swaps(
    lengths: np.ndarray, bins: np.ndarray, capacity: int
) -> np.ndarray:
    """Return bin assignments after swapping until the sum of squared loads stops rising or the bin count is minimal."""
    bins, loads = bins.copy(), np.bincount(bins, lengths).astype(np.int64)
    excess_bins = np.count_nonzero(loads) - num_partitions_for(
        int(lengths.sum()), capacity
    )
    improved = True
    while improved and excess_bins:
        improved = False
        movable = np.flatnonzero(loads[bins] < capacity)
        for bin_id in np.argsort(loads, kind="stable"):
            while excess_bins and 0 < loads[bin_id] < capacity:
                if (
                    swap := _find_best_swap(
                        bin_id, movable, lengths, bins, loads, capacity
                    )
                ) is None:
                    break
                outgoing, incoming = swap
                other_bin = bins[incoming]
                delta = lengths[incoming] - lengths[outgoing].sum()
                bins[outgoing], bins[incoming] = other_bin, bin_id
                loads[[bin_id, other_bin]] += delta, -delta
                excess_bins -= int(loads[other_bin] == 0)
                improved = True
    return bins


def _find_best_swap(
    bin_id: int,
    movable: np.ndarray,
    lengths: np.ndarray,
    bins: np.ndarray,
    loads: np.ndarray,
    capacity: int,
) -> tuple[np.ndarray, int] | None:
    """Return the best improving swap, if any, of up to two items in ``bin_id`` for one in another non-full bin.

    The gain in squared load is convex in the net length moved, so for each incoming item only the
    smallest and largest outgoing totals that overflow neither bin need to be evaluated.
    """
    movable_bins = bins[movable]
    incoming = movable[(movable_bins != bin_id) & (loads[movable_bins] < capacity)]
    if not len(incoming):
        return None
    candidates, totals = _swap_candidates(movable[movable_bins == bin_id], lengths)
    incoming_lengths = lengths[incoming]
    other_loads = loads[bins[incoming]]
    min_idx = np.searchsorted(totals, incoming_lengths - (capacity - loads[bin_id]))
    max_idx = (
        np.searchsorted(
            totals, incoming_lengths + (capacity - other_loads), side="right"
        )
        - 1
    )

    endpoints = np.stack([np.minimum(min_idx, max_idx), max_idx])
    deltas = incoming_lengths - totals[endpoints]
    gains = deltas * (loads[bin_id] - other_loads + deltas) * (min_idx <= max_idx)
    side, best = np.unravel_index(gains.argmax(), gains.shape)
    outgoing = candidates[endpoints[side, best]]
    return (outgoing[outgoing >= 0], incoming[best]) if gains[side, best] > 0 else None


def _swap_candidates(
    items: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one item pair per distinct total length of up to two items, and the sorted totals. -1 means no item."""
    items = items[np.argsort(lengths[items], kind="stable")]
    items, sizes = np.concatenate([[-1, -1], items]), np.concatenate(
        [[0, 0], lengths[items]]
    )
    keep_mask = np.arange(len(sizes)) - np.searchsorted(sizes, sizes) < 2
    pairs = np.flatnonzero(keep_mask)[
        np.stack(np.triu_indices(keep_mask.sum(), 1), axis=1)
    ]
    totals, first_indices = np.unique(sizes[pairs].sum(axis=1), return_index=True)
    return items[pairs[first_indices]], totals
