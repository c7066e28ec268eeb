"""Partition-based filtering for exact Jaccard joins, with per-task candidate generation and verification.

Based on Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity joins"
(VLDB 2015). Sets that meet the threshold differ in at most ``H`` tokens, where ``H`` depends on their
sizes. The token universe is hash-partitioned into segments. Allocating one probe *unit* to a segment
finds all sets that are identical in that segment; allocating two also finds those that differ there by
one token. Any set not found has at least as many differences as there are allocated units, so any
allocation of ``H + 1`` units finds every match. Units go to the segments with the shortest posting lists.

A *band* contains the sets whose sizes have the same bit length, and they all use the same segments.
Each pair is searched for in the band of its smaller set.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from areapulse.llm.tasks import concat_ranges, run_starts, mix64


@dataclass(frozen=True)
class Threshold:
    """A minimum Jaccard similarity from 1/2 to 1, stored as the fraction ``above / below`` to avoid rounding errors."""

    above: int
    below: int

    @staticmethod
    def of(similarity: float) -> "Threshold":
        if not 0.5 <= similarity <= 1:
            raise ValueError("the threshold must lie between 0.5 and 1")
        return Threshold(
            *Fraction(similarity).limit_denominator(1_000_000).as_integer_ratio()
        )

    def is_reached(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return self.below * overlap >= self.above * (size_sum - overlap)

    def smallest_partner(self, size: int) -> int:
        return -(-size * self.above // self.below)

    def bands(self, size: int) -> range:
        """Return the one or two bands a set of this size must probe, or no bands for an empty set."""
        return range(
            max(self.smallest_partner(size).bit_length(), 1), size.bit_length() + 1
        )

    def units(self, size: int, other_size: int) -> int:
        """Return the probe budget: the maximum symmetric difference of similar sets of these sizes, plus one."""
        return (size + other_size) * (self.below - self.above) // (
            self.below + self.above
        ) + 1

    def units_in_band(self, size: int, band: int) -> int:
        """Return a probe budget that covers all of a set's pairs in ``band``, including those with larger sets."""
        return self.units(
            size,
            (
                size * self.below // self.above
                if band == size.bit_length()
                else _band_upper_bound(band)
            ),
        )


def fine_grained_signatures(
    tokens: np.ndarray, band: int, threshold: Threshold
) -> np.ndarray:
    """Return a signature for each non-empty segment of a set of sorted 64-bit hashes.

    There are enough segments that none needs a second probe unit. If the set has fewer non-empty
    segments than its probe budget, the result is padded with its first empty segments.
    """
    budget = threshold.units_in_band(len(tokens), band)
    segments = _assign_segments(
        tokens, threshold.units_in_band(_band_upper_bound(band), band) * 4 // 3 + 64
    )
    starts = run_starts(segments)
    signatures = np.add.reduceat(tokens, starts)
    if len(starts) < budget:
        empty_segments = np.setdiff1d(np.arange(budget, dtype=np.uint64), segments)
        signatures = np.concatenate(
            [signatures, empty_segments[: budget - len(starts)]]
        )
    return signatures + np.uint64(band << 32)


class JaccardVerifier:
    """Verifies candidate pairs by exact Jaccard similarity over sets of small integer token IDs."""

    def __init__(self, sets: Sequence[np.ndarray], threshold: Threshold):
        self._sets = sets
        self._threshold = threshold
        self._tokens = np.concatenate(sets)
        self._sizes = np.array([len(tokens) for tokens in sets])
        self._starts, self._is_own = np.cumsum(self._sizes) - self._sizes, np.zeros(
            self._tokens.max() + 1, bool
        )

    def similar(self, set_id: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose similarity to set ``set_id`` meets the threshold."""
        sizes = self._sizes[candidates]
        self._is_own[self._sets[set_id]] = True
        hits = self._is_own[
            self._tokens[concat_ranges(self._starts[candidates], sizes)]
        ]
        self._is_own[self._sets[set_id]] = False
        overlap = np.add.reduceat(hits, np.cumsum(sizes) - sizes, dtype=np.int64)
        return candidates[
            self._threshold.is_reached(overlap, sizes + self._sizes[set_id])
        ]


def generate_candidates(
    sets: Sequence[np.ndarray], threshold: Threshold
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield set indices with the candidates that pass the filter and precede them in (size, index) order."""
    sizes = np.array([len(tokens) for tokens in sets])
    for band in sorted({len(tokens).bit_length() for tokens in sets}):
        probe_ids = [
            i for i, tokens in enumerate(sets) if band in threshold.bands(len(tokens))
        ]
        signatures = {
            i: _SetSignatures(
                sets[i], threshold.units_in_band(_band_upper_bound(band), band)
            )
            for i in probe_ids
        }
        indexed_ids = [i for i in probe_ids if sizes[i] <= _band_upper_bound(band)]
        segment_index = _InvertedIndex(
            indexed_ids, [signatures[i].wholes for i in indexed_ids]
        )
        deletion_index = _InvertedIndex(
            indexed_ids, [signatures[i].deletions for i in indexed_ids]
        )
        for i in probe_ids:
            size = len(sets[i])
            budget = threshold.units(size, min(size, _band_upper_bound(band)))
            candidates = np.flatnonzero(
                np.bincount(
                    _probe_index(signatures[i], budget, segment_index, deletion_index)
                )
            )
            is_smaller = sizes[candidates] < size + (candidates < i)
            if len(
                candidates := candidates[
                    is_smaller & (sizes[candidates] >= threshold.smallest_partner(size))
                ]
            ):
                yield i, candidates


def _band_upper_bound(band: int) -> int:
    return (1 << band) - 1


def _assign_segments(hashes: np.ndarray, num_segments: int) -> np.ndarray:
    return (hashes >> 32) * np.uint64(num_segments) >> 32


class _SetSignatures:
    """A set's per-segment signatures (``wholes``) and their variants with one token removed (``deletions``)."""

    def __init__(self, tokens: np.ndarray, num_segments: int):
        hashes = mix64(tokens.astype(np.uint64) + np.uint64(1))
        self.segments = _assign_segments(hashes, num_segments).astype(np.intp)
        self.wholes = np.arange(num_segments, dtype=np.uint64)
        np.add.at(self.wholes, self.segments, hashes)
        self.deletions = self.wholes[self.segments] - hashes


class _InvertedIndex:
    def __init__(self, set_ids: Sequence[int], signatures: Sequence[np.ndarray]):
        flat = np.concatenate(signatures)
        order = np.argsort(flat)
        self._signatures = flat[order]
        self._owners = np.repeat(set_ids, [len(sigs) for sigs in signatures])[order]

    def find(self, signatures: np.ndarray) -> np.ndarray:
        """Return the start offset and length of each signature's posting list as a two-row array."""
        starts = self._signatures.searchsorted(signatures)
        return np.stack(
            [starts, self._signatures.searchsorted(signatures, side="right") - starts]
        )

    def owners(self, posting_ranges: np.ndarray) -> np.ndarray:
        return self._owners[concat_ranges(*posting_ranges)]


def _probe_index(
    query: _SetSignatures,
    budget: int,
    segment_index: _InvertedIndex,
    deletion_index: _InvertedIndex,
) -> np.ndarray:
    """Return the set IDs found by the ``budget`` cheapest probe units, including duplicates."""
    exact = segment_index.find(query.wholes)
    insertions = deletion_index.find(query.wholes)
    deletions = segment_index.find(query.deletions)
    exact_cost = exact[1]
    one_edit_cost = insertions[1] + np.bincount(
        query.segments, deletions[1], len(exact_cost)
    )

    # A segment's second probe unit must never be allocated before its first.
    costs = np.stack([exact_cost, np.maximum(exact_cost, one_edit_cost)], axis=1)
    allocation = np.bincount(
        np.argsort(costs, axis=None, kind="stable")[:budget] // 2,
        minlength=len(exact_cost),
    )
    segment_hits = segment_index.owners(
        np.hstack(
            [exact[:, allocation >= 1], deletions[:, allocation[query.segments] == 2]]
        )
    )
    return np.concatenate(
        [segment_hits, deletion_index.owners(insertions[:, allocation == 2])]
    )
