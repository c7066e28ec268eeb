"""Cover tree index for a block of vectors, with a dual-tree traversal for similarity search.

Based on Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor" (ICML 2006). The metric is
the chord distance between unit vectors, so cosine similarity >= ``t`` means distance <= ``sqrt(2 - 2t)``.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cached_property
from typing import Self

import numpy as np

from areapulse.llm.tasks import concat_ranges, run_starts

# Safety margin for distance bounds, well above the rounding error of a chord distance.
TOLERANCE = 1e-6

# Maximum number of pairwise distances held in memory at once.
_MATRIX_CELLS_PER_CHUNK = 1 << 19


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which prevents overflow when squaring without losing precision."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass
class CoverTree:
    """Array-backed cover tree with nodes stored in breadth-first order, starting at the root.

    Node ``n`` covers ``size[n]`` vectors starting at position ``start[n]``. The first is the node's
    centre, and all lie within ``radius[n]`` of it. ``order`` maps each position to its row index in
    the input.
    """

    vectors: np.ndarray
    order: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    child_count: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray) -> Self:
        """Split each node at the next power of two below its radius. The first child inherits its centre."""
        unit_vectors = normalise_vectors(vectors)
        order = np.arange(len(vectors))
        spans, nodes = [(0, len(vectors))], []
        for start, size in spans:
            radius, first_child = 0.0, len(spans)
            if size > 1:
                members = order[start : start + size]
                radius = float(
                    np.linalg.norm(
                        unit_vectors[members] - unit_vectors[members[0]], axis=1
                    ).max()
                )
                level = math.ceil(math.log2(max(radius - TOLERANCE, TOLERANCE))) - 1
                assignments = (
                    _greedy_cover(unit_vectors[members], 2.0**level)
                    if radius > 2 * TOLERANCE
                    else np.arange(size)
                )
                sort_order = np.argsort(assignments, kind="stable")
                order[start : start + size] = members[sort_order]
                child_offsets = run_starts(assignments[sort_order])
                spans.extend(
                    zip(
                        start + child_offsets,
                        np.diff(child_offsets, append=size),
                        strict=True,
                    )
                )
            nodes.append((start, size, radius, first_child, len(spans) - first_child))
        return cls(vectors[order], order, *map(np.array, zip(*nodes, strict=True)))

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(
            buffer, **{field.name: getattr(self, field.name) for field in fields(self)}
        )
        return buffer.getvalue()

    @cached_property
    def rough_centres(self) -> np.ndarray:
        return normalise_vectors(self.vectors).astype(np.float32)[self.start]

    def top_centres(self, count: int) -> np.ndarray:
        """Return up to ``count`` distinct centres in breadth-first order."""
        return normalise_vectors(self.vectors[list(dict.fromkeys(self.start))[:count]])

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_child[nodes], self.child_count[nodes])


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of node pairs in which every left-right vector pair meets the similarity threshold.

    Each matching vector pair belongs to exactly one yielded node pair. A node pair is pruned if its
    centre distance exceeds the distance threshold plus both radii, and accepted in full if it is below
    the distance threshold minus both radii. Otherwise the node with the larger radius is expanded.
    """
    max_distance = float(chord_distance(threshold))
    root = np.zeros(1, int)
    # Bounds are computed in single precision, so allow for the worst-case rounding error.
    max_error = (left.vectors.shape[1] + 64) * float(np.finfo(np.float32).eps)
    frontier = [(root, root, np.ones((1, 1), bool))]
    while frontier:
        all_rows, columns, candidate_mask = frontier.pop()
        column_centres = right.rough_centres[columns].T
        column_radii = right.radius[columns].astype(np.float32)
        chunk_size = max(1, _MATRIX_CELLS_PER_CHUNK // len(columns))
        for offset in range(0, len(all_rows), chunk_size):
            rows = all_rows[offset : offset + chunk_size]
            chunk_mask = candidate_mask[offset : offset + chunk_size]
            cosines = left.rough_centres[rows] @ column_centres
            prune_bound = (left.radius[rows, None] + max_distance + TOLERANCE).astype(
                np.float32
            ) + column_radii
            i, j = np.divmod(
                np.flatnonzero(
                    chunk_mask & (cosines + 0.5 * prune_bound**2 >= 1 - max_error)
                ),
                len(columns),
            )
            a, b = rows[i], columns[j]

            is_match = (
                chord_distance(cosines[i, j].astype(float) - max_error)
                + left.radius[a]
                + right.radius[b]
                <= max_distance - TOLERANCE
            )
            is_leaf_pair = (left.size[a] == 1) & (right.size[b] == 1)
            borderline = is_leaf_pair & ~is_match
            exact_cosines = _rowwise_cosine_similarity(
                left.vectors[left.start[a[borderline]]],
                right.vectors[right.start[b[borderline]]],
            )
            is_match[borderline] = exact_cosines >= threshold
            if is_match.any():
                yield a[is_match], b[is_match]

            undecided = ~is_match & ~is_leaf_pair
            expand_left = (left.size[a] > 1) & (left.radius[a] >= right.radius[b])
            if (to_expand := undecided & expand_left).any():
                parents, other_nodes, pair_mask = _pairs_to_mask(
                    rows, columns, i[to_expand], j[to_expand]
                )
                frontier.append(
                    (
                        left.children(parents),
                        other_nodes,
                        pair_mask.repeat(left.child_count[parents], axis=0),
                    )
                )
            if (to_expand := undecided & ~expand_left).any():
                other_nodes, parents, pair_mask = _pairs_to_mask(
                    rows, columns, i[to_expand], j[to_expand]
                )
                frontier.append(
                    (
                        other_nodes,
                        right.children(parents),
                        pair_mask.repeat(right.child_count[parents], axis=1),
                    )
                )


def _greedy_cover(unit_vectors: np.ndarray, radius: float) -> np.ndarray:
    """Assign each vector to the first centre within ``radius``. An uncovered vector becomes a new centre."""
    assignments = np.full(len(unit_vectors), -1)
    while len(uncovered := np.flatnonzero(assignments < 0)):
        candidates = uncovered[: max(1, _MATRIX_CELLS_PER_CHUNK // len(uncovered))]
        within_radius = (
            unit_vectors[candidates] @ unit_vectors[uncovered].T
            >= 1 - radius * radius / 2
        )
        for candidate, neighbour_mask in zip(candidates, within_radius, strict=True):
            if assignments[candidate] < 0:
                covered = uncovered[neighbour_mask]
                assignments[covered[assignments[covered] < 0]] = assignments[
                    candidate
                ] = candidate
    return assignments


def _pairs_to_mask(
    rows: np.ndarray, columns: np.ndarray, i: np.ndarray, j: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the rows and columns used by the index pairs ``(i, j)``, and a mask of those pairs over them."""
    mask = np.zeros((len(rows), len(columns)), bool)
    mask[i, j] = True
    used_rows = mask.any(axis=1)
    used_columns = mask.any(axis=0)
    return rows[used_rows], columns[used_columns], mask[used_rows][:, used_columns]


def _rowwise_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise cosines from the original vectors, so borderline matches do not depend on blocking."""
    left = rescale_vectors(left)
    right = rescale_vectors(right)
    return (left * right).sum(axis=1) / np.sqrt(
        (left * left).sum(axis=1) * (right * right).sum(axis=1)
    )
