"""Exact near-duplicate detection for embeddings, using dual-tree traversal of a distributed cover tree.

The top of the tree is fitted on a sample and partitions the space into cells. Each distinct vector is
assigned to its nearest cell, large cells are split into blocks, and a subtree is built per block. Cell
pairs are pruned by their covering radii. Each remaining block pair is a small unit of work, a *tile*,
that applies the same bounds to its two subtrees. A tile returns link counts and a spanning forest,
so a cluster of near-duplicates is never expanded into all of its pairs.

Pruning effectiveness depends on the data. No exact metric bound helps for vectors spread uniformly
over many dimensions, in which case the cost is quadratic in the number of blocks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areapulse.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    chord_distance,
    find_similar_node_pairs,
    normalise_vectors,
)
from areapulse.llm.frames import num_partitions_for, create_broadcast_table
from areapulse.llm.links import merge_components, union_groups
from areapulse.llm.tasks import prepare_workers
from areapulse.operators.joins import join_group_summary
from areapulse.sources.scratch import materialize

# Limits the size of the broadcast table of cell pairs.
_MAX_CELLS = 1024


def embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    block_rows: int = 8192,
    sample_rows: int = 4096,
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``) whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (number of other directly linked rows),
    ``component_id`` (smallest id in the connected component) and ``kept`` (whether the row has that id).
    The result is exact: ``block_rows`` (subtree size) and ``sample_rows`` (sample size for fitting the
    top of the tree) only affect performance.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links. Vectors
    of different dimensions are never linked. Duplicate rows link to each other. A row with a null id
    counts as a link but is not kept. Other columns are ignored; empty input returns an empty result.
    """
    prepare_workers(embeddings.sparkSession)
    vectors_df = embeddings.select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector")
    )
    is_finite = F.forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    is_valid = F.coalesce(
        is_finite & F.exists("vector", lambda value: value != 0), F.lit(False)
    )

    points = (
        vectors_df.filter(is_valid)
        .groupBy("vector")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    )
    points = materialize(points.withColumn("point", F.monotonically_increasing_id()))
    centres = _fit_cell_centres(points, block_rows, sample_rows)
    tiles = _build_tiles(
        points.drop("first_id"), centres, threshold, block_rows
    ).groupBy("left", "right")
    matches = tiles.applyInArrow(
        lambda tile: _traverse_tile(tile, threshold),
        "point long, links long, leader long",
    )
    matches = materialize(matches)

    link_counts = matches.groupBy("point").agg((F.sum("links") - 1).alias("n_links"))
    points = points.join(link_counts.filter("n_links > 0"), "point")
    points = points.select(
        "vector", "first_id", "n_links", F.col("point").alias("component")
    )
    points = materialize(
        merge_components(points, matches.select("point", "leader").toDF("a", "b"))
    )
    component_ids = points.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )

    # Join back only the linked points. The hash in the join key avoids comparing full vectors when sorting.
    vector_hash = F.xxhash64("vector")
    component_id = F.coalesce("component_id", "vec_id")
    linked_points = join_group_summary(points, component_ids, ["component"]).withColumn(
        "key", vector_hash
    )
    return join_group_summary(
        vectors_df.withColumn("key", vector_hash),
        linked_points,
        ["key", "vector"],
        "left",
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a row mask and a matrix of the matching vectors for each distinct dimension."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        yield dims == dim, vectors.filter(dims == dim).flatten().to_numpy().reshape(
            -1, dim
        )


def _fit_cell_centres(
    points: DataFrame, block_rows: int, sample_rows: int
) -> dict[int, np.ndarray]:
    """Fit a tree per dimension on a sample and return enough top centres for most cells to fit in one block."""
    sample = (
        points.select("vector")
        .orderBy(F.xxhash64("vector"))
        .limit(sample_rows)
        .toArrow()["vector"]
    )
    cell_count = min(num_partitions_for(4 * points.count(), 3 * block_rows), _MAX_CELLS)
    return {
        vectors.shape[1]: CoverTree.build(vectors).top_centres(
            num_partitions_for(cell_count * len(vectors), len(sample))
        )
        for _, vectors in _group_by_dimension(sample.combine_chunks())
    }


def _get_centres(centres: dict[int, np.ndarray], dim: int) -> np.ndarray:
    """Return the centres for ``dim``, defaulting to a single centre on the first axis if it was not sampled."""
    return centres.get(dim, np.eye(1, dim))


def _assign_nearest_cell(
    centres: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for mask, vectors in _group_by_dimension(batch["vector"]):
            cosines = (
                normalise_vectors(vectors)
                @ _get_centres(centres.value, vectors.shape[1]).T
            )
            cells = pa.array(vectors.shape[1] * _MAX_CELLS + cosines.argmax(axis=1))
            distances = pa.array(chord_distance(cosines.max(axis=1)))
            yield batch.filter(mask).append_column("cell", cells).append_column(
                "distance", distances
            )


def _build_tiles(
    points: DataFrame, centres: dict[int, np.ndarray], threshold: float, block_rows: int
) -> DataFrame:
    """Build a subtree per block and replicate it to its tiles (``left``, ``right``) after pruning by radius."""
    spark = points.sparkSession
    schema = f"{points.schema.toDDL()}, cell long, distance double"
    points = materialize(
        points.mapInArrow(
            partial(_assign_nearest_cell, spark.sparkContext.broadcast(centres)), schema
        )
    )
    cell_stats = points.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()

    blocks_by_cell, next_block_id = {}, 0
    for cell, size, _ in cell_stats:
        blocks_by_cell[cell] = range(
            next_block_id,
            next_block_id := next_block_id + num_partitions_for(size, block_rows),
        )
    neighbours = _find_neighbouring_cells(
        {cell: radius for cell, _, radius in cell_stats}, centres, threshold
    )
    layout = spark.sparkContext.broadcast((blocks_by_cell, neighbours))

    block_ranges = [
        (cell, block_ids.start, len(block_ids))
        for cell, block_ids in blocks_by_cell.items()
    ]
    points = points.join(
        create_broadcast_table(
            spark, block_ranges, "cell long, first long, count long"
        ),
        "cell",
    )
    points = points.withColumn(
        "block", F.col("first") + F.pmod(F.xxhash64("point"), "count")
    )
    schema = "block long, partners array<long>, tree binary, points array<long>, copies array<long>"
    trees = points.groupBy("block").applyInArrow(
        lambda block: _build_subtree(block, *layout.value), schema
    )
    trees = trees.withColumn("partner", F.explode("partners")).drop("partners")
    return trees.withColumns(
        {"left": F.least("block", "partner"), "right": F.greatest("block", "partner")}
    )


def _find_neighbouring_cells(
    radii: dict[int, float], centres: dict[int, np.ndarray], threshold: float
) -> dict[int, np.ndarray]:
    """Map each cell to the cells whose covering balls are within the distance threshold of its own."""
    neighbours = {}
    for dim in {cell // _MAX_CELLS for cell in radii}:
        cells = np.array([cell for cell in radii if cell // _MAX_CELLS == dim])
        cell_centres = _get_centres(centres, dim)[cells % _MAX_CELLS]
        cell_radii = np.array([radii[cell] for cell in cells])
        gaps = (
            chord_distance(cell_centres @ cell_centres.T)
            - cell_radii[:, None]
            - cell_radii
        )
        adjacency = np.minimum(gaps, gaps.T) <= chord_distance(threshold) + TOLERANCE
        neighbours |= {
            int(cell): cells[mask] for cell, mask in zip(cells, adjacency, strict=True)
        }
    return neighbours


def _build_subtree(
    block: pa.Table, blocks_by_cell: dict[int, range], neighbours: dict[int, np.ndarray]
) -> pa.Table:
    tree = CoverTree.build(
        pc.list_flatten(block["vector"]).to_numpy().reshape(len(block), -1)
    )
    row = {
        "block": block["block"][0].as_py(),
        "partners": [
            block_id
            for cell in neighbours[block["cell"][0].as_py()]
            for block_id in blocks_by_cell[cell]
        ],
        "tree": tree.to_bytes(),
        "points": block["point"].to_numpy()[tree.order],
        "copies": block["copies"].to_numpy()[tree.order],
    }
    return pa.Table.from_pylist([row])


def _traverse_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked point in the tile's one or two blocks, with its matching row count and component root."""
    trees = [CoverTree.from_bytes(tree) for tree in tile["tree"].to_pylist()]
    points, row_counts = (
        pc.list_flatten(tile[name]).to_numpy() for name in ("points", "copies")
    )
    left, right = trees[0], trees[-1]
    cumulative_counts = np.concatenate([[0], np.cumsum(row_counts)])

    labels = np.arange(len(points))
    link_deltas, chain_deltas = np.zeros((2, len(points) + 1), np.int64)
    for a, b in find_similar_node_pairs(left, right, threshold):
        starts = np.stack(
            [left.start[a], right.start[b] + len(points) - len(right.vectors)]
        )
        ends = starts + np.stack([left.size[a], right.size[b]])
        match_counts = (cumulative_counts[ends] - cumulative_counts[starts])[::-1]
        _add_to_ranges(link_deltas, starts, ends, match_counts)
        _add_to_ranges(chain_deltas, starts + 1, ends, 1)
        union_groups(labels, *starts)

    # All points in a fully accepted node are transitively connected through the other node in the pair.
    chained = np.flatnonzero(np.cumsum(chain_deltas))
    union_groups(labels, chained, chained - 1)

    # A self-join yields each pair in both directions, so halve the counts.
    link_counts = np.cumsum(link_deltas)[:-1] // (2 if left is right else 1)
    return pa.table(
        {"point": points, "links": link_counts, "leader": points[labels]}
    ).filter(link_counts > 0)


def _add_to_ranges(
    deltas: np.ndarray, starts: np.ndarray, ends: np.ndarray, amounts: np.ndarray | int
) -> None:
    """Add ``amounts`` to the ranges ``[starts, ends)`` by updating the difference array ``deltas`` in place."""
    np.add.at(deltas, starts, amounts)
    np.subtract.at(deltas, ends, amounts)
