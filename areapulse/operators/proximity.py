"""Exact k-nearest-neighbour search within a radius, using equi-joins on grid cells.

Each origin is compared with the targets in the cells its radius intersects, at most eight. Dense
cells are recursively subdivided instead of joined, and an origin searches only the subcells that
could still contain one of its nearest targets. This avoids a cross join of origins and targets in
dense areas, and prunes only candidates that provably cannot be in the result.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areapulse.functions.geo import great_circle_metres, to_cartesian
from areapulse.operators.joins import join_group_summary
from areapulse.operators.layout import union_by_name
from areapulse.operators.ranking import top_n_per_group
from areapulse.sources.scratch import checkpoint

_AXES = ("x", "y", "z")
_CELL_CAPACITY = 256
_SPLIT_FACTOR = 4
_MIN_CELL_SIDE_METRES = 1e-5
_TOLERANCE_METRES = 1e-6


def nearest_targets(
    origins_df: DataFrame, targets_df: DataFrame, radius: float, count: int
) -> DataFrame:
    """Return each origin's ``count`` nearest targets within ``radius`` metres, with ``metres`` and ``rank_no``.

    Both DataFrames have a ``position``; their other columns identify the origin or target. If either
    has several positions, the minimum distance is used. Ties are broken by ascending target key.
    """
    origin_key = [name for name in origins_df.columns if name != "position"]
    target_key = [name for name in targets_df.columns if name != "position"]

    def select_nearest(pairs_df: DataFrame, group_columns: list[str]) -> DataFrame:
        min_distances_df = pairs_df.groupBy(*group_columns, *target_key).agg(
            F.min("metres").alias("metres")
        )
        return top_n_per_group(
            min_distances_df, group_columns, ["metres", *target_key], count
        )

    # Co-located origins share one search. Among co-located targets, only those with the lowest keys can qualify.
    origins_df = checkpoint(origins_df.withColumnRenamed("position", "spot").distinct())
    target_points_df = top_n_per_group(
        targets_df.distinct(), ["position"], target_key, count
    ).drop("rank_no")
    target_points_df = checkpoint(
        target_points_df.withColumn("point", to_cartesian(F.col("position")))
    )

    pairs_df = union_by_name(
        _candidate_pairs(
            origins_df.select("spot").distinct(),
            target_points_df,
            target_key,
            radius,
            count,
        )
    )
    within_radius_df = pairs_df.withColumn(
        "metres", great_circle_metres(F.col("spot"), F.col("position"))
    ).filter(F.col("metres") <= radius)
    return select_nearest(
        join_group_summary(
            origins_df, select_nearest(within_radius_df, ["spot"]), ["spot"]
        ),
        origin_key,
    )


def _candidate_pairs(
    query_points_df: DataFrame,
    target_points_df: DataFrame,
    target_key: list[str],
    radius: float,
    count: int,
) -> Iterator[DataFrame]:
    """For each grid level, yield the query points joined to the targets in the sparse cells they must search."""
    cell_size = 2 * radius
    search_cells_df = _cells_within_radius(
        query_points_df.withColumn("origin", to_cartesian(F.col("spot"))),
        radius,
        cell_size,
    )
    target_points_df = target_points_df.withColumn("cell", _cell_of_point(cell_size))
    while cell_size > _MIN_CELL_SIDE_METRES:
        dense_cells_df = checkpoint(
            target_points_df.groupBy("cell")
            .count()
            .filter(F.col("count") > _CELL_CAPACITY)
            .select("cell")
        )
        if dense_cells_df.isEmpty():
            break
        yield search_cells_df.join(
            target_points_df.join(dense_cells_df, "cell", "left_anti"), "cell"
        )
        cell_size /= _SPLIT_FACTOR
        target_points_df = target_points_df.join(
            dense_cells_df, "cell", "left_semi"
        ).withColumnRenamed("cell", "parent")
        target_points_df = checkpoint(
            target_points_df.withColumn("cell", _cell_of_point(cell_size))
        )
        search_cells_df = checkpoint(
            _refine_dense_cells(
                search_cells_df, target_points_df, target_key, radius, count
            )
        )
        target_points_df = target_points_df.drop("parent")
    yield search_cells_df.join(target_points_df, "cell")


def _cell_of_point(cell_size: float) -> Column:
    return F.struct(
        *(F.floor(F.col("point")[axis] / cell_size).alias(axis) for axis in _AXES)
    )


def _cells_within_radius(
    query_points_df: DataFrame, radius: float, cell_size: float
) -> DataFrame:
    search_radius = radius + _TOLERANCE_METRES
    for axis in _AXES:
        min_index, max_index = (
            F.floor((F.col("origin")[axis] + offset) / cell_size)
            for offset in (-search_radius, search_radius)
        )
        query_points_df = query_points_df.withColumn(
            axis, F.explode(F.sequence(min_index, max_index))
        )
    return query_points_df.select("spot", "origin", F.struct(*_AXES).alias("cell"))


def _refine_dense_cells(
    search_cells_df: DataFrame,
    target_points_df: DataFrame,
    target_key: list[str],
    radius: float,
    count: int,
) -> DataFrame:
    """Replace dense search cells with the subcells that could contain a nearest neighbour.

    If a subcell has at least ``count`` distinct targets, the farthest corner of its bounding box gives an
    upper bound on the neighbour distances. Subcells whose minimum distance exceeds that bound are pruned.
    """
    subcells_df = target_points_df.groupBy("parent", "cell").agg(
        F.count_distinct(F.struct(*target_key)).alias("targets"),
        F.struct(*(F.min(F.col("point")[axis]).alias(axis) for axis in _AXES)).alias(
            "low"
        ),
        F.struct(*(F.max(F.col("point")[axis]).alias(axis) for axis in _AXES)).alias(
            "high"
        ),
    )
    min_distance = _distance_to_box(
        lambda coord, low, high: F.greatest(low - coord, coord - high, F.lit(0.0))
    )
    max_distance = _distance_to_box(
        lambda coord, low, high: F.greatest(coord - low, high - coord)
    )
    upper_bound = F.min(F.when(F.col("targets") >= count, max_distance)).over(
        Window.partitionBy("spot")
    )
    return (
        search_cells_df.withColumnRenamed("cell", "parent")
        .join(subcells_df, "parent")
        .withColumn("bound", F.least(upper_bound, F.lit(radius)))
        .filter(min_distance <= F.col("bound") + _TOLERANCE_METRES)
        .select("spot", "origin", "cell")
    )


def _distance_to_box(
    axis_distance: Callable[[Column, Column, Column], Column],
) -> Column:
    deltas = [
        axis_distance(F.col("origin")[axis], F.col("low")[axis], F.col("high")[axis])
        for axis in _AXES
    ]
    return F.sqrt(reduce(add, (delta * delta for delta in deltas)))
