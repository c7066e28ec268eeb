"""Shortest paths from multiple origins, bounded by a maximum cost."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areapulse.operators.layout import broadcast_if_small, union_by_name
from areapulse.sources.scratch import checkpoint

# Number of edges traversed between merges into the best-cost table, since the merge is the expensive step.
_HOPS_PER_PASS = 3


def shortest_paths(
    sources_df: DataFrame, edges_df: DataFrame, max_cost: float
) -> DataFrame:
    """Return ``origin``, ``node`` and minimum ``cost`` for every node within ``max_cost`` of an origin.

    ``sources_df`` lists each ``origin`` with the ``node``s it may start from. ``edges_df`` holds directed
    edges from ``start`` to ``end`` with a positive ``cost``. This is frontier-based Bellman-Ford: only
    nodes whose cost just improved are expanded, until convergence, so paths may have any number of edges.
    Once an origin has converged, its rows are not shuffled or written again.
    """
    edges_df = checkpoint(
        edges_df.groupBy(F.col("start").alias("node"), "end").agg(
            F.min("cost").alias("step")
        )
    )
    edges_df = broadcast_if_small(edges_df)
    best_costs_df = frontier_df = checkpoint(
        sources_df.select("origin", "node").distinct().withColumn("cost", F.lit(0.0))
    )
    converged_dfs = []
    while not frontier_df.isEmpty():
        candidate_dfs = []
        for _ in range(_HOPS_PER_PASS):
            frontier_df = _expand_frontier(frontier_df, edges_df, max_cost)
            candidate_dfs.append(frontier_df)
        merged_df = checkpoint(
            union_by_name(
                [best_costs_df.withColumn("known", F.col("cost")), *candidate_dfs]
            )
            .groupBy("origin", "node")
            .agg(
                F.min("cost").alias("cost"),
                (~F.min("cost").eqNullSafe(F.min("known"))).alias("improved"),
            )
        )
        costs_df = merged_df.drop("improved")
        frontier_df = merged_df.filter("improved").drop("improved")
        active_origins_df = broadcast_if_small(frontier_df.select("origin").distinct())
        converged_dfs.append(costs_df.join(active_origins_df, "origin", "left_anti"))
        best_costs_df = costs_df.join(active_origins_df, "origin", "left_semi")
    return union_by_name(converged_dfs or [best_costs_df])


def _expand_frontier(
    frontier_df: DataFrame, edges_df: DataFrame, max_cost: float
) -> DataFrame:
    path_cost = F.col("cost") + F.col("step")
    reachable_df = frontier_df.join(edges_df, "node").filter(path_cost <= max_cost)
    return reachable_df.groupBy("origin", F.col("end").alias("node")).agg(
        F.min(path_cost).alias("cost")
    )
