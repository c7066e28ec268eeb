"""Connected components by iterative graph contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). In each
iteration, every node picks the minimum of itself and its neighbours as its leader, and the graph is
contracted onto those leaders until no edges remain. Ordering by node id collapses stars and cliques
immediately. If an iteration fails to halve the edge count, the next uses a random order, which shrinks
any graph by a constant factor, so even a long chain takes a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areapulse.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` for the undirected edges (``a``, ``b``), ignoring self-loops.

    Each component is identified by one of its nodes, chosen deterministically.
    """
    edges = materialize(_simplify_edges(edges))
    components = edges.select(
        F.col("a").alias("node"), F.col("a").alias("component")
    ).limit(0)
    leader_mappings: list[DataFrame] = []
    edge_count, halved = edges.count(), True
    while edge_count:
        leaders = materialize(
            _select_leaders(edges, seed=None if halved else len(leader_mappings))
        )
        leader_mappings.append(leaders)
        for endpoint in ("a", "b"):
            edges = (
                edges.join(leaders, F.col(endpoint) == F.col("node"))
                .drop(endpoint, "node")
                .withColumnRenamed("leader", endpoint)
            )
        edges = materialize(_simplify_edges(edges))
        previous_edge_count = edge_count
        edge_count = edges.count()
        halved = 2 * edge_count <= previous_edge_count

    for leaders in reversed(leader_mappings):
        resolved = leaders.join(
            components.withColumnRenamed("node", "leader"), "leader", "left"
        )
        components = resolved.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _select_leaders(edges: DataFrame, seed: int | None) -> DataFrame:
    """Map each ``node`` to its ``leader``: the minimum of itself and its neighbours, by node id or seeded hash."""
    a, b = (
        F.struct(
            (F.lit(0) if seed is None else F.xxhash64(F.lit(seed), endpoint)).alias(
                "hash"
            ),
            F.col(endpoint).alias("name"),
        )
        for endpoint in ("a", "b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(a, b).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["name"].alias("leader"))
