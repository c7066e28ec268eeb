"""Test connected components, shortest paths and nearest neighbours against brute-force results."""

import math
import random
from itertools import pairwise, product

import pytest

from areapulse.feeds import PARKING
from areapulse.functions.geo import EARTH_RADIUS_METRES
from areapulse.operators.components import connected_components
from areapulse.operators.proximity import nearest_targets
from areapulse.operators.routes import shortest_paths
from areapulse.plans.areas import overlap_groups
from tests.support import to_multiset, make_bronze_df, collect_row_counts


def test_connected_components_of_chain_star_and_pair(spark):
    chain = [f"chain {n}" for n in range(20)]
    leaves = [f"ray {n}" for n in range(30)]
    edges = [
        *pairwise(chain),
        *(("hub", leaf) for leaf in leaves),
        ("x", "y"),
        ("y", "x"),
        ("loop", "loop"),
    ]
    rows = connected_components(
        spark.createDataFrame(edges, "a string, b string")
    ).collect()

    components = {
        component: sorted(node for node, label in rows if label == component)
        for _, component in rows
    }
    assert sorted(components.values()) == [
        sorted(chain),
        sorted(["hub", *leaves]),
        ["x", "y"],
    ]
    assert all(component in nodes for component, nodes in components.items())


def test_graph_with_only_self_loops_has_no_components(spark):
    assert (
        connected_components(
            spark.createDataFrame([(1, 1)], "a long, b long")
        ).collect()
        == []
    )


def test_overlap_groups_handles_long_chain_and_large_star(spark):
    chain = [f"C{n:04d}" for n in range(1500)]
    leaves = [f"H{n:04d}" for n in range(700)]
    parking_rows = [
        {"prk_cd": pair[0], "area_cd": area}
        for pair in pairwise(chain)
        for area in pair
    ]
    parking_rows += [{"prk_cd": "hub", "area_cd": area} for area in leaves] + [
        {"prk_cd": "own", "area_cd": "alone"}
    ]

    groups_df = overlap_groups({PARKING: make_bronze_df(spark, PARKING, parking_rows)})
    expected = [
        (area, areas[0], len(areas))
        for areas in (chain, leaves, ["alone"])
        for area in areas
    ]
    assert collect_row_counts(
        groups_df, "area_cd", "group_cd", "group_size"
    ) == to_multiset(*expected)


def test_shortest_paths_match_bellman_ford(spark):
    rng = random.Random(4)
    edges = [(node, node + 1, 1.0) for node in range(40)]
    edges += [
        (rng.randrange(40), rng.randrange(40), float(rng.randint(2, 14)))
        for _ in range(40)
    ]
    sources = [("A", 0), ("A", 30), ("B", 17), ("B", 17), ("alone", 99)]
    max_cost = 14

    min_costs = dict.fromkeys(sources, 0.0)
    for _, (start, end, cost), origin in product(range(max_cost), edges, "AB"):
        candidate_cost = min_costs.get((origin, start), math.inf) + cost
        if candidate_cost <= min_costs.get((origin, end), max_cost):
            min_costs[origin, end] = candidate_cost

    paths_df = shortest_paths(
        spark.createDataFrame(sources, "origin string, node int"),
        spark.createDataFrame(edges, "start int, end int, cost double"),
        max_cost,
    )
    assert sorted(map(tuple, paths_df.collect())) == sorted(
        (*route, cost) for route, cost in min_costs.items()
    )


def metres(origin, target):
    (lng1, lat1), (lng2, lat2) = (
        map(math.radians, point) for point in (origin, target)
    )
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_METRES * math.asin(math.sqrt(haversine))


def test_nearest_targets_match_brute_force_search(spark):
    rng = random.Random(5)

    def sample_points_near(count, lng, lat, max_offset):
        offsets = [
            (rng.uniform(-max_offset, max_offset), rng.uniform(-max_offset, max_offset))
            for _ in range(count)
        ]
        return [
            ((lng + lng_offset + 180) % 360 - 180, lat + lat_offset)
            for lng_offset, lat_offset in offsets
        ]

    def generate_points(count):
        """Generate sparse, dense and coincident points, plus points near the antimeridian and the North Pole."""
        regions = [
            (1, 127, 37, 0.02),
            (20, 127, 37, 0.001),
            (8, 127.003, 37, 0),
            (1, 180, 5, 0.005),
        ]
        polar_points = [
            (rng.uniform(-180, 180), rng.uniform(89.995, 90)) for _ in range(count)
        ]
        return [
            point
            for weight, *region in regions
            for point in sample_points_near(weight * count, *region)
        ] + polar_points

    origins = [(rng.randrange(100), point) for point in generate_points(5)]
    targets = [(rng.randrange(1500), point) for point in generate_points(60)]
    min_distances = {}
    for (origin, origin_point), (target, target_point) in product(origins, targets):
        min_distances[origin, target] = min(
            metres(origin_point, target_point),
            min_distances.get((origin, target), math.inf),
        )
    expected = []
    for origin in {origin for origin, _ in origins}:
        nearest = sorted(
            (distance, target)
            for (start, target), distance in min_distances.items()
            if start == origin
        )[:3]
        expected += [
            (origin, rank, target, distance)
            for rank, (distance, target) in enumerate(nearest, start=1)
            if distance <= 500
        ]

    position_ddl = "position struct<lng double, lat double>"
    nearest_df = nearest_targets(
        spark.createDataFrame(origins, f"event int, {position_ddl}"),
        spark.createDataFrame(targets, f"lot int, {position_ddl}"),
        radius=500,
        count=3,
    )
    rows = sorted(nearest_df.select("event", "rank_no", "lot", "metres").collect())
    assert [row[:3] for row in rows] == [row[:3] for row in sorted(expected)]
    assert [row[3] for row in rows] == pytest.approx(
        [row[3] for row in sorted(expected)], abs=1e-6
    )
