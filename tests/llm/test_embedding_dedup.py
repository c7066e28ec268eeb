from collections import Counter

import numpy as np
import pytest

from areapulse.llm.cover_tree import (
    CoverTree,
    find_similar_node_pairs,
    normalise_vectors,
)
from areapulse.llm.embedding_dedup import embedding_duplicates
from areapulse.llm.queries import run_embedding_duplicates
from areapulse.llm.queries_sql import EMBEDDING_DUPLICATES
from tests.llm.corpora import (
    assert_equals_sql,
    expected_components,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_row_counts

SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(count, dimensions, seed):
    """Generate clusters of varying spread, from scaled duplicates to ones that straddle the similarity threshold."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, dimensions))
    noise_scales = np.resize([0, 1e-9, 0.02, 0.3, 0.35, 3], 12)
    cluster_ids = rng.integers(12, size=count)
    vectors = centres[cluster_ids] + noise_scales[cluster_ids, None] * rng.normal(
        size=(count, dimensions)
    )
    return vectors * rng.choice([1, 3], size=(count, 1))


def brute_force_pairs(left, right, threshold):
    return list(
        zip(
            *np.nonzero(
                normalise_vectors(left) @ normalise_vectors(right).T >= threshold
            ),
            strict=True,
        )
    )


def members(tree, node):
    return tree.order[tree.start[node] : tree.start[node] + tree.size[node]]


@pytest.mark.parametrize(
    ("dimensions", "threshold"), [(2, 0.99), (3, 0.9), (16, 0.9), (64, 0.9), (8, -0.5)]
)
def test_traversal_yields_each_similar_pair_exactly_once(dimensions, threshold):
    left_vectors, right_vectors = np.split(
        make_clustered_vectors(900, dimensions, seed=dimensions), [500]
    )
    left = CoverTree.build(left_vectors)
    right = CoverTree.from_bytes(CoverTree.build(right_vectors).to_bytes())
    pair_counts = Counter(
        (left_index, right_index)
        for nodes in find_similar_node_pairs(left, right, threshold)
        for a, b in zip(*nodes, strict=True)
        for left_index in members(left, a)
        for right_index in members(right, b)
    )
    assert pair_counts == Counter(
        brute_force_pairs(left_vectors, right_vectors, threshold)
    )


def test_levels_are_nested_and_radii_halve():
    tree = CoverTree.build(make_clustered_vectors(400, 5, seed=1))
    for node in np.flatnonzero(tree.radius > 1e-3):
        children = tree.children(np.array([node]))
        bound = 2.0 ** np.ceil(np.log2(tree.radius[node]) - 1)
        distances = np.linalg.norm(
            tree.rough_centres[children, None] - tree.rough_centres[children], axis=2
        )
        assert (
            tree.start[children[0]] == tree.start[node]
            and tree.size[children].sum() == tree.size[node]
        )
        assert (
            tree.radius[children].max()
            <= bound
            < distances[np.triu_indices(len(children), 1)].min()
        )


def test_tight_cluster_matches_as_single_node_pair():
    tree = CoverTree.build(1 + 0.01 * np.random.default_rng(0).normal(size=(2000, 32)))
    assert [
        (list(a), list(b)) for a, b in find_similar_node_pairs(tree, tree, 0.9)
    ] == [([0], [0])]


@pytest.mark.parametrize("dimensions", [4, 24])
def test_degrees_and_components_match_brute_force(spark, dimensions):
    vectors = make_clustered_vectors(600, dimensions, seed=7)
    edges = [(a, b) for a, b in brute_force_pairs(vectors, vectors, 0.9) if a != b]
    degrees = Counter(a for a, _ in edges)
    components = expected_components(range(600), edges)

    embeddings_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    result_df = embedding_duplicates(embeddings_df, block_rows=50, sample_rows=100)
    assert collect_row_counts(result_df) == to_multiset(
        *(
            (vec_id, degrees[vec_id], component, vec_id == component)
            for vec_id, component in components.items()
        )
    )


def test_handles_edge_case_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    exactly_at_threshold = [(20, [3.0, 1.0, 0.0]), (21, [3.0, 0.0, 1.0])]
    parallel = [
        (10, [1e300, 1e300]),
        (11, [1e-300, 1e-300]),
        (12, [1.0, 1.0]),
        (12, [1.0, 1.0]),
        (None, [2.0, 2.0]),
    ]
    rows = [
        *enumerate(invalid),
        *parallel,
        *exactly_at_threshold,
        (30, [1.0, 1.0, 0.0, 0.0]),
    ]

    result_df = embedding_duplicates(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA), "vector"),
        sample_rows=2,
    )
    assert collect_row_counts(result_df) == to_multiset(
        *((vec_id, 0, vec_id, True) for vec_id in (*range(6), 30)),
        *((vec_id, 4, 10, vec_id == 10) for vec_id, _ in parallel),
        *((vec_id, 1, 20, vec_id == 20) for vec_id, _ in exactly_at_threshold),
    )


def test_handles_empty_input(spark):
    assert embedding_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_equals_sql(
        run_embedding_duplicates(spark, sample_dir),
        EMBEDDING_DUPLICATES,
        sample_dir,
        "embeddings",
    )
