"""Compare product quantization codes with a brute-force k-means reference. All vectors here are synthetic."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratelake.llm import ball_tree, queries, queries_sql
from ratelake.llm.vector_codes import (
    QuantizerConfig,
    compress_vectors,
    decode_vectors,
    encode_vectors,
)
from tests.llm.corpora import to_multiset, with_conflicting_columns
from tests.support import assert_matches_sql

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def reference_codes(rows, config):
    rows = [
        (vec_id, [math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
    ]
    rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    subvectors = (
        np.array([row[1] for row in rows])
        .reshape(len(rows), config.n_parts, -1)
        .swapaxes(0, 1)
    )
    codebooks = subvectors[:, : config.n_entries].copy()
    for points, centroids in list(zip(subvectors, codebooks)) * config.n_steps:
        assignments = squared_distances(points, centroids).argmin(axis=1)
        for cluster in set(assignments):
            centroids[cluster] = (
                points[assignments == cluster].sum(axis=0)
                // (assignments == cluster).sum()
            )
    distances = np.stack(
        [squared_distances(*subspace) for subspace in zip(subvectors, codebooks)],
        axis=1,
    )
    codes = distances.argmin(axis=2).tolist()
    errors = distances.min(axis=2).sum(axis=1).tolist()
    return [
        (row[0], row[2], bytes(code), error)
        for row, code, error in zip(rows, codes, errors)
    ], codebooks


def random_tree(seed, n_points, n_dims, max_coord, leaf_size):
    rng = np.random.default_rng(seed)
    points, weights = np.unique(
        rng.integers(-max_coord, max_coord + 1, (n_points, n_dims)),
        axis=0,
        return_counts=True,
    )
    return ball_tree.build_tree(points, weights, leaf_size), rng.integers(
        -max_coord, max_coord + 1, (20, n_dims)
    )


def points_within(tree, node):
    if tree.children[node, 0] < 0:
        return np.flatnonzero(tree.leaves == node)
    return np.concatenate([points_within(tree, child) for child in tree.children[node]])


@settings(max_examples=150, deadline=None)
@given(
    st.integers(0, 9),
    st.integers(1, 400),
    st.integers(1, 6),
    st.sampled_from([0, 2, 9, 10**8]),
    st.integers(1, 9),
)
def test_ball_tree_finds_nearest_centroid_and_breaks_ties_by_index(
    seed, n_points, n_dims, max_coord, leaf_size
):
    tree, centroids = random_tree(seed, n_points, n_dims, max_coord, leaf_size)
    expected = squared_distances(tree.points, centroids).argmin(axis=1)
    assert (
        ball_tree.find_nearest_centroids(tree, centroids).tolist() == expected.tolist()
    )
    sums, counts = ball_tree.aggregate_by_centroid(tree, centroids)
    assignment_weights = (expected == np.arange(len(centroids))[:, None]) * tree.weights
    assert (sums.tolist(), counts.tolist()) == (
        (assignment_weights @ tree.points).tolist(),
        assignment_weights.sum(axis=1).tolist(),
    )


def test_ball_tree_nodes_enclose_their_points_and_cache_aggregates():
    tree, _ = random_tree(1, 600, 3, 6, leaf_size=4)
    assert sorted(points_within(tree, 0)) == list(range(len(tree.points)))
    for node, center in enumerate(tree.centers):
        point_indices = points_within(tree, node)
        assert (
            np.linalg.norm(tree.points[point_indices] - center, axis=1).max()
            <= tree.radii[node] + 1e-9
        )
        assert (
            tree.sums[node].tolist()
            == (tree.weights[point_indices] @ tree.points[point_indices]).tolist()
        )
        assert tree.counts[node] == tree.weights[point_indices].sum()


def test_ball_tree_assigns_most_points_at_node_level():
    tree, centroids = random_tree(2, 20_000, 2, 1000, leaf_size=16)
    assignments = ball_tree.assign_to_centroids(tree, centroids)
    assert (
        len(assignments.points) < len(tree.points) / 4
        and len(assignments.balls) < len(tree.points) / 20
    )


def test_query_matches_sql(spark, sample_dir, sample_db):
    assert_matches_sql(
        queries.compressed_embeddings(spark, sample_dir),
        sample_db,
        queries_sql.COMPRESSED_EMBEDDINGS,
    )


@pytest.mark.parametrize(
    "quantizer",
    [QuantizerConfig(4, 5, 3, 8, block_values=8 * 37), QuantizerConfig(2, 256, 1)],
)
def test_edge_case_vectors_match_reference_regardless_of_block_size(
    table_of, quantizer
):
    vectors = np.random.default_rng(3).normal(size=(150, 8)).tolist()
    valid_rows = [(n // 2, vector, n % 3 or None) for n, vector in enumerate(vectors)]
    valid_rows += [(-1, vectors[0], 1)] * 70 + [
        (None, [-0.001] * 8, None),
        (-2, [1e5] * 8, 1),
    ]
    unencodable_rows = [
        (-3, [], 1),
        (-4, [1.0] * 3, 1),
        (-5, [1.0] * 4, None),
        (-6, [1e300] * 8, 2),
    ]
    dropped_rows = [
        (-7, None, 1),
        *(
            (-8, [invalid_value, *[0.0] * 7], 1)
            for invalid_value in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    vectors_df = with_conflicting_columns(
        table_of(valid_rows + unencodable_rows + dropped_rows, VECTORS_SCHEMA)
    )
    codes, codebooks = compress_vectors(
        vectors_df.selectExpr("*", "0 AS row", "0 AS code"), quantizer, ["label"]
    )
    expected, expected_codebooks = reference_codes(valid_rows, quantizer)
    assert to_multiset(codes) == to_multiset(
        expected
        + [(vec_id, label, None, None) for vec_id, _, label in unencodable_rows]
    )
    assert codebooks.tolist() == expected_codebooks.tolist()


def test_reconstruction_error_matches_reported_error(table_of):
    vectors = np.random.default_rng(4).normal(size=(300, 6))
    config = QuantizerConfig(3, 200)
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    codes, codebooks = compress_vectors(table_of(rows, VECTORS_SCHEMA), config)
    for vec_id, error, decoded in codes.select(
        "vec_id", "error", decode_vectors("code", codebooks)
    ).collect():
        assert (
            (np.floor(256 * vectors[vec_id]) - np.floor(256 * np.array(decoded))) ** 2
        ).sum() == error


def test_encodes_new_vectors_with_nearest_centroids_of_existing_codebooks(table_of):
    vectors = np.random.default_rng(5).normal(size=(400, 6))
    config = QuantizerConfig(3, 9, block_values=6 * 50)
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    codes, codebooks = compress_vectors(table_of(rows[:100], VECTORS_SCHEMA), config)
    subvectors = np.floor(256 * vectors).astype(int).reshape(-1, 3, 2).swapaxes(0, 1)
    distances = np.stack(
        [squared_distances(*subspace) for subspace in zip(subvectors, codebooks)],
        axis=1,
    )
    expected = [
        (n, bytes(dist.argmin(axis=1).tolist()), int(dist.min(axis=1).sum()))
        for n, dist in enumerate(distances)
    ]
    new_vectors_df = with_conflicting_columns(
        table_of([*rows, (-1, [1.0] * 3, 0), (-2, None, 0)], VECTORS_SCHEMA)
    )
    assert to_multiset(codes) == to_multiset(expected[:100])
    assert to_multiset(
        encode_vectors(new_vectors_df, codebooks, config)
    ) == to_multiset([*expected, (-1, None, None)])
    assert encode_vectors(table_of([], VECTORS_SCHEMA), codebooks, config).isEmpty()
    with pytest.raises(ValueError, match="do not suit"):
        encode_vectors(new_vectors_df, codebooks[:, :0], config)


def test_empty_table_produces_no_codes(table_of):
    codes, codebooks = compress_vectors(table_of([], VECTORS_SCHEMA))
    assert (
        codes.columns == ["vec_id", "code", "error"]
        and codes.isEmpty()
        and codebooks.size == 0
    )
