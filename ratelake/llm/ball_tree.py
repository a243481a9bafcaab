"""The anchors hierarchy (Moore, 2000): a ball tree over one task's points for nearest-centroid search.

The tree is built middle-out. A node with n points selects about sqrt(n) *anchors* and assigns each point to the
nearest one. The anchor nodes are merged pairwise bottom-up, and each is then split recursively in the same way. Work
is vectorized across all nodes at the same depth.
"""

from typing import NamedTuple

import numpy as np

from ratelake.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    count_per_row,
    offsets_to_row_indices,
    concat_ranges,
)

# Node bounds are floating point. This relative tolerance keeps rounding error from pruning a valid centroid.
_TOLERANCE = 1e-9
_NULL_INDEX = -1


class BallTree(NamedTuple):
    """Distinct integer ``points`` with their ``weights`` and ``leaves``, plus per-node arrays. Node 0 is the root.

    Each node (ball) caches the weighted ``sums`` and ``counts`` of all points in its subtree.
    """

    points: np.ndarray
    weights: np.ndarray
    leaves: np.ndarray
    centers: np.ndarray
    radii: np.ndarray
    sums: np.ndarray
    counts: np.ndarray
    children: np.ndarray


class ClusterAssignment(NamedTuple):
    """The largest ``balls`` assigned to a single centroid, the remaining ``points``, and the centroid index of each."""

    balls: np.ndarray
    ball_owners: np.ndarray
    points: np.ndarray
    point_owners: np.ndarray


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


def _squared_distances(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Return squared distances between selected rows. ``take`` is several times faster than indexing on short rows."""
    return squared_norms(left.take(left_idx, axis=0) - right.take(right_idx, axis=0))


def build_tree(
    points: np.ndarray, weights: np.ndarray, leaf_size: int = 16
) -> BallTree:
    """Build a ball tree over one or more distinct points."""
    capacity = 2 * len(points)
    n_dims = points.shape[1]
    tree = BallTree(
        points,
        weights,
        leaves=np.zeros(len(points), np.int64),
        centers=np.zeros((capacity, n_dims)),
        radii=np.zeros(capacity),
        sums=np.zeros((capacity, n_dims), np.int64),
        counts=np.zeros(capacity, np.int64),
        children=np.full((capacity, 2), _NULL_INDEX),
    )
    _init_leaves(tree, np.arange(len(points)))
    n_nodes = 1
    while len(
        point_idx := np.flatnonzero(np.bincount(tree.leaves)[tree.leaves] > leaf_size)
    ):
        point_idx = point_idx[np.argsort(tree.leaves[point_idx], kind="stable")]
        oversized_leaves, sizes = np.unique(tree.leaves[point_idx], return_counts=True)
        n_anchors = np.ceil(np.sqrt(sizes)).astype(np.int64)
        node_offsets = n_nodes + lengths_to_offsets(n_anchors)
        anchors = _choose_anchors(
            points[point_idx], lengths_to_offsets(sizes), n_anchors
        )
        tree.leaves[point_idx] = np.repeat(node_offsets[:-1], sizes) + anchors
        _init_leaves(tree, point_idx)
        n_nodes = _merge_bottom_up(tree, oversized_leaves, node_offsets)
    return BallTree(*tree[:3], *(node_array[:n_nodes] for node_array in tree[3:]))


def _init_leaves(tree: BallTree, point_idx: np.ndarray) -> None:
    """Compute the sum, count, center and radius of each new leaf containing the given points."""
    point_idx = point_idx[np.argsort(tree.leaves[point_idx], kind="stable")]
    leaves = tree.leaves[point_idx]
    points = tree.points[point_idx]
    weights = tree.weights[point_idx]
    starts = np.flatnonzero(run_start_mask(leaves))
    nodes = leaves[starts]
    tree.sums[nodes] = np.add.reduceat(points * weights[:, None], starts)
    tree.counts[nodes] = np.add.reduceat(weights, starts)
    tree.centers[nodes] = tree.sums[nodes] // tree.counts[nodes, None]
    tree.radii[nodes] = np.sqrt(
        np.maximum.reduceat(squared_norms(points - tree.centers[leaves]), starts)
    )


def _choose_anchors(
    points: np.ndarray, offsets: np.ndarray, n_anchors: np.ndarray
) -> np.ndarray:
    """Choose anchors for several nodes and return each point's anchor index within its node.

    Uses farthest-first traversal. By the triangle inequality, a point can move to a new anchor only if its distance
    to its current anchor exceeds half the distance between the two anchors, so all other points are skipped.
    """
    nodes = offsets_to_row_indices(offsets)
    n_slots = n_anchors.max()
    pivots = np.repeat(points[offsets[:-1], None], n_slots, axis=1)
    slots = nodes * n_slots
    distances = squared_norms(points - pivots[nodes, 0])
    for anchor in range(1, n_slots):
        pivots[:, anchor] = new_pivots = points[_argmin_per_row(-distances, offsets)]
        thresholds = squared_norms(pivots - new_pivots[:, None]) // 4
        thresholds[n_anchors <= anchor] = np.iinfo(np.int64).max
        candidates = np.flatnonzero(distances > thresholds.take(slots))
        new_distances = _squared_distances(
            points, candidates, new_pivots, nodes[candidates]
        )
        is_nearer = new_distances < distances[candidates]
        reassigned = candidates[is_nearer]
        slots[reassigned], distances[reassigned] = (
            nodes[reassigned] * n_slots + anchor,
            new_distances[is_nearer],
        )
    return slots % n_slots


def _merge_bottom_up(
    tree: BallTree, roots: np.ndarray, node_offsets: np.ndarray
) -> int:
    """Merge each range of nodes in ``node_offsets`` into a subtree under its root. Return the new node count.

    The pair with the smallest enclosing ball is always merged first.
    """
    n_active = np.diff(node_offsets)
    n_nodes = node_offsets[-1]
    slots = np.arange(n_active.max())
    active = np.where(
        slots < n_active[:, None], node_offsets[:-1, None] + slots, _NULL_INDEX
    )
    costs = np.stack(
        [_merged_radii(tree, active[:, [slot]], active) for slot in slots], axis=1
    )
    while len(rows := np.flatnonzero(n_active > 2)):
        left, right = np.divmod(
            costs[rows].reshape(len(rows), -1).argmin(axis=1), len(slots)
        )
        parents = n_nodes + np.arange(len(rows))
        _attach_children(
            tree, parents, np.stack([active[rows, left], active[rows, right]], axis=1)
        )
        active[rows, left], active[rows, right] = parents, _NULL_INDEX
        costs[rows, right] = costs[rows, :, right] = np.inf
        costs[rows, left] = costs[rows, :, left] = _merged_radii(
            tree, parents[:, None], active[rows]
        )
        n_active[rows] -= 1
        n_nodes += len(rows)
    tree.children[roots] = active[active != _NULL_INDEX].reshape(-1, 2)
    return n_nodes


def _merged_radii(tree: BallTree, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum enclosing radius of each node pair, or infinity if they are the same or either is null."""
    left_radii = tree.radii[left]
    right_radii = tree.radii[right]
    span = (
        np.sqrt(_squared_distances(tree.centers, left, tree.centers, right))
        + left_radii
        + right_radii
    )
    radii = np.maximum(span / 2, np.maximum(left_radii, right_radii))
    return np.where(
        (left == right) | (left == _NULL_INDEX) | (right == _NULL_INDEX), np.inf, radii
    )


def _attach_children(tree: BallTree, parents: np.ndarray, pairs: np.ndarray) -> None:
    tree.children[parents] = pairs
    tree.sums[parents], tree.counts[parents] = tree.sums[pairs].sum(
        axis=1
    ), tree.counts[pairs].sum(axis=1)
    tree.centers[parents] = tree.sums[parents] // tree.counts[parents, None]
    enclosing_radii = (
        np.sqrt(squared_norms(tree.centers[pairs] - tree.centers[parents, None]))
        + tree.radii[pairs]
    )
    tree.radii[parents] = enclosing_radii.max(axis=1)


def _argmin_per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the flat index of the first minimum in each row. Rows must be non-empty."""
    min_idx = np.flatnonzero(
        values == np.repeat(np.minimum.reduceat(values, offsets[:-1]), np.diff(offsets))
    )
    return min_idx[np.searchsorted(min_idx, offsets[:-1])]


def assign_to_centroids(tree: BallTree, centroids: np.ndarray) -> ClusterAssignment:
    """Assign points to their nearest centroid, a whole node at a time where possible. Ties go to the lowest index.

    Each node starts with its parent's candidates and prunes any that are farther, everywhere in its ball, than the
    candidate nearest its center. If only one remains, the node is assigned to it and its subtree is skipped.
    """
    pairwise_distances = np.sqrt(squared_norms(centroids[:, None] - centroids))
    float_centroids = centroids.astype(float)
    candidates = np.sort(np.unique(centroids, axis=0, return_index=True)[1])
    nodes = np.zeros(1, np.int64)
    lengths = np.array([len(candidates)])
    assignments = []
    points_by_leaf = np.argsort(tree.leaves)
    leaf_sizes = np.bincount(tree.leaves, minlength=len(tree.radii))
    leaf_starts = lengths_to_offsets(leaf_sizes)
    while len(nodes):
        offsets = lengths_to_offsets(lengths)
        distances = _squared_distances(
            tree.centers, np.repeat(nodes, lengths), float_centroids, candidates
        )
        nearest = _argmin_per_row(distances, offsets)
        to_nearest = pairwise_distances.take(
            np.repeat(candidates[nearest] * len(centroids), lengths) + candidates
        )
        thresholds = (
            np.repeat(distances[nearest], lengths)
            + np.repeat(2 * tree.radii[nodes], lengths) * to_nearest
        )
        keep_mask = distances <= thresholds * (1 + _TOLERANCE)
        candidates = candidates[keep_mask]
        lengths = count_per_row(keep_mask, offsets)

        starts = lengths_to_offsets(lengths)[:-1]
        is_assigned = lengths == 1
        is_leaf = leaf_sizes[nodes] > 0
        ambiguous = np.flatnonzero(~is_assigned & is_leaf)
        points = points_by_leaf[
            concat_ranges(leaf_starts[nodes[ambiguous]], leaf_sizes[nodes[ambiguous]])
        ]
        rows = np.repeat(ambiguous, leaf_sizes[nodes[ambiguous]])
        labels = _find_nearest_candidates(
            tree.points[points], centroids, candidates, starts[rows], lengths[rows]
        )
        assignments.append(
            (nodes[is_assigned], candidates[starts[is_assigned]], points, labels)
        )

        to_expand = np.flatnonzero(~is_assigned & ~is_leaf)
        nodes = tree.children[nodes[to_expand]].ravel()
        rows = np.repeat(to_expand, 2)
        candidates = candidates[concat_ranges(starts[rows], lengths[rows])]
        lengths = lengths[rows]
    return ClusterAssignment(*map(np.concatenate, zip(*assignments)))


def _find_nearest_candidates(
    points: np.ndarray,
    centroids: np.ndarray,
    candidates: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return each point's nearest centroid within its slice of ``candidates``, using exact arithmetic."""
    centroid_idx = candidates[concat_ranges(starts, lengths)]
    distances = squared_norms(
        np.repeat(points, lengths, axis=0) - centroids.take(centroid_idx, axis=0)
    )
    return centroid_idx[_argmin_per_row(distances, lengths_to_offsets(lengths))]


def aggregate_by_centroid(
    tree: BallTree, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted sum and count of each centroid's points, using cached totals for fully assigned nodes."""
    assignment = assign_to_centroids(tree, centroids)
    labels = np.concatenate([assignment.ball_owners, assignment.point_owners])
    weights = tree.weights[assignment.points]
    sums = np.zeros(centroids.shape, np.int64)
    counts = np.zeros(len(centroids), np.int64)
    np.add.at(
        sums,
        labels,
        np.concatenate(
            [
                tree.sums[assignment.balls],
                tree.points[assignment.points] * weights[:, None],
            ]
        ),
    )
    np.add.at(counts, labels, np.concatenate([tree.counts[assignment.balls], weights]))
    return sums, counts


def find_nearest_centroids(tree: BallTree, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid."""
    assignment = assign_to_centroids(tree, centroids)
    node_labels = np.full(len(tree.radii), _NULL_INDEX)
    nodes = assignment.balls
    labels = assignment.ball_owners
    while len(nodes):
        node_labels[nodes] = labels
        children = tree.children[nodes].ravel()
        nodes = children[children != _NULL_INDEX]
        labels = np.repeat(labels, 2)[children != _NULL_INDEX]
    nearest = node_labels[tree.leaves]
    nearest[assignment.points] = assignment.point_owners
    return nearest
