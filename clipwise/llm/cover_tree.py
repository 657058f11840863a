"""The lower levels of a cover tree over one block of vectors, and dual-tree traversal within a single task.

Distances are Euclidean distances between unit vectors, which rank pairs the same way as cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from clipwise.functions.matrices import row_batches, squared_norms, normalize_rows
from clipwise.llm.components import to_star_edges
from clipwise.llm.texts import sizes_to_offsets, owners, concat_ranges

# Covering radius of each level. These levels are followed by a leaf level with one node per vector.
RADII = tuple(0.5**level for level in range(1, 7))

# Exceeds the rounding error of any distance. Bounds accept or prune a pair only when they hold by this margin.
DISTANCE_TOLERANCE = 1e-6

_COSINE_TOLERANCE = 1e-12
_ROWS_PER_BATCH = 256
_COSINES_PER_BATCH = 1 << 18


class CoverTree:
    """A cover tree stored in depth-first order. Each node is a contiguous range of vectors, centred on the first.

    Vector ``i`` is a centre at level ``depths[i]`` and every deeper level, so the levels are nested. ``radii`` holds
    the actual distance from each node's centre to its farthest member, concatenated level by level.
    """

    def __init__(self, vectors: np.ndarray, depths: np.ndarray, radii: np.ndarray):
        self.vectors = vectors
        self.points = normalize_rows(vectors.astype(np.float64))
        self.edges = [
            np.append(np.flatnonzero(depths <= level), len(depths))
            for level in range(len(RADII) + 1)
        ]
        self.radii = np.split(
            radii, np.cumsum([len(offsets) - 1 for offsets in self.edges[:-1]])
        )

    def centres(self, level: int, nodes: np.ndarray) -> np.ndarray:
        return self.points[self.edges[level][nodes]]

    def finest_nodes(self, max_nodes: int) -> np.ndarray | None:
        """Return a (radius, centre) row per node of the deepest level with at most ``max_nodes`` nodes, if any."""
        levels = [
            level
            for level, offsets in enumerate(self.edges)
            if len(offsets) - 1 <= max_nodes
        ]
        return (
            np.column_stack(
                [self.radii[levels[-1]], self.points[self.edges[levels[-1]][:-1]]]
            )
            if levels
            else None
        )

    def children(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the children of ``nodes`` and, for each child, the index of its parent in ``nodes``."""
        start, stop = (
            np.searchsorted(self.edges[level + 1], self.edges[level][nodes + side])
            for side in (0, 1)
        )
        return concat_ranges(start, stop - start), owners(
            sizes_to_offsets(stop - start)
        )


def chord_distance(cosine: float | np.ndarray) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def build_greedy_net(points: np.ndarray, radius: float) -> np.ndarray:
    """Return the index of a centre within ``radius`` of each unit vector.

    A point that no earlier centre covers becomes a new centre.
    """
    min_cosine = 1 - radius**2 / 2
    assignments = np.arange(len(points))
    unassigned = assignments.copy()
    while len(unassigned):
        batch = unassigned[:_ROWS_PER_BATCH]
        covers = np.triu(points[batch] @ points[batch].T >= min_cosine, 1)
        is_centre = np.ones(len(batch), bool)
        for row in np.flatnonzero(covers.any(axis=1)):
            if is_centre[row]:
                is_centre &= ~covers[row]
        centres = batch[is_centre]
        unassigned = np.delete(unassigned, np.flatnonzero(is_centre))
        cosines = points[unassigned] @ points[centres].T
        is_covered = cosines.max(axis=1) >= min_cosine
        assignments[unassigned[is_covered]] = centres[
            cosines[is_covered].argmax(axis=1)
        ]
        unassigned = unassigned[~is_covered]
    return assignments


def build(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a cover tree over the unit vectors ``points`` and return its depth-first order, depths and radii."""
    order = np.arange(len(points))
    depths = np.full(len(points), len(RADII), np.int8)
    radii = []
    offsets = np.array([0, len(points)])
    for level, radius in enumerate(RADII):
        for start, stop in pairwise(offsets.tolist()):
            if stop - start > 1 or not level:
                assignments = build_greedy_net(points[order[start:stop]], radius)
                is_centre = assignments == np.arange(stop - start)
                local_order = np.lexsort((~is_centre, assignments))
                order[start:stop] = order[start:stop][local_order]
                np.minimum(
                    depths[start:stop],
                    level,
                    out=depths[start:stop],
                    where=is_centre[local_order],
                )
        offsets = np.append(np.flatnonzero(depths <= level), len(points))
        distances = np.linalg.norm(
            points[order] - points[order[offsets[owners(offsets)]]], axis=1
        )
        radii.append(np.maximum.reduceat(distances, offsets[:-1]))
    return order, depths, np.concatenate([*radii, np.zeros(len(points))])


def link_trees(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's neighbour count in the other tree and its component root, for ``left`` then ``right``.

    Fully linked node pairs are counted and connected in bulk, so dense clusters are never expanded into vector pairs.
    """
    n_left = len(left.points)
    n_vectors = n_left + len(right.points)
    degree_deltas, chain_deltas = np.zeros((2, n_vectors + 1), np.int64)
    edges = (np.empty(0, np.int64),) * 2
    for level, left_nodes, right_nodes in iter_linked_node_pairs(
        left, right, min_cosine
    ):
        starts = np.stack(
            [left.edges[level][left_nodes], right.edges[level][right_nodes] + n_left]
        )
        stops = np.stack(
            [
                left.edges[level][left_nodes + 1],
                right.edges[level][right_nodes + 1] + n_left,
            ]
        )
        for deltas, begin, amount in (
            (degree_deltas, starts, (stops - starts)[::-1]),
            (chain_deltas, starts + 1, 1),
        ):
            np.add.at(deltas, begin, amount)
            np.subtract.at(deltas, stops, amount)
        edges = to_star_edges(*np.concatenate([edges, starts], axis=1))
    # Connect the members of each linked node by chaining each one to its predecessor.
    chained = np.flatnonzero(np.cumsum(chain_deltas))
    members, roots = to_star_edges(
        *np.concatenate([edges, [chained, chained - 1]], axis=1)
    )
    component_roots = np.arange(n_vectors)
    component_roots[members] = roots
    return np.cumsum(degree_deltas)[:-1], component_roots


def iter_linked_node_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (level, left nodes, right nodes) for node pairs in which every vector pair meets ``min_cosine``.

    Each matching vector pair is covered exactly once. A node pair is pruned if its centres are farther apart than the
    distance threshold plus both radii, and accepted in full if they are closer than the threshold minus both radii.
    Otherwise the traversal recurses into its children.
    """
    max_distance = chord_distance(min_cosine)

    def traverse(
        level: int, left_frontier: tuple, right_nodes: tuple, parent_mask: np.ndarray
    ) -> Iterator:
        right_nodes, right_parents = right_nodes
        right_centres = right.centres(level, right_nodes).T
        right_radii = right.radii[level][right_nodes]
        for batch in row_batches(
            len(left_frontier[0]), len(right_nodes), _COSINES_PER_BATCH
        ):
            left_nodes, left_parents = (values[batch] for values in left_frontier)
            cosines = left.centres(level, left_nodes) @ right_centres
            left_radii = left.radii[level][left_nodes]
            cosine_cutoffs = (
                1
                - (max_distance + left_radii + right_radii.max() + DISTANCE_TOLERANCE)
                ** 2
                / 2
            )
            i, j = np.divmod(
                np.flatnonzero(cosines >= cosine_cutoffs[:, None]), len(right_nodes)
            )
            is_candidate = parent_mask[left_parents[i], right_parents[j]]
            i, j = i[is_candidate], j[is_candidate]
            if level == len(RADII):
                is_linked = _meets_cosine_threshold(
                    left,
                    right,
                    left_nodes[i],
                    right_nodes[j],
                    cosines[i, j],
                    min_cosine,
                )
                yield level, left_nodes[i[is_linked]], right_nodes[j[is_linked]]
                continue
            distances = chord_distance(cosines[i, j])
            margins = left_radii[i] + right_radii[j] + DISTANCE_TOLERANCE
            is_linked = distances + margins <= max_distance
            yield level, left_nodes[i[is_linked]], right_nodes[j[is_linked]]
            if (undecided := ~is_linked & (distances - margins <= max_distance)).any():
                left_pending, i = np.unique(
                    left_nodes[i[undecided]], return_inverse=True
                )
                right_pending, j = np.unique(
                    right_nodes[j[undecided]], return_inverse=True
                )
                pending_mask = np.zeros((len(left_pending), len(right_pending)), bool)
                pending_mask[i, j] = True
                yield from traverse(
                    level + 1,
                    left.children(level, left_pending),
                    right.children(level, right_pending),
                    pending_mask,
                )

    top_nodes = (
        (np.arange(len(tree.radii[0])), np.zeros(len(tree.radii[0]), int))
        for tree in (left, right)
    )
    return (
        pairs
        for pairs in traverse(0, *top_nodes, np.ones((1, 1), bool))
        if len(pairs[1])
    )


def _meets_cosine_threshold(
    left: CoverTree,
    right: CoverTree,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    cosines: np.ndarray,
    min_cosine: float,
) -> np.ndarray:
    """Return whether each cosine meets the threshold, recomputing borderline ones so block layout has no effect."""
    borderline = np.flatnonzero(np.abs(cosines - min_cosine) <= _COSINE_TOLERANCE)
    a = _rescale_rows(left.vectors[left_idx[borderline]])
    b = _rescale_rows(right.vectors[right_idx[borderline]])
    cosines[borderline] = np.einsum("ij,ij->i", a, b) / np.sqrt(
        squared_norms(a) * squared_norms(b)
    )
    return cosines >= min_cosine


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which adds no rounding error and prevents overflow when squaring."""
    return np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )
