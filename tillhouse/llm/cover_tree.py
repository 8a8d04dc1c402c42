"""Cover trees over unit vectors, and a dual-tree traversal that finds pairs meeting a cosine similarity threshold."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import concat_ranges

# Distance bounds apply only when they hold by this margin, which is far above the rounding error of a distance.
EPSILON = 1e-6
NODE_DTYPE = np.dtype(
    [
        ("start", "<i4"),
        ("size", "<i4"),
        ("first_child", "<i4"),
        ("children", "<i4"),
        ("radius", "<f8"),
    ]
)

_ROWS_PER_STEP = 256


def distance_at(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


@dataclass(frozen=True)
class CoverTree:
    """A cover tree rooted at node 0. Each node covers ``size`` points from ``start``, within ``radius`` of its centre.

    A node's centre is its first point. Its children cover its points at half its scale or less, and their centres
    are further apart than that. The first child shares its parent's centre, and a leaf is its own only child.
    """

    points: np.ndarray
    nodes: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> tuple[CoverTree, np.ndarray]:
        """Build a tree and return it with the permutation applied to the input points."""
        order = np.arange(len(points))
        spans = [(0, len(points))]
        nodes = []
        for node_index, (start, size) in enumerate(spans):
            if size == 1:
                nodes.append((start, 1, node_index, 1, 0.0))
                continue
            members = order[start : start + size]
            radius, groups = _compute_cover(points[members])
            nodes.append((start, size, len(spans), len(groups), radius))
            members[:] = members[np.concatenate(groups)]
            for group in groups:
                spans.append((start, len(group)))
                start += len(group)
        return cls(points[order], np.array(nodes, NODE_DTYPE)), order

    def children_of(self, nodes: np.ndarray) -> np.ndarray:
        return self.nodes[concat_ranges(nodes["first_child"], nodes["children"])]


def find_linked_nodes(
    one: CoverTree, other: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield nodes of ``one``, nodes of ``other``, and a mask of the node pairs whose points all meet the threshold.

    Every point pair with at least that cosine similarity falls under exactly one marked node pair. Both trees are
    traversed together. A node pair is pruned if its centre distance minus both radii exceeds the distance threshold,
    and marked if its centre distance plus both radii is within it. Two leaves are compared by cosine similarity.
    """
    max_distance = distance_at(threshold)
    stack = [(one.nodes[:1], other.nodes[:1])]
    while stack:
        left_nodes, right_nodes = stack.pop()
        if len(left_nodes) > _ROWS_PER_STEP:
            stack.append((left_nodes[_ROWS_PER_STEP:], right_nodes))
            left_nodes = left_nodes[:_ROWS_PER_STEP]
        cosines = one.points[left_nodes["start"]] @ other.points[right_nodes["start"]].T
        distances = distance_at(cosines)
        radii = left_nodes["radius"][:, None] + (right_nodes["radius"] + EPSILON)
        both_leaves = (left_nodes["size"] == 1)[:, None] & (right_nodes["size"] == 1)
        linked = np.where(
            both_leaves, cosines >= threshold, distances + radii <= max_distance
        )
        if linked.any():
            yield left_nodes, right_nodes, linked
        unresolved = (distances - radii <= max_distance) & ~linked & ~both_leaves
        for row in np.flatnonzero(unresolved.any(axis=1)):
            first_child = left_nodes["first_child"][row]
            child_count = left_nodes["children"][row]
            stack.append(
                (
                    one.nodes[first_child : first_child + child_count],
                    other.children_of(right_nodes[unresolved[row]]),
                )
            )


def _compute_cover(points: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Return the radius around the first point, and groups that cover the points at the next lower power of two."""
    radius = float(np.linalg.norm(points - points[0], axis=1).max())
    if radius < EPSILON:
        return radius, list(np.arange(len(points))[:, None])
    scale = 2.0 ** (np.ceil(np.log2(radius - EPSILON / 4)) - 1)
    uncovered, groups = np.ones(len(points), bool), []
    while uncovered.any():
        group = np.flatnonzero(
            uncovered & (distance_at(points @ points[uncovered.argmax()]) <= scale)
        )
        uncovered[group] = False
        groups.append(group)
    return radius, groups
