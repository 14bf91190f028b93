"""An R-tree over set count vectors that generates candidate pairs for a similarity join.

A set's tokens are hashed into buckets, and its vector of bucket counts is a point in the tree. The
overlap of two sets is at most the sum of the element-wise minima of their vectors. The same sum
against the upper corner of a bounding box bounds the overlap with every set inside it, so whole
subtrees can be pruned. See Zhang et al., "An Efficient Framework for Exact Set Similarity Search
Using Tree Structure Indexes" (2017).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from pathspan.llm.arrays import sizes_to_offsets

COUNT_TYPE = np.uint16
_MIN_GROUPS = 64
_LEAF_POINTS = 8
_FAN_OUT = 4


def group_counts(sizes: np.ndarray) -> np.ndarray:
    """Return the bucket count for each set size: a power of two, averaging under four tokens each.

    With a fixed number of buckets, the count vectors of all long texts would look alike.
    """
    return np.maximum(1 << np.frexp(sizes)[1].astype(np.int64) >> 2, _MIN_GROUPS)


def count_vectors(
    tokens: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated count vectors of sets of hashed ``tokens``, and their offsets."""
    num_buckets = group_counts(sizes)
    offsets = sizes_to_offsets(num_buckets)
    buckets = (tokens.view(np.int64) & np.repeat(num_buckets - 1, sizes)) + np.repeat(
        offsets[:-1], sizes
    )
    return np.bincount(buckets, minlength=offsets[-1]).astype(COUNT_TYPE), offsets


def find_candidates(
    vectors: Sequence[np.ndarray], sizes: np.ndarray, percent: int, roots: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(index, candidates)`` for sets whose Jaccard similarity may reach ``percent``.

    Pairs with equal ``roots`` are skipped, and the caller may merge roots between iterations. This
    keeps the work on a large cluster of near-duplicates linear in its size.
    """
    lengths = np.array([len(vector) for vector in vectors])
    for num_buckets in set(lengths.tolist()):
        # Each pair is found in the tree of its smaller set. Longer vectors are reduced to that
        # tree's length by summing buckets.
        within_size_bound = sizes * percent <= 100 * sizes[lengths == num_buckets].max()
        members = np.flatnonzero((lengths >= num_buckets) & within_size_bound)
        if len(members) > 1:
            reduced = [
                vectors[m].reshape(-1, num_buckets).sum(0, COUNT_TYPE) for m in members
            ]
            yield from _Tree(np.stack(reduced), members).join(percent, roots)


class _Node(NamedTuple):
    start: int
    end: int
    corner: np.ndarray
    children: list


class _Tree:
    """A bulk-loaded R-tree. Points are reordered so that each node covers a contiguous range."""

    def __init__(self, points: np.ndarray, members: np.ndarray) -> None:
        self.points, self.members = points, members
        self.top = self._load(0, len(points))
        self.sizes = self.points.sum(1, np.int64)

    def _load(self, start: int, end: int) -> _Node:
        points = self.points[start:end]
        members = self.members[start:end]
        children = []
        if len(points) > _LEAF_POINTS:
            order = np.argsort(points[:, points.var(0).argmax()], kind="stable")
            points[:], members[:] = points[order], members[order]
            step = max(-(-len(points) // _FAN_OUT), _LEAF_POINTS)
            children = [
                self._load(i, min(i + step, end)) for i in range(start, end, step)
            ]
        return _Node(start, end, points.max(0), children)

    def join(self, percent: int, roots: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Self-join the points in one traversal, probing each against the points before it."""

        def filter_probes(
            probes: np.ndarray, corner: np.ndarray, min_size: int
        ) -> np.ndarray:
            overlap = np.minimum(self.points[probes], corner).sum(1, np.int64)
            return probes[
                (100 + percent) * overlap >= percent * (self.sizes[probes] + min_size)
            ]

        stack = [(self.top, np.arange(len(self.points)))]
        while stack:
            (start, end, corner, children), probes = stack.pop()
            probes = probes[probes > start]
            node_roots = roots[self.members[start:end]]
            if (node_roots == node_roots[0]).all():
                probes = probes[roots[self.members[probes]] != node_roots[0]]
            probes = filter_probes(probes, corner, self.sizes[start:end].min())
            if not len(probes):
                continue
            stack += [(child, probes) for child in reversed(children)]
            for i in () if children else range(start, min(end, probes[-1])):
                eligible = (probes > i) & (
                    roots[self.members[probes]] != roots[self.members[i]]
                )
                candidates = filter_probes(
                    probes[eligible], self.points[i], self.sizes[i]
                )
                if len(candidates):
                    yield self.members[i], self.members[candidates]
