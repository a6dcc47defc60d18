"""A vantage-point tree (Yianilos, 1993) over 64-bit fingerprints under the Hamming distance.

Nearly all fingerprints lie about 32 bits from any vantage point, so a single triangle-inequality bound prunes little.
However, the Hamming distance is the sum of the distances within disjoint bit blocks. Each node therefore splits on one
block, and the lower bounds of different blocks add up: a search crosses boundaries in at most `max_distance` blocks.

A search packs its lower bounds into one bitmask, `bounds`, in which each block has as many low bits set as must differ
in that block. The maximum of two bounds is then their bitwise OR, and the bound on the total distance is the popcount.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from funnelwright.llm.batches import iter_key_runs

# With an odd block width, there is a radius that splits uniformly random values exactly in half.
_BLOCK_BITS = 7
_BLOCK_STARTS = range(0, 65 - _BLOCK_BITS, _BLOCK_BITS)

_VISIT_BATCH_SIZE = 1 << 18
_COMPARISON_BATCH_SIZE = 1 << 17


class VantagePointTree:
    """Partitions the fingerprint space into at least `min_leaves` regions with roughly equal shares of `points`.

    Each node has a vantage point, a bit block and a radius. Its first child covers the points within the radius, and
    its second child covers the rest.
    """

    def __init__(self, points: np.ndarray, min_leaves: int):
        self._levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        points = np.sort(points)
        rng = np.random.default_rng(0)
        nodes = np.zeros(len(points), np.int64)
        for level in range(math.ceil(math.log2(max(min_leaves, 1)))):
            self._levels.append(_choose_balanced_splits(points, nodes, 1 << level, rng))
            nodes = 2 * nodes + (self._beyond(level, points, nodes)[0] > 0)

    def visits(
        self, points: np.ndarray, max_distance: int, bounds: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (point indices, leaves, bounds) for each leaf that may hold a match within `max_distance` of a point.

        By the triangle inequality, a point's distance to a boundary is a lower bound on its distance to anything on the
        other side. A branch is pruned once these bounds exceed `max_distance`. They are 0 only in the point's own leaf.
        To continue a search in a tree built on one leaf of another tree, pass the `bounds` yielded for that leaf.
        """
        bounds = np.zeros(len(points), np.uint64) if bounds is None else bounds
        stack = [(0, np.arange(len(points)), np.zeros(len(points), np.int64), bounds)]
        while stack:
            level, rows, nodes, bounds = stack.pop()
            if level == len(self._levels):
                yield rows, nodes, bounds
            elif len(rows) > _VISIT_BATCH_SIZE:
                stack += [
                    (level, *half)
                    for half in zip(
                        *(np.array_split(arr, 2) for arr in (rows, nodes, bounds))
                    )
                ]
            else:
                margins, blocks = self._beyond(level, points[rows], nodes)
                boundary_distances = np.maximum(margins, 1 - margins).astype(np.uint64)
                far_bounds = bounds | ((1 << boundary_distances) - 1) << blocks
                near = 2 * nodes + (margins > 0)
                crossing = np.flatnonzero(np.bitwise_count(far_bounds) <= max_distance)
                branches = (
                    (rows, rows[crossing]),
                    (near, near[crossing] ^ 1),
                    (bounds, far_bounds[crossing]),
                )
                stack.append((level + 1, *map(np.concatenate, branches)))

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        nodes = np.zeros(len(points), np.int64)
        for level in range(len(self._levels)):
            nodes = 2 * nodes + (self._beyond(level, points, nodes)[0] > 0)
        return nodes

    def _beyond(
        self, level: int, points: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's block distance minus its node's radius, and the bit offset of that node's block."""
        vantage_points, blocks, radii = (
            values[nodes] for values in self._levels[level]
        )
        return _block_distances(points, vantage_points, blocks) - radii, blocks


class HammingIndex:
    """Index for Hamming range queries over `points`. A query is compared only with leaves that cannot be pruned."""

    def __init__(self, points: np.ndarray, leaf_size: int = 128):
        self._tree = VantagePointTree(points, len(points) // leaf_size)
        leaves = self._tree.homes(points)
        self._rows = np.argsort(leaves)
        self._points, self._homes = points[self._rows], leaves[self._rows]

    def neighbours(
        self, queries: np.ndarray, max_distance: int, bounds: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query indices, point indices) for all pairs within `max_distance`, in batches of bounded size.

        `bounds` holds known lower bounds on each query's distance to all indexed points; see `VantagePointTree.visits`.
        """
        for rows, leaves, _ in self._tree.visits(queries, max_distance, bounds):
            leaf_order = np.argsort(leaves)
            rows = rows[leaf_order]
            leaves = leaves[leaf_order]
            for start, end in iter_key_runs(leaves):
                lo, hi = np.searchsorted(
                    self._homes, [leaves[start], leaves[start] + 1]
                )
                batch_size = _COMPARISON_BATCH_SIZE // (hi - lo + 1) + 1
                for batch in np.split(
                    rows[start:end], range(batch_size, end - start, batch_size)
                ):
                    hits = np.flatnonzero(
                        np.bitwise_count(queries[batch, None] ^ self._points[lo:hi])
                        <= max_distance
                    )
                    if len(hits):
                        yield batch[hits // (hi - lo)], self._rows[
                            lo + hits % (hi - lo)
                        ]


def _block_distances(
    points: np.ndarray, vantage_points: np.ndarray, blocks: np.ndarray | int
) -> np.ndarray:
    return np.bitwise_count(
        ((points ^ vantage_points) >> blocks) & ((1 << _BLOCK_BITS) - 1)
    )


def _choose_balanced_splits(
    points: np.ndarray, nodes: np.ndarray, num_nodes: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each node, pick a random vantage point and the block and radius that split its points most evenly."""
    vantage_points = np.zeros(num_nodes, np.uint64)
    permutation = rng.permutation(len(points))
    vantage_points[nodes[permutation]] = points[permutation]
    vantage_per_point = vantage_points[nodes]
    num_bins = _BLOCK_BITS + 1
    imbalances = []
    for block in _BLOCK_STARTS:
        bins = nodes * num_bins + _block_distances(points, vantage_per_point, block)
        cum_counts = (
            np.bincount(bins, minlength=num_nodes * num_bins)
            .reshape(num_nodes, num_bins)
            .cumsum(axis=1)
        )
        imbalances.append(np.abs(2 * cum_counts - cum_counts[:, -1:]))
    block_indices, radii = np.divmod(np.hstack(imbalances).argmin(axis=1), num_bins)
    return (
        vantage_points,
        np.array(_BLOCK_STARTS, np.uint8)[block_indices],
        radii.astype(np.int16),
    )
