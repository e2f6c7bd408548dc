"""Exact nearest-centroid search over blocks of integer points, for a small set of centroids.

Points are sorted along a Hilbert curve, so that each block of consecutive points has a small
bounding box. A centroid is pruned if its minimum distance to the box exceeds another centroid's
maximum distance, since it cannot be nearest to any point inside. Per-point distances are computed
only for the remaining candidates, and a block with a single candidate is assigned as a whole, using
its precomputed sum.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Squared distances are summed in int64 for components up to this magnitude, and as
# arbitrary-precision Python integers otherwise. Both are exact.
_SMALL_VALUE_LIMIT = 1 << 23


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of `cells`, given `bits` bits per coordinate.

    Based on Skilling, "Programming the Hilbert Curve" (2004). Keys are limited to 64 bits.
    """
    axes = cells.T.astype(np.uint8, order="C")
    for level in range(bits - 1, 0, -1):
        low_bits = np.uint8((1 << level) - 1)
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_bits
            swap_mask = (axes[0] ^ axis) & low_bits & ~invert_mask
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.uint64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys <<= 1
            keys |= axis >> level & 1
    # Convert the keys from Gray code to binary.
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """Return the indices that sort `points` along a Hilbert curve through their bounding box.

    Only the first 32 dimensions are used.
    """
    points = points[:, :32]
    bits = min(32 // points.shape[1], 8)
    low = points.min(axis=0)
    cells = ((points - low) << bits) // (points.max(axis=0) - low + 1)
    return np.argsort(hilbert_keys(cells, bits))


class VectorBlocks(NamedTuple):
    """Flat arrays with one row per block. A partial block is padded with its last point."""

    counts: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray
    points: np.ndarray

    @classmethod
    def of(cls, sorted_points: np.ndarray, block_size: int) -> VectorBlocks:
        """Split Hilbert-ordered points into blocks of `block_size`."""
        starts = np.arange(0, len(sorted_points), block_size)
        points = sorted_points.take(
            starts[:, None] + np.arange(block_size), axis=0, mode="clip"
        )
        counts = np.diff(starts, append=len(sorted_points))
        sums = np.add.reduceat(sorted_points, starts)
        return cls(counts, points.min(axis=1), points.max(axis=1), sums, points)

    def shortlists(self, centroids: np.ndarray) -> np.ndarray:
        """Return a per-block mask of the centroids that can be nearest to a point in its box.

        Ties go to the lowest centroid index.
        """
        dtype = self._exact_type(centroids)
        below = self.low.astype(dtype)[:, None] - centroids
        above = centroids - self.high.astype(dtype)[:, None]
        min_sq_dist = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        max_sq_dist = (np.minimum(below, above) ** 2).sum(axis=2)
        bound = max_sq_dist.min(axis=1, keepdims=True)
        bound_index = max_sq_dist.argmin(axis=1, keepdims=True)
        return (min_sq_dist < bound) | (
            (min_sq_dist == bound) & (np.arange(len(centroids)) <= bound_index)
        )

    def assign(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest centroid's index and squared distance for each point in each block.

        Ties go to the lowest centroid index.
        """
        return self._measure(centroids, self.shortlists(centroids))

    def totals(self, centroids: np.ndarray) -> np.ndarray:
        """Return the sum of the points assigned to each centroid, with their count as the last column."""
        candidate_mask = self.shortlists(centroids)
        dtype = self._exact_type(centroids)
        has_one_candidate = candidate_mask.sum(axis=1) == 1
        totals = np.zeros((len(centroids), centroids.shape[1] + 1), dtype)
        block_totals = np.column_stack([self.sums, self.counts])[
            has_one_candidate
        ].astype(dtype)
        np.add.at(
            totals, candidate_mask[has_one_candidate].argmax(axis=1), block_totals
        )

        remaining_blocks = VectorBlocks(*(array[~has_one_candidate] for array in self))
        assignments, _ = remaining_blocks._measure(
            centroids, candidate_mask[~has_one_candidate]
        )
        assignments[
            np.arange(assignments.shape[1]) >= remaining_blocks.counts[:, None]
        ] = -1
        for centroid_id in range(len(centroids)):
            assigned_points = remaining_blocks.points[assignments == centroid_id]
            totals[centroid_id, :-1] += assigned_points.astype(dtype, copy=False).sum(
                axis=0
            )
            totals[centroid_id, -1] += len(assigned_points)
        return totals

    def _measure(
        self, centroids: np.ndarray, candidate_mask: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        dtype = self._exact_type(centroids)
        points = self.points.astype(dtype, copy=False)
        centroids = centroids.astype(dtype)
        # Visit each block's candidates in ascending order, so ties go to the lowest index.
        candidate_ids = np.argsort(~candidate_mask, axis=1, kind="stable")
        n_candidates = candidate_mask.sum(axis=1)
        assignments = np.zeros(points.shape[:2], np.int16)
        best_dist = np.zeros(points.shape[:2], dtype)
        for i in range(n_candidates.max(initial=0)):
            active = (
                np.flatnonzero(n_candidates > i)
                if n_candidates.min() <= i
                else slice(None)
            )
            centroid_ids = candidate_ids[active, i]
            candidates = centroids[centroid_ids]
            # Squared distance minus the point's squared norm, which is the same for all centroids.
            partial_dist = np.einsum("bpc,bc->bp", points[active], -2 * candidates)
            partial_dist += (candidates**2).sum(axis=1, keepdims=True)
            is_nearer = (partial_dist < best_dist[active]) | (i == 0)
            best_dist[active] = np.where(is_nearer, partial_dist, best_dist[active])
            assignments[active] = np.where(
                is_nearer, centroid_ids[:, None], assignments[active]
            )
        return assignments, best_dist + np.einsum("bpc,bpc->bp", points, points)

    def _exact_type(self, centroids: np.ndarray) -> type:
        max_abs = max(
            np.abs(values).max(initial=0) for values in (self.low, self.high, centroids)
        )
        return (
            np.int64
            if max_abs <= _SMALL_VALUE_LIMIT and centroids.shape[1] <= 1 << 14
            else object
        )
