"""Numerical routines for the vector index: random rotation, coarse quantization and adaptive block scanning.

After a random rotation, any ``d`` of ``D`` dimensions are a random projection, so they contribute about ``d / D``
of a squared distance. A candidate is pruned as soon as its partial distance shows that it is unlikely to lie
within the query's current search radius (Gao and Long, 2023).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

COLUMN_BLOCK_SIZE = 16

_KMEANS_ITERATIONS = 8
_CALIBRATION_QUERIES = 400
_ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class Quantizer:
    """A coarse quantizer: rotation matrix, inverted list centroids, sample count per list, and probes per query."""

    rotation: np.ndarray
    centroids: np.ndarray
    sampled: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_lists: int, k: int, recall: float, seed: int = 0
    ) -> Quantizer:
        """Run k-means and calibrate the probe count to reach ``recall`` on the sample's ``k`` nearest neighbours."""
        rng = np.random.default_rng(seed)
        rotation = np.linalg.qr(
            rng.standard_normal((sample.shape[1], sample.shape[1]))
        )[0]
        points = rng.permutation(np.unique(sample, axis=0))
        centroids = points[-n_lists:].copy()
        for _ in range(_KMEANS_ITERATIONS):
            assignments = find_nearest_centroids(points, centroids)
            for list_no in np.unique(assignments):
                centroids[list_no] = points[assignments == list_no].mean(axis=0)
        assignments = find_nearest_centroids(points, centroids)
        probe_ranks = [0]
        for offset in range(0, min(_CALIBRATION_QUERIES, len(points)), 50):
            queries = points[offset : offset + 50]
            ranks = (
                _relative_distances(queries, centroids).argsort(axis=1).argsort(axis=1)
            )
            neighbours = _relative_distances(queries, points).argsort(axis=1)[
                :, 1 : k + 1
            ]
            probe_ranks += (
                np.take_along_axis(ranks, assignments[neighbours], axis=1)
                .ravel()
                .tolist()
            )
        sample_counts = np.bincount(
            find_nearest_centroids(sample, centroids), minlength=len(centroids)
        )
        return cls(
            rotation,
            centroids,
            sample_counts,
            int(np.quantile(probe_ranks, recall, method="higher")) + 1,
        )

    def routes(self, queries: np.ndarray, k: int) -> list[np.ndarray]:
        """Return the lists each query probes, nearest first, adding lists until they hold over ``k`` sample rows."""
        order = (
            _relative_distances(queries, self.centroids)
            .argsort(axis=1, kind="stable")
            .astype(np.int32)
        )
        cutoffs = (self.sampled[order].cumsum(axis=1) <= k).sum(axis=1)
        return [
            list_ids[: max(self.probes, cutoff + 1)].copy()
            for list_ids, cutoff in zip(order, cutoffs)
        ]

    def column_blocks(self, vectors: np.ndarray, dtype: np.dtype) -> np.ndarray:
        """Rotate vectors and reshape them to (column block, row, dimension), zero-padding the last block."""
        max_value = np.finfo(dtype).max
        rotated = np.clip(vectors @ self.rotation, -max_value, max_value).astype(dtype)
        padded = np.pad(rotated, ((0, 0), (0, -rotated.shape[1] % COLUMN_BLOCK_SIZE)))
        return np.ascontiguousarray(
            padded.reshape(len(vectors), -1, COLUMN_BLOCK_SIZE).swapaxes(0, 1)
        )


@dataclass(frozen=True)
class VectorBlock:
    """A batch of vectors with their ids, original values and rotated column blocks."""

    ids: np.ndarray
    vectors: np.ndarray
    columns: np.ndarray


def find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.split(vectors, range(_ROWS_PER_BATCH, len(vectors), _ROWS_PER_BATCH))
    return np.concatenate(
        [_relative_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def scan_block(
    queries: VectorBlock, radii: np.ndarray, block: VectorBlock, k: int, epsilon: float
) -> tuple[np.ndarray, ...]:
    """Find each query's ``k`` nearest neighbours in ``block`` within its search radius.

    Returns query ids, candidate ids and exact distances. ``epsilon`` sets the significance of the pruning test; the
    probability of pruning a true neighbour decreases with its square.
    """
    query_idx, row_idx = find_candidate_pairs(queries, radii, block, k, epsilon)
    distances = _euclidean_distances(queries.vectors[query_idx], block.vectors[row_idx])
    order = np.lexsort((block.ids[row_idx], distances, query_idx))
    ranks = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    top_k = order[(ranks < k) & (distances[order] <= radii[query_idx[order]])]
    return queries.ids[query_idx[top_k]], block.ids[row_idx[top_k]], distances[top_k]


def find_candidate_pairs(
    queries: VectorBlock, radii: np.ndarray, block: VectorBlock, k: int, epsilon: float
) -> tuple[np.ndarray, ...]:
    """Return the indices of the query-candidate pairs that pass the pruning test after every column block."""
    non_self_mask = queries.ids[:, None] != block.ids
    partial_dists = _squared_distances(queries.columns[0][:, None], block.columns[0])
    if len(block.ids) > k:
        # Any k candidates bound the radius; those with the smallest partial distances tend to give the tightest bound.
        seed_idx = np.argpartition(
            np.where(non_self_mask, partial_dists, np.nan), k - 1, axis=1
        )[:, :k]
        radii = np.minimum(
            radii,
            _euclidean_distances(queries.vectors[:, None], block.vectors[seed_idx]).max(
                axis=1
            ),
        )
    # Allow for rounding error in the rotated values, so a candidate exactly on the radius is not pruned.
    thresholds = (
        radii + 1e-6 * (radii + _euclidean_distances(queries.vectors, 0))
    ) ** 2

    query_idx, row_idx = np.nonzero(non_self_mask)
    partial_dists = partial_dists[non_self_mask]
    n_dims = block.vectors.shape[1]
    for step in range(len(block.columns)):
        if step:
            partial_dists += _squared_distances(
                queries.columns[step].take(query_idx, axis=0),
                block.columns[step].take(row_idx, axis=0),
            )
        scanned_dims = min(n_dims, (step + 1) * COLUMN_BLOCK_SIZE)
        keep_mask = partial_dists <= thresholds[query_idx] * min(
            1.0, scanned_dims / n_dims * (1 + epsilon / math.sqrt(scanned_dims)) ** 2
        )
        query_idx = query_idx[keep_mask]
        row_idx = row_idx[keep_mask]
        partial_dists = partial_dists[keep_mask]
    return query_idx, row_idx


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    difference = np.subtract(left, right, dtype=np.float64)
    return np.einsum("...d,...d->...", difference, difference)


def _euclidean_distances(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    return np.sqrt(np.square(np.subtract(left, right, dtype=np.float64)).sum(axis=-1))


def _relative_distances(vectors: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return squared distances minus a per-vector constant, which does not affect the ranking of targets."""
    centre = targets.mean(axis=0)
    targets = targets - centre
    return np.einsum("td,td->t", targets, targets) - 2 * (vectors - centre) @ targets.T
