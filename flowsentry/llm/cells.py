"""Spherical k-means cells, with multi-probe assignment for vectors near a cell boundary."""

import numpy as np

from flowsentry.llm.arrays import Lists

# Number of cosine similarities held in memory at a time.
BLOCK_PRODUCTS = 1 << 20

_ITERATIONS = 10


def unit_vectors(vectors: Lists) -> np.ndarray:
    """L2-normalize finite, non-zero, equal-length vectors into the rows of a float64 matrix."""
    matrix = vectors.values.astype(np.float64).reshape(len(vectors.starts), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _blocks(vectors: np.ndarray, centroids: np.ndarray) -> list[np.ndarray]:
    block_size = max(BLOCK_PRODUCTS // len(centroids), 1)
    return np.split(vectors, range(block_size, len(vectors), block_size))


def _deduplicate_centroids(centroids: np.ndarray, min_cosine: float) -> np.ndarray:
    """Drop near-duplicates of earlier centroids so a duplicate cluster does not span many cells."""
    blocks = _blocks(centroids, centroids)
    first_matches = [
        (block @ centroids.T >= min_cosine - 1e-9).argmax(axis=1) for block in blocks
    ]
    return centroids[np.concatenate(first_matches) == np.arange(len(centroids))]


def fit_centroids(sample: np.ndarray, max_cells: int, min_cosine: float) -> np.ndarray:
    """Fit at most ``max_cells`` unit centroids to an already shuffled sample of unit vectors."""
    centroids = _deduplicate_centroids(sample[:max_cells], min_cosine)
    for _ in range(_ITERATIONS):
        sums = centroids * 1e-9
        for block in _blocks(sample, centroids):
            np.add.at(sums, (block @ centroids.T).argmax(axis=1), block)
        centroids = _deduplicate_centroids(
            sums / np.linalg.norm(sums, axis=1, keepdims=True), min_cosine
        )
    return centroids


def assign_cells(
    vectors: np.ndarray, centroids: np.ndarray, margin: float
) -> tuple[np.ndarray, np.ndarray, Lists]:
    """Return each unit vector's home (nearest) cell, cosine to that centroid, and cells to probe.

    A vector probes another cell if it lies within ``margin`` of the hyperplane between that cell's
    centroid and its home centroid.
    """
    home_cells = []
    cosines = []
    probe_cells = []
    probe_rows = []
    row_offset = 0
    for block in _blocks(vectors, centroids):
        scores = block @ centroids.T
        nearest = scores.argmax(axis=1)
        max_scores = scores.max(axis=1)
        rows, cells = np.nonzero(max_scores[:, None] - scores <= 2 * margin)
        distances = np.sqrt(
            np.maximum(2 - 2 * (centroids[nearest] @ centroids.T)[rows, cells], 0)
        )
        in_margin = (max_scores[rows] - scores[rows, cells] <= margin * distances) & (
            cells != nearest[rows]
        )
        home_cells.append(nearest)
        cosines.append(max_scores)
        probe_cells.append(cells[in_margin])
        probe_rows.append(rows[in_margin] + row_offset)
        row_offset += len(block)
    probe_lists = Lists.from_owners(
        np.concatenate(probe_cells), np.concatenate(probe_rows), len(vectors)
    )
    return np.concatenate(home_cells), np.concatenate(cosines), probe_lists
