"""NumPy k-means routines for a single batch of points, with one row per point."""

import numpy as np

NUM_RESTARTS = 30
MAX_ITERATIONS = 100


def find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return each point's nearest centroid index. Point norms don't affect the argmin and are omitted."""
    relative_distances = points @ (-2 * centroids.T)
    relative_distances += _squared_norm(centroids)
    return relative_distances.argmin(axis=1)


def compute_cluster_sums(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return each centroid's point count, sum of squared distances and per-axis sum of offsets."""
    labels = find_nearest_centroids(points, centroids)
    offsets = points - centroids[labels]
    terms = [None, _squared_norm(offsets), *offsets.T]
    return np.column_stack(
        [np.bincount(labels, term, len(centroids)) for term in terms]
    )


def compute_silhouette_sum(
    points: np.ndarray,
    centroids: np.ndarray,
    sizes: np.ndarray,
    means: np.ndarray,
    variances: np.ndarray,
) -> float:
    """Sum the points' squared-Euclidean silhouette scores, using statistics of the full clusters.

    A point's mean squared distance to a cluster's members is its squared distance to their mean
    plus their variance, so no pairwise distances are needed. Points in singleton clusters score 0.
    """
    if len(centroids) < 2:
        return 0.0
    row_indices = np.arange(len(points))
    labels = find_nearest_centroids(points, centroids)
    mean_sq_distances = (
        np.column_stack([_squared_norm(points - mean) for mean in means]) + variances
    )
    intra_distances = (
        mean_sq_distances[row_indices, labels]
        * (sizes / np.maximum(sizes - 1, 1))[labels]
    )
    mean_sq_distances[row_indices, labels] = np.inf
    inter_distances = mean_sq_distances.min(axis=1)
    max_distances = np.maximum(inter_distances, intra_distances)
    valid_mask = (sizes[labels] > 1) & (max_distances > 0)
    return float(
        (
            (inter_distances - intra_distances)[valid_mask] / max_distances[valid_mask]
        ).sum()
    )


def initialize_centroids(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return the best centroids from several weighted k-means++ runs. Needs at least k distinct points."""
    rng = np.random.default_rng([seed, k])
    candidates = [
        _run_lloyd_iterations(
            points, weights, _init_kmeans_plus_plus(points, weights, k, rng)
        )
        for _ in range(NUM_RESTARTS)
    ]
    return min(
        candidates,
        key=lambda centroids: weights
        @ _squared_norm(points - centroids[find_nearest_centroids(points, centroids)]),
    )


def _squared_norm(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = []
    sampling_weights = weights
    min_sq_distances = np.inf
    for _ in range(k):
        centroids.append(
            points[rng.choice(len(points), p=sampling_weights / sampling_weights.sum())]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, _squared_norm(points - centroids[-1])
        )
        sampling_weights = weights * min_sq_distances
    return np.array(centroids)


def _run_lloyd_iterations(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    for _ in range(MAX_ITERATIONS):
        membership_weights = (
            find_nearest_centroids(points, centroids)
            == np.arange(len(centroids))[:, None]
        ) * weights
        cluster_weights = membership_weights.sum(axis=1, keepdims=True)
        if not cluster_weights.all():
            break
        previous_centroids = centroids
        centroids = membership_weights @ points / cluster_weights
        if np.array_equal(previous_centroids, centroids):
            break
    return centroids
