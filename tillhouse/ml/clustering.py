"""k-means on standardized features, sharing table scans across several values of k.

Fitting MLlib's ``KMeans`` for every k, with the restarts that skewed spend data needs, takes
hundreds of passes over the table. Instead, one pass summarizes all rows into about a thousand
micro-clusters. Restarts on that summary give each k its initial centroids. All candidates are then
refined and scored together on the full table in a few aggregations.
"""

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.ml import geometry
from tillhouse.sources.scratch import materialize

# Serialize the geometry functions with each task, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(geometry)

SEED = 42
SUMMARY_SIZE = 1000
# A candidate has converged once a centroid update would lower its inertia by at most this fraction.
TOLERANCE = 2e-4
# Floating-point sums vary slightly with task order. Rounding keeps the model deterministic.
_SIGNIFICANT_DIGITS = 10
# Maximum number of rows for which a task holds all centroid distances in memory at once.
_BATCH_ROWS = 4096


@dataclass(frozen=True)
class Clustering:
    """Centroids and per-cluster statistics, with each row assigned to its nearest centroid."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    variances: np.ndarray
    silhouette: float = 0.0

    @classmethod
    def of_members(
        cls, centroids: np.ndarray, cluster_sums: np.ndarray
    ) -> "Clustering":
        """Build from ``geometry.compute_cluster_sums`` over all rows, dropping empty clusters."""
        has_members = cluster_sums[:, 0] > 0
        centroids = centroids[has_members]
        sums = cluster_sums[has_members]
        sizes = sums[:, 0]
        shifts = sums[:, 2:] / sums[:, :1]
        variances = np.maximum(sums[:, 1] / sizes - (shifts**2).sum(axis=1), 0)
        means = centroids + shifts.round(_SIGNIFICANT_DIGITS)
        return cls(centroids, sizes, means, variances.round(_SIGNIFICANT_DIGITS))

    @property
    def k(self) -> int:
        return len(self.centres)

    @property
    def inertia(self) -> float:
        """The sum of squared distances from each row to its cluster's mean."""
        return float(self.sizes @ self.variances)

    @property
    def has_converged(self) -> bool:
        inertia_reduction = self.sizes @ ((self.means - self.centres) ** 2).sum(axis=1)
        return inertia_reduction <= TOLERANCE * self.inertia


def select_best_by_silhouette(candidates: Iterable[Clustering]) -> Clustering:
    """Return the candidate with the highest silhouette score, breaking ties by smallest k."""
    return min(candidates, key=lambda candidate: (-candidate.silhouette, candidate.k))


class FeatureSpace:
    """A table with ``features`` standardized to mean 0, variance 1. Constant features become 0."""

    def __init__(self, rows: DataFrame, key: str, features: Sequence[str]):
        self.rows = materialize(rows)
        self.features = list(features)
        self._key = key
        self._axes = [f"z{index}" for index in range(len(features))]
        self.row_count, *feature_stats = self.rows.agg(
            F.count("*"), *map(_compute_mean_and_stddev, features)
        ).first()
        z_scores = [
            (
                (F.col(name) - _round_to_significant_digits(mean))
                / _round_to_significant_digits(stddev)
                if stddev
                else F.lit(0.0)
            )
            for name, (mean, stddev) in zip(features, feature_stats)
        ]
        self._points = self.rows.withColumns(dict(zip(self._axes, z_scores)))

    def distinct_points(self, at_most: int) -> np.ndarray:
        """Return the first ``at_most`` distinct points in sort order, to find how large k can be."""
        points_df = self._points.select(*self._axes).distinct().orderBy(*self._axes)
        return self._as_matrix(points_df.limit(at_most))

    def cluster(self, cluster_counts: Collection[int]) -> list[Clustering]:
        """Return a converged, scored clustering for each cluster count. The table must be non-empty.

        Cluster counts are capped at the number of distinct points.
        """
        cached_points_df = self._points.select(*self._axes).persist()
        try:
            [summary] = self._describe([self._landmarks()])
            initial_centroids = [
                geometry.initialize_centroids(summary.means, summary.sizes, k, SEED)
                for k in sorted({min(k, summary.k) for k in cluster_counts})
            ]
            return self._with_silhouettes(self._refine(initial_centroids))
        finally:
            cached_points_df.unpersist()

    def assign(self, clustering: Clustering, output_col: str) -> DataFrame:
        """Return the table with each row's zero-based cluster ID in ``output_col``."""
        distance_structs = [
            F.struct(
                self._distance_to(centroid).alias("distance"),
                F.lit(cluster_id).alias("number"),
            )
            for cluster_id, centroid in enumerate(clustering.centres)
        ]
        nearest_cluster = F.array_min(F.array(*distance_structs))["number"]
        return self._points.withColumn(output_col, nearest_cluster).drop(*self._axes)

    def _landmarks(self) -> np.ndarray:
        """Sample up to ``SUMMARY_SIZE`` distinct points to use as micro-cluster centroids.

        Half of the sampling weight is uniform and half is proportional to squared distance from
        the mean, so rare outliers get their own micro-clusters (Bachem et al., "Scalable k-Means
        Clustering via Lightweight Coresets", 2018). The points with the lowest ratio of random
        draw to weight are selected. A row's draw depends only on its key.
        """
        scaled_sq_distance = self._distance_to(np.zeros(len(self._axes))) / len(
            self._axes
        )
        uniform_draw = F.xxhash64(F.lit(SEED), self._key) / 2.0**64 + 0.5
        points_df = self._points.groupBy(*self._axes).agg(
            F.min(uniform_draw).alias("draw")
        )
        sample_df = points_df.orderBy(
            F.col("draw") / (1 + scaled_sq_distance), *self._axes
        ).limit(SUMMARY_SIZE)
        return np.unique(self._as_matrix(sample_df), axis=0)

    def _refine(self, initial_centroids: Sequence[np.ndarray]) -> list[Clustering]:
        """Run Lloyd's algorithm on all candidates at once until each has converged.

        Always terminates: each pass cuts an unconverged candidate's inertia by at least a fixed fraction.
        """
        candidates = self._describe(initial_centroids)
        while unconverged := [
            index
            for index, clustering in enumerate(candidates)
            if not clustering.has_converged
        ]:
            updated_candidates = self._describe(
                [candidates[index].means for index in unconverged]
            )
            for index, candidate in zip(unconverged, updated_candidates):
                candidates[index] = candidate
        return candidates

    def _describe(self, centroid_sets: Sequence[np.ndarray]) -> list[Clustering]:
        """Compute cluster statistics for every set of centroids in a single pass."""
        sums = self._sum_over_rows(
            lambda points: np.vstack(
                [
                    geometry.compute_cluster_sums(points, centroids)
                    for centroids in centroid_sets
                ]
            )
        )
        end_offsets = np.cumsum([len(centroids) for centroids in centroid_sets])
        sums_per_set = np.split(sums.reshape(end_offsets[-1], -1), end_offsets[:-1])
        return list(map(Clustering.of_members, centroid_sets, sums_per_set))

    def _with_silhouettes(self, candidates: Sequence[Clustering]) -> list[Clustering]:
        """Return the candidates with their mean silhouette scores, computed in a single pass."""
        cluster_stats = [
            (candidate.centres, candidate.sizes, candidate.means, candidate.variances)
            for candidate in candidates
        ]
        sums = self._sum_over_rows(
            lambda points: np.array(
                [
                    geometry.compute_silhouette_sum(points, *stats)
                    for stats in cluster_stats
                ]
            )
        )
        return [
            replace(
                candidate,
                silhouette=_round_to_significant_digits(total / self.row_count),
            )
            for candidate, total in zip(candidates, sums)
        ]

    def _sum_over_rows(
        self, batch_fn: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return the flattened sum of ``batch_fn`` over all batches, shuffling only partial sums."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            batch_sums = (
                batch_fn(np.column_stack(batch.slice(offset, _BATCH_ROWS).columns))
                for batch in batches
                for offset in range(0, len(batch), _BATCH_ROWS)
            )
            sums = np.ravel(sum(batch_sums, start=0.0))
            yield pa.record_batch({"slot": np.arange(len(sums)), "total": sums})

        totals_df = (
            self._points.select(*self._axes)
            .mapInArrow(sum_partition, "slot bigint, total double")
            .groupBy("slot")
            .sum("total")
        )
        return np.array([total for _, total in sorted(totals_df.collect())])

    def _distance_to(self, point: np.ndarray) -> Column:
        terms = [f"pow({axis} - {value}D, 2)" for axis, value in zip(self._axes, point)]
        return F.expr(" + ".join(terms))

    def _as_matrix(self, small_df: DataFrame) -> np.ndarray:
        return np.array(small_df.select(*self._axes).collect()).reshape(
            -1, len(self._axes)
        )


def _compute_mean_and_stddev(feature: str) -> Column:
    """Aggregate a feature to ``[mean, stddev]``, with a null stddev if the feature is constant."""
    value = F.col(feature).cast("double")
    return F.array(
        F.avg(value), F.when(F.min(value) < F.max(value), F.stddev_pop(value))
    )


def _round_to_significant_digits(value: float) -> float:
    return float(f"{value:.{_SIGNIFICANT_DIGITS}g}")
