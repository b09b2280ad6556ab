"""Test clustering against brute-force NumPy reference implementations."""

import json
from decimal import Decimal

import numpy as np
import pytest

from tests.builders import (
    APRIL,
    FEBRUARY,
    JANUARY,
    MARCH,
    with_load_metadata,
    write_inputs,
)
from tests.compare import collect_by_key, collect_records, collect_rows
from tillhouse.ml import queries, segments
from tillhouse.ml.clustering import FeatureSpace, select_best_by_silhouette
from tillhouse.operators.frames import create_literal_df

CLUSTERED = {
    "customer_clv": (segments.VALUE_FEATURES, "segment"),
    "customer_segments": (segments.BEHAVIOR_FEATURES, "cluster_id"),
    "seller_segments": (segments.SELLER_FEATURES, "cluster_id"),
}


def standardize(records: list[dict], features) -> np.ndarray:
    points = np.array(
        [[float(record[name]) for name in features] for record in records]
    )
    stddev = points.std(axis=0)
    return (points - points.mean(axis=0)) / np.where(stddev > 0, stddev, 1)


def squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.column_stack([((points - target) ** 2).sum(axis=1) for target in targets])


def distances_to_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return squared_distances(
        points, [points[labels == label].mean(0) for label in np.unique(labels)]
    )


def silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    sizes, scores = np.bincount(labels), []
    for label, distances in zip(labels, squared_distances(points, points)):
        sums = np.bincount(labels, distances)
        within = sums[label] / max(sizes[label] - 1, 1)
        between = np.delete(sums / sizes, label).min()
        scores.append(
            (between - within) / max(between, within) if sizes[label] > 1 else 0
        )
    return np.mean(scores)


def reference_inertia(points: np.ndarray, k: int, seed: int) -> float:
    rng = np.random.default_rng(seed)
    centroids = [rng.choice(points)]
    while len(centroids) < k:
        weights = squared_distances(points, centroids).min(axis=1)
        centroids.append(rng.choice(points, p=weights / weights.sum()))
    distances = squared_distances(points, centroids)
    for _ in range(25):
        distances = distances_to_centroids(points, distances.argmin(axis=1))
    return distances.min(axis=1).sum()


def make_customers(spark, spends: list[int]):
    feature_schema = ", ".join(f"{name} double" for name in segments.VALUE_FEATURES)
    rows = [
        (f"c{key}", 1, 1, spend, spend, 0, 0, spend) for key, spend in enumerate(spends)
    ]
    return create_literal_df(
        spark,
        rows,
        f"customer_key string, {feature_schema}, predicted_clv decimal(18,2)",
    )


def test_inertia_for_each_k_is_close_to_best_of_ten_restarts(sample_warehouse):
    rfm_df = sample_warehouse.table("rfm_features")
    points = standardize(collect_records(rfm_df), segments.VALUE_FEATURES)
    results = collect_records(segments.compare_cluster_counts(rfm_df))
    assert [result["k"] for result in results] == list(range(2, 11))
    for result in results:
        assert result["customers"] == len(points)
        best_inertia = min(
            reference_inertia(points, result["k"], seed) for seed in range(10)
        )
        assert result["inertia"] <= 1.05 * best_inertia
        assert result["is_best"] == (
            result is max(results, key=lambda row: row["silhouette"])
        )


def test_recovers_synthetic_clusters_and_outlier_regardless_of_partitioning(spark):
    rng = np.random.default_rng(1)
    true_centroids = [(0, 0)] * 900 + [(30, 0)] * 600 + [(0, 30)] * 300 + [(400, 400)]
    rows = [
        (key, *rng.normal(centroid).tolist(), 5.0)
        for key, centroid in enumerate(true_centroids)
    ]
    points_df = create_literal_df(
        spark, rows, "id int, x double, y double, constant double"
    )
    assignments = []
    for df in (points_df, points_df.repartition(7)):
        feature_space = FeatureSpace(df, "id", ["x", "y", "constant"])
        best = select_best_by_silhouette(feature_space.cluster(range(3, 7)))
        assignments.append(
            collect_by_key(feature_space.assign(best, "cluster"), "id", "cluster")
        )
    assert assignments[0] == assignments[1]
    assert (
        best.k
        == len(
            {(true_centroids[key], cluster) for key, cluster in assignments[0].items()}
        )
        == 4
    )


@pytest.mark.parametrize(
    "spends, names",
    [
        (
            [0] * 3000 + [1, 2, 90_000],
            dict(zip([90_000, 2, 1, 0], segments.VALUE_LABELS)),
        ),
        ([5, 5, 9], {9: "Champions", 5: "Loyal"}),
        ([5, 5], {5: "Champions"}),
        ([5], {}),
        ([], {}),
    ],
    ids=["rare values", "two values", "one value", "one customer", "no customer"],
)
def test_value_segment_count_adapts_to_input_cardinality(spark, spends, names):
    scores_df = segments.segment_by_value(make_customers(spark, spends)).scores
    assert set(collect_rows(scores_df.select("predicted_clv", "segment_label"))) == {
        (Decimal(spend), name) for spend, name in names.items()
    }


@pytest.mark.parametrize(
    "means, label",
    [
        ((900, 4, 2, 500, 2.9), "Top-Tier Reliable Seller"),
        ((900, 2, 8, 101, 0), "High-Volume / Chronically Delayed"),
        ((90_000, 4, 0, 5, 10.1), "High-Risk / Poor Quality"),
        ((50_000, 4, 0, 10, 3), "Average Seller"),
    ],
)
def test_cluster_label_uses_first_matching_rule(spark, means, label):
    feature_schema = ", ".join(f"{name} double" for name in segments.SELLER_FEATURES)
    rows = [(key, *means) for key in "abcde"]
    sellers_df = create_literal_df(spark, rows, f"seller_id string, {feature_schema}")
    scores_df = segments.segment_sellers(sellers_df).scores
    assert collect_by_key(scores_df, "seller_id", "segment_label") == dict.fromkeys(
        "abcde", label
    )


# Mean order value, installments, freight share, review score and days late at each rule boundary.
BEHAVIOR_BOUNDARY_CASES = {
    (200, 2, 0.1, 4, 99): "Premium Cash Buyer",
    (200, 2, 0.1, 3.99, 0): "Average Buyer",
    (200, 3, 0.1, 4, 0): "Average Buyer",
    (999, 3.01, 0.9, 4, 99): "Satisfied Credit Shopper",
    (999, 9, 0.9, 2.49, 0): "Detractor / Poor Experience",
    (200, 3, 0.1, 5, 10.01): "Detractor / Poor Experience",
    (200, 1, 0.1, 2.5, 10): "Average Buyer",
    (300.01, 4.01, 0.9, 3, 0): "High-Value Installment Buyer",
    (300, 5, 0.1, 3, 0): "Average Buyer",
    (400, 4, 0.25, 3, 0): "Average Buyer",
    (50, 1, 0.251, 3.5, 0): "Remote / High-Freight Buyer",
    (99.99, 1, 0.25, 3.5, 0): "Convenience Budget Buyer",
    (100, 1, 0.1, 3.5, 0): "Average Buyer",
    (50, 1, 0.1, 3.49, 0): "Average Buyer",
}
# Revenue, review score, days late, order count and cancellation rate at each rule boundary.
SELLER_BOUNDARY_CASES = {
    (99_000, 4, 2, 5, 2.99): "Top-Tier Reliable Seller",
    (900, 3.99, 2, 50, 0): "Average Seller",
    (900, 4, 2.01, 50, 0): "Average Seller",
    (900, 4, 2, 50, 3): "Average Seller",
    (900, 1, 7.01, 100.1, 50): "High-Volume / Chronically Delayed",
    (900, 3, 7, 101, 0): "Average Seller",
    (900, 3, 8, 100, 0): "Average Seller",
    (900, 2.49, 0, 5, 0): "High-Risk / Poor Quality",
    (99_000, 5, 0, 5, 10.01): "High-Risk / Poor Quality",
    (900, 2.5, 0, 10, 10): "Average Seller",
    (50_000.01, 3.5, 0, 5, 0): "Established High-Revenue Seller",
    (50_000, 3.5, 0, 9.9, 0): "Low-Activity Seller",
    (99_000, 3.49, 0, 10, 0): "Average Seller",
}


@pytest.mark.parametrize(
    "features, rules, limits",
    [
        (segments.BEHAVIOR_FEATURES, segments.BEHAVIOR_LABELS, BEHAVIOR_BOUNDARY_CASES),
        (segments.SELLER_FEATURES, segments.SELLER_LABELS, SELLER_BOUNDARY_CASES),
    ],
)
def test_label_rules_handle_boundary_values(spark, features, rules, limits):
    means_df = create_literal_df(
        spark, limits, ", ".join(f"{name} double" for name in features)
    )
    labeled_rows = collect_rows(
        means_df.withColumn("label", segments.assign_first_matching_label(rules))
    )
    assert {row[:-1]: row[-1] for row in labeled_rows} == limits
    assert set(limits.values()) == set(rules)


def test_model_versions_train_on_point_in_time_data(spark, store, tmp_path):
    def make_orders(*days: int, loaded_at) -> list[dict]:
        records = [
            {
                "order_id": f"o{day}",
                "customer_id": f"c{day}",
                "order_status": "delivered",
                "order_purchase_timestamp": f"2017-12-{day}",
            }
            for day in days
        ]
        return with_load_metadata(*records, loaded_at=loaded_at)

    raw_orders = make_orders(10, loaded_at=JANUARY) + make_orders(
        11, loaded_at=FEBRUARY
    )
    raw_orders += make_orders(12, 20, 30, loaded_at=APRIL)
    data_dir = write_inputs(tmp_path / "data", {"raw_orders": raw_orders})
    history_df = queries.clv_model_versions(
        spark, data_dir, [JANUARY, FEBRUARY], store=store, as_of=MARCH
    )
    columns = ("created_at", "k", "n_customers", "feature_columns", "is_current")
    assert collect_by_key(history_df, "model_version", *columns) == {
        "v20180201_000000": (FEBRUARY, 2, 2, list(segments.VALUE_FEATURES), False),
        "v20180301_000000": (MARCH, 4, 5, list(segments.VALUE_FEATURES), True),
    }
    assert (
        collect_rows(store.read("customer_clv")[["model_version"]])
        == [("v20180301_000000",)] * 5
    )
