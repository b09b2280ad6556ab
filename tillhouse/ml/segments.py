"""K-means segmentation of customers and sellers, with business labels for the clusters."""

import json
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import mean
from tillhouse.ml.clustering import FeatureSpace, select_best_by_silhouette
from tillhouse.ml.outcome import ModelOutcome
from tillhouse.operators.frames import create_literal_df

VALUE_FEATURES = (
    "recency",
    "frequency",
    "monetary",
    "avg_order_value",
    "lifespan_days",
    "purchase_regularity",
)
BEHAVIOR_FEATURES = (
    "avg_order_value",
    "avg_installments",
    "freight_ratio",
    "avg_review_score",
    "avg_delivery_delta",
)
SELLER_FEATURES = (
    "total_revenue",
    "avg_review_score",
    "avg_delivery_delay",
    "total_orders",
    "cancellation_rate",
)

# Value segment labels, in descending order of mean customer lifetime value (CLV).
VALUE_LABELS = ("Champions", "Loyal", "Potential", "At Risk", "Hibernating")

# Segment labels mapped to SQL conditions on a cluster's feature means. The first match applies.
BEHAVIOR_LABELS = {
    "Premium Cash Buyer": "avg_review_score >= 4 AND avg_installments <= 2",
    "Satisfied Credit Shopper": "avg_review_score >= 4 AND avg_installments > 3",
    "Detractor / Poor Experience": "avg_review_score < 2.5 OR avg_delivery_delta > 10",
    "High-Value Installment Buyer": "avg_order_value > 300 AND avg_installments > 4",
    "Remote / High-Freight Buyer": "freight_ratio > 0.25",
    "Convenience Budget Buyer": "avg_review_score >= 3.5 AND avg_order_value < 100",
    "Average Buyer": "true",
}
SELLER_LABELS = {
    "Top-Tier Reliable Seller": (
        "avg_review_score >= 4 AND avg_delivery_delay <= 2 AND cancellation_rate < 3"
    ),
    "High-Volume / Chronically Delayed": "total_orders > 100 AND avg_delivery_delay > 7",
    "High-Risk / Poor Quality": "avg_review_score < 2.5 OR cancellation_rate > 10",
    "Established High-Revenue Seller": "total_revenue > 50000 AND avg_review_score >= 3.5",
    "Low-Activity Seller": "total_orders < 10",
    "Average Seller": "true",
}


def segment_by_value(
    rfm: DataFrame, cluster_counts: Collection[int] = (4,)
) -> ModelOutcome:
    """Cluster customers on RFM features and label the clusters by mean predicted CLV."""
    customers = rfm.select("customer_key", *VALUE_FEATURES, "predicted_clv")
    space = FeatureSpace(customers, "customer_key", VALUE_FEATURES)
    clv_window = Window.orderBy(F.desc("predicted_clv"), "segment")
    has_enough_labels = F.count("*").over(Window.partitionBy()) <= len(VALUE_LABELS)
    rank_label = F.get(F.lit(list(VALUE_LABELS)), F.row_number().over(clv_window) - 1)
    label = F.when(has_enough_labels, rank_label).otherwise(
        F.format_string("Segment_%d", "segment")
    )
    return _assign_segments(space, cluster_counts, "segment", label, min_rows=2)


def segment_by_behavior(behavior: DataFrame) -> ModelOutcome:
    """Cluster customers on order value, installments, freight, reviews and delivery."""
    space = FeatureSpace(behavior, "customer_key", BEHAVIOR_FEATURES)
    return _assign_segments(
        space,
        range(2, 9),
        "cluster_id",
        assign_first_matching_label(BEHAVIOR_LABELS),
        min_rows=10,
    )


def segment_sellers(seller_risk: DataFrame) -> ModelOutcome:
    """Cluster sellers on revenue, reviews, delay, volume and cancellations."""
    space = FeatureSpace(seller_risk, "seller_id", SELLER_FEATURES)
    return _assign_segments(
        space,
        range(2, 7),
        "cluster_id",
        assign_first_matching_label(SELLER_LABELS),
        min_rows=5,
    )


def compare_cluster_counts(
    rfm: DataFrame, cluster_counts: Collection[int] = range(2, 11)
) -> DataFrame:
    """Compute CLV clustering inertia and silhouette for each k below the distinct point count."""
    customers = rfm.select("customer_key", *VALUE_FEATURES)
    space = FeatureSpace(customers, "customer_key", VALUE_FEATURES)
    distinct_count = len(space.distinct_points(at_most=max(cluster_counts) + 1))
    valid_counts = [k for k in cluster_counts if k < distinct_count]
    candidates = space.cluster(valid_counts) if valid_counts else []
    best = select_best_by_silhouette(candidates) if candidates else None
    return create_literal_df(
        rfm.sparkSession,
        [
            (fit.k, space.row_count, fit.inertia, fit.silhouette, fit is best)
            for fit in candidates
        ],
        "k int, customers bigint, inertia double, silhouette double, is_best boolean",
    )


def assign_first_matching_label(rules: Mapping[str, str]) -> Column:
    """Return the first label whose SQL condition is true."""
    return F.coalesce(
        *[F.when(F.expr(condition), label) for label, condition in rules.items()]
    )


def _assign_segments(
    space: FeatureSpace,
    cluster_counts: Collection[int],
    cluster_col: str,
    label: Column,
    min_rows: int,
) -> ModelOutcome:
    """Segment rows using the best clustering. ``label`` is evaluated on per-cluster means."""
    if space.row_count < min_rows:
        return ModelOutcome.skipped(
            space.rows, **{cluster_col: "int", "segment_label": "string"}
        )
    best = select_best_by_silhouette(space.cluster(cluster_counts))
    assignments = space.assign(best, cluster_col)
    numeric_cols = [
        name for name, data_type in space.rows.dtypes if data_type != "string"
    ]
    labels = (
        assignments.groupBy(cluster_col)
        .agg(*[mean(name).alias(name) for name in numeric_cols])
        .select(cluster_col, label.alias("segment_label"))
    )
    # The labels are small enough to broadcast: one row per cluster.
    scores = assignments.join(F.broadcast(labels), cluster_col).select(
        *assignments.columns, "segment_label"
    )
    notes = json.dumps({"k": best.k, "features": space.features})
    return ModelOutcome.measured(scores, best.silhouette, space.row_count, notes)
