"""Predefined feature engineering and ML jobs that run on a data directory.

``settings`` are passed to ``Warehouse``: the ``store`` to use (a temporary one by default)
and the ``as_of`` timestamp.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.ml import classifiers, registry, segments
from tillhouse.ml.metrics import compute_confusion_matrix
from tillhouse.operators.holdout import mark_holdout
from tillhouse.plans.warehouse import Warehouse
from tillhouse.silver.queries import BACKFILL_STEPS


def rfm_features(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return recency, frequency, monetary, regularity and lifetime value features per customer."""
    return Warehouse(spark, data_dir, **settings).table("rfm_features")


def behavior_features(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return order value, installment, freight ratio, review and delivery features per customer."""
    return Warehouse(spark, data_dir, **settings).table("behavior_features")


def delay_features(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return features for completed orders, labeled as late or on time."""
    return Warehouse(spark, data_dir, **settings).table("delay_features")


def seller_risk_features(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return review, delay and cancellation features and the risk score per seller."""
    return Warehouse(spark, data_dir, **settings).table("seller_risk_features")


def satisfaction_features(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return features for delivered orders, labeled by review category."""
    return Warehouse(spark, data_dir, **settings).table("satisfaction_features")


def stratified_split(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the 80/20 train/test split for the delay models, stratified by ``is_late``.

    Late orders are rare, so a simple random split could leave too few of them in the test set.
    """
    orders = delay_features(spark, data_dir, **settings).select("order_id", "is_late")
    return mark_holdout(orders, "order_id", "is_late")


def _read_published_scores(warehouse: Warehouse, table_name: str) -> DataFrame:
    warehouse.publish_models([table_name])
    return warehouse.table(table_name).drop("model_version", "scored_at")


def clv_segmentation(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Assign customers to four lifetime value (CLV) segments, from Champions to At Risk.

    Marketing can use the segments to target loyalty and win-back campaigns.
    """
    return _read_published_scores(
        Warehouse(spark, data_dir, **settings), "customer_clv"
    )


def behavior_segmentation(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Segment customers by purchasing behavior.

    The number of segments, from 2 to 8, is selected by silhouette score.
    """
    return _read_published_scores(
        Warehouse(spark, data_dir, **settings), "customer_segments"
    )


def seller_risk_clustering(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Segment sellers by size and reliability.

    The segments show which sellers to promote and which need attention.
    """
    return _read_published_scores(
        Warehouse(spark, data_dir, **settings), "seller_segments"
    )


def delivery_delay_prediction(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Score each completed order with a delay probability and risk tier.

    The features include actual delivery time, so the model explains delays but cannot forecast.
    """
    return _read_published_scores(
        Warehouse(spark, data_dir, **settings), "delivery_risk"
    )


def satisfaction_prediction(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Predict the most likely review category for each delivered order.

    Unreviewed orders are also scored, to identify dissatisfied customers before they post a review.
    """
    return _read_published_scores(
        Warehouse(spark, data_dir, **settings), "predicted_satisfaction"
    )


def delivery_delay_forecast(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Predict delay probabilities using only features available at purchase time.

    This model is far less accurate than the retrospective one, but it can give an early warning.
    """
    orders = delay_features(spark, data_dir, **settings)
    return classifiers.predict_delays(
        orders, classifiers.PURCHASE_TIME_DELAY_CONFIG
    ).scores


def delay_model_evaluation(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Evaluate the delay classifier on the test set and on the full dataset."""
    warehouse = Warehouse(spark, data_dir, **settings)
    return classifiers.evaluate_delay_model(warehouse.table("delivery_risk"))


def satisfaction_confusion_matrix(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Compute the satisfaction model's confusion matrix on the test set."""
    warehouse = Warehouse(spark, data_dir, **settings)
    test_df = warehouse.table("predicted_satisfaction").where("is_test")
    return compute_confusion_matrix(test_df, "review_category", "predicted_category")


def clv_cluster_count_search(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Compute inertia and silhouette score for 2 to 10 CLV clusters and flag the best count.

    Use this to check whether four segments still fit the data.
    """
    return segments.compare_cluster_counts(rfm_features(spark, data_dir, **settings))


def model_registry(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Run the four registered models and record whether each meets its quality threshold.

    A DROPPED model still produces scores. The status tells consumers whether to trust them.
    """
    warehouse = Warehouse(spark, data_dir, **settings)
    warehouse.keep("fact_orders")
    runs = warehouse.publish_models(registry.REGISTERED_MODELS)
    return runs.drop("model_version", "run_timestamp", "notes")


def clv_model_versions(
    spark: SparkSession,
    data_dir: str,
    earlier_runs: Sequence[datetime] = BACKFILL_STEPS,
    **settings,
) -> DataFrame:
    """Train the CLV model at each ``earlier_runs`` time and at ``as_of``, and return all versions.

    Each backfill run uses only the data ingested up to its timestamp. The version history shows
    whether the segments remain well separated as the customer base grows.
    """
    warehouse = Warehouse(spark, data_dir, **settings)
    for run_time in earlier_runs:
        snapshot = Warehouse(
            spark, data_dir, warehouse.store, run_time, loaded_through=run_time
        )
        snapshot.publish_models(["customer_clv"])
    warehouse.publish_models(["customer_clv"])
    return registry.read_clv_versions(warehouse.store)
