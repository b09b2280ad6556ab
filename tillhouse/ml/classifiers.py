"""Classifiers that predict late deliveries and customer review categories."""

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.ml.forest import RandomForestConfig
from tillhouse.ml.metrics import compute_binary_metrics, compute_multiclass_metrics
from tillhouse.ml.outcome import ModelOutcome
from tillhouse.operators.holdout import mark_holdout
from tillhouse.sources.scratch import materialize

MIN_LABELLED_ORDERS = 50
PROBABILITY_TYPE = "decimal(5,4)"

# Maps each risk tier to its maximum delay probability (inclusive).
RISK_TIERS = {
    "LOW RISK": Decimal("0.35"),
    "MEDIUM RISK": Decimal("0.65"),
    "HIGH RISK": Decimal(1),
}

# Target leakage: delivery_days nearly determines the label. Use for explanation, not forecasting.
POST_DELIVERY_DELAY_CONFIG = RandomForestConfig(
    features=(
        "total_freight",
        "payment_value",
        "delivery_days",
        "estimated_delivery_days",
        "purchase_month",
        "is_weekend_purchase",
    ),
    label="is_late",
    classes=(0, 1),
    trees=150,
    depth=8,
)
PURCHASE_TIME_DELAY_CONFIG = replace(
    POST_DELIVERY_DELAY_CONFIG,
    features=tuple(
        name for name in POST_DELIVERY_DELAY_CONFIG.features if name != "delivery_days"
    ),
    min_leaf_share=0.01,
)
SATISFACTION_CONFIG = RandomForestConfig(
    features=("delivery_delta", "freight_ratio", "max_installments", "payment_value"),
    label="review_category",
    classes=("POSITIVE", "NEUTRAL", "NEGATIVE"),
    trees=200,
    depth=10,
    min_leaf_share=0.01,
)


def risk_tier(probability: Column) -> Column:
    """Return the lowest risk tier whose threshold the probability does not exceed."""
    return F.coalesce(
        *[
            F.when(probability <= threshold, tier)
            for tier, threshold in RISK_TIERS.items()
        ]
    )


def predict_delays(
    delay_features: DataFrame, forest: RandomForestConfig = POST_DELIVERY_DELAY_CONFIG
) -> ModelOutcome:
    """Predict each completed order's probability of being late. The metric is test-set F1."""
    scored_df, record_count = _train_and_score_orders(delay_features, forest)
    probability = F.col("probabilities")[1].cast(PROBABILITY_TYPE)
    predictions_df = scored_df.select(
        "order_id",
        F.col("is_late").alias("is_late_actual"),
        "is_test",
        (probability > Decimal("0.5")).cast("int").alias("is_late_predicted"),
        probability.alias("delay_probability"),
        risk_tier(probability).alias("risk_tier"),
    )
    test_metrics_df = evaluate_delay_model(predictions_df).where("scope = 'test'")
    return ModelOutcome(
        predictions_df,
        _build_quality_summary(
            test_metrics_df, "f1", record_count, ["accuracy", "roc_auc"]
        ),
    )


def evaluate_delay_model(delivery_risk: DataFrame) -> DataFrame:
    """Compute the confusion matrix, accuracy, F1 and ROC AUC for the test set and all orders."""
    scopes = F.when(F.col("is_test"), F.lit(["test", "all"])).otherwise(F.lit(["all"]))
    return compute_binary_metrics(
        delivery_risk.withColumn("scope", F.explode(scopes)),
        actual="is_late_actual",
        predicted="is_late_predicted",
        score="delay_probability",
        by=["scope"],
    ).withColumnRenamed("row_count", "order_count")


def predict_satisfaction(satisfaction_features: DataFrame) -> ModelOutcome:
    """Predict the review category of each delivered order. The metric is test-set macro F1."""
    scored_df, record_count = _train_and_score_orders(
        satisfaction_features, SATISFACTION_CONFIG
    )
    confidence = F.array_max("probabilities")
    predicted_index = F.array_position("probabilities", confidence) - 1
    predictions_df = scored_df.select(
        "order_id",
        "actual_review_score",
        "review_category",
        "is_test",
        F.lit(list(SATISFACTION_CONFIG.classes))[predicted_index].alias(
            "predicted_category"
        ),
        confidence.cast(PROBABILITY_TYPE).alias("confidence"),
    )
    test_metrics_df = compute_multiclass_metrics(
        predictions_df.where("is_test"),
        "review_category",
        "predicted_category",
        SATISFACTION_CONFIG.classes,
    )
    return ModelOutcome(
        predictions_df,
        _build_quality_summary(test_metrics_df, "f1_macro", record_count, ["accuracy"]),
    )


def _train_and_score_orders(
    orders_df: DataFrame, forest: RandomForestConfig
) -> tuple[DataFrame, int]:
    """Train on an 80/20 train/test split, and return all scored orders and their count.

    No orders are scored if fewer than ``MIN_LABELLED_ORDERS`` have a label.
    """
    split_df = materialize(mark_holdout(orders_df, "order_id", forest.label))
    split_counts = split_df.groupBy(forest.label, "is_test").count().collect()
    if (
        sum(count for label, _, count in split_counts if label is not None)
        < MIN_LABELLED_ORDERS
    ):
        return (
            split_df.limit(0).withColumn(
                "probabilities", F.lit([0.0] * len(forest.classes))
            ),
            0,
        )
    class_counts = {
        label: count
        for label, is_test, count in split_counts
        if label is not None and not is_test
    }
    return forest.train_and_score(split_df, "order_id", class_counts), sum(
        count for _, _, count in split_counts
    )


def _build_quality_summary(
    metrics_df: DataFrame,
    primary_metric: str,
    record_count: int,
    secondary_metrics: list[str],
) -> DataFrame:
    return metrics_df.select(
        F.col(primary_metric).alias("metric_value"),
        F.lit(record_count).cast("bigint").alias("records_scored"),
        F.to_json(F.struct(*secondary_metrics)).alias("notes"),
    ).where("records_scored > 0")
