"""Test classifier accuracy on holdout data and verify metrics against Python references."""

from collections import Counter
from dataclasses import replace
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import FEBRUARY, JANUARY
from tests.compare import (
    assert_same_rows,
    collect_by_key,
    collect_records,
    collect_rows,
)
from tillhouse.ml import classifiers, queries
from tillhouse.ml.outcome import ModelOutcome
from tillhouse.ml.registry import (
    MODELS,
    REGISTERED_MODELS,
    REGISTRY_TABLE,
    read_run_history,
)
from tillhouse.operators.frames import create_literal_df
from tillhouse.operators.holdout import mark_holdout
from tillhouse.plans.warehouse import Warehouse

SMALL_FOREST = replace(classifiers.POST_DELIVERY_DELAY_CONFIG, trees=10, depth=4)


def f1(label_pairs: list[tuple], label) -> float:
    true_positives = label_pairs.count((label, label))
    return (
        2 * true_positives / sum(pair.count(label) for pair in label_pairs)
        if true_positives
        else 0.0
    )


def roc_auc(orders: list[dict]) -> float:
    late_scores, on_time_scores = (
        np.array(
            [
                float(row["delay_probability"])
                for row in orders
                if row["is_late_actual"] == y
            ]
        )
        for y in (1, 0)
    )
    return float((np.sign(late_scores[:, None] - on_time_scores).mean() + 1) / 2)


def logged_metric(warehouse, table_name: str) -> float:
    metrics = collect_by_key(
        warehouse.table(REGISTRY_TABLE), "model_name", "metric_value"
    )
    return float(metrics[MODELS[table_name].name])


def test_delay_metrics_match_reference_and_meet_holdout_f1_threshold(modelled):
    scores_df = modelled.table("delivery_risk")
    orders, expected = collect_records(scores_df), []
    for scope, subset in {
        "all": orders,
        "test": [row for row in orders if row["is_test"]],
    }.items():
        label_pairs = [
            (row["is_late_actual"], row["is_late_predicted"]) for row in subset
        ]
        confusion_counts = [
            label_pairs.count(pair) for pair in [(1, 1), (0, 1), (0, 0), (1, 0)]
        ]
        accuracy = (confusion_counts[0] + confusion_counts[2]) / len(subset)
        expected.append(
            (
                scope,
                len(subset),
                *confusion_counts,
                accuracy,
                f1(label_pairs, 1),
                roc_auc(subset),
            )
        )
    assert_same_rows(
        collect_rows(classifiers.evaluate_delay_model(scores_df)), expected
    )
    assert logged_metric(modelled, "delivery_risk") == pytest.approx(
        f1(label_pairs, 1), abs=6e-5
    )
    assert f1(label_pairs, 1) >= 0.65


def test_delay_forecast_uses_stratified_split_and_meets_auc_threshold(
    spark, sample_warehouse
):
    data_dir = sample_warehouse.data_dir
    store = sample_warehouse.store
    forecast_df = queries.delivery_delay_forecast(spark, data_dir, store=store)
    split_rows = collect_rows(queries.stratified_split(spark, data_dir, store=store))
    assert_same_rows(
        collect_rows(forecast_df.select("order_id", "is_late_actual", "is_test")),
        split_rows,
    )
    assert roc_auc(collect_records(forecast_df.where("is_test"))) >= 0.62


def test_satisfaction_model_scores_all_orders_and_holds_out_20_percent(modelled):
    orders = collect_records(modelled.table("predicted_satisfaction"))
    assert len(orders) == modelled.table("satisfaction_features").count()
    assert all(Decimal("0.3333") <= row["confidence"] <= 1 for row in orders)

    holdout_orders = [row for row in orders if row["is_test"]]
    label_pairs = [
        (row["review_category"], row["predicted_category"]) for row in holdout_orders
    ]
    class_counts = Counter(row["review_category"] for row in orders)
    holdout_counts = Counter(category for category, _ in label_pairs)
    assert set(holdout_counts) == set(class_counts) - {None}
    assert all(
        abs(count - class_counts[category] / 5) < 1
        for category, count in holdout_counts.items()
    )

    macro_f1 = np.mean([f1(label_pairs, category) for category in holdout_counts])
    assert logged_metric(modelled, "predicted_satisfaction") == pytest.approx(
        macro_f1, abs=6e-5
    )
    assert macro_f1 >= 0.45


def test_training_scores_are_independent_of_holdout_rows_and_partitioning(
    sample_warehouse,
):
    orders_df = mark_holdout(
        sample_warehouse.table("delay_features"), "order_id", "is_late"
    )
    perturbed_days = F.when(F.col("is_test"), -5).otherwise(F.col("delivery_days"))
    variants = [
        orders_df,
        orders_df.withColumn("delivery_days", perturbed_days).repartition(3),
    ]
    baseline_df, perturbed_df = (
        classifiers.predict_delays(df.drop("is_test"), SMALL_FOREST).scores.where(
            "NOT is_test"
        )
        for df in variants
    )
    assert_same_rows(collect_rows(baseline_df), collect_rows(perturbed_df))


def test_predict_delays_skips_small_inputs_and_handles_single_class(sample_warehouse):
    on_time_df = (
        sample_warehouse.table("delay_features")
        .where("is_late = 0")
        .orderBy("order_id")
    )
    skipped_outcome = classifiers.predict_delays(on_time_df.limit(49), SMALL_FOREST)
    assert (
        collect_rows(skipped_outcome.scores)
        == collect_rows(skipped_outcome.quality)
        == []
    )
    scores_df = classifiers.predict_delays(on_time_df.limit(50), SMALL_FOREST).scores
    assert scores_df.dtypes == skipped_outcome.scores.dtypes
    assert (
        collect_rows(scores_df.select("delay_probability", "risk_tier"))
        == [(0, "LOW RISK")] * 50
    )


@pytest.mark.parametrize("max_training_rows", [1_000_000, 8000])
def test_delay_probabilities_are_calibrated_to_observed_late_rate(
    spark, max_training_rows
):
    config = replace(
        classifiers.PURCHASE_TIME_DELAY_CONFIG, max_training_rows=max_training_rows
    )
    constant_features = [
        f"1 AS {name}" for name in config.features if name != "total_freight"
    ]
    orders_df = spark.range(40_000).selectExpr(
        "string(id) AS order_id",
        "id % 2 AS total_freight",
        "int((id % 2 = 0) = (id div 2 % 5 = 0)) AS is_late",
        *constant_features,
    )
    scores_df = classifiers.predict_delays(orders_df, config).scores
    counts_df = scores_df.groupBy(
        F.expr("order_id % 2"), F.expr("double(delay_probability)")
    ).count()
    assert sorted(collect_rows(counts_df)) == [
        (0, pytest.approx(0.2, abs=0.03), 20_000),
        (1, pytest.approx(0.8, abs=0.03), 20_000),
    ]


def test_risk_tier_upper_bounds_are_inclusive(spark):
    tiers = {
        "0": "LOW",
        "0.35": "LOW",
        "0.3501": "MEDIUM",
        "0.65": "MEDIUM",
        "1": "HIGH",
    }
    df = create_literal_df(
        spark, [(probability,) for probability in tiers], "p decimal(5,4)"
    )
    actual = collect_by_key(
        df.withColumn("tier", classifiers.risk_tier(F.col("p"))), "p", "tier"
    )
    assert actual == {
        Decimal(probability): f"{tier} RISK" for probability, tier in tiers.items()
    }


def test_registry_retains_run_history_newest_first(spark, store, odd_warehouse):
    store.overwrite("behavior_features", odd_warehouse.table("behavior_features"))
    for as_of in (JANUARY, FEBRUARY):
        Warehouse(spark, odd_warehouse.data_dir, store, as_of).publish_models(
            ["customer_segments"]
        )
    assert collect_rows(read_run_history(store).select("run_timestamp")) == [
        (FEBRUARY,),
        (JANUARY,),
    ]
    assert set(collect_rows(store.read("customer_segments").select("scored_at"))) == {
        (FEBRUARY,)
    }


def test_model_registry_returns_only_current_run_rows(
    spark, store, odd_warehouse, monkeypatch
):
    for table_name in REGISTERED_MODELS:
        stub_model = replace(
            MODELS[table_name], run=lambda df: ModelOutcome.measured(df, 0.5, 1, "{}")
        )
        monkeypatch.setitem(MODELS, table_name, stub_model)
        store.overwrite(stub_model.features, odd_warehouse.table(stub_model.features))
    store.overwrite("fact_orders", odd_warehouse.table("fact_orders"))
    for _ in range(2):
        assert (
            queries.model_registry(spark, odd_warehouse.data_dir, store=store).count()
            == 4
        )
    assert read_run_history(store).count() == 8
