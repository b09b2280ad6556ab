"""Model registry: the five model specs, their output tables and the log of run metrics."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.ml import classifiers, segments
from tillhouse.ml.outcome import ModelOutcome
from tillhouse.operators.ranking import get_latest_per_key
from tillhouse.sources.store import Store

REGISTRY_TABLE = "model_registry"
CLV_VERSIONS_TABLE = "clv_model_versions"


@dataclass(frozen=True)
class ModelSpec:
    """A model definition with an optional quality threshold.

    A run is RETAINED if ``metric`` meets ``threshold``. Without a threshold it is only versioned.
    """

    name: str
    features: str
    run: Callable[[DataFrame], ModelOutcome]
    metric: str
    threshold: Decimal | None = None


# Keyed by the name of the table that stores the model's scores.
MODELS = {
    "customer_clv": ModelSpec(
        "customer_lifetime_value",
        "rfm_features",
        segments.segment_by_value,
        "silhouette_score",
    ),
    "customer_segments": ModelSpec(
        "customer_behavioral_segmentation",
        "behavior_features",
        segments.segment_by_behavior,
        "silhouette_score",
        Decimal("0.30"),
    ),
    "delivery_risk": ModelSpec(
        "delivery_delay_prediction",
        "delay_features",
        classifiers.predict_delays,
        "f1_score",
        Decimal("0.65"),
    ),
    "seller_segments": ModelSpec(
        "seller_risk_clustering",
        "seller_risk_features",
        segments.segment_sellers,
        "silhouette_score",
        Decimal("0.35"),
    ),
    "predicted_satisfaction": ModelSpec(
        "review_score_prediction",
        "satisfaction_features",
        classifiers.predict_satisfaction,
        "f1_macro",
        Decimal("0.60"),
    ),
}
REGISTERED_MODELS = tuple(
    table for table, spec in MODELS.items() if spec.threshold is not None
)


def model_version(run_time: datetime) -> str:
    return f"v{run_time:%Y%m%d_%H%M%S}"


def add_scoring_metadata(outcome: ModelOutcome, run_time: datetime) -> DataFrame:
    """Add the model version and scoring timestamp to the scores before they are stored."""
    return outcome.scores.withColumns(
        {
            "model_version": F.lit(model_version(run_time)),
            "scored_at": timestamp_ntz_literal(run_time),
        }
    )


def build_registry_entry(
    table_name: str, outcome: ModelOutcome, run_time: datetime
) -> DataFrame:
    """Build the registry row for a model run. The result is empty if the model was skipped."""
    spec = MODELS[table_name]
    value = F.col("metric_value").cast("decimal(5,4)")
    threshold = F.lit(spec.threshold).cast("decimal(5,4)")
    return outcome.quality.select(
        F.lit(spec.name).alias("model_name"),
        F.lit(spec.metric).alias("primary_metric"),
        value.alias("metric_value"),
        threshold.alias("threshold"),
        F.when(value >= threshold, "RETAINED")
        .when(value < threshold, "DROPPED")
        .alias("status"),
        "records_scored",
        F.lit(model_version(run_time)).alias("model_version"),
        timestamp_ntz_literal(run_time).alias("run_timestamp"),
        "notes",
    )


def read_run_history(store: Store) -> DataFrame:
    """Return all registered model runs, most recent first."""
    return store.read(REGISTRY_TABLE).orderBy(F.desc("run_timestamp"), "model_name")


def read_clv_versions(store: Store) -> DataFrame:
    """Return the latest run of each CLV model version, breaking ties by most records scored."""
    runs = store.read(CLV_VERSIONS_TABLE)
    notes = F.from_json("notes", "k int, features array<string>")
    latest_timestamp = runs.agg(F.max("run_timestamp")).scalar()
    return get_latest_per_key(
        runs, ["model_version"], ["run_timestamp", "records_scored"]
    ).select(
        "model_version",
        F.col("run_timestamp").alias("created_at"),
        notes["k"].alias("k"),
        F.col("records_scored").alias("n_customers"),
        notes["features"].alias("feature_columns"),
        F.col("metric_value").alias("silhouette_score"),
        (F.col("run_timestamp") == latest_timestamp).alias("is_current"),
    )
