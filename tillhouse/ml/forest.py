"""A class-balanced random forest that is fitted on a training split and scores the full table."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import compress

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
ROWS_PER_PARTITION = 100_000
MIN_PARTITIONS = 8
# Weights are multiples of this step, so their sums are exact and independent of task order.
_WEIGHT_STEP = 2**-10


@dataclass(frozen=True)
class RandomForestConfig:
    """The features, label and hyperparameters of a random forest.

    ``min_leaf_share`` is the minimum fraction of total weight per leaf, which limits overfitting to
    noisy labels. Training sets above ``max_training_rows`` are sampled uniformly to about that size.
    """

    features: tuple[str, ...]
    label: str
    classes: tuple
    trees: int
    depth: int
    min_leaf_share: float = 0.0
    max_training_rows: int = 5_000_000

    def train_and_score(
        self, df: DataFrame, key: str, class_counts: Mapping
    ) -> DataFrame:
        """Train on labelled rows where ``is_test`` is false, and add ``probabilities`` to all rows.

        ``class_counts`` holds training row counts per class. Probabilities follow ``classes`` order.
        Scoring requires no shuffle.
        """
        feature_array = F.array(
            *[F.col(name).cast("double") for name in self._varying_features(df)]
        )
        features_df = df.withColumn("features", array_to_vector(feature_array))
        model = RandomForestClassifier(
            weightCol="weight",
            numTrees=self.trees,
            maxDepth=self.depth,
            minWeightFractionPerNode=self.min_leaf_share,
            cacheNodeIds=True,
            seed=SEED,
        ).fit(self._training_rows(features_df, key, class_counts))
        scored_df = (
            model.setRawPredictionCol("").setPredictionCol("").transform(features_df)
        )
        return scored_df.select(
            *df.columns, vector_to_array("probability").alias("probabilities")
        )

    def _is_taught(self) -> Column:
        return ~F.col("is_test") & F.col(self.label).isNotNull()

    def _varying_features(self, df: DataFrame) -> Sequence[str]:
        """Drop constant features: MLlib stops splitting a node if it samples only those, degrading scores."""
        non_constant_checks = [F.min(name) < F.max(name) for name in self.features]
        non_constant_mask = (
            df.where(self._is_taught()).agg(*non_constant_checks).first()
        )
        return list(compress(self.features, non_constant_mask)) or self.features

    def _training_rows(
        self, features_df: DataFrame, key: str, class_counts: Mapping
    ) -> DataFrame:
        """Return the weighted training rows, partitioned and sorted only by their unique key.

        MLlib seeds its RNG per partition and consumes random values in row order. This layout makes
        sampling independent of the input files and cluster configuration, and reproducible when a
        partition is recomputed after an executor is lost.
        """
        total_count = sum(class_counts.values())
        sample_size = min(total_count, self.max_training_rows)
        balanced_count = total_count / len(class_counts)
        class_weights = [
            round(
                balanced_count
                / class_counts.get(class_label, balanced_count)
                / _WEIGHT_STEP
            )
            * _WEIGHT_STEP
            for class_label in self.classes
        ]
        label_index = F.array_position(F.lit(list(self.classes)), F.col(self.label)) - 1
        # Declare the class count so the probability vector includes classes absent from training.
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(self.classes)}}
        return (
            features_df.where(self._is_taught())
            .where(F.pmod(F.xxhash64(key), total_count) < sample_size)
            .repartition(
                max(MIN_PARTITIONS, math.ceil(sample_size / ROWS_PER_PARTITION)), key
            )
            .sortWithinPartitions(key)
            .select(
                "features",
                label_index.alias("label", metadata=label_metadata),
                F.lit(class_weights)[label_index].alias("weight"),
            )
        )
