"""Classification metrics computed over full prediction tables.

Each metric first counts rows by label, prediction and score. Scores have four decimal places, so
this leaves at most a few tens of thousands of counts, regardless of input size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import ratio


def compute_confusion_matrix(
    scored_df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``row_count`` for each observed pair of actual and predicted classes."""
    return scored_df.groupBy(*by, actual, predicted).agg(
        F.count("*").alias("row_count")
    )


def compute_binary_metrics(
    scored_df: DataFrame,
    actual: str,
    predicted: str,
    score: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute confusion counts, accuracy, F1 for class 1 and exact ROC AUC (ties count as 0.5)."""
    is_positive = F.col(actual) == 1
    predicted_positive = F.col(predicted) == 1
    confusion_conditions = {
        "true_positives": is_positive & predicted_positive,
        "false_positives": ~is_positive & predicted_positive,
        "true_negatives": ~is_positive & ~predicted_positive,
        "false_negatives": is_positive & ~predicted_positive,
    }
    tp, fp, tn, fn = map(F.col, confusion_conditions)
    positives, negatives = tp + fn, fp + tn
    negatives_ranked_below = (
        F.sum(negatives).over(Window.partitionBy(*by).orderBy(score)) - negatives / 2
    )
    return (
        scored_df.groupBy(*by, score)
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in confusion_conditions.items()
            ]
        )
        .withColumn("pairs_won", positives * negatives_ranked_below)
        .groupBy(*by)
        .agg(
            *[F.sum(name).alias(name) for name in [*confusion_conditions, "pairs_won"]]
        )
        .select(
            *by,
            (positives + negatives).alias("row_count"),
            *confusion_conditions,
            ratio(tp + tn, positives + negatives).alias("accuracy"),
            ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
            ratio("pairs_won", positives.cast("double") * negatives, None).alias(
                "roc_auc"
            ),
        )
    )


def compute_multiclass_metrics(
    scored_df: DataFrame, actual: str, predicted: str, classes: Sequence[str]
) -> DataFrame:
    """Compute accuracy and macro-averaged F1. An undefined per-class F1 counts as 0."""
    actual_col = F.col(actual)
    predicted_col = F.col(predicted)
    f1_scores = [
        ratio(
            2
            * F.count_if((actual_col == class_label) & (predicted_col == class_label)),
            F.count_if(actual_col == class_label)
            + F.count_if(predicted_col == class_label),
        )
        for class_label in classes
    ]
    return scored_df.agg(
        ratio(F.count_if(actual_col == predicted_col), F.count("*")).alias("accuracy"),
        (sum(f1_scores) / len(classes)).alias("f1_macro"),
    )
