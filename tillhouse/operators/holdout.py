"""Deterministic stratified train/test split."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.running import add_running_totals

# The block ID is the top 14 bits of a 64-bit hash, spreading each class evenly over 16,384 blocks.
_BLOCK_SHIFT_BITS = 50


def mark_holdout(
    df: DataFrame,
    key_col: str,
    label_col: str,
    test_fraction: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Add ``is_test``, true for ``test_fraction`` of each class, rounded to the nearest row.

    The test set takes the rows with the lowest hashes of their unique key, so the split is
    independent of row order and partitioning. Rows with a null label are never held out.
    """
    key_hash = F.xxhash64(F.lit(seed), key_col)
    ranked_df = add_running_totals(
        df,
        {"drawn": F.lit(1)},
        order=[key_hash, F.col(key_col)],
        block=F.shiftright(key_hash, _BLOCK_SHIFT_BITS),
        within=[label_col],
    )
    in_holdout = F.col("running_drawn") <= F.round(F.col("total_drawn") * test_fraction)
    return ranked_df.select(
        *df.columns, (F.col(label_col).isNotNull() & in_holdout).alias("is_test")
    )
