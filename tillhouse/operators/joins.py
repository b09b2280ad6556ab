"""Join helpers for skewed or nullable join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Perform a many-to-one lookup join on a key that may be heavily skewed.

    Spark broadcasts the lookup if its runtime size is small. Otherwise adaptive query execution
    (AQE) splits skewed partitions across tasks, but only if both sides are shuffled specifically
    for this join and no downstream operator relies on its partitioning. A lookup produced by
    ``groupBy(key)`` violates the first condition, and a downstream ``groupBy(key)`` the second.
    Adding the key's hash to the join keys gives the join its own partitioning, satisfying both.
    """
    key_hash = F.xxhash64(key)
    return (
        df.withColumn("_key_hash", key_hash)
        .join(lookup_df.withColumn("_key_hash", key_hash), ["_key_hash", key], how)
        .drop("_key_hash")
    )


def join_prunable_lookup(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Perform a left ``join_lookup`` that Spark can eliminate when no lookup column is used.

    The optimizer removes the join and the lookup's scans only if it can prove the key is unique.
    """
    return join_lookup(df, lookup_df.dropDuplicates([key]), key, "left")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe equality on the join keys."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
