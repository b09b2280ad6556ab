"""Range clustering, so that output files cover non-overlapping key ranges."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import surrogate_key


def cluster_by_range(
    df: DataFrame,
    by: Sequence[str],
    surrogate_keys: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Range-partition and sort on the ``by`` columns. This is a no-op if ``by`` is empty.

    ``surrogate_keys`` maps each key to its source columns. Hashes do not compress, so keys are
    set to null before the shuffle and recomputed afterwards. A key that differs from its
    recomputed value is preserved through the shuffle.
    """
    if not by:
        return df
    if not surrogate_keys:
        return df.repartitionByRange(*by).sortWithinPartitions(*by)
    key_overrides, restored_keys = {}, {}
    for name, source_cols in surrogate_keys.items():
        key = F.col(name)
        recomputed_key = surrogate_key(*source_cols)
        key_overrides[name] = F.when(~key.eqNullSafe(recomputed_key), F.array(key))
        restored_keys[name] = F.when(key.isNull(), recomputed_key).otherwise(key[0])
    return cluster_by_range(df.withColumns(key_overrides), by).withColumns(
        restored_keys
    )
