"""Hash-based surrogate keys, which fact tables can compute without joining to a dimension."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel for null key components. Existing downstream keys depend on this exact value.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of one or more columns concatenated with hyphens. Never null."""
    parts = [
        F.coalesce(F.col(name).cast("string"), F.lit(NULL_KEY_PART)) for name in columns
    ]
    return F.md5(F.concat_ws("-", *parts))
