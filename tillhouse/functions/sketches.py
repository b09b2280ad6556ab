"""Approximate distinct counts using mergeable HyperLogLog (HLL) sketches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sketch with 2 ** 14 buckets has a standard error of 0.8% and takes about 16 kB.
SKETCH_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate non-null values into an HLL sketch, hashed first so empty strings are counted."""
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), SKETCH_BITS
    )
