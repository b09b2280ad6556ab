"""Separate possible duplicates from rows with unique keys, without shuffling rows or keys.

Only 64-bit key hashes are counted, and duplicate hashes go into a Bloom filter of bounded size.
Its false positive rate rises as it fills, so matching rows still need an exact comparison.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit cells in the Bloom filter. Each key sets bits in a single cell, at
# positions derived by right-shifting its hash by each of these offsets.
_FILTER_CELLS = 1 << 19
_FILTER_SHIFTS = (32, 38)


def build_duplicate_key_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter that matches every duplicate key. Null is treated as a regular value."""
    duplicate_hashes = (
        df.groupBy(F.xxhash64(*keys).alias("hash")).count().where("count > 1")
    )
    cell_index, mask = _get_filter_index_and_mask(F.col("hash"))
    return duplicate_hashes.groupBy(cell_index.alias("_cell")).agg(
        F.bit_or(mask).alias("_bits")
    )


def split_by_filter(
    df: DataFrame, bloom_filter: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that match the Bloom filter and those that do not.

    The key types must match those passed to ``build_duplicate_key_filter``.
    """
    cell_index, mask = _get_filter_index_and_mask(F.xxhash64(*keys))
    is_match = (cell_index == F.col("_cell")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    broadcast_filter = F.broadcast(bloom_filter)
    return df.join(broadcast_filter, is_match, "semi"), df.join(
        broadcast_filter, is_match, "anti"
    )


def _get_filter_index_and_mask(key_hash: Column) -> tuple[Column, Column]:
    first_bit, second_bit = (
        F.call_function(
            "shiftleft",
            F.expr("1L"),
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in _FILTER_SHIFTS
    )
    return key_hash.bitwiseAND(_FILTER_CELLS - 1), first_bit.bitwiseOR(second_bit)
