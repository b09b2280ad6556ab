"""Shared DataFrame helpers: deduplication, id filtering, bounded sampling and frequency cutoffs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tasks import Materializer
from tillhouse.operators.ranking import get_latest_per_key

# Minimum size counted per sampled row, so that a byte limit also bounds the row count.
_SAMPLED_ROW_BYTES = 64
# Maximum number of 64-bit words in a broadcast id bitmap, regardless of the number of ids.
_BITMAP_CELLS = 1 << 20


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``order_col`` for each id.

    Uniqueness is checked on the ids first, to avoid shuffling text when there are no duplicates.
    """
    valid_df = df.where(F.col(id_col).isNotNull())
    if (
        valid_df.groupBy(id_col)
        .agg(F.count("*").alias("rows"))
        .where("rows > 1")
        .isEmpty()
    ):
        return valid_df
    packed_df = valid_df.select(id_col, order_col, F.struct("*").alias("whole_row"))
    return get_latest_per_key(packed_df, [id_col], [order_col]).select("whole_row.*")


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into those whose ``doc_id`` may be in ``ids`` and definite non-matches.

    Only the candidates need to be joined, which avoids shuffling most of the text. A very large
    set of ids saturates the bitmap filter, making every document a candidate.
    """
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), 64 * _BITMAP_CELLS)
    cell = F.shiftright(slot, 6).alias("cell")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
    bitmap = ids.groupBy(cell).agg(F.bit_or(bit).alias("bits"))
    hashed_df = docs.select(cell, bit.alias("bit"), F.struct("*").alias("doc"))
    joined_df = hashed_df.join(F.broadcast(bitmap), "cell", "left")
    is_set = F.zeroifnull("bits").bitwiseAND(F.col("bit")) != 0
    return joined_df.where(is_set).select("doc.*"), joined_df.where(~is_set).select(
        "doc.*"
    )


def semi_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``, preserving column order."""
    candidates, _ = split_by_ids(docs, ids)
    return candidates.join(ids, candidates["doc_id"] == ids["doc_id"], "semi")


def anti_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids``, preserving column order."""
    candidates, unmatched_df = split_by_ids(docs, ids)
    return unmatched_df.union(
        candidates.join(ids, candidates["doc_id"] == ids["doc_id"], "anti")
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for documents in ``fold``, assigned by the CRC-32 of the id string."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_bytes: int, materializer: Materializer
) -> DataFrame:
    """Return full texts joined to ``labels``, sampled uniformly if needed to fit ``max_bytes``.

    Documents are bucketed by a hash of their id. Bucket sizes shrink geometrically, so there are
    at most about 4,000 buckets and some are small at any table size. Buckets are selected greedily
    if they fit in the remaining budget.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id"), 2) + 1) / 2.0**62
    doc_sizes = docs.select(
        "doc_id",
        F.floor(-64 * F.log2(uniform)).alias("lot"),
        F.greatest(F.octet_length("text"), F.lit(_SAMPLED_ROW_BYTES)).alias("bytes"),
    )
    labelled_df = materializer(doc_sizes.join(labels, "doc_id"))
    selected_buckets, remaining_bytes = [], max_bytes
    for bucket, size in sorted(
        labelled_df.groupBy("lot").sum("bytes").collect(), reverse=True
    ):
        if size <= remaining_bytes:
            selected_buckets.append(bucket)
            remaining_bytes -= size
    sample = labelled_df.where(
        F.expr(f"lot IN ({', '.join(map(str, [-1, *selected_buckets]))})")
    )
    return docs.select("doc_id", "text").join(
        F.broadcast(sample.select(labels.columns)), "doc_id"
    )


def find_level_cutoff(df: DataFrame, level: Column, max_rows: int) -> int:
    """Return the lowest integer cutoff such that at most ``max_rows`` rows have ``level >= cutoff``.

    If all rows fit, returns the minimum level, or 0 for an empty table. Only a histogram of levels
    is collected to the driver. Counts that sum to n have fewer than sqrt(2n) distinct values, and
    rounded logarithms have even fewer.
    """
    histogram = sorted(df.groupBy(level).count().collect(), reverse=True)
    for value, count in histogram:
        max_rows -= count
        if max_rows < 0:
            return value + 1
    return histogram[-1][0] if histogram else 0
