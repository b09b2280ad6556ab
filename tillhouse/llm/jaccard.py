"""Stages of an exact Jaccard similarity self-join on document word shingles.

1. Compute each shingle's document frequency and assign it a frequency class.
2. Compute prefix signatures for each distinct set. Duplicates are represented by their smallest id.
3. Generate candidate pairs that share a signature, and prune them by set size and parity sketch.
4. Verify the remaining candidates against their full texts.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillhouse.llm.arrays import (
    to_binary_rows,
    lengths_to_offsets,
    flatten_bytes,
    run_start_mask,
)
from tillhouse.llm.corpus import deduplicate_by_id, split_by_ids
from tillhouse.llm.shingles import PrefixScheme, TokenClass, parity_sketch, shingle_sets
from tillhouse.llm.tasks import (
    BATCH_BYTES,
    Columns,
    Materializer,
    map_partitions,
    map_text_batches,
    rebatch_by_text_size,
)

# Hash bits that select a shingle's slot. Frequency classes are broadcast as one byte per slot. Each
# slot stores the highest class of its shingles, so a frequent shingle is never treated as rare.
# The class assignment does not affect the join result.
_SLOT_BITS = 24
# Target bytes of input text per shard. A task counts the shingles of one shard at a time.
_SHARD_BYTES = 4 << 20
# Number of partial counts a task may buffer before merging them into its totals.
_PENDING_COUNTS = 1 << 20
# Salt buckets for join skew: a document's pairs are spread over up to this many copies of its text.
_SALTS = 1024


class JaccardJoin:
    """Shingle set signatures of a corpus, valid as long as ``materializer`` retains its tables."""

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int,
        threshold: float,
        classes: tuple[TokenClass, ...],
        materializer: Materializer,
    ):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "threshold must lie in (0, 1], and shingle_words be at least 1"
            )
        self._texts = deduplicate_by_id(
            docs.select(F.col("doc_id").cast("long"), "text")
        )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._shingle_words = shingle_words
        self._keep = materializer
        class_of_slot = docs.sparkSession.sparkContext.broadcast(
            _classify_slots(self._texts, shingle_words, classes, materializer)
        )
        signature_fn = partial(
            _compute_signatures,
            shingle_words,
            PrefixScheme(self._threshold, classes),
            class_of_slot,
        )
        schema = (
            "doc_id long, size long, rare long, digest binary, "
            "sketch array<long>, signature array<long>, misses array<int>"
        )
        self._sets = materializer(map_text_batches(self._texts, signature_fn, schema))
        self._distinct = materializer(
            self._sets.where("size > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("copy_of"))
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``copy_of`` (lowest id with the same non-empty set)."""
        return self._sets.join(self._distinct, "digest", "left").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("copy_of", "doc_id").alias("copy_of"),
        )

    def bucket_members(self) -> DataFrame:
        """Return one row per distinct set and shared ``signature``, with each set in its own ``group``.

        ``rare`` is the number of shingles in the set that have a low document frequency.
        """
        representatives = self._distinct.select(F.col("copy_of").alias("doc_id"))
        postings = self._sets.join(representatives, "doc_id", "semi").select(
            "doc_id", "size", "rare", F.inline(F.arrays_zip("signature", "misses"))
        )
        shared_signatures = (
            postings.groupBy("signature").count().where("count > 1").select("signature")
        )
        members = self._keep(
            postings.join(self._keep(shared_signatures), "signature", "semi")
        )
        return members.withColumn("group", F.col("doc_id"))

    def links(self, pivots: DataFrame, members: DataFrame) -> DataFrame:
        """Return ``low``, ``high`` and ``similarity`` for pivots matching members of other groups."""
        max_overlap = F.expr(
            "least(pivots.size - pivots.misses, members.size - members.misses)"
        )
        id_columns = ("pivots.doc_id", "members.doc_id")
        candidates = (
            members.alias("members")
            .join(pivots.alias("pivots"), "signature")
            .where("pivots.group != members.group")
            .where(self._suffices(max_overlap, F.expr("pivots.size + members.size")))
            .select(
                F.least(*id_columns).alias("low"), F.greatest(*id_columns).alias("high")
            )
            .distinct()
        )
        return self._verified(self._keep(self._close_by_sketch(candidates)))

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        numerator, denominator = self._threshold.as_integer_ratio()
        return overlap * denominator >= (total_size - overlap) * numerator

    def _close_by_sketch(self, pairs: DataFrame) -> DataFrame:
        """Prune false-positive candidates by parity sketch to avoid shuffling their texts."""
        sketches = self._sets.select("doc_id", "size", "sketch")
        for side in ("low", "high"):
            pairs = pairs.join(
                sketches.toDF(side, f"{side}_size", f"{side}_sketch"), side
            )
        sketch_length = F.least(F.size("low_sketch"), F.size("high_sketch"))

        def xor_fold(initial: Column, sketch_col: str, word_index: Column) -> Column:
            indices = F.sequence(word_index, F.size(sketch_col) - 1, sketch_length)
            return F.aggregate(
                indices, initial, lambda acc, i: acc.bitwiseXOR(F.col(sketch_col)[i])
            )

        def add_differing_bits(count: Column, word_index: Column) -> Column:
            low_bits = xor_fold(F.lit(0).cast("long"), "low_sketch", word_index)
            return count + F.bit_count(xor_fold(low_bits, "high_sketch", word_index))

        total_size = F.col("low_size") + F.col("high_size")
        hamming_distance = F.aggregate(
            F.sequence(F.lit(0), sketch_length - 1), F.lit(0), add_differing_bits
        )
        max_overlap = F.shiftright(total_size - hamming_distance, 1)
        return pairs.where(self._suffices(max_overlap, total_size)).select(
            "low", "high"
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        salt = F.pmod(F.xxhash64("low", "high"), _SALTS).alias("salt")
        pair_docs = pairs.select(
            "*", salt, F.explode(F.array("low", "high")).alias("doc_id")
        )
        candidate_texts, _ = split_by_ids(self._texts, pair_docs)
        salted_texts = candidate_texts.join(
            pair_docs.select("doc_id", "salt").distinct(), "doc_id"
        )
        pair_texts = pair_docs.join(salted_texts, ["doc_id", "salt"]).repartition(
            "low", "high"
        )
        overlaps = map_partitions(
            pair_texts.sortWithinPartitions("low", "high"),
            partial(_compare_pairs, self._shingle_words),
            "low long, high long, overlap long, sizes long",
        )
        return overlaps.where(
            self._suffices(F.col("overlap"), F.col("sizes"))
        ).selectExpr("low", "high", "overlap / (sizes - overlap) AS similarity")


def _classify_slots(
    texts: DataFrame,
    shingle_words: int,
    classes: tuple[TokenClass, ...],
    materializer: Materializer,
) -> np.ndarray:
    """Return each slot's frequency class, based on exact document frequencies of all shingles."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    shards = min(ceil(total_bytes / _SHARD_BYTES), 1 << _SLOT_BITS)
    partial_counts = map_text_batches(
        texts,
        partial(_count, shingle_words, shards),
        "shard long, keys binary, counts binary",
    )
    class_thresholds = [token_class.min_documents for token_class in classes]

    def classify_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _frequent_slots(
            *_sum_shingle_counts(batches), class_thresholds
        ).to_batches()

    frequent_slots = partial_counts.groupBy("shard").applyInArrow(
        classify_shard, "slot int, class byte"
    )
    slots = materializer(frequent_slots).toArrow()
    class_of_slot = np.zeros(1 << _SLOT_BITS, np.int8)
    class_of_slot[slots["slot"].to_numpy()] = slots["class"].to_numpy()
    return class_of_slot


def _slot_indices(keys: np.ndarray) -> np.ndarray:
    return (keys >> (64 - _SLOT_BITS)) + (1 << (_SLOT_BITS - 1))


def _count(shingle_words: int, shards: int, batch: pa.RecordBatch) -> Columns:
    keys = np.concatenate(list(shingle_sets(batch["text"], shingle_words)))
    keys, counts = np.unique(keys, return_counts=True)
    shard_ids = _slot_indices(keys) * shards >> _SLOT_BITS
    offsets = np.append(np.flatnonzero(run_start_mask(shard_ids)), len(keys))
    return (
        shard_ids[offsets[:-1]],
        to_binary_rows(keys, offsets),
        to_binary_rows(counts.astype("i4"), offsets),
    )


def _sum_shingle_counts(
    batches: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's distinct shingles and their total counts.

    A hot shingle has a partial count from every batch of the corpus. Merging incrementally keeps
    memory proportional to the number of distinct shingles, which is bounded by the shard size.
    """
    parts, num_pending = [], 0
    for batch in batches:
        keys = np.frombuffer(flatten_bytes(batch["keys"])[0], np.int64)
        parts.append((keys, np.frombuffer(flatten_bytes(batch["counts"])[0], np.int32)))
        num_pending += len(keys)
        if num_pending > _PENDING_COUNTS:
            parts, num_pending = [_added(parts)], 0
    return _added(parts)


def _added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*parts))
    sort_order = np.argsort(keys)
    run_starts = np.flatnonzero(run_start_mask(keys[sort_order]))
    return keys[sort_order[run_starts]], np.add.reduceat(
        counts[sort_order], run_starts, dtype=np.int64
    )


def _frequent_slots(
    keys: np.ndarray, doc_frequencies: np.ndarray, class_thresholds: list[int]
) -> pa.Table:
    classes = np.searchsorted(class_thresholds, doc_frequencies, side="right").astype(
        np.int8
    )
    slots = _slot_indices(keys[classes > 0]).astype(np.int32)
    slot_classes = pa.table({"slot": slots, "class": classes[classes > 0]})
    max_classes = slot_classes.group_by("slot", use_threads=False).aggregate(
        [("class", "max")]
    )
    return max_classes.rename_columns({"class_max": "class"})


def _compute_signatures(
    shingle_words: int,
    scheme: PrefixScheme,
    class_of_slot: Broadcast,
    batch: pa.RecordBatch,
) -> Columns:
    rows = []
    for shingles in shingle_sets(batch["text"], shingle_words):
        classes = class_of_slot.value[_slot_indices(shingles)]
        num_rare = len(shingles) - np.count_nonzero(classes)
        summary = (
            len(shingles),
            num_rare,
            xxh3_128_digest(shingles),
            parity_sketch(shingles),
        )
        rows.append((*summary, *scheme.signatures(shingles, classes)))
    sizes, num_rare, digests, *array_columns = map(list, zip(*rows))
    list_arrays = [
        pa.ListArray.from_arrays(
            lengths_to_offsets([len(values) for values in column]),
            np.concatenate(column),
        )
        for column in array_columns
    ]
    return batch["doc_id"], sizes, num_rare, digests, *list_arrays


def _compare_pairs(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Compute each pair's overlap and summed set sizes. Its two texts must be consecutive rows."""
    left_shingles = None
    for batch in rebatch_by_text_size(batches, BATCH_BYTES):
        results = []
        for row_index, shingles in enumerate(
            shingle_sets(batch["text"], shingle_words)
        ):
            if left_shingles is None:
                left_shingles = shingles
            else:
                overlap = len(
                    np.intersect1d(left_shingles, shingles, assume_unique=True)
                )
                results.append((row_index, overlap, len(left_shingles) + len(shingles)))
                left_shingles = None
        row_indices, overlaps, total_sizes = (
            np.array(results, np.int64).reshape(-1, 3).T
        )
        yield batch["low"].take(row_indices), batch["high"].take(
            row_indices
        ), overlaps, total_sizes
