"""Count every n-gram in a corpus, along with the statistics needed for Kneser-Ney smoothing.

A text has more distinct n-grams than words, so the job is limited by disk space. Counts are
therefore stored in compressed blocks partitioned by key range, and computed in a few passes, each
of which releases its shuffle files before the next. The table is bucketed by shard so that lookups
do not shuffle it again.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets, run_start_mask
from tillhouse.llm.blocks import (
    partition_by_key,
    batch_blocks,
    pack,
    sort_keys,
    narrowest_dtype,
    unpack_all,
    unpack_narrow,
)
from tillhouse.llm.tasks import (
    BATCH_BYTES,
    Columns,
    map_groups,
    map_partitions,
    map_text_batches,
)
from tillhouse.llm.words import hash_words, hash_ngram_columns
from tillhouse.sources.scratch import materialize_in_buckets, releasing_shuffles

# "adjusted" is the raw count at the highest order, and otherwise the continuation count (the number
# of distinct preceding words). The remaining columns describe the n-gram as a context: the sum of
# its successors' adjusted counts, and how many of those counts are 1, 2 and 3 or more.
ENTRY_COLUMNS = ("key", "count", "adjusted", "total", "once", "twice", "more")

# Start-of-text and end-of-text symbols.
_START, _END = 1, 2
# Target tokens per shard. A task holds one shard in memory at a time.
_SHARD_TOKENS = 300_000
_SHARDS_PER_BUCKET = 4
# Each pass rescans all the encoded text, so passes are capped and small inputs use only one.
_MAX_PASSES = 8
_SHARDS_PER_PASS = 8


class _Ngrams(NamedTuple):
    """Distinct n-grams of one length. ``symbols`` has one array per position."""

    keys: np.ndarray
    symbols: list[np.ndarray]
    counts: np.ndarray
    adjusted: np.ndarray


def encode_texts(texts: DataFrame) -> DataFrame:
    """Tokenize ``text`` into one row per batch: a ``tokens`` count and a packed ``words`` block."""
    return map_text_batches(
        texts.select("text"), _encode_batch, "tokens long, words binary"
    )


def compute_shard_count(encoded: DataFrame) -> int:
    return ceil((encoded.agg(F.sum("tokens")).first()[0] or 1) / _SHARD_TOKENS)


def count_distinct_words(encoded: DataFrame) -> int:
    """Count the distinct words, including the end-of-text symbol."""
    partition_vocabulary = partial(
        _partition_vocabulary, ceil(compute_shard_count(encoded) / _SHARDS_PER_BUCKET)
    )
    partitioned = map_partitions(
        encoded, partition_vocabulary, "shard long, block binary"
    )
    counts = map_groups(partitioned, "shard", _count_distinct_keys, "words long")
    return counts.agg(F.sum("words")).first()[0] or 0


def count_ngrams(encoded: DataFrame, order: int, shards: int) -> DataFrame:
    """Count all n-grams up to ``order``.

    Returns ``shard``, ``length`` and ``block``. Use ``read_entries`` to decode the blocks.

    Windows are grouped by word pair, so each group sees all left and right contexts of its pairs.
    This fully determines the entries of n-grams ending in a pair, while unigram entries, the hot
    keys, only need to be summed.
    """
    passes = min(ceil(shards / _SHARDS_PER_PASS), _MAX_PASSES)
    num_buckets = ceil(shards / _SHARDS_PER_BUCKET)
    pass_results = []
    for part in range(passes):
        partition_windows = partial(
            _partition_windows, order, ceil(shards / passes), part, passes
        )
        partitioned = map_partitions(
            encoded, partition_windows, "shard long, block binary"
        )
        partial_counts = map_groups(
            partitioned,
            "shard",
            partial(_count_windows, order, shards),
            "shard long, block binary",
        ).repartition(num_buckets, "shard")
        pass_results.append(
            map_groups(
                partial_counts,
                "shard",
                _merged,
                "shard long, length long, block binary",
            )
        )
    with releasing_shuffles(encoded.sparkSession):
        return materialize_in_buckets(pass_results, "shard", num_buckets)


def read_entries(shard: pa.Table, length: int) -> list[np.ndarray]:
    """Return ``ENTRY_COLUMNS`` for a shard's distinct n-grams of one length, in narrow dtypes."""
    blocks = shard["block"].filter(pc.equal(shard["length"], length)).to_pylist()
    keys, *stats = (
        _unpack_with_keys(blocks)
        if blocks
        else [np.empty(0, np.int64)] * len(ENTRY_COLUMNS)
    )
    # Only unigrams are counted in more than one pass.
    return _sum_by_key(keys, stats)[1] if length == 1 else [keys, *stats]


def encode(texts: pa.Array) -> list[np.ndarray]:
    """Dictionary-encode texts into vocabulary keys, token ids and per-text word counts."""
    keys, words_per_text = hash_words(texts)
    words = pa.array(keys).dictionary_encode()
    vocabulary = np.append([_START, _END], words.dictionary.to_numpy())
    return [vocabulary, words.indices.to_numpy().view(np.uint32) + 2, words_per_text]


def pad_token_ids(
    token_ids: np.ndarray, words_per_text: np.ndarray, order: int
) -> np.ndarray:
    """Append an end id (1) to each text and pad with ``order`` start ids (0) on either side."""
    offsets = lengths_to_offsets(order + words_per_text.astype(np.int64) + 1)
    is_word = np.ones(offsets[-1] + order, bool)
    is_word[offsets[:, None] + np.arange(-1, order)] = False
    padded_ids = np.zeros(len(is_word), np.int64)
    padded_ids[is_word] = token_ids
    padded_ids[offsets[1:] - 1] = 1
    return padded_ids


def _unpack_with_keys(blocks: Sequence[bytes]) -> list[np.ndarray]:
    """Unpack blocks, casting the leading key column to int64 and leaving the rest as stored."""
    keys, *value_columns = unpack_narrow(blocks)
    return [keys.astype(np.int64, copy=False), *value_columns]


def _encode_batch(batch: pa.RecordBatch) -> Columns:
    _, token_ids, words_per_text = encoded = encode(batch["text"])
    return [len(token_ids) + len(words_per_text)], [pack(encoded)]


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    return (
        _unpack_with_keys([block.as_py()])
        for batch in batches
        for block in batch["words"]
    )


def _partition_vocabulary(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for vocabulary, _, _ in _decode_batches(batches):
        keys = np.sort(vocabulary[1:])
        yield partition_by_key(keys, [keys], shards)


def _count_distinct_keys(group: pa.Table) -> Columns:
    (keys,) = unpack_all(group["block"].to_pylist())
    return [[np.count_nonzero(run_start_mask(np.sort(keys)))]]


def _partition_windows(
    order: int, groups: int, part: int, passes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Partition one pass's highest-order n-grams by their last two words.

    Each n-gram is emitted as a window that also includes the following symbol.
    """
    suffix_length = min(order, 2)
    for vocabulary, token_ids, words_per_text in _decode_batches(batches):
        token_ids = pad_token_ids(token_ids, words_per_text, order)
        # Assign pairs to passes using one byte per word, so each pass hashes only its own n-grams.
        pass_keys = vocabulary.astype(np.uint8).take(token_ids)
        pass_keys = (
            pass_keys[order - suffix_length : -suffix_length] * 2
            + pass_keys[order - 1 : -1]
        )
        starts = np.flatnonzero(pass_keys.astype(np.uint16) * passes >> 8 == part)
        columns = [
            vocabulary.take(token_ids[offset:].take(starts))
            for offset in range(order + 1)
        ]
        first_rows, (_, counts) = _sum_by_key(
            hash_ngram_columns(columns), [np.ones(len(starts), bool)]
        )
        suffix_keys, sort_order = sort_keys(
            hash_ngram_columns(columns[order - suffix_length : -1]).take(first_rows)
        )
        rows = first_rows.take(sort_order)
        windows = [counts.take(sort_order), *[column.take(rows) for column in columns]]
        yield partition_by_key(suffix_keys, windows, groups)


def _count_windows(order: int, shards: int, group: pa.Table) -> Columns:
    blocks = group["block"].to_pylist()
    current_ngrams = None
    next_ngrams = None
    # Aggregate in batches so that a frequent pair needs memory only for its distinct contexts.
    for block_batch in batch_blocks(blocks, 4 * BATCH_BYTES):
        counts, *symbols = unpack_all(block_batch)
        current_ngrams = _add_highest_order_ngrams(current_ngrams, symbols[:-1], counts)
        next_ngrams = _add_highest_order_ngrams(next_ngrams, symbols[1:], counts)
    ngrams, successors = [], []
    for length in range(order, 0, -1):
        ngrams.append(current_ngrams)
        if length > 1:
            successors.append(next_ngrams if length > 2 else current_ngrams)
            current_ngrams = _distinct(
                current_ngrams.symbols[1:], current_ngrams.counts
            )
        if length > 3:
            next_ngrams = _distinct(next_ngrams.symbols[1:], next_ngrams.counts)
    entries = _build_entries(ngrams, successors)
    return partition_by_key(entries[0], entries, shards)


def _merged(shard: pa.Table) -> Columns:
    """Merge a shard's partial counts into one block per n-gram length, with one entry per key."""
    keys, lengths, *stats = _unpack_with_keys(shard["block"].to_pylist())
    blocks = {}
    for length in np.flatnonzero(np.bincount(lengths)).tolist():
        rows = np.flatnonzero(lengths == length)
        blocks[length] = pack(
            _sum_by_key(keys.take(rows), (column.take(rows) for column in stats))[1]
        )
    return (
        [shard["shard"][0].as_py()] * len(blocks),
        list(blocks),
        list(blocks.values()),
    )


def _sum_by_key(
    keys: np.ndarray, columns: Iterable[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sum each column by key, returning one row index per key and ``[distinct_keys, *sums]``."""
    keys, sort_order = sort_keys(keys)
    is_first = run_start_mask(keys)
    run_starts = np.flatnonzero(is_first)
    duplicate_positions = np.flatnonzero(~is_first)
    first_rows = sort_order.take(run_starts)
    duplicate_rows = sort_order.take(duplicate_positions)
    group_indices = duplicate_positions - np.arange(1, len(duplicate_positions) + 1)
    sums = [keys.take(run_starts)]
    for column in columns:
        sums.append(column.take(first_rows).astype(np.int64, copy=False))
        np.add.at(
            sums[-1],
            group_indices,
            column.take(duplicate_rows).astype(np.int64, copy=False),
        )
    return first_rows, sums


def _distinct(symbols: Sequence[np.ndarray], counts: np.ndarray) -> _Ngrams:
    """Deduplicate n-grams, summing counts and setting ``adjusted`` to the number of merged rows."""
    first_rows, (keys, *sums) = _sum_by_key(
        hash_ngram_columns(symbols), [counts, np.ones(len(counts), bool)]
    )
    return _Ngrams(keys, [column.take(first_rows) for column in symbols], *sums)


def _add_highest_order_ngrams(
    ngrams: _Ngrams | None, symbols: Sequence[np.ndarray], counts: np.ndarray
) -> _Ngrams:
    """Accumulate highest-order n-grams, skipping those that end in a start symbol (padding)."""
    is_valid = symbols[-1] != _START
    columns = [column[is_valid] for column in (counts, *symbols)]
    if ngrams:
        columns = list(
            map(np.concatenate, zip([ngrams.counts, *ngrams.symbols], columns))
        )
    ngrams = _distinct(columns[1:], columns[0])
    return ngrams._replace(adjusted=ngrams.counts)


def _build_entries(
    ngrams: Sequence[_Ngrams], successors: Sequence[_Ngrams]
) -> list[np.ndarray]:
    """Return sorted keys, lengths and stats for ``ngrams`` and the contexts of ``successors``."""
    key_arrays = [grams.keys for grams in ngrams] + [
        hash_ngram_columns(grams.symbols[:-1]) for grams in successors
    ]
    keys, sort_order = sort_keys(np.concatenate(key_arrays))
    is_first = run_start_mask(keys)
    keys, entry_indices = keys.compress(is_first), np.empty(len(keys), np.int32)
    entry_indices[sort_order] = np.cumsum(is_first, dtype=np.int32) - 1
    entry_indices = np.split(
        entry_indices.astype(np.int64),
        np.cumsum([len(array) for array in key_arrays[:-1]]),
    )
    lengths = np.empty(len(keys), np.uint8)
    # No statistic can exceed the sum of all counts.
    upper_bound = sum(int(grams.counts.sum()) for grams in (*ngrams, *successors))
    counts, adjusted, totals = np.zeros((3, len(keys)), narrowest_dtype(upper_bound))
    counts_of_counts = np.zeros(3 * len(keys), totals.dtype)
    for grams, rows in zip(ngrams, entry_indices):
        lengths[rows] = len(grams.symbols)
        counts[rows], adjusted[rows] = grams.counts, grams.adjusted
    for grams, rows in zip(successors, entry_indices[len(ngrams) :]):
        lengths[rows] = len(grams.symbols) - 1
        np.add.at(totals, rows, grams.adjusted.astype(totals.dtype))
        count_bins = np.minimum(grams.adjusted, 3) - 1
        np.add.at(
            counts_of_counts,
            count_bins * len(keys) + rows,
            counts_of_counts.dtype.type(1),
        )
    return [keys, lengths, counts, adjusted, totals, *np.split(counts_of_counts, 3)]
