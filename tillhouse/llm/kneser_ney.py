"""An interpolated modified Kneser-Ney n-gram model, fitted by aggregation and applied with a join.

Smoothing follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998). The model stores counts because they compress better than probabilities. A word's
probability is computed at scoring time from the n-grams ending at that word and the previous one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets, row_sums, run_start_mask
from tillhouse.llm.blocks import (
    partition_by_key,
    make_hash_lookup,
    first_length,
    batch_blocks,
    pack,
    pack_slices,
    sort_keys,
    narrowest_dtype,
    unpack,
    unpack_all,
    unpack_narrow,
)
from tillhouse.llm.corpus import find_level_cutoff, deduplicate_by_id
from tillhouse.llm.ngram_counts import (
    ENTRY_COLUMNS,
    count_ngrams,
    count_distinct_words,
    encode,
    encode_texts,
    read_entries,
    pad_token_ids,
    compute_shard_count,
)
from tillhouse.llm.tasks import (
    BATCH_BYTES,
    Columns,
    Materializer,
    map_groups,
    map_text_batches,
    workspace,
)
from tillhouse.llm.words import hash_ngrams
from tillhouse.operators.frames import union_all
from tillhouse.sources.scratch import materialize

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_ENTRY_SCHEMA = ", ".join(f"{name} long" for name in ENTRY_COLUMNS)
# Documents are scored in passes so that shuffle files can be freed in between. Each pass scans the
# whole model, so the number of passes is capped and small inputs use only one.
_MAX_PASSES = 6
_PASS_BYTES = 64 << 20
# Hashing scans its arrays many times, so words are processed in chunks that fit in the CPU cache.
_CACHED_WORDS = 1 << 14


@dataclass(frozen=True)
class NgramModel:
    """A fitted Kneser-Ney n-gram model.

    ``counts`` is the output of ``count_ngrams``, and ``root`` holds the empty context's statistics.
    ``discounts[n - 1]`` holds the n-gram discounts for adjusted counts of 0, 1, 2 and 3+.
    ``even_share`` is the uniform probability that unigrams back off to.
    """

    order: int
    counts: DataFrame
    shards: int
    discounts: np.ndarray
    root: np.ndarray
    even_share: float

    @property
    def weights(self) -> DataFrame:
        """One row per n-gram with ``key``, ``count`` and the other ``ENTRY_COLUMNS`` statistics."""
        return self.seen_at_least(0)

    def seen_at_least(self, times: int) -> DataFrame:
        return map_groups(
            self.counts,
            "shard",
            partial(_filter_by_min_count, self.order, times),
            _ENTRY_SCHEMA,
        )


def fit_kneser_ney(
    texts: DataFrame, order: int = 3, min_vocabulary: int = 0
) -> NgramModel:
    """Fit a model, treating each ``text`` as one sentence. Duplicate rows are counted each time.

    Words are split on ASCII whitespace, with A-Z lowercased. Null text is treated as empty. Unigrams
    are interpolated with a uniform distribution over the vocabulary plus one unknown token, so a
    model fitted on no text assigns probability 1 to everything. Perplexities of two models are only
    comparable if their uniform probabilities match: pass the ``vocabulary_size`` of their combined
    texts as ``min_vocabulary``.

    To tokenize only once across several calls, pass a materialized result of ``encode_texts``.
    """
    with workspace(texts.sparkSession) as materializer:
        encoded = _ensure_encoded(texts, materializer)
        shards = compute_shard_count(encoded)
        counts = count_ngrams(encoded, order, shards)
    shard_histograms = map_groups(
        counts,
        "shard",
        partial(_count_of_counts, order),
        "length long, level long, grams long, total long",
    )
    count_of_counts, totals = np.zeros((2, order, 6), np.int64)
    histogram = shard_histograms.groupBy("length", "level").sum("grams", "total")
    for length, level, num_ngrams, total in histogram.collect():
        count_of_counts[length - 1, level], totals[length - 1, level] = (
            num_ngrams,
            total,
        )
    root = np.array(
        [totals[0].sum(), *count_of_counts[0, 1:3], count_of_counts[0, 3:].sum()]
    )
    vocab_size = int(root[1:].sum())
    uniform_probability = (
        1 / (max(vocab_size, min_vocabulary) + 1) if vocab_size else 1.0
    )
    discounts = np.array(
        [[0.0, *_estimate_discounts(row[1:5].tolist())] for row in count_of_counts]
    )
    return NgramModel(order, counts, shards, discounts, root, uniform_probability)


def vocabulary_size(texts: DataFrame) -> int:
    """Count the distinct words in the ``text`` column, including the end-of-text token."""
    with workspace(texts.sparkSession) as materializer:
        return count_distinct_words(_ensure_encoded(texts, materializer))


def compute_perplexities(
    docs: DataFrame, model: NgramModel, broadcast_ngrams: int = 1 << 20
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` (words plus end token), ``log10_probability`` and ``perplexity``.

    Up to ``broadcast_ngrams`` n-grams that occur in most batches are broadcast and looked up locally.
    Every other n-gram is requested from the model's shards once per batch.

    Null text is treated as empty. Rows with a null ``doc_id`` are dropped, and rows are deduplicated
    by id, keeping the maximum text. Other columns are ignored.
    """
    spark = docs.sparkSession
    schema = "batch long, shard long, is_text boolean, block binary"
    with workspace(spark) as materializer:
        frequent = spark.sparkContext.broadcast(
            _collect_frequent_ngrams(model, broadcast_ngrams, materializer)
        )
        request_fn = partial(
            _build_lookup_requests, model.order, model.shards, frequent
        )
        resolve_fn = partial(_resolve_lookup_requests, model.order)
        score_fn = partial(
            _score_batch, model.discounts, model.root, model.even_share, frequent
        )
        pass_results = []
        for texts in _split_into_passes(docs):
            # Sort so that a retried task produces the same batches.
            requests = map_text_batches(
                texts.sortWithinPartitions("doc_id"), request_fn, schema
            ).groupBy("shard")
            responses = requests.cogroup(model.counts.groupBy("shard")).applyInArrow(
                resolve_fn, schema
            )
            scored = map_groups(
                responses,
                "batch",
                score_fn,
                "doc_id long, n_tokens long, log10_probability double",
            )
            pass_results.append(materialize(scored))
    perplexity = F.pow(10.0, -F.col("log10_probability") / F.col("n_tokens"))
    return union_all(pass_results).withColumn("perplexity", perplexity)


def _ensure_encoded(texts: DataFrame, materializer: Materializer) -> DataFrame:
    return (
        texts
        if texts.columns == ["tokens", "words"]
        else materializer(encode_texts(texts))
    )


def _count_of_counts(order: int, shard: pa.Table) -> Columns:
    """Count n-grams and sum their adjusted counts, grouped by length and adjusted count (0-4, 5+)."""
    rows = []
    for length in range(1, order + 1):
        adjusted = read_entries(shard, length)[ENTRY_COLUMNS.index("adjusted")]
        histogram = np.bincount(np.minimum(adjusted, 5), minlength=6)
        rows += [
            (length, level, histogram[level], level * histogram[level])
            for level in range(5)
        ]
        rows.append(
            (length, 5, histogram[5], adjusted[adjusted >= 5].sum(dtype=np.int64))
        )
    return list(map(list, zip(*rows)))


def _estimate_discounts(count_of_counts: Sequence[int]) -> Sequence[float]:
    """Estimate discounts from the number of n-grams with adjusted counts of 1, 2, 3 and 4."""
    if not all(count_of_counts):
        return _FALLBACK_DISCOUNTS
    scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    estimates = [
        k - (k + 1) * scale * count_of_counts[k] / count_of_counts[k - 1]
        for k in (1, 2, 3)
    ]
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def _filter_by_min_count(order: int, times: int, shard: pa.Table) -> Columns:
    parts = []
    for length in range(1, order + 1):
        entries = read_entries(shard, length)
        row_indices = np.flatnonzero(entries[ENTRY_COLUMNS.index("count")] >= times)
        parts.append([column.take(row_indices).astype(np.int64) for column in entries])
    return list(map(np.concatenate, zip(*parts)))


def _collect_frequent_ngrams(
    model: NgramModel, max_ngrams: int, materializer: Materializer
) -> list[np.ndarray]:
    """Collect frequent n-gram keys in ascending order, with their columns from ``adjusted`` onward."""
    # One shard corresponds to about half a batch of training text.
    candidates = materializer(model.seen_at_least(model.shards))
    min_count = find_level_cutoff(candidates, F.col("count"), max_ngrams)
    frequent = (
        candidates.where(F.col("count") >= min_count)
        .drop("count")
        .toArrow()
        .sort_by("key")
    )
    return [column.to_numpy() for column in frequent.columns]


def _split_into_passes(docs: DataFrame) -> list[DataFrame]:
    """Deduplicate by id and split into id ranges, so each pass can skip files outside its range."""
    doc_id = F.col("doc_id")
    texts = docs.select("doc_id", "text").where(doc_id.isNotNull())
    doc_stats = texts.groupBy(doc_id).agg(
        F.count("*").alias("rows"), F.max(F.octet_length("text")).alias("bytes")
    )
    percentiles = F.percentile_approx(doc_id, [step / 100 for step in range(100)])
    max_rows_per_id, total_bytes, id_percentiles = doc_stats.agg(
        F.max("rows"), F.sum("bytes"), percentiles
    ).first()
    remaining = texts if max_rows_per_id == 1 else deduplicate_by_id(texts)
    splits = []
    num_passes = min(ceil((total_bytes or 1) / _PASS_BYTES), _MAX_PASSES)
    for boundary in sorted(
        {id_percentiles[100 * i // num_passes] for i in range(1, num_passes)}
    ):
        splits.append(remaining.where(doc_id < boundary))
        remaining = remaining.where(doc_id >= boundary)
    return [*splits, remaining]


def _ngram_keys(
    vocabulary: np.ndarray, token_ids: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return keys for distinct words, then all bigrams in text order, etc., with offsets per length."""
    offsets = lengths_to_offsets(
        [len(vocabulary), *[len(token_ids) - n for n in range(1, order)]]
    )
    keys = np.empty(offsets[-1], np.int64)
    unigram_keys, *higher_order_keys = np.split(keys, offsets[1:-1])
    unigram_keys[:] = hash_ngrams(vocabulary, 1)
    for start in range(0, len(token_ids), _CACHED_WORDS):
        word_keys = vocabulary.take(token_ids[start : start + _CACHED_WORDS + order])
        for length, ngram_keys in enumerate(higher_order_keys, start=2):
            ngram_keys[start : start + _CACHED_WORDS] = hash_ngrams(word_keys, length)[
                :_CACHED_WORDS
            ]
    return keys, offsets


def _split_frequent(
    keys: np.ndarray, frequent: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Match ``frequent`` against ``keys``, which must be sorted in ascending order.

    Returns a mask over ``keys`` marking the first occurrence of each frequent key, and a mask over
    ``frequent`` marking the keys that were found.
    """
    indices = np.searchsorted(keys, frequent)
    is_present = keys.take(indices, mode="clip") == frequent
    is_frequent = np.zeros(len(keys), bool)
    is_frequent[indices[is_present]] = True
    return is_frequent, is_present


def _build_lookup_requests(
    order: int, shards: int, frequent: Broadcast, batch: pa.RecordBatch
) -> Columns:
    """Build a block of lookup keys per shard, plus an encoded text block to join with the responses."""
    doc_ids = batch["doc_id"].cast(pa.int64()).to_numpy()
    vocabulary, token_ids, text_lengths = encoded = encode(batch["text"])
    keys, _ = _ngram_keys(
        vocabulary, pad_token_ids(token_ids, text_lengths, order), order
    )
    keys.sort()
    keys = keys.compress(
        run_start_mask(keys) & ~_split_frequent(keys, frequent.value[0])[0]
    )
    shard_ids, blocks = partition_by_key(keys, [keys], shards)
    batch_id = int(doc_ids[0])
    return (
        [batch_id] * (len(blocks) + 1),
        [*shard_ids, int(hash_ngrams(doc_ids[:1], 1)[0]) % shards],
        [False] * len(blocks) + [True],
        [*blocks, pack([doc_ids, *encoded])],
    )


def _resolve_lookup_requests(order: int, asked: pa.Table, shard: pa.Table) -> pa.Table:
    """Replace each block of lookup keys with a match mask and the statistics of the matched keys."""
    entries = [read_entries(shard, length) for length in range(1, order + 1)]
    keys, _, *stats = zip(*entries)
    lookup, stats = make_hash_lookup(np.concatenate(keys)), list(
        map(_concat_and_downcast, stats)
    )
    rows, responses = (
        list(zip(asked["is_text"].to_pylist(), asked["block"].to_pylist())),
        [],
    )
    for key_blocks in batch_blocks(
        [block for is_text, block in rows if not is_text], BATCH_BYTES
    ):
        is_found, indices = lookup(*unpack_all(key_blocks))
        offsets = lengths_to_offsets(list(map(first_length, key_blocks)))
        hit_offsets = np.searchsorted(np.flatnonzero(is_found), offsets)
        responses += pack_slices(
            [
                (is_found, offsets),
                *[(column.take(indices), hit_offsets) for column in stats],
            ]
        )
    responses = iter(responses)
    blocks = [block if is_text else next(responses) for is_text, block in rows]
    field = asked.field("block")
    return asked.drop_columns("block").append_column(
        field, pa.array(blocks, field.type)
    )


def _concat_and_downcast(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate count arrays using the narrowest dtype that fits their values."""
    dtype = narrowest_dtype(max(int(part.max(initial=0)) for part in parts))
    return np.concatenate(parts, dtype=dtype, casting="unsafe")


def _merge_lookup_results(
    keys: np.ndarray, frequent: Sequence[np.ndarray], responses: Sequence[bytes]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Merge the broadcast n-gram statistics with the shard responses.

    Returns each key's row index and the columns from ``adjusted`` onward. Unseen keys map to row 0.
    """
    keys, sort_order = sort_keys(keys)
    is_run_start = run_start_mask(keys)
    is_frequent, is_present = _split_frequent(keys, frequent[0])
    is_found, *shard_stats = unpack_narrow(responses) or [np.empty(0, np.int64)] * len(
        frequent
    )
    requested_indices = np.flatnonzero(is_run_start & ~is_frequent)
    found_indices = np.append(
        np.flatnonzero(is_frequent), requested_indices.compress(is_found > 0)
    )
    run_ids = np.cumsum(is_run_start, dtype=np.int32)
    row_by_run = np.zeros(run_ids[-1] + 1, np.int32)
    row_by_run[run_ids.take(found_indices)] = np.arange(1, len(found_indices) + 1)
    row_indices = np.empty(len(keys), np.int32)
    row_indices[sort_order] = row_by_run[run_ids]
    stats = zip(frequent[1:], shard_stats)
    unseen = np.zeros(1, np.uint8)
    return row_indices, [
        _concat_and_downcast([unseen, local.compress(is_present), remote])
        for local, remote in stats
    ]


def _score_batch(
    discounts: np.ndarray,
    root: np.ndarray,
    even_share: float,
    frequent: Broadcast,
    batch: pa.Table,
) -> Columns:
    sorted_batch = batch.sort_by([("is_text", "ascending"), ("shard", "ascending")])
    *responses, text_block = sorted_batch["block"].to_pylist()
    doc_ids, vocabulary, token_ids, text_lengths = unpack(text_block)
    order = len(discounts)
    token_ids = pad_token_ids(token_ids, text_lengths, order)
    keys, offsets = _ngram_keys(vocabulary, token_ids, order)
    row_indices, (adjusted, *context_stats) = _merge_lookup_results(
        keys, frequent.value, responses
    )
    unigram_rows, *higher_order_rows = np.split(
        row_indices.astype(np.int64), offsets[1:-1]
    )
    # Start padding between texts is scored along with the words, then filtered out at the end.
    probability = np.full(len(token_ids) - order, even_share)
    context_rows = 0
    for length, ngram_rows in enumerate(
        [unigram_rows.take(token_ids), *higher_order_rows], start=1
    ):
        discount = discounts[length - 1]
        total, n1, n2, n3_plus = context_stats if length > 1 else root[:, None]
        # An unseen context has no continuations, so the lower-order probability is left unchanged.
        backoff_mass = (
            discount[1] * n1 + discount[2] * n2 + discount[3] * n3_plus + (total == 0)
        )
        discounted = adjusted - discount.take(np.minimum(adjusted, 3))
        probability *= backoff_mass.take(context_rows)
        probability += discounted.take(ngram_rows[order - length + 1 :])
        probability /= np.maximum(total, 1.0).take(context_rows)
        context_rows = ngram_rows[order - length : -1]
    log_probs = np.log10(probability[token_ids[order:] > 0])
    return (
        doc_ids,
        text_lengths + 1,
        row_sums(log_probs, lengths_to_offsets(text_lengths + 1)),
    )
