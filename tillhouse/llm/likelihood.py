"""Document likelihood scoring with a recurrent language model trained on a corpus.

The network's vocabulary contains the most frequent words and one unknown token for all others. That
token's probability is distributed over the other words by their exact counts, so every text gets a
normalized probability that can be compared with a unigram baseline.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets, row_sums
from tillhouse.llm.corpus import find_level_cutoff, deduplicate_by_id
from tillhouse.llm.gru import END, Network, Trainer
from tillhouse.llm.tasks import (
    BATCH_BYTES,
    Columns,
    map_partitions,
    map_text_batches,
    rebatch_by_text_size,
    workspace,
)
from tillhouse.llm.words import TokenizedTexts, split_words
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.scratch import materialize

SMOOTHING = 0.5
# Token ids are ordered as END, the unknown token, then vocabulary words by descending count.
_UNKNOWN_TOKEN_ID = 1
_WEIGHTED_SUM_SCHEMA = "part long, tokens long, weights binary"


@dataclass(frozen=True)
class ModelSettings:
    """Network size and training hyperparameters.

    Training runs for one epoch, split into stages of (share of texts, learning rate). In each stage,
    every task trains its own replica, and the replica weights are then averaged. The short early
    stages align the replicas' hidden units before they train independently for longer.

    Counts for the ``broadcast_words`` most frequent words of up to ``broadcast_word_bytes`` are
    broadcast, and the top of that list is the network's vocabulary. Other counts are looked up with
    a join. Without the byte limit, texts that contain no spaces would be broadcast in full.
    """

    vocabulary: int = 4096
    width: int = 16
    classes: int = 32
    window: int = 16
    stages: tuple[tuple[int, float], ...] = ((1, 0.03), (3, 0.02), (12, 0.01))
    broadcast_words: int = 500_000
    broadcast_word_bytes: int = 64
    seed: int = 7


class _FrequentWords(NamedTuple):
    """Words sorted by descending count. The first ``modelled`` form the network's vocabulary."""

    words: pa.Array
    counts: np.ndarray
    modelled: int

    def ranks(self, tokenized: TokenizedTexts) -> np.ndarray:
        """Return each word's index in ``self.words``, or ``len(self.words)`` if it is absent."""
        vocabulary_ranks = pc.index_in(tokenized.vocabulary, self.words).fill_null(
            len(self.words)
        )
        return vocabulary_ranks.to_numpy()[tokenized.ids]

    def tokens(self, ranks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.insert(
            np.where(ranks < self.modelled, ranks + 2, _UNKNOWN_TOKEN_ID),
            offsets[1:],
            END,
        )


def score_likelihood(
    docs: DataFrame, training: DataFrame, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on the ``text`` column of ``training`` and score the full text of each row in ``docs``.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. Returns
    ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, and two log10
    probabilities: ``base_score`` from smoothed unigram counts and ``score`` from the network.

    Null or empty text yields only the end token. If ``training`` is empty, all tokens are unknown
    and the network stays untrained. Duplicate training rows are counted each time. Rows of ``docs``
    with a null ``doc_id`` are dropped, and the rest are deduplicated by id, keeping the maximum
    text. Words with equal counts are ranked lexicographically. Other columns are ignored. Unlike
    the counts, the network depends on how ``training`` is partitioned.
    """
    spark = docs.sparkSession
    training = training.select("text")
    with workspace(spark) as materializer:
        partial_counts = map_text_batches(
            training, _count_words, "word string, count long", 3 * BATCH_BYTES
        )
        word_counts = materializer(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        total_tokens, vocab_size, end_count = word_counts.agg(
            F.zeroifnull(F.sum("count")),
            F.count("*"),
            F.zeroifnull(F.sum(F.when(F.col("word").isNull(), F.col("count")))),
        ).first()
        frequent = _frequent_words(word_counts.dropna(), settings)

        total_mass = total_tokens + SMOOTHING * (vocab_size + 1)
        token_mass = (
            np.concatenate([[end_count, 0], frequent.counts[: frequent.modelled]])
            + SMOOTHING
        )
        token_mass[_UNKNOWN_TOKEN_ID] += max(total_mass - token_mass.sum(), 0)
        network = Network.of_unigrams(
            token_mass, settings.width, settings.classes, settings.seed
        )
        network = _train_network(network, training, frequent, settings)

        scored = materializer(
            map_text_batches(
                deduplicate_by_id(docs.select("doc_id", "text")),
                partial(
                    _score_batch, spark.sparkContext.broadcast((network, frequent))
                ),
                "doc_id long, n_tokens long, n_other long, network double, modelled_logs double, "
                "other_logs double, rare array<string>",
                3 * BATCH_BYTES,
            )
        )
        # Tasks score words missing from the broadcast as unseen. Correct for their actual counts.
        rare_corrections = (
            join_lookup(
                scored.select("doc_id", F.explode("rare").alias("word")),
                word_counts,
                "word",
            )
            .groupBy("doc_id")
            .agg(
                F.count("*").alias("rare_known"),
                F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("rare_logs"),
            )
        )
        num_unseen = F.col("n_rare") - F.zeroifnull("rare_known") + int(not end_count)
        oov_log_counts = F.col("other_logs") + F.zeroifnull("rare_logs")
        total_log_counts = (
            F.col("modelled_logs") + oov_log_counts + log10(end_count + SMOOTHING)
        )
        oov_log_prob = oov_log_counts - F.col("n_other") * log10(
            token_mass[_UNKNOWN_TOKEN_ID]
        )
        return materialize(
            scored.withColumn("n_rare", F.size("rare"))
            .join(rare_corrections, "doc_id", "left")
            .select(
                "doc_id",
                "n_tokens",
                (F.col("n_tokens") - num_unseen).alias("n_known"),
                F.lit(total_tokens).cast("long").alias("train_tokens"),
                (total_log_counts - F.col("n_tokens") * log10(total_mass)).alias(
                    "base_score"
                ),
                (F.col("network") + oov_log_prob).alias("score"),
            )
        )


def _count_words(batch: pa.RecordBatch) -> Columns:
    """Count each word in a batch. End tokens are counted under a null word."""
    tokenized = split_words(batch["text"])
    words = pa.concat_arrays([tokenized.vocabulary, pa.nulls(1, pa.string())])
    return words, np.append(tokenized.counts, batch.num_rows)


def _frequent_words(word_counts: DataFrame, settings: ModelSettings) -> _FrequentWords:
    short_words = word_counts.where(
        F.octet_length("word") <= settings.broadcast_word_bytes
    )
    min_count = find_level_cutoff(short_words, F.col("count"), settings.broadcast_words)
    table = short_words.where(F.col("count") >= min_count).toArrow()
    table = table.sort_by([("count", "descending"), ("word", "ascending")])
    vocab_size = min(settings.vocabulary, table.num_rows)
    return _FrequentWords(
        table["word"].combine_chunks(), table["count"].to_numpy(), vocab_size
    )


def _train_network(
    network: Network,
    training: DataFrame,
    frequent: _FrequentWords,
    settings: ModelSettings,
) -> Network:
    indices = np.arange(frequent.modelled)
    vocabulary = _FrequentWords(
        frequent.words.take(indices), frequent.counts[indices], len(indices)
    )
    stage_offsets = lengths_to_offsets([share for share, _ in settings.stages]).tolist()
    hash_bucket = F.pmod(F.xxhash64("text"), stage_offsets[-1])
    # Sum replica weights with a tree aggregation, so the driver collects at most eight partial sums.
    num_partitions = training.rdd.getNumPartitions()
    tree_levels = [num_groups for num_groups in (512, 8) if num_groups < num_partitions]
    for first_bucket, (share, learning_rate) in zip(stage_offsets, settings.stages):
        broadcast_model = training.sparkSession.sparkContext.broadcast(
            (network, vocabulary)
        )
        texts = training.where(
            hash_bucket.between(first_bucket, first_bucket + share - 1)
        )
        weighted_sums = map_partitions(
            texts.withColumn("part", F.spark_partition_id()),
            partial(_train_replica, broadcast_model, settings.window, learning_rate),
            _WEIGHTED_SUM_SCHEMA,
        )
        for num_groups in tree_levels:
            repartitioned = weighted_sums.repartition(F.col("part") % num_groups)
            weighted_sums = map_partitions(
                repartitioned, _sum_replica_weights, _WEIGHTED_SUM_SCHEMA
            )
        for _, (total_tokens,), (weighted_sum,) in _sum_replica_weights(
            iter(weighted_sums.toArrow().to_batches())
        ):
            network = network.with_vector(
                (np.frombuffer(weighted_sum) / total_tokens).astype(np.float32)
            )
    return network


def _train_replica(
    shared: Broadcast, window: int, rate: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    network, vocabulary = shared.value
    trainer = Trainer(network, window, rate)
    num_tokens = 0
    for batch in rebatch_by_text_size(batches, 2 * BATCH_BYTES):
        tokenized = split_words(batch["text"])
        tokens = vocabulary.tokens(vocabulary.ranks(tokenized), tokenized.bounds)
        trainer.learn(tokens)
        num_tokens += len(tokens)
    if num_tokens:
        yield batch["part"][:1], [num_tokens], [
            (trainer.network.vector.astype(float) * num_tokens).tobytes()
        ]


def _sum_replica_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Sum the replicas' token counts and token-weighted parameters.

    The result is keyed by the lowest ``part``, so a retried task sends it to the same partition.
    """
    partition_ids = []
    total_tokens = 0
    weighted_sum = 0.0
    for batch in batches:
        for partition_id, num_tokens, weighted_params in zip(*batch.columns):
            partition_ids.append(partition_id.as_py())
            total_tokens += num_tokens.as_py()
            weighted_sum += np.frombuffer(weighted_params.as_buffer())
    if total_tokens:
        yield [min(partition_ids)], [total_tokens], [weighted_sum.tobytes()]


def _score_batch(shared: Broadcast, batch: pa.RecordBatch) -> Columns:
    network, frequent = shared.value
    tokenized = split_words(batch["text"])
    ranks = frequent.ranks(tokenized)
    log_counts = np.log10(np.append(frequent.counts, 0) + SMOOTHING)[ranks]
    is_oov = ranks >= frequent.modelled
    is_rare = ranks == len(frequent.words)
    tokens = frequent.tokens(ranks, tokenized.bounds)
    return (
        batch["doc_id"],
        tokenized.per_text + 1,
        row_sums(is_oov, tokenized.bounds),
        network.log_likelihoods(tokens, lengths_to_offsets(tokenized.per_text + 1))
        / np.log(10),
        row_sums(log_counts * ~is_oov, tokenized.bounds),
        row_sums(log_counts * is_oov, tokenized.bounds),
        pa.ListArray.from_arrays(
            lengths_to_offsets(row_sums(is_rare, tokenized.bounds)),
            tokenized.vocabulary.take(tokenized.ids[is_rare]),
        ),
    )
