"""A fastText-style toxicity classifier: mean-pooled subword embeddings and a linear softmax.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017), with subwords from
Bojanowski et al. (2017). Each word is represented by itself and its character n-grams, so an
unseen misspelling still shares most of its embeddings with the intended word.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import row_sums
from tillhouse.llm.corpus import sample_labelled_docs, deduplicate_by_id
from tillhouse.llm.tasks import make_text_udf, workspace
from tillhouse.llm.words import (
    NOT_ALPHANUMERIC,
    hash_character_ngrams,
    split_words,
    compute_word_keys,
)

_NGRAM_LENGTHS = (3, 4, 5)
_NUM_BUCKETS = 1 << 21
_LOGIT_DIFF_WEIGHTS = np.array([-1.0, 1.0])
# An embedding is updated only if its normalized gradient is at least this fraction of the largest.
_MOVING_SHARE = 0.8
# Maximum change in a subword's margin per epoch. This shifts a text's margin by 1 if the subword
# makes up 1% of the text.
_STEP = 100
_OUTPUT_STEP = 0.005


class _SubwordMatrix:
    """Sparse matrix of relative subword frequencies, factored as text-word and word-bucket."""

    def __init__(self, texts: pa.Array):
        self.words = split_words(texts, NOT_ALPHANUMERIC)
        lowercase_vocab = pc.utf8_lower(self.words.vocabulary)
        subwords = [
            (compute_word_keys(lowercase_vocab), np.arange(len(lowercase_vocab)))
        ]
        subwords += [
            hash_character_ngrams(lowercase_vocab, length) for length in _NGRAM_LENGTHS
        ]
        hashes, self.owners = map(np.concatenate, zip(*subwords))
        self.buckets = hashes & (_NUM_BUCKETS - 1)
        self.sizes = np.maximum(self._sums(None), 1)

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the mean subword value of each text, or 0 for a text with no subwords."""
        return self._sums(bucket_values[self.buckets]) / self.sizes

    def spread(self, text_values: np.ndarray, num_buckets: int) -> np.ndarray:
        """Apply the transpose of ``means``: sum frequency-weighted text values per bucket."""
        occurrence_values = np.repeat(text_values / self.sizes, self.words.per_text)
        word_values = np.bincount(
            self.words.ids, occurrence_values, len(self.words.vocabulary)
        )
        return np.bincount(self.buckets, word_values[self.owners], num_buckets)

    def _sums(self, subword_values: np.ndarray | None) -> np.ndarray:
        word_values = np.bincount(
            self.owners, subword_values, len(self.words.vocabulary)
        )
        return row_sums(word_values[self.words.ids], self.words.bounds)


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse subword embeddings and softmax weights. Embeddings not in ``buckets`` are zero."""

    buckets: np.ndarray
    vectors: np.ndarray
    output: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic.

        The output layer is linear, so it is applied to the embeddings before mean pooling.
        """
        margins = np.zeros(_NUM_BUCKETS, np.float32)
        margins[self.buckets] = self.vectors @ self.output @ _LOGIT_DIFF_WEIGHTS
        return pa.array(
            _compute_toxic_probability(_SubwordMatrix(texts).means(margins) + self.bias)
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_bytes: int = 16 << 20,
    dimensions: int = 8,
    epochs: int = 60,
) -> ToxicityModel:
    """Train a model on the documents with a ``toxic`` label of 0 or 1 in ``labels``.

    Training uses a uniform sample of whole texts totalling at most ``max_training_bytes``; only
    this sample is collected to the driver. A document with multiple labels is toxic if any of them
    is. With no labelled documents, every text scores 0.5.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic")).dropna()
    )
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    with workspace(docs.sparkSession) as checkpoint:
        sampled_docs = sample_labelled_docs(
            texts, doc_labels, max_training_bytes, checkpoint
        )
        sample = (
            sampled_docs.withColumn("text", F.make_valid_utf8("text"))
            .toArrow()
            .sort_by("doc_id")
        )
    if not sample.num_rows:
        return ToxicityModel(
            np.arange(0), np.zeros((0, dimensions)), np.zeros((dimensions, 2)), 0
        )
    features = _SubwordMatrix(sample["text"].combine_chunks())
    return _fit(features, sample["toxic"].to_numpy(), dimensions, epochs)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic, and ``predicted``, 0 or 1.

    Null texts and texts with no words are scored from the bias alone. The threshold is inclusive.
    Rows are scored independently, including duplicates, without a shuffle. Other columns are
    preserved unless their names collide with the two new ones.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        spark, lambda texts: broadcast_model.value.probabilities(texts), "double"
    )
    scored = docs.withColumn("score", score_udf(F.make_valid_utf8("text")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _compute_toxic_probability(margins: np.ndarray) -> np.ndarray:
    """Compute the two-class softmax from the difference between the logits."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _fit(
    features: _SubwordMatrix, is_toxic: np.ndarray, dimensions: int, epochs: int
) -> ToxicityModel:
    """Jointly train the embeddings and softmax layer on the full-batch cross-entropy loss.

    Only a few percent of a text's words make it toxic, so plain gradient descent would overfit to
    the rest. Each epoch updates only the embeddings whose gradients are largest relative to noise
    (Friedman and Popescu, "Gradient Directed Regularization", 2004). Short texts are down-weighted
    because their means are noisy. Embeddings at or below neutral are not pushed further toward
    non-toxic, so that unfamiliar text is classified as non-toxic.
    """
    features.buckets, used_buckets = pd.factorize(features.buckets)
    weights = np.minimum(features.sizes / np.median(features.sizes), 1)
    # Gradient noise depends on a subword's count and on the language and style of each text.
    noise_scale = np.sqrt(
        features.spread(weights**2 / features.sizes, len(used_buckets))
        + (2 * features.spread(weights, len(used_buckets))) ** 2 / len(is_toxic)
    )
    embeddings = np.zeros((len(used_buckets), dimensions))
    output_weights = np.random.default_rng(0).normal(size=(dimensions, 2))
    bias = np.log((is_toxic.sum() + 0.5) / ((~is_toxic).sum() + 0.5))
    for _ in range(epochs):
        direction = output_weights @ _LOGIT_DIFF_WEIGHTS
        margins = features.means(embeddings @ direction)
        bias = _optimize_bias(margins, bias, is_toxic, weights)
        grads = features.spread(
            weights * (_compute_toxic_probability(margins + bias) - is_toxic),
            len(used_buckets),
        )
        normalized_grads = np.where(
            (grads < 0) | (embeddings @ direction > 0), grads / noise_scale, 0
        )
        normalized_grads /= np.abs(normalized_grads).max(initial=1e-3)
        update_mask = np.abs(normalized_grads) >= _MOVING_SHARE
        output_grad = np.outer(grads @ embeddings, _LOGIT_DIFF_WEIGHTS)
        embeddings[update_mask] -= np.outer(
            normalized_grads[update_mask], direction * _STEP / (direction @ direction)
        )
        output_weights -= _OUTPUT_STEP * np.sign(output_grad)
    bias = _optimize_bias(
        features.means(embeddings @ output_weights @ _LOGIT_DIFF_WEIGHTS),
        bias,
        is_toxic,
        weights,
    )
    is_nonzero = embeddings.any(axis=1)
    return ToxicityModel(
        used_buckets[is_nonzero], embeddings[is_nonzero], output_weights, float(bias)
    )


def _optimize_bias(
    margins: np.ndarray, bias: float, is_toxic: np.ndarray, weights: np.ndarray
) -> float:
    """Refine the current bias with a few damped Newton steps."""
    for _ in range(3):
        probs = _compute_toxic_probability(margins + bias)
        bias -= np.clip(
            weights @ (probs - is_toxic) / max(weights @ (probs - probs**2), 1), -1, 1
        )
    return bias
