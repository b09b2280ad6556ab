"""Word-based language identification with backoff to progressively shorter character n-grams.

Based on Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for Language
Identification" (2016). Counting requires a shuffle over all training text; prediction is map-only.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import row_sums
from tillhouse.llm.corpus import find_level_cutoff
from tillhouse.llm.tasks import (
    BATCH_BYTES,
    Columns,
    map_partitions,
    rebatch_by_text_size,
    make_text_udf,
    workspace,
)
from tillhouse.llm.words import (
    NOT_LETTERS,
    TokenizedTexts,
    hash_character_ngrams,
    split_words,
    compute_word_keys,
)

UNDETERMINED = "und"
# Sentinel length for whole-word features. Character n-grams have lengths of 1 or more.
_WHOLE_WORD = 0


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language features and their weights.

    Each weight in ``gains`` is a log10 relative frequency minus the baseline for unseen features.
    """

    features: pd.Index
    gains: dict[str, tuple[np.ndarray, np.ndarray]]
    longest_ngram: int

    def predict(self, texts: pa.Array) -> pa.Array:
        tokenized = _tokenize_letters(texts)
        feature_ids, word_ids = self._evidence(tokenized.vocabulary)
        normalizers = 1 / np.bincount(word_ids)[word_ids]
        scores = np.zeros((max(len(self.gains), 1), len(texts)))
        for language_scores, (known_ids, known_gains) in zip(
            scores, self.gains.values()
        ):
            gains = np.zeros(len(self.features), np.float32)
            gains[known_ids] = known_gains
            word_scores = np.bincount(
                word_ids, gains[feature_ids] * normalizers, len(tokenized.vocabulary)
            )
            language_scores[:] = row_sums(word_scores[tokenized.ids], tokenized.bounds)
        has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        can_predict = pc.and_(has_letter, bool(self.gains))
        predictions = pa.array([*self.gains, UNDETERMINED]).take(scores.argmax(axis=0))
        posterior = 1 / (10 ** (scores - scores.max(axis=0))).sum(axis=0)
        return pa.StructArray.from_arrays(
            [
                pc.if_else(can_predict, predictions, UNDETERMINED),
                pc.if_else(can_predict, posterior, 0.0),
            ],
            ["lang_pred", "score"],
        )

    def _evidence(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return paired feature and word ids. Unknown words back off to their longest known n-grams."""
        feature_ids, word_ids = [], []
        is_unmatched = np.ones(len(words), bool)
        for length in (_WHOLE_WORD, *range(self.longest_ngram, 0, -1)):
            unmatched_ids = np.flatnonzero(is_unmatched)
            keys, word_indices = _feature_keys(words.take(unmatched_ids), length)
            matches = self.features.get_indexer(keys)
            feature_ids.append(matches[matches >= 0])
            word_ids.append(unmatched_ids[word_indices[matches >= 0]])
            is_unmatched[word_ids[-1]] = False
        return np.concatenate(feature_ids), np.concatenate(word_ids)


def fit_language_profiles(
    docs: DataFrame, longest_ngram: int = 5, max_features: int = 500_000
) -> LanguageProfiles:
    """Fit profiles from the word and n-gram counts of rows with non-null ``text`` and ``lang``.

    Keeps up to ``max_features`` (language, feature) pairs with the highest relative frequency,
    which bounds the data collected and broadcast. Duplicate rows are counted each time.
    """
    labelled = docs.select(F.make_valid_utf8("text").alias("text"), "lang").dropna()
    with workspace(docs.sparkSession) as materializer:
        word_counts = (
            map_partitions(
                labelled, _count_words, "lang string, text string, count long"
            )
            .groupBy("lang", "text")
            .agg(F.sum("count").alias("count"))
        )
        feature_counts = materializer(
            map_partitions(
                word_counts,
                partial(_count_features, longest_ngram),
                "lang string, length int, key long, count long",
            )
            .groupBy("lang", "length", "key")
            .agg(F.sum("count").alias("count"))
        )
        totals = materializer(
            feature_counts.groupBy("lang", "length").agg(F.sum("count").alias("total"))
        )
        frequencies = feature_counts.join(totals, ["lang", "length"]).select(
            "lang",
            "key",
            F.log10(F.col("count") / F.col("total")).alias("log_frequency"),
        )
        level = F.floor(100 * F.col("log_frequency"))
        top_features = frequencies.where(
            level >= find_level_cutoff(frequencies, level, max_features)
        ).toArrow()
    return _build_profiles(top_features, longest_ngram)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, computed from the full ``text``.

    Returns ``und`` with score 0 if the text is null or has no letters, or if the profiles are empty.
    Ties go to the language that sorts first. Rows are scored independently, including duplicates.
    Existing ``lang_pred`` and ``score`` columns are overwritten; all others are preserved.
    """
    spark = docs.sparkSession
    broadcast_profiles = spark.sparkContext.broadcast(profiles)
    predict_udf = make_text_udf(
        spark,
        lambda texts: broadcast_profiles.value.predict(texts),
        "lang_pred string, score double",
    )
    prediction = predict_udf(F.make_valid_utf8("text"))
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def _tokenize_letters(texts: pa.Array) -> TokenizedTexts:
    cleaned_texts = pc.replace_substring_regex(texts, r"[^\x00-\x7F\p{L}\p{M}]", " ")
    tokenized = split_words(cleaned_texts, NOT_LETTERS)
    return tokenized._replace(vocabulary=pc.utf8_lower(tokenized.vocabulary))


def _feature_keys(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    if length == _WHOLE_WORD:
        return compute_word_keys(words), np.arange(len(words))
    return hash_character_ngrams(words, length)


def _group_by_language(
    batches: Iterator[pa.RecordBatch], batch_bytes: int
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in rebatch_by_text_size(batches, batch_bytes):
        for language in batch["lang"].unique():
            yield language, batch.filter(pc.equal(batch["lang"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for language, batch in _group_by_language(batches, 4 * BATCH_BYTES):
        tokenized = _tokenize_letters(batch["text"])
        yield pa.repeat(
            language, len(tokenized.vocabulary)
        ), tokenized.vocabulary, tokenized.counts


def _count_features(
    longest_ngram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for language, word_counts in _group_by_language(batches, 2 * BATCH_BYTES):
        for length in range(longest_ngram + 1):
            keys, word_ids = _feature_keys(
                word_counts["text"].cast(pa.string()), length
            )
            feature_ids, unique_keys = pd.factorize(keys)
            counts = np.bincount(
                feature_ids, word_counts["count"].to_numpy()[word_ids]
            ).astype(np.int64)
            yield pa.repeat(language, len(counts)), np.full(
                len(counts), length
            ), unique_keys, counts


def _build_profiles(entries: pa.Table, longest_ngram: int) -> LanguageProfiles:
    feature_ids, features = pd.factorize(entries["key"].to_numpy())
    log_frequency = entries["log_frequency"].to_numpy()
    # Treat a feature unseen in a language as ten times rarer than the rarest in any profile.
    gains = (log_frequency - (log_frequency.min(initial=0) - 1)).astype(np.float32)
    gains_by_language = {}
    for language in sorted(entries["lang"].unique().to_pylist()):
        language_mask = pc.equal(entries["lang"], language).to_numpy()
        gains_by_language[language] = (
            feature_ids[language_mask].astype(np.int32),
            gains[language_mask],
        )
    return LanguageProfiles(pd.Index(features), gains_by_language, longest_ngram)
