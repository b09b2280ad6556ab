import pickle
from collections import Counter
from math import isfinite, log10
from random import Random

import numpy as np
import pytest

from tests.compare import (
    assert_same_rows,
    collect_by_key,
    collect_records,
    collect_rows,
)
from tests.llm.corpora import (
    documents,
    edge_case_texts,
    random_text,
    with_duplicate_and_null_ids,
    words_of,
)
from tillhouse.llm import gru, queries
from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.gru import END, Network
from tillhouse.llm.likelihood import ModelSettings, score_likelihood


@pytest.fixture
def network():
    initial = Network.of_unigrams(
        np.arange(12.0, 0, -1) ** 3, width=3, classes=5, seed=1
    )
    return initial.with_vector(
        np.random.default_rng(2).normal(0, 0.7, len(initial.vector))
    )


def reference_log_likelihood(network: Network, tokens) -> float:
    """Compute the log-likelihood token by token, following the model's published equations."""

    def log_softmax(logits: np.ndarray, index: int) -> float:
        return logits[index] - np.log(np.exp(logits).sum())

    total, state = 0.0, np.zeros(network.width)
    for previous, token in zip([END, *tokens], tokens):
        state = state * (previous != END)
        input_proj = np.split(
            network.inward @ network.embedding[previous] + network.bias[:, 0], 3
        )
        hidden_proj = np.split(network.recurrent @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        token_class = network.class_of[token]
        features = np.append(state, 1)
        class_start, class_end = network.class_bounds[token_class : token_class + 2]
        total += log_softmax(network.to_class @ features, token_class)
        total += log_softmax(
            network.to_token[class_start:class_end] @ features, token - class_start
        )
    return total


def reference_unigram_stats(texts: dict, train_texts: list) -> list[tuple]:
    counts = Counter(token for text in train_texts for token in (*words_of(text), None))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    stats = []
    for doc_id, text in texts.items():
        freqs = [counts[token] for token in (*words_of(text), None)]
        base_score = sum(log10((count + 0.5) / smoothed_total) for count in freqs)
        stats.append(
            (
                doc_id,
                len(freqs),
                sum(map(bool, freqs)),
                int(smoothed_total - len(counts) / 2),
                base_score,
            )
        )
    return stats


def test_hidden_state_carries_across_windows_and_resets_between_documents(
    network, monkeypatch
):
    monkeypatch.setattr(gru, "_SCORED_AT_ONCE", 10)
    rng = np.random.default_rng(3)
    sequences = [
        [*rng.integers(1, 12, length), END] for length in (40, 0, 7, 33, 1, 25, 18)
    ]
    actual = network.log_likelihoods(
        np.concatenate(sequences), lengths_to_offsets(list(map(len, sequences)))
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(network, tokens) for tokens in sequences]
    )


def test_gradient_matches_finite_differences(network):
    streams = np.array([[END, 3, 11, END, 5, 9, 1], [END, 10, 10, 2, 7, END, END]])
    gradient, _ = network.gradient(streams.T[:-1], streams.T[1:], np.zeros((3, 2)))

    def loss(delta: np.ndarray) -> float:
        perturbed = network.with_vector(network.vector + delta)
        return -sum(
            reference_log_likelihood(perturbed, stream[1:]) for stream in streams
        )

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 2e-5 for delta in 1e-5 * np.eye(len(gradient))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_sample_unigram_stats_are_exact_and_gru_beats_baseline_on_held_out_text(
    spark, sample_dir
):
    texts = collect_by_key(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    scored_df = queries.document_likelihoods(spark, sample_dir)
    held_out = collect_by_key(
        scored_df.where("held_out"), "doc_id", "score", "base_score"
    )
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out]
    assert_same_rows(
        collect_rows(scored_df.drop("held_out", "score")),
        reference_unigram_stats(texts, train_texts),
    )
    gru_score, unigram_score = np.sum(list(held_out.values()), axis=0)
    assert unigram_score * 0.96 < gru_score < 0


def test_model_averaging_across_tasks_learns_word_order(spark):
    rng = Random(4)
    cycle = [f"w{i}" for i in range(12)] * 9
    texts = [
        " ".join(cycle[rng.randrange(12) :][: rng.randrange(9, 90)]) for _ in range(600)
    ]
    eval_docs = documents(spark, [" ".join(cycle[:40]), " ".join(reversed(cycle[:40]))])
    scored_df = score_likelihood(eval_docs, documents(spark, texts).repartition(10))
    ordered_row, reversed_row = sorted(
        collect_records(scored_df), key=lambda row: row["doc_id"]
    )
    assert ordered_row["base_score"] == pytest.approx(reversed_row["base_score"])
    assert (
        ordered_row["score"] > ordered_row["base_score"] / 4 > reversed_row["score"] / 4
    )


def test_edge_case_counts_are_exact_when_vocabulary_exceeds_broadcast_limit(spark):
    train_texts = [
        None,
        "",
        *[random_text(Random(5), 800)] * 2,
        random_text(Random(6), 300),
    ]
    docs = with_duplicate_and_null_ids(documents(spark, edge_case_texts()))
    settings = ModelSettings(vocabulary=5, broadcast_words=20)
    scored_df = score_likelihood(docs, documents(spark, train_texts), settings)
    expected = reference_unigram_stats(dict(enumerate(edge_case_texts())), train_texts)
    assert_same_rows(collect_rows(scored_df.drop("score")), expected)
    assert all(
        isfinite(score) and score < 0
        for (score,) in collect_rows(scored_df.select("score"))
    )


def test_texts_without_spaces_are_counted_exactly_and_never_broadcast(
    spark, monkeypatch
):
    long_words = [
        random_text(Random(seed), 20_000).replace(" ", "") for seed in range(6)
    ]
    texts = [*long_words, long_words[0], f"ba {long_words[1]} ba", "k" * 64, "k" * 65]
    original_broadcast = spark.sparkContext.broadcast
    broadcast_sizes = []

    def broadcast_spy(value):
        broadcast_sizes.append(len(pickle.dumps(value)))
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    docs = documents(spark, texts)
    scored_df = score_likelihood(docs, docs.where("doc_id != 5"))
    expected = reference_unigram_stats(dict(enumerate(texts)), texts[:5] + texts[6:])
    assert_same_rows(collect_rows(scored_df.drop("score")), expected)
    assert max(broadcast_sizes) < min(map(len, long_words))


def test_handles_empty_training_or_scoring_input(spark):
    docs = documents(spark, ["two words"])
    assert collect_rows(score_likelihood(docs, docs.limit(0)).drop("score")) == [
        (0, 3, 0, 0, 0.0)
    ]
    assert collect_rows(score_likelihood(docs.limit(0), docs)) == []
