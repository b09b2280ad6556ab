import tracemalloc
from collections import Counter, defaultdict
from math import log10
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import collect_by_key, collect_records, collect_rows
from tests.llm.corpora import (
    documents,
    make_labels,
    edge_case_texts,
    random_text,
    with_duplicate_and_null_ids,
    words_of,
)
from tillhouse.llm.blocks import pack, unpack
from tillhouse.llm.kneser_ney import (
    _resolve_lookup_requests,
    fit_kneser_ney,
    compute_perplexities,
)
from tillhouse.llm.ngram_counts import ENTRY_COLUMNS, encode
from tillhouse.llm.quality import grade_quality, fit_quality_models
from tillhouse.sources.paths import SharedPath


class ReferenceKneserNey:
    """Dictionary-based reference implementation of the recursive Kneser-Ney definition."""

    def __init__(self, texts: list, order: int):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[length] = self.estimate_discounts(Counter(counts.values()))
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def estimate_discounts(n: Counter) -> list[float]:
        if n[1] and n[2] and n[3] and n[4]:
            y = n[1] / (n[1] + 2 * n[2])
            estimates = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(estimates) > 0:
                return [0, *estimates]
        return [0, 0.5, 1, 1.5]

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = ["START"] * (self.order - 1) + words_of(text) + ["END"]
        return list(zip(*[tokens[offset:] for offset in range(self.order)]))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        backoff_prob = self.probability(ngram[1:])
        next_word_counts = self.followers[ngram[:-1]]
        if not next_word_counts:
            return backoff_prob
        discounts = self.discounts[len(ngram)]
        count = next_word_counts.get(ngram[-1], 0)
        total_discount = sum(
            discounts[min(word_count, 3)] for word_count in next_word_counts.values()
        )
        return (count - discounts[min(count, 3)] + total_discount * backoff_prob) / sum(
            next_word_counts.values()
        )


def zipf_text(rng: Random, length: int) -> str:
    return " ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(length))


@pytest.mark.parametrize("order, broadcast_ngrams", [(3, 40), (2, 1 << 20)])
def test_log_probabilities_match_reference_model(spark, order, broadcast_ngrams):
    rng = Random(order)
    train_texts = [None, *[zipf_text(rng, 60) for _ in range(60)]]
    texts = [
        *edge_case_texts()[:-1],
        *train_texts[:5],
        *[zipf_text(rng, 200) for _ in range(5)],
    ]
    model = fit_kneser_ney(documents(spark, train_texts), order)
    reference = ReferenceKneserNey(train_texts, order)
    assert reference.discounts[order][1] != 0.5
    words = [*reference.followers[()], "never seen"]
    assert sum(
        reference.probability(("w1",) * (order - 1) + (word,)) for word in words
    ) == (pytest.approx(1))
    result_df = compute_perplexities(
        with_duplicate_and_null_ids(documents(spark, texts)), model, broadcast_ngrams
    )
    expected = [
        sum(map(log10, map(reference.probability, reference.ngrams(text))))
        for text in texts
    ]
    assert collect_by_key(result_df, "doc_id", "log10_probability") == pytest.approx(
        dict(enumerate(expected))
    )


def test_junk_text_exceeds_per_language_perplexity_threshold(spark):
    rng = Random(7)
    texts = [
        *[zipf_text(rng, 80) for _ in range(40)],
        *[random_text(rng, 80) for _ in range(40)],
    ]
    junk = [random_text(rng, 80, "qx 0z #j 7k"), random_text(rng, 80, "zq x0 j# k7")]
    edge_cases = edge_case_texts()
    langs = ["aa"] * 40 + ["bb"] * 40 + ["aa", "bb", "alone"] + [None] * len(edge_cases)
    docs_df = with_duplicate_and_null_ids(
        documents(spark, [*texts, *junk, junk[0], *edge_cases], langs)
    )
    labels_df = make_labels(
        spark, "quality", {**dict.fromkeys(range(0, 80, 2), 1), 80: 0, 81: None}
    )
    rows = collect_records(
        grade_quality(docs_df, fit_quality_models(docs_df, labels_df))
    )
    rows_by_id = {row["doc_id"]: row for row in rows}

    assert sorted(rows_by_id) == list(range(len(langs)))
    assert [rows_by_id[doc_id]["tier"] for doc_id in (80, 81, 82)] == [
        "tail",
        "tail",
        "head",
    ]
    for row in rows_by_id.values():
        lang_perplexities = [
            other["perplexity"]
            for other in rows_by_id.values()
            if other["lang"] == row["lang"]
        ]
        assert row["threshold"] == pytest.approx(np.quantile(lang_perplexities, 0.9))
        assert row["keep"] == (row["perplexity"] <= row["threshold"])


def test_no_training_leakage_for_trusted_documents_or_their_duplicates(spark):
    rng = Random(11)
    texts = [zipf_text(rng, 80) for _ in range(200)]
    docs_df = documents(spark, [*texts, *texts[:10]], ["aa"] * 210)
    labels_df = make_labels(spark, "quality", dict.fromkeys(range(100), 1))
    perplexities = collect_by_key(
        grade_quality(docs_df, fit_quality_models(docs_df, labels_df)),
        "doc_id",
        "perplexity",
    )
    trusted, unlabelled, duplicates = np.split(
        [perplexities[doc_id] for doc_id in range(210)], [100, 200]
    )
    assert np.median(trusted) == pytest.approx(np.median(unlabelled), rel=0.1)
    assert list(duplicates) == list(trusted[:10])


def test_single_trusted_document_is_enough_to_score_all_folds(spark):
    docs_df = documents(
        spark, ["the cat sat on the mat", *[f"q{n} x{n} z{n}" for n in range(8)]]
    )
    models = fit_quality_models(docs_df, make_labels(spark, "quality", {0: 1}), order=2)
    perplexities = collect_by_key(
        grade_quality(docs_df, models), "doc_id", "perplexity"
    )
    assert (
        perplexities.pop(0) < min(perplexities.values()) == max(perplexities.values())
    )


def test_keeps_all_documents_when_none_are_trusted(spark):
    docs_df = documents(spark, ["some words", None])
    models = fit_quality_models(docs_df, make_labels(spark, "quality", {}))
    assert (
        collect_rows(grade_quality(docs_df, models).select("perplexity", "keep"))
        == [(1.0, True)] * 2
    )
    assert collect_rows(grade_quality(docs_df.limit(0), models)) == []


def test_trains_on_all_trusted_documents_regardless_of_corpus_size(spark):
    long_word_expr = "repeat(string(1000 + id), 250000) AS text"
    docs_df = spark.range(0, 30, 1, 2).selectExpr("id AS doc_id", long_word_expr)
    labels_df = make_labels(spark, "quality", {**dict.fromkeys(range(24), 1), 24: 0})
    models = fit_quality_models(docs_df, labels_df, order=1)
    counts = [
        count
        for model in models
        for (count,) in collect_rows(model.weights.select("count"))
    ]
    assert counts.count(1) == 24 and sum(counts) == 48


def test_stored_model_is_smaller_than_its_uncompressed_keys(spark):
    rng = Random(5)
    texts = [random_text(rng, 500) for _ in range(100)]
    tokens = [[*words_of(text), "END"] for text in texts]
    ngrams = {
        tuple(row[start : start + n])
        for row in tokens
        for start in range(500)
        for n in (1, 2, 3)
    }
    weights_df = fit_kneser_ney(documents(spark, texts)).weights
    assert weights_df.count() >= len(ngrams)
    stored_bytes = sum(
        SharedPath(spark, path).size() for path in weights_df.inputFiles()
    )
    assert 0 < stored_bytes < 8 * len(ngrams)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_sharded_multi_pass_probabilities_match_reference_model(
    spark, monkeypatch, order
):
    monkeypatch.setattr("tillhouse.llm.ngram_counts._SHARD_TOKENS", 400)
    monkeypatch.setattr("tillhouse.llm.kneser_ney._PASS_BYTES", 4000)
    rng = Random(order)
    train_texts = [None, "w1 " * 300, *[zipf_text(rng, 60) for _ in range(60)]]
    train_texts += train_texts[-3:]
    texts = [*train_texts[:5], "never seen", *[zipf_text(rng, 200) for _ in range(5)]]
    model = fit_kneser_ney(documents(spark, train_texts), order)
    docs_df = documents(spark, texts)
    reference = ReferenceKneserNey(train_texts, order)
    expected = [
        sum(map(log10, map(reference.probability, reference.ngrams(text))))
        for text in texts
    ]
    actual = collect_by_key(
        compute_perplexities(docs_df, model, 5), "doc_id", "log10_probability"
    )
    assert model.shards > 8
    assert actual == pytest.approx(dict(enumerate(expected)), rel=1e-12)
    assert collect_rows(compute_perplexities(docs_df.where("doc_id < 0"), model)) == []


def test_shard_lookup_does_not_upcast_all_counts():
    rng = np.random.default_rng(3)
    keys = np.sort(rng.integers(-(2**63), 2**63, 200_000))
    counts = rng.integers(0, 9, (len(ENTRY_COLUMNS) - 1, len(keys)))
    shard = pa.table({"length": [2], "block": [pack([keys, *counts])]})
    requests = pa.table(
        {"is_text": [False] * 2, "block": [pack([keys[:9] + 1]), pack([keys[::50]])]}
    )
    tracemalloc.start()
    try:
        responses = _resolve_lookup_requests(2, requests, shard)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    misses, hits = map(unpack, responses["block"].to_pylist())
    assert [column.tolist() for column in misses] == [[0] * 9, [], [], [], [], []]
    assert hits[0].all() and np.array_equal(hits[1:], counts[1:, ::50])
    assert peak_bytes < 8 * len(ENTRY_COLUMNS) * len(keys)


def test_token_ids_map_one_to_one_to_distinct_words():
    # Synthetic words that differ only in length, in one byte, or in the order of their chunks.
    similar_words = [
        f"{'a' * size}{suffix}"
        for size in range(34)
        for suffix in ("", "\0", "b", "B", "é")
    ]
    similar_words += ["12345678abcdefgh", "abcdefgh12345678", "\0a", "x" * 200_000]
    texts = [
        None,
        "",
        "ab",
        "c",
        "abc",
        *similar_words,
        *edge_case_texts(),
        "\t".join(similar_words),
        None,
    ]
    _, token_ids, token_counts = encode(pa.array(texts, pa.string()))
    words = [word for text in texts for word in words_of(text)]
    assert token_counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(words, token_ids.tolist(), strict=True)))
        == len(set(words))
        == len(set(token_ids))
    )


def test_lengths_and_counts_at_byte_limit_do_not_overflow(spark):
    train_texts = ["a " * 255, "a " * 254, "b a " * 127]
    texts = [*train_texts, "a b b " * 6000]
    model = fit_kneser_ney(documents(spark, train_texts))
    reference = ReferenceKneserNey(train_texts, 3)
    expected = [
        sum(map(log10, map(reference.probability, reference.ngrams(text))))
        for text in texts
    ]
    actual = collect_by_key(
        compute_perplexities(documents(spark, texts), model, 0),
        "doc_id",
        "log10_probability",
    )
    assert actual == pytest.approx(dict(enumerate(expected)), rel=1e-12)
