from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_matches_sql_on_tables, collect_by_key, collect_rows
from tests.llm.corpora import (
    documents,
    edge_case_texts,
    random_text,
    table,
    with_duplicate_and_null_ids,
    words_of,
)
from tillhouse.llm import jaccard, queries
from tillhouse.llm.components import connected_components
from tillhouse.llm.expected_sql import NEAR_DUPLICATE_GROUPS_SQL
from tillhouse.llm.jaccard import JaccardJoin
from tillhouse.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    similar_pairs,
)
from tillhouse.llm.shingles import PrefixScheme, TokenClass
from tillhouse.llm.tasks import workspace

LOW_THRESHOLD_CLASSES = (TokenClass(2, 2), TokenClass(6, 3))


def brute_force_groups(texts: list, shingle_words: int, threshold: Fraction) -> dict:
    shingle_sets = [
        {
            tuple(words[start : start + shingle_words])
            for start in range(max(len(words) - shingle_words + 1, 1))
        }
        - {()}
        for words in map(words_of, texts)
    ]
    groups = list(range(len(shingle_sets)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if left and len(left & right) >= threshold * len(left | right):
            low, high = sorted((groups[left_id], groups[right_id]))
            groups = [low if group == high else group for group in groups]
    return {
        doc_id: (len(shingles), groups[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    }


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.mark.parametrize("threshold", [Fraction(17, 20), Fraction(1, 3), Fraction(1)])
def test_sets_at_threshold_share_a_signature_after_filtering(threshold):
    rng = np.random.default_rng(1)
    scheme = PrefixScheme(threshold)
    for _ in range(1500):
        size = rng.integers(1, 150)
        tokens = np.sort(rng.integers(-(2**63), 2**63, size))
        classes = rng.choice(4, size, p=rng.dirichlet([0.3] * 4))
        # Mismatches in the leading tokens are the worst case for prefix filtering.
        order = np.argsort(
            classes + rng.choice([0, 9]) * rng.random(size), kind="stable"
        )
        mismatches = order[: int(size * (1 - threshold))]
        drop_from_first = rng.random(len(mismatches)) < rng.choice([0, 0.5])
        signature_sets = []
        for dropped in (mismatches[drop_from_first], mismatches[~drop_from_first]):
            indices = np.delete(np.arange(size), dropped)
            signatures, misses = scheme.signatures(tokens[indices], classes[indices])
            signature_sets.append(
                set(signatures[len(indices) - misses >= size - len(mismatches)])
            )
        assert signature_sets[0] & signature_sets[1]


@pytest.mark.parametrize(
    "length, threshold", [(4, Fraction(17, 20)), (2, Fraction(3, 5))]
)
def test_groups_match_brute_force_on_chains_clusters_and_edge_cases(
    spark, length, threshold
):
    rng = Random(length)
    texts = [*edge_case_texts(), "TWIN\ttext ", "twin text more"]
    for num_words in (12, 45, 70, 140):
        texts.append(random_text(rng, num_words))
        for _ in range(25):
            num_edits = rng.randrange(2 + num_words // 50)
            texts.append(apply_random_edits(rng, rng.choice(texts[-3:]), num_edits))
    rng.shuffle(texts)
    docs = with_duplicate_and_null_ids(documents(spark, texts))
    groups_df = group_near_duplicates(
        docs, length, float(threshold), LOW_THRESHOLD_CLASSES
    )
    assert collect_by_key(groups_df, *groups_df.columns) == brute_force_groups(
        texts, length, threshold
    )


def test_shingle_counts_are_aggregated_incrementally(monkeypatch):
    original_merge, buffer_sizes = jaccard._added, []

    def merge_spy(parts):
        buffer_sizes.append(sum(len(keys) for keys, _ in parts))
        return original_merge(parts)

    monkeypatch.setattr(jaccard, "_added", merge_spy)
    monkeypatch.setattr(jaccard, "_PENDING_COUNTS", 10)
    columns = jaccard._count(1, 1, pa.record_batch({"text": ["ba de", "ba ba", None]}))
    batch = pa.record_batch(list(columns), names=["shard", "keys", "counts"])
    _, totals = jaccard._sum_shingle_counts(iter([batch] * 500))
    assert sorted(totals) == [500, 1000]
    assert max(buffer_sizes) < 20


def test_sample_groups_match_reference_sql(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    groups_df = queries.near_duplicate_groups(spark, sample_dir)
    assert_matches_sql_on_tables(groups_df, NEAR_DUPLICATE_GROUPS_SQL, documents=docs)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = Random(3)
    original_verify = JaccardJoin._verified
    pair_counts = []

    def verify_spy(join, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", verify_spy)
    base_text = random_text(rng, 150)
    docs = documents(
        spark,
        [apply_random_edits(rng, base_text, 1) for _ in range(2000)]
        + [base_text] * 1000,
    )
    assert collect_rows(drop_near_duplicates(docs).select("doc_id")) == [(0,)]
    assert sum(pair_counts) < 10 * 2000


def test_pairs_use_distinct_sets_and_link_counts_include_duplicates(spark):
    texts = [
        "a b c d e",
        "a b c d",
        "d c b a",
        "a b c d e f",
        "a b c d e f",
        "z",
        None,
        None,
    ]
    members_df, edges_df = similar_pairs(documents(spark, texts), shingle_words=1)
    assert sorted(collect_rows(edges_df)) == [(0, 1, 4 / 5), (0, 3, 5 / 6)]
    expected = [(0, 4), (1, 2), (1, 2), (3, 2), (3, 2), (5, 0), (6, 0), (7, 0)]
    assert collect_by_key(members_df, "doc_id", "copy_of", "n_links") == dict(
        enumerate(expected)
    )


def test_similarity_threshold_is_inclusive(spark):
    docs = documents(spark, ["a b c d e", "a b c d", "v w x y z u", "v w x y"])
    deduplicated_df = drop_near_duplicates(docs, shingle_words=1)
    assert deduplicated_df.columns == docs.columns
    assert sorted(collect_rows(deduplicated_df.select("doc_id"))) == [(0,), (2,), (3,)]


def test_groups_similar_sets_with_different_sketch_sizes(spark):
    words = [f"w{i}" for i in range(300)]
    docs = documents(
        spark, [" ".join(words), " ".join(words[:120]), " ".join(words[181:])]
    )
    groups_df = group_near_duplicates(docs, shingle_words=1, threshold=0.4)
    assert collect_by_key(groups_df, "doc_id", "component_id") == {0: 0, 1: 0, 2: 2}


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_or_blank_corpus_has_no_near_duplicates(spark, texts):
    groups_df = group_near_duplicates(documents(spark, texts))
    assert sorted(collect_rows(groups_df)) == [
        (doc_id, 0, doc_id) for doc_id in range(len(texts))
    ]


def test_long_shuffled_path_is_one_connected_component(spark):
    path = Random(4).sample(range(-5, 95), 100)
    src = pa.array([*path[1:], 200, 300])
    dst = pa.array([*path[:-1], 201, 300])
    edges_df = table(spark, one=src, other=dst)
    with workspace(spark) as checkpoint:
        roots = collect_by_key(
            connected_components(edges_df, checkpoint), "node", "root"
        )
    assert roots == {**dict.fromkeys(range(-4, 95), -5), 201: 200}
