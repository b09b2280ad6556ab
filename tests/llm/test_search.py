from random import Random

import pyarrow as pa
import pytest

from tests.compare import (
    assert_matches_sql_on_tables,
    assert_same_rows,
    collect_by_key,
    collect_rows,
)
from tests.llm.corpora import table
from tillhouse.llm import queries, search
from tillhouse.llm.expected_sql import NEAREST_EMBEDDINGS_SQL
from tillhouse.llm.search import quantize, top_inner_products


def make_vectors(spark, vectors: dict):
    ids = pa.array(list(vectors), pa.int64())
    values = pa.array(list(vectors.values()), pa.list_(pa.int64()))
    return table(spark, vec_id=ids, vector=values, score=ids, shard=ids)


def brute_force_top_k(vectors: dict, k: int) -> list[tuple]:
    hits = []
    for query_id, query_vector in vectors.items():
        scores = {
            vec_id: sum(x * y for x, y in zip(query_vector, vector))
            for vec_id, vector in vectors.items()
        }
        top_ids = sorted(
            set(vectors) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        hits += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return hits


def test_sample_nearest_embeddings_match_sql(spark, sample_dir):
    embeddings_df = queries.read_table(spark, sample_dir, "embeddings")
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert_matches_sql_on_tables(
        result_df, NEAREST_EMBEDDINGS_SQL, embeddings=embeddings_df
    )


@pytest.mark.parametrize("count, block_rows", [(60, 9), (4, 1)])
def test_tree_merge_across_shards_breaks_ties_by_id(spark, count, block_rows):
    rng = Random(1)
    vectors = {i - 2: rng.choices([-1, 0, 1], k=3) for i in range(count)}
    df = make_vectors(spark, vectors)
    result_df = top_inner_products(df, df.union(df), block_rows=block_rows, fan_in=2)
    assert_same_rows(collect_rows(result_df), brute_force_top_k(vectors, 5))


def test_scores_are_exact_beyond_double_precision_and_for_unequal_lengths(spark):
    vectors = {1: [2**31, 1], 2: [2**31, 2, 7], 3: [2**31, 3], 4: []}
    df = make_vectors(spark, {**vectors, 5: None, None: [1]})
    assert_same_rows(
        collect_rows(top_inner_products(df, df)), brute_force_top_k(vectors, 5)
    )


def test_outliers_rank_exactly_without_padding_or_upcasting_other_vectors(spark):
    rng = Random(2)
    vectors = {vec_id: rng.choices(range(-3, 4), k=4) for vec_id in range(30)}
    vectors |= {30: [1] * 100_000, 31: [2**55 + 1, 0, 1, -1], 32: []}
    df = make_vectors(spark, vectors)
    assert_same_rows(
        collect_rows(top_inner_products(df, df)), brute_force_top_k(vectors, 5)
    )

    groups = search._group_by_length_and_magnitude(df.toArrow())
    typical_vectors = max(groups, key=len)["vector"]
    matrices = [
        search._exact_matrices(typical_vectors, group["vector"])[0] for group in groups
    ]
    assert max(matrix.size for matrix in matrices) == 30 * 4
    assert [
        len(group) for group, matrix in zip(groups, matrices) if matrix.dtype == object
    ] == [1]


def test_only_finite_embeddings_are_quantized_and_scores_saturate_on_overflow(spark):
    edge_cases = [
        [0.5, -0.001],
        [1e30, 0],
        None,
        [None, 1],
        [float("nan"), 1],
        [-float("inf"), 1],
    ]
    df = table(
        spark,
        vec_id=pa.array(range(6)),
        embedding=pa.array(edge_cases, pa.list_(pa.float32())),
    )
    vectors_df, int64_max = quantize(df), 2**63 - 1
    assert collect_by_key(vectors_df, "vec_id", "vector") == {
        0: [128, -1],
        1: [int64_max, 0],
    }
    assert collect_by_key(
        top_inner_products(vectors_df, vectors_df), "query_id", "score"
    ) == {0: int64_max, 1: int64_max}


def test_returns_no_rows_without_candidates_or_queries(spark):
    single_df = make_vectors(spark, {1: [2]})
    empty_df = make_vectors(spark, {})
    for inputs in [
        (single_df, single_df),
        (single_df, empty_df),
        (empty_df, single_df),
    ]:
        assert collect_rows(top_inner_products(*inputs)) == []
    assert collect_rows(
        top_inner_products(single_df, single_df, exclude_own_id=False)
    ) == [(1, 1, 1, 4)]
