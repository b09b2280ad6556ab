from random import Random

import pyarrow as pa
import pytest

from tests.compare import (
    assert_matches_sql_on_tables,
    assert_same_rows,
    collect_by_key,
    collect_rows,
)
from tests.llm.corpora import (
    documents,
    edge_case_texts,
    table,
    with_duplicate_and_null_ids,
)
from tillhouse.llm import queries
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.expected_sql import BENCHMARK_CONTAMINATION_SQL
from tillhouse.llm.phrase_index import build_index, find_phrases


def make_benchmark(spark, items: list[tuple]):
    ids = pa.array([item_id for item_id, _ in items], pa.int64())
    return table(
        spark,
        item_id=ids,
        text=pa.array([text for _, text in items], "utf8"),
        phrase=ids,
    )


def earliest_match_end(
    words: list[str], phrase: list[str], start: int, slop: int
) -> int | None:
    window = iter(enumerate(words[start : start + len(phrase) + slop], start + 1))
    match_ends = [
        next((end for end, word in window if word == term), None) for term in phrase
    ]
    return match_ends[-1] if match_ends[0] == start + 1 else None


def test_sample_contamination_matches_reference_sql(spark, sample_dir):
    table_names = ("documents", "benchmark")
    tables = {name: queries.read_table(spark, sample_dir, name) for name in table_names}
    report_df = queries.benchmark_contamination(spark, sample_dir)
    assert report_df.where("contaminated").count() > 10
    assert_matches_sql_on_tables(report_df, BENCHMARK_CONTAMINATION_SQL, **tables)


@pytest.mark.parametrize("slop", [0, 2])
def test_multi_segment_phrase_search_matches_full_scan(spark, slop):
    rng = Random(slop)
    texts = [
        rng.choices("abcde", [9, 5, 3, 1, 0.1], k=rng.randrange(40)) for _ in range(60)
    ]
    phrases = {" ".join(rng.choices("abcdez", k=rng.randint(1, 5))) for _ in range(150)}
    index = build_index(
        documents(spark, [", ".join(words).upper() for words in texts]), 600
    )
    matches_df = find_phrases(
        index, table(spark, phrase=pa.array([*phrases, None, "?"])), slop, 300
    )
    expected = [
        (doc_id, phrase, start, end)
        for doc_id, words in enumerate(texts)
        for phrase in phrases
        for start in range(len(words))
        if (end := earliest_match_end(words, phrase.split(), start, slop))
    ]
    assert len(expected) > 1000
    assert_same_rows(collect_rows(matches_df), expected)


def test_overlapping_windows_count_words_once_and_short_items_match_in_full(spark):
    items = [(10, "a b c d"), (9, "B, C d"), (9, "b c d"), (3, "twin")]
    benchmark = make_benchmark(spark, [*items, (None, "x"), (4, None), (5, "")])
    texts = [*edge_case_texts(), "z A-b c d z a b c", "a b z c d"]
    report_df = find_contamination(
        with_duplicate_and_null_ids(documents(spark, texts)), benchmark, window=3
    )
    assert collect_by_key(
        report_df.where("contaminated"), "doc_id", "n_words", "n_hit", "item_ids"
    ) == {
        4: (1, 1, []),
        6: (2, 1, [3]),
        7: (2, 1, [3]),
        9: (9, 7, [9, 10]),
    }
    clean_word_counts = collect_by_key(
        report_df.where("n_hit = 0 AND size(item_ids) = 0"), "doc_id", "n_words"
    )
    assert clean_word_counts == {0: 0, 1: 0, 2: 0, 3: 1, 5: 4, 8: 30_000, 10: 5}


def test_slop_matches_phrase_with_inserted_word(spark):
    docs = documents(spark, ["a b z c d"])
    benchmark = make_benchmark(spark, [(1, "a b c d")])
    assert collect_rows(find_contamination(docs, benchmark, slop=1)) == [
        (0, 5, 5, [1], True)
    ]


def test_handles_empty_inputs_and_null_text(spark):
    docs = documents(spark, ["a"])
    benchmark = make_benchmark(spark, [(1, "a")])
    assert collect_rows(find_contamination(docs, benchmark.limit(0))) == [
        (0, 1, 0, [], False)
    ]
    null_text_docs = documents(spark, [None])
    assert collect_rows(find_contamination(null_text_docs, benchmark)) == [
        (0, 0, 0, [], False)
    ]
    assert collect_rows(find_contamination(docs.limit(0), benchmark)) == []
