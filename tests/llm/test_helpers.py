import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_frames, collect_by_key, collect_rows
from tests.llm.corpora import documents, make_labels, table, words_of
from tillhouse.llm.corpus import (
    find_level_cutoff,
    sample_labelled_docs,
    deduplicate_by_id,
    split_by_ids,
    anti_join_ids,
)
from tillhouse.llm.tasks import rebatch_by_text_size, workspace
from tillhouse.llm.words import NOT_ALPHANUMERIC, WHITESPACE, split_words

PATTERNS = {
    WHITESPACE: r"[^ \t-\r]+",
    NOT_ALPHANUMERIC: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.none() | st.text("aZÉ1_ \t\x0b\x1c\0\xa0")),
    st.sampled_from(list(PATTERNS)),
)
def test_split_words_matches_regex_on_sliced_batch(texts, separators):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:], separators)
    decoded = words.vocabulary.take(words.ids).to_pylist()
    actual = [
        decoded[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [words_of(text, PATTERNS[separators]) for text in texts]


def test_rebatching_is_independent_of_input_batch_size():
    text_lengths = np.random.default_rng(0).integers(0, 400, 99)
    texts = pa.table({"text": ["x" * length for length in text_lengths]})
    sizes_from_small, sizes_from_large = (
        [batch.num_rows for batch in rebatch_by_text_size(texts.to_batches(size), 1000)]
        for size in (3, 99)
    )
    assert (
        sizes_from_small == sizes_from_large
        and sum(sizes_from_small) == 99
        and len(sizes_from_small) > 15
    )


def test_deduplicate_by_id_keeps_max_text_and_drops_null_ids(spark):
    ids = pa.array([1, 1, 1, 2, None])
    texts = pa.array(["a", "b", None, "c", "c"])
    df = table(spark, doc_id=ids, text=texts)
    assert collect_by_key(deduplicate_by_id(df), "doc_id", "text") == {1: "b", 2: "c"}


def test_anti_join_is_exact_despite_bitmap_false_positives(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.llm.corpus._BITMAP_CELLS", 2)
    docs = documents(spark, ["text"] * 300)
    ids_df = table(spark, doc_id=pa.array(range(100)))
    assert 100 < split_by_ids(docs, ids_df)[0].count() < 300
    assert_same_frames(anti_join_ids(docs, ids_df), docs.where("doc_id >= 100"))


def test_sample_fills_size_limit_with_untruncated_labelled_docs(spark):
    docs = documents(spark, ["x" * 100] * 400)
    labels_df = make_labels(spark, "mark", dict.fromkeys(range(0, 400, 2), 1))
    with workspace(spark) as checkpoint:
        sampled_rows, all_rows = (
            collect_rows(sample_labelled_docs(docs, labels_df, limit, checkpoint))
            for limit in (5000, 20_000)
        )
    assert 45 <= len(sampled_rows) <= 50 and set(sampled_rows) < set(all_rows)
    assert sorted(all_rows) == [(doc_id, "x" * 100, 1) for doc_id in range(0, 400, 2)]


def test_level_cutoff_respects_row_limit(spark):
    df = table(spark, count=pa.array([9, 5, 5, 1]))
    assert [
        find_level_cutoff(df, F.col("count"), max_rows) for max_rows in range(5)
    ] == [10, 6, 6, 2, 1]
