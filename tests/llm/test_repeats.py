from collections import Counter
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_by_key, collect_rows
from tests.llm.corpora import (
    documents,
    edge_case_texts,
    random_text,
    with_duplicate_and_null_ids,
)
from tillhouse.llm import bwt, queries, repeats
from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.repeats import remove_repeats, without_repeats


def brute_force_remove_repeats(texts: dict, width: int) -> dict:
    """Return each text's retained bytes and removed spans by counting every sliding window."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_hashes = {
        doc_id: [
            hash(data[start : start + width]) for start in range(len(data) - width + 1)
        ]
        for doc_id, data in encoded.items()
    }
    counts = Counter(
        window_hash for hashes in window_hashes.values() for window_hash in hashes
    )
    results = {}
    for doc_id, data in encoded.items():
        repeat_mask = np.zeros(len(data), bool)
        for start, window_hash in enumerate(window_hashes[doc_id]):
            if counts[window_hash] > 1:
                repeat_mask[start : start + width] = True
        runs = [
            list(run)
            for is_repeated, run in groupby(range(len(data)), repeat_mask.item)
            if is_repeated
        ]
        retained = np.frombuffer(data, np.uint8)[~repeat_mask].tobytes()
        results[doc_id] = (
            retained,
            [{"start": run[0], "stop": run[-1] + 1} for run in runs],
        )
    return results


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.integers(9, 11)), min_size=1, max_size=8), st.integers(1, 6)
)
def test_merged_bwt_shards_match_naive_suffix_sort(strings, depth):
    symbols = [
        symbol
        for sentinel, string in enumerate(strings)
        for symbol in (*string, sentinel)
    ]
    split_points = lengths_to_offsets([len(string) + 1 for string in strings])[:-1][
        2::2
    ]
    shards = np.split(np.arange(len(symbols)), split_points)
    positions, lcp = bwt.merge_shards(
        [bwt.transform(np.array(symbols), shard) for shard in shards], depth
    )
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    assert [symbols[start:][:depth] for start in positions] == [
        suffix[:depth] for suffix in suffixes
    ]
    expected_lcp = [len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)]
    assert lcp.tolist() == [min(length, depth) for length in expected_lcp]


@pytest.mark.parametrize(
    "width, max_group", [(200, 4096), (200, 2), (36, 3), (7, 4096)]
)
def test_removal_matches_brute_force_including_oversized_anchor_groups(
    spark, width, max_group
):
    rng = Random(width + max_group)
    passage = random_text(rng, 150)
    other_passage = random_text(rng, 90)
    texts = [
        *edge_case_texts(),
        "a" * width,
        "b" * (width + 1),
        "éß" * 300,
        other_passage + "|" + other_passage,
    ]
    for _ in range(60):
        start = rng.randrange(400)
        excerpt = passage[start : start + rng.randrange(150, 330)]
        texts.append(
            random_text(rng, rng.randrange(30)) + excerpt + random_text(rng, 20)
        )
    cleaned_df = remove_repeats(
        with_duplicate_and_null_ids(documents(spark, texts + texts[-3:])),
        width,
        max_group,
    )
    expected = brute_force_remove_repeats(dict(enumerate(texts + texts[-3:])), width)
    assert collect_by_key(cleaned_df, "doc_id", "kept", "removed") == expected


@pytest.mark.parametrize("width, max_group", [(200, 4096), (24, 1)])
def test_periodic_passages_of_any_length_match_brute_force(spark, width, max_group):
    rng, texts = Random(width), []
    for unit in (
        " ",
        "=-",
        "ab ",
        "漢字",
        "a" * 30 + "b",
        random_text(rng, 12),
        random_text(rng, 50),
    ):
        period = len(unit.encode())
        for size in (width - 1, width, width + period, width + 3 * period, 9 * width):
            periodic_text = (unit * size).encode()[:size].decode(errors="ignore")
            unique_variant = periodic_text.replace(unit[0], chr(0x100 + len(texts)))
            texts += [
                periodic_text,
                random_text(rng, 40) + unique_variant + random_text(rng, 40),
            ]
    cleaned_df = remove_repeats(documents(spark, texts), width, max_group)
    expected = brute_force_remove_repeats(dict(enumerate(texts)), width)
    assert collect_by_key(cleaned_df, "doc_id", "kept", "removed") == expected


@pytest.mark.parametrize("unit", [" ", "ab ", "漢字"])
def test_span_count_is_bounded_for_long_periodic_text(unit):
    batch = pa.record_batch({"id": [7], "copies": [1], "text": [unit * 100_000]})
    ids, *_ = repeats._extract_spans(200, 66, batch)
    assert len(ids) <= 3


def test_sample_documents_match_brute_force(spark, sample_dir):
    texts = collect_by_key(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    result_df = queries.repeated_passages(spark, sample_dir)
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    assert collect_by_key(result_df, *result_df.columns) == {
        doc_id: (
            sizes[doc_id],
            sizes[doc_id] - len(retained),
            len(runs),
            sha256(retained).hexdigest(),
        )
        for doc_id, (retained, runs) in brute_force_remove_repeats(texts, 200).items()
    }


def test_removal_respects_character_and_document_boundaries(spark):
    texts = [
        "1 shared é",
        "2 shared è",
        "all the same",
        "all the same",
        "abcd",
        "efgh",
        "abcdefgh",
    ]
    docs_df = documents(spark, [*texts, None, ""]).orderBy("doc_id")
    cleaned_df = without_repeats(docs_df, min_bytes=8)
    assert cleaned_df.dtypes == docs_df.dtypes
    expected = {0: "1", 1: "2", 4: "abcd", 5: "efgh", 6: "abcdefgh", 7: None, 8: ""}
    assert collect_by_key(cleaned_df, "doc_id", "text") == expected


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeats(documents(spark, []))) == []
