import os
import zlib
from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from tests.compare import (
    assert_same_frames,
    collect_by_key,
    collect_records,
    collect_rows,
)
from tests.llm.corpora import (
    documents,
    edge_case_texts,
    random_text,
    with_duplicate_and_null_ids,
)
from tillhouse.llm import queries
from tillhouse.llm.packing import (
    DEFAULT_TOKENIZER,
    SequenceLayout,
    pack_documents,
    build_padded_sequences,
)
from tillhouse.llm.tokenizer import BatchTokenizer, batch_tokenizer

EDGE_CASE_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u2003\u3000aZ7é×ж漢😀.\u0301",
    "  ",
    "'s",
    "'LL",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_text(
        encoding="utf-8"
    )


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_batch(definition: str, texts: list) -> list[list[int]]:
    token_ids, offsets = batch_tokenizer(definition).encode(
        pa.array(texts, pa.string())
    )
    return [token_ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


def check_contiguous_lengths(
    segments: list[dict], group_col: str, offset_col: str
) -> dict:
    lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment[offset_col]):
        assert (
            segment[offset_col] == lengths[segment[group_col]] and segment["length"] > 0
        )
        lengths[segment[group_col]] += segment["length"]
    return lengths


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
    )
)
def test_token_ids_match_reference_tokenizer(definition, ids_of, texts):
    assert encode_batch(definition, texts) == list(map(ids_of, texts))


def test_character_classes_match_reference_tokenizer(definition, ids_of):
    texts = [
        " a{0}s 1{0}2 .{0}. {0}'s {0} {0} end".format(chr(code_point))
        for code_point in range(0x800)
    ]
    assert encode_batch(definition, texts) == list(map(ids_of, texts))


def test_rejects_non_byte_level_tokenizer():
    unsupported_definition = Path(
        os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    ).read_text(encoding="utf-8")
    with pytest.raises(ValueError, match="byte-level"):
        BatchTokenizer(unsupported_definition)


def test_assigns_longest_document_to_lowest_cost_sequence_with_capacity():
    placements = SequenceLayout(capacity=14, attention_parity=1).place([5, 9, 2, 5, 3])
    # Two 5-token documents total more tokens than the 9-token one but cost less, so the
    # 3-token document is assigned to their sequence.
    assert [(document, sequence) for document, _, _, sequence, _ in placements] == [
        (1, 0),
        (0, 1),
        (3, 1),
        (4, 1),
        (2, 0),
    ]


def test_splits_document_only_when_no_sequence_has_capacity():
    assert sorted(SequenceLayout(capacity=10).place([7, 7, 6])) == [
        (0, 0, 7, 0, 0),
        (1, 0, 7, 1, 0),
        (2, 0, 3, 0, 7),
        (2, 3, 3, 1, 7),
    ]


def test_edge_case_documents_round_trip_across_multiple_pools(spark, ids_of):
    rng = Random(1)
    texts = [
        *edge_case_texts(),
        *[random_text(rng, rng.randrange(200)) for _ in range(80)],
    ]
    packed_df = pack_documents(
        documents(spark, texts), layout=SequenceLayout(256), pool_bytes=9000
    )
    segments = collect_records(packed_df.coalesce(1))
    reconstructed = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment["start"]):
        reconstructed[segment["doc_id"]] += np.frombuffer(
            segment["ids"], "<u4"
        ).tolist()
    assert reconstructed == {
        doc_id: [*ids_of(text), 1] for doc_id, text in enumerate(texts)
    }
    assert (
        max(check_contiguous_lengths(segments, "sequence_id", "offset").values()) == 256
    )


def test_packs_sample_documents_into_minimum_number_of_sequences(
    spark, sample_dir, ids_of
):
    texts = collect_by_key(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    token_ids = {
        doc_id: np.array([*ids_of(text), 1], "<u4") for doc_id, text in texts.items()
    }
    segments = collect_records(queries.packed_sequences(spark, sample_dir))
    for segment in segments:
        doc_token_ids = token_ids[segment["doc_id"]]
        assert segment["ids_crc32"] == zlib.crc32(
            doc_token_ids[segment["start"] :][: segment["length"]]
        )
        assert segment["doc_tokens"] == len(doc_token_ids)
    assert check_contiguous_lengths(segments, "doc_id", "start") == {
        doc_id: len(token_ids[doc_id]) for doc_id in token_ids
    }
    sequence_lengths = check_contiguous_lengths(
        segments, "sequence_id", "offset"
    ).values()
    assert (
        max(sequence_lengths) == 2048
        and 2048 * len(sequence_lengths) - sum(sequence_lengths) < 2048
    )


def test_packing_keeps_all_rows_and_is_independent_of_input_order(spark):
    docs = with_duplicate_and_null_ids(documents(spark, ["a", "b", "c d"])).coalesce(1)
    packed_df = pack_documents(docs)
    assert packed_df.count() == 6
    assert_same_frames(
        pack_documents(docs.sortWithinPartitions(docs.text.desc())), packed_df
    )
    assert collect_rows(pack_documents(docs.limit(0))) == []


def test_padded_sequences_preserve_segment_order(spark, ids_of):
    texts = [*edge_case_texts()[:-1], random_text(Random(1), 90)]
    layout = SequenceLayout(capacity=32)
    packed_df = pack_documents(documents(spark, texts), layout=layout)
    expected = defaultdict(lambda: {"input_ids": [], "doc_ids": [], "lengths": []})
    for segment in sorted(
        collect_records(packed_df), key=lambda segment: segment["offset"]
    ):
        sequence = expected[segment["sequence_id"]]
        doc_token_ids = [*ids_of(texts[segment["doc_id"]]), 1]
        sequence["input_ids"] += doc_token_ids[segment["start"] :][: segment["length"]]
        sequence["doc_ids"].append(segment["doc_id"])
        sequence["lengths"].append(segment["length"])
    for sequence in expected.values():
        sequence["input_ids"] += [7] * (32 - len(sequence["input_ids"]))

    actual = collect_records(build_padded_sequences(packed_df, layout, pad_id=7))
    assert {row.pop("sequence_id"): row for row in actual} == expected
    assert collect_rows(build_padded_sequences(packed_df.limit(0), layout)) == []
    with pytest.raises(PySparkException, match="exceeds the capacity"):
        build_padded_sequences(packed_df, SequenceLayout(capacity=16)).collect()
