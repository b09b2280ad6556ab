"""A positional inverted index over a corpus, with phrase and proximity search.

The index is partitioned by document: each row is a *segment* holding the postings for a few
megabytes of text. As a result, building it needs no shuffle, the postings of a frequent term are
spread across all segments, and each segment can be searched independently.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slices_by_weight,
)
from tillhouse.llm.corpus import deduplicate_by_id
from tillhouse.llm.tasks import BATCH_BYTES, Columns, map_partitions, map_text_batches
from tillhouse.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, split_words
from tillhouse.operators.frames import union_all

# A segment's terms are space-separated. Both binary columns hold little-endian 32-bit integers:
# each term's frequency, and its ascending word positions within the segment, grouped by term.
_SEGMENT_SCHEMA = "doc_ids array<long>, doc_words array<long>, terms string, frequencies binary, positions binary"
_MATCH_SCHEMA = "doc_id long, phrase string, start long, stop long"
_MAX_CANDIDATES = 1 << 19
_NOT_FOUND = np.iinfo(np.int32).max


def index_terms(text: Column | str) -> Column:
    """Tokenize text as the index does: lowercase A-Z and split on non-alphanumeric ASCII."""
    lowercased = F.translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return F.regexp_extract_all(
        lowercased, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0
    )


def build_index(docs: DataFrame, segment_bytes: int = BATCH_BYTES) -> DataFrame:
    """Build postings for every word of every text. Persist the result to search it repeatedly.

    A null text has no words. Rows with a null ``doc_id`` are dropped, and duplicate ids are
    deduplicated by keeping the maximum text. Other columns are ignored.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    return map_text_batches(texts, _build_segment, _SEGMENT_SCHEMA, segment_bytes)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``n_words`` for every document in the index."""
    return index.select(F.inline(F.arrays_zip("doc_ids", "doc_words"))).toDF(
        "doc_id", "n_words"
    )


def find_phrases(
    index: DataFrame, phrases: DataFrame, slop: int = 0, block_bytes: int = 16 << 20
) -> DataFrame:
    """Find every occurrence of each distinct ``phrase``.

    Returns ``doc_id``, ``phrase``, ``start`` and ``stop``. Offsets are in words, and ``stop`` is
    exclusive. ``slop`` is the total number of extra words allowed between a phrase's terms; each
    start is reported with its earliest stop. A phrase that is null or has no words matches nothing.

    Phrases are broadcast in blocks of about ``block_bytes``, after computing their total size. Each
    block requires one scan of the index.
    """
    distinct_phrases = phrases.select("phrase").dropna().distinct()
    total_bytes = distinct_phrases.agg(F.sum(F.octet_length("phrase"))).first()[0] or 1
    num_blocks = ceil(total_bytes / block_bytes)

    def search_block(block: int) -> DataFrame:
        block_phrases = distinct_phrases.where(
            F.pmod(F.xxhash64("phrase"), num_blocks) == block
        ).toArrow()
        broadcast_phrases = index.sparkSession.sparkContext.broadcast(
            block_phrases["phrase"].combine_chunks()
        )
        return map_partitions(
            index, partial(_search_segments, broadcast_phrases, slop), _MATCH_SCHEMA
        )

    return union_all(search_block(block) for block in range(num_blocks))


def _build_segment(batch: pa.RecordBatch) -> Columns:
    words = split_words(batch["text"], NOT_ALPHANUMERIC)
    postings = np.sort(words.ids << 32 | np.arange(len(words.ids)))
    return (
        [batch["doc_id"].to_pylist()],
        [words.per_text],
        pc.binary_join(
            pa.ListArray.from_arrays([0, len(words.vocabulary)], words.vocabulary), " "
        ),
        [words.counts.astype("<u4").tobytes()],
        [postings.astype("<u4").tobytes()],
    )


class _Segment:
    def __init__(self, batch: pa.RecordBatch, row: int):
        self.doc_ids = batch["doc_ids"][row].values
        self.doc_bounds = lengths_to_offsets(batch["doc_words"][row].values.to_numpy())
        self.terms = pc.split_pattern(batch["terms"][row : row + 1], " ").values
        self.frequencies = np.frombuffer(batch["frequencies"][row].as_buffer(), "<i4")
        self.positions = np.frombuffer(batch["positions"][row].as_buffer(), "<i4")
        self._term_starts = lengths_to_offsets(self.frequencies)
        postings = parent_indices(self.frequencies) << 32 | self.positions
        self._postings = np.append(postings, np.iinfo(np.int64).max)

    def matches(
        self, phrases: TokenizedTexts, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield phrase ids with first and last match positions, per bounded batch of candidates."""
        term_ids = (
            pc.index_in(phrases.vocabulary, self.terms)
            .fill_null(-1)
            .to_numpy()[phrases.ids]
        )
        word_to_phrase = parent_indices(phrases.per_text)
        has_all_terms = phrases.per_text > 0
        has_all_terms[word_to_phrase[term_ids < 0]] = False
        phrase_ids = np.flatnonzero(has_all_terms)
        term_ids = term_ids[has_all_terms[word_to_phrase]].astype(np.int64)
        lengths = phrases.per_text[phrase_ids]
        phrase_offsets = lengths_to_offsets(lengths)[:-1]
        frequency_order = np.lexsort(
            (self.frequencies[term_ids], parent_indices(lengths))
        )
        rarest = frequency_order[phrase_offsets]
        counts = self.frequencies[term_ids[rarest]]
        for batch in slices_by_weight(counts * np.int64(slop + 1), _MAX_CANDIDATES):
            phrase_index = batch.start + parent_indices(counts[batch])
            anchors = self.positions[
                concat_ranges(self._term_starts[term_ids[rarest[batch]]], counts[batch])
            ]
            phrase_index, start = _candidate_starts(
                phrase_index, anchors - (rarest - phrase_offsets)[phrase_index], slop
            )
            for rank in range(1, lengths[batch].max()):
                word_index = frequency_order[
                    phrase_offsets[phrase_index]
                    + np.minimum(rank, lengths[phrase_index] - 1)
                ]
                expected = start + word_index - phrase_offsets[phrase_index]
                within_slop = (
                    self._next(term_ids[word_index], expected) <= expected + slop
                )
                phrase_index = phrase_index[within_slop]
                start = start[within_slop]
            last = np.where(
                self._next(term_ids[phrase_offsets[phrase_index]], start) == start,
                start,
                _NOT_FOUND,
            )
            for offset in range(1, lengths[batch].max()):
                has_next = offset < lengths[phrase_index]
                last[has_next] = self._next(
                    term_ids[phrase_offsets[phrase_index[has_next]] + offset],
                    last[has_next] + 1,
                )
            is_match = last - start < lengths[phrase_index] + slop
            yield phrase_ids[phrase_index[is_match]], start[is_match], last[is_match]

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Binary-search the postings for each term's first occurrence at or after its position."""
        postings = self._postings[
            np.searchsorted(self._postings, term_ids << 32 | positions)
        ]
        return np.where(postings >> 32 == term_ids, postings & 0xFFFFFFFF, _NOT_FOUND)


def _candidate_starts(
    phrase_index: np.ndarray, latest_starts: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray]:
    starts = latest_starts[:, None] - np.arange(slop + 1)
    pairs = np.unique((phrase_index[:, None] << 32 | starts)[starts >= 0])
    return pairs >> 32, pairs & 0xFFFFFFFF


def _search_segments(
    shared: Broadcast, slop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    phrases = split_words(shared.value, NOT_ALPHANUMERIC)
    segments = (
        _Segment(batch, row) for batch in batches for row in range(batch.num_rows)
    )
    for segment in segments:
        for phrase_ids, first, last in segment.matches(phrases, slop):
            doc_index = np.searchsorted(segment.doc_bounds, first, side="right") - 1
            doc_start = segment.doc_bounds[doc_index]
            within_doc = last < segment.doc_bounds[doc_index + 1]
            yield (
                segment.doc_ids.take(doc_index[within_doc]),
                shared.value.take(phrase_ids[within_doc]),
                (first - doc_start)[within_doc],
                (last + 1 - doc_start)[within_doc],
            )
