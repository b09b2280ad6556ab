"""Exact substring deduplication: remove every passage that occurs more than once in a corpus.

A global suffix array would shuffle every byte hundreds of times. Instead, each window of the
minimum length is assigned an *anchor* (a minimizer): its fixed-length substring with the lowest
hash. Identical windows have the same anchor, so the corpus can be partitioned into small
independent problems, and text with a unique anchor cannot repeat. Consecutive windows with the
same anchor form a *span* (or stretch). Spans with shared anchors are partitioned by anchor, and
each task finds the repeats using ``bwt``.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillhouse.llm import bwt
from tillhouse.llm.arrays import flatten_bytes, run_start_mask
from tillhouse.llm.corpus import deduplicate_by_id
from tillhouse.llm.tasks import (
    BATCH_BYTES,
    Columns,
    Materializer,
    map_partitions,
    map_text_batches,
    rebatch_by_text_size,
    workspace,
)
from tillhouse.sources.scratch import materialize

# Windows hashed per tile and bytes merged per batch. Both are sized to fit a CPU core's cache.
_TILE_WINDOWS = 1 << 15
_MERGE_BYTES = 1 << 18
_CLEANED_TYPE = pa.struct(
    {
        "kept": pa.binary(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
    }
)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    max_group: int = 4096,
    whole_characters: bool = False,
) -> DataFrame:
    """Remove every byte covered by a repeated substring of at least ``min_bytes`` UTF-8 bytes.

    Adds ``removed``, the maximal removed ranges as ``start`` and ``stop`` byte offsets, and
    ``kept``, the remaining bytes. A range may split a character, whose leftover bytes are kept
    unless ``whole_characters`` is set. All occurrences are removed, including overlapping ones and
    those within a single document, but matches never cross document boundaries.

    Null text is treated as empty. Rows with a null ``doc_id`` are dropped, and the rest are
    deduplicated by id, keeping the greatest text. Other columns are preserved unless their names
    collide with the two new ones. ``max_group`` limits the number of distinct spans per anchor in
    a task and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    docs = deduplicate_by_id(docs)
    texts = docs.select(F.col("doc_id").alias("id"), "text", F.lit(1).alias("copies"))
    anchor_lengths = sorted(
        {max(min_bytes // 3, 1), min_bytes - min_bytes // 16, min_bytes}
    )
    with workspace(docs.sparkSession) as checkpoint:
        runs = _RepeatFinder(min_bytes, max_group, checkpoint).repeated_runs(
            texts, anchor_lengths
        )
        span = F.struct(
            "start", (F.col("start") + F.col("windows") + min_bytes - 1).alias("stop")
        )
        spans = materialize(runs.groupBy("id").agg(F.collect_list(span).alias("spans")))
    nested_docs = docs.select(F.col("doc_id").alias("id"), F.struct("*").alias("row"))
    # Marked nondeterministic so the optimizer does not duplicate the UDF call into filters,
    # where each copy would need its own Python process.
    remove_spans_udf = F.arrow_udf(
        lambda text, doc_spans: _remove_spans(text, doc_spans, whole_characters),
        "kept binary, removed array<struct<start: long, stop: long>>",
    ).asNondeterministic()
    cleaned = nested_docs.join(spans, "id", "left").select(
        "row", remove_spans_udf(F.col("row.text").cast("binary"), "spans").alias("cut")
    )
    row = F.col("row").withField("removed", F.col("cut.removed"))
    return cleaned.select(row.withField("kept", F.col("cut.kept")).alias("row")).select(
        "row.*"
    )


def without_repeats(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Return ``docs`` with repeated passages stripped from ``text`` by ``remove_repeats``.

    Partially removed characters are dropped, as are documents whose entire text is removed.
    """
    texts = docs.select("doc_id", "text", F.struct("*").alias("doc"))
    cleaned = remove_repeats(texts, min_bytes, whole_characters=True)
    is_unchanged = F.size("removed") == 0
    text = F.when(is_unchanged, F.col("text")).otherwise(F.col("kept").cast("string"))
    updated = cleaned.select(
        F.col("doc").withField("text", text).alias("doc"), is_unchanged.alias("all")
    )
    return updated.where(F.col("all") | (F.col("doc.text") != "")).select("doc.*")


@dataclass(frozen=True)
class _RepeatFinder:
    width: int
    max_group: int
    keep: Materializer

    def repeated_runs(
        self, texts: DataFrame, anchor_lengths: Sequence[int]
    ) -> DataFrame:
        """Return ``id``, ``start`` and ``windows`` for each run of repeated windows.

        Each input row represents ``copies`` occurrences of its text. Spans are deduplicated by
        two 64-bit hashes and counted before any text is shuffled. If an anchor is still skewed,
        its spans are searched recursively with longer anchors. The longest anchors are whole
        windows, which have exactly one distinct span each.
        """
        shared_spans = self._shared_stretches(texts, anchor_lengths[0])
        distinct_spans = self.keep(
            shared_spans.groupBy("anchor", "content").agg(
                F.sum("copies").alias("copies"),
                F.min(F.struct("id", "start", "length", "mark")).alias("first"),
            )
        )
        span_counts = distinct_spans.groupBy("anchor").count()
        skewed_anchors = self.keep(
            span_counts.where(F.col("count") > self.max_group).select("anchor")
        )
        if len(anchor_lengths) == 1 or skewed_anchors.isEmpty():
            runs = self._merged(_with_span_text(distinct_spans, texts))
        else:
            regular_spans, skewed_spans = (
                distinct_spans.join(skewed_anchors, "anchor", how)
                for how in ("anti", "semi")
            )
            runs = self._merged(_with_span_text(regular_spans, texts)).unionByName(
                self.repeated_runs(
                    self.keep(_with_span_text(skewed_spans, texts)), anchor_lengths[1:]
                )
            )
        relative_runs = runs.select("id.*", F.col("start").alias("skipped"), "windows")
        return shared_spans.join(relative_runs, ["anchor", "content"]).select(
            "id",
            (F.col("start") + F.col("skipped")).alias("start"),
            (F.col("windows") + F.col("echoed")).alias("windows"),
        )

    def _shared_stretches(self, texts: DataFrame, anchor_length: int) -> DataFrame:
        schema = (
            f"id {texts.schema['id'].dataType.simpleString()}, copies long, "
            "start int, length int, echoed int, mark int, anchor long, content long"
        )
        with workspace(texts.sparkSession) as checkpoint:
            spans = checkpoint(
                map_text_batches(
                    texts, partial(_extract_spans, self.width, anchor_length), schema
                )
            )
            anchor_counts = spans.groupBy("anchor").agg(F.sum("copies").alias("copies"))
            shared_anchors = checkpoint(
                anchor_counts.where("copies > 1").select("anchor")
            )
            return self.keep(spans.join(shared_anchors, "anchor", "semi"))

    def _merged(self, spans: DataFrame) -> DataFrame:
        return self.keep(
            map_partitions(
                spans.repartition("id.anchor").sortWithinPartitions("id.anchor"),
                partial(_find_repeats, self.width),
                "id struct<anchor: long, content: long>, start long, windows long",
            )
        )


def _with_span_text(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct span with its ``text``, sliced from its first occurrence."""
    span_locations = spans.select(
        F.struct("anchor", "content").alias("stretch"), "copies", "first.*"
    )
    spans_by_text = span_locations.groupBy("id").agg(
        F.collect_list(F.struct("stretch", "copies", "mark", "start", "length")).alias(
            "cuts"
        )
    )
    return map_text_batches(
        texts.join(spans_by_text, "id").select("text", "cuts"),
        _slice_span_text,
        "id struct<anchor: long, content: long>, copies long, mark int, text binary",
        BATCH_BYTES // 4,
    )


def _extract_spans(width: int, anchor_length: int, batch: pa.RecordBatch) -> Columns:
    """Extract the spans of each text, collapsing consecutive identical spans into one row.

    These occur in padding and other periodic text. ``copies`` counts all of them, so every window
    in the row is a repeat, as are the ``echoed`` windows that follow it. Without this, a run of a
    single byte value would produce one row per byte.
    """
    data, offsets = flatten_bytes(batch["text"])
    changes, anchor_starts = _anchor_changes(
        np.frombuffer(data, np.uint8), width, anchor_length
    )
    starts = np.sort(np.concatenate([changes, offsets[:-1]]))
    row_indices = np.searchsorted(offsets[:-1], starts, side="right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(data)) + width - 1, offsets[row_indices + 1]
    )
    starts, ends, row_indices = (
        column[ends - starts >= width] for column in (starts, ends, row_indices)
    )
    content_hashes = _hash_slices(data, starts, ends)
    run_starts = np.flatnonzero(
        run_start_mask(content_hashes) | run_start_mask(row_indices)
    )
    run_lengths = np.diff(run_starts, append=len(starts))
    starts, ends, row_indices = (
        starts[run_starts],
        ends[run_starts],
        row_indices[run_starts],
    )
    anchor_starts = anchor_starts[np.searchsorted(changes, starts, side="right") - 1]
    return (
        batch["id"].take(row_indices),
        batch["copies"].to_numpy()[row_indices] * run_lengths,
        starts - offsets[row_indices],
        ends - starts,
        (run_lengths - 1) * (ends - starts - width + 1),
        anchor_starts - starts,
        _hash_slices(data, anchor_starts, anchor_starts + anchor_length),
        content_hashes[run_starts],
    )


def _anchor_changes(
    data: np.ndarray, width: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor changes, and the offset of each new anchor."""
    tile_results = [np.empty((2, 0), np.int64)]
    for tile_start in range(0, len(data) - width + 1, _TILE_WINDOWS):
        tile = data[tile_start : tile_start + _TILE_WINDOWS + width - 1]
        ranks = _rolling_reduce(
            tile.astype(np.uint32), anchor_length, _combine_hashes
        ).astype(np.int64)
        ranks <<= 31
        ranks |= np.arange(len(ranks))
        min_ranks = _rolling_reduce(ranks, width - anchor_length + 1, np.minimum)
        changes = np.flatnonzero(run_start_mask(min_ranks))
        tile_results.append(
            tile_start + np.stack([changes, min_ranks[changes] & 0x7FFFFFFF])
        )
    changes, anchor_starts = np.concatenate(tile_results, axis=1)
    return (
        changes[run_start_mask(anchor_starts)],
        anchor_starts[run_start_mask(anchor_starts)],
    )


def _rolling_reduce(values: np.ndarray, length: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``length`` values in a logarithmic number of passes."""
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        values = combine(values[:-step], values[step:])
        window_size += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint32(0x9E3779B1)
    mixed += right
    mixed ^= mixed >> np.uint32(15)
    return mixed


def _byte_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    return (data[start:end] for start, end in zip(starts.tolist(), ends.tolist()))


def _hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = map(xxh3_64_intdigest, _byte_slices(data, starts, ends))
    return np.fromiter(hashes, np.uint64, len(starts)).view(np.int64)


def _slice_span_text(batch: pa.RecordBatch) -> Columns:
    data, offsets = flatten_bytes(batch["text"])
    span_id, copies, anchor_offset, start, length = batch["cuts"].flatten().flatten()
    starts = (
        offsets[pc.list_parent_indices(batch["cuts"]).to_numpy()] + start.to_numpy()
    )
    return (
        span_id,
        copies,
        anchor_offset,
        list(_byte_slices(data, starts, starts + length.to_numpy())),
    )


def _find_repeats(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in _rebatch_by_anchor(rebatch_by_text_size(batches, _MERGE_BYTES)):
        row_indices, starts, window_counts = bwt.find_repeated_windows(
            batch["text"].to_numpy(zero_copy_only=False),
            batch["mark"].to_numpy(),
            batch["copies"].to_numpy(),
            width,
        )
        yield batch["id"].take(row_indices), starts, window_counts


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by anchor so that no anchor is split across batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        anchors = combined["id"].field("anchor").to_numpy()
        last_anchor_start = int(np.searchsorted(anchors, anchors[-1]))
        if last_anchor_start:
            yield combined[:last_anchor_start]
        pending = [combined[last_anchor_start:]]
    yield from pending


def _remove_spans(texts: pa.Array, spans: pa.Array, whole_characters: bool) -> pa.Array:
    all_starts, all_ends = (column.to_numpy() for column in spans.values.flatten())
    offsets = spans.offsets.to_pylist()
    cleaned = []
    for text, lo, hi in zip(texts, offsets, offsets[1:]):
        data, removed = text.as_py() or b"", []
        if hi > lo:
            starts = np.sort(all_starts[lo:hi])
            ends = np.sort(all_ends[lo:hi])
            has_gap = starts[1:] > ends[:-1]
            starts = starts[np.append(True, has_gap)]
            ends = ends[np.append(has_gap, True)]
            removed = list(zip(starts.tolist(), ends.tolist()))
            data = b"".join(
                _byte_slices(data, np.append(0, ends), np.append(starts, len(data)))
            )
            if whole_characters:
                data = data.decode(errors="ignore").encode()
        cleaned.append((data, removed))
    return pa.array(cleaned, _CLEANED_TYPE)
