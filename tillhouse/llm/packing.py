"""Pack tokenized documents into full training sequences of roughly equal compute cost.

With per-document attention masking, a chunk of n tokens costs n for the dense layers plus a
quadratic term for attention. Balancing cost across sequences avoids stragglers in a training step.
"""

import heapq
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import to_binary_rows, lengths_to_offsets, flatten_bytes
from tillhouse.llm.tasks import (
    BATCH_BYTES,
    Columns,
    map_partitions,
    map_text_batches,
    rebatch_by_text_size,
)
from tillhouse.llm.tokenizer import batch_tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "cost double, ids binary"
)


@dataclass(frozen=True)
class SequenceLayout:
    """Sequence capacity and the cost model for document chunks.

    ``attention_parity`` is the chunk length at which attention costs as much as the dense layers:
    about six times the model's hidden size.
    """

    capacity: int = 2048
    attention_parity: int = 6144

    def cost(self, num_tokens: int | np.ndarray) -> float | np.ndarray:
        return num_tokens + num_tokens * num_tokens / self.attention_parity

    def place(self, lengths: Sequence[int]) -> list[tuple[int, int, int, int, int]]:
        """Assign documents to the fewest sequences possible, splitting them where needed.

        Returns chunks as (doc_index, start, length, sequence_index, offset).

        The longest remaining document goes to the lowest-cost sequence that fits it. If none does,
        it fills the sequence with the most free space and the remainder is requeued.
        """
        queue = [(-length, doc_index, 0) for doc_index, length in enumerate(lengths)]
        heapq.heapify(queue)
        num_sequences = -(-sum(lengths) // self.capacity)
        # Lengths are non-increasing, so a sequence moves between the heaps once per chunk.
        space_heap = [
            (-self.capacity, 0.0, sequence_index)
            for sequence_index in range(num_sequences)
        ]
        cost_heap, chunks = [], []
        while queue:
            neg_size, doc_index, start = heapq.heappop(queue)
            remaining = -neg_size
            while space_heap and (-space_heap[0][0] >= remaining or not cost_heap):
                neg_size, cost, sequence_index = heapq.heappop(space_heap)
                heapq.heappush(cost_heap, (cost, sequence_index, -neg_size))
            cost, sequence_index, free_space = heapq.heappop(cost_heap)
            length = min(remaining, free_space)
            chunks.append(
                (doc_index, start, length, sequence_index, self.capacity - free_space)
            )
            if free_space > length:
                heapq.heappush(
                    space_heap,
                    (length - free_space, cost + self.cost(length), sequence_index),
                )
            if remaining > length:
                heapq.heappush(queue, (length - remaining, doc_index, start + length))
        return chunks


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    layout: SequenceLayout = SequenceLayout(),
    eos_id: int = 1,
    pool_bytes: int = 2 * BATCH_BYTES,
) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence and its token ``ids``.

    Each document is tokenized and terminated with ``eos_id``; a null or empty text yields only that
    id. ``start`` and ``length`` locate the chunk within the document's ``doc_tokens`` tokens, and
    ``ids`` holds the chunk's tokens as little-endian 32-bit integers. Every row is packed,
    including duplicates and rows with a null ``doc_id``. Documents of equal length are placed in id
    order. Other columns are ignored. The tokenizer defaults to ``byte_bpe_50k.json`` in
    ``$TOKENIZER_DIR``.

    No shuffle is needed. Each ``pool_bytes`` of a partition's text is packed independently and
    leaves less than one sequence of unused capacity. Sequence ids are unique but not consecutive,
    and are deterministic across task retries.
    """
    tokenizer_path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        tokenizer_path.read_text(encoding="utf-8")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        num_sequences = 0
        for pool in rebatch_by_text_size(batches, pool_bytes):
            token_ids, doc_offsets = batch_tokenizer(tokenizer_json.value).encode(
                pool["text"]
            )
            token_ids = np.insert(token_ids, doc_offsets[1:], eos_id).astype(
                "<u4", copy=False
            )
            doc_tokens = np.diff(doc_offsets) + 1
            chunks = np.array(sorted(layout.place(doc_tokens.tolist())))
            doc_index, start, length, sequence_index, offset = chunks.T
            yield (
                pool["doc_id"].take(doc_index),
                start,
                length,
                doc_tokens[doc_index],
                (pool["partition"][0].as_py() << 32) + num_sequences + sequence_index,
                offset,
                layout.cost(length),
                to_binary_rows(token_ids, lengths_to_offsets(length)),
            )
            num_sequences += sequence_index.max() + 1

    texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    return map_partitions(
        sorted_texts.withColumn("partition", F.spark_partition_id()),
        pack_partition,
        _PIECE_SCHEMA,
    )


def build_padded_sequences(
    chunks: DataFrame, layout: SequenceLayout = SequenceLayout(), pad_id: int = 0
) -> DataFrame:
    """Assemble the chunks from ``pack_documents`` into one row per sequence, ready for training.

    ``input_ids`` is padded to capacity with ``pad_id``. ``doc_ids`` and ``lengths`` list the chunks
    in order, for masking attention across chunks and loss on padding. Raises if a sequence exceeds
    the capacity. Other columns are ignored.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = chunks.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )

    def pad_batch(batch: pa.RecordBatch) -> Columns:
        data, byte_offsets = flatten_bytes(batch["text"])
        token_counts = np.diff(byte_offsets) // 4
        if token_counts.max() > layout.capacity:
            raise ValueError(
                f"A sequence of {token_counts.max()} tokens exceeds the capacity"
            )
        padded_ids = np.full((len(token_counts), layout.capacity), pad_id, np.int32)
        padded_ids[np.arange(layout.capacity) < token_counts[:, None]] = np.frombuffer(
            data, "<u4"
        )
        input_ids = pa.FixedSizeListArray.from_arrays(
            padded_ids.ravel(), layout.capacity
        )
        return batch["sequence_id"], input_ids, batch["doc_id"], batch["length"]

    return map_text_batches(
        sequences.select(
            "sequence_id",
            concatenated_ids.alias("text"),
            "pieces.doc_id",
            "pieces.length",
        ),
        pad_batch,
        "sequence_id long, input_ids array<int>, doc_ids array<long>, lengths array<long>",
    )
