"""Compressed binary blocks of integer columns, range-partitioned by key for Spark shuffles.

A Spark row costs about 20 bytes in a shuffle, while a sorted key with a few small counts takes
about 6 in a block. Blocks shrink as the shard count grows, so they are packed and unpacked in
batches: the arithmetic runs once per column, and per-block work is only copying and compression.
"""

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import slices_by_weight

# Block header: length of the first column, number of columns, size in bytes of the uncompressed
# section that follows, and decompressed size in bytes of the remainder.
_HEADER = struct.Struct("<4I")
_LAYOUT = struct.Struct("<IBB?q")
_CODEC = pa.Codec("zstd")


class _ColumnChunk(NamedTuple):
    """One column of a block: ``length`` values or deltas of ``width`` bytes each.

    ``noise`` holds the ``noisy`` incompressible low-order bytes of each; ``data`` holds the rest.
    """

    length: int
    width: int
    noisy: int
    ascending: bool
    first: int
    noise: memoryview
    data: memoryview


def pack(columns: Iterable[np.ndarray]) -> bytes:
    """Losslessly compress columns of any length into a block. Ascending keys are delta-encoded."""
    return pack_slices((column, [0, len(column)]) for column in columns)[0]


def pack_slices(columns: Iterable[tuple[np.ndarray, Sequence[int]]]) -> list[bytes]:
    """Pack one block per slice. Each column is paired with slice offsets from 0 to its length."""
    blocks = []
    for chunks in zip(
        *[_encode_column(col, np.asarray(offsets)) for col, offsets in columns]
    ):
        layout = [_LAYOUT.pack(*chunk[:-2]) for chunk in chunks]
        raw = b"".join([chunk.noise for chunk in chunks])
        body = b"".join(layout + [chunk.data for chunk in chunks])
        header = _HEADER.pack(chunks[0].length, len(chunks), len(raw), len(body))
        blocks.append(b"".join([header, raw, _CODEC.compress(body, asbytes=True)]))
    return blocks


def unpack(block: bytes) -> list[np.ndarray]:
    return unpack_all([block])


def unpack_all(blocks: Iterable[bytes]) -> list[np.ndarray]:
    """Unpack blocks into int64 columns, concatenating each column across blocks."""
    return [column.astype(np.int64, copy=False) for column in unpack_narrow(blocks)]


def unpack_narrow(blocks: Iterable[bytes]) -> list[np.ndarray]:
    """Like ``unpack_all``, but small values use narrow unsigned dtypes, so sums may overflow."""
    return [_decode_column(chunks) for chunks in zip(*map(_read_column_chunks, blocks))]


def narrowest_dtype(max_value: int) -> np.dtype:
    """Return the narrowest dtype that holds values from 0 to ``max_value``."""
    return np.min_scalar_type(max_value) if max_value < 1 << 32 else np.dtype(np.int64)


def first_length(block: bytes) -> int:
    return _HEADER.unpack_from(block)[0]


def batch_blocks(blocks: list[bytes], target_bytes: int) -> list[list[bytes]]:
    """Group consecutive blocks into batches of about ``target_bytes`` when decompressed."""
    sizes = np.array(
        [sum(_HEADER.unpack_from(block)[2:]) for block in blocks], np.int64
    )
    return [blocks[batch] for batch in slices_by_weight(sizes, target_bytes)]


def sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes in ascending order, along with their original indices.

    NumPy's sort is several times faster than argsort, so the index is packed into the low bits.
    """
    index_mask = (1 << len(keys).bit_length()) - 1
    indices = keys & ~index_mask
    indices |= np.arange(len(keys))
    indices.sort()
    indices &= index_mask
    keys = keys.take(indices)
    if (keys[1:] < keys[:-1]).any():
        order = np.argsort(keys, kind="stable")
        return keys[order], indices[order]
    return keys, indices


def make_hash_lookup(
    known: np.ndarray,
) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Build a hash lookup that returns a membership mask and each match's index in ``known``."""

    def lookup(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Most hashes on either side have no match, so prefilter before sorting and searching.
        known_indices = np.flatnonzero(_approx_isin(known, keys))
        sorted_known, order = sort_keys(known.take(known_indices))
        found = _approx_isin(keys, sorted_known)
        source_indices = known_indices.take(order)
        candidates = np.flatnonzero(found)
        keys = keys.take(candidates)
        positions = np.searchsorted(sorted_known, keys)
        found[candidates] = is_match = sorted_known.take(positions, mode="clip") == keys
        return found, source_indices.take(positions.compress(is_match))

    return lookup


def partition_by_key(
    keys: np.ndarray, columns: Sequence[np.ndarray], n_shards: int
) -> tuple[list[int], list[bytes]]:
    """Range-partition ``columns`` by sorted 64-bit ``keys``; return used shard ids and blocks."""
    lower_bounds = ((np.arange(n_shards) << 32) // n_shards - (1 << 31)) << 32
    offsets = np.append(np.searchsorted(keys, lower_bounds), len(keys))
    shard_ids = np.flatnonzero(np.diff(offsets))
    offsets = np.append(offsets[shard_ids], len(keys))
    return shard_ids.tolist(), pack_slices((column, offsets) for column in columns)


def _approx_isin(keys: np.ndarray, other_keys: np.ndarray) -> np.ndarray:
    """Test membership in ``other_keys`` using only the low bits. False positives are possible."""
    bit_mask = (4 << len(other_keys).bit_length()) - 1
    bitmap = np.zeros(bit_mask + 1, bool)
    bitmap[other_keys & bit_mask] = True
    return bitmap.take(keys & bit_mask)


def _byte_width(values: np.ndarray) -> int:
    return (
        int(values.view(f"u{values.itemsize}").max(initial=0)).bit_length() + 7
    ) // 8


def _encode_column(column: np.ndarray, offsets: np.ndarray) -> Iterator[_ColumnChunk]:
    values = np.ascontiguousarray(
        column, None if column.dtype.kind in "bu" else np.int64
    )
    width = _byte_width(values)
    raw_width = 0
    bases = np.zeros(len(offsets), np.int64)
    ascending = width > 2 and bool((values[1:] >= values[:-1]).all())
    if ascending:
        keys = values.astype(np.int64, copy=False)
        values = np.empty(len(values), np.int64)
        np.subtract(keys[1:], keys[:-1], out=values[1:])
        values[offsets[offsets < len(keys)]] = 0
        width = _byte_width(values)
        bases = keys.take(offsets, mode="clip")
        mean_delta = int(values.view(np.uint64).sum()) // len(values)
        raw_width = (mean_delta >> 1).bit_length() // 8 if width < 8 else 0
    # Small values compress best as byte planes; hashes only compress when whole values repeat.
    if width == 8:
        planes = values[None]
    else:
        planes = values.view(np.uint8).reshape(-1, values.itemsize).T[:width].copy()
    for base, (start, stop) in zip(bases.tolist(), pairwise(offsets.tolist())):
        buf = planes[:, start:stop].ravel().data
        split = raw_width * (stop - start)
        yield _ColumnChunk(
            stop - start, width, raw_width, ascending, base, buf[:split], buf[split:]
        )


def _read_column_chunks(block: bytes) -> Iterator[_ColumnChunk]:
    _, n_columns, raw_size, body_size = _HEADER.unpack_from(block)
    raw = memoryview(block)[_HEADER.size :]
    body = memoryview(_CODEC.decompress(raw[raw_size:], body_size, asbytes=True))
    data = body[n_columns * _LAYOUT.size :]
    for length, width, raw_width, *rest in _LAYOUT.iter_unpack(
        body[: n_columns * _LAYOUT.size]
    ):
        raw_end = length * raw_width
        data_end = length * (width - raw_width)
        yield _ColumnChunk(
            length, width, raw_width, *rest, raw[:raw_end], data[:data_end]
        )
        raw, data = raw[raw_end:], data[data_end:]


def _decode_column(chunks: Sequence[_ColumnChunk]) -> np.ndarray:
    offsets = [0, *accumulate(chunk.length for chunk in chunks)]
    slices = (slice(start, stop) for start, stop in pairwise(offsets))
    chunk_slices = [
        (chunk, rows) for chunk, rows in zip(chunks, slices) if chunk.length
    ]
    planes = np.zeros((max(chunk.width % 8 for chunk in chunks), offsets[-1]), np.uint8)
    for chunk, rows in chunk_slices:
        if chunk.width % 8:
            buf = np.frombuffer(b"".join([chunk.noise, chunk.data]), np.uint8)
            planes[: chunk.width, rows] = buf.reshape(chunk.width, -1)
    width = max(8 if chunk.ascending else chunk.width for chunk in chunks)
    values = np.zeros(offsets[-1], narrowest_dtype(256**width - 1))
    for byte_index, plane in enumerate(planes):
        values.view(np.uint8)[byte_index :: values.itemsize] = plane
    for chunk, rows in chunk_slices:
        if chunk.width == 8:
            values[rows] = np.frombuffer(chunk.data, np.int64)
        if chunk.ascending:
            values[rows.start] = chunk.first
            np.add.accumulate(values[rows], out=values[rows])
    return values
