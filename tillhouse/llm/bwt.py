"""Find repeated windows in a bounded set of strings by merging Burrows-Wheeler transforms (BWTs).

The merge is the interleave refinement of Holt and McMillan, "Merging of multi-string BWTs with
applications" (2014). It yields longest common prefix (LCP) lengths as in Egidi and Manzini,
"Lightweight BWT and LCP Merging via the Gap Algorithm" (2017).
"""

from collections.abc import Sequence
from math import gcd
from typing import NamedTuple

import numpy as np
import pandas as pd

from tillhouse.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask

_SHARDS = 4


class ShardBwt(NamedTuple):
    """A shard's BWT and suffix array: each sorted suffix's preceding symbol and start position."""

    preceding: np.ndarray
    positions: np.ndarray


def transform(symbols: np.ndarray, positions: np.ndarray) -> ShardBwt:
    """Compute the BWT of the strings at ``positions``. Each must end in a unique sentinel."""
    shard = symbols[positions]
    ranks, span = shard.copy(), 1
    while True:
        rank_pairs = ranks << 32
        rank_pairs[:-span] |= ranks[span:]
        order = np.argsort(rank_pairs)
        is_new_rank = run_start_mask(rank_pairs[order])
        if is_new_rank.all():
            return ShardBwt(shard[order - 1], positions[order])
        ranks[order] = np.cumsum(is_new_rank)
        span *= 2


def merge_shards(
    shards: Sequence[ShardBwt], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge BWTs, ordering suffixes by their first ``depth`` symbols without pairwise comparisons.

    Returns the suffix positions and the LCP array, capped at ``depth``. The interleave starts as
    the concatenation of the shards. Each pass stably sorts its rows by their preceding symbol,
    which extends the sorted prefix by one symbol and refines the blocks of equal prefixes.
    """
    preceding = np.concatenate([shard.preceding for shard in shards])
    lf_map = np.empty(len(preceding), np.int64)
    for shard, start in zip(
        shards, lengths_to_offsets([len(shard.preceding) for shard in shards])
    ):
        lf_map[start + _stable_argsort(shard.preceding)] = start + np.arange(
            len(shard.preceding)
        )
    is_new_symbol = run_start_mask(np.sort(preceding))
    interleave = np.arange(len(preceding))
    block_ids = np.zeros(len(preceding), np.int32)
    lcp = np.zeros(len(preceding), np.int32)
    for _ in range(depth):
        order = _stable_argsort(preceding.take(interleave))
        interleave = lf_map.take(interleave.take(order))
        is_new_block = is_new_symbol | run_start_mask(block_ids.take(order))
        block_ids = np.cumsum(is_new_block, dtype=np.int32)
        lcp += ~is_new_block
    return np.concatenate([shard.positions for shard in shards])[interleave], lcp


def find_repeated_windows(
    strings: Sequence[bytes], anchors: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of ``width``-byte windows that occur at least twice.

    Returns the string index, start offset and window count of each run. ``counts`` gives the
    number of occurrences that each string represents.

    Equal windows must have the same offset from their strings' ``anchors``. This allows reading
    the strings as anchor-aligned symbols of up to eight bytes, which shortens both the strings and
    the merge up to eightfold. A window consists of a core of whole symbols plus boundary bytes:
    the end of the preceding symbol and the start of the following one.
    """
    stride = gcd(width, 8)
    depth = width // stride - 1
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    pads = -anchors % stride
    n_symbols = -(-(pads + lengths) // stride) + 1
    padded = b"".join(
        (bytes(pad) + string).ljust(padded_size, b"\0")
        for string, pad, padded_size in zip(
            strings, pads.tolist(), (n_symbols * stride).tolist()
        )
    )
    values = np.frombuffer(padded, f"<u{stride}")
    cores, intervals = _find_shared_prefixes(values, n_symbols, depth)

    n_windows = lengths - width + 1
    layout = np.column_stack(
        [pads, n_windows, n_symbols * stride - pads - n_windows]
    ).ravel()
    is_window = np.repeat(np.tile([False, True, False], len(strings)), layout)
    is_repeated = is_window & np.repeat(counts > 1, n_symbols * stride)
    for shift in range(stride):
        is_valid = is_window[cores * stride - shift]
        core = cores[is_valid]
        interval = intervals[is_valid]
        tail_mask = values.dtype.type(256 ** (stride - shift) - 1)
        boundary = (values[core - 1] & ~tail_mask) | (values[core + depth] & tail_mask)
        order = np.lexsort((boundary, interval))
        shared = _in_non_singleton_run(
            run_start_mask(boundary[order]) | run_start_mask(interval[order])
        )
        is_repeated[core[order][shared] * stride - shift] = True

    starts, stops = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    string_offsets = lengths_to_offsets(n_symbols)[:-1] * stride + pads
    string_indices = np.searchsorted(string_offsets, starts, side="right") - 1
    return string_indices, starts - string_offsets[string_indices], stops - starts


def _find_shared_prefixes(
    values: np.ndarray, lengths: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and LCP interval ids of suffixes sharing a ``depth``-symbol prefix."""
    offsets = lengths_to_offsets(lengths)
    symbols = pd.factorize(values)[0] + len(lengths)
    symbols[offsets[1:] - 1] = np.arange(len(lengths))
    shards = [
        transform(
            symbols,
            concat_ranges(offsets[:-1][shard::_SHARDS], lengths[shard::_SHARDS]),
        )
        for shard in range(min(_SHARDS, len(lengths)))
    ]
    positions, lcp = merge_shards(shards, depth)
    shared = _in_non_singleton_run(lcp < depth)
    return positions[shared], np.cumsum(lcp < depth)[shared]


def _stable_argsort(symbols: np.ndarray) -> np.ndarray:
    """Return a stable argsort, packing each index into its symbol's sort key for speed."""
    packed = symbols << 32
    packed |= np.arange(len(symbols))
    packed.sort()
    packed &= 0xFFFFFFFF
    return packed


def _in_non_singleton_run(is_start: np.ndarray) -> np.ndarray:
    return ~(is_start & np.append(is_start[1:], True))
