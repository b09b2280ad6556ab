"""Tokenize batches of texts and compute 64-bit hashes of words and n-grams."""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillhouse.llm.arrays import (
    flatten_bytes,
    parent_indices,
    concat_ranges,
    slices_by_weight,
)


def _ascii_except(excluded: str) -> bytes:
    return bytes(code for code in range(128) if chr(code) not in excluded)


# Byte sets that can be used as word separators. Non-ASCII characters are always part of a word.
WHITESPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = _ascii_except(string.ascii_letters + string.digits)
NOT_LETTERS = _ascii_except(string.ascii_letters)

# The odd integer closest to 2**64 divided by the golden ratio, which gives good bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Bytes of text per block, sized so the working arrays fit in the CPU cache during hashing.
_CACHE_BLOCK_BYTES = 1 << 17


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens, where text ``i`` is ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``.

    Values that depend only on the word itself are computed once per vocabulary entry.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def counts(self) -> np.ndarray:
        return np.bincount(self.ids, minlength=len(self.vocabulary))


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedTexts:
    """Split texts on separator bytes and lowercase ASCII letters. Null texts yield no words."""
    data, offsets = flatten_bytes(texts)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(_normalize_bytes(data, separators)),
    ]
    trimmed = pc.ascii_trim_whitespace(
        pa.Array.from_buffers(pa.large_string(), len(texts), buffers)
    )
    token_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = token_lists.values.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary.cast(pa.string()),
        encoded.indices.to_numpy().astype(np.int64),
        token_lists.offsets.to_numpy().astype(np.int64),
    )


def compute_word_keys(words: pa.Array) -> np.ndarray:
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(words)).view(
        np.int64
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash for each word ``split_words`` would produce, and the word count per text.

    Faster when the word strings are not needed. Hashes differ from those of ``compute_word_keys``.
    """
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    blocks = slices_by_weight(byte_lengths, _CACHE_BLOCK_BYTES) or [slice(0)]
    hashes, counts = zip(
        *[_compute_word_hashes(*flatten_bytes(texts[block])) for block in blocks]
    )
    return np.concatenate(hashes).view(np.int64), np.concatenate(counts)


def hash_ngrams(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of ``ngram_size`` 64-bit symbols, indexed by start position."""
    hashes = np.full(max(len(symbols) - ngram_size + 1, 0), ngram_size << 32, np.uint64)
    for offset in range(ngram_size):
        hashes ^= symbols[offset : offset + len(hashes)].view(np.uint64)
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes.view(np.int64)


def hash_ngram_columns(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the same hashes as ``hash_ngrams`` from one symbol array per n-gram position."""
    hashes = np.full(len(columns[0]), len(columns) << 32, np.uint64)
    for symbols in columns:
        hashes ^= symbols.view(np.uint64)
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes.view(np.int64)


def hash_character_ngrams(
    words: pa.Array, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each character n-gram and the index of its source word.

    For n-grams of two or more characters, words are space-padded to mark prefixes and suffixes.
    """
    padding = " " if ngram_size > 1 else ""
    padded = pc.binary_join_element_wise(padding, words, padding, "")
    code_points = np.frombuffer(
        flatten_bytes(padded)[0].decode().encode("utf-32-le"), "<u4"
    )
    word_indices = parent_indices(pc.utf8_length(padded).to_numpy())
    hashes = hash_ngrams(code_points.astype(np.int64), ngram_size)
    end_word_indices = word_indices[ngram_size - 1 :]
    is_within_word = word_indices[: len(hashes)] == end_word_indices
    return hashes[is_within_word], end_word_indices[is_within_word]


def _normalize_bytes(data: bytes, separators: bytes) -> bytes:
    return data.translate(bytes.maketrans(separators, b" " * len(separators)).lower())


def _compute_word_hashes(
    data: bytes, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash (the sum of its 8-byte chunk hashes) and the word count per text."""
    normalized = _normalize_bytes(data, WHITESPACE) + bytes(8)
    in_word = np.frombuffer(normalized, np.uint8, len(data)) != ord(" ")
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    hashes = _hash_8_byte_chunks(normalized, starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_idx] - 1) // 8
    word_idx = np.repeat(long_idx, n_extra)
    offsets = 8 * concat_ranges(np.ones_like(n_extra), n_extra)
    tail_hashes = _hash_8_byte_chunks(
        normalized, starts[word_idx] + offsets, lengths[word_idx] - offsets
    )
    np.add.at(hashes, word_idx, tail_hashes)
    return hashes, np.diff(np.searchsorted(starts, text_offsets))


def _hash_8_byte_chunks(
    data: bytes, starts: np.ndarray, remaining_bytes: np.ndarray
) -> np.ndarray:
    """Hash up to eight bytes of a word at each start offset, mixed with its remaining length."""
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=1)[starts]
    hashes <<= (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
    hashes += remaining_bytes.view(np.uint64) * _HASH_MULTIPLIER
    for shift in (32, 29):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= _HASH_MULTIPLIER
    return hashes ^ (hashes >> np.uint64(32))
