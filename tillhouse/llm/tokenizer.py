"""Batched byte-level BPE tokenization that encodes each distinct word only once per batch."""

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    slices_by_weight,
)

# The ByteLevel pre-tokenizer's split pattern, and the bytes its vocabularies leave unescaped.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# A space followed by one- or two-byte characters, the last of which is visible.
_SIMPLE_WORD_PATTERN = r"^ [\x00-\x{7FF}]*[!-~\x{C0}-\x{7FF}]$"
_MAX_SIMPLE_WORD_BYTES = 256
_CHUNK_BYTES = 3 << 20


class BatchTokenizer:
    """A much faster, batched equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``.

    No token contains a space after a visible character, so texts can safely be split into words
    there. Simple words are encoded by tiktoken with the same vocabulary; all others fall back to
    the original tokenizer.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            (config["model"]["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
        ):
            raise ValueError(
                "Expected a byte-level BPE without normalizer or prefix space"
            )
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [token["content"] for token in config["added_tokens"]]
        unprintable_bytes = [
            byte for byte in range(256) if byte not in _PRINTABLE_BYTES
        ]
        byte_decoder = {
            256 + index: byte for index, byte in enumerate(unprintable_bytes)
        }
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in self._added
        }
        self._fast = tiktoken.Encoding(
            "batch",
            pat_str=_BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts have no tokens."""
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        row_slices = slices_by_weight(sizes, _CHUNK_BYTES) or [slice(0)]
        ids, counts = zip(
            *[self._encode_texts(texts[row_slice]) for row_slice in row_slices]
        )
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(counts))

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        word_offsets = _find_word_boundaries(
            np.frombuffer(data, np.uint8), text_offsets
        )
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        ids, starts, counts = self._encode_each(words.dictionary)
        word_ids = words.indices.to_numpy()
        token_offsets = lengths_to_offsets(counts[word_ids])[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return ids[concat_ranges(starts[word_ids], counts[word_ids])], np.diff(
            token_offsets
        )

    def _encode_each(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token ids, plus each word's start offset and token count."""
        is_simple = pc.and_(
            pc.match_substring_regex(words, _SIMPLE_WORD_PATTERN),
            pc.less_equal(pc.binary_length(words), _MAX_SIMPLE_WORD_BYTES),
        )
        for token in self._added:
            is_simple = pc.and_not(is_simple, pc.match_substring(words, token))
        simple_bytes, word_offsets = flatten_bytes(words.filter(is_simple))
        simple_ids = self._fast.encode_to_numpy(
            simple_bytes.decode(), disallowed_special=()
        )
        token_offsets = lengths_to_offsets(self._token_bytes[simple_ids])
        simple_counts = np.diff(np.searchsorted(token_offsets, word_offsets))
        fallback_ids = [
            np.array(
                self._tokenizer.encode(word, add_special_tokens=False).ids, np.uint32
            )
            for word in words.filter(pc.invert(is_simple)).to_pylist()
        ]
        order = np.argsort(~is_simple.to_numpy(zero_copy_only=False), kind="stable")
        starts, counts = np.empty((2, len(words)), np.int64)
        counts[order] = np.concatenate(
            [simple_counts, [len(ids) for ids in fallback_ids]]
        )
        starts[order] = lengths_to_offsets(counts[order])[:-1]
        return np.concatenate([simple_ids, *fallback_ids]), starts, counts


@lru_cache(maxsize=1)
def batch_tokenizer(definition: str) -> BatchTokenizer:
    """Return a tokenizer for the contents of a ``tokenizer.json`` file, cached per process."""
    return BatchTokenizer(definition)


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets of text boundaries and spaces after a visible one- or two-byte character."""
    is_visible_end = (data > 0x20) & (data < 0x7F)
    is_visible_end[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible_end[:-1] & (data[1:] == 0x20)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
