"""Word shingle sets and prefix-filter signatures for set similarity joins.

The signatures follow Wang, Xiao, Qin, Wang, Zhang and Ishikawa, "Local Similarity Search for
Unstructured Text" (2016): rare tokens are indexed individually and frequent ones in combinations.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import combinations, groupby, pairwise
from operator import itemgetter, xor
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import run_start_mask
from tillhouse.llm.words import hash_ngrams, split_words, compute_word_keys


class TokenClass(NamedTuple):
    """Shingles in at least ``min_documents`` documents, indexed in combinations of ``combined``."""

    min_documents: int
    combined: int


FREQUENT_CLASSES = (TokenClass(16, 2), TokenClass(1024, 2), TokenClass(65536, 3))


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than ``length`` words is treated as a single shingle.
    """
    words = split_words(texts)
    word_hashes = compute_word_keys(words.vocabulary)[words.ids]
    shingle_hashes = hash_ngrams(word_hashes, length)
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start < length:
            yield hash_ngrams(word_hashes[start:stop], max(stop - start, 1))
        else:
            text_shingles = np.sort(shingle_hashes[start : stop - length + 1])
            yield text_shingles[run_start_mask(text_shingles)]


def parity_sketch(tokens: np.ndarray) -> np.ndarray:
    """Return a bitmap of the hash buckets that contain an odd number of tokens.

    The bucket count is a power of two, at least the number of tokens. The Hamming distance between
    two sketches is a lower bound on the size of the sets' symmetric difference (Sandes, Teodoro and
    Melo, "Bitmap Filter", 2017). A sketch can be folded to half its size by XORing its halves.
    """
    num_buckets = max(64, 1 << (len(tokens) - 1).bit_length())
    is_odd = (
        np.bincount(tokens & (num_buckets - 1), minlength=num_buckets).astype(np.uint8)
        & 1
    )
    return np.packbits(is_odd).view(np.int64)


@dataclass(frozen=True)
class PrefixScheme:
    """Prefix filter in which sets with Jaccard similarity >= ``threshold`` share a signature.

    Tokens are ordered by frequency class, rarest first, and each frequent class is hashed into
    groups. A candidate that shares fewer than k of a group's n tokens is missing at least n - k + 1
    of them. The prefix is extended until these guaranteed mismatches exceed what the threshold
    allows.
    """

    threshold: Fraction
    classes: tuple[TokenClass, ...] = FREQUENT_CLASSES

    def signatures(
        self, tokens: np.ndarray, classes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures of a sorted set, given each token's frequency class (0 is rare).

        Also returns, for each signature, the minimum number of tokens a candidate is missing if
        it shares no earlier signature.
        """
        min_candidate_size = self._min_overlap(len(tokens))
        required_mismatches = len(tokens) - min_candidate_size + 1
        rare_tokens = tokens[classes == 0][:required_mismatches]
        if len(rare_tokens) == min(required_mismatches, len(tokens)):
            return rare_tokens, np.arange(len(rare_tokens))
        mismatch_counts = {
            token: mismatches for mismatches, token in enumerate(rare_tokens.tolist())
        }
        # Two sets match under the grouping for the smaller set's size, so cover every such size.
        scales = range(min_candidate_size.bit_length() - 1, len(tokens).bit_length())
        for num_groups in {self._groups_for(1 << scale) for scale in scales}:
            extensions = self._extensions(
                tokens[classes > 0], classes[classes > 0], num_groups
            )
            for mismatches, signatures in zip(
                range(len(rare_tokens), required_mismatches), extensions
            ):
                mismatch_counts.update(dict.fromkeys(signatures, mismatches))
        return np.array(list(mismatch_counts), np.int64), np.array(
            list(mismatch_counts.values()), np.int64
        )

    def _min_overlap(self, size: int) -> int:
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def _groups_for(self, size: int) -> int:
        """Return the maximum groups per class that guarantee enough mismatches at this set size."""
        overhead_per_group = sum(
            token_class.combined - 1 for token_class in self.classes
        )
        return (self._min_overlap(size) - 1) // max(overhead_per_group, 1)

    def _extensions(
        self, tokens: np.ndarray, classes: np.ndarray, num_groups: int
    ) -> Iterator[list[int]]:
        """Yield the signatures added each time the prefix grows by one guaranteed mismatch."""
        if not num_groups:
            yield from (
                [token] for token in tokens[np.argsort(classes, kind="stable")].tolist()
            )
            return
        group_ids = (classes.astype(np.int64) - 1) * num_groups + tokens % num_groups
        order = np.argsort(group_ids, kind="stable")
        sorted_pairs = zip(group_ids[order].tolist(), tokens[order].tolist())
        for group_id, members in groupby(sorted_pairs, key=itemgetter(0)):
            subset_size, seen_tokens = (
                self.classes[group_id // num_groups].combined - 1,
                [],
            )
            for _, token in members:
                if len(seen_tokens) >= subset_size:
                    salted = token ^ num_groups
                    yield [
                        reduce(xor, subset, salted)
                        for subset in combinations(seen_tokens, subset_size)
                    ]
                seen_tokens.append(token)
