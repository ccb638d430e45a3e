"""Word n-gram shingles, and signatures that similar shingle sets are guaranteed to share.

N-grams are hashed to 64 bits, and the hash space is partitioned into equal ranges called stripes. A signature is a
hash of all of a set's n-grams in one stripe. Sets that differ in ``d`` n-grams differ in at most ``d`` stripes. If
both emit signatures for their ``d + k`` largest stripes, they therefore share at least ``k`` signatures, and at
least one after each drops the ``k - 1`` that are most frequent in the corpus. A signature covers n-grams from
throughout the text, so documents that only share a phrase or passage rarely share signatures.
"""

from dataclasses import dataclass
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from scopecast.llm.fuse_filter import mix_bits

# A set is split into 2 ** level stripes. A signature stores its level in the low six bits and leaves the next bit unset.
MIN_SIGNATURE_LEVEL = 4
LEVEL_MASK = 0x3F
FREE_BIT = 0x40

Stripes = TypeVar("Stripes", int, Column)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their ``n_words``-word n-gram sets is at least ``min_percent``."""

    n_words: int = 5
    min_percent: int = 80

    def __post_init__(self):
        if self.n_words < 1 or not 50 <= self.min_percent <= 100:
            raise ValueError(
                "n_words must be positive, and min_percent lie between 50 and 100."
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct n-gram hashes after ASCII lowercasing. Fewer than ``n_words`` words form one n-gram."""
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        ngrams = word_hashes
        for shift in range(1, min(self.n_words, len(words))):
            ngrams = mix_bits(ngrams[:-1]) + word_hashes[shift:]
        ngrams.sort()
        return np.concatenate([ngrams[:1], ngrams[1:][ngrams[1:] != ngrams[:-1]]])

    def marks(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a set's signatures. Pairs are compared at the larger set's level, so some sets need two levels."""
        size = len(ngrams)
        if not size:
            return ngrams
        signatures = []
        for level in range(
            self._level(size), self._level(100 * size // self.min_percent) + 1
        ):
            n_stripes = 1 << level
            stripe_ids = (ngrams >> 64 - level).astype(np.int64)
            hash_sums = np.arange(n_stripes, dtype=np.uint64)
            np.add.at(hash_sums, stripe_ids, ngrams)
            stripes_by_size = np.argsort(
                -np.bincount(stripe_ids, minlength=n_stripes), kind="stable"
            )
            top_stripes = stripes_by_size[
                : self._most_differences(size) + int(_min_shared_for_stripes(n_stripes))
            ]
            signatures.append(
                mix_bits(hash_sums[top_stripes]) << FREE_BIT.bit_length() | level
            )
        return np.concatenate(signatures)

    def least_overlap(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum intersection size for sets of these sizes to meet the similarity threshold."""
        return -(-self.min_percent * (sizes + other_sizes) // (100 + self.min_percent))

    def within_half_distance(self, ngrams: np.ndarray, centre: np.ndarray) -> bool:
        """Check if a set is within half the maximum Jaccard distance of ``centre``. All such sets match each other."""
        overlap = len(np.intersect1d(ngrams, centre, assume_unique=True))
        return 200 * overlap >= (100 + self.min_percent) * (
            len(ngrams) + len(centre) - overlap
        )

    def _most_differences(self, size: int) -> int:
        return size * (100 - self.min_percent) // self.min_percent

    def _level(self, size: int) -> int:
        level = MIN_SIGNATURE_LEVEL
        while (
            self._most_differences(size) + _min_shared_for_stripes(1 << level)
            > 1 << level
        ):
            level += 1
        return level


def signature_level(signature: Column) -> Column:
    """Extract the level from a signature's low bits."""
    return signature.bitwiseAND(LEVEL_MASK)


def min_shared_signatures(level: Column) -> Column:
    """Return the minimum number of signatures that two matching sets share at this level."""
    return _min_shared_for_stripes(F.pow(2, level))


def _min_shared_for_stripes(n_stripes: Stripes) -> Stripes | float:
    return n_stripes / 8 + 4
