"""Shingle sets and their MinHash signatures."""

import itertools
import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

# Probability that the signature filter rejects a pair at the similarity threshold.
SIGNATURE_FALSE_NEGATIVE_RATE = 1e-9
SHINGLES_PER_BATCH = 512

# 2^64 divided by the golden ratio, the usual multiplier for mixing bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and hash functions for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity ``s`` of their shingle sets is at least
    ``percent`` / 100. Such a pair shares no band with probability
    ``(1 - s ** band_rows) ** bands``. With the defaults, this false negative rate is 1.3e-7 at the
    threshold and 3e-16 at a similarity of 0.9.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError("sizes must be positive, and percent between 1 and 100")

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a UTF-8 text's distinct shingles.

        The text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer
        than ``shingle_words`` words produces one shingle, or none if it has no words.
        """
        words = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
        if not len(words):
            return words
        width = min(self.shingle_words, len(words))
        hashes = words[: len(words) - width + 1]
        for offset in range(1, width):
            hashes = (hashes ^ (hashes >> 29)) * _HASH_MULTIPLIER + words[
                offset : offset + len(hashes)
            ]
        hashes.sort()
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        """Return the shingle set's minimum under each universal hash ``(a * x + b) >> 32``."""
        multipliers, offsets, _ = self._coefficients
        min_hashes = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), SHINGLES_PER_BATCH):
            hashes = multipliers[:, None] * shingles[start : start + SHINGLES_PER_BATCH]
            hashes += offsets[:, None]
            np.minimum(min_hashes, hashes.min(axis=1), out=min_hashes)
        return min_hashes >> 32

    def buckets(self, min_hashes: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band. Sets with equal values in a band share its key."""
        weighted = min_hashes * self._coefficients[2]
        return weighted.reshape(self.bands, self.band_rows).sum(axis=1).view(np.int64)

    def signature(self, text: bytes) -> bytes:
        """Return the low byte of each MinHash value. Collisions can only add false positives."""
        return self.minima(self.shingles(text)).astype(np.uint8).tobytes()

    @cached_property
    def least_agreement(self) -> int:
        """Minimum number of matching signature positions required of a candidate pair.

        Near duplicates fall below it with probability at most ``SIGNATURE_FALSE_NEGATIVE_RATE``.
        """
        n, pct = self.bands * self.band_rows, self.percent
        pmf = (
            math.comb(n, k) * pct**k * (100 - pct) ** (n - k) / 100**n for k in range(n)
        )
        return sum(
            cdf <= SIGNATURE_FALSE_NEGATIVE_RATE for cdf in itertools.accumulate(pmf)
        )

    @cached_property
    def _coefficients(self) -> np.ndarray:
        return (
            np.random.PCG64(self.seed).random_raw((3, self.bands * self.band_rows)) | 1
        )
