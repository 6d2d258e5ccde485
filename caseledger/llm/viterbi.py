"""Batch segmentation of words into vocabulary pieces, using a vectorized Viterbi search in NumPy.

Words of equal length are stacked into a matrix and processed one character at a time. At each step,
the hashes of all substrings ending at that position are looked up in the sorted piece hashes. A
row-wise argmax then selects the best final piece, which is stored as a backpointer.

For a unigram vocabulary, the best path has the highest total score. BPE scores are only merge
priorities, so summing them would produce different ids from those the model was trained on.
However, a sequence of pieces is the BPE encoding if and only if every adjacent pair is unchanged
when encoded in isolation (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). For
BPE, the search therefore masks all other transitions, leaving only the correct path.
"""

import itertools
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache

import numpy as np

# Unigram score penalty for an unknown character, relative to the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0
MAX_CACHED_PAIRS = 1 << 18

# An odd 64-bit multiplier for the polynomial hash of code points.
_HASH_BASE = 0x9E3779B97F4A7C15


class ViterbiSegmenter:
    """Viterbi search over ``pieces``, a mapping from each piece's text to its id and score."""

    def __init__(
        self, pieces: Mapping[str, tuple[int, float]], unknown_id: int, is_bpe: bool
    ) -> None:
        self._pieces = pieces
        self._unknown = unknown_id
        self._is_bpe = is_bpe
        ids, scores = map(np.array, zip(*pieces.values(), strict=True))
        self._texts = dict(zip(ids.tolist(), pieces, strict=True))
        self._n_ids = max(int(ids.max()), unknown_id) + 1
        self._scores = np.full(self._n_ids, scores.min() - UNKNOWN_PENALTY)
        self._scores[ids] = scores
        self._widths = np.ones(self._n_ids, np.int32)
        self._widths[ids] = [len(text) for text in pieces]
        widths = range(int(self._widths.max()), 0, -1)
        self._powers = np.array(
            [pow(_HASH_BASE, width, 1 << 64) for width in widths], np.uint64
        )
        keys = np.array([_hash_text(text) for text in pieces], np.uint64)
        self._keys = np.sort(keys)
        self._ids = ids[np.argsort(keys)]
        self._stay_apart = lru_cache(MAX_CACHED_PAIRS)(self._would_stay_apart)

    def segment(
        self, words: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Segment non-empty words, yielding (word indices, code points, id matrix) per word length.

        The matrix holds each piece's id at the position of its last character, and -1 elsewhere.
        """
        lengths = np.fromiter(map(len, words), np.int64)
        starts = np.cumsum(lengths) - lengths
        all_code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        for length in np.unique(lengths):
            word_idx = np.flatnonzero(lengths == length)
            code_points = all_code_points[starts[word_idx, None] + np.arange(length)]
            yield word_idx, code_points, self._best_paths(
                self._backpointers(code_points)
            )

    def _backpointers(self, code_points: np.ndarray) -> np.ndarray:
        """Return the last piece id of the best segmentation for every prefix of every word."""
        n_words, length = code_points.shape
        hashes = np.zeros((n_words, length + 1), np.uint64)
        best_scores = np.zeros(hashes.shape)
        backpointers = np.full(hashes.shape, self._unknown)
        word_idx = np.arange(n_words)
        for end in range(1, length + 1):
            hashes[:, end] = (
                hashes[:, end - 1] * np.uint64(_HASH_BASE) + code_points[:, end - 1] + 1
            )
            start = max(0, end - len(self._powers))
            shifted_hashes = hashes[:, start:end] * self._powers[start - end :]
            ids = self._probe(hashes[:, end, None] - shifted_hashes)
            if self._is_bpe:
                self._forbid_merging(backpointers[:, start:end], ids)
            scores = np.where(
                ids >= 0, best_scores[:, start:end] + self._scores[ids], -np.inf
            )
            best_idx = scores.argmax(axis=1)
            best_scores[:, end], backpointers[:, end] = (
                scores[word_idx, best_idx],
                ids[word_idx, best_idx],
            )
        return backpointers

    def _probe(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the piece id for each substring hash, returning -1 if there is no match.

        The last column holds single characters, which fall back to the unknown id instead.
        """
        indices = np.minimum(np.searchsorted(self._keys, hashes), len(self._keys) - 1)
        ids = np.where(self._keys[indices] == hashes, self._ids[indices], -1)
        ids[ids[:, -1] < 0, -1] = self._unknown
        return ids

    def _best_paths(self, backpointers: np.ndarray) -> np.ndarray:
        """Recover the best paths by following the backpointers from the end of each word."""
        paths = np.full(backpointers.shape, -1, np.int32)
        word_idx = np.arange(len(backpointers))
        ends = np.full(len(backpointers), backpointers.shape[1] - 1)
        while len(word_idx):
            paths[word_idx, ends] = ids = backpointers[word_idx, ends]
            ends = ends - self._widths[ids]
            word_idx = word_idx[ends > 0]
            ends = ends[ends > 0]
        return paths[:, 1:]

    def _forbid_merging(self, prev_ids: np.ndarray, ids: np.ndarray) -> None:
        """Set ``ids`` to -1 in place where a piece cannot follow the previous piece under BPE."""
        is_candidate = ids >= 0
        pair_keys, inverse = np.unique(
            prev_ids[is_candidate] * self._n_ids + ids[is_candidate],
            return_inverse=True,
        )
        is_valid = np.fromiter(
            map(self._stay_apart, pair_keys.tolist()), bool, len(pair_keys)
        )
        ids[is_candidate] = np.where(is_valid[inverse], ids[is_candidate], -1)

    def _would_stay_apart(self, pair_key: int) -> bool:
        """Check whether BPE, merging by highest score, rebuilds the pair from its characters."""
        expected = [
            self._texts[i] for i in divmod(pair_key, self._n_ids) if i != self._unknown
        ]
        symbols = list("".join(expected))
        while merges := [
            (-self._pieces[left + right][1], position)
            for position, (left, right) in enumerate(itertools.pairwise(symbols))
            if left + right in self._pieces
        ]:
            position = min(merges)[1]
            symbols[position] += symbols.pop(position + 1)
        return symbols == expected


def _hash_text(text: str) -> int:
    value = 0
    for character in text:
        value = (value * _HASH_BASE + ord(character) + 1) % (1 << 64)
    return value
