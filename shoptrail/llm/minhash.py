"""Word shingling and circulant MinHash signatures (C-MinHash; Li and Li, ICML 2022)."""

from __future__ import annotations

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 512


def hash_shingles(text: bytes, words_per_shingle: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles.

    The text is split on ASCII whitespace, and only A-Z is lower-cased. A text with fewer than
    ``words_per_shingle`` words yields one shingle, and a text with no words yields none.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    num_shingles = max(len(word_hashes) - words_per_shingle + 1, 1)
    hashes = np.sort(
        _combine_hashes(
            [
                word_hashes[i : i + num_shingles]
                for i in range(min(words_per_shingle, len(word_hashes)))
            ]
            or [word_hashes]
        )
    )
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


class CirculantMinHash:
    """Compute ``bands * rows`` MinHash values from only two permutations of ``range(universe)``.

    The first permutation randomizes the indices of a set's elements. Value k is the minimum over those
    indices of the second permutation, circularly shifted by k. All hash values for one index are therefore
    a contiguous slice of a lookup table.
    """

    def __init__(
        self, bands: int, rows: int, universe: int = 1 << 20, seed: int = 0
    ) -> None:
        rng = np.random.default_rng(seed)
        self._bands, self._rows = bands, rows
        self._scatter = rng.permutation(universe).astype(np.uint32)
        self._circle = np.resize(
            rng.permutation(universe).astype(np.uint32), universe + bands * rows - 1
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a non-empty set.

        Two signatures match at each position with probability equal to the Jaccard similarity of their sets.
        """
        shifts = sliding_window_view(self._circle, self._bands * self._rows)
        indices = self._scatter[shingles % len(self._scatter)]
        batches = (
            indices[start : start + _SHINGLE_BATCH_SIZE]
            for start in range(0, len(indices), _SHINGLE_BATCH_SIZE)
        )
        return np.minimum.reduce([shifts[batch].min(axis=0) for batch in batches])

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket hash per signature band, or an empty array for an empty set."""
        if not len(shingles):
            return shingles
        columns = (
            self.signature(shingles)
            .astype(np.uint64)
            .reshape(self._bands, self._rows)
            .T
        )
        return _combine_hashes(
            [np.arange(1, self._bands + 1, dtype=np.uint64), *columns]
        )


def _combine_hashes(columns: list[np.ndarray]) -> np.ndarray:
    hashes = columns[0]
    for column in columns[1:]:
        hashes = (hashes ^ (hashes >> 29)) * _HASH_MULTIPLIER + column
    return hashes.view(np.int64)
