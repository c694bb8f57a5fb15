"""NumPy routines for finding duplicate windows: partitioning suffixes into buckets and sorting each bucket."""

from __future__ import annotations

import numpy as np

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_BATCH_SIZE = 1 << 15


def find_anchor_runs(text: bytes, window_size: int, ngram_size: int) -> np.ndarray:
    """Return runs of consecutive windows that share an anchor, as rows ``(anchor, first, windows, recurs)``.

    A window's anchor is its minimizer: the minimum hash of its ``ngram_size``-byte n-grams. It depends only
    on the window's content, so identical windows have the same anchor. ``recurs`` is 1 if the anchor occurs
    more than once within the run, a necessary condition for the run to contain duplicate windows.
    """
    runs = [np.empty((0, 4), np.int64)]
    for offset in range(0, len(text) - window_size + 1, _WINDOW_BATCH_SIZE):
        hashes = _hash_ngrams(
            text[offset : offset + _WINDOW_BATCH_SIZE + window_size - 1], ngram_size
        )
        anchors = _sliding_minimum(hashes, window_size - ngram_size + 1)
        same_as_next = anchors[1:] == anchors[:-1]
        bounds = np.concatenate(
            [[0], np.flatnonzero(~same_as_next) + 1, [len(anchors)]]
        )
        batch = np.zeros((len(bounds) - 1, 4), np.int64)
        batch[:, 0], batch[:, 1], batch[:, 2] = (
            anchors[bounds[:-1]],
            bounds[:-1] + offset,
            bounds[1:] - bounds[:-1],
        )
        # If the anchor slides out of the window but the next window has the same anchor, it must occur again.
        recurrences = np.flatnonzero(
            same_as_next & (hashes[: len(same_as_next)] == anchors[:-1])
        )
        batch[bounds.searchsorted(recurrences, "right") - 1, 3] = 1
        runs.append(batch)
    return np.concatenate(runs)


def find_repeated_suffixes(
    data: bytes, starts: np.ndarray, groups: np.ndarray, depth: int
) -> np.ndarray:
    """Return the ``starts`` whose suffix shares its first ``depth`` bytes with another suffix in the same group.

    Uses a most-significant-digit radix sort that stops at ``depth``. Each pass sorts and splits every group
    by the next digit, then drops singleton groups. A digit is as many bytes as fit in a 64-bit key
    alongside the group id. The remaining groups are the duplicate windows.
    """
    words = _uint64_sort_keys(data)
    groups = groups.astype(np.uint64)
    offset = 0
    while offset < depth and len(starts):
        digit_bits = 8 * min((63 - int(groups.max()).bit_length()) // 8, depth - offset)
        keys = groups << digit_bits | words[offset:].take(starts) >> (64 - digit_bits)
        # After the first pass the keys are nearly sorted, which the stable sort exploits.
        order = np.argsort(keys, kind="stable" if offset else None)
        keys = keys.take(order)
        is_boundary = np.ones(len(keys) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
        is_duplicate = ~(is_boundary[:-1] & is_boundary[1:])
        starts = starts.take(order[is_duplicate])
        groups = np.cumsum(is_boundary[:-1][is_duplicate], dtype=np.uint64)
        offset += digit_bits // 8
    return starts


def _uint64_sort_keys(data: bytes) -> np.ndarray:
    """Read the eight bytes at each offset as a big-endian uint64, which preserves lexicographic order."""
    return np.ndarray(len(data), ">u8", data + bytes(7), strides=(1,)).astype(np.uint64)


def _hash_ngrams(text: bytes, ngram_size: int) -> np.ndarray:
    width = min(ngram_size, 8)
    hashes = _uint64_sort_keys(text)[: len(text) - width + 1] >> (64 - 8 * width)
    while width < ngram_size:
        step = min(width, ngram_size - width)
        hashes = _mix_hashes(hashes[:-step]) + hashes[step:]
        width = width + step
    return _mix_hashes(hashes).view(np.int64)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> 32)) * _HASH_MULTIPLIER


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values
