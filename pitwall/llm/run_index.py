"""A run-compressed Burrows-Wheeler index of some bytes, to find strings that occur earlier in them.

Texts that share much have transforms with few runs of equal bytes. How far a
suffix matches its neighbour in sorted order is looked up only where a run
begins: along a run the match shrinks by one byte for each step through the text.
"""

from __future__ import annotations

import numpy as np


def _sorted_prefixes(text: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 8, 16, 32 ... bytes, until no two are equal."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    packed = np.zeros(n, np.uint64)
    for k in range(8):
        packed = packed << np.uint64(8) | padded[k : k + n]
    levels, width = [np.unique(packed, return_inverse=True)[1].astype(np.int64)], 8
    while levels[-1].max() < n - 1:
        after = np.zeros(n, np.int64)
        after[: n - width] = levels[-1][width:] + 1
        levels.append(np.unique(levels[-1] * (n + 1) + after, return_inverse=True)[1].astype(np.int64))
        width *= 2
    return levels


def _common_prefix(text: np.ndarray, levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of bytes that the suffixes at a and at b share."""
    n, length = len(text), np.zeros(len(a), np.int64)
    steps = [(ranks, 8 << k) for k, ranks in enumerate(levels)]
    for keys, width in [*reversed(steps), *[(text, 1)] * 7]:
        x, y = a + length, b + length
        inside = np.maximum(x, y) + width <= n
        length[inside & (keys[np.minimum(x, n - 1)] == keys[np.minimum(y, n - 1)])] += width
    return length


def match_lengths(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in sorted order, and for each text position how far it matches the suffix sorted before it."""
    n, levels = len(text), _sorted_prefixes(text)
    order = np.empty(n, np.int64)
    order[levels[-1]] = np.arange(n)
    transform = text[order - 1]
    heads = np.ones(n, bool)
    heads[1:] = (transform[1:] != transform[:-1]) | (order[1:] == 0) | (order[:-1] == 0)
    sampled = np.flatnonzero(heads)
    reach = np.zeros(n, np.int64)  # where the match of a sampled position ends
    reach[order[sampled]] = order[sampled]
    sampled = sampled[1:]
    reach[order[sampled]] += _common_prefix(text, levels, order[sampled], order[sampled - 1])
    last = np.zeros(n, np.int64)
    last[order[heads]] = order[heads]
    return order, reach[np.maximum.accumulate(last)] - np.arange(n)


def occurs_earlier(text: np.ndarray, size: int) -> np.ndarray:
    """For each position whether the ``size`` bytes from there on also start at a smaller position."""
    if not len(text):
        return np.zeros(0, bool)
    order, match = match_lengths(text)
    first = np.flatnonzero(match[order] < size)  # groups of suffixes with the same first bytes
    earliest = np.repeat(np.minimum.reduceat(order, first), np.diff(np.append(first, len(order))))
    found = np.zeros(len(text), bool)
    found[order] = order > earliest
    return found
