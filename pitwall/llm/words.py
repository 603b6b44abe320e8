"""Words of whole texts as hashed integers, for numpy code inside Spark tasks.

A word is a maximal run of bytes outside ASCII white space (0x20, 0x09-0x0D).
Texts come as Arrow string arrays; a null counts as the empty text. The hashes
are 64-bit Rabin-Karp polynomials, so equal words have equal codes in every
task and executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
SLICE_BYTES = 2 << 20
HASHED = 1 << 18  # words that are hashed at a time

WHITE = np.zeros(256, bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of BASE and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = 1 << max(16, (n - 1).bit_length())
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def spans_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[s:e] for every span, from one running sum."""
    up, down = powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of some texts. Words of text i are ``codes[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray  # bytes of all texts, one after the other
    offsets: np.ndarray  # text i is data[offsets[i]:offsets[i + 1]]
    starts: np.ndarray  # byte positions of each word
    ends: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, first word and text of every run of ``size`` words inside one text."""
        per_text = np.maximum(self.counts - size + 1, 0)
        text = np.repeat(np.arange(len(per_text)), per_text)
        first = np.arange(len(text)) + np.repeat(self.bounds[:-1] - (np.cumsum(per_text) - per_text), per_text)
        return spans_hash(self.codes, first, first + size), first, text


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of an Arrow string array and the offsets of its texts."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of True; a run ends where its text ends."""
    before, after = np.zeros(len(inside), bool), np.zeros(len(inside), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(inside))]
    before[edges], after[edges - 1] = False, False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values between each two neighbouring offsets."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split and hash all words; ``lower`` folds A-Z to a-z first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    starts, ends = runs(~WHITE[data], offsets)
    codes = np.zeros(len(starts), np.uint64)
    for k in range(0, len(starts), HASHED):  # the sums behind the hashes take many bytes per byte of text
        some, first = slice(k, k + HASHED), starts[k]
        codes[some] = spans_hash(data[first : ends[some][-1]], starts[some] - first, ends[some] - first)
    return Words(data, offsets, starts, ends, codes, np.searchsorted(starts, offsets))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about SLICE_BYTES of text, to bound memory.

    A text longer than that gets a slice of its own; no text is cut.
    """
    for batch in batches:
        if batch.num_rows:
            _, offsets = text_bytes(batch.column(column))
            first = 0
            while first < batch.num_rows:
                last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
                last = min(max(last, first + 1), batch.num_rows)
                yield batch.slice(first, last - first)
                first = last
