"""Per-text counts that quality rules judge: words, symbols, repeated lines and repeated phrases."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitwall.llm.words import WHITE, mix, per_text, runs, slices, spans_hash, split_words

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
PHRASE = 3


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def count(texts: pa.Array) -> list[np.ndarray]:
    """The COUNTS of each text."""
    words = split_words(texts)
    data, offsets, n = words.data, words.offsets, len(texts)
    written = ~WHITE[data]

    starts, ends = runs(data != 10, offsets)
    so_far = np.concatenate([[0], np.cumsum(written)])
    with_word = so_far[ends] > so_far[starts]
    starts, ends = starts[with_word], ends[with_word]
    text = np.searchsorted(offsets, starts, "right") - 1
    _, first = np.unique(spans_hash(data, starts, ends) ^ mix(text.astype(np.uint64)), return_index=True)
    dup_lines = np.bincount(text, minlength=n) - np.bincount(text[first], minlength=n)

    keys, begin, text = words.windows(PHRASE)
    begin = begin[_repeated(keys ^ mix(text.astype(np.uint64)))]
    repeated = np.zeros(len(words.codes), bool)
    for k in range(PHRASE):
        repeated[begin + k] = True
    return [
        words.counts,
        per_text(written & ((data & 0xC0) != 0x80), offsets),  # one byte of each character in a word
        per_text(_SYMBOL[data], offsets),
        dup_lines,
        per_text(repeated, words.bounds),
    ]


def with_counts(documents: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """All columns plus the COUNTS of each whole text; columns named like a count are replaced.

    A null text counts as empty. Every row is kept, repeated ones too.
    """
    kept = [c for c in documents.columns if c not in COUNTS and (keep_text or c != text)]
    source = documents.select(*[documents[f"`{c}`"] for c in kept], documents[f"`{text}`"].alias("text to count"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text to count"):
            counts = [pa.array(c, pa.int64()) for c in count(batch.column(len(kept)))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *counts], names=[*kept, *COUNTS])

    return source.mapInArrow(run, ", ".join([*fields, *(f"{c} long" for c in COUNTS)]))
