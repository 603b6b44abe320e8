"""Byte-level BPE: encode whole texts with a ranked vocabulary and decode them again.

A text is split by a pattern. Each piece starts as single bytes, and the
neighbouring parts whose concatenation ranks lowest are merged until no merge
is left. Every distinct piece is merged once per worker process and then looked up;
decoding concatenates the byte strings of the ids.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import DataFrame

from pitwall.llm.words import slices

VOCABULARY = "byte_bpe_50k.tiktoken"
# The split pattern published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG = 500  # bytes of a piece
REMEMBERED = 500_000  # distinct pieces that a process remembers before it starts afresh


def read_ranks(name: str = VOCABULARY, folder: str | None = None) -> dict[bytes, int]:
    """Byte strings and their ranks, which are also their ids, from a ``.tiktoken`` file.

    The folder defaults to the one that TOKENIZER_DIR names.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: the lowest-ranked neighbours merge first, the leftmost of equal ones."""
    if len(piece) > LONG:
        return _merge_long(piece, ranks)
    rank, never = ranks.get, len(ranks) + 256
    parts = [piece[i : i + 1] for i in range(len(piece))]
    pairs = [rank(piece[i : i + 2], never) for i in range(len(piece) - 1)]
    while pairs and (lowest := min(pairs)) < never:
        i = pairs.index(lowest)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = rank(parts[i - 1] + parts[i], never)
        if i < len(pairs):
            pairs[i] = rank(parts[i] + parts[i + 1], never)
    return [ranks[part] for part in parts]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same with a heap, whose time does not grow with the square of the length."""
    parts: list[bytes | None] = [piece[i : i + 1] for i in range(len(piece))]
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    pairs = [(ranks[pair], i, pair) for i in range(len(parts) - 1) if (pair := piece[i : i + 2]) in ranks]
    heapify(pairs)
    while pairs:
        _, i, pair = heappop(pairs)
        j = after[i]
        if parts[i] is None or j == len(parts) or parts[i] + parts[j] != pair:
            continue  # one of the two has merged with another part meanwhile
        parts[i], parts[j], after[i] = pair, None, after[j]
        if after[i] < len(parts):
            before[after[i]] = i
        for left in (before[i], i):
            if left >= 0 and after[left] < len(parts) and (pair := parts[left] + parts[after[left]]) in ranks:
                heappush(pairs, (ranks[pair], left, pair))
    return [ranks[part] for part in parts if part is not None]


class Encoder(dict):
    """Remembers the ids of pieces: maps a piece to its place in ``starts``."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern).findall
        self.forget()

    def __reduce__(self):
        """Copies start without remembered pieces."""
        return Encoder, (self.ranks, self.split.__self__.pattern)

    def forget(self) -> None:
        self.clear()
        self.ids, self.starts = array("i"), array("q", [0])

    def __missing__(self, piece: str) -> int:
        self[piece] = place = len(self.starts) - 1
        self.ids.extend(merge(piece.encode(), self.ranks))
        self.starts.append(len(self.ids))
        return place

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Ids of each text; a null counts as empty."""
        if len(self) > REMEMBERED:
            self.forget()
        pieces = [list(map(self.__getitem__, self.split(text or ""))) for text in texts]
        places = np.fromiter(chain.from_iterable(pieces), np.int64)
        starts, ids = np.array(self.starts, np.int64), np.array(self.ids, np.int32)
        length = starts[places + 1] - starts[places]
        ends = np.cumsum(length)
        inside = np.arange(length.sum()) - np.repeat(ends - length, length)
        bounds = np.cumsum([0, *map(len, pieces)])
        return pa.ListArray.from_arrays(
            np.append(0, ends)[bounds].astype(np.int32), ids[np.repeat(starts[places], length) + inside]
        )


def _replaced(df: DataFrame, column: str, into: str, kind: str) -> tuple[DataFrame, list[str], str]:
    """The columns to keep, with ``column`` last, and the schema once ``into`` takes its place."""
    kept = [c for c in df.columns if c not in (column, into)]
    source = df.select(*[df[f"`{c}`"] for c in kept], df[f"`{column}`"].alias("to convert"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1]]
    return source, [*kept, into], ", ".join([*fields, f"`{into}` {kind}"])


def encode(documents: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace the whole text by its token ids (array<int>); a null text gives no ids.

    The ranks are sent to every executor; their size is that of the vocabulary.
    """
    source, names, schema = _replaced(documents, text, ids, "array<int>")
    # A worker process keeps its copy, and so the pieces it remembers, from task to task.
    shared = documents.sparkSession.sparkContext.broadcast(Encoder(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for batch in slices(batches, "to convert"):
            found = encoder.encode(batch.column(len(names) - 1).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], names=names)

    return source.mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids", data: str = "data") -> DataFrame:
    """Replace token ids by the bytes they stand for; a null list gives null."""
    source, names, schema = _replaced(encoded, ids, data, "binary")
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(shared.value, pa.large_binary())
        for batch in batches:
            lists = batch.column(len(names) - 1)
            length = np.asarray(lists.value_lengths().fill_null(0))
            # Taken in order, the pieces of a text lie next to each other already.
            _, ends, data = pieces.take(lists.flatten()).buffers()
            bounds = np.frombuffer(ends, np.int64)[np.append(0, np.cumsum(length))]
            missing = lists.is_null()
            texts = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(lists), [None, pa.py_buffer(bounds), data or pa.py_buffer(b"")]
            )
            texts = pa.compute.if_else(missing, pa.scalar(None, pa.large_binary()), texts)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts.cast(pa.binary())], names=names)

    return source.mapInArrow(run, schema)
