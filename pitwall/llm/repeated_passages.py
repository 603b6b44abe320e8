"""Remove passages that an earlier document already holds.

Every run of ``size`` consecutive words is hashed with a rolling Rabin-Karp
hash and counted across all documents. To keep most hashes out of the shuffle,
each window is first known by its anchor, the smallest hash of the shorter
phrases inside it. Equal windows have equal anchors, so only windows whose
anchor occurs in two documents can repeat; all of those are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.tables import stored
from pitwall.llm.words import Words, per_text, slices, spans_hash, split_words

KEY = "id struct<id:long,digest:long>"  # tells documents apart: texts that share an id differ in the digest
INTERVALS = "array<struct<start:int,end:int>>"
_INTERVALS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_ANCHORS = pa.list_(pa.struct([("anchor", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values, in log(width) passes."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _lists(columns: list[np.ndarray], kind: pa.ListType, rows: np.ndarray, n: int) -> pa.ListArray:
    """Structs of the columns as one list per row; ``rows`` ascends."""
    found = pa.StructArray.from_arrays(columns, fields=list(kind.value_type))
    return pa.ListArray.from_arrays(np.searchsorted(rows, np.arange(n + 1)).astype(np.int32), found)


def _anchors(words: Words, size: int) -> pa.Array:
    """For each text the anchors of its windows, each with the windows (start to end) that share it."""
    _, first, text = words.windows(size)
    phrase = max(1, size * 3 // 10)
    starts = np.arange(max(0, len(words.codes) - phrase + 1))
    hashes = spans_hash(words.codes, starts, starts + phrase)
    lowest = _sliding_minimum(hashes, size - phrase + 1)[first] if len(first) else hashes[:0]
    new = np.ones(len(first), bool)
    new[1:] = (lowest[1:] != lowest[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(first))
    offset = first[begin] - words.bounds[:-1][text[begin]]
    columns = [lowest[begin].view(np.int64), offset.astype(np.int32), (offset + end - begin).astype(np.int32)]
    return _lists(columns, _ANCHORS, text[begin], len(words.counts))


def _outlines(documents: DataFrame, size: int) -> DataFrame:
    """Word count, hash of all words and anchors of each (id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column(1))
            whole = spans_hash(words.codes, words.bounds[:-1], words.bounds[1:]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words.counts, pa.int64()), pa.array(whole), _anchors(words, size)],
                names=["id", "n_words", "whole", "anchors"],
            )

    return documents.mapInArrow(
        run, f"{KEY}, n_words long, whole long, anchors array<struct<anchor:long,start:int,end:int>>"
    )


def _expand(ranges: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All integers of each row's ranges, and the row of each."""
    flat = ranges.flatten()
    start, end = (np.asarray(flat.field(k)).astype(np.int64) for k in (0, 1))
    row = np.repeat(np.arange(len(ranges)), np.asarray(ranges.value_lengths().fill_null(0)))
    length = end - start
    inside = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    return np.repeat(start, length) + inside, np.repeat(row, length)


def _windows(documents: DataFrame, size: int) -> DataFrame:
    """Hash of every window that starts within the given ranges, from (id, text, ranges)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column(1))
            position, row = _expand(batch.column(2))
            first = words.bounds[:-1][row] + position
            hashes = spans_hash(words.codes, first, first + size).view(np.int64)
            ids = batch.column(0).take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes), ids, pa.array(position, pa.int32())], names=["window", "id", "position"]
            )

    return documents.mapInArrow(run, f"window long, {KEY}, position int")


def repeated_windows(documents: DataFrame, size: int) -> DataFrame:
    """(id, positions, copy): first words of all windows that a smaller id holds too.

    ``copy`` marks texts whose whole word sequence a smaller id has; their
    positions are left out, since every window repeats.
    """
    outlines = stored(_outlines(documents, size).where(F.col("n_words") >= size), "outlines")
    same = outlines.groupBy("whole", "n_words").agg(F.min("id").alias("first"))
    marked = stored(
        outlines.join(same, ["whole", "n_words"]).select("id", "anchors", (F.col("id") > F.col("first")).alias("copy")),
        "marked-outlines",
    )
    anchors = marked.where("not copy").select("id", F.inline("anchors"))
    ends = [F.min("id").alias("first"), F.max("id").alias("last")]
    shared = anchors.groupBy("anchor").agg(*ends).where("first < last").select("anchor")
    ranges = anchors.join(shared, "anchor").groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    windows = stored(_windows(documents.join(ranges, "id").select("id", "text", "ranges"), size), "windows")
    earliest = windows.groupBy("window").agg(*ends).where("first < last").select("window", "first")
    repeated = windows.join(earliest, "window").where(F.col("id") > F.col("first"))
    positions = repeated.groupBy("id").agg(F.collect_set("position").alias("positions"), F.lit(False).alias("copy"))
    copies = marked.where("copy").select("id", F.array().cast("array<int>").alias("positions"), "copy").distinct()
    return positions.unionByName(copies)


def _merged(positions: pa.ListArray, copy: np.ndarray, words: Words, size: int) -> tuple[np.ndarray, pa.Array]:
    """Which words to remove, and per text the maximal intervals of such words."""
    change = np.zeros(len(words.codes) + 1, np.int64)
    rows = np.repeat(np.arange(len(positions)), np.asarray(positions.value_lengths().fill_null(0)))
    first = words.bounds[:-1][rows] + np.asarray(positions.flatten())
    np.add.at(change, first, 1)
    np.add.at(change, first + size, -1)
    removed = np.cumsum(change[:-1]) > 0
    removed |= np.repeat(copy, words.counts)
    text = np.repeat(np.arange(len(positions)), words.counts)
    edge = np.ones(len(removed) + 1, bool)
    edge[1:-1] = (removed[1:] != removed[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(edge[:-1])
    end = np.flatnonzero(edge[1:]) + 1
    begin, end = begin[removed[begin]], end[removed[begin]]
    start_of = words.bounds[:-1][text[begin]]
    columns = [(begin - start_of).astype(np.int32), (end - start_of).astype(np.int32)]
    return removed, _lists(columns, _INTERVALS, text[begin], len(positions))


def without_repeated_passages(documents: DataFrame, size: int = 50, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop each word covered by ``size`` consecutive words that a document with a smaller id holds too.

    Returns id, n_words, removed (intervals of word numbers, end exclusive),
    n_removed and kept_text (the other words, joined by one space), a row per
    input row. Windows are judged on the input, not on what is left. Repeats
    inside one document stay, as do texts with fewer than ``size`` words. A
    null text has no words. A null id counts as the smallest. Of different texts
    that share an id, one counts as earlier than the other; rows equal in id
    and text count as one document and get equal results.
    """
    own, whole = documents[f"`{id}`"].cast("long"), documents[f"`{text}`"]
    key = F.struct(own.alias("id"), F.xxhash64(whole).alias("digest"))
    plain = documents.select(key.alias("id"), whole.alias("text"))
    found = plain.join(repeated_windows(plain, size), "id", "left").select("id", "text", "positions", "copy")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column(1))
            copy = np.asarray(batch.column(3).fill_null(False))
            removed, intervals = _merged(batch.column(2), copy, words, size)
            kept = []
            for k, whole in enumerate(batch.column(1).to_pylist()):
                own = removed[words.bounds[k] : words.bounds[k + 1]]
                parts = (whole or "").encode().split()
                kept.append(b" ".join(np.array(parts, object)[~own] if own.any() else parts).decode())
            n_removed = per_text(removed, words.bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).field(0), pa.array(words.counts, pa.int64()), intervals, pa.array(n_removed), pa.array(kept)],
                names=[id, "n_words", "removed", "n_removed", "kept_text"],
            )

    return found.mapInArrow(run, f"`{id}` long, n_words long, removed {INTERVALS}, n_removed long, kept_text string")
