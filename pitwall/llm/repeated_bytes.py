"""Remove long byte strings that also start earlier in the corpus.

Each string of ``size`` bytes has an anchor, the short piece inside it with the
smallest hash, so equal strings have equal anchors. Neighbouring strings with
the same anchor form a stretch. Stretches are compared by anchor and content:

* most anchors occur once, and their strings with them;
* a stretch that is a copy of an earlier one repeats as a whole;
* where one anchor has several contents, their first copies are dealt into
  small groups by anchor. Each group gets a run-compressed Burrows-Wheeler
  index, whose match lengths tell which strings occur earlier;
* anchors with too many contents for one group have their strings compared one
  by one instead.

Documents are told apart by their id and a hash of their text, and are ordered
by both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.run_index import occurs_earlier
from pitwall.llm.tables import hashed_sample, stored
from pitwall.llm.words import mix, per_text, runs, slices, spans_hash, text_bytes

ANCHOR = 20  # bytes of an anchor
PIECE = 1 << 18  # strings that are hashed at a time
GROUP = 5_000  # stretches of one index, and most contents of an anchor that go into one
SAMPLE = 2_000  # documents that show which anchors are frequent
KEY = ["id", "digest"]

_STRETCHES = "id long, digest long, anchor long, content long, start int, n int"
_PLACES = "id long, digest long, start int, n int"
_SPANS = "array<struct<start:int,end:int>>"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the first smallest of every ``width`` neighbouring values."""
    place, done = np.arange(len(values)), 1
    while done < width:
        step = min(done, width - done)
        left, right = place[:-step], place[step:]
        place = np.where(values[right] < values[left], right, left)
        done += step
    return place


def _strings(part: np.ndarray, start: np.ndarray, n: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Stretch, place in the stretch and hash of every string of the stretches that begin at ``start``."""
    row = np.repeat(np.arange(len(n)), n)
    step = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    return row, step, spans_hash(part, start[row] + step, start[row] + step + size)


def _stretches(data: np.ndarray, offsets: np.ndarray, size: int, frequent: np.ndarray) -> list[np.ndarray]:
    """Text, start in the text, number of strings, anchor and content hash of every stretch."""
    width, found = min(ANCHOR, size), [[np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * 2]
    for first in range(0, max(0, len(data) - size + 1), PIECE):
        part = data[first : first + PIECE + size - 1]
        grams = np.arange(len(part) - width + 1)
        hashes = spans_hash(part, grams, grams + width)
        place = _smallest(hashes, size - width + 1)
        begin = np.arange(len(place)) + first
        text = np.searchsorted(offsets, begin, "right") - 1
        inside = begin + size <= offsets[text + 1]
        begin, place, text = begin[inside], place[inside], text[inside]
        new = np.ones(len(begin), bool)
        new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1])
        head = np.flatnonzero(new)
        n = np.diff(np.append(head, len(begin)))
        text, begin, anchor = text[head], begin[head], hashes[place[head]]
        content = spans_hash(part, begin - first, begin - first + n + size - 1)
        hot = np.isin(anchor, frequent)
        found.append([x[~hot] for x in (text, begin - offsets[text], n, anchor, content)])
        if hot.any():
            row, step, string = _strings(part, begin[hot] - first, n[hot], size)
            text, begin, anchor = (x[hot][row] for x in (text, begin, anchor))
            found.append([text, begin - offsets[text] + step, np.ones(len(row), np.int64), string, anchor])
    return [np.concatenate(column) for column in zip(*found)]


def stretches(documents: DataFrame, size: int, frequent: np.ndarray) -> DataFrame:
    """All stretches of each (id, digest, text): anchor, hash of the content, first string and their number.

    Under ``frequent`` anchors each string is a stretch of its own, with its
    hash for an anchor, so that no anchor gathers a large share of all rows.
    Of equal stretches in one slice of the documents only the first is listed
    as such. The others are known to be copies: they have no content, and
    anchors at random.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = _stretches(*text_bytes(batch.column(2)), size, frequent)
            ids, digests = (np.asarray(batch.column(k))[found[0]] for k in (0, 1))
            order = np.lexsort([found[1], digests, ids, found[4], found[3]])
            ids, digests, (_, start, n, anchor, content) = ids[order], digests[order], (x[order] for x in found)
            copy = np.zeros(len(order), bool)
            copy[1:] = (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1])
            # Rows that repeat an id and its text are no copies of each other.
            copy[1:] &= (ids[1:] != ids[:-1]) | (digests[1:] != digests[:-1]) | (start[1:] != start[:-1]) | copy[:-1]
            anchor = np.where(copy, mix(anchor + np.arange(len(order), dtype=np.uint64)), anchor)
            hashes = [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64), mask=copy)]
            places = [pa.array(start, pa.int32()), pa.array(n, pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(digests), *hashes, *places], schema=_schema(_STRETCHES))

    return documents.mapInArrow(run, _STRETCHES)


def frequent_anchors(documents: DataFrame, size: int) -> np.ndarray:
    """Anchors in over 1% of some thousand documents. They decide how the work is dealt out, not its result."""
    some = stretches(hashed_sample(documents, SAMPLE, "text"), size, np.zeros(0, np.uint64)).where("content is not null")
    often = some.groupBy("anchor").count().where(F.col("count") > SAMPLE // 100).select("anchor")
    return np.array([r.anchor for r in often.collect()], np.int64).view(np.uint64)


def _schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def compared(found: DataFrame) -> DataFrame:
    """Stretches whose anchor occurs more than once: (id, digest, start, n, anchor, contents).

    ``contents`` is 0 for copies of an earlier stretch, and otherwise the
    number of different contents, at least 2, that the anchor has.
    """
    first = F.rank().over(Window.partitionBy("anchor", "content").orderBy(*KEY, "start")) == 1
    contents = F.sum(F.col("first").cast("int")).over(Window.partitionBy("anchor"))
    dealt = found.repartition("anchor")  # serves both windows
    judged = dealt.withColumn("first", first & F.col("content").isNotNull()).withColumn("contents", contents)
    several = judged.where("not first or contents > 1")
    return several.select(*KEY, "start", "n", "anchor", F.when(F.col("first"), F.col("contents")).otherwise(0).alias("contents"))


def _cut(documents: DataFrame, places: DataFrame, size: int) -> DataFrame:
    """The bytes of the given stretches."""
    ddl = "id long, digest long, anchor long, start int, n int, data binary"
    wanted = places.groupBy(*KEY).agg(F.collect_list(F.struct("anchor", "start", "n")).alias("places"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column(2))
            lists = batch.column(3)
            row = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths()))
            anchor, start, n = lists.flatten().flatten()
            begin = offsets[row] + np.asarray(start)
            cut = [data[a:b].tobytes() for a, b in zip(begin, begin + np.asarray(n) + size - 1)]
            keys = [batch.column(k).take(pa.array(row)) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*keys, anchor, start, n, pa.array(cut, pa.binary())], schema=_schema(ddl))

    return documents.join(wanted, KEY).select(*KEY, "text", "places").mapInArrow(run, ddl)


def _earlier_in_group(group: pa.Table, size: int) -> pa.Table:
    """(id, digest, start, n) of the runs of strings in a group that occur earlier in it."""
    group = group.sort_by([(k, "ascending") for k in (*KEY, "start")]).combine_chunks()
    same = [np.asarray(group[k]) for k in (*KEY, "start")]
    new = np.ones(group.num_rows, bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in same], axis=0)  # rows that repeat an id and its text
    group = group.filter(pa.array(new))
    # The byte 255 is no part of UTF-8, so no match runs from one stretch into the next.
    text = np.frombuffer(b"".join(d + b"\xff" for d in group["data"].to_pylist()), np.uint8)
    n = np.asarray(group["n"])
    offsets = np.concatenate([[0], np.cumsum(n + size)])
    begin, end = runs(occurs_earlier(text, size), offsets)
    row = np.searchsorted(offsets, begin, "right") - 1
    end = np.minimum(end, offsets[row] + n[row])
    begin, end, row = (x[begin < end] for x in (begin, end, row))
    start = np.asarray(group["start"])[row] + begin - offsets[row]
    keys = [group[k].take(pa.array(row)) for k in KEY]
    places = [pa.array(start, pa.int32()), pa.array(end - begin, pa.int32())]
    return pa.Table.from_arrays([*keys, *places], schema=_schema(_PLACES))


def _single_strings(cut: DataFrame, size: int) -> DataFrame:
    """Each string of the given stretches as a stretch of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = np.asarray(batch.column(4)).astype(np.int64)
            data = np.frombuffer(b"".join(batch.column(5).to_pylist()), np.uint8)
            row, step, string = _strings(data, np.cumsum(n + size - 1) - (n + size - 1), n, size)
            ids, digests, anchors = (batch.column(k).take(pa.array(row)) for k in (0, 1, 2))
            start = pa.array(np.asarray(batch.column(3))[row] + step, pa.int32())
            columns = [ids, digests, pa.array(string.view(np.int64)), anchors, start, pa.array(np.ones(len(row), np.int32))]
            yield pa.RecordBatch.from_arrays(columns, schema=_schema(_STRETCHES))

    return cut.mapInArrow(run, _STRETCHES)


def repeated_strings(documents: DataFrame, size: int, group: int = GROUP) -> DataFrame:
    """(id, digest, start, n): all strings of ``size`` bytes that also start earlier, from (id, digest, text)."""
    found = stored(compared(stretches(documents, size, frequent_anchors(documents, size))), "stretches")
    copies, places = found.where("contents = 0"), found.where("contents > 0")
    groups = 1 + places.count() // group
    few = _cut(documents, places.where(F.col("contents") <= group), size)
    indexed = few.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(groups))).applyInArrow(
        lambda table: _earlier_in_group(table, size), _PLACES
    )
    repeated = copies.select(*KEY, "start", "n").unionByName(indexed)
    many = places.where(F.col("contents") > group)
    if not many.isEmpty():
        single = compared(_single_strings(_cut(documents, many, size), size)).where("contents = 0")
        repeated = repeated.unionByName(single.select(*KEY, "start", "n"))
    return repeated


def without_repeated_strings(
    documents: DataFrame, size: int = 100, id: str = "doc_id", text: str = "text", group: int = GROUP
) -> DataFrame:
    """Remove each byte covered by ``size`` bytes that also start earlier, in this text or one with a smaller id.

    Returns id, n_bytes, removed (maximal intervals of byte positions, end
    exclusive), n_removed and kept (the other bytes; a cut can split a
    character), one row per input row. Strings lie within one text and are
    judged on the input, not on what is left. A null text counts as empty. Of
    texts that share an id the one with the smaller hash is earlier; rows equal
    in id and text count as one document and get equal results. Null ids come
    first.
    """
    plain = documents.select(
        documents[f"`{id}`"].cast("long").alias("id"), F.coalesce(documents[f"`{text}`"], F.lit("")).alias("text")
    )
    given = plain.select(F.col("id").isNull().alias("no id"), F.coalesce("id", F.lit(-(1 << 63))).alias("id"), "text")
    given = given.withColumn("digest", F.xxhash64("text"))
    strings = repeated_strings(given.select(*KEY, "text"), size, group)
    spans = strings.groupBy(*KEY).agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    joined = given.join(spans, KEY, "left").select(F.when(~F.col("no id"), F.col("id")).alias("id"), "text", "spans")
    removed_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column(1))
            lists = batch.column(2)
            row = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths().fill_null(0)))
            start, n = (np.asarray(c).astype(np.int64) for c in lists.flatten().flatten())
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, offsets[row] + start, 1)
            np.add.at(change, offsets[row] + start + n + size - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            begin, end = runs(gone, offsets)
            of = np.searchsorted(offsets, begin, "right") - 1
            places = [pa.array(x - offsets[of], pa.int32()) for x in (begin, end)]
            spans = pa.StructArray.from_arrays(places, fields=list(removed_type.value_type))
            bounds = pa.array(np.searchsorted(begin, offsets), pa.int32())
            kept_data, kept = data[~gone].tobytes(), np.concatenate([[0], np.cumsum(~gone)])[offsets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.diff(offsets)),
                    pa.ListArray.from_arrays(bounds, spans),
                    pa.array(per_text(gone, offsets)),
                    pa.array([kept_data[a:b] for a, b in zip(kept[:-1], kept[1:])], pa.binary()),
                ],
                names=[id, "n_bytes", "removed", "n_removed", "kept"],
            )

    return joined.mapInArrow(run, f"`{id}` long, n_bytes long, removed {_SPANS}, n_removed long, kept binary")
