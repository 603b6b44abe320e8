"""Groups of documents whose word shingles largely agree.

1. Every text becomes a set of hashed shingles. Texts with equal sets form one
   class, of which only the smallest id goes on.
2. MinHash bands propose pairs, odd sketches discard most of them, and the
   full sets confirm the rest. An odd sketch folds one sampled shingle per
   hash range into a parity bitmap: the bits in which two bitmaps differ
   estimate how many samples differ.
3. Within a bucket each document is first compared with the smallest id alone.
   Only documents that are then still in different components are compared
   with each other, so thousands of copies need thousands of comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import add, or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.components import components
from pitwall.llm.tables import stored
from pitwall.llm.words import BASE, mix, slices, spans_hash, split_words

ROWS, BANDS = 4, 24  # two texts of similarity 0.8 miss every band with a chance of 3 in a million
RANGES, BITS = 4096, 2048  # samples and bits of an odd sketch
DEVIATIONS = 4.0  # standard deviations that a pair's sketches may be off before it is discarded
OUTSIDERS = 512  # larger mixed buckets are split by further bands first

SIGNATURE = "id long, n_shingles long, class_a long, class_b long, bands array<long>, sketch array<long>"


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text and the bounds of the texts in them.

    A text with fewer words than ``size`` has one shingle, the whole sequence;
    a text without words has none. A-Z count as a-z.
    """
    words = split_words(texts, lower=True)
    hashes, _, text = words.windows(size)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    hashes = np.concatenate([hashes, spans_hash(words.codes, words.bounds[short], words.bounds[short + 1])])
    text = np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _lists(values: np.ndarray, width: int) -> pa.Array:
    bounds = np.arange(0, values.size + 1, width, dtype=np.int32)
    return pa.ListArray.from_arrays(bounds, values.reshape(-1).view(np.int64))


def _odd_sketches(hashes: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Parity bitmaps of the smallest hash in each of RANGES equal ranges."""
    ranges = hashes >> np.uint64(64 - RANGES.bit_length() + 1)
    first = np.ones(len(hashes), bool)
    first[1:] = (ranges[1:] != ranges[:-1]) | (text[1:] != text[:-1])
    bit = (mix(hashes[first]) % np.uint64(BITS)).astype(np.int64)
    sketch = np.zeros(n * BITS // 64, np.uint64)
    np.bitwise_xor.at(sketch, text[first] * (BITS // 64) + bit // 64, np.uint64(1) << (bit % 64).astype(np.uint64))
    return sketch


def _signatures(ids: pa.Array, texts: pa.Array, size: int) -> pa.RecordBatch:
    hashes, bounds = shingle_sets(texts, size)
    n, counts = len(texts), np.diff(bounds)
    full = np.flatnonzero(counts)
    bands = np.zeros((n, BANDS), np.uint64)
    seeds = mix(np.arange(1, ROWS * BANDS + 1, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)
    for k, seed in enumerate(seeds if len(full) else []):
        least = np.minimum.reduceat((hashes ^ (seed >> np.uint64(7))) * seed, bounds[:-1][full])
        bands[full, k // ROWS] = mix(bands[full, k // ROWS] ^ least) + np.uint64(k)
    empty = counts == 0
    classes = [spans_hash(hashes, bounds[:-1], bounds[1:]), spans_hash(mix(hashes), bounds[:-1], bounds[1:])]
    sketch = _odd_sketches(hashes, np.repeat(np.arange(n), counts), n)
    return pa.RecordBatch.from_arrays(
        [
            ids,
            pa.array(counts, pa.int64()),
            *[pa.array(c.view(np.int64), pa.int64(), mask=empty) for c in classes],
            _lists(bands, BANDS),
            _lists(sketch, BITS // 64),
        ],
        names=["id", "n_shingles", "class_a", "class_b", "bands", "sketch"],
    )


def _cast_ids(documents: DataFrame, id: str, text: str) -> DataFrame:
    return documents.select(documents[f"`{id}`"].cast("long").alias("id"), documents[f"`{text}`"].alias("text"))


def signatures(documents: DataFrame, size: int) -> DataFrame:
    """Set size, class, MinHash bands and odd sketch of each (id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield _signatures(batch.column(0), batch.column(1), size)

    return documents.mapInArrow(run, SIGNATURE)


def _full_sets(documents: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, bounds = shingle_sets(batch.column(1), size)
            sets = pa.ListArray.from_arrays(bounds.astype(np.int32), hashes.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], names=["id", "shingles"])

    return documents.mapInArrow(run, "id long, shingles array<long>")


def _samples(n: Column) -> Column:
    """How many ranges a set of n shingles is expected to fill."""
    return RANGES * (1 - F.exp(-n / RANGES))


def _differing_bits(a: Column, b: Column) -> Column:
    return reduce(add, [F.bit_count(a["sketch"][i].bitwiseXOR(b["sketch"][i])) for i in range(BITS // 64)])


def _sketches_close(a: Column, b: Column, percent: int) -> Column:
    """Whether two odd sketches allow the wanted similarity, given the sizes of their sets.

    For sets of that similarity the number of differing samples follows from
    the sizes; it varies only as far as samples are missing. Two differing
    samples that share a bit cancel out, so the bitmaps differ in fewer bits.
    """
    j = percent / 100
    union = (a["n_shingles"] + b["n_shingles"]) / (1 + j)
    missing = 1 - _samples(union) / union
    samples = _samples(a["n_shingles"]) + _samples(b["n_shingles"]) - 2 * j * _samples(union)
    samples += DEVIATIONS * 2 * F.sqrt(j * (1 - j) * _samples(union) * missing)
    odd = BITS / 2 * (1 - F.exp(-2 * samples / BITS))
    most = F.least(samples, odd + DEVIATIONS * F.sqrt(samples - odd)) + 1
    smaller, larger = F.least(a["n_shingles"], b["n_shingles"]), F.greatest(a["n_shingles"], b["n_shingles"])
    return (100 * smaller >= percent * larger) & (_differing_bits(a, b) <= most)


def _confirmed(pairs: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared")
    sets = stored(_full_sets(documents.join(ids, "id", "left_semi"), size), "shingles")
    with_b = pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
    both = with_b.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
    common = F.size(F.array_intersect("of_a", "of_b"))
    similar = 100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)
    return stored(both.where(similar).select("a", "b"), "links")


def _first_pairs(buckets: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Compare each document of a bucket with two others there, the smallest id and a random one.

    The random one differs between bands, so a document meets many of a large
    group. Of those whose sketches agree, the smallest id and the nearest stay.
    """
    drawn = F.min_by("id", F.xxhash64("id", "band")).alias("drawn")
    centres = buckets.groupBy("key").agg(F.min("id").alias("least"), drawn)
    pairs = buckets.join(centres, "key").select("id", F.explode(F.array_distinct(F.array("least", "drawn"))).alias("a"))
    pairs = pairs.where("id <> a").select(F.least("id", "a").alias("a"), F.greatest("id", "a").alias("b")).distinct()
    sides = [signed.select(F.col("id").alias(c), F.struct("n_shingles", "sketch").alias(f"of_{c}")) for c in "ab"]
    of_a, of_b = F.col("of_a"), F.col("of_b")
    close = pairs.join(sides[1], "b").join(sides[0], "a").where(_sketches_close(of_a, of_b, percent))
    close = close.select("a", "b", _differing_bits(of_a, of_b).alias("bits"))
    ends = close.unionByName(close.select(F.col("b").alias("a"), F.col("a").alias("b"), "bits"))
    best = ends.groupBy("b").agg(F.array(F.min("a"), F.min_by("a", F.struct("bits", "a"))).alias("best"))
    best = best.select("b", F.explode("best").alias("a"))
    return best.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _mixed(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of the buckets that still mix components, with what lies outside the largest one there."""
    rows = buckets.join(labels.withColumnRenamed("node", "id"), "id", "left")
    rows = rows.withColumn("component", F.coalesce("component", "id"))
    sizes = rows.groupBy("key", "component").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("key").agg(
        F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("largest"), F.count("*").alias("components")
    )
    mixed = mixed.where("components > 1").select(
        "key", F.col("largest.component").alias("largest"), (F.col("n") - F.col("largest.n")).alias("outside")
    )
    return stored(rows.join(mixed, "key"), "mixed-buckets")


def _other_pairs(mixed: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Pairs of one bucket in different components whose sketches agree.

    In buckets of a single band, a pair comes from the first band it shares only.
    """
    rows = mixed.join(signed, "id")
    row = F.struct("id", "component", "n_shingles", "bands", "sketch")
    outside = rows.where("component <> largest").select("key", "band", "single", row.alias("x"))
    every = rows.select("key", "largest", row.alias("y"))
    x, y = F.col("x"), F.col("y")
    shared = [(F.col("band") > i) & (x["bands"][i] == y["bands"][i]) for i in range(BANDS)]
    earlier = F.col("single") & reduce(or_, shared)
    once = (y["component"] == F.col("largest")) | (x["id"] < y["id"])
    pairs = outside.join(every, "key").where(
        (x["component"] != y["component"]) & once & ~earlier & _sketches_close(x, y, percent)
    )
    return pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def near_duplicates(
    documents: DataFrame, size: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns id, n_shingles, component_id (the smallest id that links lead to)
    and kept (whether the document is that one), a row per input row. Texts
    without a word, null ones included, are linked with nothing. Ids are
    integers; rows that repeat an id should repeat its text too.
    """
    documents = _cast_ids(documents, id, text)
    signed = stored(signatures(documents, size), "signatures")
    classes = signed.where("n_shingles > 0").groupBy("class_a", "class_b").agg(F.min("id").alias("first"))
    classes = stored(classes, "classes")
    firsts = signed.join(classes.select(F.col("first").alias("id")), "id", "left_semi")
    firsts = stored(firsts.select("id", "n_shingles", "bands", "sketch"), "distinct-sets")
    rows = firsts.select("id", F.lit(True).alias("single"), F.posexplode("bands").alias("band", "key"))
    shared = rows.groupBy("key").count().where("count > 1").select("key")
    buckets = stored(rows.join(shared, "key"), "buckets")

    links = _confirmed(_first_pairs(buckets, firsts, percent), documents, size, percent)
    labels, most = stored(components(links), "labels"), OUTSIDERS
    while not (mixed := _mixed(buckets, labels)).isEmpty():
        pairs = stored(_other_pairs(mixed.where(F.col("outside") <= most), firsts, percent), "pairs")
        if not pairs.isEmpty():
            links = links.union(_confirmed(pairs, documents, size, percent))
            labels = stored(components(links), "labels")
        # Larger mixed buckets are split: similar documents share further bands as well.
        buckets = mixed.where(F.col("outside") > most).join(firsts.select("id", "bands"), "id")
        buckets = buckets.select("id", "band", "key", F.posexplode("bands").alias("next", "other")).where("next > band")
        key = F.xxhash64("key", "other").alias("key")
        buckets = buckets.select("id", F.lit(False).alias("single"), F.col("next").alias("band"), key)
        buckets, most = stored(buckets, "split-buckets"), 8 * most

    labelled = classes.join(labels, F.col("first") == F.col("node"), "left")
    labelled = labelled.select("class_a", "class_b", F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "id")
    return signed.join(labelled, ["class_a", "class_b"], "left").select(
        F.col("id").alias(id), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept")
    )


def without_near_duplicates(
    documents: DataFrame, size: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, in all its columns and once only.

    Rows are told apart by a number of their own: texts that share an id or have
    none are compared like all others. A null id counts as the largest. Texts
    without a word all stay.
    """
    rows = stored(documents.withColumn("document row", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(rows, size, percent, "document row", text).select("document row", "component_id")
    ids = rows.select("document row", F.col(f"`{id}`").alias("own id"))
    first = F.min(F.struct(F.col("own id").isNull(), "own id", "document row"))["document row"]
    kept = groups.join(ids, "document row").groupBy("component_id").agg(first.alias("document row"))
    return rows.join(kept, "document row", "left_semi").select(*[rows[f"`{c}`"] for c in documents.columns])
