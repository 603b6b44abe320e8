"""Mix sources to target weights by balanced sampling.

Each document of a source gets the same expected number of copies, target
divided by size. Whole copies are taken outright. Which documents get one copy
more is drawn with the cube method: the fractional probabilities move through
the null space of the balancing constraints (number of documents and of words
stay as expected) until nearly all are 0 or 1. Blocks of bounded size do so
independently; their few undecided documents meet again in the next round.
"""

from __future__ import annotations

import random
from functools import reduce
from itertools import product
from operator import and_

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from pitwall.llm.tables import stored

WEIGHTS = (3.0, 1.0, 2.0)  # of the sources in order of name, repeated
SHARE = 1.5  # words taken, as a multiple of all words
MOST = 2.0  # no source is taken more often than this
BLOCK = 4096  # documents that one call of the cube method sees, on average
WORD = r"[^\x20\x09-\x0D]+"
LANDING = 12  # documents of a source that are left for the final rounding
_ALMOST = 1e-9


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target) from (source, size).

    Targets share SHARE times all words by weight. A target stops at MOST times
    its source's size and the excess goes to the others by weight, until none
    is above. Only one row per source takes part in the windows.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.array(*map(F.lit, WEIGHTS))[(place % len(WEIGHTS)).cast("int")]
    full = MOST * F.col("source_size")
    # Sources reach their limit in the order of limit / weight; `level` is what the rest get per weight.
    order = W.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(W.unboundedPreceding, -1), order.rowsBetween(0, W.unboundedFollowing)
    left = SHARE * F.sum("source_size").over(W.partitionBy()) - F.coalesce(F.sum(full).over(before), F.lit(0.0))
    levels = sources.withColumn("weight", weight).withColumn("level", left / F.sum("weight").over(rest))
    level = F.max(F.when(F.col("level") * F.col("weight") <= full, F.col("level"))).over(W.partitionBy())
    target = F.least(full, F.coalesce(level * F.col("weight"), full))
    return levels.select("source", "source_size", target.alias("target"))


def _cube(units: list[tuple[float, float, float]], seed: str, land: bool) -> list[float]:
    """Round probabilities to 0 or 1, keeping the expected number of rows and of words.

    A unit is (probability, rows, words). Three units leave one direction that
    changes neither total; a random move along it ends when one is decided. The
    last two units stay undecided unless ``land`` is set: then they and a few more
    of all lengths are rounded together, so that the words come nearest to what
    was expected.
    """
    draw, chance = random.Random(seed), [p for p, _, _ in units]
    waiting, active = list(range(len(units) - 1, -1, -1)), []
    last = waiting[:: max(1, -(-len(waiting) // (LANDING - 2)))] if land else []
    waiting = [k for k in waiting if k not in last]
    while True:
        active = [k for k in active if 0 < chance[k] < 1]
        while len(active) < 3 and waiting:
            active.append(waiting.pop())
        if len(active) < 3:
            break
        (_, a, x), (_, b, y), (_, c, z) = (units[k] for k in active)
        move = (b * z - c * y, c * x - a * z, a * y - b * x)
        if not any(move):  # three units of the same length: two of them trade places
            move = (b, -a, 0.0)
        up, down = (
            min((1 - chance[k] if u * sign > 0 else chance[k]) / abs(u) for k, u in zip(active, move) if u)
            for sign in (1, -1)
        )
        step = up if draw.random() * (up + down) < down else -down
        for k, u in zip(active, move):
            moved = chance[k] + step * u
            chance[k] = 0.0 if moved < _ALMOST else 1.0 if moved > 1 - _ALMOST else moved
    if land:
        active += last
        expected = sum(chance[k] * units[k][2] for k in active)
        choices = product((0.0, 1.0), repeat=len(active))
        best = min(choices, key=lambda ends: abs(sum(e * units[k][2] for e, k in zip(ends, active)) - expected))
        for k, end in zip(active, best):
            chance[k] = end
    return chance


def _decide(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values(["size", "id"], ascending=[False, True], ignore_index=True)
    units = list(zip(block["chance"], block["rows"].astype(float), (block["rows"] * block["size"]).astype(float)))
    first = block.iloc[0]
    seed = f"{first['source']}/{first['round']}/{first['block']}/{first['blocks']}"
    decided = block.assign(chance=_cube(units, seed, land=bool(first["blocks"] == 1)))
    return decided[["id", "source", "size", "rows", "chance"]]


def _extra_copies(units: DataFrame) -> DataFrame:
    """The units (id, source, size) that get one copy more, from units with a fractional chance."""
    spark, left, taken, number = units.sparkSession, stored(units, "undecided"), [], 0
    while not left.isEmpty():
        blocks = left.groupBy("source").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        dealt = left.join(blocks.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
        block = F.pmod(F.xxhash64("id", F.lit(number)), "blocks")
        dealt = dealt.withColumns({"block": block, "round": F.lit(number)})
        decided = dealt.groupBy("source", "block").applyInPandas(_decide, left.schema)
        decided, number = stored(decided, "decided"), number + 1
        taken.append(decided.where("chance = 1").select("id", "source", "size"))
        left = decided.where("chance > 0 and chance < 1")
    none = spark.createDataFrame([], units.select("id", "source", "size").schema)
    return reduce(DataFrame.union, taken, none)


def _size(text: Column) -> Column:
    """Words of a text, 0 for a null one."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix(documents: DataFrame, id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """How many copies of each document a mix of the sources takes.

    Returns id, source, size (words of the text, 0 for a null one),
    source_size, target (words wanted from the source) and copies (0, 1 or 2),
    a row per input row; null sources count as one source, named last. Rows
    that agree in id, source and size get the same number of copies. The same
    input gives the same mix.
    """
    sizes = documents.select(
        documents[f"`{id}`"].cast("long").alias("id"),
        documents[f"`{source}`"].cast("string").alias("source"),
        _size(documents[f"`{text}`"]).alias("size"),
    )
    sizes = stored(sizes, "sizes")
    targets = stored(source_targets(sizes), "targets").withColumnRenamed("source", "of")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    wanted = sizes.join(targets, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    whole = F.floor(expected + _ALMOST)
    wanted = wanted.withColumns({"whole": whole, "chance": expected - whole})
    units = wanted.where(F.col("chance") > _ALMOST).groupBy("id", "source", "size")
    extra = _extra_copies(units.agg(F.count("*").alias("rows"), F.first("chance").alias("chance")))
    extra = extra.select(*[F.col(c).alias(f"{c} drawn") for c in extra.columns])
    same = [F.col(c).eqNullSafe(F.col(f"{c} drawn")) for c in ("id", "source", "size")]
    return wanted.join(extra, reduce(and_, same), "left").select(
        F.col("id").alias(id),
        F.col("source").alias(source),
        "size",
        "source_size",
        "target",
        (F.col("whole") + F.col("size drawn").isNotNull().cast("int")).cast("int").alias("copies"),
    )


def repeat_by_mix(documents: DataFrame, id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The documents that the mix takes, each row as often as it does, with their own columns.

    A document without an id is drawn by a hash of its text instead.
    """
    own = [
        F.coalesce(documents[f"`{id}`"].cast("long"), F.xxhash64(documents[f"`{text}`"])),
        documents[f"`{source}`"].cast("string"),
        _size(documents[f"`{text}`"]),
    ]
    drawn = documents.select(own[0].alias("id"), own[1].alias("source"), documents[f"`{text}`"].alias("text"))
    copies = mix(drawn, "id", "source", "text").where("copies > 0")
    taken = ("id taken", "source taken", "size taken", "copies taken")
    copies = copies.select("id", "source", "size", "copies").distinct().toDF(*taken)
    same = [mine.eqNullSafe(F.col(c)) for mine, c in zip(own, taken)]
    repeated = documents.join(copies, reduce(and_, same))
    times = F.explode(F.sequence(F.lit(1), F.col("copies taken"))).alias("copy taken")
    return repeated.select(*[documents[f"`{c}`"] for c in documents.columns], times).drop("copy taken")
