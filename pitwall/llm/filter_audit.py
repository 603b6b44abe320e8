"""How filters overlap: what each one removes in every order they could run in.

A document that fails some filters is removed by the first of them to run, so
only its mask of failed filters matters. Orders are numbered by their rank in
lexicographic order (the number their Lehmer code spells). Orders that begin
alike are neighbours there, so those in which a mask is removed at a given
step form a few intervals of ranks. Each count is added where an interval
begins and taken off where it ends; running sums over the ranks then give what
every order removes at every step.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import groupby, permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
COUNTS = ("removed", "good_lost", "toxic_lost")


def orders(filters: str = FILTERS) -> list[str]:
    """All orders of the filters; an order's place in the list is its rank."""
    return ["".join(order) for order in permutations(sorted(filters))]


def interval_ends(spark: SparkSession, filters: str = FILTERS) -> DataFrame:
    """(mask, step, rank, sign): where the ranks that remove a mask at a step begin (1) and end (-1).

    Bit k of a mask stands for the k-th filter. The size depends on the number
    of filters alone.
    """
    ends = []
    for mask in range(1, 1 << len(filters)):
        failed = [f for k, f in enumerate(filters) if mask >> k & 1]
        rank = 0
        for step, run in groupby(min(order.index(f) for f in failed) + 1 for order in orders(filters)):
            ends.append((mask, step, rank, 1))
            rank += len(list(run))
            ends.append((mask, step, rank, -1))
    return spark.createDataFrame(ends, "mask int, step int, rank int, sign int")


def failed_filters(documents: DataFrame) -> DataFrame:
    """(doc_id, part, digest, mask) of every row, for the filters A to D that look at one text alone.

    A: under 200 words. B: under half of the words are distinct. C: over 2% of
    the characters are A-Z. D: the text holds one of #$%&*|. The part is the
    source, empty if null. A null text counts as empty. Rows with a null id
    get no digest.
    """
    texts = documents.select(
        "doc_id",
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    words = texts.withColumn("words", F.array_remove(F.split("text", "[\\x20\\x09-\\x0D]+"), ""))
    upper = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    fails = [
        F.size("words") < 200,
        100 * F.size(F.array_distinct("words")) < 50 * F.size("words"),
        100 * upper > 2 * F.length("text"),
        F.col("text").rlike("[#$%&*|]"),
    ]
    mask = sum((F.when(failed, 1 << k).otherwise(0) for k, failed in enumerate(fails)), F.lit(0))
    digest = F.when(F.col("doc_id").isNotNull(), F.md5("text"))
    return words.select("doc_id", "part", digest.alias("digest"), mask.alias("mask"))


def mask_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, removed, good_lost, toxic_lost): documents of each mask, and the good and toxic among them.

    Filter E fails every document whose text one with a smaller id holds too.
    Equal texts fail A to D alike, so they are counted by text and part first:
    no step gathers the copies of one text.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("bad")
    )
    one = failed_filters(documents).join(marks, "doc_id", "left").groupBy("doc_id", "digest", "part", "mask").agg(
        F.count(F.lit(1)).alias("removed"),
        F.coalesce(F.sum("good"), F.lit(0)).alias("good_lost"),
        F.coalesce(F.sum("bad"), F.lit(0)).alias("toxic_lost"),
    )
    texts = one.groupBy("digest", "part", "mask").agg(
        F.min(F.struct("doc_id", *COUNTS)).alias("first"), *[F.sum(c).alias(c) for c in COUNTS]
    )
    earliest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    kept = F.col("first.doc_id").eqNullSafe(F.col("earliest")).cast("long")
    copy = 1 << FILTERS.index("E")
    split = F.array(
        F.struct("mask", *[(kept * F.col(f"first.{c}")).alias(c) for c in COUNTS]),
        F.struct(
            F.col("mask").bitwiseOR(F.lit(copy)).alias("mask"),
            *[(F.col(c) - kept * F.col(f"first.{c}")).alias(c) for c in COUNTS],
        ),
    )
    rows = texts.withColumn("earliest", earliest).select("part", F.inline(split))
    return rows.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in COUNTS])


def audit(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter removes at every step of every order, from (part, mask, removed, good_lost, toxic_lost).

    Returns one row per part, order and step: the documents ``kept`` after the
    step, those ``removed`` by it and the good and toxic ones among them, those
    ``redundant`` (failing its filter, but removed before), those that fail
    its filter alone (``unique_fails``) and what the filter removes summed over
    all orders (``shapley``; divided by the number of orders it is the filter's
    Shapley value). No parts give no rows.
    """
    spark = counts.sparkSession
    names = orders(filters)
    edges = counts.join(F.broadcast(interval_ends(spark, filters)), "mask")
    changes = edges.groupBy("part", "step", "rank").agg(*[F.sum(F.col(c) * F.col("sign")).alias(c) for c in COUNTS])

    def per_filter(matches: Callable[[int], Column]) -> Column:
        return F.array(*[F.sum(F.when(matches(1 << k), F.col("removed")).otherwise(0)) for k in range(len(filters))])

    totals = counts.groupBy("part").agg(
        F.sum("removed").alias("total"),
        per_filter(lambda bit: F.col("mask").bitwiseAND(F.lit(bit)) > 0).alias("fails"),
        per_filter(lambda bit: F.col("mask") == bit).alias("alone"),
    )
    steps = totals.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
    grid = steps.select("*", F.posexplode(F.array(*[F.lit(n) for n in names])).alias("rank", "filter_order"))
    by_rank = Window.partitionBy("part", "step").orderBy("rank")
    by_step = Window.partitionBy("part", "rank").orderBy("step")
    place = F.instr(F.lit(filters), F.col("filter"))
    return (
        grid.join(changes, ["part", "step", "rank"], "left")
        .withColumns({c: F.coalesce(F.sum(c).over(by_rank), F.lit(0)) for c in COUNTS})
        .withColumn("filter", F.substr("filter_order", "step", F.lit(1)))
        .select(
            "part",
            "filter_order",
            "step",
            (F.col("total") - F.sum("removed").over(by_step)).alias("kept"),
            "removed",
            (F.element_at("fails", place) - F.col("removed")).alias("redundant"),
            F.element_at("alone", place).alias("unique_fails"),
            "good_lost",
            "toxic_lost",
            F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"),
        )
    )
