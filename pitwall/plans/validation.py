"""Checks run on delivered feeds before loading; nothing is written.

Each checked feed is scanned once, and its rows are counted per id or key
before anything is joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import feeds as fd
from pitwall.sources.landing import FeedSource

# (referring feed, its column, referenced feed, referenced column)
REFERENCES = (
    ("races", "circuitId", "circuits", "circuitId"),
    ("results", "raceId", "races", "raceId"),
    ("results", "driverId", "drivers", "driverId"),
    ("results", "constructorId", "constructors", "constructorId"),
    ("qualifying", "raceId", "races", "raceId"),
    ("qualifying", "driverId", "drivers", "driverId"),
    ("qualifying", "constructorId", "constructors", "constructorId"),
    ("pit_stops", "raceId", "races", "raceId"),
    ("pit_stops", "driverId", "drivers", "driverId"),
    ("lap_times", "raceId", "races", "raceId"),
    ("lap_times", "driverId", "drivers", "driverId"),
)

# Merge and deduplication keys whose repeats within a drop are reported.
CHECKED_KEYS = (
    ("results", ("resultId", "raceId")),
    ("results", ("raceId", "driverId")),
    ("pit_stops", ("raceId", "driverId", "stop")),
    ("lap_times", ("raceId", "driverId", "lap")),
    ("qualifying", ("qualifyId",)),
)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def orphan_references(spark: SparkSession, source: FeedSource) -> DataFrame:
    """Rows per (feed, reference column, drop) and how many hold a null or unknown id.

    Ids are counted before they meet the id lists, so an id that many rows
    share is one row in the join.
    """
    known = _union(
        [
            source.read_all(spark, fd.FEEDS[table])
            .select(F.lit(table).alias("known_table"), "file_date", F.col(column).alias("id"))
            .where(F.col("id").isNotNull())
            .distinct()
            for table, column in dict.fromkeys((r[2], r[3]) for r in REFERENCES)
        ]
    ).withColumn("known", F.lit(True))
    counts = []
    for table in dict.fromkeys(r[0] for r in REFERENCES):
        refs = [r for r in REFERENCES if r[0] == table]
        ids = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.lit(to).alias("known_table"), F.col(c).alias("id"))
                for _, c, to, _ in refs
            ]
        )
        rows = source.read_all(spark, fd.FEEDS[table]).select("file_date", F.inline(ids))
        per_id = rows.groupBy("file_date", "column_name", "known_table", "id").agg(F.count(F.lit(1)).alias("n"))
        counts.append(per_id.select(F.lit(table).alias("table_name"), "*"))
    checked = _union(counts).join(known, ["known_table", "file_date", "id"], "left")
    orphan = F.when(F.col("known").isNull(), F.col("n")).otherwise(0)
    return checked.groupBy("table_name", "column_name", "file_date").agg(
        F.sum("n").cast("bigint").alias("rows"), F.sum(orphan).cast("bigint").alias("orphans")
    )


def duplicate_keys_report(spark: SparkSession, source: FeedSource) -> DataFrame:
    """Per increment feed, key and drop: rows, keys held by several rows, and exact repeats.

    Equal rows are counted first; the keys are then counted over what is left.
    """
    out = []
    for table in dict.fromkeys(t for t, _ in CHECKED_KEYS):
        keys = [key for t, key in CHECKED_KEYS if t == table]
        rows = source.read_all(spark, fd.FEEDS[table])
        distinct = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("__n"))
        named = F.array(
            *[F.struct(F.lit(",".join(k)).alias("key_name"), F.to_json(F.struct(*k)).alias("key")) for k in keys]
        )
        per_key = distinct.select("file_date", "__n", F.inline(named)).groupBy("file_date", "key_name", "key")
        per_key = per_key.agg(F.sum("__n").alias("n"), F.count(F.lit(1)).alias("different"))
        out.append(
            per_key.groupBy("file_date", "key_name").agg(
                F.sum("n").cast("bigint").alias("rows"),
                F.count(F.when(F.col("n") >= 2, 1)).cast("bigint").alias("repeated_keys"),
                F.sum(F.col("n") - F.col("different")).cast("bigint").alias("exact_repeats"),
            ).select(F.lit(table).alias("table_name"), "key_name", "file_date", "rows", "repeated_keys", "exact_repeats")
        )
    return _union(out)
