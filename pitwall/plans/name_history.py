"""Past names and nationalities of drivers and teams, which each snapshot load overwrites.

A version is an unbroken run of drops that list an id with the same name and
nationality. The history is stored after every drop, computed from the one
before it and the drop's lists alone, so a stopped or repeated load leaves it
right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import feeds as fd
from pitwall.plans.ingest import prepare_feed
from pitwall.plans.warehouse import Warehouse
from pitwall.sources.landing import FeedSource

HISTORY = "kind STRING, id BIGINT, name STRING, nationality STRING, valid_from STRING, valid_to STRING"
_LISTS = (("driver", "drivers", "driver_id"), ("team", "constructors", "constructor_id"))


def listed_names(spark: SparkSession, source: FeedSource, file_date: str) -> DataFrame:
    """(kind, id, name, nationality) of every driver and team a drop lists."""
    drivers, teams = (
        prepare_feed(fd.FEEDS[feed], source.read(spark, fd.FEEDS[feed], file_date), file_date).select(
            F.lit(kind).alias("kind"), F.col(key).alias("id"), "name", "nationality"
        )
        for kind, feed, key in _LISTS
    )
    return drivers.unionByName(teams).distinct()


def history_after(history: DataFrame, listed: DataFrame, file_date: str) -> DataFrame:
    """The history with one more drop: versions it no longer lists end, and new ones begin."""
    now, before = listed.alias("now"), history.where("valid_to is null").alias("before")
    same = F.lit(True)
    for column in listed.columns:
        same = same & F.col(f"now.{column}").eqNullSafe(F.col(f"before.{column}"))
    ended, begun = F.col("now.kind").isNull(), F.col("before.kind").isNull()
    current = now.join(before, same, "full_outer").select(
        *[F.when(begun, F.col(f"now.{c}")).otherwise(F.col(f"before.{c}")).alias(c) for c in listed.columns],
        F.when(begun, file_date).otherwise(F.col("before.valid_from")).alias("valid_from"),
        F.when(ended, file_date).alias("valid_to"),
    )
    return history.where("valid_to is not null").unionByName(current)


def update_history(spark: SparkSession, wh: Warehouse, source: FeedSource, file_date: str) -> DataFrame:
    """Stores the history after a drop, from the one stored after the drop before it, and returns it."""
    folder = f"{wh.location('presentation')}/_name_history"
    earlier = [d for d in source.drop_dates(spark) if d < file_date]
    history = spark.createDataFrame([], HISTORY)
    if earlier:
        history = spark.read.schema(HISTORY).parquet(f"{folder}/{earlier[-1]}")
    updated = history_after(history, listed_names(spark, source, file_date), file_date)
    updated.write.mode("overwrite").parquet(f"{folder}/{file_date}")
    return spark.read.schema(HISTORY).parquet(f"{folder}/{file_date}")
