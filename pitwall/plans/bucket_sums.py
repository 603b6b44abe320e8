"""Small summaries of the per-result tables, refreshed for rewritten race buckets only.

* ``season_buckets``: which seasons and drops each bucket of the race results
  holds. Queries on a few seasons find their partitions in it.
* ``finish_totals``: scored finishes and points per bucket, season, driver and
  team. Leaderboards add these up instead of reading every finish.

A bucket's summary is computed from its rows as they are, so refreshing it
again changes nothing. Summaries of neighbouring buckets share a partition
(a block), since each is far too small for one of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import feeds as fd
from pitwall.operators.merge import partition_filter
from pitwall.operators.rows import filter_in_values
from pitwall.operators.tables import overwrite_partitions
from pitwall.plans.warehouse import Warehouse

BLOCK = 1024  # race buckets whose summaries share a partition


def season_buckets(race_results: DataFrame) -> DataFrame:
    """The seasons and drops whose rows each race bucket holds."""
    return race_results.select("race_year", "file_date", fd.RACE_BUCKET).distinct()


def finish_totals(calculated: DataFrame, *more: str) -> DataFrame:
    """Finishes and era-neutral points per season, driver and team, and per column in ``more``."""
    return calculated.groupBy("race_year", "driver_name", "team_name", *more).agg(
        F.count(F.lit(1)).alias("finishes"), F.sum("calculated_points").cast("bigint").alias("points")
    )


def _block(bucket: Column) -> Column:
    return F.floor(bucket / BLOCK).cast("bigint")


def refresh_summary(
    spark: SparkSession, wh: Warehouse, summary: str, source: str, rewritten: list[tuple] | None
) -> None:
    """Replaces what ``summary`` says of the rewritten buckets of ``source`` (None: all buckets)."""
    summarise = season_buckets if summary == "season_buckets" else lambda rows: finish_totals(rows, fd.RACE_BUCKET)
    rows, stored = spark.table(wh.table(source)), spark.table(wh.table(summary))
    if rewritten is None:
        fresh = summarise(rows)
    else:
        touched = partition_filter([fd.RACE_BUCKET], rewritten)
        blocks = sorted({(bucket[0] // BLOCK,) for bucket in rewritten if bucket[0] is not None})
        others = stored.where(partition_filter(["bucket_block"], blocks) & ~touched).drop("bucket_block")
        fresh = summarise(rows.where(touched)).unionByName(others)
    overwrite_partitions(spark, fresh.withColumn("bucket_block", _block(F.col(fd.RACE_BUCKET))), wh.table(summary))


def rows_of_touched_seasons(race_results: DataFrame, buckets: DataFrame, file_date: str) -> DataFrame:
    """Every race result of the seasons that hold a row written by the drop, whichever drop wrote it.

    ``race_results`` must have its partition column. The buckets of those
    seasons are looked up first, so only their partitions are read.
    """
    years = buckets.where(F.col("file_date") == file_date).select("race_year").distinct()
    seasons = [r.race_year for r in years.collect()]
    # A row per partition of the table at most, so always small; the broadcast lets the scan skip partitions.
    wanted = F.broadcast(filter_in_values(buckets, "race_year", seasons).select(fd.RACE_BUCKET).distinct())
    rows = filter_in_values(race_results, "race_year", seasons).join(wanted, fd.RACE_BUCKET, "left_semi")
    return rows.select(*race_results.columns).drop(fd.RACE_BUCKET)
