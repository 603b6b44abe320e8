"""Season totals of drivers and teams, kept current from what each merge changed.

Every merge into the race results logs an image of each row it received: the
stored row it replaced (sign -1) and the row as stored afterwards (sign 1).
Signed sums of the images bring the totals of the touched seasons up to date,
so no load reads the race results of a season again. Counts tell when a group
has no results left, or none with points.

A load can stop anywhere and then runs again:

* A change that no season has taken up may belong to a merge that did not
  finish. Of all such changes together, each result counts with its first old
  and its last new image.
* The latest change that some season has taken up belongs to a finished merge.
  Seasons that lack it take it up.

Sums are in double precision; they equal those of a rebuild as long as points
are halves, quarters and the like.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall import feeds as fd
from pitwall.operators.merge import drop_partition_values, partition_filter, stored_partitions
from pitwall.operators.tables import append_partitioned, overwrite_partitions
from pitwall.plans.warehouse import Warehouse

CHANGES, TOTALS = "race_result_changes", "season_totals"
GROUP = ["race_year", "driver_name", "driver_nationality", "team"]
SUMS = ["results", "scored", "points", "wins"]


def _change_numbers(spark: SparkSession, wh: Warehouse) -> list[int]:
    """Numbers of all logged changes, from the catalog alone."""
    names = spark.sql(f"SHOW PARTITIONS {wh.table(CHANGES)}")
    number = F.regexp_extract("partition", "change=([0-9]+)", 1).cast("bigint")
    return sorted(r[0] for r in names.select(number).distinct().collect())


def log_change(spark: SparkSession, wh: Warehouse, images: DataFrame, file_date: str) -> None:
    """Logs the old and new images of the rows that a merge is about to store."""
    number = max(_change_numbers(spark, wh), default=0) + 1
    both = F.array(
        F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row")),
        F.struct(F.lit(1).alias("sign"), F.col("new").alias("row")),
    )
    rows = images.select(F.inline(both)).where("row is not null").select("sign", "row.*")
    stamped = rows.withColumns({"file_date": F.lit(file_date), "change": F.lit(number)})
    append_partitioned(spark, stamped, wh.table(CHANGES))


def log_stored_results(spark: SparkSession, wh: Warehouse, file_date: str) -> None:
    """Logs every stored race result as new if there are some but no log yet (a warehouse from before the log)."""
    results = wh.table("race_results")
    if stored_partitions(spark, results) and not stored_partitions(spark, wh.table(CHANGES)):
        stored = spark.table(results)
        new = F.struct(*stored.columns)
        log_change(spark, wh, stored.select(F.when(F.lit(False), new).alias("old"), new.alias("new")), file_date)


def _first_and_last(images: DataFrame) -> DataFrame:
    """Of several changes taken as one: the first old and the last new image of each result."""
    of_result = Window.partitionBy("race_id", "driver_id")
    edges = images.withColumns({"first": F.min("change").over(of_result), "last": F.max("change").over(of_result)})
    return edges.where("(sign = -1 and change = first) or (sign = 1 and change = last)").drop("first", "last")


def take_up_changes(spark: SparkSession, wh: Warehouse) -> None:
    """Brings the totals of all seasons up to the latest logged change."""
    totals, log = spark.table(wh.table(TOTALS)), spark.table(wh.table(CHANGES))
    taken_up = totals.agg(F.max("change")).first()[0] or 0
    waiting = [n for n in _change_numbers(spark, wh) if n >= taken_up]
    if not waiting:
        return
    images = log.where(F.col("change").isin(waiting) & F.col("race_year").isNotNull())
    seasons = [(r[0],) for r in images.select("race_year").distinct().collect()]
    current = totals.where(partition_filter(["race_year"], seasons))
    reached = current.groupBy("race_year").agg(F.max("change").alias("reached"))
    unfinished = images.where(F.col("change") == taken_up).join(reached, "race_year", "left").where(
        F.coalesce("reached", F.lit(0)) < taken_up
    )
    new = images.where(F.col("change") > taken_up)
    if sum(n > taken_up for n in waiting) > 1:
        new = _first_and_last(new)
    has_points = F.col("points").isNotNull().cast("bigint")
    signed = unfinished.drop("reached").unionByName(new).select(
        *GROUP,
        F.col("sign").cast("bigint").alias("results"),
        (F.col("sign") * has_points).alias("scored"),
        (F.col("sign") * F.coalesce(F.col("points").cast("double"), F.lit(0.0))).alias("points"),
        F.when(F.col("position") == 1, F.col("sign")).otherwise(0).cast("bigint").alias("wins"),
    )
    sums = current.select(*GROUP, *SUMS).unionByName(signed).groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in SUMS])
    overwrite_partitions(spark, sums.withColumn("change", F.lit(max(waiting))), wh.table(TOTALS))


def touched_seasons(spark: SparkSession, wh: Warehouse, file_date: str) -> list[tuple]:
    """Seasons that lost or gained a result by the drop; only years reach the driver."""
    log = spark.table(wh.table(CHANGES)).where((F.col("file_date") == file_date) & F.col("race_year").isNotNull())
    return [(r[0],) for r in log.select("race_year").distinct().collect()]


def totals_of(spark: SparkSession, wh: Warehouse, seasons: list[tuple], keys: list[str]) -> DataFrame:
    """Points and wins of each group of the given seasons that has results; points are null if none has any."""
    rows = spark.table(wh.table(TOTALS)).where(partition_filter(["race_year"], seasons))
    sums = rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in SUMS]).where("results > 0")
    return sums.select(*keys, F.when(F.col("scored") > 0, F.col("points")).alias("total_points"), "wins")


def replace_seasons(spark: SparkSession, rows: DataFrame, table: str, seasons: list[tuple]) -> None:
    """Replaces the partitions of the given seasons; those without rows go."""
    overwrite_partitions(spark, rows, table)
    left = {tuple(r) for r in rows.select("race_year").distinct().collect()}
    drop_partition_values(spark, table, ["race_year"], [s for s in seasons if s not in left])
