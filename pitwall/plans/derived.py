"""The four presentation tables, refreshed for what one drop touched.

* ``race_results``: the drop's results joined to races, circuits, drivers and
  teams, upserted by race and driver.
* ``driver_standings`` / ``constructor_standings``: season totals take up what
  the merge changed, and the touched seasons' partitions are replaced; no race
  result is read again and other seasons keep their files.
* ``calculated_race_results``: the drop's top-ten finishes scored ``11 -
  position`` and merged in with creation and update times; rows are never
  deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import feeds as fd
from pitwall.functions.columns import position_score, race_bucket, truncate_to_int
from pitwall.operators.merge import upsert_all_columns, upsert_selected_columns
from pitwall.operators.relational import conditional_count, join_races_circuits, rank_within
from pitwall.operators.rows import filter_batch, filter_top_finishers
from pitwall.plans import season_totals
from pitwall.plans.bucket_sums import refresh_summary
from pitwall.plans.warehouse import TABLE_COLUMNS, Warehouse

RACE_RESULT_KEY = ("race_id", "driver_id")
CALCULATED_KEY = ("driver_id", "race_id")


def race_results_rows(
    results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame, constructors: DataFrame,
    file_date: str | None, clock: Column | None = None,
) -> DataFrame:
    """One wide row per result of the drop, or of all drops; rows with an unknown or null id on any join drop out."""
    race_info = join_races_circuits(
        races.select(
            "race_id", "race_year", F.col("name").alias("race_name"),
            F.col("race_timestamp").alias("race_date"), "circuit_id",
        ),
        circuits,
    ).drop("circuit_id")
    driver_info = drivers.select(
        "driver_id", F.col("name").alias("driver_name"), F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"),
    )
    team_info = constructors.select("constructor_id", F.col("name").alias("team"))
    batch = results if file_date is None else filter_batch(results, file_date)
    batch = batch.select(
        "file_date", "race_id", "driver_id", "constructor_id", "grid", "fastest_lap", F.col("time").alias("race_time"),
        "points", "position",
    )
    now = (clock if clock is not None else F.current_timestamp()).cast("timestamp")
    joined = batch.join(race_info, "race_id").join(driver_info, "driver_id").join(team_info, "constructor_id")
    return joined.withColumn("created_date", now).select(
        *TABLE_COLUMNS["race_results"]
    )


def refresh_race_results(
    spark: SparkSession, wh: Warehouse, file_date: str, clock: Column | None = None,
    scope: list[tuple] | None = None,
) -> None:
    """Upserts the drop's wide rows; ``scope`` names the results partitions the drop's load rewrote."""
    rows = race_results_rows(
        wh.read(spark, "results", scope), wh.read(spark, "races"), wh.read(spark, "circuits"),
        wh.read(spark, "drivers"), wh.read(spark, "constructors"), file_date, clock,
    ).withColumn(fd.RACE_BUCKET, race_bucket("race_id", wh.race_bucket_width))
    season_totals.log_stored_results(spark, wh, file_date)
    report = upsert_all_columns(
        spark, wh.table("race_results"), rows, RACE_RESULT_KEY,
        images=lambda images: season_totals.log_change(spark, wh, images, file_date),
    )
    season_totals.take_up_changes(spark, wh)
    refresh_summary(spark, wh, "season_buckets", "race_results", report.partitions)


DRIVER_GROUP = ["race_year", "driver_name", "driver_nationality", "team"]
TEAM_GROUP = ["race_year", "team"]


def _totals(race_results: DataFrame, keys: list[str]) -> DataFrame:
    return race_results.groupBy(*keys).agg(
        F.sum("points").cast("double").alias("total_points"),
        conditional_count(F.col("position") == 1).cast("bigint").alias("wins"),
    )


def _ranked(totals: DataFrame, table: str) -> DataFrame:
    order = [F.col("total_points").desc_nulls_last(), F.col("wins").desc()]
    return rank_within(totals, ["race_year"], order, "rank").select(*TABLE_COLUMNS[table])


def driver_standings(race_results: DataFrame) -> DataFrame:
    """Points, wins and rank per season, driver name, nationality and team (one row per team driven for)."""
    return _ranked(_totals(race_results, DRIVER_GROUP), "driver_standings")


def constructor_standings(race_results: DataFrame) -> DataFrame:
    """Points, wins and rank per season and team name."""
    return _ranked(_totals(race_results, TEAM_GROUP), "constructor_standings")


def refresh_standings(spark: SparkSession, wh: Warehouse, table: str, keys: list[str], file_date: str) -> None:
    """Replaces the standings of the seasons the drop touched, from their stored totals."""
    seasons = season_totals.touched_seasons(spark, wh, file_date)
    rows = _ranked(season_totals.totals_of(spark, wh, seasons, keys), table)
    season_totals.replace_seasons(spark, rows, wh.table(table), seasons)


def calculated_rows(
    results: DataFrame, drivers: DataFrame, constructors: DataFrame, races: DataFrame, file_date: str,
    max_position: int = 10,
) -> DataFrame:
    """The drop's top-ten finishes with their era-neutral score; no circuit is needed."""
    finishes = filter_top_finishers(filter_batch(results, file_date), max_position)
    joined = (
        finishes.select("race_id", "driver_id", "constructor_id", "position", "points")
        .join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id")
        .join(constructors.select("constructor_id", F.col("name").alias("team_name")), "constructor_id")
        .join(races.select("race_id", "race_year"), "race_id")
    )
    return joined.select(
        "race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
        truncate_to_int("points").alias("points"),
        position_score("position", max_position).alias("calculated_points"),
    )


def refresh_calculated_race_results(
    spark: SparkSession, wh: Warehouse, file_date: str, clock: Column | None = None,
    scope: list[tuple] | None = None,
) -> None:
    """Merges the drop's scored finishes; ``scope`` as for :func:`refresh_race_results`."""
    rows = calculated_rows(
        wh.read(spark, "results", scope), wh.read(spark, "drivers"), wh.read(spark, "constructors"),
        wh.read(spark, "races"), file_date,
    ).withColumn(fd.RACE_BUCKET, race_bucket("race_id", wh.race_bucket_width))
    report = upsert_selected_columns(
        spark, wh.table("calculated_race_results"), rows, CALCULATED_KEY,
        update_columns=("position", "points", "calculated_points"), clock=clock,
    )
    refresh_summary(spark, wh, "finish_totals", "calculated_race_results", report.partitions)


# Each refresher takes (spark, warehouse, drop, clock, scope); scope is the list of results
# partitions the drop's results load rewrote, or None to read every partition.
REFRESHERS = {
    "race_results": lambda spark, wh, d, clock, scope: refresh_race_results(spark, wh, d, clock, scope),
    "driver_standings": lambda spark, wh, d, clock, scope: refresh_standings(
        spark, wh, "driver_standings", DRIVER_GROUP, d
    ),
    "constructor_standings": lambda spark, wh, d, clock, scope: refresh_standings(
        spark, wh, "constructor_standings", TEAM_GROUP, d
    ),
    "calculated_race_results": lambda spark, wh, d, clock, scope: refresh_calculated_race_results(
        spark, wh, d, clock, scope
    ),
}
