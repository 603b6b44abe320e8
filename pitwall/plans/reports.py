"""Reports over the presentation and processed tables: champions, careers, winners, qualifying."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.relational import conditional_count
from pitwall.operators.rows import dedup_by_key


def season_champions(driver_standings: DataFrame) -> DataFrame:
    """The standings rows ranked first in each season; tied leaders all appear."""
    return driver_standings.where(F.col("rank") == 1).select(
        "race_year", "driver_name", "driver_nationality", "team", "total_points", "wins"
    )


def _career(race_results: DataFrame, key: str) -> DataFrame:
    return race_results.groupBy(key).agg(
        F.count(F.lit(1)).alias("starts"),
        conditional_count(F.col("position") == 1).cast("bigint").alias("wins"),
        F.sum("points").cast("double").alias("total_points"),
        F.countDistinct("race_year").alias("seasons"),
    )


def driver_career_totals(race_results: DataFrame) -> DataFrame:
    """Starts, wins, points and seasons per driver id (namesakes stay apart)."""
    return _career(race_results, "driver_id")


def constructor_career_totals(race_results: DataFrame) -> DataFrame:
    """Starts, wins, points and seasons per team name."""
    return _career(race_results, "team")


def race_winners(race_results: DataFrame) -> DataFrame:
    """Every stored first place, with driver, team, season and circuit."""
    return race_results.where(F.col("position") == 1).select(
        "race_id", "race_year", "race_name", "circuit_location", "driver_id", "driver_name", "team", "points"
    )


def season_team_changes(race_results: DataFrame) -> DataFrame:
    """Driver-seasons spent with two or more teams (by name), with team and race counts."""
    groups = race_results.groupBy("race_year", "driver_id").agg(
        F.countDistinct("team").alias("teams"), F.count(F.lit(1)).alias("races")
    )
    return groups.where(F.col("teams") >= 2)


def qualifying_vs_finish(qualifying: DataFrame, race_results: DataFrame) -> DataFrame:
    """Qualifying place against start slot and finish for each stored result.

    Several qualifying rows for one race and driver: the lowest qualifying id counts.
    """
    first = dedup_by_key(
        qualifying.select("qualify_id", "race_id", "driver_id", "position"),
        ["race_id", "driver_id"],
        ["qualify_id", "position"],
    ).select("race_id", "driver_id", F.col("position").alias("qualifying_position"))
    joined = race_results.select("race_id", "driver_id", "grid", "position").join(first, ["race_id", "driver_id"])
    return joined.select(
        "race_id", "driver_id", "qualifying_position", "grid", "position",
        (F.col("qualifying_position") - F.col("position")).cast("int").alias("positions_gained"),
    )


def pole_positions_by_season(qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """Poles (first in qualifying) per driver id and season; races not stored are left out."""
    poles = qualifying.where(F.col("position") == 1).select("race_id", "driver_id").distinct()
    seasons = poles.join(races.select("race_id", "race_year"), "race_id")
    return seasons.groupBy("race_year", "driver_id").agg(F.count(F.lit(1)).alias("poles"))


def points_progression(race_results: DataFrame, races: DataFrame) -> DataFrame:
    """Running championship points of each driver through each season, race by race.

    Races are ordered by round, then race id (several races can share a
    round). A race whose id is not in the calendar is left out. The running
    total ignores null points. The window holds one driver-season, which
    stays small.
    """
    rounds = races.select("race_id", "round")
    rows = race_results.select("race_year", "race_id", "driver_id", "driver_name", "points").join(rounds, "race_id")
    running = Window.partitionBy("race_year", "driver_id").orderBy("round", "race_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return rows.select(
        "race_year", "round", "race_id", "driver_id", "driver_name", "points",
        F.coalesce(F.sum("points").over(running), F.lit(0.0)).cast("double").alias("cumulative_points"),
    )


def teammate_battles(race_results: DataFrame) -> DataFrame:
    """Per season, team and driver: races shared with a classified team-mate, and how often the driver led the team.

    A team's best place in each race comes from an aggregate per race and
    team joined back, so no pairs of team-mates are formed and a large group
    is combined map-side.
    """
    classified = race_results.where(F.col("position").isNotNull()).select(
        "race_year", "race_id", "team", "driver_id", "position"
    )
    per_team = classified.groupBy("race_id", "team").agg(
        F.min("position").alias("best"), F.count(F.lit(1)).alias("classified")
    )
    shared = classified.join(per_team, ["race_id", "team"]).where(F.col("classified") >= 2)
    return shared.groupBy("race_year", "team", "driver_id").agg(
        F.count(F.lit(1)).alias("races"),
        conditional_count(F.col("position") == F.col("best")).cast("bigint").alias("led_team"),
    )
