"""Who dominated: all-time leaderboards and season trends over scored finishes.

All take totals of the scored finishes per season, driver and team, as
``bucket_sums.finish_totals`` gives them and the warehouse stores them:
``total_races`` counts top-ten finishes, not starts, and points are the
era-neutral ``calculated_points``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.relational import (
    count_sum_avg,
    having_min_count,
    rank_global,
    semi_join,
    sort_descending,
    sort_multi_key,
    top_k_with_ties,
)

DRIVER_MINIMUM = 50
TEAM_MINIMUM = 100


def _leaderboard(totals: DataFrame, entity: str, minimum: int) -> DataFrame:
    groups = count_sum_avg(totals, [entity], "points", count="finishes")
    return having_min_count(groups, "total_races", minimum)


def dominant_drivers(totals: DataFrame, minimum: int = DRIVER_MINIMUM) -> DataFrame:
    """Drivers (by name) with at least ``minimum`` scored finishes, best mean first."""
    return sort_descending(_leaderboard(totals, "driver_name", minimum), "avg_points")


def dominant_teams(totals: DataFrame, minimum: int = TEAM_MINIMUM) -> DataFrame:
    """Teams (by name) with at least ``minimum`` scored finishes, best mean first."""
    return sort_descending(_leaderboard(totals, "team_name", minimum), "avg_points")


def _ranked(totals: DataFrame, entity: str, minimum: int, rank_name: str) -> DataFrame:
    # The leaderboard holds one row per entity, so the single-partition rank stays small.
    board = _leaderboard(totals, entity, minimum)
    return sort_descending(rank_global(board, [F.col("avg_points").desc()], rank_name), "avg_points")


def dominant_drivers_ranked(totals: DataFrame, minimum: int = DRIVER_MINIMUM) -> DataFrame:
    """The driver leaderboard with a shared-tie rank by unrounded mean."""
    return _ranked(totals, "driver_name", minimum, "driver_rank")


def dominant_teams_ranked(totals: DataFrame, minimum: int = TEAM_MINIMUM) -> DataFrame:
    """The team leaderboard with a shared-tie rank by unrounded mean."""
    return _ranked(totals, "team_name", minimum, "team_rank")


def _by_season(totals: DataFrame, ranked: DataFrame, entity: str, rank_name: str, k: int) -> DataFrame:
    leaders = top_k_with_ties(ranked, rank_name, k).select(entity).where(F.col(entity).isNotNull())
    rows = semi_join(totals, leaders, entity)
    figures = count_sum_avg(rows, ["race_year", entity], "points", count="finishes")
    return sort_multi_key(figures, [F.col("race_year").asc(), F.col("avg_points").desc()]).select(
        "race_year", entity, "total_races", "total_points", "avg_points"
    )


def top_drivers_by_season(totals: DataFrame, k: int = 10, minimum: int = DRIVER_MINIMUM) -> DataFrame:
    """Season figures of the all-time top ``k`` drivers (more when tied), no per-season minimum."""
    return _by_season(totals, dominant_drivers_ranked(totals, minimum), "driver_name", "driver_rank", k)


def top_teams_by_season(totals: DataFrame, k: int = 5, minimum: int = TEAM_MINIMUM) -> DataFrame:
    """Season figures of the all-time top ``k`` teams (more when tied), no per-season minimum."""
    return _by_season(totals, dominant_teams_ranked(totals, minimum), "team_name", "team_rank", k)
