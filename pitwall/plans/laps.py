"""Lap-time and pit-stop analysis over the stored fact tables.

Lap times are the largest table and one driver holds about a tenth of the
rows, so every grouping here keys on the race (plus driver and lap), which
spreads that driver over all races, and aggregates combine map-side before
the shuffle. Quantiles and distinct counts use mergeable sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.relational import rank_within

# Sketch accuracy of the quantiles: rank error about 1 / 10,000 of the rows.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def lap_time_summary(lap_times: DataFrame) -> DataFrame:
    """Laps timed, total, mean and best lap per race and driver; repeated laps count once."""
    laps = lap_times.groupBy("race_id", "driver_id", "lap").agg(F.min("milliseconds").alias("ms"))
    out = laps.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.sum("ms").cast("bigint").alias("total_ms"),
        F.min("ms").cast("int").alias("best_ms"),
    )
    return out.select(
        "race_id", "driver_id", "laps", "total_ms",
        (F.col("total_ms") / F.col("laps")).cast("double").alias("mean_ms"), "best_ms",
    )


def fastest_laps(lap_times: DataFrame) -> DataFrame:
    """The fastest lap of every race; drivers tied on the time all appear, repeats once.

    The per-race minimum is an aggregate (combined map-side, one row per race)
    joined back on race and time, so no task has to hold a whole race.
    """
    timed = lap_times.where(F.col("milliseconds").isNotNull()).select(
        "race_id", "driver_id", "lap", "milliseconds", "time"
    )
    best = timed.groupBy("race_id").agg(F.min("milliseconds").alias("milliseconds"))
    winners = timed.join(best, ["race_id", "milliseconds"])
    return winners.groupBy("race_id", "driver_id", "lap").agg(
        F.min("milliseconds").alias("milliseconds"), F.min("time").alias("time")
    )


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Stops, total stop time and longest stop per race and driver; repeated stops count once."""
    stops = pit_stops.groupBy("race_id", "driver_id", "stop").agg(F.max("milliseconds").alias("ms"))
    return stops.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum("ms").cast("bigint").alias("total_ms"),
        F.max("ms").cast("int").alias("longest_ms"),
    )


def team_pit_stop_ranking(pit_stops: DataFrame, race_results: DataFrame) -> DataFrame:
    """Teams ranked within each season by mean pit-stop time, fastest first."""
    stops = (
        pit_stops.where(F.col("milliseconds").isNotNull())
        .groupBy("race_id", "driver_id", "stop")
        .agg(F.max("milliseconds").alias("ms"))
    )
    teams = race_results.select("race_id", "driver_id", "race_year", "team")
    per_team = stops.join(teams, ["race_id", "driver_id"]).groupBy("race_year", "team").agg(
        F.count(F.lit(1)).alias("stops"), F.avg("ms").cast("double").alias("mean_ms")
    )
    return rank_within(per_team, ["race_year"], [F.col("mean_ms").asc()], "rank")


def lap_times_enriched(lap_times: DataFrame, race_results: DataFrame) -> DataFrame:
    """Every stored lap with its season, driver name and team.

    The join keys on race and driver, so the driver holding a tenth of the laps
    is spread over every race instead of landing in one task.
    """
    info = race_results.select("race_id", "driver_id", "race_year", "driver_name", "team")
    laps = lap_times.select("race_id", "driver_id", "lap", "milliseconds")
    return laps.join(info, ["race_id", "driver_id"]).select(
        "race_id", "driver_id", "lap", "milliseconds", "race_year", "driver_name", "team"
    )


def approx_lap_time_quantiles(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile lap time per circuit, exact lap count."""
    laps = lap_times.where(F.col("milliseconds").isNotNull()).select("race_id", "milliseconds")
    located = laps.join(races.select("race_id", "circuit_id"), "race_id")
    q = located.groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.percentile_approx("milliseconds", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
    )
    return q.select(
        "circuit_id", "laps", F.col("q")[0].cast("int").alias("p50_ms"), F.col("q")[1].cast("int").alias("p90_ms")
    )


def approx_distinct_drivers_by_season(results: DataFrame, races: DataFrame) -> DataFrame:
    """Approximate number of distinct drivers with a result in each season."""
    seasons = results.select("race_id", "driver_id").join(races.select("race_id", "race_year"), "race_id")
    return seasons.groupBy("race_year").agg(
        F.approx_count_distinct("driver_id", DISTINCT_RSD).cast("bigint").alias("drivers")
    )


def _laps_with_stops(laps: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Timed laps, repeated ones once, with the driver's median time in the race and whether there was a stop."""
    timed = laps.where(F.col("milliseconds").isNotNull()).groupBy("race_id", "driver_id", "lap").agg(
        F.min("milliseconds").alias("milliseconds")
    )
    stops = pit_stops.select("race_id", "driver_id", "lap").distinct().withColumn("stopped", F.lit(True))
    median = timed.groupBy("race_id", "driver_id").agg(F.median("milliseconds").alias("median_ms"))
    return timed.join(stops, ["race_id", "driver_id", "lap"], "left").join(median, ["race_id", "driver_id"])


def lap_time_consistency(laps: DataFrame, pit_stops: DataFrame, slowest: float = 1.1) -> DataFrame:
    """Per race and driver, how much the lap times of undisturbed laps vary.

    Laps with a pit stop are left out, as are laps slower than ``slowest``
    times the driver's median, such as those behind a safety car.
    """
    free = _laps_with_stops(laps, pit_stops).where(
        F.col("stopped").isNull() & (F.col("milliseconds") <= slowest * F.col("median_ms"))
    )
    return free.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.avg("milliseconds").alias("mean_ms"),
        F.stddev_pop("milliseconds").alias("spread_ms"),
    )


def pit_stop_lap_loss(laps: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Per race and driver, the time that laps with a pit stop took beyond the driver's median lap."""
    stopped = _laps_with_stops(laps, pit_stops).where("stopped")
    return stopped.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stop_laps"), F.sum(F.col("milliseconds") - F.col("median_ms")).alias("lost_ms")
    )
