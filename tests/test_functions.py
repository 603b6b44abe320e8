"""Column expressions and small relational operators."""

from pyspark.sql import functions as F

from pitwall.feeds import RACE_BUCKET_WIDTH, RACE_BUCKETS
from pitwall.functions.columns import full_name, parse_race_timestamp, position_score, race_bucket, truncate_to_int
from pitwall.operators.relational import count_sum_avg, having_min_count, rank_within, top_k_with_ties
from pitwall.plans import dominance, reports
from pitwall.plans.laps import lap_time_consistency, pit_stop_lap_loss


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([((" Ada ", "Ames"),), (("Bo", None),)], "name struct<forename:string,surname:string>")
    assert [r.n for r in df.select(full_name("name").alias("n")).collect()] == [" Ada  Ames", None]


def test_race_timestamp_parses_exact_text_only(spark):
    times = ["14:00:00", "\\N", "2pm", "25:61:00", "14:00", "", None]
    df = spark.createDataFrame([("2020-05-01", t) for t in times], "date string, time string")
    out = [r.ts for r in df.select(parse_race_timestamp().alias("ts")).collect()]
    assert str(out[0]) == "2020-05-01 14:00:00"
    assert out[1:] == [None] * 6


def test_score_and_truncation(spark):
    df = spark.createDataFrame([(1, 12.5), (10, -0.5), (None, None)], "position int, points float")
    rows = df.select(position_score().alias("s"), truncate_to_int("points").alias("p")).collect()
    assert [(r.s, r.p) for r in rows] == [(10, 12), (1, 0), (None, None)]


def test_partitions_stay_few_however_many_races_there_are(spark):
    def buckets(last, step=1):
        races = spark.range(0, last, step).withColumnRenamed("id", "race_id")
        return races.select(race_bucket("race_id", RACE_BUCKET_WIDTH)).distinct().count()

    assert buckets(RACE_BUCKET_WIDTH) == 1
    assert buckets(230_000) <= 15
    assert buckets(10**12, 10**8 + 7) <= RACE_BUCKETS


def test_minimum_is_inclusive(spark):
    df = spark.createDataFrame([("a", 1)] * 50 + [("b", 1)] * 49, "name string, v int")
    groups = having_min_count(count_sum_avg(df, ["name"], "v"), "total_races", 50)
    assert [r.name for r in groups.collect()] == ["a"]


def test_more_wins_rank_first_and_ties_skip(spark):
    df = spark.createDataFrame(
        [(2020, "a", 10.0, 1), (2020, "b", 10.0, 2), (2020, "c", 10.0, 2), (2020, "d", 5.0, 0), (2020, "e", None, 0)],
        "y int, name string, pts double, wins bigint",
    )
    ranked = rank_within(df, ["y"], [F.col("pts").desc_nulls_last(), F.col("wins").desc()])
    assert sorted((r.name, r["rank"]) for r in ranked.collect()) == [("a", 3), ("b", 1), ("c", 1), ("d", 4), ("e", 5)]


def test_top_k_keeps_ties_at_k(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("c", 2), ("d", 4)], "name string, r int")
    assert sorted(r.name for r in top_k_with_ties(df, "r", 2).collect()) == ["a", "b", "c"]


def test_season_leaders_exclude_null_name(spark):
    rows = [(2020, None, 3, 30), (2020, "a", 2, 18), (2020, "a", 1, 9), (2021, "a", 1, 1)]
    calc = spark.createDataFrame(rows, "race_year int, driver_name string, finishes bigint, points bigint")
    out = dominance.top_drivers_by_season(calc, k=1, minimum=1).collect()
    assert [(r.race_year, r.driver_name, r.total_races) for r in out] == []
    out = dominance.top_drivers_by_season(calc, k=2, minimum=1).collect()
    assert [(r.race_year, r.driver_name, r.total_races, r.total_points) for r in out] == [
        (2020, "a", 3, 27), (2021, "a", 1, 1),
    ]


def test_lap_consistency_and_pit_stop_loss_leave_out_each_other(spark):
    laps = [(1, 7, lap, ms) for lap, ms in enumerate([100, 102, 98, 130, 100, 200], start=1)] + [(1, 8, 1, None)]
    laps += [(1, 7, 4, 130), (1, 7, 6, 200), (1, 7, 6, 200)]  # repeated laps count once
    laps = spark.createDataFrame(laps, "race_id bigint, driver_id bigint, lap int, milliseconds int")
    stops = spark.createDataFrame([(1, 7, 4), (1, 7, 4), (1, 9, 1)], "race_id bigint, driver_id bigint, lap int")
    even = lap_time_consistency(laps, stops).collect()
    assert [(r.driver_id, r.laps, r.mean_ms) for r in even] == [(7, 4, 100.0)]
    assert round(even[0].spread_ms, 6) == round(2**0.5, 6)
    assert [tuple(r) for r in pit_stop_lap_loss(laps, stops).collect()] == [(1, 7, 1, 29.0)]


def _race_results(spark, rows):
    return spark.createDataFrame(
        rows, "race_year int, race_id bigint, team string, driver_id bigint, driver_name string, points float, position int"
    )


def test_points_progression_matches_a_running_sum(spark):
    # Made-up results: two drivers, a shared round, a null points value and an uncalendared race.
    rows = [
        (2020, 1, "Red", 1, "A", 10.0, 1), (2020, 2, "Red", 1, "A", None, None), (2020, 3, "Red", 1, "A", 6.0, 3),
        (2020, 1, "Blue", 2, "B", 8.0, 2), (2020, 3, "Blue", 2, "B", 12.5, 1), (2020, 9, "Blue", 2, "B", 5.0, 4),
        (2021, 4, "Red", 1, "A", 1.0, 9),
    ]
    races = spark.createDataFrame([(1, 1), (2, 2), (3, 2), (4, 1)], "race_id bigint, round int")
    out = reports.points_progression(_race_results(spark, rows), races).collect()
    got = {(r.race_year, r.race_id, r.driver_id): r.cumulative_points for r in out}
    expected = {}
    for year, driver in {(r[0], r[3]) for r in rows}:
        total = 0.0
        order = {1: (1, 1), 2: (2, 2), 3: (2, 3), 4: (1, 4)}
        own = sorted((order[r[1]], r) for r in rows if r[0] == year and r[3] == driver and r[1] in order)
        for _, r in own:
            total += r[5] or 0.0
            expected[(year, r[1], driver)] = total
    assert got == expected


def test_teammate_battles_counts_races_led(spark):
    # Made-up results: a three-car team in one race, a lone classified driver, a retirement.
    rows = [
        (2020, 1, "Red", 1, "A", 10.0, 1), (2020, 1, "Red", 2, "B", 6.0, 3), (2020, 1, "Red", 3, "C", 1.0, 7),
        (2020, 2, "Red", 1, "A", 0.0, 5), (2020, 2, "Red", 2, "B", 10.0, 2),
        (2020, 2, "Blue", 4, "D", 8.0, 1), (2020, 2, "Blue", 5, "E", 0.0, None),
    ]
    out = reports.teammate_battles(_race_results(spark, rows)).collect()
    got = sorted((r.team, r.driver_id, r.races, r.led_team) for r in out)
    assert got == [("Red", 1, 2, 1), ("Red", 2, 2, 1), ("Red", 3, 1, 0)]
