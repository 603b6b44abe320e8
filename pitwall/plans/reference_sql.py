"""Reference SQL (DuckDB dialect) for the queries, over the landed feed tables.

Each statement reads the feed tables as views under their own names
(``circuits`` ... ``lap_times``, all drops with ``file_date``) and states the
query's final answer directly: the per-drop upserts are unrolled over the
three drops, including the rule that a drop whose batch repeats a stored
merge key fails and changes nothing. Tests compare the Spark jobs with them.
Queries whose output carries load times have no statement here.
"""

from __future__ import annotations

DROP_COUNT = 3


def _merge_chain(name: str, batch: str, keys: tuple[str, ...], drops: int = DROP_COUNT) -> str:
    """CTEs ``{name}1`` .. ``{name}N``: the stored table after each drop's keyed upsert.

    ``batch`` has the feed's columns plus ``n``, the drop's position in date
    order. ``{name}_fail{i}`` holds whether drop ``i``'s load failed.
    """
    kl = ", ".join(keys)
    match = " AND ".join(f"b.{k} = t.{k}" for k in keys)
    filled = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    ctes = [f"{name}1 AS (SELECT * FROM {batch} WHERE n = 1)"]
    for i in range(2, drops + 1):
        prev = f"{name}{i - 1}"
        fail = f"(SELECT f FROM {name}_fail{i})"
        ctes.append(
            f"{name}_fail{i} AS (SELECT count(*) > 0 AS f FROM "
            f"(SELECT {kl} FROM {batch} WHERE n = {i} AND {filled} GROUP BY {kl} HAVING count(*) > 1) b "
            f"JOIN {prev} t ON {match})"
        )
        ctes.append(
            f"{name}{i} AS (\n"
            f"  SELECT t.* FROM {prev} t WHERE {fail} OR NOT EXISTS (SELECT 1 FROM {batch} b WHERE b.n = {i} AND {match})\n"
            f"  UNION ALL\n"
            f"  SELECT b.* FROM {prev} t JOIN {batch} b ON b.n = {i} AND {match} WHERE NOT {fail}\n"
            f"  UNION ALL\n"
            f"  SELECT b.* FROM {batch} b WHERE b.n = {i} AND NOT {fail}\n"
            f"    AND NOT EXISTS (SELECT 1 FROM {prev} t WHERE {match}))"
        )
    return ",\n".join(ctes)


DROPS = "drops AS (SELECT file_date, row_number() OVER (ORDER BY file_date) AS n FROM (SELECT DISTINCT file_date FROM races))"
LAST_DROP = "(SELECT max(file_date) FROM races)"

# Stored results: each drop deduplicated (lowest resultId per race and driver), then upserted.
RESULTS_STATE = ",\n".join(
    [
        DROPS,
        "res_batch AS MATERIALIZED (SELECT * EXCLUDE (rn) FROM (SELECT r.*, d.n, row_number() OVER "
        "(PARTITION BY r.file_date, r.raceId, r.driverId ORDER BY r.resultId) AS rn "
        "FROM results r JOIN drops d USING (file_date)) WHERE rn = 1)",
        _merge_chain("res", "res_batch", ("resultId", "raceId")),
        "res_loaded AS (SELECT * FROM res_batch WHERE "
        + " OR ".join(["n = 1"] + [f"(n = {i} AND NOT (SELECT f FROM res_fail{i}))" for i in range(2, DROP_COUNT + 1)])
        + ")",
    ]
)

LAP_TIMES_STATE = _merge_chain(
    "lt", "(SELECT l.*, d.n FROM lap_times l JOIN drops d USING (file_date))", ("driverId", "raceId", "lap")
)
PIT_STOPS_STATE = _merge_chain(
    "ps", "(SELECT p.*, d.n FROM pit_stops p JOIN drops d USING (file_date))", ("driverId", "raceId", "stop")
)
QUALIFYING_STATE = _merge_chain(
    "q", "(SELECT q.*, d.n FROM qualifying q JOIN drops d USING (file_date))", ("qualifyId",)
)

# race_results after every drop: each drop's loaded results joined to that drop's dimensions;
# a key's row comes from the last drop that carried it.
RACE_RESULTS_STATE = RESULTS_STATE + """,
rr_batch AS (
  SELECT k.n, k.raceId AS race_id, r.year AS race_year, r.name AS race_name, c.location AS circuit_location,
         k.driverId AS driver_id, dr.name.forename || ' ' || dr.name.surname AS driver_name,
         dr.number AS driver_number, dr.nationality AS driver_nationality, co.name AS team, k.grid,
         k.fastestLap AS fastest_lap, k.time AS race_time, k.points, k.position, k.file_date
  FROM res_loaded k
  JOIN races r ON r.raceId = k.raceId AND r.file_date = k.file_date
  JOIN circuits c ON c.circuitId = r.circuitId AND c.file_date = k.file_date
  JOIN drivers dr ON dr.driverId = k.driverId AND dr.file_date = k.file_date
  JOIN constructors co ON co.constructorId = k.constructorId AND co.file_date = k.file_date
),
rr AS (SELECT * FROM rr_batch QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY n DESC) = 1)"""

# calculated_race_results after every drop: names and season from the first drop that scored the
# finish, position and points from the last; rows are never removed.
_CALC_CTES = """calc_batch AS (
  SELECT k.n, r.year AS race_year, co.name AS team_name, k.driverId AS driver_id,
         dr.name.forename || ' ' || dr.name.surname AS driver_name, k.raceId AS race_id, k.position,
         CAST(trunc(k.points) AS INTEGER) AS points, CAST(11 - k.position AS INTEGER) AS calculated_points
  FROM res_loaded k
  JOIN drivers dr ON dr.driverId = k.driverId AND dr.file_date = k.file_date
  JOIN constructors co ON co.constructorId = k.constructorId AND co.file_date = k.file_date
  JOIN races r ON r.raceId = k.raceId AND r.file_date = k.file_date
  WHERE k.position <= 10
),
calc_first AS (SELECT * FROM calc_batch QUALIFY row_number() OVER (PARTITION BY driver_id, race_id ORDER BY n) = 1),
calc_last AS (SELECT * FROM calc_batch QUALIFY row_number() OVER (PARTITION BY driver_id, race_id ORDER BY n DESC) = 1),
calc AS (
  SELECT f.race_year, f.team_name, f.driver_id, f.driver_name, f.race_id, l.position, l.points, l.calculated_points
  FROM calc_first f JOIN calc_last l USING (driver_id, race_id)
)"""
CALCULATED_STATE = RESULTS_STATE + ",\n" + _CALC_CTES
WAREHOUSE_STATE = RACE_RESULTS_STATE + ",\n" + _CALC_CTES


def _leaderboard(entity: str, minimum: int) -> str:
    return (
        f"SELECT {entity}, CAST(count(*) AS BIGINT) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points, "
        f"CAST(sum(calculated_points) AS DOUBLE) / count(*) AS avg_points FROM calc GROUP BY {entity} "
        f"HAVING count(*) >= {minimum}"
    )


def _ranked(entity: str, minimum: int, rank_name: str) -> str:
    return (
        f"SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS {rank_name} "
        f"FROM ({_leaderboard(entity, minimum)})"
    )


def _by_season(entity: str, minimum: int, rank_name: str, k: int) -> str:
    return (
        f"WITH {CALCULATED_STATE},\nleaders AS (SELECT {entity} FROM ({_ranked(entity, minimum, rank_name)}) "
        f"WHERE {rank_name} <= {k} AND {entity} IS NOT NULL)\n"
        f"SELECT race_year, {entity}, CAST(count(*) AS BIGINT) AS total_races, "
        f"CAST(sum(calculated_points) AS BIGINT) AS total_points, "
        f"CAST(sum(calculated_points) AS DOUBLE) / count(*) AS avg_points "
        f"FROM calc WHERE {entity} IN (SELECT {entity} FROM leaders) GROUP BY race_year, {entity} "
        f"ORDER BY race_year, avg_points DESC"
    )


DOMINANT_DRIVERS_SQL = f"WITH {CALCULATED_STATE}\n{_leaderboard('driver_name', 50)} ORDER BY avg_points DESC"
DOMINANT_TEAMS_SQL = f"WITH {CALCULATED_STATE}\n{_leaderboard('team_name', 100)} ORDER BY avg_points DESC"
DOMINANT_DRIVERS_RANKED_SQL = f"WITH {CALCULATED_STATE}\n{_ranked('driver_name', 50, 'driver_rank')} ORDER BY avg_points DESC"
DOMINANT_TEAMS_RANKED_SQL = f"WITH {CALCULATED_STATE}\n{_ranked('team_name', 100, 'team_rank')} ORDER BY avg_points DESC"
TOP10_DRIVERS_BY_SEASON_SQL = _by_season("driver_name", 50, "driver_rank", 10)
TOP5_TEAMS_BY_SEASON_SQL = _by_season("team_name", 100, "team_rank", 5)
TOP10_TEAMS_BY_SEASON_SQL = _by_season("team_name", 100, "team_rank", 10)

_DRIVER_STANDINGS = """
  SELECT race_year, driver_name, driver_nationality, team, CAST(sum(points) AS DOUBLE) AS total_points,
         CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins,
         CAST(rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST,
                           count(*) FILTER (WHERE position = 1) DESC) AS INTEGER) AS rank
  FROM rr GROUP BY race_year, driver_name, driver_nationality, team"""

_CONSTRUCTOR_STANDINGS = """
  SELECT race_year, team, CAST(sum(points) AS DOUBLE) AS total_points,
         CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins,
         CAST(rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST,
                           count(*) FILTER (WHERE position = 1) DESC) AS INTEGER) AS rank
  FROM rr GROUP BY race_year, team"""

DRIVER_STANDINGS_SQL = f"WITH {RACE_RESULTS_STATE}\n{_DRIVER_STANDINGS}"
CONSTRUCTOR_STANDINGS_SQL = f"WITH {RACE_RESULTS_STATE}\n{_CONSTRUCTOR_STANDINGS}"
SEASON_CHAMPIONS_SQL = (
    f"WITH {RACE_RESULTS_STATE},\nds AS ({_DRIVER_STANDINGS})\n"
    "SELECT race_year, driver_name, driver_nationality, team, total_points, wins FROM ds WHERE rank = 1"
)


def _career(key: str) -> str:
    return (
        f"WITH {RACE_RESULTS_STATE}\nSELECT {key}, CAST(count(*) AS BIGINT) AS starts, "
        "CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins, CAST(sum(points) AS DOUBLE) AS total_points, "
        f"CAST(count(DISTINCT race_year) AS BIGINT) AS seasons FROM rr GROUP BY {key}"
    )


DRIVER_CAREER_TOTALS_SQL = _career("driver_id")
CONSTRUCTOR_CAREER_TOTALS_SQL = _career("team")
RACE_WINNERS_SQL = (
    f"WITH {RACE_RESULTS_STATE}\nSELECT race_id, race_year, race_name, circuit_location, driver_id, driver_name, "
    "team, points FROM rr WHERE position = 1"
)
SEASON_TEAM_CHANGES_SQL = (
    f"WITH {RACE_RESULTS_STATE}\nSELECT race_year, driver_id, CAST(count(DISTINCT team) AS BIGINT) AS teams, "
    "CAST(count(*) AS BIGINT) AS races FROM rr GROUP BY race_year, driver_id HAVING count(DISTINCT team) >= 2"
)

LAP_TIME_SUMMARY_SQL = f"""WITH {DROPS},
{LAP_TIMES_STATE}
SELECT raceId AS race_id, driverId AS driver_id, CAST(count(*) AS BIGINT) AS laps,
       CAST(sum(ms) AS BIGINT) AS total_ms, CAST(sum(ms) AS DOUBLE) / count(*) AS mean_ms,
       CAST(min(ms) AS INTEGER) AS best_ms
FROM (SELECT raceId, driverId, lap, min(milliseconds) AS ms FROM lt{DROP_COUNT} GROUP BY raceId, driverId, lap)
GROUP BY raceId, driverId"""

FASTEST_LAPS_SQL = f"""WITH {DROPS},
{LAP_TIMES_STATE},
best AS (SELECT raceId, min(milliseconds) AS ms FROM lt{DROP_COUNT} GROUP BY raceId)
SELECT l.raceId AS race_id, l.driverId AS driver_id, l.lap, CAST(min(l.milliseconds) AS INTEGER) AS milliseconds,
       min(l.time) AS time
FROM lt{DROP_COUNT} l JOIN best b ON l.raceId = b.raceId AND l.milliseconds = b.ms
GROUP BY l.raceId, l.driverId, l.lap"""

PIT_STOP_SUMMARY_SQL = f"""WITH {DROPS},
{PIT_STOPS_STATE}
SELECT raceId AS race_id, driverId AS driver_id, CAST(count(*) AS BIGINT) AS stops,
       CAST(sum(ms) AS BIGINT) AS total_ms, CAST(max(ms) AS INTEGER) AS longest_ms
FROM (SELECT raceId, driverId, stop, max(milliseconds) AS ms FROM ps{DROP_COUNT} GROUP BY raceId, driverId, stop)
GROUP BY raceId, driverId"""

TEAM_PIT_STOP_RANKING_SQL = f"""WITH {RACE_RESULTS_STATE},
{PIT_STOPS_STATE},
stops AS (SELECT raceId, driverId, stop, max(milliseconds) AS ms FROM ps{DROP_COUNT}
          WHERE milliseconds IS NOT NULL GROUP BY raceId, driverId, stop),
per_team AS (SELECT rr.race_year, rr.team, CAST(count(*) AS BIGINT) AS stops, avg(s.ms) AS mean_ms
             FROM stops s JOIN rr ON rr.race_id = s.raceId AND rr.driver_id = s.driverId
             GROUP BY rr.race_year, rr.team)
SELECT race_year, team, stops, mean_ms,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY mean_ms) AS INTEGER) AS rank FROM per_team"""

QUALIFYING_VS_FINISH_SQL = f"""WITH {RACE_RESULTS_STATE},
{QUALIFYING_STATE},
first_q AS (SELECT * FROM q{DROP_COUNT}
            QUALIFY row_number() OVER (PARTITION BY raceId, driverId ORDER BY qualifyId, position) = 1)
SELECT rr.race_id, rr.driver_id, q.position AS qualifying_position, rr.grid, rr.position,
       CAST(q.position - rr.position AS INTEGER) AS positions_gained
FROM rr JOIN first_q q ON q.raceId = rr.race_id AND q.driverId = rr.driver_id"""

POLE_POSITIONS_BY_SEASON_SQL = f"""WITH {DROPS},
{QUALIFYING_STATE},
poles AS (SELECT DISTINCT raceId, driverId FROM q{DROP_COUNT} WHERE position = 1)
SELECT r.year AS race_year, p.driverId AS driver_id, CAST(count(*) AS BIGINT) AS poles
FROM poles p JOIN races r ON r.raceId = p.raceId AND r.file_date = {LAST_DROP}
GROUP BY r.year, p.driverId"""

LAP_TIMES_ENRICHED_SQL = f"""WITH {RACE_RESULTS_STATE},
{LAP_TIMES_STATE}
SELECT l.raceId AS race_id, l.driverId AS driver_id, l.lap, l.milliseconds, rr.race_year, rr.driver_name, rr.team
FROM lt{DROP_COUNT} l JOIN rr ON rr.race_id = l.raceId AND rr.driver_id = l.driverId"""

_COUNTS = f"""WITH {RACE_RESULTS_STATE},
{LAP_TIMES_STATE},
{PIT_STOPS_STATE},
{QUALIFYING_STATE}
SELECT 'circuits' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM circuits WHERE file_date = {LAST_DROP}
UNION ALL SELECT 'races', count(*) FROM races WHERE file_date = {LAST_DROP}
UNION ALL SELECT 'constructors', count(*) FROM constructors WHERE file_date = {LAST_DROP}
UNION ALL SELECT 'drivers', count(*) FROM drivers WHERE file_date = {LAST_DROP}
UNION ALL SELECT 'results', count(*) FROM res{DROP_COUNT}
UNION ALL SELECT 'pit_stops', count(*) FROM ps{DROP_COUNT}
UNION ALL SELECT 'lap_times', count(*) FROM lt{DROP_COUNT}
UNION ALL SELECT 'qualifying', count(*) FROM q{DROP_COUNT}"""

INGEST_DROP_SQL = _COUNTS

LOAD_ALL_DROPS_SQL = f"""WITH {WAREHOUSE_STATE},
{LAP_TIMES_STATE},
{PIT_STOPS_STATE},
{QUALIFYING_STATE}
SELECT 'circuits' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM circuits WHERE file_date = {LAST_DROP}
UNION ALL SELECT 'races', count(*) FROM races WHERE file_date = {LAST_DROP}
UNION ALL SELECT 'constructors', count(*) FROM constructors WHERE file_date = {LAST_DROP}
UNION ALL SELECT 'drivers', count(*) FROM drivers WHERE file_date = {LAST_DROP}
UNION ALL SELECT 'results', count(*) FROM res{DROP_COUNT}
UNION ALL SELECT 'pit_stops', count(*) FROM ps{DROP_COUNT}
UNION ALL SELECT 'lap_times', count(*) FROM lt{DROP_COUNT}
UNION ALL SELECT 'qualifying', count(*) FROM q{DROP_COUNT}
UNION ALL SELECT 'race_results', count(*) FROM rr
UNION ALL SELECT 'driver_standings', count(*) FROM ({_DRIVER_STANDINGS})
UNION ALL SELECT 'constructor_standings', count(*) FROM ({_CONSTRUCTOR_STANDINGS})
UNION ALL SELECT 'calculated_race_results', count(*) FROM calc"""

ORPHAN_REFERENCES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, x.file_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE x.{c} IS NULL OR NOT EXISTS (
         SELECT 1 FROM {rt} y WHERE y.file_date = x.file_date AND y.{rc} = x.{c})) AS BIGINT) AS orphans
FROM {t} x GROUP BY x.file_date"""
    for t, c, rt, rc in (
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
)

DUPLICATE_KEYS_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{",".join(k)}' AS key_name, k.file_date, k.rows, k.repeated_keys,
       CAST(k.rows - d.distinct_rows AS BIGINT) AS exact_repeats
FROM (SELECT file_date, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeated_keys
      FROM (SELECT file_date, {", ".join(k)}, count(*) AS n FROM {t} GROUP BY ALL) GROUP BY file_date) k
JOIN (SELECT file_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {t}) GROUP BY file_date) d USING (file_date)"""
    for t, k in (
        ("results", ("resultId", "raceId")),
        ("results", ("raceId", "driverId")),
        ("pit_stops", ("raceId", "driverId", "stop")),
        ("lap_times", ("raceId", "driverId", "lap")),
        ("qualifying", ("qualifyId",)),
    )
)

PARTITION_COLUMN_LAST_SQL = "SELECT driverId, lap, position, time, milliseconds, file_date, raceId FROM lap_times"

# Live running order: greatest lap per race and driver, that lap's latest drop's row.
STREAM_LIVE_POSITIONS_SQL = """
SELECT raceId AS race_id, driverId AS driver_id, m.lap, m.position, m.milliseconds, m.file_date
FROM (SELECT raceId, driverId, max({'lap': lap, 'file_date': file_date, 'position': position,
                                    'milliseconds': milliseconds}) AS m
      FROM lap_times GROUP BY raceId, driverId)"""


def _feed_rows(table: str, columns: str) -> str:
    return f"SELECT {columns} FROM {table} WHERE file_date = {LAST_DROP}"


SCAN_CSV_HEADER_SQL = _feed_rows("circuits", "circuitId, circuitRef, name, location, country, lat, lng, alt, url")
SCAN_CSV_FOLDER_SQL = _feed_rows("lap_times", "raceId, driverId, lap, position, time, milliseconds")
SCAN_JSON_LINES_SQL = _feed_rows(
    "results",
    "resultId, raceId, driverId, constructorId, number, grid, position, positionText, positionOrder, points, laps, "
    "time, milliseconds, fastestLap, rank, fastestLapTime, fastestLapSpeed, statusId",
)
SCAN_JSON_NESTED_SQL = _feed_rows("drivers", "driverId, driverRef, number, code, name, dob, nationality, url")
SCAN_JSON_MULTILINE_SQL = _feed_rows("pit_stops", "raceId, driverId, stop, lap, time, duration, milliseconds")
SCAN_JSON_MULTILINE_FOLDER_SQL = _feed_rows(
    "qualifying", "qualifyId, raceId, driverId, constructorId, number, position, q1, q2, q3"
)
SCAN_DATED_DROP_SQL = "SELECT * FROM results WHERE file_date = (SELECT DISTINCT file_date FROM races ORDER BY 1 LIMIT 1 OFFSET 1)"

REGISTER_RAW_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t} WHERE file_date = {LAST_DROP}"
    for t in ("circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times", "qualifying")
)

RESET_LAYERS_SQL = (
    "SELECT 'raw' AS layer, CAST(8 AS BIGINT) AS table_count, CAST(sum(row_count) AS BIGINT) AS raw_rows "
    f"FROM ({REGISTER_RAW_TABLES_SQL}) "
    "UNION ALL SELECT 'processed', 0, 0 UNION ALL SELECT 'presentation', 0, 0"
)

# The first drop's raw results as target, the last drop's as batch, one keyed merge.
FIRST_DROP = "(SELECT min(file_date) FROM races)"
UPSERT_ALL_COLUMNS_SQL = f"""WITH up_batch AS (
  SELECT r.*, CASE WHEN r.file_date = {FIRST_DROP} THEN 1 ELSE 2 END AS n FROM results r
  WHERE r.file_date = {FIRST_DROP} OR r.file_date = {LAST_DROP}),
{_merge_chain("up", "up_batch", ("resultId", "raceId"), drops=2)}
SELECT resultId, raceId, driverId, constructorId, number, grid, position, positionText, positionOrder, points, laps,
       time, milliseconds, fastestLap, rank, fastestLapTime, fastestLapSpeed, statusId, file_date FROM up2"""

# Rows of each loaded drop that were not stored before or had other values.
_CHANGED = [
    f"""SELECT b.file_date, b.resultId AS result_id, b.raceId AS race_id,
  CASE WHEN t.resultId IS NULL THEN 'added' ELSE 'changed' END AS change,
  b.driverId AS driver_id, b.constructorId AS constructor_id, b.position, b.points, t.driverId AS old_driver_id,
  t.constructorId AS old_constructor_id, t.position AS old_position, t.points AS old_points
FROM res_loaded b LEFT JOIN {before} t ON t.resultId = b.resultId AND t.raceId = b.raceId
WHERE b.n = {n} AND (t.resultId IS NULL OR (b.driverId, b.constructorId, b.number, b.grid, b.position, b.positionText,
  b.positionOrder, b.points, b.laps, b.time, b.milliseconds, b.fastestLap, b.rank, b.fastestLapTime,
  b.fastestLapSpeed) IS DISTINCT FROM (t.driverId, t.constructorId, t.number, t.grid, t.position, t.positionText,
  t.positionOrder, t.points, t.laps, t.time, t.milliseconds, t.fastestLap, t.rank, t.fastestLapTime,
  t.fastestLapSpeed))"""
    for n, before in ((1, "(SELECT * FROM res1 WHERE false)"), *((n, f"res{n - 1}") for n in range(2, DROP_COUNT + 1)))
]
RESULTS_CHANGE_LOG_SQL = f"WITH {RESULTS_STATE}\n" + "\nUNION ALL\n".join(_CHANGED)

_STALE_COLUMNS = (
    "race_year", "race_name", "race_date", "circuit_location", "driver_name", "driver_number", "driver_nationality",
    "team", "grid", "fastest_lap", "race_time", "points", "position",
)
_RACE_DATE = "try_strptime(r.date || ' ' || r.time, '%Y-%m-%d %H:%M:%S') AS race_date"
STALE_RACE_RESULTS_SQL = f"""WITH {RACE_RESULTS_STATE},
kept AS (SELECT rr.*, {_RACE_DATE} FROM rr JOIN races r ON r.raceId = rr.race_id AND r.file_date = rr.file_date),
built AS (
  SELECT k.raceId AS race_id, k.driverId AS driver_id, r.year AS race_year, r.name AS race_name, {_RACE_DATE},
         c.location AS circuit_location, dr.name.forename || ' ' || dr.name.surname AS driver_name,
         dr.number AS driver_number, dr.nationality AS driver_nationality, co.name AS team, k.grid,
         k.fastestLap AS fastest_lap, k.time AS race_time, k.points, k.position
  FROM res{DROP_COUNT} k
  JOIN races r ON r.raceId = k.raceId AND r.file_date = {LAST_DROP}
  JOIN circuits c ON c.circuitId = r.circuitId AND c.file_date = {LAST_DROP}
  JOIN drivers dr ON dr.driverId = k.driverId AND dr.file_date = {LAST_DROP}
  JOIN constructors co ON co.constructorId = k.constructorId AND co.file_date = {LAST_DROP}
  QUALIFY row_number() OVER (PARTITION BY k.raceId, k.driverId ORDER BY k.file_date DESC) = 1
),
compared AS (
  SELECT coalesce(a.race_id, b.race_id) AS race_id, coalesce(a.driver_id, b.driver_id) AS driver_id,
         CASE WHEN a.race_id IS NULL THEN 'missing' WHEN b.race_id IS NULL THEN 'extra' ELSE 'changed' END AS status,
         concat_ws(',', {", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _STALE_COLUMNS)}) AS f
  FROM kept a FULL JOIN built b ON a.race_id = b.race_id AND a.driver_id = b.driver_id
)
SELECT race_id, driver_id, status, CASE WHEN status = 'changed' THEN f END AS fields FROM compared
WHERE status <> 'changed' OR f <> ''"""

# Runs of consecutive drops with the same name and nationality.
DRIVER_AND_TEAM_HISTORY_SQL = f"""WITH {DROPS},
listed AS (
  SELECT DISTINCT 'driver' AS kind, driverId AS id, name.forename || ' ' || name.surname AS name, nationality, n
  FROM drivers JOIN drops USING (file_date)
  UNION SELECT DISTINCT 'team', constructorId, name, nationality, n FROM constructors JOIN drops USING (file_date)
),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY kind, id, name, nationality ORDER BY n) AS run FROM listed),
versions AS (
  SELECT kind, id, name, nationality, min(n) AS first, max(n) AS last FROM runs GROUP BY kind, id, name, nationality, run
)
SELECT kind, id, name, nationality, a.file_date AS valid_from, b.file_date AS valid_to
FROM versions JOIN drops a ON a.n = first LEFT JOIN drops b ON b.n = last + 1"""

ALL: dict[str, str] = {
}


# Statements for queries whose output also carries load times (ingestion_date,
# created_date, updated_date). They state every other column; tests compare
# the jobs with those columns left out.

_RESULTS_OUT = (
    "resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, number, grid, "
    "position, positionText AS position_text, positionOrder AS position_order, points, laps, time, milliseconds, "
    "fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time, fastestLapSpeed AS fastest_lap_speed, "
    "'' AS data_source, file_date"
)

INGEST_RESULTS_SQL = f"WITH {RESULTS_STATE}\nSELECT {_RESULTS_OUT} FROM res{DROP_COUNT}"

INGEST_PIT_STOPS_SQL = f"""WITH {DROPS},
{PIT_STOPS_STATE}
SELECT raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds, '' AS data_source, file_date
FROM ps{DROP_COUNT}"""

INGEST_LAP_TIMES_SQL = f"""WITH {DROPS},
{LAP_TIMES_STATE}
SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, '' AS data_source, file_date
FROM lt{DROP_COUNT}"""

INGEST_QUALIFYING_SQL = f"""WITH {DROPS},
{QUALIFYING_STATE}
SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, number,
       position, q1, q2, q3, '' AS data_source, file_date
FROM q{DROP_COUNT}"""

INGEST_CIRCUITS_SQL = f"""SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country,
       lat AS latitude, lng AS longitude, alt AS altitude, '' AS data_source, file_date
FROM circuits WHERE file_date = {LAST_DROP}"""

INGEST_RACES_SQL = f"""SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name,
       try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') AS race_timestamp, '' AS data_source, file_date
FROM races WHERE file_date = {LAST_DROP}"""

INGEST_CONSTRUCTORS_SQL = f"""SELECT constructorId AS constructor_id, constructorRef AS constructor_ref, name,
       nationality, '' AS data_source, file_date
FROM constructors WHERE file_date = {LAST_DROP}"""

INGEST_DRIVERS_SQL = f"""SELECT driverId AS driver_id, driverRef AS driver_ref, number, code,
       name.forename || ' ' || name.surname AS name, dob, nationality, '' AS data_source, file_date
FROM drivers WHERE file_date = {LAST_DROP}"""

_RACE_RESULTS_OUT = (
    "rr.race_id, rr.race_year, rr.race_name, "
    "try_strptime(r.date || ' ' || r.time, '%Y-%m-%d %H:%M:%S') AS race_date, rr.circuit_location, rr.driver_id, "
    "rr.driver_name, rr.driver_number, rr.driver_nationality, rr.team, rr.grid, rr.fastest_lap, rr.race_time, "
    "rr.points, rr.position, rr.file_date"
)

RACE_RESULTS_SQL = (
    f"WITH {RACE_RESULTS_STATE}\nSELECT {_RACE_RESULTS_OUT} FROM rr "
    "JOIN races r ON r.raceId = rr.race_id AND r.file_date = rr.file_date"
)

REFRESH_TOUCHED_SEASONS_SQL = (
    f"WITH {RACE_RESULTS_STATE}\nSELECT {_RACE_RESULTS_OUT} FROM rr "
    "JOIN races r ON r.raceId = rr.race_id AND r.file_date = rr.file_date "
    f"WHERE rr.race_year IN (SELECT race_year FROM rr WHERE file_date = {LAST_DROP} AND race_year IS NOT NULL)"
)

CALCULATED_RACE_RESULTS_SQL = (
    f"WITH {CALCULATED_STATE}\nSELECT race_year, team_name, driver_id, driver_name, race_id, position, points, "
    "calculated_points FROM calc"
)

DROP_PARTITIONS_SQL = (
    f"WITH {RESULTS_STATE}\nSELECT {_RESULTS_OUT} FROM res{DROP_COUNT} "
    f"WHERE raceId IS NULL OR raceId NOT IN (SELECT raceId FROM results WHERE file_date = {LAST_DROP} "
    "AND raceId IS NOT NULL)"
)

APPEND_PARTITIONED_SQL = (
    f"WITH {RESULTS_STATE}\nSELECT {_RESULTS_OUT} FROM res2 "
    f"UNION ALL SELECT {_RESULTS_OUT} FROM res_batch WHERE n = 3"
)

# Whole-race reload: each race keeps the rows of the last drop whose batch holds it.
RELOAD_RACE_PARTITIONS_SQL = f"""WITH {RESULTS_STATE},
last_drop AS (SELECT r.raceId, max(d.n) AS n FROM results r JOIN drops d USING (file_date) GROUP BY r.raceId)
SELECT {_RESULTS_OUT} FROM res_batch b
WHERE EXISTS (SELECT 1 FROM last_drop l WHERE l.raceId IS NOT DISTINCT FROM b.raceId AND l.n = b.n)"""

WITHOUT_LOAD_TIMES: dict[str, str] = {
}
