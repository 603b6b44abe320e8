"""Delivered-format readers keep Spark's permissive semantics under declared schemas."""

import json
import os

from pitwall import feeds as fd
from pitwall.sources import files


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_csv_binds_by_position_pads_short_rows_and_nulls_bad_values(spark, scratch):
    # Made-up race rows: a short row, a round that is not a number, a quoted name with a comma and a line break.
    path = _write(
        f"{scratch}/races.csv",
        "id,yr,rnd,cid,title,day,clock,link\n"
        "1,2020,x,5,\"Alpha, Grand\nPrix\",2020-01-01,14:00:00,u\n"
        "2,2021\n"
        "3,2022,4,6,Gamma,2022-02-02,\\N,u,extra\n",
    )
    rows = {r.raceId: r for r in files.read_csv_header(spark, path, fd.RACES.raw_schema).collect()}
    assert len(rows) == 3
    assert rows[1].round is None and rows[1].name == "Alpha, Grand\nPrix" and rows[1].circuitId == 5
    assert rows[2].year == 2021 and rows[2].round is None and rows[2].url is None
    assert rows[3].time == "\\N" and rows[3].url == "u"


def test_csv_folder_reads_all_headerless_parts(spark, scratch):
    _write(f"{scratch}/laps/a.csv", "1,1,1,1,1:30.000,90000\n1,1,2,,1:29.000,89000\n")
    _write(f"{scratch}/laps/b.csv", "2,4,1,3,1:31.000,91000\n")
    rows = files.read_csv_folder(spark, f"{scratch}/laps", fd.LAP_TIMES.raw_schema).collect()
    assert sorted((r.raceId, r.lap, r.position) for r in rows) == [(1, 1, 1), (1, 2, None), (2, 1, 3)]


def test_json_lines_bind_exact_names_and_keep_text(spark, scratch):
    lines = [
        {"resultId": 1, "raceId": 2, "points": 4.5, "fastestLapSpeed": "203.457", "time": "\\N"},
        {"resultid": 9, "raceId": 3, "number": "7", "grid": 4.5},
    ]
    path = _write(f"{scratch}/results.json", "\n".join(json.dumps(x) for x in lines) + "\n{not json\n")
    rows = files.read_json_lines(spark, path, fd.RESULTS.raw_schema).collect()
    assert len(rows) == 3
    first = [r for r in rows if r.resultId == 1][0]
    assert first.points == 4.5 and first.fastestLapSpeed == "203.457" and first.time == "\\N"
    second = [r for r in rows if r.raceId == 3][0]
    assert second.resultId is None and second.number is None and second.grid is None
    assert any(all(v is None for v in r) for r in rows)


def test_nested_json_keeps_null_surname_inside_name(spark, scratch):
    row = {"driverId": 5, "name": {"forename": " Ed ", "surname": None}, "dob": "1980-02-29"}
    path = _write(f"{scratch}/drivers.json", json.dumps(row) + "\n")
    r = files.read_json_nested(spark, path, fd.DRIVERS.raw_schema).collect()[0]
    assert r.name.forename == " Ed " and r.name.surname is None and str(r.dob) == "1980-02-29"


def test_multiline_json_array_file_and_folder(spark, scratch):
    stops = [{"raceId": 1, "driverId": 2, "stop": "1", "lap": 3, "duration": "22.5", "milliseconds": 22500},
             {"raceId": 1, "driverId": 2, "stop": "1", "lap": 3, "duration": "22.5", "milliseconds": 22500}]
    path = _write(f"{scratch}/pit_stops.json", json.dumps(stops, indent=2))
    assert files.read_json_multiline(spark, path, fd.PIT_STOPS.raw_schema).count() == 2
    _write(f"{scratch}/q/a.json", json.dumps([{"qualifyId": 1, "q1": ""}], indent=1))
    _write(f"{scratch}/q/b.json", json.dumps([{"qualifyId": 2, "q1": "1:20.000"}, {"qualifyId": 3}], indent=1))
    rows = files.read_json_multiline_folder(spark, f"{scratch}/q", fd.QUALIFYING.raw_schema).collect()
    assert sorted((r.qualifyId, r.q1) for r in rows) == [(1, ""), (2, "1:20.000"), (3, None)]


def test_dated_drop_reads_only_its_folder(spark, scratch):
    for day, rid in (("2021-03-21", 1), ("2021-03-28", 2)):
        _write(f"{scratch}/raw/{day}/results.json", json.dumps({"resultId": rid, "raceId": 1}) + "\n")
    rows = files.read_dated_drop(spark, f"{scratch}/raw", "2021-03-28", fd.RESULTS).collect()
    assert [(r.resultId, r.file_date) for r in rows] == [(2, "2021-03-28")]
