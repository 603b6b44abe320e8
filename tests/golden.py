"""A small invented warehouse history, written as delivered files.

Every name and number here is made up for the tests. Three drops carry the
same dimensions; the results exercise a win, half points, a retirement and a
team change, a duplicate within a drop, an unknown circuit, an unknown
driver, a new season and later corrections, one of which moves a finish out
of the top ten.
"""

from __future__ import annotations

import csv
import json
import os

DROPS = ("2021-03-21", "2021-03-28", "2021-04-18")

CIRCUITS = [
    (1, "alpha", "Alpha Ring", "Alphaville", "Aland", 10.5, 20.25, 100, "http://example.test/c1"),
    (2, None, "Beta Park ", "BETA", "Bland", -3.0, 4.0, None, "http://example.test/c2"),
]
RACES = [
    (1, 2020, 1, 1, "Alpha GP", "2020-03-01", "14:00:00", "http://example.test/r1"),
    (2, 2020, 2, 2, "Beta GP", "2020-04-01", "\\N", "http://example.test/r2"),
    (3, 2021, 1, 1, "Alpha GP", "2021-03-01", "2pm", "http://example.test/r3"),
    (4, 2020, 3, 99, "Ghost GP", "2020-05-01", "13:30:00", "http://example.test/r4"),
]
CONSTRUCTORS = [
    {"constructorId": 1, "constructorRef": "red", "name": "Red", "nationality": "Aland", "url": "u1"},
    {"constructorId": 2, "constructorRef": "blue", "name": "Blue", "nationality": None, "url": "u2"},
]
DRIVERS = [
    {"driverId": 1, "driverRef": "ames", "number": 7, "code": "AME", "name": {"forename": "Ada", "surname": "Ames"},
     "dob": "1990-01-02", "nationality": "Aland", "url": "d1"},
    {"driverId": 2, "driverRef": "berg", "number": None, "code": None, "name": {"forename": "Bo", "surname": "Berg"},
     "dob": None, "nationality": "Bland", "url": "d2"},
    {"driverId": 3, "driverRef": "cole", "number": 3, "code": "COL", "name": {"forename": "Cy", "surname": "Cole"},
     "dob": "1991-05-06", "nationality": "Aland", "url": "d3"},
    {"driverId": 4, "driverRef": "dunn", "number": 4, "code": "DUN", "name": {"forename": "Di", "surname": "Dunn"},
     "dob": "1992-07-08", "nationality": "Bland", "url": "d4"},
]

# (drop, resultId, raceId, driverId, constructorId, position, points)
RESULTS = [
    (1, 1, 1, 1, 1, 1, 25.0),
    (1, 2, 1, 2, 2, 2, 18.0),
    (1, 3, 1, 3, 1, 10, 1.0),
    (1, 4, 1, 4, 2, 11, 0.0),
    (1, 5, 2, 2, 2, 1, 12.5),
    (1, 6, 2, 1, 1, 4, 5.5),
    (1, 7, 2, 3, 2, None, 0.0),
    (1, 8, 2, 3, 2, 9, 1.0),
    (1, 9, 4, 4, 2, 1, 25.0),
    (1, 10, 1, 99, 1, 3, 15.0),
    (2, 11, 3, 1, 1, 1, 25.0),
    (2, 12, 3, 2, 2, 2, 18.0),
    (3, 11, 3, 1, 1, 2, 18.0),
    (3, 12, 3, 2, 2, 1, 25.0),
    (3, 3, 1, 3, 1, 11, 0.0),
]

# (drop, raceId, driverId, lap, position, time, milliseconds); drop 2 corrects a lap.
LAP_TIMES = [
    (1, 1, 1, 1, 1, "1:30.000", 90000),
    (1, 1, 1, 2, 1, "1:29.000", 89000),
    (1, 1, 2, 1, 2, "1:31.000", 91000),
    (1, 1, 2, 2, 2, "1:29.000", 89000),
    (2, 1, 2, 2, 2, "1:29.500", 89500),
    (2, 3, 1, 1, 1, "1:28.000", 88000),
]

# (drop, raceId, driverId, stop, lap, time, duration, milliseconds)
PIT_STOPS = [
    (1, 1, 1, "1", 10, "14:20:00", "22.100", 22100),
    (1, 1, 2, "1", 12, "14:22:00", "1:02.000", 62000),
    (3, 3, 1, "1", 8, "14:15:00", "\\N", None),
]

# (drop, qualifyId, raceId, driverId, constructorId, number, position, q1, q2, q3); drop 2 moves qualifyId 2.
QUALIFYING = [
    (1, 1, 1, 1, 1, 7, 1, "1:20.000", None, None),
    (1, 2, 1, 2, 2, 8, 2, "", None, None),
    (2, 2, 3, 2, 2, 8, 1, "1:21.000", "1:20.500", "1:20.100"),
]


def _result_row(rid, race, driver, team, position, points):
    return {
        "resultId": rid, "raceId": race, "driverId": driver, "constructorId": team, "number": driver, "grid": rid,
        "position": position, "positionText": str(position) if position else "R", "positionOrder": position or 20,
        "points": points, "laps": 50, "time": "\\N", "milliseconds": None, "fastestLap": None, "rank": None,
        "fastestLapTime": None, "fastestLapSpeed": "201.5", "statusId": 1,
    }


def write_drops(root: str) -> str:
    """Writes the three drops under ``root/<drop>/`` in their delivered formats."""
    for n, drop in enumerate(DROPS, start=1):
        base = os.path.join(root, drop)
        os.makedirs(os.path.join(base, "lap_times"), exist_ok=True)
        os.makedirs(os.path.join(base, "qualifying"), exist_ok=True)
        with open(os.path.join(base, "circuits.csv"), "w", newline="", encoding="utf-8") as f:
            w = csv.writer(f)
            w.writerow(["circuitId", "circuitRef", "name", "location", "country", "lat", "lng", "alt", "url"])
            w.writerows([["" if v is None else v for v in row] for row in CIRCUITS])
        with open(os.path.join(base, "races.csv"), "w", newline="", encoding="utf-8") as f:
            w = csv.writer(f)
            w.writerow(["raceId", "year", "round", "circuitId", "name", "date", "time", "url"])
            w.writerows(RACES)
        with open(os.path.join(base, "constructors.json"), "w", encoding="utf-8") as f:
            f.writelines(json.dumps(r) + "\n" for r in CONSTRUCTORS)
        with open(os.path.join(base, "drivers.json"), "w", encoding="utf-8") as f:
            f.writelines(json.dumps(r) + "\n" for r in DRIVERS)
        with open(os.path.join(base, "results.json"), "w", encoding="utf-8") as f:
            f.writelines(json.dumps(_result_row(*r[1:])) + "\n" for r in RESULTS if r[0] == n)
        with open(os.path.join(base, "pit_stops.json"), "w", encoding="utf-8") as f:
            keys = ("raceId", "driverId", "stop", "lap", "time", "duration", "milliseconds")
            json.dump([dict(zip(keys, r[1:])) for r in PIT_STOPS if r[0] == n], f, indent=2)
        with open(os.path.join(base, "lap_times", "part-0.csv"), "w", newline="", encoding="utf-8") as f:
            csv.writer(f).writerows([r[1:] for r in LAP_TIMES if r[0] == n])
        with open(os.path.join(base, "qualifying", "part-0.json"), "w", encoding="utf-8") as f:
            keys = ("qualifyId", "raceId", "driverId", "constructorId", "number", "position", "q1", "q2", "q3")
            json.dump([dict(zip(keys, r[1:])) for r in QUALIFYING if r[0] == n], f, indent=2)
    return root
