"""Declarations of the eight delivered feeds.

Each feed has a delivered format and declared schema (the raw side), the
snake-case names its processed table uses, the merge key of its upsert and
whether each drop carries a full snapshot or an increment.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

CSV_HEADER = "csv_header"
CSV_FOLDER = "csv_folder"
JSON_LINES = "json_lines"
JSON_MULTILINE = "json_multiline"
JSON_MULTILINE_FOLDER = "json_multiline_folder"

SNAPSHOT = "snapshot"
INCREMENT = "increment"

# Columns every processed row carries: where it came from and when it was loaded.
LINEAGE_COLUMNS = ("data_source", "file_date", "ingestion_date")

# Stored helper column that groups races into coarse partitions.
RACE_BUCKET = "race_bucket"
RACE_BUCKETS = 16  # partitions of a table at most
RACE_BUCKET_WIDTH = 16_384  # consecutive races that share a partition


@dataclass(frozen=True)
class FeedSpec:
    """One feed: how it is delivered and how its processed table looks."""

    name: str
    file_name: str
    delivery: str
    raw_ddl: str
    renames: dict[str, str]
    dropped: tuple[str, ...] = ()
    kind: str = SNAPSHOT
    merge_key: tuple[str, ...] = ()
    dedup_key: tuple[str, ...] = ()
    dedup_order: tuple[str, ...] = ()
    extra: dict = field(default_factory=dict)

    @property
    def raw_schema(self) -> T.StructType:
        return T.StructType.fromDDL(self.raw_ddl)

    @property
    def raw_columns(self) -> list[str]:
        return [f.name for f in self.raw_schema.fields]

    def processed_name(self, raw_name: str) -> str:
        return self.renames.get(raw_name, raw_name)

    @property
    def processed_columns(self) -> list[str]:
        kept = [c for c in self.raw_columns if c not in self.dropped]
        return [self.processed_name(c) for c in kept] + list(LINEAGE_COLUMNS)

    @property
    def partitioned(self) -> bool:
        return self.kind == INCREMENT


CIRCUITS = FeedSpec(
    name="circuits",
    file_name="circuits.csv",
    delivery=CSV_HEADER,
    raw_ddl=(
        "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
        "lat DOUBLE, lng DOUBLE, alt INT, url STRING"
    ),
    renames={
        "circuitId": "circuit_id",
        "circuitRef": "circuit_ref",
        "lat": "latitude",
        "lng": "longitude",
        "alt": "altitude",
    },
    dropped=("url",),
)

RACES = FeedSpec(
    name="races",
    file_name="races.csv",
    delivery=CSV_HEADER,
    raw_ddl=(
        "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date STRING, "
        "time STRING, url STRING"
    ),
    renames={"raceId": "race_id", "year": "race_year", "circuitId": "circuit_id"},
    dropped=("url",),
)

CONSTRUCTORS = FeedSpec(
    name="constructors",
    file_name="constructors.json",
    delivery=JSON_LINES,
    raw_ddl="constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING",
    renames={"constructorId": "constructor_id", "constructorRef": "constructor_ref"},
    dropped=("url",),
)

DRIVERS = FeedSpec(
    name="drivers",
    file_name="drivers.json",
    delivery=JSON_LINES,
    raw_ddl=(
        "driverId BIGINT, driverRef STRING, number INT, code STRING, "
        "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING"
    ),
    renames={"driverId": "driver_id", "driverRef": "driver_ref"},
    dropped=("url",),
)

RESULTS = FeedSpec(
    name="results",
    file_name="results.json",
    delivery=JSON_LINES,
    raw_ddl=(
        "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
        "grid INT, position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, "
        "time STRING, milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, "
        "fastestLapSpeed STRING, statusId INT"
    ),
    renames={
        "resultId": "result_id",
        "raceId": "race_id",
        "driverId": "driver_id",
        "constructorId": "constructor_id",
        "positionText": "position_text",
        "positionOrder": "position_order",
        "fastestLap": "fastest_lap",
        "fastestLapTime": "fastest_lap_time",
        "fastestLapSpeed": "fastest_lap_speed",
    },
    dropped=("statusId",),
    kind=INCREMENT,
    merge_key=("result_id", "race_id"),
    dedup_key=("race_id", "driver_id"),
    dedup_order=("result_id",),
)

PIT_STOPS = FeedSpec(
    name="pit_stops",
    file_name="pit_stops.json",
    delivery=JSON_MULTILINE,
    raw_ddl=(
        "raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, duration STRING, "
        "milliseconds INT"
    ),
    renames={"raceId": "race_id", "driverId": "driver_id"},
    kind=INCREMENT,
    merge_key=("driver_id", "race_id", "stop"),
)

LAP_TIMES = FeedSpec(
    name="lap_times",
    file_name="lap_times",
    delivery=CSV_FOLDER,
    raw_ddl="raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT",
    renames={"raceId": "race_id", "driverId": "driver_id"},
    kind=INCREMENT,
    merge_key=("driver_id", "race_id", "lap"),
)

QUALIFYING = FeedSpec(
    name="qualifying",
    file_name="qualifying",
    delivery=JSON_MULTILINE_FOLDER,
    raw_ddl=(
        "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
        "position INT, q1 STRING, q2 STRING, q3 STRING"
    ),
    renames={
        "qualifyId": "qualify_id",
        "raceId": "race_id",
        "driverId": "driver_id",
        "constructorId": "constructor_id",
    },
    kind=INCREMENT,
    # The key leaves out the race, so an upsert can move a row to another partition.
    merge_key=("qualify_id",),
)

# Load order inside one drop: dimensions first, then the increments.
FEEDS: dict[str, FeedSpec] = {
    f.name: f
    for f in (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
}

SNAPSHOT_FEEDS = tuple(n for n, f in FEEDS.items() if f.kind == SNAPSHOT)
INCREMENT_FEEDS = tuple(n for n, f in FEEDS.items() if f.kind == INCREMENT)

# Presentation tables, in refresh order.
DERIVED_TABLES = ("race_results", "driver_standings", "constructor_standings", "calculated_race_results")
