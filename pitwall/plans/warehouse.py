"""The warehouse: three layers, each a catalog database with its own folder.

``raw`` holds external tables over delivered files, ``processed`` one table
per feed and ``presentation`` the derived tables. Fact tables and the
per-result presentation tables are partitioned by ``race_bucket``
(``race_id div race_bucket_width``, dealt over 16 partitions): consecutive races
share a partition, so a drop rewrites a few coarse partitions instead of
thousands of tiny ones. Choose the width so a partition of the largest table
(lap times) holds a few hundred megabytes, and keep it for the life of a
warehouse: it decides where a merge looks for stored rows.

Per-driver tables (results, pit stops, lap times and the two per-result
presentation tables) are also bucketed by ``(race_id, driver_id)``: inside
every partition, rows are hashed into ``buckets`` files. Merges, lap-level
groupings (by race, driver and lap) and the lap-to-result join all key on
race and driver, so Spark reads these tables already clustered and shuffles
only the other, smaller side. Hashing the pair rather than the race keeps a
heavy race spread over many buckets. A bucketed scan runs one task per
bucket over all selected partitions, so size the bucket count to the whole
table (a few gigabytes per bucket at most).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import feeds as fd
from pitwall.operators.merge import partition_filter
from pitwall.operators.tables import create_typed_table, layout_clause

RAW, PROCESSED, PRESENTATION = "raw", "processed", "presentation"

_L = "data_source STRING, file_date STRING, ingestion_date TIMESTAMP"

# Processed tables: (column DDL, partition columns). Partition columns come last.
PROCESSED_TABLES: dict[str, tuple[str, tuple[str, ...]]] = {
    "circuits": (
        "circuit_id BIGINT, circuit_ref STRING, name STRING, location STRING, country STRING, "
        f"latitude DOUBLE, longitude DOUBLE, altitude INT, {_L}",
        (),
    ),
    "races": (
        f"race_id BIGINT, race_year INT, round INT, circuit_id BIGINT, name STRING, race_timestamp TIMESTAMP, {_L}",
        (),
    ),
    "constructors": (f"constructor_id BIGINT, constructor_ref STRING, name STRING, nationality STRING, {_L}", ()),
    "drivers": (
        "driver_id BIGINT, driver_ref STRING, number INT, code STRING, name STRING, dob DATE, "
        f"nationality STRING, {_L}",
        (),
    ),
    "results": (
        "result_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, number INT, grid INT, "
        "position INT, position_text STRING, position_order INT, points FLOAT, laps INT, time STRING, "
        "milliseconds INT, fastest_lap INT, rank INT, fastest_lap_time STRING, fastest_lap_speed STRING, "
        f"{_L}, race_bucket BIGINT",
        (fd.RACE_BUCKET,),
    ),
    "pit_stops": (
        "race_id BIGINT, driver_id BIGINT, stop STRING, lap INT, time STRING, duration STRING, "
        f"milliseconds INT, {_L}, race_bucket BIGINT",
        (fd.RACE_BUCKET,),
    ),
    "lap_times": (
        f"race_id BIGINT, driver_id BIGINT, lap INT, position INT, time STRING, milliseconds INT, {_L}, "
        "race_bucket BIGINT",
        (fd.RACE_BUCKET,),
    ),
    "qualifying": (
        "qualify_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, number INT, "
        f"position INT, q1 STRING, q2 STRING, q3 STRING, {_L}, race_bucket BIGINT",
        (fd.RACE_BUCKET,),
    ),
}

PRESENTATION_TABLES: dict[str, tuple[str, tuple[str, ...]]] = {
    "race_results": (
        "race_id BIGINT, race_year INT, race_name STRING, race_date TIMESTAMP, circuit_location STRING, "
        "driver_id BIGINT, driver_name STRING, driver_number INT, driver_nationality STRING, team STRING, "
        "grid INT, fastest_lap INT, race_time STRING, points FLOAT, position INT, file_date STRING, "
        "created_date TIMESTAMP, race_bucket BIGINT",
        (fd.RACE_BUCKET,),
    ),
    "driver_standings": (
        "driver_name STRING, driver_nationality STRING, team STRING, total_points DOUBLE, wins BIGINT, "
        "rank INT, race_year INT",
        ("race_year",),
    ),
    "constructor_standings": (
        "team STRING, total_points DOUBLE, wins BIGINT, rank INT, race_year INT",
        ("race_year",),
    ),
    "calculated_race_results": (
        "race_year INT, team_name STRING, driver_id BIGINT, driver_name STRING, race_id BIGINT, "
        "position INT, points INT, calculated_points INT, created_date TIMESTAMP, updated_date TIMESTAMP, "
        "race_bucket BIGINT",
        (fd.RACE_BUCKET,),
    ),
    # Kept for the refreshes and queries of the tables above: see plans/season_totals and plans/bucket_sums.
    "race_result_changes": (
        "sign INT, race_id BIGINT, driver_id BIGINT, race_year INT, driver_name STRING, driver_nationality STRING, "
        "team STRING, points FLOAT, position INT, file_date STRING, change BIGINT",
        ("file_date", "change"),
    ),
    "season_totals": (
        "driver_name STRING, driver_nationality STRING, team STRING, results BIGINT, scored BIGINT, points DOUBLE, "
        "wins BIGINT, change BIGINT, race_year INT",
        ("race_year",),
    ),
    "season_buckets": ("race_year INT, file_date STRING, race_bucket BIGINT, bucket_block BIGINT", ("bucket_block",)),
    "finish_totals": (
        "race_year INT, driver_name STRING, team_name STRING, finishes BIGINT, points BIGINT, race_bucket BIGINT, "
        "bucket_block BIGINT",
        ("bucket_block",),
    ),
}

# Tables hashed into buckets by race and driver inside each partition.
BUCKETED = ("results", "pit_stops", "lap_times", "race_results", "calculated_race_results")
BUCKET_COLUMNS = ("race_id", "driver_id")

# Output column order of each stored table, without the helper partition column.
TABLE_COLUMNS: dict[str, list[str]] = {
    **{
        name: [c.strip().split(" ")[0] for c in ddl.split(",") if c.strip().split(" ")[0] != fd.RACE_BUCKET]
        for name, (ddl, _) in {**PROCESSED_TABLES, **PRESENTATION_TABLES}.items()
    },
    "driver_standings": ["race_year", "driver_name", "driver_nationality", "team", "total_points", "wins", "rank"],
    "constructor_standings": ["race_year", "team", "total_points", "wins", "rank"],
}


@dataclass(frozen=True)
class Warehouse:
    """Locations, database names and layout parameters of one warehouse."""

    root: str
    name: str = "f1"
    race_bucket_width: int = fd.RACE_BUCKET_WIDTH
    buckets: int = 24

    def bucketing(self, name: str) -> tuple[tuple[str, ...], int]:
        """Bucket columns and count of a stored table (none for snapshots, qualifying and standings)."""
        return (BUCKET_COLUMNS, self.buckets) if name in BUCKETED else ((), 0)

    def database(self, layer: str) -> str:
        return f"{self.name}_{layer}"

    def location(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}"

    def table(self, name: str) -> str:
        layer = PROCESSED if name in PROCESSED_TABLES else PRESENTATION
        return f"{self.database(layer)}.{name}"

    @property
    def load_log_path(self) -> str:
        # Inside the processed layer's folder, so resetting the layers resets the log.
        return f"{self.location(PROCESSED)}/_load_log"

    def read(self, spark: SparkSession, name: str, partitions: list[tuple] | None = None) -> DataFrame:
        """A stored table with its output columns (the helper partition column left out).

        ``partitions`` limits the scan to those race-bucket partitions.
        """
        df = spark.table(self.table(name))
        if partitions is not None:
            df = df.where(partition_filter([fd.RACE_BUCKET], partitions))
        return df.select(*TABLE_COLUMNS[name])


def create_layer(spark: SparkSession, database: str, location: str | None = None) -> DataFrame:
    """Creates a database if missing and returns its description."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    return spark.sql(f"DESCRIBE DATABASE {database}")


def _holds_data(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def attach_table(
    spark: SparkSession, table: str, ddl: str, partition_by: tuple[str, ...], path: str,
    bucket_by: tuple[str, ...] = (), buckets: int = 0,
) -> None:
    """Registers an existing table folder (from an earlier session) and its partitions."""
    layout = layout_clause(partition_by, bucket_by, buckets)
    spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet{layout} LOCATION '{path}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def open_warehouse(spark: SparkSession, wh: Warehouse) -> Warehouse:
    """Creates the processed and presentation layers and their typed tables if missing.

    A table whose folder already holds data, written by an earlier session, is
    registered over that folder instead, so a stopped build can resume in a
    new session.
    """
    for layer, tables in ((PROCESSED, PROCESSED_TABLES), (PRESENTATION, PRESENTATION_TABLES)):
        create_layer(spark, wh.database(layer), wh.location(layer))
        for name, (ddl, parts) in tables.items():
            table = f"{wh.database(layer)}.{name}"
            if spark.catalog.tableExists(table):
                continue
            path = f"{wh.location(layer)}/{name}"
            bucket_by, buckets = wh.bucketing(name)
            if _holds_data(spark, path):
                attach_table(spark, table, ddl, parts, path, bucket_by, buckets)
            else:
                create_typed_table(spark, table, ddl, parts, bucket_by=bucket_by, buckets=buckets)
    return wh


def forget_files(spark: SparkSession, wh: Warehouse) -> None:
    """Makes this session list the tables' files anew, after other sessions rewrote some."""
    for name in (*PROCESSED_TABLES, *PRESENTATION_TABLES):
        spark.catalog.refreshTable(wh.table(name))


def reset_layers(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Drops the processed and presentation layers with all their tables and files, then recreates them empty.

    The raw layer and its files stay. Returns, per layer, the number of tables
    and the total rows they hold afterwards.
    """
    for layer in (PROCESSED, PRESENTATION):
        spark.sql(f"DROP DATABASE IF EXISTS {wh.database(layer)} CASCADE")
        create_layer(spark, wh.database(layer), wh.location(layer))
    return layer_summary(spark, wh)


def layer_summary(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """One row per layer: its table count and the total rows of its tables."""
    parts = []
    for layer in (RAW, PROCESSED, PRESENTATION):
        db = wh.database(layer)
        stored = spark.catalog.listTables(db) if spark.catalog.databaseExists(db) else []
        tables = [t.name for t in stored if not t.isTemporary]  # the list names the session's views too
        label = [F.lit(layer).alias("layer"), F.lit(len(tables)).cast("bigint").alias("table_count")]
        counts = [spark.table(f"{db}.{t}").select(F.lit(1).alias("one")) for t in tables]
        if counts:
            rows = counts[0]
            for c in counts[1:]:
                rows = rows.unionByName(c)
            parts.append(rows.agg(F.count(F.lit(1)).alias("raw_rows")).select(*label, "raw_rows"))
        else:
            parts.append(spark.range(1).select(*label, F.lit(0).cast("bigint").alias("raw_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LOAD_TIMES = ("ingestion_date", "created_date", "updated_date")


def table_fingerprint(spark: SparkSession, wh: Warehouse, name: str) -> tuple:
    """Row count and sum of row hashes of a stored table, load times left out."""
    rows = spark.table(wh.table(name))
    row_hash = F.xxhash64(*[c for c in rows.columns if c not in LOAD_TIMES]).cast("decimal(38,0)")
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(row_hash)).first())


def table_counts(spark: SparkSession, wh: Warehouse, names: list[str]) -> DataFrame:
    """Row count of each named stored table, as (table_name, row_count)."""
    parts = [
        spark.table(wh.table(n)).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
