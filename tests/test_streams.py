"""Streaming jobs: results upserts across restarts, and live running order."""

import os
import uuid

import duckdb

from pitwall import feeds as fd
from pitwall.plans.reference_sql import STREAM_LIVE_POSITIONS_SQL
from pitwall.sources.landing import LandingTables
from pitwall.streaming.live_positions import POSITIONS_COLUMNS, start_live_positions


def _land(spark, folder, feed, day, incoming):
    rows = LandingTables(folder).read(spark, fd.FEEDS[feed], day)
    writer = rows.repartition(2).write.mode("overwrite")
    path = f"{incoming}/file_date={day}"
    if feed == "lap_times":
        writer.csv(path)
    else:
        writer.json(path)


def _without_load_time(df):
    return sorted(tuple(r) for r in df.drop("ingestion_date").collect())


def test_live_positions_keep_latest_lap_per_driver(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    db = f"live_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/{db}'")
    table = f"{db}.positions"
    incoming, checkpoint = f"{scratch}/laps", f"{scratch}/laps_checkpoint"
    for day in LandingTables(folder).drop_dates(spark):
        _land(spark, folder, "lap_times", day, incoming)
        start_live_positions(spark, incoming, checkpoint, table, bucket_width=8).awaitTermination()
    got = sorted(tuple(r) for r in spark.table(table).select(*POSITIONS_COLUMNS).collect())
    con = duckdb.connect()
    con.sql(f"CREATE VIEW lap_times AS SELECT * FROM '{folder}/lap_times.parquet'")
    assert got == sorted(con.sql(STREAM_LIVE_POSITIONS_SQL).fetchall())
