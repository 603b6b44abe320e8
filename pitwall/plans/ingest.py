"""Loading one drop's feeds into the processed layer.

Snapshot feeds (circuits, races, constructors, drivers) replace their table.
Increment feeds (results, pit stops, lap times, qualifying) are upserted by
their merge key into tables partitioned by race bucket; results are first
deduplicated within the drop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import feeds as fd
from pitwall.functions.columns import add_lineage, full_name, parse_race_timestamp, race_bucket, rename_columns
from pitwall.operators.merge import MergeConflictError, MergeReport, upsert_all_columns
from pitwall.operators.rows import dedup_by_key
from pitwall.operators.tables import overwrite_table
from pitwall.plans.warehouse import TABLE_COLUMNS, Warehouse
from pitwall.sources.landing import FeedSource

LOADED, FAILED = "loaded", "failed"


def prepare_feed(
    feed: fd.FeedSpec,
    raw: DataFrame,
    file_date: str,
    data_source: str = "",
    bucket_width: int | None = None,
    clock: Column | None = None,
) -> DataFrame:
    """Turns a drop's raw feed rows into processed rows: renames, derived columns, lineage."""
    df = raw
    if feed.name == "races":
        df = df.withColumn("race_timestamp", parse_race_timestamp("date", "time"))
    if feed.name == "drivers":
        df = df.withColumn("name", full_name("name"))
    df = rename_columns(df.drop(*feed.dropped), feed.renames)
    df = add_lineage(df, data_source, file_date, clock)
    df = df.select(*TABLE_COLUMNS[feed.name])
    if feed.dedup_key:
        # One row per race and driver within the drop: the lowest result id wins;
        # a row hash settles exact ties so reruns pick the same row.
        tiebreak = F.xxhash64(*[F.col(c) for c in TABLE_COLUMNS[feed.name] if c != "ingestion_date"])
        df = dedup_by_key(df, feed.dedup_key, [*feed.dedup_order, tiebreak])
    if feed.partitioned:
        df = df.withColumn(fd.RACE_BUCKET, race_bucket("race_id", bucket_width or fd.RACE_BUCKET_WIDTH))
    return df


def load_feed_report(
    spark: SparkSession,
    wh: Warehouse,
    source: FeedSource,
    feed_name: str,
    file_date: str,
    data_source: str = "",
    clock: Column | None = None,
    images: Callable[[DataFrame], None] | None = None,
) -> tuple[str, MergeReport | None]:
    """Loads one feed of one drop; returns the outcome and, for increments, what the merge rewrote.

    The outcome is ``loaded``, or ``failed`` when the merge found a conflict;
    a failed load leaves its table exactly as before. ``images`` gets the old
    and new rows of an increment, as for ``merge_into``.
    """
    feed = fd.FEEDS[feed_name]
    rows = prepare_feed(feed, source.read(spark, feed, file_date), file_date, data_source, wh.race_bucket_width, clock)
    table = wh.table(feed_name)
    if feed.kind == fd.SNAPSHOT:
        overwrite_table(spark, rows, table)
        return LOADED, None
    try:
        report = upsert_all_columns(
            spark, table, rows, feed.merge_key, key_fixes_partition="race_id" in feed.merge_key, images=images
        )
    except MergeConflictError:
        return FAILED, None
    return LOADED, report


def load_feed(
    spark: SparkSession,
    wh: Warehouse,
    source: FeedSource,
    feed_name: str,
    file_date: str,
    data_source: str = "",
    clock: Column | None = None,
) -> str:
    """Loads one feed of one drop; returns ``loaded`` or ``failed``."""
    return load_feed_report(spark, wh, source, feed_name, file_date, data_source, clock)[0]
