"""Where a load finds each drop's feed rows.

``DeliveredFiles`` reads the raw deliveries, ``<raw_root>/<file_date>/<feed>``,
in their text formats. ``LandingTables`` reads feeds that were already landed
as one columnar table per feed, all drops together with a ``file_date``
column; the drop filter and the column selection reach the Parquet scan.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import feeds as fd
from pitwall.sources.files import drop_path, read_feed_file
from pitwall.sources.rejects import rejected_lines, set_rejects_aside


class FeedSource(Protocol):
    def read(self, spark: SparkSession, feed: fd.FeedSpec, file_date: str) -> DataFrame:
        """The drop's rows of a feed, in the feed's declared raw schema."""

    def read_all(self, spark: SparkSession, feed: fd.FeedSpec) -> DataFrame:
        """All drops' rows of a feed, with a ``file_date`` column."""

    def drop_dates(self, spark: SparkSession) -> list[str]:
        """Drop dates in processing (date) order."""


def _conform(df: DataFrame, feed: fd.FeedSpec, with_date: bool = False) -> DataFrame:
    """Selects the declared columns by name, cast to the declared types."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in feed.raw_schema.fields]
    if with_date:
        cols.append(F.col("file_date").cast("string").alias("file_date"))
    return df.select(*cols)


class DeliveredFiles:
    """Raw text deliveries under ``<raw_root>/<file_date>/``.

    With a folder for ``rejects``, broken lines of JSON-lines feeds are set
    aside there, by feed and drop, instead of being read as rows of nulls.
    """

    def __init__(self, raw_root: str, dates: list[str], rejects: str | None = None):
        self.raw_root = raw_root
        self.dates = sorted(dates)
        self.rejects = rejects

    def _checked(self, feed: fd.FeedSpec, file_date: str) -> str:
        return f"{self.rejects.rstrip('/')}/{feed.name}/file_date={file_date}"

    def read(self, spark: SparkSession, feed: fd.FeedSpec, file_date: str) -> DataFrame:
        path = drop_path(self.raw_root, file_date, feed)
        if self.rejects and feed.delivery == fd.JSON_LINES:
            return set_rejects_aside(spark, path, feed.raw_schema, self._checked(feed, file_date))
        return read_feed_file(spark, feed, path)

    def read_rejects(self, spark: SparkSession, feed: fd.FeedSpec, file_date: str) -> DataFrame:
        """The text (``record``) of the lines that reading the feed's drop has set aside."""
        return rejected_lines(spark, self._checked(feed, file_date))

    def read_all(self, spark: SparkSession, feed: fd.FeedSpec) -> DataFrame:
        parts = [self.read(spark, feed, d).withColumn("file_date", F.lit(d)) for d in self.dates]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def drop_dates(self, spark: SparkSession) -> list[str]:
        return list(self.dates)


class LandingTables:
    """One Parquet table per feed under a folder, ``<folder>/<feed>.parquet``."""

    def __init__(self, folder: str, dates: list[str] | None = None):
        self.folder = folder.rstrip("/")
        self.dates = sorted(dates) if dates else None

    def path(self, feed: fd.FeedSpec) -> str:
        return f"{self.folder}/{feed.name}.parquet"

    def read_all(self, spark: SparkSession, feed: fd.FeedSpec) -> DataFrame:
        return _conform(spark.read.parquet(self.path(feed)), feed, with_date=True)

    def read(self, spark: SparkSession, feed: fd.FeedSpec, file_date: str) -> DataFrame:
        df = spark.read.parquet(self.path(feed)).where(F.col("file_date") == F.lit(file_date))
        return _conform(df, feed)

    def drop_dates(self, spark: SparkSession) -> list[str]:
        if self.dates is None:
            # Every drop repeats the whole calendar, so the small races snapshot
            # names every drop; only the distinct dates reach the driver.
            rows = spark.read.parquet(self.path(fd.RACES)).select("file_date").distinct().collect()
            self.dates = sorted(r.file_date for r in rows if r.file_date is not None)
        return list(self.dates)
