"""Readers for the delivered file formats.

Every reader applies a declared schema, so no inference pass runs over the
data, and keeps Spark's permissive parsing: a value that does not fit its
type becomes null and the row survives, short CSV rows are padded with
nulls, and a JSON line that does not parse gives an all-null row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall import feeds as fd

# CSV dialect of the deliveries: quoted fields may hold commas, doubled quotes and
# line breaks, and an empty unquoted field is null.
CSV_OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8", "mode": "PERMISSIVE"}


def _schema(schema: T.StructType | str) -> T.StructType:
    return T.StructType.fromDDL(schema) if isinstance(schema, str) else schema


def read_csv_header(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """One CSV file (or folder of them) with a header line; fields bind by position."""
    return (
        spark.read.schema(_schema(schema))
        .options(**CSV_OPTIONS)
        .option("header", "true")
        .option("enforceSchema", "true")
        .csv(path)
    )


def read_csv_folder(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A folder of headerless CSV parts read as one table; a row is one line, so large parts are split."""
    options = {**CSV_OPTIONS, "multiLine": "false", "header": "false"}
    return spark.read.schema(_schema(schema)).options(**options).csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """One JSON object per line; fields bind by exact, case-sensitive name."""
    return spark.read.schema(_schema(schema)).option("mode", "PERMISSIVE").json(path)


def read_json_nested(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """JSON lines with nested objects and dates, read against a nested schema."""
    return (
        spark.read.schema(_schema(schema))
        .option("mode", "PERMISSIVE")
        .option("dateFormat", "yyyy-MM-dd")
        .json(path)
    )


def read_json_multiline(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """One JSON document spanning lines; a top-level array gives one row per element.

    A multi-line document cannot be split, so one file is read by one task.
    """
    return spark.read.schema(_schema(schema)).option("multiLine", "true").option("mode", "PERMISSIVE").json(path)


def read_json_multiline_folder(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A folder of multi-line JSON array files; files are read in parallel."""
    return read_json_multiline(spark, path, schema)


_READERS = {
    fd.CSV_HEADER: read_csv_header,
    fd.CSV_FOLDER: read_csv_folder,
    fd.JSON_LINES: read_json_nested,
    fd.JSON_MULTILINE: read_json_multiline,
    fd.JSON_MULTILINE_FOLDER: read_json_multiline_folder,
}


def read_feed_file(spark: SparkSession, feed: fd.FeedSpec, path: str) -> DataFrame:
    """Reads a feed's delivered file or folder in its declared format and schema."""
    return _READERS[feed.delivery](spark, path, feed.raw_schema)


def drop_path(raw_root: str, file_date: str, feed: fd.FeedSpec) -> str:
    """Location of one feed inside one drop: <raw_root>/<file_date>/<file name>."""
    return f"{raw_root.rstrip('/')}/{file_date}/{feed.file_name}"


def read_dated_drop(spark: SparkSession, raw_root: str, file_date: str, feed: fd.FeedSpec) -> DataFrame:
    """Reads only one drop's delivery of a feed and tags its rows with the drop date."""
    df = read_feed_file(spark, feed, drop_path(raw_root, file_date, feed))
    return df.withColumn("file_date", F.lit(file_date))
