"""Catalog access to delivered files and stored tables.

External tables lay a declared schema over delivered files without copying
them; dropping such a table leaves its files in place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import feeds as fd
from pitwall.sources.files import drop_path


def _options_sql(options: dict[str, str]) -> str:
    return ", ".join(f"{k} '{v}'" for k, v in options.items())


def external_csv_table(spark: SparkSession, table: str, ddl: str, path: str, header: bool) -> None:
    """Registers a CSV file (with header) or a folder of headerless parts, one row per line, as a table."""
    opts = {"path": path, "header": str(header).lower(), "quote": '"', "escape": '\\"', "multiLine": str(header).lower()}
    spark.sql(f"CREATE TABLE {table} ({ddl}) USING csv OPTIONS ({_options_sql(opts)})")


def external_json_table(spark: SparkSession, table: str, ddl: str, path: str, multiline: bool) -> None:
    """Registers flat, nested, multi-line or folder JSON as a table."""
    opts = {"path": path, "multiLine": str(multiline).lower()}
    spark.sql(f"CREATE TABLE {table} ({ddl}) USING json OPTIONS ({_options_sql(opts)})")


def redefine_external_table(spark: SparkSession, table: str) -> None:
    """Drops a table definition so it can be registered again; external files stay."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def register_feed(spark: SparkSession, database: str, feed: fd.FeedSpec, path: str) -> str:
    table = f"{database}.{feed.name}"
    redefine_external_table(spark, table)
    if feed.delivery in (fd.CSV_HEADER, fd.CSV_FOLDER):
        external_csv_table(spark, table, feed.raw_ddl, path, header=feed.delivery == fd.CSV_HEADER)
    else:
        multiline = feed.delivery in (fd.JSON_MULTILINE, fd.JSON_MULTILINE_FOLDER)
        external_json_table(spark, table, feed.raw_ddl, path, multiline)
    return table


def register_raw_tables(
    spark: SparkSession, database: str, raw_root: str, file_date: str, location: str | None = None
) -> DataFrame:
    """Registers one drop's eight delivered feeds as external tables; returns each table's row count."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    counts = []
    for feed in fd.FEEDS.values():
        table = register_feed(spark, database, feed, drop_path(raw_root, file_date, feed))
        counts.append(
            spark.table(table).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(feed.name).alias("table_name"), "row_count"
            )
        )
    return reduce(lambda a, b: a.unionByName(b), counts)
