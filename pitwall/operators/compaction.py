"""Rewriting many small files of a partition into few large ones."""

from __future__ import annotations

import uuid
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.merge import partition_columns, partition_filter, sql_literal

TARGET = 128 << 20


def stored_files(spark: SparkSession, table: str) -> DataFrame:
    """Partition value, size and number of rows of every data file that holds rows, from the files' metadata."""
    part = partition_columns(spark, table)
    files = spark.table(table).select(*part, "_metadata.file_path", "_metadata.file_size")
    return files.groupBy(*part, "file_path", "file_size").agg(F.count(F.lit(1)).alias("rows"))


def compact_table(spark: SparkSession, table: str, target: int = TARGET) -> DataFrame:
    """Rewrites the partitions of ``table`` with small files into files of about ``target`` to twice ``target`` bytes.

    A partition is rewritten if it holds at most ``target`` bytes in several
    files, or more and several files under a quarter of that. Others keep
    their files, so a second run rewrites nothing. The new files go to a new
    folder inside the table's own, and then the catalog's location of each
    partition is switched to it. A run that stops before leaves the old files
    in place, one that stops between two partitions leaves the rest for the
    next run. The old files stay on disk until someone removes them.

    Returns the partition value, rows, files_before and files_after. The table
    must have one partition column.
    """
    (part,) = partition_columns(spark, table)
    small = F.count(F.when(F.col("file_size") < target / 4, 1))
    sizes = stored_files(spark, table).groupBy(part).agg(
        F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"), small.alias("small"), F.sum("rows").alias("rows")
    )
    before = sizes.collect()  # a row per partition
    crowded = [r for r in before if (r.small if r.bytes > target else r.files) > 1]
    if crowded:
        folder = f"{_location(spark, table)}/_compacted-{uuid.uuid4().hex}"
        wanted = [max(1, r.bytes // target) for r in crowded]
        places = [(r[part], first, files) for r, first, files in zip(crowded, accumulate([0, *wanted]), wanted)]
        kind = spark.table(table).schema[part].dataType.simpleString()
        plan = F.broadcast(spark.createDataFrame(places, f"value {kind}, first bigint, files bigint"))
        rows = spark.table(table).where(partition_filter([part], [(r[part],) for r in crowded]))
        dealt = rows.join(plan, F.col(part).eqNullSafe(F.col("value")))
        # Each file is written by a task of its own, which takes every n-th row of the partition.
        task = (F.col("first") + F.pmod(F.monotonically_increasing_id(), F.col("files"))).cast("int")
        dealt = dealt.repartitionById(sum(wanted), task).select(*rows.columns)
        dealt.write.partitionBy(part).parquet(folder)
        for row in crowded:
            name = "__HIVE_DEFAULT_PARTITION__" if row[part] is None else row[part]
            value = sql_literal(row[part])
            spark.sql(f"ALTER TABLE {table} PARTITION ({part} = {value}) SET LOCATION '{folder}/{part}={name}'")
        spark.catalog.refreshTable(table)
    after = {r[part]: r.files for r in stored_files(spark, table).groupBy(part).agg(F.count(F.lit(1)).alias("files")).collect()}
    kind = spark.table(table).schema[part].dataType.simpleString()
    report = [(r[part], r.rows, r.files, after[r[part]]) for r in before]
    return spark.createDataFrame(report, f"{part} {kind}, rows bigint, files_before bigint, files_after bigint")


def _location(spark: SparkSession, table: str) -> str:
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'")
    return described.first().data_type.rstrip("/")
