"""Compaction keeps every row, leaves tidy partitions alone and has nothing to do a second time."""

import os

from pyspark.sql import functions as F

from pitwall.operators.compaction import compact_table, stored_files

TARGET = 200_000


def _files(spark, table):
    found = {}
    for r in stored_files(spark, table).collect():
        found.setdefault(r.p, {})[r.file_path] = r.file_size
    return found


def test_small_files_become_few_and_rows_stay(spark, scratch):
    db = f"compact_{os.path.basename(scratch).replace('-', '_')}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/db'")
    table = f"{db}.t"
    rows = spark.range(9_000).select(
        "id", F.sha2(F.col("id").cast("string"), 256).alias("v"),
        F.when(F.col("id") < 6_000, 1).when(F.col("id") < 6_050, 2).when(F.col("id") < 6_060, None).otherwise(3).alias("p"),
    )
    rows = rows.unionByName(rows.where("id < 20"))
    rows.where("p is null or p < 3").repartition(9).write.partitionBy("p").saveAsTable(table)
    rows.where("p = 3").coalesce(1).write.insertInto(table)
    before, contents = _files(spark, table), sorted(map(str, spark.table(table).collect()))

    report = {r.p: r for r in compact_table(spark, table, TARGET).collect()}
    after = _files(spark, table)
    assert sorted(map(str, spark.table(table).collect())) == contents
    assert {p: (r.files_before, r.files_after) for p, r in report.items()} == {
        p: (len(before[p]), len(after[p])) for p in (1, 2, 3, None)
    }
    assert {p: r.rows for p, r in report.items()} == {1: 6_020, 2: 50, None: 10, 3: 2_940}
    assert len(after[2]) == len(after[None]) == 1 < len(after[1]) < len(before[1]) == 9
    assert sum(size < TARGET / 4 for size in after[1].values()) <= 1
    assert after[3] == before[3]

    assert all(r.files_before == r.files_after for r in compact_table(spark, table, TARGET).collect())
    assert _files(spark, table) == after
