"""Keyed merges on partitioned tables: SQL MERGE rules and partition handling."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from pitwall.operators.merge import MergeConflictError, upsert_all_columns, upsert_selected_columns
from pitwall.operators.tables import create_typed_table, drop_partitions, overwrite_partitions

DDL = "k BIGINT, v STRING, p BIGINT"


@pytest.fixture()
def table(spark, scratch):
    db = f"merge_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/{db}'")
    name = f"{db}.t"
    create_typed_table(spark, name, DDL, ("p",))
    return name


def _rows(spark, table):
    return sorted(tuple(r) for r in spark.table(table).select("k", "v", "p").collect())


def _frame(spark, rows):
    return spark.createDataFrame(rows, DDL)


def test_upsert_replaces_matches_inserts_rest_and_keeps_untouched(spark, table):
    upsert_all_columns(spark, table, _frame(spark, [(1, "a", 0), (2, "b", 0), (3, "c", 1)]), ["k"], False)
    upsert_all_columns(spark, table, _frame(spark, [(2, "B", 0), (4, "d", 1), (4, "d", 1)]), ["k"], False)
    assert _rows(spark, table) == [(1, "a", 0), (2, "B", 0), (3, "c", 1), (4, "d", 1), (4, "d", 1)]


def test_several_batch_rows_on_one_target_row_fail_and_change_nothing(spark, table):
    upsert_all_columns(spark, table, _frame(spark, [(1, "a", 0), (2, "b", 1)]), ["k"], False)
    with pytest.raises(MergeConflictError):
        upsert_all_columns(spark, table, _frame(spark, [(1, "x", 0), (1, "y", 0), (5, "e", 1)]), ["k"], False)
    assert _rows(spark, table) == [(1, "a", 0), (2, "b", 1)]


def test_null_keys_never_match(spark, table):
    upsert_all_columns(spark, table, _frame(spark, [(None, "a", 0)]), ["k"], False)
    upsert_all_columns(spark, table, _frame(spark, [(None, "b", 0)]), ["k"], False)
    assert _rows(spark, table) == [(None, "a", 0), (None, "b", 0)]


def test_null_safe_merge_matches_null_keys(spark, table):
    upsert_all_columns(spark, table, _frame(spark, [(None, "a", 0)]), ["k"], False, null_safe=True)
    upsert_all_columns(spark, table, _frame(spark, [(None, "b", 0)]), ["k"], False, null_safe=True)
    assert _rows(spark, table) == [(None, "b", 0)]


def test_empty_batch_leaves_target_unchanged(spark, table):
    upsert_all_columns(spark, table, _frame(spark, [(1, "a", 0)]), ["k"], False)
    upsert_all_columns(spark, table, _frame(spark, []), ["k"], False)
    assert _rows(spark, table) == [(1, "a", 0)]


def test_row_moving_partition_leaves_no_copy_and_empty_partition_goes(spark, table):
    upsert_all_columns(spark, table, _frame(spark, [(1, "a", 0), (2, "b", 1)]), ["k"], False)
    upsert_all_columns(spark, table, _frame(spark, [(1, "a", 1)]), ["k"], key_fixes_partition=False)
    assert _rows(spark, table) == [(1, "a", 1), (2, "b", 1)]
    assert [r.partition for r in spark.sql(f"SHOW PARTITIONS {table}").collect()] == ["p=1"]


def test_untouched_partitions_keep_their_files(spark, table):
    upsert_all_columns(spark, table, _frame(spark, [(1, "a", 0), (2, "b", 1)]), ["k"], False)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()[0].data_type
    folder = os.path.join(location.removeprefix("file:"), "p=0")
    before = sorted(os.listdir(folder))
    upsert_all_columns(spark, table, _frame(spark, [(2, "B", 1)]), ["k"], True)
    overwrite_partitions(spark, _frame(spark, [(3, "c", 1)]), table)
    assert sorted(os.listdir(folder)) == before
    assert _rows(spark, table) == [(1, "a", 0), (3, "c", 1)]


def test_a_batch_that_matches_nothing_is_added_without_rewriting_files(spark, table):
    upsert_all_columns(spark, table, _frame(spark, [(1, "a", 0), (2, "b", 1), (None, "n", 0)]), ["k"], True)
    before = set(spark.table(table).inputFiles())
    report = upsert_all_columns(spark, table, _frame(spark, [(3, "c", 0), (3, "c", 0), (None, "m", 2)]), ["k"], True)
    assert report.partitions == [(0,), (2,)]
    assert before < set(spark.table(table).inputFiles())
    rows = spark.table(table).select("k", "v", "p").collect()
    assert sorted(map(tuple, rows), key=str) == [
        (1, "a", 0), (2, "b", 1), (3, "c", 0), (3, "c", 0), (None, "m", 2), (None, "n", 0)
    ]


def test_rows_added_from_another_session_outlast_the_next_merge(spark, table):
    upsert_all_columns(spark, table, _frame(spark, [(1, "a", 0)]), ["k"], True)
    assert _rows(spark, table) == [(1, "a", 0)]
    upsert_all_columns(spark, table, _frame(spark.newSession(), [(2, "b", 0)]), ["k"], True, null_safe=True)
    upsert_all_columns(spark, table, _frame(spark, [(1, "A", 0)]), ["k"], True)
    assert _rows(spark, table) == [(1, "A", 0), (2, "b", 0)]


def test_drop_partitions_in_one_statement(spark, table):
    upsert_all_columns(spark, table, _frame(spark, [(1, "a", 0), (2, "b", 1), (3, "c", 2)]), ["k"], False)
    drop_partitions(spark, table, spark.createDataFrame([(0,), (2,), (9,)], "p BIGINT"))
    assert _rows(spark, table) == [(2, "b", 1)]


def test_selected_columns_update_keeps_first_values_and_stamps(spark, scratch):
    db = f"merge_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/{db}'")
    name = f"{db}.scored"
    ddl = "k BIGINT, team STRING, pts INT, created_date TIMESTAMP, updated_date TIMESTAMP, p BIGINT"
    create_typed_table(spark, name, ddl, ("p",))
    first = spark.createDataFrame([(1, "Red", 10, 0), (2, "Blue", 5, 0)], "k BIGINT, team STRING, pts INT, p BIGINT")
    upsert_selected_columns(spark, name, first, ["k"], ["pts"], clock=F.lit("2021-01-01 00:00:00"))
    second = spark.createDataFrame([(1, "Green", None, 0)], "k BIGINT, team STRING, pts INT, p BIGINT")
    upsert_selected_columns(spark, name, second, ["k"], ["pts"], clock=F.lit("2021-02-01 00:00:00"))
    rows = {r.k: r for r in spark.table(name).collect()}
    assert rows[1].team == "Red" and rows[1].pts is None
    assert str(rows[1].created_date) == "2021-01-01 00:00:00" and str(rows[1].updated_date) == "2021-02-01 00:00:00"
    assert rows[2].updated_date is None and rows[2].pts == 5


def test_a_row_that_leaves_the_null_partition_keeps_no_copy_there(spark, table):
    upsert_all_columns(spark, table, _frame(spark, [(1, "a", None), (2, "b", 0)]), ["k"], False)
    upsert_all_columns(spark, table, _frame(spark, [(1, "A", 0)]), ["k"], False)
    assert _rows(spark, table) == [(1, "A", 0), (2, "b", 0)]


def test_an_unbucketed_write_leaves_one_file_per_partition(spark, table):
    rows = _frame(spark, [(k, "v", k % 5) for k in range(200)]).repartition(7)
    upsert_all_columns(spark, table, rows, ["k"], False)
    assert spark.table(table).select(F.input_file_name()).distinct().count() == 5


def test_large_partitions_are_written_by_several_tasks_and_small_ones_together(spark, table):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "200000")
    try:
        rows = spark.range(60_000).select(
            F.col("id").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("v"),
            F.when(F.col("id") < 59_000, 0).otherwise(F.col("id") % 20).alias("p"),
        )
        overwrite_partitions(spark, rows, table)
    finally:
        spark.conf.unset(size)
    files = spark.table(table).groupBy("p").agg(F.countDistinct("_metadata.file_path").alias("n"), F.count("*").alias("rows"))
    found = {r.p: (r.n, r.rows) for r in files.collect()}
    assert found[0][0] > 2 and sum(n for _, n in found.values()) == 60_000
    assert all(found[p][0] <= 2 for p in range(1, 20))


def test_merge_on_the_bucket_columns_writes_each_bucket_where_it_lies(spark, scratch, monkeypatch):
    database = f"in_place_{os.getpid()}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch}'")
    table = f"{database}.laps"
    ddl = "race_id bigint, driver_id bigint, lap int, race_bucket bigint"
    create_typed_table(spark, table, ddl, ("race_bucket",), bucket_by=("race_id", "driver_id"), buckets=3)
    keys = ("race_id", "driver_id")
    upsert_all_columns(spark, table, spark.createDataFrame([(r, d, 1, r // 20) for r in range(40) for d in range(5)], ddl), keys)

    def shuffled(*_):
        raise AssertionError("stored rows were dealt out again")

    monkeypatch.setattr("pitwall.operators.merge.write_distribution", shuffled)
    batch = spark.createDataFrame([(r, 2, 2, r // 20) for r in range(0, 40, 4)] + [(7, 9, 3, 0)], ddl)
    upsert_all_columns(spark, table, batch, keys)
    laps = {(r.race_id, r.driver_id): r.lap for r in spark.table(table).collect()}
    assert laps == {(r, d): 2 if d == 2 and r % 4 == 0 else 1 for r in range(40) for d in range(5)} | {(7, 9): 3}
    assert spark.table(table).select(F.input_file_name()).distinct().count() <= 2 * 3


def test_a_batch_in_another_layout_leaves_one_file_per_bucket(spark, scratch):
    db = f"merge_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/{db}'")
    create_typed_table(spark, f"{db}.t", DDL, ("p",), bucket_by=("k",), buckets=2)
    rows = spark.range(400).selectExpr("id AS k", "'a' AS v", "id % 3 AS p")
    upsert_all_columns(spark, f"{db}.t", rows, ["k", "p"])
    grouped = rows.repartition(16, "k").groupBy("k", "p").agg(F.lit("b").alias("v"))  # lies in 16 parts by key
    upsert_all_columns(spark, f"{db}.t", grouped.where("k < 300"), ["k", "p"])
    stored = spark.table(f"{db}.t")
    assert {(r.v, r["count"]) for r in stored.groupBy("v").count().collect()} == {("a", 100), ("b", 300)}
    assert len(stored.inputFiles()) == 2 * 3
