"""Keyed merges into partitioned Parquet tables.

Parquet has no row-level updates, so a merge that changes stored rows rewrites
the partitions it touches, and no others:

1. align the batch to the target's columns by name;
2. look for stored rows that the batch matches, by their keys alone, in the
   partitions of the batch rows or, when the key does not determine the
   partition, in all (only partition values reach the driver, never data rows);
3. follow SQL ``MERGE`` rules: fail before writing when several batch rows
   match one target row; never match null keys; insert every unmatched
   batch row, repeats included;
4. if nothing matches, append the batch; else compute the touched partitions'
   new contents with one full outer join,
   and overwrite just those partitions (dynamic partition
   overwrite: the job writes to a staging area and swaps partitions in at
   commit, so a failed job leaves the table as it was);
5. drop touched partitions left with no rows.

The merge assumes one writer per table; it is atomic per partition, not
across partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.feeds import RACE_BUCKETS


class MergeConflictError(RuntimeError):
    """Several batch rows match one target row; nothing was written."""


@dataclass
class MergeReport:
    """What a merge rewrote or added to. ``partitions`` is None after a first load (every partition is new)."""

    table: str
    partitions: list[tuple] | None
    dropped_partitions: int


# A merge joins the stored buckets to the batch as they lie, looks the batch up in memory where every
# bucket's share of it is small, and writes a bucket's partitions side by side instead of sorting its rows.
MERGE_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.maxConcurrentOutputFileWriters": str(RACE_BUCKETS + 1),  # one more for rows without a race
}


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]):
    """Changes session settings for the duration of the block."""
    previous = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def dynamic_partition_overwrite(spark: SparkSession):
    """Overwrites only the partitions a write produces, for the duration of the block.

    ``insertInto`` ignores the writer option, so the session setting is changed
    and restored afterwards.
    """
    return session_settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"})


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def bucket_spec(spark: SparkSession, table: str) -> tuple[list[str], int]:
    """Bucket columns (in their declared order, which fixes the hash) and count; ([], 0) if none."""
    info = {
        r.col_name: r.data_type
        for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
        .where("col_name IN ('Num Buckets', 'Bucket Columns')")
        .collect()
    }
    if "Num Buckets" not in info:
        return [], 0
    cols = [c.strip().strip("`") for c in info["Bucket Columns"].strip("[]").split(",")]
    return cols, int(info["Num Buckets"])


def write_distribution(spark: SparkSession, table: str, df: DataFrame) -> DataFrame:
    """Clusters rows by the table's bucket, or by its partition if it has no buckets, before a write.

    Each bucket then has a task of its own, which writes one file per
    partition, instead of every task writing a small file for every bucket or
    partition it happens to hold. Without buckets, Spark rebalances: it sizes
    the tasks by ``spark.sql.adaptive.advisoryPartitionSizeInBytes``, so
    several tasks share a large partition and one task writes many small ones.
    """
    cols, n = bucket_spec(spark, table)
    if n:
        return df.repartitionById(n, F.pmod(F.hash(*[F.col(c) for c in cols]), F.lit(n)))
    parts = partition_columns(spark, table)
    return df.hint("rebalance", *[F.col(c) for c in parts]) if parts else df


def stored_partitions(spark: SparkSession, table: str) -> int:
    """Number of partitions the catalog knows for a table (metadata only)."""
    return spark.sql(f"SHOW PARTITIONS {table}").count()


def align_to_table(spark: SparkSession, table: str, df: DataFrame) -> DataFrame:
    """Selects the table's columns from ``df`` by name, in table order, cast to its types."""
    schema = spark.table(table).schema
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _in_values(col: str, values: Sequence) -> Column:
    present = [v for v in values if v is not None]
    cond = F.col(col).isin(present) if present else F.lit(False)
    if len(present) < len(values):
        cond = cond | F.col(col).isNull()
    return cond


def partition_filter(part_cols: Sequence[str], rows: Iterable) -> Column:
    """Predicate that keeps the listed partitions; it prunes at file listing time."""
    rows = list(rows)
    if len(part_cols) == 1:
        return _in_values(part_cols[0], [r[0] for r in rows])
    conds = [
        reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(r[i])) for i, c in enumerate(part_cols)])
        for r in rows
    ]
    return reduce(lambda a, b: a | b, conds, F.lit(False))


def _key_condition(left: str, right: str, keys: Sequence[str], null_safe: bool) -> Column:
    parts = [
        F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        if null_safe
        else F.col(f"{left}.{k}") == F.col(f"{right}.{k}")
        for k in keys
    ]
    return reduce(lambda a, b: a & b, parts)


def drop_partition_values(spark: SparkSession, table: str, part_cols: Sequence[str], rows: Iterable) -> int:
    """Removes partitions, files included.

    A managed table drops them in one ``ALTER TABLE`` statement. A table
    registered over an existing folder (external) would keep the files, so
    each of its partitions is first overwritten with no rows, which deletes
    them, and then forgotten.
    """
    specs = [", ".join(f"{c} = {sql_literal(v)}" for c, v in zip(part_cols, r)) for r in rows]
    if not specs:
        return 0
    if spark.catalog.getTable(table).tableType != "MANAGED":
        data_cols = [c for c in spark.table(table).columns if c not in part_cols]
        schema = spark.table(table).select(*data_cols).schema
        view = f"empty_{abs(hash(table))}"
        spark.createDataFrame([], schema).createOrReplaceTempView(view)
        for spec in specs:
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) SELECT * FROM {view}")
        spark.catalog.dropTempView(view)
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(f'PARTITION ({spec})' for spec in specs)}")
    return len(specs)


def sql_literal(v) -> str:
    """A partition value as it stands in a ``PARTITION (...)`` clause."""
    if v is None:
        return "null"
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(v)


def _matches(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], part_cols: Sequence[str], null_safe: bool,
    bucket_by: Sequence[str], buckets: int,
) -> dict[tuple, int]:
    """The partitions with stored rows that the batch matches, and the most batch rows that match one of them.

    Only key columns are read. The batch's keys are dealt into the table's buckets, so stored rows are not shuffled.
    """
    usable = batch if null_safe else batch.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    sent = usable.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
    if bucket_by and not null_safe and set(bucket_by) <= set(keys):
        sent = sent.repartition(buckets, *bucket_by)
    met = stored.select(*dict.fromkeys([*keys, *part_cols])).alias("t").join(
        sent.alias("s"), _key_condition("t", "s", keys, null_safe)
    )
    found = met.groupBy(*[F.col(f"t.{c}") for c in part_cols]).agg(F.max("s.__rows")).collect()
    return {tuple(r)[:-1]: r[-1] for r in found}


def _insert(spark: SparkSession, table: str, rows: DataFrame, images: Callable[[DataFrame], None] | None) -> None:
    """Adds rows that match nothing stored; all files stay as they are."""
    if images is not None:
        new = F.struct(*rows.columns)
        images(rows.select(F.when(F.lit(False), new).alias("old"), new.alias("new")))
    with session_settings(spark, MERGE_SETTINGS):
        write_distribution(spark, table, rows).write.insertInto(table)
    # The rows may come from another session, such as a stream's; this one must see the new files too.
    spark.catalog.refreshTable(table)


def merge_into(
    spark: SparkSession,
    table: str,
    batch: DataFrame,
    keys: Sequence[str],
    matched_value: Callable[[str], Column],
    inserted_value: Callable[[str], Column],
    key_fixes_partition: bool,
    null_safe: bool = False,
    images: Callable[[DataFrame], None] | None = None,
) -> MergeReport:
    """Generic partition-rewriting merge; see the module notes.

    ``matched_value(c)`` gives column ``c`` of a matched row from aliases ``t``
    (target) and ``s`` (batch); ``inserted_value(c)`` gives it for an
    unmatched batch row from alias ``s``. Before anything is written,
    ``images`` gets one row per row to be stored for the batch: ``old``, the
    stored row it replaces or null, and ``new``. It must store what it keeps,
    since the old rows are gone afterwards.
    """
    target_cols = spark.table(table).columns
    part_cols = partition_columns(spark, table)
    if not part_cols:
        raise ValueError(f"{table} is not partitioned; merges rewrite partitions")
    if stored_partitions(spark, table) == 0:
        rows = batch.alias("s").select(*[inserted_value(c).alias(c) for c in target_cols])
        _insert(spark, table, rows, images)
        return MergeReport(table, None, 0)
    bucket_by, buckets = bucket_spec(spark, table)
    # A drop often lies in one corner of its source; dealt out by key, it is kept and read again by all tasks.
    batch = batch.repartition(*keys).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        target = spark.table(table)
        batch_parts = {tuple(r) for r in batch.select(*part_cols).distinct().collect()}
        searched = target.where(partition_filter(part_cols, batch_parts)) if key_fixes_partition else target
        with session_settings(spark, MERGE_SETTINGS):
            matches = _matches(searched, batch, keys, part_cols, null_safe, bucket_by, buckets)
        # SQL MERGE rule: a target row matched by several batch rows is an error.
        if any(most > 1 for most in matches.values()):
            raise MergeConflictError(f"several batch rows match one row of {table}; nothing was written")
        touched, extra = batch_parts | set(matches), set(matches) - batch_parts
        if not matches:
            rows = batch.alias("s").select(*[inserted_value(c).alias(c) for c in target_cols])
            _insert(spark, table, rows, images)
            return MergeReport(table, sorted(touched, key=str), 0)
        scope = target.where(partition_filter(part_cols, touched))

        emptied: list = []
        if extra:
            survivors = (
                scope.where(partition_filter(part_cols, extra))
                .select(*keys, *part_cols)
                .alias("t")
                .join(batch.select(*keys).alias("s"), _key_condition("t", "s", keys, null_safe), "left_anti")
                .select(*part_cols)
                .distinct()
                .collect()
            )
            emptied = sorted(extra - {tuple(r) for r in survivors}, key=str)

        # With the bucket columns among the keys, the batch is dealt into the table's buckets. The join then leaves
        # each bucket's rows in one task, whatever layout the batch came in, and stored rows are not shuffled.
        in_place = bool(bucket_by) and not null_safe and set(bucket_by) <= set(keys)
        sent_rows = batch.withColumn("__sent", F.lit(True))
        if in_place:
            sent_rows = sent_rows.repartition(buckets, *bucket_by)
        sides = [scope.withColumn("__stored", F.lit(True)).alias("t"), sent_rows.alias("s")]
        on = _key_condition("t", "s", keys, null_safe)
        stored, sent = F.col("t.__stored").isNotNull(), F.col("s.__sent").isNotNull()
        if images is not None:
            new = [F.when(stored, matched_value(c)).otherwise(inserted_value(c)).alias(c) for c in target_cols]
            old = F.when(stored, F.struct(*[F.col(f"t.{c}") for c in target_cols]))
            images(sides[0].join(sides[1], on, "right").select(old.alias("old"), F.struct(*new).alias("new")))
        both = sides[0].join(sides[1], on, "full_outer")
        merged = both.select(
            *[
                F.when(stored & sent, matched_value(c)).when(stored, F.col(f"t.{c}")).otherwise(inserted_value(c)).alias(c)
                for c in target_cols
            ]
        )
        with session_settings(spark, MERGE_SETTINGS), dynamic_partition_overwrite(spark):
            (merged if in_place else write_distribution(spark, table, merged)).write.insertInto(table, overwrite=True)
        dropped = drop_partition_values(spark, table, part_cols, emptied)
        return MergeReport(table, sorted(touched, key=str), dropped)
    finally:
        batch.unpersist()


def delete_rows(spark: SparkSession, table: str, doomed: DataFrame, keys: Sequence[str]) -> None:
    """Removes the rows whose keys and partition are in ``doomed``, rewriting only their partitions."""
    part_cols = partition_columns(spark, table)
    doomed = doomed.select(*dict.fromkeys([*keys, *part_cols])).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = {tuple(r) for r in doomed.select(*part_cols).distinct().collect()}
        scope = spark.table(table).where(partition_filter(part_cols, touched))
        kept = scope.alias("t").join(doomed.alias("s"), _key_condition("t", "s", keys, False), "left_anti")
        left = {tuple(r) for r in kept.select(*part_cols).distinct().collect()}
        if left:
            with dynamic_partition_overwrite(spark):
                write_distribution(spark, table, kept).write.insertInto(table, overwrite=True)
        drop_partition_values(spark, table, part_cols, sorted(touched - left, key=str))
    finally:
        doomed.unpersist()


def upsert_all_columns(
    spark: SparkSession,
    table: str,
    batch: DataFrame,
    keys: Sequence[str],
    key_fixes_partition: bool = True,
    null_safe: bool = False,
    images: Callable[[DataFrame], None] | None = None,
) -> MergeReport:
    """Replaces matched rows in every column, inserts the rest, keeps untouched rows.

    ``images`` is as for :func:`merge_into`.
    """
    batch = align_to_table(spark, table, batch)
    return merge_into(
        spark,
        table,
        batch,
        keys,
        matched_value=lambda c: F.col(f"s.{c}"),
        inserted_value=lambda c: F.col(f"s.{c}"),
        key_fixes_partition=key_fixes_partition,
        null_safe=null_safe,
        images=images,
    )


def upsert_selected_columns(
    spark: SparkSession,
    table: str,
    batch: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    created_column: str = "created_date",
    updated_column: str = "updated_date",
    clock: Column | None = None,
) -> MergeReport:
    """On a match updates only ``update_columns`` and stamps the update time.

    Unmatched batch rows are inserted with the creation time and no update
    time. Other columns of a matched row keep their first values. A match is
    detected with a marker column, so an update to null is kept.
    """
    now = (clock if clock is not None else F.current_timestamp()).cast("timestamp")
    schema = spark.table(table).schema
    types = {f.name: f.dataType for f in schema.fields}
    stamps = {created_column, updated_column}
    batch = batch.select(*[F.col(c).cast(types[c]).alias(c) for c in schema.names if c not in stamps])
    update = set(update_columns)

    def matched(c: str) -> Column:
        if c == updated_column:
            return now
        if c in update:
            return F.col(f"s.{c}")
        return F.col(f"t.{c}")

    def inserted(c: str) -> Column:
        if c == created_column:
            return now
        if c == updated_column:
            return F.lit(None).cast(types[c])
        return F.col(f"s.{c}")

    return merge_into(spark, table, batch, keys, matched, inserted, key_fixes_partition=True)
