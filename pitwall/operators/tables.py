"""Table writes: snapshots, partition replacement, appends and exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators.merge import (
    align_to_table,
    drop_partition_values,
    dynamic_partition_overwrite,
    partition_columns,
    write_distribution,
)


def layout_clause(partition_by: Sequence[str] = (), bucket_by: Sequence[str] = (), buckets: int = 0) -> str:
    """``PARTITIONED BY`` and ``CLUSTERED BY ... INTO n BUCKETS`` clauses of a table definition."""
    clause = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    if bucket_by and buckets:
        clause += f" CLUSTERED BY ({', '.join(bucket_by)}) INTO {buckets} BUCKETS"
    return clause


def create_typed_table(
    spark: SparkSession, table: str, ddl: str, partition_by: Sequence[str] = (), fmt: str = "parquet",
    bucket_by: Sequence[str] = (), buckets: int = 0,
) -> None:
    """Creates an empty typed table if it is missing; partition columns come last.

    With ``bucket_by``, rows are also hashed into ``buckets`` files per
    partition, so joins and groupings on those columns can skip the shuffle
    of this table.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING {fmt}{layout_clause(partition_by, bucket_by, buckets)}")


def overwrite_table(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Replaces a table's contents with a snapshot, keeping its declared schema."""
    write_distribution(spark, table, align_to_table(spark, table, df)).write.insertInto(table, overwrite=True)


def overwrite_partitions(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Replaces only the partitions present in ``df``; the others keep their files."""
    aligned = write_distribution(spark, table, align_to_table(spark, table, df))
    with dynamic_partition_overwrite(spark):
        aligned.write.insertInto(table, overwrite=True)


def append_partitioned(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Appends rows into their partitions; existing files stay as they are."""
    write_distribution(spark, table, align_to_table(spark, table, df)).write.insertInto(table, overwrite=False)


def drop_partitions(spark: SparkSession, table: str, values: DataFrame) -> int:
    """Removes the partitions named by the rows of ``values`` (one column per partition column).

    Only distinct partition values reach the driver. Naming a partition that
    does not exist is no error.
    """
    part_cols = partition_columns(spark, table)
    rows = [tuple(r) for r in values.select(*part_cols).distinct().collect()]
    return drop_partition_values(spark, table, part_cols, rows)


def partition_column_last(df: DataFrame, partition_column: str) -> DataFrame:
    """Moves the partition column to the end, as a positional insert needs."""
    others = [c for c in df.columns if c != partition_column]
    return df.select(*others, partition_column)


def write_parquet(df: DataFrame, path: str) -> None:
    """Exports to a Parquet folder, replacing what the folder held."""
    df.write.mode("overwrite").parquet(path)


def write_parquet_partitioned(df: DataFrame, path: str, partition_column: str) -> None:
    """Exports to a Parquet folder with one subfolder per value of ``partition_column``.

    There is no shuffle by season: a season can hold a large share of the rows,
    and Spark's writer already sorts each task's rows by the partition value,
    so a task writes at most one file per season.
    """
    df.write.mode("overwrite").partitionBy(partition_column).parquet(path)


def read_parquet_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Reads an export back with the table's schema; partition values keep their types."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)
