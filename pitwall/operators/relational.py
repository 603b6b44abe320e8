"""Joins, aggregations, ranks and orderings used by the derived tables and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Joins -------------------------------------------------------------------------------


def join_races_circuits(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Adds each race's circuit location; races with an unknown circuit drop out."""
    return races.join(circuits.select("circuit_id", F.col("location").alias("circuit_location")), "circuit_id", "inner")


def semi_join(df: DataFrame, keep: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """Rows whose key occurs in ``keep``; the ``IN (subquery)`` of SQL."""
    return df.join(keep, on=on, how="left_semi")


# Aggregations -------------------------------------------------------------------------


def conditional_count(predicate: Column) -> Column:
    """Counts rows meeting a predicate; 0 when none do."""
    return F.count(F.when(predicate, F.lit(1)))


def count_sum_avg(
    df: DataFrame, keys: Sequence[str], value: str, count_name: str = "total_races",
    sum_name: str = "total_points", avg_name: str = "avg_points", count: str | None = None,
) -> DataFrame:
    """Row count, total and mean of a value per group; mean is total over count.

    If the rows are sums of other rows already, ``count`` names the column that counts those.
    """
    groups = df.groupBy(*keys).agg(
        (F.sum(count) if count else F.count(F.lit(1))).alias(count_name),
        F.sum(value).cast("bigint").alias(sum_name),
    )
    return groups.withColumn(avg_name, (F.col(sum_name) / F.col(count_name)).cast("double"))


def having_min_count(groups: DataFrame, count_column: str, minimum: int) -> DataFrame:
    return groups.where(F.col(count_column) >= F.lit(minimum))


# Ranks and orderings --------------------------------------------------------------------


def rank_within(df: DataFrame, partition: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Competition rank inside each partition: ties share a rank and the next skips (1, 1, 3)."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.rank().over(w).cast("int"))


def rank_global(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Competition rank over all rows.

    An unpartitioned window runs in one task, so use it only on aggregated
    rows (one per entity), never on raw facts.
    """
    w = Window.orderBy(*order)
    return df.withColumn(name, F.rank().over(w).cast("int"))


def sort_descending(df: DataFrame, column: str) -> DataFrame:
    return df.orderBy(F.col(column).desc())


def sort_multi_key(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    return df.orderBy(*order)


def top_k_with_ties(ranked: DataFrame, rank_column: str, k: int) -> DataFrame:
    """Rows ranked k or better; ties at k can return more than k rows."""
    return ranked.where(F.col(rank_column) <= F.lit(k))
