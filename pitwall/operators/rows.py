"""Row selection: projections, drop filters, deduplication and value lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def filter_batch(df: DataFrame, file_date: str, column: str = "file_date") -> DataFrame:
    """Rows last written by one drop."""
    return df.where(F.col(column) == F.lit(file_date))


def filter_in_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Keeps rows whose ``column`` is among a few values; null never matches."""
    return df.where(F.col(column).isin([v for v in values if v is not None]))


def filter_top_finishers(df: DataFrame, max_position: int = 10, position: str = "position") -> DataFrame:
    """Classified finishes at or above ``max_position``; null positions drop out."""
    return df.where(F.col(position) <= F.lit(max_position))


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keeps one row per key: the first by ``order`` (ascending), nulls as one key value.

    ``row_number() == 1`` lets Spark insert a partial window group limit
    before the shuffle, so repeats are thinned map-side.
    """
    order_cols = [F.col(o).asc_nulls_last() if isinstance(o, str) else o for o in order]
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")
