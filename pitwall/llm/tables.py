"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import shared_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later steps start from the written files, so a lost executor costs no
    recomputation. The folders stay until the checkpoint folder is cleaned.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/llm/{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hashed_sample(df: DataFrame, rows: int, text: str | None = None) -> DataFrame:
    """About ``rows`` rows, drawn by a hash of the columns other than ``text``, the same in every run.

    Never more than twice that, so the result may be collected.
    """
    share = min(1.0, rows / max(1, df.count()))
    by = [F.col(f"`{c}`") for c in df.columns if c != text] or [F.col(f"`{text}`")]
    drawn = F.pmod(F.xxhash64(*by), F.lit(1 << 30)) < int(share * (1 << 30))
    return df.where(drawn).limit(2 * rows)


def broadcast_if_small(df: DataFrame, rows: int = 20_000) -> DataFrame:
    """Mark a stored table for broadcasting if it has at most so many rows; a larger one is shuffled."""
    return F.broadcast(df) if df.count() <= rows else df
