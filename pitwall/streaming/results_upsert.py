"""Keeping the processed results table upserted from a stream of drops.

New drops land as folders ``<incoming>/file_date=<drop>/`` of JSON-lines
result files. A Structured Streaming file source picks them up; each
micro-batch names the drops that have new files. Each of those is read whole
from its folder, deduplicated and upserted, in date order, exactly as the
batch load does, so a drop may arrive in any number of parts.

Restarts: the stream's checkpoint records which files were consumed, and the
sink records which drops each micro-batch applied. A micro-batch replayed
after a stop between the write and the checkpoint commit skips those.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pitwall import feeds as fd
from pitwall.operators.merge import MergeConflictError, delete_rows, upsert_all_columns
from pitwall.plans.ingest import FAILED, LOADED, prepare_feed
from pitwall.plans.warehouse import Warehouse, open_warehouse

APPLIED_SCHEMA = T.StructType(
    [T.StructField("file_date", T.StringType()), T.StructField("outcome", T.StringType()),
     T.StructField("batch_id", T.LongType())]
)


def incoming_schema(feed: fd.FeedSpec) -> T.StructType:
    """The feed's declared fields plus the drop date taken from the folder name."""
    return T.StructType(feed.raw_schema.fields + [T.StructField("file_date", T.StringType())])


def applied_drops(spark: SparkSession, log_path: str) -> set[tuple[int, str]]:
    """The (micro-batch, drop) pairs that the sink has applied."""
    try:
        rows = spark.read.schema(APPLIED_SCHEMA).parquet(log_path).select("batch_id", "file_date").distinct().collect()
    except AnalysisException:
        return set()
    return {(r.batch_id, r.file_date) for r in rows}


def _record(spark: SparkSession, log_path: str, file_date: str, outcome: str, batch_id: int) -> None:
    spark.range(1).select(
        F.lit(file_date).alias("file_date"), F.lit(outcome).alias("outcome"), F.lit(batch_id).cast("long").alias("batch_id")
    ).coalesce(1).write.mode("append").parquet(log_path)


def apply_results_batch(
    spark: SparkSession, wh: Warehouse, batch: DataFrame, batch_id: int, log_path: str, incoming: str,
    data_source: str = "",
) -> list[str]:
    """Upserts each drop that the micro-batch brings files of, in date order; returns the drops applied."""
    dates = sorted(r.file_date for r in batch.select("file_date").distinct().collect() if r.file_date)
    log = applied_drops(spark, log_path)
    applied = []
    for d in dates:
        if (batch_id, d) in log:
            continue
        raw = spark.read.schema(fd.RESULTS.raw_schema).json(f"{incoming.rstrip('/')}/file_date={d}")
        rows = prepare_feed(fd.RESULTS, raw, d, data_source, wh.race_bucket_width)
        table, keys = wh.table("results"), fd.RESULTS.merge_key
        try:
            if any(d == earlier for _, earlier in log):
                # A row stored from the first part may have lost to a repeat in this one.
                stored = spark.table(table).where(F.col("file_date") == d)
                lost = stored.join(rows.select(*keys), list(keys), "left_anti")
                if not lost.isEmpty():
                    delete_rows(spark, table, lost, keys)
            upsert_all_columns(spark, table, rows, keys)
            outcome = LOADED
        except MergeConflictError:
            outcome = FAILED
        _record(spark, log_path, d, outcome, batch_id)
        applied.append(d)
    return applied


def start_results_upsert(
    spark: SparkSession,
    wh: Warehouse,
    incoming: str,
    checkpoint: str,
    data_source: str = "",
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the stream; with ``available_now`` it consumes what has landed and stops."""
    open_warehouse(spark, wh)
    log_path = f"{checkpoint.rstrip('/')}/_applied_drops"
    stream = spark.readStream.schema(incoming_schema(fd.RESULTS)).option("basePath", incoming).json(incoming)
    writer = (
        stream.writeStream.foreachBatch(
            lambda df, batch_id: apply_results_batch(spark, wh, df, batch_id, log_path, incoming, data_source)
        )
        .option("checkpointLocation", checkpoint)
        .queryName(f"results_upsert_{wh.name}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
