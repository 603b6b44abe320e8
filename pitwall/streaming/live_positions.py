"""Live running order from the lap-time stream.

A streaming aggregation keeps, per race and driver, the greatest lap seen and
that lap's place and time from the latest drop carrying it: the maximum of
``struct(lap, file_date, position, milliseconds)`` orders by lap first, then
by drop. The state lives in the stream's checkpoint; every micro-batch emits
only the pairs it changed (update mode), which are upserted into a table
partitioned by race bucket. Pairs with a null race or driver form their own
pair, so the sink matches keys null-safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall import feeds as fd
from pitwall.functions.columns import race_bucket
from pitwall.operators.merge import upsert_all_columns
from pitwall.operators.tables import create_typed_table
from pitwall.streaming.results_upsert import incoming_schema

POSITIONS_DDL = (
    "race_id BIGINT, driver_id BIGINT, lap INT, position INT, milliseconds INT, file_date STRING, race_bucket BIGINT"
)
POSITIONS_COLUMNS = ["race_id", "driver_id", "lap", "position", "milliseconds", "file_date"]


def latest_laps(laps: DataFrame) -> DataFrame:
    """Per (raceId, driverId): greatest lap, and that lap's latest place and time."""
    latest = laps.groupBy("raceId", "driverId").agg(
        F.max(F.struct("lap", "file_date", "position", "milliseconds")).alias("latest")
    )
    return latest.select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
        "latest.lap", "latest.position", "latest.milliseconds", "latest.file_date",
    )


def start_live_positions(
    spark: SparkSession, incoming: str, checkpoint: str, table: str, bucket_width: int = fd.RACE_BUCKET_WIDTH,
    available_now: bool = True,
) -> StreamingQuery:
    """Streams lap-time drops (headerless CSV under ``file_date=<drop>/``) into the positions table."""
    create_typed_table(spark, table, POSITIONS_DDL, (fd.RACE_BUCKET,))
    laps = (
        spark.readStream.schema(incoming_schema(fd.LAP_TIMES))
        .option("basePath", incoming)
        .option("header", "false")
        .csv(incoming)
    )

    def sink(changed: DataFrame, batch_id: int) -> None:
        rows = changed.withColumn(fd.RACE_BUCKET, race_bucket("race_id", bucket_width))
        upsert_all_columns(spark, table, rows, ("race_id", "driver_id"), null_safe=True)

    writer = (
        latest_laps(laps).writeStream.outputMode("update").foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
