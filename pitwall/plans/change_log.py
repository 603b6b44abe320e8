"""What each drop changed in the stored results, with the values before and after.

The log is written by the load itself: a merge hands over the old and new
image of every row it is about to store. Rows sent again unchanged are left
out, and a drop whose load fails has no entries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import feeds as fd
from pitwall.plans.ingest import load_feed_report
from pitwall.plans.warehouse import Warehouse
from pitwall.sources.landing import FeedSource

LINEAGE = ("data_source", "file_date", "ingestion_date")
VALUES = ("driver_id", "constructor_id", "position", "points")
LOG_DDL = (
    "result_id BIGINT, race_id BIGINT, change STRING, driver_id BIGINT, constructor_id BIGINT, position INT, "
    "points FLOAT, old_driver_id BIGINT, old_constructor_id BIGINT, old_position INT, old_points FLOAT, file_date STRING"
)


def changed_values(images: DataFrame, keys: tuple[str, ...], values: tuple[str, ...]) -> DataFrame:
    """Rows that were added or whose columns other than lineage differ: keys, kind of change, new and old values."""
    compared = [c for c in images.schema["new"].dataType.names if c not in LINEAGE]
    same = reduce(lambda a, b: a & b, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in compared])
    added = F.col("old").isNull()
    return images.where(added | ~same).select(
        *[F.col(f"new.{c}") for c in keys],
        F.when(added, "added").otherwise("changed").alias("change"),
        *[F.col(f"new.{c}") for c in values],
        *[F.col(f"old.{c}").alias(f"old_{c}") for c in values],
    )


def results_log_path(wh: Warehouse) -> str:
    return f"{wh.location('processed')}/_results_changes"


def load_results_logged(spark: SparkSession, wh: Warehouse, source: FeedSource, file_date: str) -> str:
    """Loads a drop's results and logs what they changed; returns ``loaded`` or ``failed``.

    A drop that is loaded again replaces its log.
    """

    def log(images: DataFrame) -> None:
        changes = changed_values(images, ("result_id", "race_id"), VALUES)
        changes.write.mode("overwrite").parquet(f"{results_log_path(wh)}/file_date={file_date}")

    return load_feed_report(spark, wh, source, fd.RESULTS.name, file_date, images=log)[0]


def read_results_log(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The log of all drops, the drop's date first."""
    log = spark.read.schema(LOG_DDL).parquet(results_log_path(wh))
    return log.select("file_date", *[c for c in log.columns if c != "file_date"])
