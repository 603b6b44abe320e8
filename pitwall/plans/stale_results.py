"""Auditing the race results that are kept drop by drop against a full rebuild; nothing is written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.rows import dedup_by_key
from pitwall.plans.derived import RACE_RESULT_KEY


def stale_race_results(wide: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Where the race results kept drop by drop differ from those rebuilt from today's tables.

    One row per race and driver: ``missing`` if only the rebuild has it,
    ``extra`` if only the kept table has it, else ``changed``, with the names
    of the columns that differ. Dates of loading are not compared.
    """
    latest = dedup_by_key(rebuilt, RACE_RESULT_KEY, [F.col("file_date").desc()])
    compared = [c for c in wide.columns if c not in (*RACE_RESULT_KEY, "file_date", "created_date")]
    sides = [
        df.select(*RACE_RESULT_KEY, F.struct(*compared).alias(name)) for df, name in ((wide, "kept"), (latest, "new"))
    ]
    differs = [F.when(~F.col(f"kept.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in compared]
    both = sides[0].join(sides[1], list(RACE_RESULT_KEY), "full_outer")
    status = F.when(F.col("kept").isNull(), "missing").when(F.col("new").isNull(), "extra").otherwise("changed")
    fields = both.select(*RACE_RESULT_KEY, status.alias("status"), F.concat_ws(",", *differs).alias("fields"))
    return fields.where("fields <> '' or status <> 'changed'").withColumn(
        "fields", F.when(F.col("status") == "changed", F.col("fields"))
    )
