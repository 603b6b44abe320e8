"""JSON-lines deliveries with broken lines set aside instead of read as nulls.

Every line is checked against the declared schema. Good rows and rejected
lines are stored apart under one folder, in one pass over the delivery; a
rejected line keeps its exact text, so it can be mended and sent again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD, REJECTED = "record", "rejected"


def checked_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One row per line: the declared columns and ``record``.

    A line is good if it holds one complete JSON object whose values all fit
    their declared types; missing fields are null. Any other line gives nulls
    and its own text as ``record``. Lines of white space alone are no records.
    """
    lines = spark.read.option("lineSep", "\n").text(path).where(F.trim(F.regexp_replace("value", r"\s", "")) != "")
    misfit = "misfit text"
    declared = T.StructType([*schema.fields, T.StructField(misfit, T.StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": misfit, "dateFormat": "yyyy-MM-dd"}
    row = F.from_json("value", declared, options)
    # Within brackets, text before or after the object is an error instead of being ignored.
    objects = F.from_json(F.concat(F.lit("["), "value", F.lit("]")), "array<map<string,string>>")
    read = lines.select("value", row.alias("row"), F.coalesce(F.size(objects) == 1, F.lit(False)).alias("whole"))
    good = F.col("whole") & F.col("row").isNotNull() & F.col("row")[misfit].isNull()
    columns = [F.when(good, F.col("row")[f.name]).alias(f.name) for f in schema.fields]
    return read.select(*columns, F.when(~good, F.col("value")).alias(RECORD))


def set_rejects_aside(spark: SparkSession, path: str, schema: T.StructType, stored: str) -> DataFrame:
    """Stores the delivery at ``path`` under the folder ``stored``, good rows and rejects apart; returns the good rows."""
    checked = checked_json_lines(spark, path, schema)
    rows = checked.withColumn(REJECTED, F.col(RECORD).isNotNull())
    rows.write.mode("overwrite").partitionBy(REJECTED).parquet(stored)
    return _stored(spark, stored, schema).where(f"not {REJECTED}").select(*schema.names)


def rejected_lines(spark: SparkSession, stored: str) -> DataFrame:
    """The text of the lines that :func:`set_rejects_aside` set aside under a folder."""
    return _stored(spark, stored, T.StructType()).where(REJECTED).select(RECORD)


def _stored(spark: SparkSession, stored: str, schema: T.StructType) -> DataFrame:
    more = [T.StructField(RECORD, T.StringType()), T.StructField(REJECTED, T.BooleanType())]
    return spark.read.schema(T.StructType([*schema.fields, *more])).parquet(stored)
