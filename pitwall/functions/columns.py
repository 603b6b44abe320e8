"""Column expressions used by the loads and the derived tables.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.feeds import RACE_BUCKET, RACE_BUCKETS

# Layout of the date and time text that races carry for their start.
RACE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ssX"


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Renames columns by name; a name the frame lacks is ignored."""
    present = {old: new for old, new in renames.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def add_lineage(df: DataFrame, data_source: str, file_date: str, ingestion_time: Column | None = None) -> DataFrame:
    """Stamps the constant lineage columns every processed row carries."""
    return df.withColumns(
        {
            "data_source": F.lit(data_source).cast("string"),
            "file_date": F.lit(file_date).cast("string"),
            "ingestion_date": audit_timestamp(ingestion_time),
        }
    )


def audit_timestamp(fixed: Column | None = None) -> Column:
    """Load, creation or update time; one value per query unless a clock is injected."""
    return (fixed if fixed is not None else F.current_timestamp()).cast("timestamp")


def struct_field(struct_col: str, field: str) -> Column:
    return F.col(f"{struct_col}.{field}")


def concat_with_space(a: Column, b: Column) -> Column:
    """Joins two strings with one space; null when either side is null."""
    return F.concat(a, F.lit(" "), b)


def full_name(name_col: str = "name") -> Column:
    """Flattens a name struct into "forename surname", untrimmed."""
    return concat_with_space(struct_field(name_col, "forename"), struct_field(name_col, "surname"))


def parse_race_timestamp(date_col: str = "date", time_col: str = "time") -> Column:
    """Reads date and time text as a UTC timestamp; text that does not parse gives null."""
    text = F.concat(F.col(date_col), F.lit(" "), F.col(time_col), F.lit("Z"))
    return F.try_to_timestamp(text, F.lit(RACE_TIMESTAMP_FORMAT))


def position_score(position: str = "position", places: int = 10) -> Column:
    """Era-neutral score of a finishing place: 10 for a win down to 1 for tenth."""
    return (F.lit(places + 1) - F.col(position)).cast("int")


def truncate_to_int(col: str) -> Column:
    """Stores a float in an integer column, truncating toward zero (12.5 gives 12)."""
    return F.col(col).cast("int")


def race_bucket(race_col: str, width: int) -> Column:
    """Coarse partition value of a race id: runs of ``width`` consecutive races share a partition.

    The runs are dealt over RACE_BUCKETS partitions in turn, so a table never
    has more, however many races there are or however far apart their ids lie.
    """
    return F.pmod(F.floor(F.col(race_col) / F.lit(width)), F.lit(RACE_BUCKETS)).cast("bigint").alias(RACE_BUCKET)
