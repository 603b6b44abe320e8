"""Building and refreshing the warehouse drop by drop, with a load log for restarts.

Each drop runs twelve steps: the eight feed loads and the refreshes of the
four derived tables. Each step starts as soon as the tables it reads are
loaded, next to the steps that are still running. When all twelve have run, one row per step is appended to the load
log. A build resumes from the first drop whose twelve steps are not all
logged, so a stop costs at most one drop's work; reloading a drop is safe
because snapshots are replaced and increments are upserted.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall import feeds as fd
from pitwall.plans.derived import REFRESHERS
from pitwall.plans.ingest import FAILED, load_feed_report
from pitwall.plans.side_by_side import run_side_by_side
from pitwall.plans.warehouse import Warehouse, forget_files, open_warehouse, table_counts, table_fingerprint
from pitwall.sources.landing import FeedSource

STEPS: tuple[str, ...] = tuple(fd.FEEDS) + fd.DERIVED_TABLES

# The steps whose tables a derived table is refreshed from.
_DIMENSIONS = ("races", "drivers", "constructors")
AFTER: dict[str, tuple[str, ...]] = {
    "race_results": ("results", "circuits", *_DIMENSIONS),
    "calculated_race_results": ("results", *_DIMENSIONS),
    "driver_standings": ("race_results",),
    "constructor_standings": ("race_results",),
}

# Summaries that a step keeps beside its own table.
KEPT_BY = {"season_buckets": "race_results", "finish_totals": "calculated_race_results"}


def steps_behind(tables: Iterable[str]) -> tuple[str, ...]:
    """The steps that fill the given tables and all tables they are made from, in loading order."""
    needed = {KEPT_BY.get(table, table) for table in tables}
    for step in reversed(STEPS):
        if step in needed:
            needed.update(AFTER.get(step, ()))
    return tuple(step for step in STEPS if step in needed)


LOG_SCHEMA = T.StructType(
    [
        T.StructField("file_date", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)


def read_load_log(spark: SparkSession, wh: Warehouse) -> DataFrame:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(wh.load_log_path)
    except AnalysisException:
        return spark.createDataFrame([], LOG_SCHEMA)


def _log_steps(spark: SparkSession, wh: Warehouse, file_date: str, outcomes: dict[str, str]) -> None:
    """Appends one log row per finished step of a drop, in one small write."""
    steps = F.array(*[F.struct(F.lit(s).alias("table_name"), F.lit(o).alias("outcome")) for s, o in outcomes.items()])
    rows = spark.range(1).select(F.explode(steps).alias("step")).select(
        F.lit(file_date).alias("file_date"), "step.table_name", "step.outcome",
        F.current_timestamp().alias("logged_at"),
    )
    rows.coalesce(1).write.mode("append").parquet(wh.load_log_path)


def completed_drops(spark: SparkSession, wh: Warehouse, steps: tuple[str, ...] = STEPS) -> set[str]:
    """Drops for which all the steps are logged; only drop dates reach the driver."""
    log = read_load_log(spark, wh).where(F.col("table_name").isin(*steps))
    done = log.groupBy("file_date").agg(F.countDistinct("table_name").alias("steps")).where(
        F.col("steps") >= len(steps)
    )
    return {r.file_date for r in done.collect()}


def load_drop(
    spark: SparkSession,
    wh: Warehouse,
    source: FeedSource,
    file_date: str,
    data_source: str = "",
    clock: Column | None = None,
    steps: tuple[str, ...] = STEPS,
) -> dict[str, str]:
    """Runs the drop's feed loads and derived-table refreshes side by side; returns each step's outcome.

    The refreshes read only the results partitions the drop's results load
    rewrote, since every row the drop wrote lies in one of them. After a first
    or a failed load they look through all partitions for the drop's stored rows.
    If a step raises an error, steps that do not need it still finish, the
    drop is not logged, and the error is raised.
    """
    rewritten: dict[str, list[tuple] | None] = {}

    def load(feed: str, session: SparkSession) -> str:
        outcome, report = load_feed_report(session, wh, source, feed, file_date, data_source, clock)
        rewritten[feed] = report.partitions if report is not None else None
        return outcome

    def refresh(table: str, session: SparkSession) -> str:
        REFRESHERS[table](session, wh, file_date, clock, rewritten.get(fd.RESULTS.name))
        return "loaded"

    work = {step: partial(load if step in fd.FEEDS else refresh, step) for step in steps}
    try:
        outcomes = run_side_by_side(spark, work, AFTER)
    finally:
        forget_files(spark, wh)
    # A drop is logged once all its steps ran; a stop before that reruns the whole drop.
    _log_steps(spark, wh, file_date, outcomes)
    return outcomes


def load_all_drops(
    spark: SparkSession, wh: Warehouse, source: FeedSource, data_source: str = "", clock: Column | None = None,
    until: str | None = None, steps: tuple[str, ...] = STEPS,
) -> DataFrame:
    """Builds or resumes the warehouse: every drop up to ``until`` in date order, twelve steps each.

    With fewer ``steps`` only their tables are filled; keep to the same steps for the life of
    a warehouse. Returns the row count of each stored table that is filled.
    """
    open_warehouse(spark, wh)
    dates = [d for d in source.drop_dates(spark) if until is None or d <= until]
    done = completed_drops(spark, wh, steps)
    pending = [d for d in dates if d not in done]
    if pending:
        first = dates.index(pending[0])
        for d in dates[first:]:
            load_drop(spark, wh, source, d, data_source, clock, steps)
    return table_counts(spark, wh, list(steps))


def rerun_drop(
    spark: SparkSession, wh: Warehouse, source: FeedSource, file_date: str, data_source: str = "",
    clock: Column | None = None,
) -> DataFrame:
    """Loads an already loaded drop again and reports each table's outcome and row count.

    A feed whose batch repeats a merge key that is already stored fails and
    keeps its table unchanged. Every other table is compared with its state
    before: ``same`` if all rows are equal but for load times, else ``changed``.
    """
    before = {name: table_fingerprint(spark, wh, name) for name in STEPS}
    outcomes = load_drop(spark, wh, source, file_date, data_source, clock)
    status = {}
    for name, outcome in outcomes.items():
        same = table_fingerprint(spark, wh, name) == before[name]
        status[name] = "failed" if outcome == FAILED else "same" if same else "changed"
    by_table = F.create_map(*[F.lit(x) for pair in status.items() for x in pair])
    counts = table_counts(spark, wh, list(STEPS))
    return counts.select("table_name", by_table[F.col("table_name")].alias("outcome"), "row_count")
