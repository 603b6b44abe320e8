"""Running independent steps of a load at the same time.

Spark runs jobs from several threads at once. Each step gets a thread, a
scheduler pool and a session of its own: merges change a session setting while
they write, which must not reach the steps next to them. All sessions share
the catalog and the executors. With ``spark.scheduler.mode`` set to ``FAIR``
the pools get equal shares of the executors, so a long step does not hold up
short ones.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession

Result = TypeVar("Result")


def own_session(spark: SparkSession) -> SparkSession:
    """A new session on the same catalog with the same settings."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def run_side_by_side(
    spark: SparkSession, steps: Mapping[str, Callable[[SparkSession], Result]], after: Mapping[str, Sequence[str]]
) -> dict[str, Result]:
    """Runs each step as soon as the steps it comes after are done; returns all results by name.

    A step must be listed behind those it comes after. If a step fails, the
    steps that need it do not run, all others finish, and the error is raised.
    """
    started: dict[str, Future] = {}

    def run(name: str) -> Result:
        for earlier in after.get(name, ()):
            if earlier in started:
                started[earlier].result()
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", name)
        return steps[name](own_session(spark))

    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as threads:
        for name in steps:
            started[name] = threads.submit(run, name)
    return {name: step.result() for name, step in started.items()}
