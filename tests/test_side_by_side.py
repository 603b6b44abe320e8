"""Steps that run at the same time: order, own settings, failures, and loads that stop and resume."""

import os
import threading

import pytest

from pitwall.plans import pipeline
from pitwall.plans.side_by_side import run_side_by_side
from pitwall.plans.warehouse import Warehouse, open_warehouse
from pitwall.sources.landing import DeliveredFiles
from tests.golden import DROPS, write_drops

OVERWRITE = "spark.sql.sources.partitionOverwriteMode"


def test_independent_steps_run_together_and_others_in_order(spark):
    together, order = threading.Barrier(2, timeout=60), []

    def first(session):
        session.conf.set(OVERWRITE, "dynamic")
        together.wait()  # passes only if both steps run at once
        order.append("first")
        return session.range(3).count()

    def second(session):
        together.wait()
        return session.conf.get(OVERWRITE), session.conf.get("spark.sql.session.timeZone")

    def last(session):
        order.append("last")
        return session.range(4).count()

    found = run_side_by_side(spark, {"first": first, "second": second, "last": last}, {"last": ["first", "absent"]})
    assert found["first"] == 3 and found["last"] == 4 and order == ["first", "last"]
    assert [mode.lower() for mode in found["second"]] == ["static", "utc"]
    assert run_side_by_side(spark, {}, {}) == {}


def test_a_failed_step_stops_only_those_that_need_it(spark):
    ran = []

    def fails(session):
        raise ValueError("made up for the test")

    steps = {"bad": fails, "needs it": lambda s: ran.append("needs it"), "other": lambda s: ran.append("other")}
    with pytest.raises(ValueError, match="made up"):
        run_side_by_side(spark, steps, {"needs it": ["bad"]})
    assert ran == ["other"]


def _contents(spark, wh):
    """All rows of the twelve tables without load times."""
    return {
        name: sorted(
            str([v for c, v in r.asDict().items() if c not in ("ingestion_date", "created_date", "updated_date")])
            for r in wh.read(spark, name).collect()
        )
        for name in pipeline.STEPS
    }


def test_a_drop_with_a_failed_feed_is_loaded_again(spark, scratch, monkeypatch):
    source = DeliveredFiles(write_drops(os.path.join(scratch, "raw")), list(DROPS))
    whole, stopped = (
        open_warehouse(spark, Warehouse(f"{scratch}/{name}", name=f"{name}_{os.getpid()}", race_bucket_width=2, buckets=2))
        for name in ("whole", "stopped")
    )
    pipeline.load_all_drops(spark, whole, source)

    load = pipeline.load_feed_report

    def broken(session, wh, source, feed, file_date, *rest):
        if feed == "pit_stops" and file_date == DROPS[1]:
            raise OSError("made up for the test")
        return load(session, wh, source, feed, file_date, *rest)

    monkeypatch.setattr(pipeline, "load_feed_report", broken)
    with pytest.raises(OSError, match="made up"):
        pipeline.load_all_drops(spark, stopped, source)
    assert pipeline.completed_drops(spark, stopped) == {DROPS[0]}
    assert stopped.read(spark, "results").where(f"file_date = '{DROPS[1]}'").count() == 2  # the other feeds are in

    monkeypatch.undo()
    pipeline.load_all_drops(spark, stopped, source)
    assert _contents(spark, stopped) == _contents(spark, whole)
