"""The multi-step study: concurrency of independent steps, failures, restarts."""

from __future__ import annotations

import time

import pytest

from chartscope.plans import study
from chartscope.sources.tables import ChartTables


def test_run_together_waits_for_all_and_raises_first_error():
    finished = []

    def slow():
        time.sleep(0.3)
        finished.append("slow")

    def broken():
        raise RuntimeError("step failed")

    with pytest.raises(RuntimeError, match="step failed"):
        study.run_together(slow, broken)
    assert finished == ["slow"]
    assert study.run_together(lambda: 1, lambda: 2) == [1, 2]


def test_restart_gives_the_same_outputs(spark, tiny_dir, scratch_dir):
    t = ChartTables(spark, tiny_dir)
    first = {r["output"]: r["row_count"] for r in study.run_chart_study(
        spark, t.charts(), t.features(), t.style_names(), scratch_dir).collect()}
    again = {r["output"]: r["row_count"] for r in study.run_chart_study(
        spark, t.charts(), t.features(), t.style_names(), scratch_dir).collect()}
    assert first == again
    assert set(first) == {"months", "cohort", "q1", "q2", "q3", "q4", "r1", "r2", "r3", "r4"}


def test_failed_step_stops_the_run(spark, tiny_dir, scratch_dir):
    t = ChartTables(spark, tiny_dir)
    no_tracks = t.features().where("false")  # no feature rows: the clustering step must fail
    with pytest.raises(ValueError, match="at least 4 tracks"):
        study.run_chart_study(spark, t.charts(), no_tracks, t.style_names(), scratch_dir)
    import os

    assert not os.path.exists(f"{scratch_dir}/reports")
