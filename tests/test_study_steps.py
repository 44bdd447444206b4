"""Single steps, the refresh after a redelivery, the catalog study and the comparison of regions."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from chartscope.plans import jobs, study
from chartscope.sources.tables import ChartTables


def test_steps_one_by_one_equal_the_whole_study(spark, tiny_dir, scratch_dir):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        jobs.run_study_step(spark, tiny_dir, scratch_dir, "results")
    whole = {r["output"]: r["row_count"] for r in jobs.run_chart_study(spark, tiny_dir).collect()}
    steps = jobs.study_step_by_step(spark, tiny_dir, out_dir=scratch_dir).collect()
    assert {r["output"]: r["row_count"] for r in steps} == whole
    assert {r["step"] for r in steps} == {"months", "cohort", "results", "reports"}


def test_second_refresh_changes_nothing(spark, small_dir, scratch_dir):
    first = jobs.refresh_study_after_redelivery(spark, small_dir, out_dir=scratch_dir).collect()
    assert any(r["old_rows"] != r["new_rows"] for r in first)
    t = ChartTables(spark, small_dir)
    again = study.refresh_study(spark, t.redelivery(), t.features(), t.style_names(), scratch_dir).collect()
    assert {(r["region"], r["new_rows"], r["new_streams"]) for r in first if r["new_rows"]} == {
        (r["region"], r["old_rows"], r["old_streams"]) for r in again}
    for r in again:
        assert (r["old_rows"], r["old_streams"]) == (r["new_rows"], r["new_streams"])
        assert r["old_chart_days"] == pytest.approx(r["new_chart_days"])


def test_catalog_study_keeps_rows_with_line_breaks_whole(spark, tiny_dir, scratch_dir):
    t = ChartTables(spark, tiny_dir)
    row = t.charts().where("date like '2021-%'").first().asDict() | {"title": 'made up, "for"\nthis test'}
    charts = t.charts().unionByName(spark.createDataFrame([row], t.charts().schema))
    got = {r["output"]: r["row_count"] for r in study.run_catalog_study(
        spark, charts, t.features(), "catalog_study_test", scratch_dir).collect()}
    assert got["charts"] == jobs.drop_invalid_dates(spark, tiny_dir).count() + 1
    assert got["features"] == t.features().count()
    assert got["q1"] == jobs.region_longevity_sql(spark, tiny_dir).count()
    assert os.path.isdir(f"{scratch_dir}/results/q4")
