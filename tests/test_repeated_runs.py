"""Studies run again in the same place, after their inputs changed or a run stopped halfway."""

from __future__ import annotations

import glob
import uuid

import pytest

from chartscope.plans import jobs, study
from chartscope.sources.files import read_csv_rows, write_csv
from chartscope.sources.months import write_months
from chartscope.sources.tables import ChartTables


def test_csv_lines_quote_outer_spaces_and_keep_null(spark, scratch_dir):
    rows = [(" a ", 1.5), ("b", None), (None, 2.0), ("", 3.0), ('say "x", y', 4.0), ("two\nlines", 5.0), ("plain text", 6.0)]
    write_csv(spark.createDataFrame(rows, "name string, value double").coalesce(1), scratch_dir + "/out")
    lines = "".join(open(f, newline="").read() for f in glob.glob(scratch_dir + "/out/part-*"))
    assert lines == 'name,value\n" a ",1.5\nb,\n,2.0\n"",3.0\n"say ""x"", y",4.0\n"two\nlines",5.0\nplain text,6.0\n'
    assert [r.name for r in read_csv_rows(spark, scratch_dir + "/out").collect()] == [r[0] for r in rows]
    write_csv(spark.createDataFrame(rows, "name string, value double").repartition(3), scratch_dir + "/parts")
    assert read_csv_rows(spark, scratch_dir + "/parts").count() == len(rows)


def test_catalog_study_runs_twice(spark, tiny_dir, scratch_dir):
    t, database = ChartTables(spark, tiny_dir), f"again_{uuid.uuid4().hex[:8]}"
    run = lambda charts: sorted(map(tuple, study.run_catalog_study(spark, charts, t.features(), database, scratch_dir).collect()))
    first = run(t.charts())
    assert run(t.charts()) == first
    fewer = dict(run(t.charts().where("date like '2021-0%'")))
    assert fewer["charts"] < dict(first)["charts"]


def test_a_stopped_refresh_reports_the_same_changes(spark, tiny_dir, scratch_dir, monkeypatch):
    t = ChartTables(spark, tiny_dir)
    expected = sorted(map(str, jobs.refresh_study_after_redelivery(spark, tiny_dir).collect()))
    write_months(t.charts(), f"{scratch_dir}/months")
    study.build_frame_cohort(spark, t.charts().where("date rlike '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'"), t.features(), f"{scratch_dir}/cohort")
    refresh = lambda: study.refresh_study(spark, t.redelivery(), t.features(), t.style_names(), scratch_dir)
    with monkeypatch.context() as patched:
        patched.setattr(study, "run_frame_analysis", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh()
    assert sorted(map(str, refresh().collect())) == expected
    assert all(r.old_rows == r.new_rows for r in refresh().collect())
