"""Months shared by a stream and whole-month deliveries, run by run publishing, and monthly summaries."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from chartscope.operators import cohort as C
from chartscope.operators import metrics as M
from chartscope.operators.summaries import study_span
from chartscope.plans import publish, study
from chartscope.sources.files import ROWS_PER_FILE
from chartscope.sources.month_store import current_state, deliver_months, merge_months, read_shared_months
from chartscope.sources.months import read_months, write_months
from chartscope.sources.schemas import CHART_COLUMNS, MONTH_COLUMNS
from chartscope.sources.tables import ChartTables
from chartscope.streaming.charts import read_chart_stream, stream_shared_months


def charts(spark, *rows):
    """Made-up chart rows of (title, date)."""
    values = [[{"title": t, "date": d}.get(c, "x") for c in CHART_COLUMNS] for t, d in rows]
    return spark.createDataFrame(values, ", ".join(f"{c} string" for c in CHART_COLUMNS))


def held(rows):
    return sorted((r.title, r.ym) for r in rows.collect())


def test_streamed_and_delivered_months_share_one_dataset(spark, scratch_dir):
    source, months, progress = (f"{scratch_dir}/{x}" for x in ("source", "months", "progress"))

    def arrive(*rows):
        charts(spark, *rows).coalesce(1).write.mode("append").parquet(source)
        stream_shared_months(read_chart_stream(spark, source), months, progress)

    arrive(("a", "2021-01-05"), ("a", "2021-01-05"), ("b", "2021-02-01"), ("c", "no date"))
    assert held(read_shared_months(spark, months)) == [("a", "2021-01"), ("a", "2021-01"), ("b", "2021-02")]
    first = current_state(spark, months)
    new = charts(spark, ("A", "2021-01-07"), ("n", "2021-03-07"), ("x", "?"))
    deliver_months(new, months)
    stream_shared_months(read_chart_stream(spark, source), months, progress)
    expected = [("A", "2021-01"), ("b", "2021-02"), ("n", "2021-03")]
    assert held(read_shared_months(spark, months)) == expected
    deliver_months(new, months)
    assert held(read_shared_months(spark, months)) == expected
    arrive(("late", "2021-01-31"))
    assert held(read_shared_months(spark, months)) == sorted([*expected, ("late", "2021-01")])
    merge_months(spark, months, ["2021-01"])
    rows = read_shared_months(spark, months)
    assert held(rows) == sorted([*expected, ("late", "2021-01")]) and rows.columns == MONTH_COLUMNS
    assert held(read_shared_months(spark, months, first)) == [("a", "2021-01"), ("a", "2021-01"), ("b", "2021-02")]


def test_a_delivery_that_stops_halfway_changes_nothing(spark, scratch_dir):
    deliver_months(charts(spark, ("a", "2021-01-05")), scratch_dir)
    broken = charts(spark, ("b", "2021-01-06")).withColumn("rank", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        deliver_months(broken, scratch_dir)
    assert held(read_shared_months(spark, scratch_dir)) == [("a", "2021-01")]
    deliver_months(charts(spark, ("b", "2021-01-06")), scratch_dir)
    assert held(read_shared_months(spark, scratch_dir)) == [("b", "2021-01")]


def test_runs_are_published_whole(spark, tiny_dir, scratch_dir, monkeypatch):
    t = ChartTables(spark, tiny_dir)
    inputs = t.features(), t.style_names()
    publish.publish_study(spark, scratch_dir, "old", t.charts(), *inputs)
    before = sorted(map(tuple, publish.published_sizes(spark, scratch_dir).collect()))
    with monkeypatch.context() as patched:
        patched.setattr(study, "build_report_tables", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            publish.publish_study(spark, scratch_dir, "new", t.redelivery(), *inputs)
    assert sorted(map(tuple, publish.published_sizes(spark, scratch_dir).collect())) == before
    publish.publish_study(spark, scratch_dir, "new", t.redelivery(), *inputs)
    after = [tuple(r) for r in publish.published_sizes(spark, scratch_dir).collect()]
    assert sorted((*r[:3], True) for r in after if r[0] == "old") == before
    assert {r[0]: r[3] for r in after} == {"old": False, "new": True} and len(after) == 2 * len(before)
    write_months(t.charts(), f"{scratch_dir}/plain")
    write_months(t.redelivery(), f"{scratch_dir}/plain")
    expected = C.frame_cohort(read_months(spark, f"{scratch_dir}/plain").select(*CHART_COLUMNS), t.features())
    assert dict(r[1:3] for r in after if r[0] == "new")["cohort"] == expected.count() > 0
    with pytest.raises(ValueError, match="published already"):
        publish.publish_study(spark, scratch_dir, "old", t.charts(), *inputs)


@pytest.mark.parametrize("span", [("2021-01", "2021-12"), ("2020-11", "2021-02")])
def test_summaries_give_what_the_rows_give(spark, small_dir, scratch_dir, span):
    t = ChartTables(spark, small_dir)
    for rows in (t.charts(), t.redelivery(), t.redelivery()):
        study.deliver_months(spark, rows, f"{scratch_dir}/months", f"{scratch_dir}/summaries")
    found = {r.region: r for r in study_span(spark, f"{scratch_dir}/summaries", t.features(), *span).collect()}
    rows = C.type_charts(read_months(spark, f"{scratch_dir}/months").where(F.col("ym").between(*span)), rank_type=None)
    seeds = rows.where(C.region_matches("korea")).select("track_id").distinct()
    cohort = rows.join(seeds, "track_id", "left_semi").join(C.complete_features(t.features()), "track_id").cache()
    profile = {r.region: r for r in M.region_feature_profile(cohort).collect()}
    correlation = {r.region: r for r in M.region_stream_correlation(cohort, 0).collect()}
    longevity = {r.region: r for r in M.region_longevity(cohort).collect()}
    cohort.unpersist()
    assert set(found) == set(profile) and len(found) > 5

    def same(a, b):
        return a is b if a is None or b is None else math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)

    for region, row in found.items():
        assert all(same(row[c], profile[region][c]) for c in ("dance", "energy", "tempo", "cnt"))
        assert all(same(row[c], correlation[region][c]) for c in ("corr_dance", "corr_energy", "corr_tempo", "corr_valence"))
        stay = longevity.get(region)
        assert row.track_count == (stay.track_count if stay else 0)
        assert same(row.avg_chart_days, stay and stay.avg_chart_days) and same(row.avg_chart_entries, stay and stay.avg_chart_entries)


def crowded_month(spark):
    """A month of slightly more rows than a file may hold, all in one task; made up for the test."""
    columns = [F.lit("2021-01-05" if c == "date" else "x").alias(c) for c in CHART_COLUMNS]
    return spark.range(0, ROWS_PER_FILE + 1, 1, 1).select(*columns)


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_a_crowded_month_takes_several_files(spark, scratch_dir, fmt):
    write_months(crowded_month(spark), scratch_dir, fmt=fmt)
    months = read_months(spark, scratch_dir, fmt=fmt)
    assert len(months.inputFiles()) == 2 and months.count() == ROWS_PER_FILE + 1


def test_a_crowded_month_is_delivered_in_several_files(spark, scratch_dir):
    deliver_months(crowded_month(spark), scratch_dir)
    months = read_shared_months(spark, scratch_dir)
    assert len(months.inputFiles()) == 2 and months.count() == ROWS_PER_FILE + 1
