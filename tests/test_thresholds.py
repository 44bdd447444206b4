"""Group thresholds and degenerate groups of the measures, on cohort rows built here."""

from __future__ import annotations

import datetime

from chartscope.operators import metrics as M

COHORT = ("track_id string, title string, region string, date date, streams bigint, "
          "danceability double, energy double, tempo double, valence double")


def _rows(track, region, n, streams=lambda i: 10 + i, dance=lambda i: 0.1 * (i % 7)):
    day = datetime.date(2021, 1, 1)
    return [
        (track, "T", region, day + datetime.timedelta(days=i % 300), streams(i), dance(i),
         0.5 + 0.01 * (i % 5), 100.0 + i % 11, 0.3 + 0.02 * (i % 3))
        for i in range(n)
    ]


def test_correlation_needs_more_than_min_rows(spark):
    df = spark.createDataFrame(_rows("A", "Hundred", 100) + _rows("A", "HundredOne", 101), COHORT)
    assert [r["region"] for r in M.region_stream_correlation(df).collect()] == ["HundredOne"]


def test_null_streams_count_in_frame_not_in_sql(spark):
    rows = _rows("A", "R", 101, streams=lambda i: None if i == 0 else 10 + i)
    df = spark.createDataFrame(rows, COHORT)
    assert [r["cnt"] for r in M.region_stream_correlation(df).collect()] == [101]
    assert M.region_stream_correlation_sql(df).count() == 0


def test_constant_feature_gives_null_correlation(spark):
    df = spark.createDataFrame(_rows("A", "R", 150, dance=lambda i: 0.5), COHORT)
    (r,) = M.region_stream_correlation(df).collect()
    assert r["corr_dance"] is None and r["corr_energy"] is not None
    for c in ("corr_energy", "corr_tempo", "corr_valence"):
        assert -1.0 <= r[c] <= 1.0


def test_correlation_ignores_stream_scale(spark):
    base = spark.createDataFrame(_rows("A", "R", 150), COHORT)
    scaled = spark.createDataFrame(_rows("A", "R", 150, streams=lambda i: 1000 * (10 + i)), COHORT)
    a, b = M.region_stream_correlation(base).first(), M.region_stream_correlation(scaled).first()
    assert abs(a["corr_dance"] - b["corr_dance"]) < 1e-9


def test_concentration_needs_five_regions(spark):
    rows = []
    for k in range(4):
        rows += _rows("Four", f"R{k}", 3)
    for k in range(5):
        rows += _rows("Five", f"R{k}", 3)
    out = M.track_concentration(spark.createDataFrame(rows, COHORT)).collect()
    assert [(r["track_id"], r["country_count"]) for r in out] == [("Five", 5)]


def test_zero_streams_give_null_cv(spark):
    rows = []
    for k in range(5):
        rows += _rows("Z", f"R{k}", 2, streams=lambda i: 0)
    (r,) = M.track_concentration(spark.createDataFrame(rows, COHORT)).collect()
    assert r["avg_streams"] == 0.0 and r["cv"] is None


def test_single_row_group_is_left_out_and_same_day_spans_zero(spark):
    day = datetime.date(2021, 5, 5)
    rows = [("A", "T", "R", day, 1, 0.1, 0.1, 1.0, 0.1), ("A", "T", "R", day, 2, 0.1, 0.1, 1.0, 0.1),
            ("B", "T", "R", day, 1, 0.1, 0.1, 1.0, 0.1),
            ("C", None, "R", None, 1, 0.1, 0.1, 1.0, 0.1), ("C", None, "R", None, 1, 0.1, 0.1, 1.0, 0.1)]
    spans = {(r["track_id"], r["title"]): r for r in M.track_chart_span(spark.createDataFrame(rows, COHORT)).collect()}
    assert set(spans) == {("A", "T"), ("C", None)}
    assert spans[("A", "T")]["chart_days"] == 0 and spans[("A", "T")]["chart_entries"] == 2
    assert spans[("C", None)]["chart_days"] is None
    (q1,) = M.region_longevity(spark.createDataFrame(rows, COHORT)).collect()
    assert (q1["avg_chart_days"], q1["avg_chart_entries"], q1["track_count"]) == (0.0, 2.0, 2)


def test_sample_and_population_cv_differ_by_the_bessel_factor(spark):
    import math

    rows = []
    for k in range(6):
        rows += _rows("A", f"R{k}", 4, streams=lambda i, k=k: 10 + 7 * i + k)
    df = spark.createDataFrame(rows, COHORT)
    (frame,) = M.track_concentration(df).collect()
    (sql,) = M.track_concentration_sql(df).collect()
    n = len(rows)
    assert frame["cv"] == sql["cv"] * math.sqrt(n / (n - 1)) or math.isclose(
        frame["cv"], sql["cv"] * math.sqrt(n / (n - 1)), rel_tol=1e-12)
    both = M.compare_concentration_profiles(M.track_concentration(df), M.track_concentration_sql(df, limit=None))
    (row,) = both.collect()
    assert row["frame_country_count"] == row["sql_country_count"] == 6
