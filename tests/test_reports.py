"""Report tables: ties, short inputs, constant columns and names by position."""

from __future__ import annotations

import pytest

from chartscope.operators import reports as R

Q1 = "region string, avg_chart_days double, avg_chart_entries double, track_count bigint"
Q2 = "region string, dance double, energy double, tempo double, cnt bigint"
Q3 = ("region string, corr_dance double, corr_energy double, corr_tempo double, "
      "corr_valence double, cnt bigint")
Q4 = ("track_id string, title string, country_count bigint, avg_streams double, "
      "std_streams double, cv double")
SUMMARY = ("cluster int, avg_danceability double, avg_energy double, avg_tempo double, "
           "avg_valence double, track_count bigint")
NAMES = "slot bigint, name string"


def test_report_longevity_drops_incomplete_and_keeps_top(spark):
    rows = [(f"R{i}", float(i), 2.0, 1) for i in range(30)] + [("Nulls", None, 2.0, 1)]
    out = R.report_longevity(spark.createDataFrame(rows, Q1), n=20).collect()
    assert len(out) == 20
    assert [r["region"] for r in out[:3]] == ["R29", "R28", "R27"]
    assert all(r["region"] != "Nulls" for r in out)


def test_feature_matrix_scales_within_kept_rows(spark):
    rows = [("A", 0.2, 0.5, 100.0, 10), ("B", 0.4, 0.5, 120.0, 9), ("C", 0.6, 0.5, 140.0, 8),
            ("D", 9.9, 9.9, 999.0, 1)]
    out = {r["region"]: r for r in R.report_feature_matrix(spark.createDataFrame(rows, Q2), n=3).collect()}
    assert set(out) == {"A", "B", "C"}
    assert out["A"]["danceability"] == 0.0 and out["C"]["danceability"] == 1.0
    assert out["B"]["danceability"] == pytest.approx(0.5)
    assert all(out[k]["energy"] is None for k in out)  # constant column
    for r in out.values():
        assert 0.0 <= r["tempo"] <= 1.0


def test_feature_matrix_shift_invariant(spark):
    rows = [("A", 0.2, 0.1, 100.0, 10), ("B", 0.4, 0.3, 120.0, 9), ("C", 0.7, 0.2, 140.0, 8)]
    shifted = [(r, d + 5, e, t, c) for r, d, e, t, c in rows]
    a = R.report_feature_matrix(spark.createDataFrame(rows, Q2)).orderBy("region").collect()
    b = R.report_feature_matrix(spark.createDataFrame(shifted, Q2)).orderBy("region").collect()
    assert [x["danceability"] for x in a] == pytest.approx([x["danceability"] for x in b])


def test_correlation_matrix_drops_null_correlations(spark):
    rows = [("A", 0.1, 0.2, 0.3, 0.4, 200), ("B", None, 0.2, 0.3, 0.4, 300), ("C", 0.5, 0.5, 0.5, 0.5, 150)]
    out = R.report_correlation_matrix(spark.createDataFrame(rows, Q3), n=20).collect()
    assert [r["region"] for r in out] == ["A", "C"]
    assert out[0].asDict() == {"region": "A", "Danceability": 0.1, "Energy": 0.2, "Tempo": 0.3, "Valence": 0.4}


def test_concentration_extremes_short_input_lists_rows_twice(spark):
    # Track titles here are made up for the test.
    rows = [("t1", "Say \"Hi\", Bob and a title longer than twenty-five", 5, 10.0, 5.0, 0.5),
            ("t2", "Short", 6, 10.0, 2.0, 0.2),
            ("t3", None, 7, 10.0, 9.0, 0.9)]
    out = R.report_concentration_extremes(spark.createDataFrame(rows, Q4), n=15).collect()
    assert [(r["type"], r["track_id"]) for r in out] == [
        ("concentrated", "t1"), ("concentrated", "t2"), ("even", "t2"), ("even", "t1"),
    ]
    assert out[0]["label"] == "Say \"Hi\", Bob and a title"
    assert len(out[0]["label"]) == 25


def test_concentration_extremes_takes_both_ends(spark):
    rows = [(f"t{i:02d}", f"T{i}", 5, 1.0, 1.0, float(i)) for i in range(40)]
    out = R.report_concentration_extremes(spark.createDataFrame(rows, Q4), n=15).collect()
    top = [r["cv"] for r in out if r["type"] == "concentrated"]
    bottom = [r["cv"] for r in out if r["type"] == "even"]
    assert top == [float(i) for i in range(39, 24, -1)]
    assert bottom == [float(i) for i in range(15)]


def test_cluster_profile_names_by_position_and_scales_tempo(spark):
    summary = spark.createDataFrame(
        [(2, 0.5, 0.5, 100.0, 0.5, 3), (0, 0.6, 0.7, 150.0, 0.4, 5), (3, 0.1, 0.2, None, 0.3, 1)],
        SUMMARY,
    )
    names = spark.createDataFrame([(1, "Second"), (0, "First"), (2, "Third"), (3, "Fourth")], NAMES)
    out = R.report_cluster_profile(summary, names).collect()
    assert [(r["cluster"], r["name"]) for r in out] == [(0, "First"), (2, "Second")]
    assert out[0]["tempo"] == 1.0 and out[1]["tempo"] == pytest.approx(100.0 / 150.0)


def test_cluster_profile_zero_tempo_gives_null(spark):
    summary = spark.createDataFrame([(0, 0.5, 0.5, 0.0, 0.5, 3)], SUMMARY)
    names = spark.createDataFrame([(0, "Only")], NAMES)
    (row,) = R.report_cluster_profile(summary, names).collect()
    assert row["tempo"] is None


def test_top_k_is_planned_as_take_ordered(spark):
    rows = [(f"R{i}", float(i), 2.0, 1) for i in range(30)]
    plan = R.report_longevity(spark.createDataFrame(rows, Q1))._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
