"""The two cohort definitions and their measures on hand-made rows with known answers."""

from __future__ import annotations

import pytest

from chartscope.operators import cohort as C
from chartscope.operators import metrics as M
from tests import golden


@pytest.fixture()
def charts(spark):
    return golden.chart_rows(spark)


@pytest.fixture()
def features(spark):
    return golden.track_features(spark)


def _positions(df):
    """Row numbers (1-based) of the golden rows present in a cohort."""
    order = [
        (t, d, golden.BASE + p, r, int(float(s)) if s is not None else None)
        for t, d, p, r, s in golden.CHART_ROWS
    ]
    assert len(set(order)) == len(order)
    got = [
        (r["title"], str(r["date"]) if r["date"] else None, r["url"], r["region"], r["streams"])
        for r in df.collect()
    ]
    return sorted(order.index(g) + 1 for g in got)


def test_frame_cohort_rows(charts, features):
    cohort = C.frame_cohort(charts, features, 2021, "korea")
    assert _positions(cohort) == [1, 2, 3, 4, 5, 6]
    row = cohort.where("streams = 100").first()
    assert row["track_id"] == "A1" and row["rank"] == "1"


def test_sql_cohort_rows(charts, features):
    cohort = C.sql_cohort(charts, features, 2021, "korea")
    assert _positions(cohort) == [1, 2, 3, 4, 5, 9]


def test_region_longevity_both_profiles(charts, features):
    frame = M.region_longevity(C.frame_cohort(charts, features, 2021, "korea"))
    assert [tuple(r) for r in frame.collect()] == [
        ("South Korea", 10.0, 2.0, 1), ("Japan", 0.0, 2.0, 1),
    ]
    sql = M.region_longevity_sql(C.sql_cohort(charts, features, 2021, "korea"))
    assert [tuple(r) for r in sql.collect()] == [
        ("Japan", 59.0, 3.0, 1), ("South Korea", 10.0, 2.0, 1),
    ]


def test_concentration_both_profiles(charts, features):
    frame = M.track_concentration(C.frame_cohort(charts, features, 2021, "korea"), min_regions=2)
    (r,) = frame.collect()
    assert (r["track_id"], r["title"], r["country_count"]) == ("A1", "A", 3)
    assert r["avg_streams"] == pytest.approx(115.0)
    assert r["std_streams"] == pytest.approx(128.7116, abs=1e-4)
    assert r["cv"] == pytest.approx(1.119231, abs=1e-6)
    sql = M.track_concentration_sql(C.sql_cohort(charts, features, 2021, "korea"), min_regions=2)
    (s,) = sql.collect()
    assert (s["track_id"], s["title"], s["country_count"]) == ("A1", "A", 2)
    assert s["avg_streams"] == pytest.approx(150.0)
    assert s["std_streams"] == pytest.approx(108.0123, abs=1e-4)
    assert s["cv"] == pytest.approx(0.720082, abs=1e-6)


def test_seed_tracks_include_empty_id(charts):
    seeds = {r[0] for r in C.seed_tracks(charts, 2021, "korea").collect()}
    assert seeds == {"A1", "C3", "D4", ""}


def test_cohort_counts(charts, features):
    row = C.cohort_counts(
        C.seed_tracks(charts, 2021, "korea"), C.frame_cohort(charts, features, 2021, "korea")
    ).first()
    assert tuple(row) == (4, 6)


def test_duplicate_feature_id_multiplies_rows(spark, charts, features):
    doubled = features.unionByName(features.where("id = 'A1'"))
    assert C.frame_cohort(charts, doubled, 2021, "korea").count() == 12


def test_nan_feature_drops_track(spark, charts):
    rows = golden.track_features(spark).collect()
    patched = [tuple("NaN" if (r["id"] == "A1" and k == "energy") else r[k] for k in r.asDict())
               for r in rows]
    features = spark.createDataFrame(patched, golden.track_features(spark).schema)
    assert C.frame_cohort(charts, features, 2021, "korea").count() == 0
