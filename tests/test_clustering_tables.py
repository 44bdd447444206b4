"""Clustering and report jobs over the sample tables, checked against brute force."""

from __future__ import annotations

import math
import statistics

import pytest

from chartscope.operators import clustering as K
from chartscope.operators import cohort as C
from chartscope.operators import reports as R
from chartscope.plans import jobs, study
from chartscope.sources.tables import ChartTables


@pytest.fixture(scope="module")
def fitted(spark, small_dir):
    t = ChartTables(spark, small_dir)
    clusters = K.fit_style_clusters(C.frame_cohort(t.charts(), t.features()))
    yield clusters


def test_scaled_features_match_brute_force(spark, small_dir):
    t = ChartTables(spark, small_dir)
    tracks = K.one_row_per_track(C.frame_cohort(t.charts(), t.features()))
    rows = tracks.select("track_id", *K.STYLE_FEATURES).collect()
    sd = {c: statistics.stdev([r[c] for r in rows]) for c in K.STYLE_FEATURES}
    got = {r["track_id"]: r for r in K.scaled_style_features(tracks).collect()}
    assert len(got) == len(rows)
    for r in rows:
        for c in K.STYLE_FEATURES:
            assert got[r["track_id"]][f"scaled_{c}"] == pytest.approx(r[c] / sd[c], rel=1e-9)


def test_summary_matches_brute_force(fitted):
    kept = fitted.assigned.select("cluster", "danceability", "energy", "tempo", "valence").collect()
    by = {}
    for r in kept:
        by.setdefault(r["cluster"], []).append(r)
    summary = {r["cluster"]: r for r in K.cluster_summary(fitted.assigned).collect()}
    assert set(summary) == set(by)
    for k, rows in by.items():
        assert summary[k]["track_count"] == len(rows)
        for c in ("danceability", "energy", "tempo", "valence"):
            assert summary[k][f"avg_{c}"] == pytest.approx(statistics.fmean(r[c] for r in rows), rel=1e-9)


def test_centres_are_means_of_their_tracks(fitted):
    centres = {r["cluster"]: r for r in fitted.centres().collect()}
    vectors = K.scaled_vectors(fitted).join(fitted.labels(), "track_id").collect()
    for k, centre in centres.items():
        members = [v for v in vectors if v["cluster"] == k]
        for c in fitted.features:
            mean = statistics.fmean(v[f"scaled_{c}"] for v in members)
            assert math.isclose(centre[f"centre_{c}"], mean, rel_tol=1e-3, abs_tol=1e-3)


def test_every_track_nearest_its_centre(fitted):
    centres = {r["cluster"]: [r[f"centre_{c}"] for c in fitted.features] for r in fitted.centres().collect()}
    for v in K.scaled_vectors(fitted).join(fitted.labels(), "track_id").collect():
        x = [v[f"scaled_{c}"] for c in fitted.features]
        d = {k: math.dist(x, c) for k, c in centres.items()}
        assert d[v["cluster"]] <= min(d.values()) + 1e-9


def test_report_jobs_over_written_results(spark, small_dir, scratch_dir):
    counts = {r["report"]: r["row_count"] for r in jobs.build_report_tables(
        spark, small_dir, out_dir=scratch_dir).collect()}
    q1 = study.read_result(spark, f"{scratch_dir}/results/q1", "region_longevity")
    q4 = study.read_result(spark, f"{scratch_dir}/results/q4", "track_concentration")
    summary = study.read_result(spark, f"{scratch_dir}/clustering/cluster_summary", "cluster_summary")
    assert counts["r1"] == min(20, R.complete_rows(q1).count())
    assert counts["r4"] == 2 * min(15, R.complete_rows(q4).count())
    assert counts["r5"] == R.complete_rows(summary).count()
    assert sum(r["track_count"] for r in summary.collect()) == study.read_cohort(
        spark, f"{scratch_dir}/cohort").select("track_id").distinct().count()
