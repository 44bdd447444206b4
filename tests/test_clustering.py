"""Style clustering: recovery of planted groups, laws of the assignment, errors."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from chartscope.operators import clustering as K
from chartscope.sources.schemas import COHORT_COLUMNS

# Four made-up, well separated audio styles (danceability, energy, tempo, valence, acousticness).
STYLES = [
    (0.2, 0.2, 80.0, 0.2, 0.8),
    (0.8, 0.8, 80.0, 0.8, 0.1),
    (0.2, 0.8, 160.0, 0.2, 0.1),
    (0.8, 0.2, 160.0, 0.8, 0.8),
]


def _cohort(spark, tracks_per_style=12, rows_per_track=3):
    rows = []
    for s, style in enumerate(STYLES):
        for t in range(tracks_per_style):
            jitter = (t % 3 - 1) * 0.01
            d, e, tempo, v, a = style
            for k in range(rows_per_track):
                values = {c: None for c in COHORT_COLUMNS}
                values.update({
                    "track_id": f"S{s}T{t:02d}", "title": f"Song {s}-{t}", "rank": "1",
                    "region": ["Japan", "Peru", "Chile"][k % 3], "chart": "top200",
                    "streams": 100 + k, "danceability": d + jitter, "energy": e - jitter,
                    "tempo": tempo + 10 * jitter, "valence": v, "acousticness": a,
                    "loudness": -5.0, "speechiness": 0.1, "instrumentalness": 0.0, "liveness": 0.1,
                })
                rows.append(values)
    schema = ("track_id string, title string, rank string, date date, artist string, url string, "
              "region string, chart string, trend string, streams bigint, name string, album string, "
              "album_id string, artists string, artist_ids string, track_number string, "
              "disc_number string, explicit string, danceability double, energy double, "
              "song_key string, loudness double, mode string, speechiness double, "
              "acousticness double, instrumentalness double, liveness double, valence double, "
              "tempo double, duration_ms string, time_signature string, song_year string, "
              "release_date string")
    return spark.createDataFrame([tuple(r[c] for c in COHORT_COLUMNS) for r in rows], schema)


def test_one_row_per_track_is_whole_and_stable(spark):
    cohort = _cohort(spark)
    a = K.one_row_per_track(cohort)
    assert a.count() == cohort.select("track_id").distinct().count()
    assert a.columns == cohort.columns
    assert a.subtract(cohort).count() == 0  # every kept row is one whole cohort row
    b = K.one_row_per_track(cohort.repartition(5))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_planted_styles_are_recovered(spark):
    clusters = K.fit_style_clusters(_cohort(spark))
    labels = {r["track_id"]: r["cluster"] for r in clusters.labels().collect()}
    groups = {}
    for track, label in labels.items():
        groups.setdefault(track[:2], set()).add(label)
    assert all(len(v) == 1 for v in groups.values())
    assert len({next(iter(v)) for v in groups.values()}) == 4
    assert set(labels.values()) == {0, 1, 2, 3}


def test_each_track_is_nearest_its_own_centre(spark):
    clusters = K.fit_style_clusters(_cohort(spark))
    centres = {r["cluster"]: [r[f"centre_{c}"] for c in clusters.features] for r in clusters.centres().collect()}
    scaled = K.scaled_vectors(clusters).join(clusters.labels(), "track_id").collect()
    for r in scaled:
        x = [r[f"scaled_{c}"] for c in clusters.features]
        dist = {k: math.dist(x, v) for k, v in centres.items()}
        assert dist[r["cluster"]] <= min(dist.values()) + 1e-9


def test_summary_and_totals_add_up(spark):
    cohort = _cohort(spark)
    clusters = K.fit_style_clusters(cohort)
    summary = K.cluster_summary(clusters.assigned).collect()
    assert sum(r["track_count"] for r in summary) == 48
    assert [r["cluster"] for r in summary] == sorted(r["cluster"] for r in summary)
    kept = K.cluster_region_streams(clusters.assigned).agg(F.sum("total_streams")).first()[0]
    assert kept == clusters.tracks.agg(F.sum("streams")).first()[0]
    every = K.cluster_region_streams_all_rows(clusters.labels(), cohort).agg(F.sum("total_streams")).first()[0]
    assert every == cohort.agg(F.sum("streams")).first()[0]


def test_scaled_features_have_unit_deviation(spark):
    scaled = K.scaled_style_features(K.one_row_per_track(_cohort(spark)))
    stats = scaled.agg(*[F.stddev_samp(f"scaled_{c}").alias(c) for c in K.STYLE_FEATURES]).first()
    for c in K.STYLE_FEATURES:
        assert stats[c] == pytest.approx(1.0)


def test_constant_feature_scales_to_zero(spark):
    cohort = _cohort(spark).withColumn("acousticness", F.lit(0.5))
    scaled = K.scaled_style_features(K.one_row_per_track(cohort))
    assert {r[0] for r in scaled.select("scaled_acousticness").collect()} == {0.0}


def test_fewer_tracks_than_k_fails_clearly(spark):
    cohort = _cohort(spark).where(F.col("track_id").isin("S0T00", "S1T00", "S2T00"))
    with pytest.raises(ValueError, match="at least 4 tracks"):
        K.fit_style_clusters(cohort)


def _ari(a, b):
    from collections import Counter
    from math import comb

    n = len(a)
    cells = Counter(zip(a, b))
    rows, cols = Counter(a), Counter(b)
    s_cells = sum(comb(v, 2) for v in cells.values())
    s_rows = sum(comb(v, 2) for v in rows.values())
    s_cols = sum(comb(v, 2) for v in cols.values())
    expected = s_rows * s_cols / comb(n, 2)
    return (s_cells - expected) / ((s_rows + s_cols) / 2 - expected)


def test_label_agreement_matches_brute_force(spark):
    import random

    rnd = random.Random(5)
    a = [rnd.randrange(4) for _ in range(200)]
    b = [x if rnd.random() < 0.7 else rnd.randrange(4) for x in a]
    la = spark.createDataFrame([(f"t{i}", x) for i, x in enumerate(a)], "track_id string, cluster int")
    lb = spark.createDataFrame([(f"t{i}", x) for i, x in enumerate(b)], "track_id string, cluster int")
    (row,) = K.label_agreement(la, lb).collect()
    assert row["tracks"] == 200
    assert row["adjusted_rand"] == pytest.approx(_ari(a, b), rel=1e-9)
    renamed = lb.withColumn("cluster", (F.col("cluster") + 1) % 4)
    assert K.label_agreement(lb, renamed).first()["adjusted_rand"] == pytest.approx(1.0)


def test_planted_styles_are_stable_across_seeds(spark):
    cohort = _cohort(spark)
    a = K.fit_style_clusters(cohort, seed=42)
    b = K.fit_style_clusters(cohort, seed=7, partitions=3)
    assert K.label_agreement(a.labels(), b.labels()).first()["adjusted_rand"] == pytest.approx(1.0)
