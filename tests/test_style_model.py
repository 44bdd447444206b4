"""The stored style model and the comparison of fits, against computations by hand."""

from __future__ import annotations

import math
import os
import random

import pytest

from chartscope.operators import clustering as K
from chartscope.operators.prepare import type_features
from chartscope.operators.style_model import compare_fits, label_tracks, save_style_model
from chartscope.plans import jobs
from chartscope.sources.schemas import FEATURE_COLUMNS, STYLE_FEATURES

COHORT = "track_id string, region string, streams bigint, " + ", ".join(f"{f} double" for f in STYLE_FEATURES)


@pytest.fixture(scope="module")
def cohort(spark):
    """Made-up tracks around three styles; their acousticness is the same everywhere."""
    rng = random.Random(2)
    rows = []
    for i in range(90):
        near = [(0.2, 0.3, 80.0, 0.4), (0.8, 0.7, 150.0, 0.9), (0.5, 0.1, 110.0, 0.1)][i % 3]
        rows.append((f"T{i:03d}", "Peru", i, *[x * (1 + rng.gauss(0, 0.05)) for x in near], 0.5))
    return spark.createDataFrame([*rows, *rows[:9]], COHORT)


def distances(row, scales, centres):
    own = [row[f] / s if s else 0.0 for f, s in zip(STYLE_FEATURES, scales, strict=True)]
    return [math.dist(own, c) for c in centres]


def test_labels_come_from_the_stored_model(spark, cohort, scratch_dir):
    path = f"{scratch_dir}/model"
    save_style_model(K.fit_style_clusters(cohort, k=2), path)
    save_style_model(K.fit_style_clusters(cohort, k=3), path)
    model = spark.read.parquet(path).orderBy("cluster").collect()
    assert [m.cluster for m in model] == [0, 1, 2]
    rows = [{c: None for c in FEATURE_COLUMNS} | {"id": f"F{i}"} | dict(zip(STYLE_FEATURES, [str(0.1 * i), "0.4", str(60 + 9 * i), "0.5", "0.2"]))
            for i in range(12)]
    rows += [dict(rows[3]), rows[4] | {"tempo": "NaN"}, rows[5] | {"energy": "n/a"}, rows[6] | {"id": None}]
    export = spark.createDataFrame([tuple(r[c] for c in FEATURE_COLUMNS) for r in rows], ", ".join(f"{c} string" for c in FEATURE_COLUMNS))
    found = label_tracks(export, path).collect()
    assert sorted(str(r.id) for r in found) == sorted([*(f"F{i}" for i in range(12)), "F3", "None"])
    for r in found:
        far = distances(r, model[0].scales, [m.centre for m in model])
        assert math.isclose(r.distance, min(far)) and math.isclose(far[r.cluster], min(far))


def test_fits_compare_as_by_hand(spark, cohort):
    rows = {r.k: r for r in compare_fits(cohort, range(2, 11)).collect()}
    assert sorted(rows) == list(range(2, 11)) and max(rows, key=lambda k: rows[k].silhouette) == 3
    clusters = K.fit_style_clusters(cohort, k=4)
    labels = {r.track_id: r.cluster for r in clusters.labels().collect()}
    points = {r.track_id: tuple(r)[1:] for r in K.scaled_vectors(clusters).collect()}
    far = {(a, b): math.dist(points[a], points[b]) ** 2 for a in points for b in points}
    total = 0.0
    for t in points:
        means = {}
        for c in set(labels.values()):
            others = [o for o in points if labels[o] == c and o != t]
            if others:
                means[c] = sum(far[t, o] for o in others) / len(others)
        own = means.pop(labels[t], None)
        other = min(means.values())
        total += 0 if own is None else (other - own) / max(own, other)
    assert math.isclose(rows[4].silhouette, total / len(points), rel_tol=1e-9)
    assert math.isclose(rows[4].total, (len(points) - 1) * 4) and rows[4].tracks == len(points)
    centres = [tuple(r)[1:] for r in clusters.centres().collect()]
    assert math.isclose(rows[4].cost, sum(min(math.dist(p, c) ** 2 for c in centres) for p in points.values()), rel_tol=1e-9)
    assert rows[4].smallest == min(list(labels.values()).count(c) for c in set(labels.values()))


def test_few_tracks_leave_few_fits(spark, cohort):
    some = cohort.where("track_id in ('T000', 'T001', 'T002')")
    assert [(r.k, r.tracks) for r in compare_fits(some, range(2, 11)).collect()] == [(2, 3), (3, 3)]
    assert compare_fits(cohort.limit(0), range(2, 11)).count() == 0


def test_a_changed_input_changes_the_next_fit(spark, cohort, scratch_dir):
    path = os.path.join(scratch_dir, "cohort")
    cohort.write.parquet(path)
    assert K.fit_style_clusters(spark.read.parquet(path)).labels().count() == 90
    cohort.where("streams < 50").write.mode("overwrite").parquet(path)
    assert K.fit_style_clusters(spark.read.parquet(path)).labels().count() == 50


def test_the_whole_export_is_labelled(spark, tiny_dir):
    labelled = jobs.label_catalogue_styles(spark, tiny_dir)
    export = type_features(jobs._t(spark, tiny_dir).features())
    complete = export.where(" and ".join(f"{f} is not null and not isnan({f})" for f in STYLE_FEATURES))
    assert labelled.count() == complete.count() > 0
    assert {r[0] for r in labelled.select("cluster").distinct().collect()} <= {0, 1, 2, 3}
