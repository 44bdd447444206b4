"""Nearest tracks by sound, compared with all distances worked out one by one."""

from __future__ import annotations

import math
from statistics import stdev

import pytest
from chartscope.operators.prepare import drop_incomplete_features
from chartscope.plans import jobs
from chartscope.sources.schemas import AUDIO_FEATURES, FEATURE_COLUMNS, STYLE_FEATURES, text_schema


def brute_force(features, tracks, k):
    """Distances of the k nearest other ids of each track."""
    rows = {(r.id, *(r[c] for c in STYLE_FEATURES)) for r in drop_incomplete_features(features).collect()}
    rows = [r for r in rows if all(map(math.isfinite, r[1:]))]
    spread = [stdev(column) if len(rows) > 1 else 0 for column in list(zip(*rows, strict=True))[1:]]
    points = {}
    for name, *values in rows:
        points.setdefault(name, []).append([v / s if s else 0.0 for v, s in zip(values, spread, strict=True)])
    return {
        t: {o: min(math.dist(a, b) for a in points[t] for b in points[o]) for o in points if o != t}
        for t in tracks if t in points
    }


def check(found, distances, k):
    got = {}
    for r in sorted(found, key=lambda r: r.position):
        got.setdefault(r.track_id, []).append(r)
    assert got.keys() == {t for t, others in distances.items() if others}
    for track, rows in got.items():
        assert [r.position for r in rows] == list(range(1, min(k, len(distances[track])) + 1))
        assert len({r.similar_id for r in rows}) == len(rows)
        assert [r.distance for r in rows] == pytest.approx(sorted(distances[track].values())[:k], abs=1e-9)
        assert [r.distance for r in rows] == pytest.approx([distances[track][r.similar_id] for r in rows], abs=1e-9)


def made_up(spark, rows):
    values = [{**dict.fromkeys(FEATURE_COLUMNS), **dict.fromkeys(AUDIO_FEATURES, "0.5"), **row} for row in rows]
    return spark.createDataFrame([tuple(v[c] for c in FEATURE_COLUMNS) for v in values], text_schema(FEATURE_COLUMNS))


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_seed_tracks_of_the_tables(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    tracks = [r.track_id for r in jobs.seed_tracks(spark, tables_dir).collect()]
    features = spark.read.parquet(f"{tables_dir}/track_features.parquet")
    check(jobs.similar_tracks(spark, tables_dir).collect(), brute_force(features, tracks, 10), 10)


def test_blocks_are_not_broadcast(spark, tiny_dir):
    plan = jobs.similar_tracks(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [block" in plan and "BroadcastHashJoin [block" not in plan
