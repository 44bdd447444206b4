"""Approximate measures against brute-force exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from chartscope.functions.columns import track_id_from_url
from chartscope.operators import approx as A
from chartscope.operators import cohort as C
from chartscope.sources.tables import ChartTables


def test_distinct_tracks_within_five_percent(spark, small_dir):
    charts = ChartTables(spark, small_dir).charts()
    got = {r["region"]: r for r in A.approx_region_track_counts(charts).collect()}
    ids = charts.select("region", track_id_from_url("url").alias("t"))
    exact = {
        r["region"]: (r["n"], r["rows"])
        for r in ids.groupBy("region").agg(
            F.countDistinct(F.when(F.col("t") != "", F.col("t"))).alias("n"),
            F.count(F.lit(1)).alias("rows"),
        ).collect()
    }
    assert set(got) == set(exact)
    for region, (n, rows) in exact.items():
        assert got[region]["rows"] == rows
        assert abs(got[region]["approx_tracks"] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, small_dir):
    t = ChartTables(spark, small_dir)
    cohort = C.frame_cohort(t.charts(), t.features())
    got = {r["region"]: r for r in A.approx_region_stream_quantiles(cohort).collect()}
    values = {}
    for r in cohort.where("streams IS NOT NULL").select("region", "streams").collect():
        values.setdefault(r["region"], []).append(r["streams"])
    assert set(got) == set(values)
    for region, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[region]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            v = got[region][col]
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, f"{region} {col} is not a value of the region"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
        assert got[region]["p50"] <= got[region]["p90"]


def test_monthly_quantiles_within_rank_error(spark, small_dir):
    t = ChartTables(spark, small_dir)
    cohort = C.frame_cohort(t.charts(), t.features())
    got = {(r["region"], r["ym"]): r for r in A.monthly_region_stream_quantiles(cohort).collect()}
    values = {}
    for r in cohort.where("streams IS NOT NULL AND date IS NOT NULL").select("region", "date", "streams").collect():
        values.setdefault((r["region"], r["date"].strftime("%Y-%m")), []).append(r["streams"])
    assert set(got) == set(values)
    for key, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[key]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            ranks = [i + 1 for i, x in enumerate(xs) if x == got[key][col]]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1e-9
