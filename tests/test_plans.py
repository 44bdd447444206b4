"""Physical plans: pushdown, pruning, checked broadcasts, no Python in the hot path."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from chartscope.operators import cohort as C
from chartscope.operators import metrics as M
from chartscope.operators.joins import bounded_side
from chartscope.operators.quality import duplicate_chart_rows
from chartscope.plans import jobs
from chartscope.sources.months import read_months, write_months
from chartscope.sources.tables import ChartTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_and_columns_reach_the_scan(spark, small_dir):
    t = ChartTables(spark, small_dir)
    df = M.region_longevity(C.frame_cohort(t.charts(), t.features()))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    plan = _plan(df)
    assert "StringStartsWith(date,2021)" in plan
    assert "ReadSchema: struct<title:string,date:string,url:string,region:string>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Join" in text


def test_seed_feature_side_is_broadcast_when_small(spark, small_dir):
    t = ChartTables(spark, small_dir)
    plan = _plan(C.frame_cohort(t.charts(), t.features()))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_large_side_is_not_broadcast(spark, small_dir):
    t = ChartTables(spark, small_dir)
    side = bounded_side(t.features(), max_rows=10)
    joined = t.charts().withColumnRenamed("url", "id").join(side, "id")
    assert "ResolvedHint (strategy=broadcast)" not in joined._jdf.queryExecution().analyzed().toString()


def test_cohort_by_track_is_a_semi_join(spark, small_dir):
    t = ChartTables(spark, small_dir)
    plan = _plan(C.cohort_by_track(t.charts()))
    assert "LeftSemi" in plan


def test_concentration_uses_partial_aggregation(spark, small_dir):
    t = ChartTables(spark, small_dir)
    plan = _plan(M.track_concentration(C.frame_cohort(t.charts(), t.features())))
    assert plan.count("HashAggregate") >= 3


def test_salted_join_keeps_every_pair_once(spark):
    from chartscope.operators.joins import join_bounded, salted_join

    big = spark.createDataFrame(
        [("hot", i) for i in range(200)] + [("cold", 1), ("none", 2), (None, 3)], "k string, v int"
    )
    small = spark.createDataFrame([("hot", "a"), ("hot", "b"), ("cold", "c")], "k string, w string")
    plain = sorted(map(tuple, big.join(small, "k").collect()))
    salted = sorted(map(tuple, salted_join(big, small, "k", "inner", salts=7).collect()))
    assert salted == plain and len(plain) == 401
    semi = salted_join(big, small, "k", "left_semi", salts=7)
    assert sorted(map(tuple, semi.collect())) == sorted(map(tuple, big.join(small, "k", "left_semi").collect()))
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    try:
        joined = join_bounded(big, small, "k", "inner", max_rows=1, salts=5)
        assert "_salt" in joined._jdf.queryExecution().analyzed().toString()
        assert sorted(map(tuple, joined.collect())) == plain
    finally:
        spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_only_hot_keys_are_split(spark, how):
    from chartscope.operators.joins import hot_keys, salted_join

    big = spark.createDataFrame([(7 if i % 2 else i, i) for i in range(400)] + [(None, 1)] * 90, "k int, v int")
    small = spark.createDataFrame([(7, "a"), (7, "b"), (4, "c"), (999, "d"), (None, "e")], "k long, w string")
    assert sorted(r._ways for r in hot_keys(big, ["k"], 100, 30).collect()) == [3, 7]  # 90 rows without key, 200 of key 7
    assert [r._ways for r in hot_keys(big, ["k"], 5, 100).collect()] == [2]
    salted = salted_join(big, small, "k", how, rows_per_salt=30)
    plain = big.join(small, "k", how)
    assert salted.columns == plain.columns
    assert sorted(map(str, salted.collect())) == sorted(map(str, plain.collect()))
    assert salted_join(big.limit(0), small, "k", how).count() == 0


def test_months_are_written_without_sorting_whole_tasks(spark, small_dir, scratch_dir, monkeypatch):
    name, save, during = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.save, []

    def noted(writer, *args, **kwargs):
        during.append(int(spark.conf.get(name)))
        return save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", noted)
    before = spark.conf.get(name)
    write_months(ChartTables(spark, small_dir).charts(), scratch_dir)
    months = read_months(spark, scratch_dir).select("ym").distinct().count()
    assert during and during[0] >= months > 1
    assert spark.conf.get(name) == before


def test_chart_rows_are_dealt_out_before_duplicates_are_counted(spark, small_dir):
    plan = _plan(duplicate_chart_rows(ChartTables(spark, small_dir).charts()))
    assert "HashAggregate" in plan and "HashAggregate" not in plan[plan.index("Exchange"):]


def test_years_are_summed_up_before_they_are_joined(spark, tiny_dir, monkeypatch):
    from chartscope.operators import joins

    expected = jobs.yearly_region_longevity(spark, tiny_dir).collect()
    monkeypatch.setattr(joins, "fits_broadcast", lambda *a, **k: False)
    found = jobs.yearly_region_longevity(spark, tiny_dir)
    assert joins.SALT not in found._jdf.queryExecution().optimizedPlan().toString()
    assert found.collect() == expected


def test_large_partitions_are_stored_in_several_files(spark, scratch_dir):
    from chartscope.sources.files import small_reads, write_parquet

    write_parquet(spark.range(1000).coalesce(1), f"{scratch_dir}/rows", rows_per_file=100)
    assert len(spark.read.parquet(f"{scratch_dir}/rows").inputFiles()) == 10
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with small_reads(spark):
        assert int(spark.conf.get("spark.sql.files.maxPartitionBytes")) == 16 * 1024 * 1024
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
