"""Streaming jobs reach the batch answers, across late rows, late seeds and restarts."""

from __future__ import annotations

from chartscope.operators import cohort as C
from chartscope.operators import metrics as M
from chartscope.operators import quality as Q
from chartscope.sources.months import month_rows
from chartscope.sources.schemas import CHART_SCHEMA
from chartscope.streaming import charts as S
from tests import golden
from tests.compare import diff

# Made-up deliveries.  The first holds a Japanese row of A1 before A1 ever charts in
# the seed market; the second brings the seed rows; the third brings late rows dated
# long before their neighbours.
U = golden.BASE + "/track/"
DELIVERIES = [
    [("A", "1", "2021-03-01", "x", U + "A1", "Japan", "top200", None, "50"),
     ("B", "1", "2021-03-01", "x", U + "B2", "Japan", "top200", None, "40"),
     ("B", "1", "2021-03-02", "x", U + "B2", "Japan", "top200", None, "41")],
    [("A", "1", "2021-03-05", "x", U + "A1", "South Korea", "top200", None, "10"),
     ("A", "1", "2021-03-09", "x", U + "A1", " south KOREA ", "viral50", None, None),
     ("A", "1", "2021-03-02", "x", U + "A1", "Japan", "top200", None, "55"),
     ("C", "1", "bad", "x", U + "C3", "South Korea", "top200", None, "3")],
    [("A", "1", "2021-01-02", "x", U + "A1", "Japan", "top200", None, "60"),
     ("B", "1", "2021-01-01", "x", U + "B2", "Korea, Republic of", "top200", None, "1"),
     ("A", "1", "2017-05-05", "x", U + "A1", "Peru", "top200", None, "9")],
]


def _deliver(spark, source, rows):
    spark.createDataFrame(rows, CHART_SCHEMA).coalesce(1).write.mode("append").parquet(source)


def _all_rows(spark):
    return spark.createDataFrame([r for d in DELIVERIES for r in d], CHART_SCHEMA)


def _run_per_delivery(spark, scratch_dir, start):
    source = f"{scratch_dir}/source"
    for rows in DELIVERIES:  # per delivery: new files arrive, the job restarts from its checkpoint
        _deliver(spark, source, rows)
        start(S.read_chart_stream(spark, source))


def test_stream_month_split_matches_batch(spark, scratch_dir):
    _run_per_delivery(spark, scratch_dir, lambda s: S.stream_month_split(
        s, f"{scratch_dir}/months", f"{scratch_dir}/ck"))
    got = S.read_streamed_months(spark, f"{scratch_dir}/months").collect()
    want = month_rows(_all_rows(spark)).collect()
    assert not diff([tuple(r) for r in got], [tuple(r) for r in want])


def test_stream_rows_per_month_counts_late_rows(spark, scratch_dir):
    _run_per_delivery(spark, scratch_dir, lambda s: S.stream_rows_per_month(
        s, f"{scratch_dir}/counts", f"{scratch_dir}/ck"))
    got = {r["ym"]: r["row_count"] for r in S.latest_month_counts(spark, f"{scratch_dir}/counts").collect()}
    want = {r["ym"]: r["row_count"] for r in Q.rows_per_month(_all_rows(spark)).collect()}
    assert got == want == {"2017-05": 1, "2021-01": 2, "2021-03": 6}


def test_stream_frame_cohort_admits_rows_of_later_seeds(spark, scratch_dir):
    features = golden.track_features(spark)
    _run_per_delivery(spark, scratch_dir, lambda s: S.stream_frame_cohort(
        s, features, f"{scratch_dir}/state", f"{scratch_dir}/ck"))
    got = S.read_streamed_cohort(spark, f"{scratch_dir}/state")
    want = C.frame_cohort(_all_rows(spark), features, 2021, "korea")
    assert got.columns == want.columns
    assert not diff([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    # B2 became a seed only in the last delivery: its two early Japanese rows are in.
    assert got.where("track_id = 'B2'").count() == 3


def test_stream_region_longevity_matches_batch(spark, scratch_dir):
    features = golden.track_features(spark)
    _run_per_delivery(spark, scratch_dir, lambda s: S.stream_chart_spans(
        s, f"{scratch_dir}/spans", f"{scratch_dir}/ck"))
    got = S.longevity_from_chart_spans(spark, f"{scratch_dir}/spans", features)
    want = M.region_longevity(C.frame_cohort(_all_rows(spark), features, 2021, "korea"))
    assert not diff([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    japan = {r["region"]: r for r in got.collect()}["Japan"]
    assert japan["avg_chart_days"] == (59 + 1) / 2  # the late January row moved A1's first day


def test_replayed_batch_is_idempotent(spark, scratch_dir):
    features = golden.track_features(spark)
    source = f"{scratch_dir}/source"
    _deliver(spark, source, [r for d in DELIVERIES for r in d])
    for _ in range(2):  # the second start finds nothing new and adds nothing
        S.stream_frame_cohort(S.read_chart_stream(spark, source), features,
                              f"{scratch_dir}/state", f"{scratch_dir}/ck")
    got = S.read_streamed_cohort(spark, f"{scratch_dir}/state").count()
    assert got == C.frame_cohort(_all_rows(spark), features, 2021, "korea").count()


def test_snapshots_give_the_same_state(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(S, "SNAPSHOT_EVERY", 2)
    _run_per_delivery(spark, scratch_dir, lambda s: S.stream_rows_per_month(
        s, f"{scratch_dir}/counts", f"{scratch_dir}/ck"))
    import glob

    assert glob.glob(f"{scratch_dir}/counts_snapshots/upto=1/*.parquet")
    got = {r["ym"]: r["row_count"] for r in S.latest_month_counts(spark, f"{scratch_dir}/counts").collect()}
    assert got == {"2017-05": 1, "2021-01": 2, "2021-03": 6}


def _forget_last_commit(checkpoint_dir):
    """Make the next start replay the last batch, as after a crash before its commit."""
    import glob
    import os

    commits = sorted(glob.glob(f"{checkpoint_dir}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    for path in (last, os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")):
        if os.path.exists(path):
            os.remove(path)  # files this test's own run wrote
    return int(os.path.basename(last))


def test_crash_before_commit_replays_without_duplicates(spark, scratch_dir):
    features = golden.track_features(spark)
    ck = f"{scratch_dir}/ck"
    _run_per_delivery(spark, scratch_dir, lambda s: S.stream_frame_cohort(
        s, features, f"{scratch_dir}/state", ck))
    before = sorted(map(tuple, S.read_streamed_cohort(spark, f"{scratch_dir}/state").collect()), key=repr)
    replayed = _forget_last_commit(ck)
    S.stream_frame_cohort(S.read_chart_stream(spark, f"{scratch_dir}/source"), features,
                          f"{scratch_dir}/state", ck)
    after = sorted(map(tuple, S.read_streamed_cohort(spark, f"{scratch_dir}/state").collect()), key=repr)
    assert replayed >= 1 and after == before


def test_crash_before_commit_month_split(spark, scratch_dir):
    ck = f"{scratch_dir}/ck"
    _run_per_delivery(spark, scratch_dir, lambda s: S.stream_month_split(s, f"{scratch_dir}/months", ck))
    n = S.read_streamed_months(spark, f"{scratch_dir}/months").count()
    _forget_last_commit(ck)
    S.stream_month_split(S.read_chart_stream(spark, f"{scratch_dir}/source"), f"{scratch_dir}/months", ck)
    assert S.read_streamed_months(spark, f"{scratch_dir}/months").count() == n


def test_batches_are_written_without_sorting_them_by_month(spark, scratch_dir, monkeypatch):
    from pyspark.sql import DataFrameWriter

    from chartscope.streaming import charts

    open_folders, store = [], DataFrameWriter.parquet

    def parquet(self, path, *args, **kwargs):
        open_folders.append(int(self._spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        return store(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    charts._write_batch(spark.range(5).selectExpr("id", "'2021-01' ym"), f"{scratch_dir}/batches", 0, also=("ym",))
    assert open_folders == [120]
