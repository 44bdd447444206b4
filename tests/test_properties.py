"""Properties that hold for any input: generated chart rows, checked with hypothesis."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chartscope.operators import cohort as C
from chartscope.operators import metrics as M
from chartscope.operators import quality as Q
from chartscope.operators import reports as R
from chartscope.sources.schemas import CHART_SCHEMA
from tests import golden

# Generated rows are made up: a few tracks, markets, days and stream spellings.
tracks = st.sampled_from(["A1", "B2", "C3", "D4", "Z9"])
markets = st.sampled_from(["South Korea", " south KOREA ", "Japan", "Peru ", "Global"])
days = st.sampled_from(["2021-01-01", "2021-01-31", "2021-02-28", "2020-12-31", "2021/03/04",
                        "2021-02-30", None])
streams = st.sampled_from(["10", " 20.0", "", "n/a", None, "-3.5", "7"])
row = st.tuples(
    st.sampled_from(["A", "A (Remix)", None]), st.just("1"), days, st.just("x"),
    tracks.map(lambda t: golden.BASE + "/track/" + t), markets, st.just("top200"),
    st.just(None), streams,
)
rows = st.lists(row, min_size=0, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


@SETTINGS
@given(rows)
def test_partitioning_changes_no_result(spark, data):
    charts = spark.createDataFrame(data, CHART_SCHEMA)
    features = golden.track_features(spark)
    a = M.region_longevity(C.frame_cohort(charts, features))
    b = M.region_longevity(C.frame_cohort(charts.repartition(3), features.repartition(2)))
    assert _sorted(a) == _sorted(b)


@SETTINGS
@given(rows)
def test_semi_join_adds_no_rows(spark, data):
    charts = spark.createDataFrame(data, CHART_SCHEMA)
    year_rows = charts.where(charts.date.startswith("2021")).count()
    assert C.cohort_by_track(charts).count() <= year_rows
    assert C.cohort_by_url(charts).count() <= year_rows


@SETTINGS
@given(rows)
def test_month_counts_add_up_to_valid_rows(spark, data):
    from chartscope.operators.prepare import drop_invalid_dates

    charts = spark.createDataFrame(data, CHART_SCHEMA)
    total = sum(r["row_count"] for r in Q.rows_per_month(charts).collect())
    assert total == drop_invalid_dates(charts).count()


@SETTINGS
@given(st.lists(st.tuples(st.floats(0, 1), st.floats(-5, 5), st.floats(50, 200)), min_size=1, max_size=25))
def test_minmax_scaled_values_stay_in_unit_interval(spark, values):
    data = [(f"R{i}", d, e, t, 100 - i) for i, (d, e, t) in enumerate(values)]
    df = spark.createDataFrame(data, "region string, dance double, energy double, tempo double, cnt bigint")
    for r in R.report_feature_matrix(df, n=20).collect():
        for c in ("danceability", "energy", "tempo"):
            assert r[c] is None or -1e-12 <= r[c] <= 1 + 1e-12
