"""Market comparisons and questions in SQL, on chart rows made up for these tests."""

from __future__ import annotations

from datetime import date

from chartscope.operators import markets
from chartscope.sources.catalog import TOP_SONGS_SQL, sql_over
from chartscope.sources.schemas import CHART_COLUMNS, text_schema


def charts(spark, rows):
    """Rows of (track, region, date, rank)."""
    values = [
        {"title": "t", "rank": rank, "date": day, "artist": "a", "url": track and f"https://x/track/{track}",
         "region": region, "chart": "top200", "trend": "", "streams": "1"}
        for track, region, day, rank in rows
    ]
    return spark.createDataFrame([tuple(v[c] for c in CHART_COLUMNS) for v in values], text_schema(CHART_COLUMNS))


ROWS = [
    ("A", "South Korea", "2021-01-31", "3"), ("A", " south korea ", "2021-02-01", "1"),
    ("A", "South Korea", "2021-02-01", "2"), ("A", "South Korea", "2021-02-03", "x"),
    ("A", "Japan", "2020-12-31", "9"), ("A", "Japan", "2021-02-09", "9"), ("B", "Japan", "2021-03-01", "1"),
    ("B", "South Korea", "2021-03-01", "1"), ("C", "Peru", "2021-03-01", "1"), ("C", "Japan", "2021-03-01", None),
    (None, "Peru", "2021-03-01", "1"), ("A", "Peru", "no day", "1"),
]


def test_overlap_counts_each_track_once(spark):
    got = {(r.market_a, r.market_b): tuple(r)[2:] for r in markets.market_overlap(charts(spark, ROWS)).collect()}
    assert got == {
        ("japan", "peru"): (3, 1, 1, 1 / 3),
        ("japan", "south korea"): (3, 2, 2, 2 / 3),
    }


def test_lag_is_negative_where_a_song_came_first(spark):
    got = [tuple(r) for r in markets.market_arrival_lag(charts(spark, ROWS)).collect()]
    assert got == [("japan", 2, -15.5, 1, 1, 0)]


def test_a_free_day_ends_a_run(spark):
    runs = markets.track_chart_runs(charts(spark, ROWS)).where("track_id = 'A' and market = 'south korea'")
    assert sorted(tuple(r)[3:] for r in runs.collect()) == [
        (date(2021, 1, 31), date(2021, 2, 1), 2, 1), (date(2021, 2, 3), date(2021, 2, 3), 1, None)]


def test_nothing_charted(spark):
    none = charts(spark, [])
    for measure in (markets.market_overlap, markets.market_arrival_lag, markets.track_chart_runs):
        assert measure(none).collect() == []


def test_top_songs_count_days_not_rows(spark):
    day = date(2021, 5, 1)
    rows = [("R", "top200", "A", "t", " 1", day), ("R", "top200", "A", "t", "1.0", day),
            ("R", "top200", "B", "t", "2", day), ("R", "top200", "B", "t", "1", None)]
    cohort = spark.createDataFrame(rows, "region string, chart string, track_id string, title string, rank string, date date")
    assert [tuple(r) for r in sql_over(spark, cohort, "cohort", TOP_SONGS_SQL).collect()] == [
        ("R", "top200", "A", "t", 1, day, day)]
