"""Clean feature rows, stand-ins for lost tracks, artists and audits, on made-up exports."""

from __future__ import annotations

from collections import Counter

import pytest

from chartscope.functions.columns import quoted_list
from chartscope.operators import catalogue, duckdb_sql, quality
from chartscope.plans import jobs
from chartscope.sources.schemas import AUDIO_FEATURES, CHART_COLUMNS, FEATURE_COLUMNS, text_schema
from tests.compare import diff, duckdb_rows


def features(spark, rows):
    """Rows of overrides; every other audio value is 0.5 and every other text NULL."""
    values = [{**dict.fromkeys(FEATURE_COLUMNS), **dict.fromkeys(AUDIO_FEATURES, "0.5"), **row} for row in rows]
    return spark.createDataFrame([tuple(v[c] for c in FEATURE_COLUMNS) for v in values], text_schema(FEATURE_COLUMNS))


def charts(spark, rows):
    values = [{**dict.fromkeys(CHART_COLUMNS), "chart": "top200", "region": "Peru", "date": "2021-01-05", **row} for row in rows]
    return spark.createDataFrame([tuple(v[c] for c in CHART_COLUMNS) for v in values], text_schema(CHART_COLUMNS))


def test_quoted_lists(spark):
    long = "[" + ", ".join(["'x'"] * 50_000) + "]"
    texts = ["['A', \"B's, C\"]", "[]", " [ 'a' ,'' ] ", "['a' 'b']", "'a'", "['a'] x", "['B's']", "", None, long]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.items for r in table.select("i", quoted_list("t").alias("items")).orderBy("i").collect()]
    assert got == [["A", "B's, C"], [], ["a", ""], None, None, None, None, None, None, ["x"] * 50_000]


def test_every_feature_row_is_kept_or_rejected_once(spark, monkeypatch):
    monkeypatch.setattr(catalogue, "REPEATS_AT_ONCE", 3)
    one, other = {"id": "a", "name": "x"}, {"id": "a", "name": "y"}
    rows = [one] * 9 + [other] * 2 + [{"id": "a", "tempo": "NaN"}, {"id": "b", "name": None}, {"id": None}, {"id": None}]
    table = features(spark, rows)
    kept = catalogue.one_row_per_id(table)
    assert sorted((r.id, r.name) for r in kept.collect()) == [("a", "x"), ("b", None)]
    rejected = catalogue.rejected_feature_rows(table)
    assert rejected.columns == [*FEATURE_COLUMNS, "reason"]
    assert Counter((r.id, r.name, r.reason) for r in rejected.collect()) == {
        ("a", "x", "copy"): 8, ("a", "y", "conflict"): 2, ("a", None, "incomplete"): 1, (None, None, "incomplete"): 2}
    assert sorted(kept.union(rejected.drop("reason")).collect(), key=str) == sorted(table.collect(), key=str)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_clean_export_replaces_an_earlier_one(spark, request, folder, scratch_dir):
    tables_dir = request.getfixturevalue(folder)
    jobs.clean_feature_export(spark, tables_dir, scratch_dir)
    clean = jobs.clean_feature_export(spark, tables_dir, scratch_dir)
    complete = jobs.drop_incomplete_features(spark, tables_dir)
    assert clean.dtypes == complete.dtypes
    assert clean.count() == complete.select("id").distinct().count() == clean.select("id").distinct().count()
    assert clean.exceptAll(complete).count() == 0
    rejected = spark.read.parquet(f"{scratch_dir}/rejected_features")
    assert clean.count() + rejected.count() == spark.read.parquet(f"{tables_dir}/track_features.parquet").count()


def test_stand_ins_need_title_and_artists(spark):
    lost = {"url": "https://x/track/L", "title": " Song ", "artist": "A, B's"}
    rows = [lost, lost, {**lost, "title": "Song - Remix"}, {**lost, "url": "https://x/track/kept"},
            {"url": "https://x/track/M", "title": "Song", "artist": None}, {**lost, "url": None}]
    same = {"name": "SONG", "artists": "['A', \"B's\"]"}
    table = features(spark, [{"id": "kept", **same}, {"id": "kept", **same}, {"id": "n", **same, "energy": "n/a"},
                             {"id": "o", **same, "artists": "['A']"}, {"id": "p", **same, "artists": "A, B's"}])
    assert [tuple(r) for r in catalogue.stand_in_tracks(charts(spark, rows), table).select(
        "track_id", "substitute_id", "row_count").collect()] == [("L", "kept", 3)]


def test_artists_count_in_full_outside_the_worldwide_chart(spark):
    row = {"url": "https://x/track/T", "region": "South Korea", "streams": "5"}
    rows = [row, row, {**row, "region": "Global", "streams": "99"}, {**row, "region": "Peru "}, {**row, "region": "peru", "streams": None}]
    table = features(spark, [{"id": "T", "artist_ids": "['1', '2', '2']", "artists": "['A']"},
                             {"id": "T", "artist_ids": "['3']", "artists": "none"}, {"id": "T", "artist_ids": "4"}])
    got = catalogue.artist_reach(charts(spark, rows), table).orderBy("artist_id").collect()
    assert [tuple(r) for r in got] == [("1", "A", 1, 2, 10), ("2", None, 1, 2, 10), ("3", None, 1, 2, 10)]


def test_months_without_a_chart_are_missing_whole(spark):
    place = {"url": "https://x/track/A", "rank": "1", "date": "2021-01-30"}
    rows = [place, place, {**place, "rank": "2.0"}, {**place, "url": "https://x/track/B"}, {**place, "url": None},
            {**place, "date": "2021-04-02", "region": " PERU"}, {**place, "date": "2021-04"}]
    got = quality.chart_completeness(charts(spark, rows)).orderBy("ym").collect()
    assert [tuple(r)[2:] for r in got] == [
        ("2021-01", 2, 1, 1, 1), ("2021-02", 28, 28, 0, 0), ("2021-03", 31, 31, 0, 0), ("2021-04", 2, 1, 0, 0)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql", [
    (jobs.compare_seed_markets, duckdb_sql.MARKET_TRAVEL_SQL),
    (jobs.audit_chart_completeness, duckdb_sql.CHART_COMPLETENESS_SQL),
    (jobs.recover_lost_tracks, duckdb_sql.STAND_IN_TRACKS_SQL),
    (jobs.artist_reach, duckdb_sql.ARTIST_REACH_SQL),
])
def test_matches_duckdb_statement(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    columns, expected = duckdb_rows(tables_dir, sql)
    got = [tuple(r) for r in job(spark, tables_dir).select(*columns).collect()]
    assert not diff(got, expected)
