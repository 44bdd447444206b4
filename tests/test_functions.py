"""Typing rules of the raw text, checked on small rows built here."""

from __future__ import annotations

import datetime
import math

from pyspark.sql import functions as F

from chartscope.functions import columns as C


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_integer_part_of_stream_counts(spark):
    got = _one(spark, ["123", " 123.0", "-1.9", "", "n/a", "1e3", "1,234", None, "+7", "5.", ".5"],
               lambda c: C.integer_part(c))
    assert got == [123, 123, -1, None, None, None, None, None, 7, 5, None]


def test_integer_part_overflow_is_null(spark):
    assert _one(spark, ["99999999999999999999"], lambda c: C.integer_part(c)) == [None]
    assert _one(spark, ["3000000000"], lambda c: C.integer_part(c, "int")) == [None]


def test_iso_day_is_strict(spark):
    got = _one(
        spark,
        ["2021-03-04", "2021/03/04", "2021-03-04 00:00:00", "2021-03", "2021-3-4", "", None,
         "not-a-date", "2021-02-30", "2020-02-29", " 2021-03-04"],
        lambda c: C.iso_day(c),
    )
    assert got == [
        datetime.date(2021, 3, 4), None, None, None, None, None, None, None, None,
        datetime.date(2020, 2, 29), None,
    ]


def test_track_id_after_first_track_segment(spark):
    got = _one(
        spark,
        [
            "https://x.example/track/AbC123?si=zz",
            "http://x.example/track/AbC123",
            "https://x.example/album/AbC123",
            None,
            "https://x.example/track//track/Later",
            "https://x.example/track/",
        ],
        lambda c: C.track_id_from_url(c),
    )
    assert got == ["AbC123", "AbC123", "", None, "", ""]


def test_lenient_double(spark):
    got = _one(spark, ["0.5", " 2e-3 ", "1E5", "NaN", "n/a", "", None, "-3.25", ".5", "1,5", "inf"],
               lambda c: C.lenient_double(c))
    assert got[0] == 0.5 and got[1] == 0.002 and got[2] == 1e5
    assert math.isnan(got[3])
    assert got[4:7] == [None, None, None]
    assert got[7] == -3.25 and got[8] == 0.5
    assert got[9:] == [None, None]


def test_region_match_ignores_case_and_outer_spaces(spark):
    got = _one(spark, [" south KOREA ", "SOUTH KOREA", "South Korea", "Japan", "Koreatown", None],
               lambda c: C.region_matches("korea", c))
    assert got == [True, True, True, False, True, None]


def test_year_prefix_on_text(spark):
    got = _one(spark, ["2021-01-01", "2021/03/04", "2021-03", "2020-12-31", None],
               lambda c: C.in_year(2021, c))
    assert got == [True, True, True, False, None]


def test_pearson_is_null_for_constant_side(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "y double, x double")
    assert df.agg(C.pearson("y", "x")).first()[0] is None
    df2 = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.5)], "y double, x double")
    r = df2.agg(C.pearson("y", "x")).first()[0]
    assert -1.0 <= r <= 1.0 and r > 0.9
    one = spark.createDataFrame([(1.0, 1.0)], "y double, x double")
    assert one.agg(C.pearson("y", "x")).first()[0] is None
