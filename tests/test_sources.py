"""Sources and sinks: CSV round trips, the month dataset, catalog tables."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from chartscope.plans import study
from chartscope.sources import catalog
from chartscope.sources.files import read_csv_by_position, write_csv
from chartscope.sources.months import months_of_year, read_months, write_months
from chartscope.sources.schemas import CHART_SCHEMA, RESULT_SCHEMAS
from chartscope.sources.tables import read_chart_rows

# Made-up chart rows with awkward text: quotes, commas, outer spaces, empty text, nulls,
# Unicode and a line break.
ODD_ROWS = [
    ('Say "Hi", Bob', "1", "2021-01-01", "A, B", "https://x.example/track/A1", " south KOREA ",
     "top200", "MOVE_UP", " 12.0"),
    ("", None, "2021-01-02", None, None, "Japan ", "viral50", None, ""),
    ("사랑해 \\ 「Live」", "200", "not-a-date", "Ünïcødé", "http://x.example/track/B2?si=1",
     "Global", "top200", "NEW_ENTRY", "n/a"),
    ("two\nlines", "3", "2021-02-03", "C", "https://x.example/album/C3", "Peru", "top200",
     "SAME_POSITION", "7"),
]


def test_chart_csv_round_trip_keeps_text(spark, scratch_dir):
    df = spark.createDataFrame(ODD_ROWS, CHART_SCHEMA)
    path = f"{scratch_dir}/charts"
    write_csv(df.repartition(3), path)
    back = read_chart_rows(spark, path, fmt="csv", multi_line=True)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ODD_ROWS, key=str)
    assert len(glob.glob(f"{path}/part-*")) >= 1


def test_long_partitions_become_several_csv_files(spark, scratch_dir):
    rows = spark.range(25, numPartitions=2).select(*[F.concat(F.lit(f"{c}\n"), "id").alias(c) for c in CHART_SCHEMA.names])
    write_csv(rows, f"{scratch_dir}/csv", rows_per_file=5)
    assert len(glob.glob(f"{scratch_dir}/csv/part-*")) == 6
    back = read_chart_rows(spark, f"{scratch_dir}/csv", fmt="csv", multi_line=True)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))


def test_result_read_by_position_ignores_header_names(spark, scratch_dir):
    df = spark.createDataFrame(
        [("Seoul, KR", 1.0 / 3.0, 2.5, 7), (" Peru ", 12.125, 3.0, 1)],
        "a string, b double, c double, d bigint",
    )
    write_csv(df, f"{scratch_dir}/q1")
    back = read_csv_by_position(spark, f"{scratch_dir}/q1", RESULT_SCHEMAS["region_longevity"])
    assert back.columns == ["region", "avg_chart_days", "avg_chart_entries", "track_count"]
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_headerless_lines(spark, scratch_dir):
    df = spark.createDataFrame([("A, B", 1.5, 2.0, 3)], "region string, x double, y double, n bigint")
    write_csv(df, f"{scratch_dir}/lines", header=False)
    lines = [r[0] for r in spark.read.text(f"{scratch_dir}/lines").collect()]
    assert lines == ['"A, B",1.5,2.0,3']


def test_month_split_drops_invalid_dates_and_partitions(spark, scratch_dir):
    df = spark.createDataFrame(ODD_ROWS, CHART_SCHEMA)
    write_months(df, f"{scratch_dir}/months")
    months = read_months(spark, f"{scratch_dir}/months")
    assert sorted(r["ym"] for r in months.collect()) == ["2021-01", "2021-01", "2021-02"]
    dirs = sorted(os.path.basename(p) for p in glob.glob(f"{scratch_dir}/months/ym=*"))
    assert dirs == ["ym=2021-01", "ym=2021-02"]


def test_rerun_replaces_only_present_months(spark, scratch_dir):
    first = spark.createDataFrame(ODD_ROWS, CHART_SCHEMA)
    path = f"{scratch_dir}/months"
    write_months(first, path)
    kept_files = sorted(glob.glob(f"{path}/ym=2021-02/*.parquet"))
    kept_mtimes = [os.path.getmtime(p) for p in kept_files]
    again = spark.createDataFrame(
        [("New", "1", "2021-01-15", "Z", "https://x.example/track/Z9", "Chile", "top200", None, "5")],
        CHART_SCHEMA,
    )
    write_months(again, path)
    write_months(again, path)  # rerunning changes nothing
    rows = read_months(spark, path).collect()
    assert sorted((r["title"], r["ym"]) for r in rows) == [("New", "2021-01"), ("two\nlines", "2021-02")]
    assert sorted(glob.glob(f"{path}/ym=2021-02/*.parquet")) == kept_files
    assert [os.path.getmtime(p) for p in kept_files] == kept_mtimes


def test_year_read_prunes_month_partitions(spark, small_dir, scratch_dir):
    path = f"{scratch_dir}/months"
    write_months(read_chart_rows(spark, f"{small_dir}/chart_rows.parquet"), path)
    year = months_of_year(read_months(spark, path), 2021)
    plan = year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "StartsWith(ym" in plan
    assert {r[0][:4] for r in year.select("ym").distinct().collect()} == {"2021"}


def test_catalog_tables_are_idempotent_and_positional(spark, scratch_dir):
    df = spark.createDataFrame(ODD_ROWS, CHART_SCHEMA)
    write_csv(df, f"{scratch_dir}/charts")
    feats = spark.createDataFrame([tuple(["A1"] + ["0.5"] * 23)], ", ".join(
        f"c{i} string" for i in range(24)))
    write_csv(feats, f"{scratch_dir}/features")
    for _ in range(2):
        catalog.register_chart_tables(spark, "chart_test_db", f"{scratch_dir}/db",
                                      f"{scratch_dir}/charts", f"{scratch_dir}/features")
    counts = {r["table"]: r["row_count"] for r in catalog.table_row_counts(spark, "chart_test_db").collect()}
    assert counts == {"charts": 4, "features": 1}
    cols = spark.table("chart_test_db.charts").columns
    assert cols[1:3] == ["chart_rank", "chart_date"]
    first = spark.table("chart_test_db.charts").where(F.col("chart_rank") == "1").first()
    assert first["title"] == 'Say "Hi", Bob' and first["region"] == " south KOREA "
    view = catalog.create_cohort_view(spark, "chart_test_db", 2021, "korea")
    (row,) = spark.table(view).collect()
    assert (row["track_id"], row["streams"], row["danceability"]) == ("A1", 12, 0.5)


def test_cohort_build_reports_sizes(spark, small_dir, scratch_dir):
    from chartscope.sources.tables import ChartTables

    t = ChartTables(spark, small_dir)
    built = study.build_frame_cohort(spark, t.charts(), t.features(), f"{scratch_dir}/cohort")
    assert built.cohort_rows == study.read_cohort(spark, built.path).count()
    assert built.seed_tracks > 0


def test_spread_month_write_gives_same_dataset(spark, small_dir, scratch_dir):
    charts = read_chart_rows(spark, f"{small_dir}/chart_rows.parquet")
    write_months(charts, f"{scratch_dir}/a")
    write_months(charts, f"{scratch_dir}/b", spread_per_month=3)
    a = read_months(spark, f"{scratch_dir}/a")
    b = read_months(spark, f"{scratch_dir}/b")
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_command_line_job(spark, tiny_dir, scratch_dir):
    from chartscope.__main__ import main

    assert main(["job", "region_longevity", tiny_dir, "--csv", f"{scratch_dir}/q1"]) == 0
    back = read_csv_by_position(spark, f"{scratch_dir}/q1", RESULT_SCHEMAS["region_longevity"])
    assert back.count() > 0


def test_missing_parquet_column_is_a_clear_error(spark, scratch_dir):
    import pytest

    spark.createDataFrame([("x", "y")], "title string, url string").write.parquet(f"{scratch_dir}/bad.parquet")
    with pytest.raises(ValueError, match="lacks the columns"):
        read_chart_rows(spark, f"{scratch_dir}/bad.parquet")


def test_tables_as_csv_exports_give_the_same_cohort(spark, small_dir, scratch_dir):
    from chartscope.operators import cohort as C
    from chartscope.sources.tables import ChartTables

    parquet = ChartTables(spark, small_dir)
    write_csv(parquet.charts(), f"{scratch_dir}/chart_rows")
    write_csv(parquet.features(), f"{scratch_dir}/track_features")
    csv = ChartTables(spark, scratch_dir, fmt="csv")
    a = C.frame_cohort(parquet.charts(), parquet.features())
    b = C.frame_cohort(csv.charts(), csv.features())
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_month_dataset_as_csv(spark, scratch_dir):
    df = spark.createDataFrame(ODD_ROWS, CHART_SCHEMA)
    write_months(df, f"{scratch_dir}/months", fmt="csv")
    back = read_months(spark, f"{scratch_dir}/months", fmt="csv")
    parquet_path = f"{scratch_dir}/months_pq"
    write_months(df, parquet_path)
    want = read_months(spark, parquet_path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_sql_over_a_temporary_view_matches_the_operator(spark, small_dir):
    from chartscope.operators import cohort as C
    from chartscope.operators import metrics as M
    from chartscope.sources.tables import ChartTables

    t = ChartTables(spark, small_dir)
    cohort = C.frame_cohort(t.charts(), t.features())
    by_sql = catalog.sql_over(spark, cohort, "cohort_rows", """
        SELECT region, avg(danceability) AS dance, avg(energy) AS energy,
               avg(tempo) AS tempo, count(*) AS cnt
        FROM cohort_rows GROUP BY region ORDER BY cnt DESC""")
    assert sorted(map(tuple, by_sql.collect())) == sorted(map(tuple, M.region_feature_profile(cohort).collect()))
