"""Named jobs over a folder of raw tables: each takes (spark, tables_dir) and returns a DataFrame.

These are the entry points a scheduler or a notebook calls.  Each reads the raw
Parquet tables with declared schemas, composes the operators, and returns the lazy
result; jobs that must write (stored cohorts, month datasets, CSV results) write
into a fresh folder under the session's shared checkpoint location unless given one.
Parameters default to the study's settings: year 2021 and the market needle 'korea'.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartscope.operators import approx as A
from chartscope.operators import catalogue
from chartscope.operators import clustering as K
from chartscope.operators import cohort as C
from chartscope.operators import markets
from chartscope.operators import metrics as M
from chartscope.operators import prepare as P
from chartscope.operators import quality as Q
from chartscope.operators import reports as R
from chartscope.operators import similarity, summaries
from chartscope.operators.significance import region_feature_significance as compare_regions
from chartscope.operators.style_model import compare_fits, label_tracks, save_style_model
from chartscope.plans import publish, study
from chartscope.sources import months
from chartscope.sources.catalog import TOP_SONGS_SQL, sql_over
from chartscope.sources.files import spread_for_write, write_csv, write_parquet
from chartscope.sources.schemas import CHART_COLUMNS
from chartscope.sources.tables import ChartTables, read_chart_rows, read_track_features
from chartscope.sources.workspace import fresh_dir

log = logging.getLogger("chartscope")

YEAR = 2021
NEEDLE = "korea"


def _t(spark: SparkSession, tables_dir: str) -> ChartTables:
    return ChartTables(spark, tables_dir)


def frame_cohort_of(spark, tables_dir, year=YEAR, needle=NEEDLE) -> DataFrame:
    t = _t(spark, tables_dir)
    return C.frame_cohort(t.charts(), t.features(), year, needle)


def sql_cohort_of(spark, tables_dir, year=YEAR, needle=NEEDLE) -> DataFrame:
    t = _t(spark, tables_dir)
    return C.sql_cohort(t.charts(), t.features(), year, needle)


# ---- data checks over the raw exports ---------------------------------------------

def duplicate_feature_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature ids with more than one row, and how many distinct rows they hold."""
    return Q.duplicate_feature_ids(_t(spark, tables_dir).features())


def seed_tracks_without_features(spark, tables_dir, year=YEAR, needle=NEEDLE) -> DataFrame:
    """Seed tracks that no complete feature row covers."""
    t = _t(spark, tables_dir)
    return C.seed_tracks_without_features(t.charts(), t.features(), year, needle)


def url_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track ids charted under more than one URL text."""
    return Q.url_spelling_variants(_t(spark, tables_dir).charts())


def retitled_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track ids charted under more than one title text."""
    return Q.retitled_tracks(_t(spark, tables_dir).charts())


def region_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw market spelling with its normalised matching key."""
    return Q.region_spellings(_t(spark, tables_dir).charts())


def duplicate_chart_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart rows written more than once, identical in every column."""
    return Q.duplicate_chart_rows(_t(spark, tables_dir).charts())


def redelivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per re-delivered month: rows and streams going out and coming in."""
    t = _t(spark, tables_dir)
    return Q.redelivery_changes(t.charts(), t.redelivery())


def invalid_date_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart rows whose date cannot be read."""
    return P.invalid_date_rows(_t(spark, tables_dir).charts())


def export_null_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the columns each export promises to fill (chart, region, id)."""
    t = _t(spark, tables_dir)
    return Q.null_counts({
        "chart_rows": (t.charts(), ["chart", "region"]),
        "chart_redelivery": (t.redelivery(), ["chart", "region"]),
        "track_features": (t.features(), ["id"]),
    })


def rows_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid-dated chart rows per month."""
    return Q.rows_per_month(_t(spark, tables_dir).charts())


# ---- preparation ------------------------------------------------------------------

def drop_invalid_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart rows with a readable date, the date typed."""
    return P.drop_invalid_dates(_t(spark, tables_dir).charts())


def filter_year(spark, tables_dir, year=YEAR) -> DataFrame:
    """Chart rows of one year by date text."""
    return P.filter_year(_t(spark, tables_dir).charts(), year)


def filter_region(spark, tables_dir, needle=NEEDLE) -> DataFrame:
    """Chart rows of markets matching the needle."""
    return P.filter_region(_t(spark, tables_dir).charts(), needle)


def type_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every chart row with its track id and typed rank, date and streams."""
    return P.type_charts(_t(spark, tables_dir).charts(), rank_type="int")


def type_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature row with its nine audio values as doubles."""
    return P.type_features(_t(spark, tables_dir).features())


def drop_incomplete_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows with an id and nine real audio values."""
    return P.drop_incomplete_features(_t(spark, tables_dir).features())


# ---- cohort -----------------------------------------------------------------------

def seed_tracks(spark, tables_dir, year=YEAR, needle=NEEDLE) -> DataFrame:
    """Distinct tracks charted in the seed market during the year."""
    return C.seed_tracks(_t(spark, tables_dir).charts(), year, needle)


def cohort_by_track(spark, tables_dir, year=YEAR, needle=NEEDLE) -> DataFrame:
    """The year's rows of seed tracks, matched on the track id."""
    return C.cohort_by_track(_t(spark, tables_dir).charts(), year, needle)


def cohort_by_url(spark, tables_dir, year=YEAR, needle=NEEDLE) -> DataFrame:
    """The year's rows whose exact URL was seen in the seed market."""
    return C.cohort_by_url(_t(spark, tables_dir).charts(), year, needle)


def join_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All typed chart rows joined to complete features, whole history."""
    t = _t(spark, tables_dir)
    return C.join_features(t.charts(), t.features())


def cohort_counts(spark, tables_dir, year=YEAR, needle=NEEDLE) -> DataFrame:
    """Seed track count and cohort row count, as the cohort build reports them."""
    t = _t(spark, tables_dir)
    charts, features = t.charts(), t.features()
    return C.cohort_counts(
        C.seed_tracks(charts, year, needle), C.frame_cohort(charts, features, year, needle)
    )


# ---- measures, frame profile ------------------------------------------------------

def track_chart_span(spark, tables_dir, year=YEAR, needle=NEEDLE) -> DataFrame:
    """Span and row count per (track, title, region) of the frame cohort."""
    return M.track_chart_span(frame_cohort_of(spark, tables_dir, year, needle))


def region_longevity(spark, tables_dir, year=YEAR, needle=NEEDLE) -> DataFrame:
    """Mean chart span and row count per region, longest first."""
    return M.region_longevity(frame_cohort_of(spark, tables_dir, year, needle))


def region_feature_profile(spark, tables_dir, year=YEAR, needle=NEEDLE) -> DataFrame:
    """Mean danceability, energy and tempo per region."""
    return M.region_feature_profile(frame_cohort_of(spark, tables_dir, year, needle))


def region_stream_correlation(spark, tables_dir, year=YEAR, needle=NEEDLE) -> DataFrame:
    """Correlation of streams with four features per region."""
    return M.region_stream_correlation(frame_cohort_of(spark, tables_dir, year, needle))


def track_concentration(spark, tables_dir, year=YEAR, needle=NEEDLE) -> DataFrame:
    """Stream concentration (CV) of widely charting tracks."""
    return M.track_concentration(frame_cohort_of(spark, tables_dir, year, needle))


def track_concentration_by_region(spark, tables_dir, year=YEAR, needle=NEEDLE) -> DataFrame:
    """Stream concentration between regions, from per-region totals."""
    return M.track_concentration_by_region(frame_cohort_of(spark, tables_dir, year, needle))


# ---- measures, catalog profile ----------------------------------------------------

def region_longevity_sql(spark, tables_dir, year=YEAR, needle=NEEDLE) -> DataFrame:
    """Longevity per region with tracks grouped without their title."""
    return M.region_longevity_sql(sql_cohort_of(spark, tables_dir, year, needle))


def region_feature_profile_sql(spark, tables_dir, year=YEAR, needle=NEEDLE) -> DataFrame:
    """Feature means per region where values may be missing."""
    return M.region_feature_profile_sql(sql_cohort_of(spark, tables_dir, year, needle))


def region_stream_correlation_sql(spark, tables_dir, year=YEAR, needle=NEEDLE) -> DataFrame:
    """Correlations per region over rows with known streams."""
    return M.region_stream_correlation_sql(sql_cohort_of(spark, tables_dir, year, needle))


def track_concentration_sql(spark, tables_dir, year=YEAR, needle=NEEDLE) -> DataFrame:
    """Population-deviation CV, the 30 highest."""
    return M.track_concentration_sql(sql_cohort_of(spark, tables_dir, year, needle))


def compare_longevity_profiles(spark, tables_dir, year=YEAR, needle=NEEDLE) -> DataFrame:
    """Both profiles' longevity side by side per region."""
    t = _t(spark, tables_dir)
    charts, features = t.charts(), t.features()
    return M.compare_longevity_profiles(
        M.region_longevity(C.frame_cohort(charts, features, year, needle)),
        M.region_longevity_sql(C.sql_cohort(charts, features, year, needle)),
    )


def compare_concentration_profiles(spark, tables_dir, year=YEAR, needle=NEEDLE) -> DataFrame:
    """Both profiles' per-track CV side by side, the catalog side without its limit."""
    t = _t(spark, tables_dir)
    charts, features = t.charts(), t.features()
    return M.compare_concentration_profiles(
        M.track_concentration(C.frame_cohort(charts, features, year, needle)),
        M.track_concentration_sql(C.sql_cohort(charts, features, year, needle), limit=None),
    )


def yearly_region_longevity(
    spark, tables_dir, years=range(2017, 2022), needle=NEEDLE
) -> DataFrame:
    """Region longevity of each year's own seed-market cohort, stacked by year."""
    t = _t(spark, tables_dir)
    return M.yearly_region_longevity(t.charts(), t.features(), list(years), needle)


# ---- stored cohort, month dataset and written results -----------------------------

def _fresh(spark, purpose, out_dir):
    return out_dir or fresh_dir(spark, purpose)


def build_frame_cohort(spark, tables_dir, year=YEAR, needle=NEEDLE, out_dir=None) -> DataFrame:
    """Store the frame cohort as Parquet and return it read back from storage.

    The seed track and cohort row counts are logged, as the build reports them.
    """
    t = _t(spark, tables_dir)
    path = _fresh(spark, "cohort", out_dir)
    built = study.build_frame_cohort(spark, t.charts(), t.features(), path, year, needle)
    log.info("seed tracks: %d, cohort rows: %d", built.seed_tracks, built.cohort_rows)
    return study.read_cohort(spark, built.path)


def split_charts_by_month(spark, tables_dir, out_dir=None) -> DataFrame:
    """Write the month-partitioned chart dataset and return it read back."""
    path = _fresh(spark, "months", out_dir)
    months.write_months(_t(spark, tables_dir).charts(), path)
    return months.read_months(spark, path)


def rerun_month_split(spark, tables_dir, out_dir=None) -> DataFrame:
    """Split chart_rows by month, then split the redelivery into the same dataset.

    Months the redelivery holds are replaced whole; all other months keep their files.
    """
    t = _t(spark, tables_dir)
    path = _fresh(spark, "months", out_dir)
    months.write_months(t.charts(), path)
    months.write_months(t.redelivery(), path)
    return months.read_months(spark, path)


def cohort_from_partitions(spark, tables_dir, year=YEAR, needle=NEEDLE, out_dir=None) -> DataFrame:
    """Frame cohort built from the month dataset, reading only the year's partitions."""
    t = _t(spark, tables_dir)
    path = _fresh(spark, "months", out_dir)
    months.write_months(t.charts(), path)
    year_rows = months.months_of_year(months.read_months(spark, path), year).select(*CHART_COLUMNS)
    return C.frame_cohort(year_rows, t.features(), year, needle)


def run_frame_analysis(spark, tables_dir, year=YEAR, needle=NEEDLE, out_dir=None) -> DataFrame:
    """Store the cohort, then write q1-q4 as CSV with headers; (result, row_count)."""
    t = _t(spark, tables_dir)
    base = _fresh(spark, "frame-analysis", out_dir)
    built = study.build_frame_cohort(spark, t.charts(), t.features(), f"{base}/cohort", year, needle)
    return study.run_frame_analysis(spark, built.path, f"{base}/results")


def run_style_clustering(spark, tables_dir, year=YEAR, needle=NEEDLE, k=4, out_dir=None) -> DataFrame:
    """Store the cohort, cluster its tracks, write the clustering CSVs; the summary."""
    t = _t(spark, tables_dir)
    base = _fresh(spark, "clustering", out_dir)
    built = study.build_frame_cohort(spark, t.charts(), t.features(), f"{base}/cohort", year, needle)
    return study.run_style_clustering(spark, built.path, f"{base}/clustering", k=k)


def build_report_tables(spark, tables_dir, year=YEAR, needle=NEEDLE, out_dir=None) -> DataFrame:
    """Cohort, results and clustering written first; then the five report tables."""
    t = _t(spark, tables_dir)
    base = _fresh(spark, "reports", out_dir)
    built = study.build_frame_cohort(spark, t.charts(), t.features(), f"{base}/cohort", year, needle)
    study.run_together(
        lambda: study.run_frame_analysis(spark, built.path, f"{base}/results"),
        lambda: study.run_style_clustering(spark, built.path, f"{base}/clustering"),
    )
    return study.build_report_tables(
        spark, f"{base}/results", f"{base}/clustering", t.style_names(), f"{base}/reports"
    )


def run_chart_study(spark, tables_dir, year=YEAR, needle=NEEDLE, k=4, out_dir=None) -> DataFrame:
    """The whole study, raw tables to report tables; (output, row_count) per output."""
    t = _t(spark, tables_dir)
    base = _fresh(spark, "study", out_dir)
    return study.run_chart_study(
        spark, t.charts(), t.features(), t.style_names(), base, year, needle, k
    )


def run_study_step(spark, tables_dir, out_dir, step, year=YEAR, needle=NEEDLE, k=4) -> DataFrame | None:
    """Run one named step of the study on what earlier steps stored under ``out_dir``."""
    steps = study.study_steps(spark, _t(spark, tables_dir), out_dir, year, needle, k)
    if step not in steps:
        raise ValueError(f"unknown step {step!r}; the steps are {', '.join(steps)}")
    return steps[step]()


def study_step_by_step(spark, tables_dir, year=YEAR, needle=NEEDLE, k=4, out_dir=None) -> DataFrame:
    """The study run one step at a time; (step, output, row_count) of all that is stored."""
    base = _fresh(spark, "steps", out_dir)
    for step in study.study_steps(spark, _t(spark, tables_dir), base):
        run_study_step(spark, tables_dir, base, step, year, needle, k)
    name = F.col("output")
    step = F.when(name.startswith("q"), "results").when(name.startswith("r"), "reports").otherwise(name)
    return study.stored_outputs(spark, base).select(step.alias("step"), "output", "row_count")


def refresh_study_after_redelivery(spark, tables_dir, year=YEAR, needle=NEEDLE, k=4, out_dir=None) -> DataFrame:
    """Store months and cohort, then bring the study up to date with the re-delivered months."""
    t = _t(spark, tables_dir)
    base = _fresh(spark, "refresh", out_dir)
    months.write_months(t.charts(), f"{base}/months")
    stored = months.months_of_year(months.read_months(spark, f"{base}/months"), year).select(*CHART_COLUMNS)
    study.build_frame_cohort(spark, stored, t.features(), f"{base}/cohort", year, needle)
    return study.refresh_study(spark, t.redelivery(), t.features(), t.style_names(), base, year, needle, k)


def publish_study_runs(spark, tables_dir, year=YEAR, needle=NEEDLE, k=4, out_dir=None) -> DataFrame:
    """Publish a study of the chart export, then one with the re-delivered months; what readers find after both."""
    t = _t(spark, tables_dir)
    root = _fresh(spark, "published", out_dir)
    for run, rows in (("1", t.charts()), ("2", t.redelivery())):
        publish.publish_study(spark, root, run, rows, t.features(), t.style_names(), year, needle, k)
    return publish.published_sizes(spark, root).withColumn("run", F.col("run").cast("int"))


def study_from_monthly_summaries(
    spark, tables_dir, first="2021-01", last="2021-12", needle=NEEDLE, out_dir=None,
) -> DataFrame:
    """Summarise each chart month, remake those delivered again, and study a span of months from the summaries."""
    t = _t(spark, tables_dir)
    base = _fresh(spark, "summaries", out_dir)
    for rows in (t.charts(), t.redelivery()):
        study.deliver_months(spark, rows, f"{base}/months", f"{base}/summaries")
    return summaries.study_span(spark, f"{base}/summaries", t.features(), first, last, needle)


def run_catalog_study(spark, tables_dir, year=YEAR, needle=NEEDLE, database=None, out_dir=None) -> DataFrame:
    """The catalog study from raw tables to its four results; (output, row_count) per output."""
    t = _t(spark, tables_dir)
    base = _fresh(spark, "catalog-study", out_dir)
    database = database or f"charts_{uuid.uuid4().hex[:10]}"
    return study.run_catalog_study(spark, t.charts(), t.features(), database, base, year, needle)


def charts_csv_round_trip(spark, tables_dir, out_dir=None) -> DataFrame:
    """Chart rows written as quoted CSV (several part files) and read back by declared schema."""
    path = _fresh(spark, "charts-csv", out_dir)
    write_csv(spread_for_write(_t(spark, tables_dir).charts(), 4), path)
    return read_chart_rows(spark, path, fmt="csv", multi_line=True)


def features_csv_round_trip(spark, tables_dir, out_dir=None) -> DataFrame:
    """Feature rows written as quoted CSV with a header and read back by declared schema."""
    path = _fresh(spark, "features-csv", out_dir)
    write_csv(spread_for_write(_t(spark, tables_dir).features(), 2), path)
    return read_track_features(spark, path, fmt="csv", multi_line=True)


def result_csv_reload(spark, tables_dir, year=YEAR, needle=NEEDLE, out_dir=None) -> DataFrame:
    """Region longevity written as CSV part files, read back together by position."""
    path = _fresh(spark, "q1-csv", out_dir)
    write_csv(region_longevity(spark, tables_dir, year, needle).repartition(3), path)
    return study.read_result(spark, path, "region_longevity")


def quoted_result_csv(spark, tables_dir, year=YEAR, needle=NEEDLE, out_dir=None) -> DataFrame:
    """Track concentration written as quoted CSV with a header and read back by header."""
    path = _fresh(spark, "q4-csv", out_dir)
    write_csv(track_concentration(spark, tables_dir, year, needle), path)
    return study.read_result(spark, path, "track_concentration")


def headerless_result_dir(spark, tables_dir, year=YEAR, needle=NEEDLE, out_dir=None) -> DataFrame:
    """Catalog-profile longevity written without a header and read back by position."""
    path = _fresh(spark, "q1-lines", out_dir)
    write_csv(region_longevity_sql(spark, tables_dir, year, needle), path, header=False)
    return study.read_result(spark, path, "region_longevity", header=False)


# ---- style clustering -------------------------------------------------------------

def one_row_per_track(spark, tables_dir, year=YEAR, needle=NEEDLE) -> DataFrame:
    """One whole cohort row per track, the clustering input."""
    return K.one_row_per_track(frame_cohort_of(spark, tables_dir, year, needle))


def scaled_style_features(spark, tables_dir, year=YEAR, needle=NEEDLE) -> DataFrame:
    """The five style features per track, unscaled and scaled by sample deviation."""
    return K.scaled_style_features(K.one_row_per_track(frame_cohort_of(spark, tables_dir, year, needle)))


def _clusters(spark, tables_dir, year, needle, k) -> K.StyleClusters:
    return K.fit_style_clusters(frame_cohort_of(spark, tables_dir, year, needle), k=k)


def fit_style_centroids(spark, tables_dir, year=YEAR, needle=NEEDLE, k=4) -> DataFrame:
    """The k style centres in scaled feature units."""
    return _clusters(spark, tables_dir, year, needle, k).centres()


def assign_style_clusters(spark, tables_dir, year=YEAR, needle=NEEDLE, k=4) -> DataFrame:
    """The style cluster of every cohort track."""
    return _clusters(spark, tables_dir, year, needle, k).labels()


def cluster_summary(spark, tables_dir, year=YEAR, needle=NEEDLE, k=4) -> DataFrame:
    """Mean unscaled features and track count per style cluster."""
    return K.cluster_summary(_clusters(spark, tables_dir, year, needle, k).assigned)


def cluster_region_streams(spark, tables_dir, year=YEAR, needle=NEEDLE, k=4) -> DataFrame:
    """Stream totals per cluster and region over each track's kept row."""
    return K.cluster_region_streams(_clusters(spark, tables_dir, year, needle, k).assigned)


def cluster_region_streams_all_rows(spark, tables_dir, year=YEAR, needle=NEEDLE, k=4) -> DataFrame:
    """Stream totals per cluster and region over all cohort rows of clustered tracks."""
    cohort = frame_cohort_of(spark, tables_dir, year, needle)
    clusters = K.fit_style_clusters(cohort, k=k)
    return K.cluster_region_streams_all_rows(clusters.labels(), cohort)


def cluster_stability(spark, tables_dir, year=YEAR, needle=NEEDLE, k=4, seeds=(42, 7)) -> DataFrame:
    """Agreement (adjusted Rand index) of the style labels of two fits with different seeds.

    The second fit also uses another partitioning of the clustering input, so the
    index shows how much the styles depend on the initialisation.
    """
    cohort = frame_cohort_of(spark, tables_dir, year, needle)
    first = K.fit_style_clusters(cohort, k=k, seed=seeds[0])
    second = K.fit_style_clusters(cohort, k=k, seed=seeds[1], partitions=5)
    return K.label_agreement(first.labels(), second.labels())


def label_catalogue_styles(spark, tables_dir, year=YEAR, needle=NEEDLE, k=4, out_dir=None) -> DataFrame:
    """Store the style model of the cohort's tracks, then label the whole feature export with it."""
    path = f"{_fresh(spark, 'style-model', out_dir)}/model"
    save_style_model(_clusters(spark, tables_dir, year, needle, k), path)
    return label_tracks(_t(spark, tables_dir).features(), path)


def compare_style_counts(spark, tables_dir, year=YEAR, needle=NEEDLE, counts=range(2, 11)) -> DataFrame:
    """How well two to ten styles separate the cohort's tracks, to judge the choice of four."""
    return compare_fits(frame_cohort_of(spark, tables_dir, year, needle), counts)


# ---- report tables ----------------------------------------------------------------

def report_longevity(spark, tables_dir, year=YEAR, needle=NEEDLE, n=20) -> DataFrame:
    """The n regions with the longest chart stay."""
    return R.report_longevity(region_longevity(spark, tables_dir, year, needle), n)


def report_feature_matrix(spark, tables_dir, year=YEAR, needle=NEEDLE, n=20) -> DataFrame:
    """Min-max scaled profile of the n regions with most rows."""
    return R.report_feature_matrix(region_feature_profile(spark, tables_dir, year, needle), n)


def report_correlation_matrix(spark, tables_dir, year=YEAR, needle=NEEDLE, n=20) -> DataFrame:
    """Correlations of the n regions with most rows, relabelled."""
    return R.report_correlation_matrix(region_stream_correlation(spark, tables_dir, year, needle), n)


def report_concentration_extremes(spark, tables_dir, year=YEAR, needle=NEEDLE, n=15) -> DataFrame:
    """The n most concentrated and n most even tracks, tagged and labelled."""
    return R.report_concentration_extremes(track_concentration(spark, tables_dir, year, needle), n)


def report_cluster_profile(spark, tables_dir, year=YEAR, needle=NEEDLE, k=4) -> DataFrame:
    """Named cluster profiles with tempo rescaled by its maximum."""
    return R.report_cluster_profile(
        cluster_summary(spark, tables_dir, year, needle, k), _t(spark, tables_dir).style_names()
    )


# ---- approximate measures ---------------------------------------------------------

def approx_region_track_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct tracks per region over the whole history."""
    return A.approx_region_track_counts(_t(spark, tables_dir).charts())


def approx_region_stream_quantiles(spark, tables_dir, year=YEAR, needle=NEEDLE) -> DataFrame:
    """Approximate median and 90th percentile of daily streams per cohort region."""
    return A.approx_region_stream_quantiles(frame_cohort_of(spark, tables_dir, year, needle))


def monthly_region_stream_quantiles(spark, tables_dir, year=YEAR, needle=NEEDLE) -> DataFrame:
    """Approximate median and 90th percentile of daily streams per cohort region and month."""
    return A.monthly_region_stream_quantiles(frame_cohort_of(spark, tables_dir, year, needle))


# ---- further measures of the study's domain ---------------------------------------

def region_longevity_by_chart(spark, tables_dir, year=YEAR, needle=NEEDLE) -> DataFrame:
    """Longevity per chart type and region."""
    return M.region_longevity_by_chart(frame_cohort_of(spark, tables_dir, year, needle))


def region_longevity_by_market_key(spark, tables_dir, year=YEAR, needle=NEEDLE) -> DataFrame:
    """Longevity per normalised market name."""
    return M.region_longevity_by_market_key(frame_cohort_of(spark, tables_dir, year, needle))


def monthly_region_streams(spark, tables_dir, year=YEAR, needle=NEEDLE) -> DataFrame:
    """Cohort rows and streams per region and month."""
    return M.monthly_region_streams(frame_cohort_of(spark, tables_dir, year, needle))


def seed_track_reach(spark, tables_dir, year=YEAR, needle=NEEDLE) -> DataFrame:
    """Reach of each cohort track across regions and days."""
    return M.seed_track_reach(frame_cohort_of(spark, tables_dir, year, needle))


def ask_cohort_sql(spark, tables_dir, statement=TOP_SONGS_SQL, year=YEAR, needle=NEEDLE, out_dir=None) -> DataFrame:
    """Store the frame cohort and answer any SQL statement over it; it is named ``cohort`` there."""
    return sql_over(spark, build_frame_cohort(spark, tables_dir, year, needle, out_dir), "cohort", statement)


def region_feature_significance(spark, tables_dir, year=YEAR, needle=NEEDLE) -> DataFrame:
    """Whether regions truly differ in danceability, energy and tempo, by analysis of variance."""
    return compare_regions(frame_cohort_of(spark, tables_dir, year, needle))


# ---- markets compared -------------------------------------------------------------

def market_overlap(spark, tables_dir, year=YEAR) -> DataFrame:
    """Tracks that each pair of markets shares in the year."""
    return markets.market_overlap(_t(spark, tables_dir).charts(), year)


def market_arrival_lag(spark, tables_dir, year=YEAR, needle=NEEDLE) -> DataFrame:
    """Days between the seed market's first chart day of its songs and every other market's."""
    return markets.market_arrival_lag(_t(spark, tables_dir).charts(), year, needle)


def track_chart_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of days of each track on each market's chart."""
    return markets.track_chart_runs(_t(spark, tables_dir).charts())


def compare_seed_markets(spark, tables_dir, year=YEAR) -> DataFrame:
    """How far the songs of every market travel, and how long they stay at home and abroad."""
    return markets.market_travel(_t(spark, tables_dir).charts(), year)


def audit_chart_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing days and double entries of every market's charts, month by month."""
    return Q.chart_completeness(_t(spark, tables_dir).charts())


# ---- the feature export as a catalogue --------------------------------------------

def clean_feature_export(spark, tables_dir, out_dir=None) -> DataFrame:
    """Store one complete feature row per track and every other row with its reason.

    ``clean_features`` holds the result, which is read back, and ``rejected_features`` the
    rest; both replace earlier ones in the same folder.
    """
    features = _t(spark, tables_dir).features()
    base = _fresh(spark, "clean-features", out_dir)
    write_parquet(catalogue.rejected_feature_rows(features), f"{base}/rejected_features")
    write_parquet(P.type_features(catalogue.one_row_per_id(features)), f"{base}/clean_features")
    return spark.read.parquet(f"{base}/clean_features")


def recover_lost_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Other ids of the same song that can lend their features to charted tracks without any."""
    t = _t(spark, tables_dir)
    return catalogue.stand_in_tracks(t.charts(), t.features())


def artist_reach(spark, tables_dir, year=YEAR, needle=NEEDLE) -> DataFrame:
    """Tracks, markets and streams of every artist of the cohort."""
    t = _t(spark, tables_dir)
    return catalogue.artist_reach(t.charts(), t.features(), year, needle)


def similar_tracks(spark, tables_dir, year=YEAR, needle=NEEDLE, k=10) -> DataFrame:
    """The k tracks of the whole feature export that sound most like each seed track."""
    t = _t(spark, tables_dir)
    return similarity.similar_tracks(C.seed_tracks(t.charts(), year, needle), t.features(), k)
