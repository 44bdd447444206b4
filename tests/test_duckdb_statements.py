"""Every exact query compared with its DuckDB statement, on two table folders.

sf0.01 is a regular sample; odd holds nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from chartscope.operators import duckdb_sql as S
from chartscope.plans import jobs
from tests.compare import diff, duckdb_rows

CASES = {
    "duplicate_feature_ids": (jobs.duplicate_feature_ids, S.DUPLICATE_FEATURE_IDS_SQL),
    "seed_tracks_without_features": (jobs.seed_tracks_without_features, S.SEED_TRACKS_WITHOUT_FEATURES_SQL),
    "url_spelling_variants": (jobs.url_spelling_variants, S.URL_SPELLING_VARIANTS_SQL),
    "retitled_tracks": (jobs.retitled_tracks, S.RETITLED_TRACKS_SQL),
    "region_spellings": (jobs.region_spellings, S.REGION_SPELLINGS_SQL),
    "duplicate_chart_rows": (jobs.duplicate_chart_rows, S.DUPLICATE_CHART_ROWS_SQL),
    "redelivery_changes": (jobs.redelivery_changes, S.REDELIVERY_CHANGES_SQL),
    "cohort_counts": (jobs.cohort_counts, S.COHORT_COUNTS_SQL),
    "track_chart_span": (jobs.track_chart_span, S.TRACK_CHART_SPAN_SQL),
    "region_longevity": (jobs.region_longevity, S.REGION_LONGEVITY_SQL),
    "region_longevity_sql": (jobs.region_longevity_sql, S.REGION_LONGEVITY_SQL_PROFILE_SQL),
    "region_feature_profile": (jobs.region_feature_profile, S.REGION_FEATURE_PROFILE_SQL),
    "region_feature_profile_sql": (jobs.region_feature_profile_sql, S.REGION_FEATURE_PROFILE_SQL_PROFILE_SQL),
    "region_stream_correlation": (jobs.region_stream_correlation, S.REGION_STREAM_CORRELATION_SQL),
    "region_stream_correlation_sql": (jobs.region_stream_correlation_sql, S.REGION_STREAM_CORRELATION_SQL_PROFILE_SQL),
    "track_concentration": (jobs.track_concentration, S.TRACK_CONCENTRATION_SQL),
    "track_concentration_sql": (jobs.track_concentration_sql, S.TRACK_CONCENTRATION_SQL_PROFILE_SQL),
    "track_concentration_by_region": (jobs.track_concentration_by_region, S.TRACK_CONCENTRATION_BY_REGION_SQL),
    "yearly_region_longevity": (jobs.yearly_region_longevity, S.YEARLY_REGION_LONGEVITY_SQL),
    "compare_longevity_profiles": (jobs.compare_longevity_profiles, S.COMPARE_LONGEVITY_PROFILES_SQL),
    "compare_concentration_profiles": (jobs.compare_concentration_profiles, S.COMPARE_CONCENTRATION_PROFILES_SQL),
    "invalid_date_rows": (jobs.invalid_date_rows, S.INVALID_DATE_ROWS_SQL),
    "rows_per_month": (jobs.rows_per_month, S.ROWS_PER_MONTH_SQL),
    "drop_invalid_dates": (jobs.drop_invalid_dates, S.DROP_INVALID_DATES_SQL),
    "filter_year": (jobs.filter_year, S.FILTER_YEAR_SQL),
    "filter_region": (jobs.filter_region, S.FILTER_REGION_SQL),
    "type_charts": (jobs.type_charts, S.TYPE_CHARTS_SQL),
    "type_features": (jobs.type_features, S.TYPE_FEATURES_SQL),
    "drop_incomplete_features": (jobs.drop_incomplete_features, S.DROP_INCOMPLETE_FEATURES_SQL),
    "seed_tracks": (jobs.seed_tracks, S.SEED_TRACKS_SQL),
    "cohort_by_track": (jobs.cohort_by_track, S.COHORT_BY_TRACK_SQL),
    "cohort_by_url": (jobs.cohort_by_url, S.COHORT_BY_URL_SQL),
    "join_features": (jobs.join_features, S.JOIN_FEATURES_SQL),
    "build_frame_cohort": (jobs.build_frame_cohort, S.BUILD_FRAME_COHORT_SQL),
    "split_charts_by_month": (jobs.split_charts_by_month, S.SPLIT_CHARTS_BY_MONTH_SQL),
    "rerun_month_split": (jobs.rerun_month_split, S.RERUN_MONTH_SPLIT_SQL),
    "cohort_from_partitions": (jobs.cohort_from_partitions, S.COHORT_FROM_PARTITIONS_SQL),
    "run_frame_analysis": (jobs.run_frame_analysis, S.RUN_FRAME_ANALYSIS_SQL),
    "run_chart_study": (jobs.run_chart_study, S.RUN_CHART_STUDY_SQL),
    "charts_csv_round_trip": (jobs.charts_csv_round_trip, S.CHARTS_CSV_ROUND_TRIP_SQL),
    "features_csv_round_trip": (jobs.features_csv_round_trip, S.FEATURES_CSV_ROUND_TRIP_SQL),
    "result_csv_reload": (jobs.result_csv_reload, S.RESULT_CSV_RELOAD_SQL),
    "quoted_result_csv": (jobs.quoted_result_csv, S.QUOTED_RESULT_CSV_SQL),
    "headerless_result_dir": (jobs.headerless_result_dir, S.HEADERLESS_RESULT_DIR_SQL),
    "report_longevity": (jobs.report_longevity, S.REPORT_LONGEVITY_SQL),
    "report_feature_matrix": (jobs.report_feature_matrix, S.REPORT_FEATURE_MATRIX_SQL),
    "report_correlation_matrix": (jobs.report_correlation_matrix, S.REPORT_CORRELATION_MATRIX_SQL),
    "report_concentration_extremes": (jobs.report_concentration_extremes, S.REPORT_CONCENTRATION_EXTREMES_SQL),
    "region_longevity_by_chart": (jobs.region_longevity_by_chart, S.REGION_LONGEVITY_BY_CHART_SQL),
    "region_longevity_by_market_key": (jobs.region_longevity_by_market_key, S.REGION_LONGEVITY_BY_MARKET_KEY_SQL),
    "monthly_region_streams": (jobs.monthly_region_streams, S.MONTHLY_REGION_STREAMS_SQL),
    "seed_track_reach": (jobs.seed_track_reach, S.SEED_TRACK_REACH_SQL),
    "export_null_checks": (jobs.export_null_checks, S.EXPORT_NULL_CHECKS_SQL),
}

# Multi-step jobs that write several outputs run on the regular sample only.
SLOW = {"run_chart_study", "run_frame_analysis", "rerun_month_split", "cohort_from_partitions",
        "split_charts_by_month", "build_frame_cohort"}


def _check(spark, tables_dir, name):
    job, sql = CASES[name]
    df = job(spark, tables_dir)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == cols
    problem = diff(rows, expected)
    assert not problem, f"{name}: {problem}"


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_statement(spark, small_dir, name):
    _check(spark, small_dir, name)


@pytest.mark.parametrize("name", sorted(set(CASES) - SLOW))
def test_matches_duckdb_statement_on_odd_tables(spark, odd_dir, name):
    _check(spark, odd_dir, name)
