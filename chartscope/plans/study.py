"""The study's multi-step jobs: store the cohort, write results, build report tables.

Each step reads what the previous step wrote, writes its own outputs with overwrite
semantics (Spark commits a directory only when its job succeeds), and raises on any
failure so later steps never read stale or partial input.  Rerunning a step, or the
whole study, replaces its outputs with identical ones: there is no append anywhere.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chartscope.operators import clustering as K
from chartscope.operators import cohort as C
from chartscope.operators import metrics as M
from chartscope.operators import reports as R
from chartscope.operators.summaries import store_summaries
from chartscope.sources import catalog
from chartscope.sources.files import read_csv_by_position, read_csv_rows, read_if_stored, write_csv, write_parquet
from chartscope.sources.months import month_rows, months_of_year, read_months, write_months
from chartscope.sources.schemas import CHART_COLUMNS, RESULT_SCHEMAS
from chartscope.sources.tables import ChartTables
from chartscope.sources.workspace import fresh_dir

RESULT_NAMES = {
    "q1": "region_longevity",
    "q2": "region_feature_profile",
    "q3": "region_stream_correlation",
    "q4": "track_concentration",
}


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


def run_together(*steps: Callable[[], object]) -> list[object]:
    """Submit independent steps as concurrent Spark jobs and wait for all of them.

    Steps that read none of each other's outputs run at the same time, so small jobs
    share the cluster instead of queueing; the first failure is raised once every step
    has stopped, so no step is left running behind a failed run.
    """
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        errors = [f.exception() for f in futures]
    for e in errors:
        if e is not None:
            raise e
    return [f.result() for f in futures]


def named_counts(spark: SparkSession, tables: dict[str, DataFrame], key: str) -> DataFrame:
    """One row per named DataFrame with its row count, computed by Spark in one union."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(key), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


@dataclass
class CohortBuild:
    path: str
    seed_tracks: int
    cohort_rows: int


def build_frame_cohort(
    spark: SparkSession, charts: DataFrame, features: DataFrame, cohort_dir: str,
    year: int = 2021, needle: str = "korea",
) -> CohortBuild:
    """Store the frame cohort as Parquet (replacing any earlier one) and report its sizes.

    The seed tracks and their features are stored first, so that counting, measuring and
    joining them do not read the charts again.  The row count is observed while writing.
    """
    base = fresh_dir(spark, "seeds")
    write_parquet(C.seed_tracks(charts, year, needle), _join(base, "tracks"))
    seeds = spark.read.parquet(_join(base, "tracks"))
    n_seeds = seeds.count()
    write_parquet(C.seed_features(features, seeds), _join(base, "features"))
    obs = Observation("cohort")
    cohort = C.cohort_of_seeds(charts, spark.read.parquet(_join(base, "features")), year).observe(
        obs, F.count(F.lit(1)).alias("rows")
    )
    write_parquet(cohort, cohort_dir)
    return CohortBuild(cohort_dir, n_seeds, int(obs.get["rows"]))


def read_cohort(spark: SparkSession, cohort_dir: str) -> DataFrame:
    return spark.read.parquet(cohort_dir)


def frame_results(cohort: DataFrame) -> dict[str, DataFrame]:
    return {
        "q1": M.region_longevity(cohort),
        "q2": M.region_feature_profile(cohort),
        "q3": M.region_stream_correlation(cohort),
        "q4": M.track_concentration(cohort),
    }


def run_frame_analysis(spark: SparkSession, cohort_dir: str, results_dir: str) -> DataFrame:
    """Write q1-q4 of the stored cohort as CSV directories with a header line.

    Returns (result, row_count), counted from the files written.
    """
    cohort = read_cohort(spark, cohort_dir)
    run_together(*[
        (lambda df=df, q=q: write_csv(df, _join(results_dir, q)))
        for q, df in frame_results(cohort).items()
    ])
    return named_counts(
        spark,
        {q: read_result(spark, _join(results_dir, q), RESULT_NAMES[q]) for q in RESULT_NAMES},
        "result",
    )


def read_result(spark: SparkSession, path: str, name: str, header: bool = True) -> DataFrame:
    """A written result read back by column position with its declared types."""
    return read_csv_by_position(spark, path, RESULT_SCHEMAS[name], header=header)


def run_style_clustering(
    spark: SparkSession, cohort_dir: str, clustering_dir: str, k: int = 4, seed: int = 42,
) -> DataFrame:
    """Cluster the stored cohort's tracks; write the summary and the regional totals as CSV.

    Returns the cluster summary read back from its files.
    """
    clusters = K.fit_style_clusters(read_cohort(spark, cohort_dir), k=k, seed=seed)
    write_csv(K.cluster_summary(clusters.assigned), _join(clustering_dir, "cluster_summary"))
    write_csv(K.cluster_region_streams(clusters.assigned), _join(clustering_dir, "cluster_region"))
    return read_result(spark, _join(clustering_dir, "cluster_summary"), "cluster_summary")


def report_tables(
    spark: SparkSession, results_dir: str, clustering_dir: str, style_names: DataFrame
) -> dict[str, DataFrame]:
    """The five report tables from written results, read by position."""
    q = {k: read_result(spark, _join(results_dir, k), v) for k, v in RESULT_NAMES.items()}
    summary = read_result(spark, _join(clustering_dir, "cluster_summary"), "cluster_summary")
    return {
        "r1": R.report_longevity(q["q1"]),
        "r2": R.report_feature_matrix(q["q2"]),
        "r3": R.report_correlation_matrix(q["q3"]),
        "r4": R.report_concentration_extremes(q["q4"]),
        "r5": R.report_cluster_profile(summary, style_names),
    }


def build_report_tables(
    spark: SparkSession, results_dir: str, clustering_dir: str, style_names: DataFrame,
    reports_dir: str,
) -> DataFrame:
    """Write the five report tables as CSV; return (report, row_count) from the files."""
    from pyspark.sql import types as T

    tables = report_tables(spark, results_dir, clustering_dir, style_names)
    run_together(*[
        (lambda df=df, name=name: write_csv(df, _join(reports_dir, name), partitions=1))
        for name, df in tables.items()
    ])
    written = {}
    for name, df in tables.items():
        schema = T.StructType([T.StructField(f.name, f.dataType) for f in df.schema.fields])
        written[name] = read_csv_by_position(spark, _join(reports_dir, name), schema)
    return named_counts(spark, written, "report")


def run_sql_analysis(spark: SparkSession, database: str, results_dir: str) -> DataFrame:
    """Over the catalog cohort view, write the catalog profile's q1-q4 without headers.

    Each result re-expands the view.  Returns (result, row_count) counted from the rows
    written; a title with a line break is still one row.
    """
    view = f"`{database}`.`{catalog.COHORT_VIEW}`"
    results = {
        "q1": M.region_longevity_sql(spark.table(view)),
        "q2": M.region_feature_profile_sql(spark.table(view)),
        "q3": M.region_stream_correlation_sql(spark.table(view)),
        "q4": M.track_concentration_sql(spark.table(view)),
    }
    run_together(*[
        (lambda df=df, q=q: write_csv(df, _join(results_dir, q), header=False))
        for q, df in results.items()
    ])
    written = {q: read_result(spark, _join(results_dir, q), RESULT_NAMES[q], header=False) for q in results}
    return named_counts(spark, written, "result")


def run_catalog_study(
    spark: SparkSession, charts: DataFrame, features: DataFrame, database: str, out_dir: str,
    year: int = 2021, needle: str = "korea",
) -> DataFrame:
    """The catalog study in one call: CSV files, external tables, cohort view, four results.

    Charts are written as one folder a month, so rows without a valid date take no part.
    Any failure stops the run.  Returns (output, row_count) of the tables, the view and
    the results.
    """
    charts_dir, features_dir = _join(out_dir, "charts"), _join(out_dir, "features")
    write_months(charts, charts_dir, fmt="csv", keep_others=False)
    write_csv(features, features_dir)
    catalog.register_chart_tables(spark, database, _join(out_dir, "database"), charts_dir, features_dir)
    tables = {name: spark.table(f"`{database}`.`{name}`") for name in (catalog.CHARTS_TABLE, catalog.FEATURES_TABLE)}
    tables["cohort"] = spark.table(catalog.create_cohort_view(spark, database, year, needle))
    results = run_sql_analysis(spark, database, _join(out_dir, "results"))
    return named_counts(spark, tables, "output").unionByName(results.withColumnRenamed("result", "output"))


def study_steps(
    spark: SparkSession, tables: ChartTables, out_dir: str, year: int = 2021, needle: str = "korea", k: int = 4,
) -> dict[str, Callable[[], object]]:
    """The study's steps by name, in order; each reads what earlier ones stored under ``out_dir``.

    Only ``months`` and ``cohort`` read the chart tables.  A step replaces its own outputs
    and no others, and fails where a stored input is missing.
    """
    cohort_dir, results_dir = _join(out_dir, "cohort"), _join(out_dir, "results")
    clustering_dir = _join(out_dir, "clustering")
    return {
        "months": lambda: write_months(tables.charts(), _join(out_dir, "months"), keep_others=False),
        "cohort": lambda: build_frame_cohort(spark, tables.charts(), tables.features(), cohort_dir, year, needle),
        "results": lambda: run_frame_analysis(spark, cohort_dir, results_dir),
        "styles": lambda: run_style_clustering(spark, cohort_dir, clustering_dir, k=k),
        "reports": lambda: build_report_tables(
            spark, results_dir, clustering_dir, tables.style_names(), _join(out_dir, "reports")),
    }


def deliver_months(spark: SparkSession, charts: DataFrame, months_dir: str, summaries_dir: str) -> None:
    """Split delivered rows into the month dataset and summarise the months that they hold, no others."""
    held = [r.ym for r in month_rows(charts).select("ym").distinct().collect()]
    write_months(charts, months_dir)
    if held:
        store_summaries(read_months(spark, months_dir).where(F.col("ym").isin(held)), summaries_dir)


def stored_outputs(spark: SparkSession, out_dir: str, months: DataFrame | None = None) -> DataFrame:
    """(output, row_count) of a stored study: the months, the cohort, its results and reports.

    ``months`` are the study's chart rows if they do not lie in its own folder.
    """
    months = read_months(spark, _join(out_dir, "months")) if months is None else months
    outputs = {
        "months": months.select("ym").distinct(),
        "cohort": read_cohort(spark, _join(out_dir, "cohort")),
    }
    for q, name in RESULT_NAMES.items():
        outputs[q] = read_result(spark, _join(out_dir, "results", q), name)
    for r in ("r1", "r2", "r3", "r4"):
        outputs[r] = read_csv_rows(spark, _join(out_dir, "reports", r))
    return named_counts(spark, outputs, "output")


def _region_totals(cohort: DataFrame, prefix: str) -> DataFrame:
    rows = cohort.groupBy("region").agg(
        F.count(F.lit(1)).alias(f"{prefix}_rows"), F.sum("streams").alias(f"{prefix}_streams"))
    stay = M.region_longevity(cohort).select("region", F.col("avg_chart_days").alias(f"{prefix}_chart_days"))
    return rows.join(stay, "region", "left")


def _record_refresh(spark: SparkSession, out_dir: str, number: int, done: bool) -> None:
    row = spark.createDataFrame([(number, done)], "number int, done boolean").coalesce(1)
    write_parquet(row, _join(out_dir, "refreshes"), mode="append")


def refresh_study(
    spark: SparkSession, redelivery: DataFrame, features: DataFrame, style_names: DataFrame, out_dir: str,
    year: int = 2021, needle: str = "korea", k: int = 4,
) -> DataFrame:
    """Replace re-delivered months of a stored study and make all that follows from them anew.

    The cohort is rebuilt from the stored months, so tracks that become or stop being seed
    tracks are followed.  Returns each region's rows, streams and mean chart stay before
    and after.  A refresh that stopped halfway and is started again still compares with what
    there was before it.
    """
    months_dir, cohort_dir = _join(out_dir, "months"), _join(out_dir, "cohort")
    results_dir, clustering_dir = _join(out_dir, "results"), _join(out_dir, "clustering")
    steps = read_if_stored(spark, _join(out_dir, "refreshes"), "number int, done boolean")
    begun, done = (steps.where(F.col("done") == ended).agg(F.max("number")).first()[0] or 0 for ended in (False, True))
    number = begun if begun > done else begun + 1
    before_dir = _join(out_dir, "before_refresh", str(number))
    if number > begun:
        write_parquet(_region_totals(read_cohort(spark, cohort_dir), "old"), before_dir)
        _record_refresh(spark, out_dir, number, done=False)
    write_months(redelivery, months_dir)
    charts = months_of_year(read_months(spark, months_dir), year).select(*CHART_COLUMNS)
    build_frame_cohort(spark, charts, features, cohort_dir, year, needle)
    run_frame_analysis(spark, cohort_dir, results_dir)
    run_style_clustering(spark, cohort_dir, clustering_dir, k=k)
    build_report_tables(spark, results_dir, clustering_dir, style_names, _join(out_dir, "reports"))
    _record_refresh(spark, out_dir, number, done=True)
    both = spark.read.parquet(before_dir).join(_region_totals(read_cohort(spark, cohort_dir), "new"), "region", "full")
    rows = {c: F.coalesce(c, F.lit(0)) for c in ("old_rows", "new_rows")}
    return both.withColumns(rows).select(
        "region", "old_rows", "new_rows", "old_streams", "new_streams", "old_chart_days", "new_chart_days")


def run_chart_study(
    spark: SparkSession,
    charts: DataFrame,
    features: DataFrame,
    style_names: DataFrame,
    out_dir: str,
    year: int = 2021,
    needle: str = "korea",
    k: int = 4,
) -> DataFrame:
    """The whole study from raw inputs to report tables, every output under ``out_dir``.

    The month split comes first, then the cohort; the four results and the clustering read
    only the cohort and run as concurrent jobs before the reports.  Any failure stops the
    run.  Starting again recomputes and overwrites each output, so an interrupted run
    followed by a restart ends with the outputs of a clean run.
    """
    months_dir = _join(out_dir, "months")
    cohort_dir = _join(out_dir, "cohort")
    results_dir = _join(out_dir, "results")
    clustering_dir = _join(out_dir, "clustering")
    reports_dir = _join(out_dir, "reports")

    write_months(charts, months_dir, keep_others=False)
    build_frame_cohort(spark, charts, features, cohort_dir, year, needle)
    run_together(
        lambda: run_frame_analysis(spark, cohort_dir, results_dir),
        lambda: run_style_clustering(spark, cohort_dir, clustering_dir, k=k),
    )
    build_report_tables(spark, results_dir, clustering_dir, style_names, reports_dir)

    return stored_outputs(spark, out_dir)
