"""Study runs published as a whole, so that readers never mix the outputs of two runs.

A run writes into a folder of its own, which nobody reads yet.  Its chart months are a state of
the shared month dataset, not a copy.  The last step adds one small record; readers take the
newest record as the current run.  A run that stops earlier leaves the current one untouched,
and can be started again under its name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from chartscope.plans import study
from chartscope.sources.files import read_if_stored
from chartscope.sources.month_store import State, deliver_months, read_shared_months
from chartscope.sources.months import months_of_year
from chartscope.sources.schemas import CHART_COLUMNS

_RECORD = "run string, version int, batch bigint, place int"


def published_runs(spark: SparkSession, root: str) -> list[Row]:
    """(run, version, batch, place) of each published run, the current one last."""
    return sorted(read_if_stored(spark, f"{root}/published", _RECORD).collect(), key=lambda r: r.place)


def run_dir(root: str, run: str) -> str:
    """The folder with a run's cohort, results, clustering and reports."""
    return f"{root}/runs/{run}"


def run_months(spark: SparkSession, root: str, record: Row) -> DataFrame:
    """The chart months that a published run was made from."""
    return read_shared_months(spark, f"{root}/months", State(record.version, record.batch))


def publish_study(
    spark: SparkSession, root: str, run: str, charts: DataFrame, features: DataFrame, style_names: DataFrame,
    year: int = 2021, needle: str = "korea", k: int = 4,
) -> None:
    """Make the study ``run`` after replacing the months that ``charts`` holds, and publish it.

    Raises ValueError for a run that is published already: its readers rely on it.
    """
    before = published_runs(spark, root)
    if run in [r.run for r in before]:
        raise ValueError(f"run {run!r} is published already")
    state = deliver_months(charts, f"{root}/months")
    rows = months_of_year(read_shared_months(spark, f"{root}/months", state), year).select(*CHART_COLUMNS)
    out = run_dir(root, run)
    study.build_frame_cohort(spark, rows, features, f"{out}/cohort", year, needle)
    study.run_together(
        lambda: study.run_frame_analysis(spark, f"{out}/cohort", f"{out}/results"),
        lambda: study.run_style_clustering(spark, f"{out}/cohort", f"{out}/clustering", k=k),
    )
    study.build_report_tables(spark, f"{out}/results", f"{out}/clustering", style_names, f"{out}/reports")
    record = spark.createDataFrame([(run, state.version, state.batch)], "run string, version int, batch bigint")
    place = before[-1].place + 1 if before else 1
    record.coalesce(1).write.mode("overwrite").parquet(f"{root}/published/place={place}")


def published_sizes(spark: SparkSession, root: str) -> DataFrame:
    """(run, output, row_count, current) of the outputs of all published runs."""
    runs = published_runs(spark, root)
    parts = [
        study.stored_outputs(spark, run_dir(root, r.run), run_months(spark, root, r))
        .select(F.lit(r.run).alias("run"), "output", "row_count", F.lit(r is runs[-1]).alias("current"))
        for r in runs
    ]
    return reduce(DataFrame.union, parts)
