"""Command line: run the whole study, or one named job, over a folder of raw tables.

    python -m chartscope study TABLES OUT [--year 2021] [--needle korea] [--k 4]
    python -m chartscope step results TABLES OUT [--year 2021] [--needle korea] [--k 4]
    python -m chartscope job region_longevity TABLES [--year 2021] [--needle korea] [--csv OUT]
    spark-submit --py-files chartscope.zip chartscope/__main__.py study TABLES OUT

The session comes from the environment (spark-submit or a local default); set
spark.checkpoint.dir to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from chartscope.plans import jobs
from chartscope.sources.files import write_csv


def _job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
        and "step" not in inspect.signature(fn).parameters
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="chartscope", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    study = sub.add_parser("study", help="run the whole study, raw tables to report tables")
    step = sub.add_parser("step", help="run one step of the study on what earlier steps stored in OUT")
    step.add_argument("step", choices=["months", "cohort", "results", "styles", "reports"])
    for command in (study, step):
        command.add_argument("tables_dir")
        command.add_argument("out_dir")
        command.add_argument("--year", type=int, default=jobs.YEAR)
        command.add_argument("--needle", default=jobs.NEEDLE)
        command.add_argument("--k", type=int, default=4)

    one = sub.add_parser("job", help="run one named job and show or write its result")
    one.add_argument("name", choices=_job_names())
    one.add_argument("tables_dir")
    one.add_argument("--year", type=int)
    one.add_argument("--needle")
    one.add_argument("--csv", help="write the result as CSV with a header to this folder")
    one.add_argument("--rows", type=int, default=20, help="rows to show when not writing")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("chartscope").getOrCreate()
    if args.command == "study":
        result = jobs.run_chart_study(
            spark, args.tables_dir, year=args.year, needle=args.needle, k=args.k, out_dir=args.out_dir
        )
        result.show(truncate=False)
        return 0
    if args.command == "step":
        jobs.run_study_step(spark, args.tables_dir, args.out_dir, args.step, args.year, args.needle, args.k)
        return 0
    fn = getattr(jobs, args.name)
    params = inspect.signature(fn).parameters
    kwargs = {k: getattr(args, k) for k in ("year", "needle")
              if getattr(args, k) is not None and k in params}
    result = fn(spark, args.tables_dir, **kwargs)
    if args.csv:
        write_csv(result, args.csv)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
