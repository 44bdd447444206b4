"""The month-partitioned chart dataset.

Raw chart rows are routed to one partition per calendar month ``ym=yyyy-MM`` of their
date; rows whose date is not a real yyyy-MM-dd day are left out.  Writes use dynamic
partition overwrite, so a run replaces exactly the months its input holds and leaves
every other month's files untouched; rerunning with the same input gives the same
dataset.  Neither shuffle nor sort is added: each task writes its rows straight to the
months it holds, so a busy month is spread over as many tasks as its rows came from
instead of funnelling into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartscope.operators.prepare import with_month
from chartscope.sources.files import ROWS_PER_FILE, WRITE_CSV_OPTIONS, folders_side_by_side
from chartscope.sources.schemas import CHART_COLUMNS, MONTH_COLUMNS, text_schema

MONTH_SCHEMA: T.StructType = text_schema(MONTH_COLUMNS)


def month_rows(charts: DataFrame) -> DataFrame:
    """Valid-dated chart rows, nine text columns unchanged, plus ym."""
    return with_month(charts.select(*CHART_COLUMNS)).select(*MONTH_COLUMNS)


def write_months(charts: DataFrame, dataset_dir: str, fmt: str = "parquet",
                 max_records_per_file: int = ROWS_PER_FILE, spread_per_month: int = 0, keep_others: bool = True) -> None:
    """Split raw chart rows into the month dataset, replacing only the months present.

    With ``keep_others`` off, ``charts`` is all there is, and other months go.  CSV files are
    compressed: a task has to read such a file whole anyway, as its fields may hold line breaks.

    Input in roughly date order needs no shuffle: each task holds one or two months.
    For input in no particular order, ``spread_per_month`` > 0 first shuffles rows by
    (month, content hash modulo that number), so each month is written by that many
    tasks and each task writes few months, instead of every task writing every month.
    """
    rows = month_rows(charts)
    if spread_per_month > 0:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(spread_per_month))
        rows = rows.repartition(F.col("ym"), salt)
    writer = (
        rows
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_others else "static")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("ym")
    )
    if fmt == "csv":
        writer = writer.options(**WRITE_CSV_OPTIONS).option("header", "true").option("compression", "gzip")
    elif fmt != "parquet":
        raise ValueError(f"unsupported format {fmt!r}")
    with folders_side_by_side(charts.sparkSession):
        writer.format(fmt).save(dataset_dir)


def read_months(spark: SparkSession, dataset_dir: str, fmt: str = "parquet") -> DataFrame:
    """The month dataset with its declared schema, ym as text."""
    if fmt == "parquet":
        return spark.read.schema(MONTH_SCHEMA).parquet(dataset_dir)
    from chartscope.sources.tables import CSV_READ_OPTIONS

    return (
        spark.read.schema(MONTH_SCHEMA).options(**CSV_READ_OPTIONS)
        .option("header", "true").option("multiLine", "true").csv(dataset_dir)
    )


def months_of_year(months: DataFrame, year: int) -> DataFrame:
    """Rows of one year's partitions only; the predicate prunes partitions at planning."""
    return months.where(F.col("ym").startswith(f"{int(year):04d}-"))


def partition_row_counts(months: DataFrame) -> DataFrame:
    """Rows per month partition."""
    return months.groupBy("ym").agg(F.count(F.lit(1)).alias("row_count")).orderBy("ym")
