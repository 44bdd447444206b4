"""A month dataset that a stream fills and whole-month deliveries replace.

Nothing is overwritten.  Stream batches add rows under ``arrived``, and a delivery stores its
months beside them under ``delivered``.  Only then does it record, under ``replaced``, which
months it replaces and up to which batch.  That record is what makes a delivery valid: one that
stopped halfway has none, leaves the dataset as it was and can be started again.

Readers turn the records into conditions on partition columns, so replaced files are not even
opened.  Because they stay, the dataset can also be read as it was at any earlier state.  Files
that no state in use needs may be removed by a retention job.

One delivery runs at a time; streams may run beside it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartscope.sources.files import ROWS_PER_FILE, folders_side_by_side, read_if_stored
from chartscope.sources.months import month_rows
from chartscope.sources.schemas import CHART_COLUMNS, MONTH_COLUMNS

_TEXT = ", ".join(f"`{c}` string" for c in CHART_COLUMNS)


@dataclass(frozen=True)
class State:
    """What the dataset held at some time: its deliveries and stream batches up to these numbers."""

    version: int
    batch: int


def arrived_dir(dataset_dir: str) -> str:
    return f"{dataset_dir.rstrip('/')}/arrived"


def _arrived(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return read_if_stored(spark, arrived_dir(dataset_dir), f"{_TEXT}, batch bigint, ym string")


def _replaced(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return read_if_stored(spark, f"{dataset_dir}/replaced", "ym string, upto bigint, version int")


def current_state(spark: SparkSession, dataset_dir: str) -> State:
    """The state that readers meet now."""
    version = _replaced(spark, dataset_dir).agg(F.max("version")).first()[0]
    batch = _arrived(spark, dataset_dir).agg(F.max("batch")).first()[0]
    return State(version or 0, -1 if batch is None else batch)


def deliver_months(charts: DataFrame, dataset_dir: str, state: State | None = None) -> State:
    """Replace the months that ``charts`` holds; all others keep their rows.  Returns the new state.

    With ``state``, rows that streams added since then stay beside the delivered ones.
    """
    spark = charts.sparkSession
    state = state or current_state(spark, dataset_dir)
    version = current_state(spark, dataset_dir).version + 1
    path = f"{dataset_dir}/delivered/version={version}"
    with folders_side_by_side(spark):
        writer = month_rows(charts).write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE)
        writer.partitionBy("ym").parquet(path)
    held = read_if_stored(spark, path, f"{_TEXT}, ym string").select("ym").distinct()
    record = held.withColumn("upto", F.lit(state.batch).cast("bigint")).coalesce(1)
    record.write.mode("overwrite").parquet(f"{dataset_dir}/replaced/version={version}")
    return State(version, state.batch)


def merge_months(spark: SparkSession, dataset_dir: str, months: list[str] | None = None) -> State:
    """Store months that many batches filled in few files again, with the same rows; by default all."""
    state = current_state(spark, dataset_dir)
    rows = read_shared_months(spark, dataset_dir, state)
    rows = rows if months is None else rows.where(F.col("ym").isin(months))
    return deliver_months(rows.repartition("ym", F.pmod(F.xxhash64(*CHART_COLUMNS), F.lit(8))), dataset_dir, state)


def read_shared_months(spark: SparkSession, dataset_dir: str, state: State | None = None) -> DataFrame:
    """The valid rows, now or as they were in ``state``: nine text columns and ym."""
    replaced = _replaced(spark, dataset_dir)
    arrived = _arrived(spark, dataset_dir)
    if state is not None:
        replaced, arrived = replaced.where(F.col("version") <= state.version), arrived.where(F.col("batch") <= state.batch)
    newest = replaced.groupBy("ym").agg(F.max(F.struct("version", "upto")).alias("by")).groupBy("by").agg(F.collect_list("ym").alias("months"))
    deliveries = [(r.by.version, r.by.upto, F.col("ym").isin(r.months)) for r in newest.collect()]  # one month is in one of them
    for _, upto, own in deliveries:
        arrived = arrived.where(~(own & (F.col("batch") <= upto)))
    arrived = arrived.select(*MONTH_COLUMNS)
    if not deliveries:
        return arrived
    valid = reduce(lambda a, b: a | b, [(F.col("version") == version) & own for version, _, own in deliveries])
    delivered = read_if_stored(spark, f"{dataset_dir}/delivered", f"{_TEXT}, version int, ym string").where(valid)
    return delivered.select(*MONTH_COLUMNS).union(arrived)
