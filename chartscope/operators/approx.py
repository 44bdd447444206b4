"""Approximate distinct counts and quantiles with stated error bounds.

Both use Spark's mergeable sketches: HyperLogLog++ for distinct counts and the
Greenwald-Khanna summary behind percentile_approx.  Each task builds one sketch per
group and only sketches are shuffled, so a group holding a third of all rows costs
no more shuffle than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartscope.functions.columns import track_id_from_url
from chartscope.operators.prepare import known_streams

# Relative standard deviation of the distinct-count sketch.  At 1% the estimate is
# within 5% (five standard deviations) of the exact count for practically every group.
DISTINCT_RSD = 0.01

# percentile_approx accuracy: the rank error is at most n / accuracy, here n / 10000,
# well inside a tolerance of 0.01 * n.
QUANTILE_ACCURACY = 10_000


def approx_region_track_counts(charts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per region text: estimated distinct track ids (ignoring '' and NULL) and exact rows."""
    ids = charts.select("region", track_id_from_url("url").alias("track_id"))
    known = F.when(F.col("track_id") != "", F.col("track_id"))
    return ids.groupBy("region").agg(
        F.approx_count_distinct(known, rsd).cast("double").alias("approx_tracks"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_region_stream_quantiles(
    cohort: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per region: exact count of rows with streams, approximate median and 90th percentile."""
    q = F.percentile_approx("streams", [0.5, 0.9], accuracy)
    return (
        known_streams(cohort)
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "region", "n",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
        )
    )


def monthly_region_stream_quantiles(
    cohort: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per region and month of dated cohort rows with streams: count, median, 90th percentile.

    The same sketch as the yearly quantiles, one per (region, month); the rank error of
    each quantile is at most n / accuracy for a group of n rows.
    """
    rows = known_streams(cohort).where(F.col("date").isNotNull())
    q = F.percentile_approx("streams", [0.5, 0.9], accuracy)
    return (
        rows.withColumn("ym", F.date_format("date", "yyyy-MM"))
        .groupBy("region", "ym")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "region", "ym", "n",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
        )
    )
