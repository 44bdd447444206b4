"""Monthly summaries of chart rows, and the regional study of any span of months from them.

A summary row stands for one track, title and region in one month.  All that it holds can be
added up over months, so a span needs neither the chart rows nor the summaries of other months,
and a month delivered again costs only its own summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartscope.functions.columns import region_matches
from chartscope.operators.cohort import complete_features
from chartscope.operators.joins import join_bounded
from chartscope.operators.metrics import longevity_from_spans
from chartscope.operators.prepare import type_charts

KEYS = ["track_id", "title", "region"]

SUMMARY_SCHEMA = """
track_id string, title string, region string, rows bigint, first_day date, last_day date,
stream_rows bigint, streams decimal(38,0), stream_squares decimal(38,0), least_streams bigint, most_streams bigint, ym string
"""

# Rough middles of the features: sums of squares near 0 lose the fewest digits.
MIDDLES = {"danceability": 0.5, "energy": 0.5, "tempo": 120.0, "valence": 0.5}


def summarise_months(months: DataFrame) -> DataFrame:
    """Per month, track, title and region: rows, first and last day, and sums of the known streams."""
    streams = F.col("streams").cast("decimal(19,0)")
    return type_charts(months, rank_type=None).where("track_id is not null").groupBy("ym", *KEYS).agg(
        F.count("*").alias("rows"), F.min("date").alias("first_day"), F.max("date").alias("last_day"),
        F.count("streams").alias("stream_rows"), F.sum(streams).cast("decimal(38,0)").alias("streams"),
        F.sum((streams * streams).cast("decimal(38,0)")).alias("stream_squares"),
        F.min("streams").alias("least_streams"), F.max("streams").alias("most_streams"))


def store_summaries(months: DataFrame, summaries_dir: str) -> None:
    """Summarise the given months and replace their stored summaries, and no others."""
    (
        summarise_months(months).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("ym").parquet(summaries_dir)
    )


def _correlation(feature: str) -> Column:
    """Pearson's r of streams with a feature, over rows with known streams; null if either is constant."""
    x, n = F.col(feature) - MIDDLES[feature], F.col("stream_rows")
    known = n > 0
    count, sum_x, sum_xx = F.sum(n), F.sum(n * x), F.sum(n * x * x)
    sum_y, sum_yy = F.sum("streams").cast("double"), F.sum("stream_squares").cast("double")
    sum_xy = F.sum(F.when(known, x * F.col("streams").cast("double")))
    varies = (F.min(F.when(known, x)) < F.max(F.when(known, x))) & (F.min("least_streams") < F.max("most_streams"))
    r = F.try_divide(count * sum_xy - sum_x * sum_y, F.sqrt(count * sum_xx - sum_x * sum_x) * F.sqrt(count * sum_yy - sum_y * sum_y))
    return F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def study_span(
    spark: SparkSession, summaries_dir: str, features: DataFrame, first: str, last: str, needle: str = "korea",
) -> DataFrame:
    """Per region of the cohort of the months ``first`` to ``last``: feature means, correlations and chart stay.

    The cohort is made of the tracks that charted in a matching market within the span and have
    complete features.  Regions whose tracks all have a single row have no chart stay.
    """
    stored = spark.read.schema(SUMMARY_SCHEMA).parquet(summaries_dir).where(F.col("ym").between(first, last))
    seeds = stored.where(region_matches(needle)).select("track_id").distinct()
    values = complete_features(features).select("track_id", *MIDDLES).join(seeds, "track_id", "left_semi")
    rows = join_bounded(stored, values, "track_id")
    count = F.sum("rows")
    profile = rows.groupBy("region").agg(
        *[(F.sum(F.col("rows") * F.col(f)) / count).alias(name) for name, f in (("dance", "danceability"), ("energy", "energy"), ("tempo", "tempo"))],
        count.alias("cnt"),
        *[_correlation(f).alias(name) for name, f in (
            ("corr_dance", "danceability"), ("corr_energy", "energy"), ("corr_tempo", "tempo"), ("corr_valence", "valence"))])
    spans = rows.groupBy(*KEYS).agg(
        F.datediff(F.max("last_day"), F.min("first_day")).alias("chart_days"), count.alias("chart_entries")).where("chart_entries > 1")
    return profile.join(longevity_from_spans(spans), "region", "left").withColumn("track_count", F.coalesce("track_count", F.lit(0)))
