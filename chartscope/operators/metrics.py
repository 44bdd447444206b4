"""The four regional and per-track measures of the study, in both profiles.

Each measure is one or two grouped aggregations.  All aggregates used (count, min,
max, avg, stddev, the regression sums, one distinct count) are combined partially on
the map side, so a hot group (a global hit charting every day everywhere) is reduced
to one partial row per task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartscope.functions.columns import pearson
from chartscope.operators.prepare import known_streams


def track_chart_span(cohort: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per (track_id, title, region): days from first to last chart day and row count.

    Gaps count and rows on one day give 0; groups of a single row are left out.
    """
    keys = keys or ["track_id", "title", "region"]
    return (
        cohort.groupBy(*keys)
        .agg(
            F.datediff(F.max("date"), F.min("date")).alias("chart_days"),
            F.count(F.lit(1)).alias("chart_entries"),
        )
        .where(F.col("chart_entries") > 1)
    )


def longevity_from_spans(spans: DataFrame) -> DataFrame:
    """Average span and row count of the track groups of each region, longest first."""
    return (
        spans.groupBy("region")
        .agg(
            F.avg("chart_days").alias("avg_chart_days"),
            F.avg("chart_entries").alias("avg_chart_entries"),
            F.count(F.lit(1)).alias("track_count"),
        )
        .orderBy(F.desc_nulls_last("avg_chart_days"), F.asc_nulls_last("region"))
    )


def region_longevity(cohort: DataFrame) -> DataFrame:
    """Frame profile: track groups keyed by (track_id, title, region)."""
    return longevity_from_spans(track_chart_span(cohort, ["track_id", "title", "region"]))


def region_longevity_sql(cohort: DataFrame) -> DataFrame:
    """Catalog profile: track groups keyed by (track_id, region), title ignored."""
    return longevity_from_spans(track_chart_span(cohort, ["track_id", "region"]))


def region_feature_profile(cohort: DataFrame, names=("dance", "energy", "tempo")) -> DataFrame:
    """Mean danceability, energy and tempo over each region's rows; most rows first."""
    return (
        cohort.groupBy("region")
        .agg(
            F.avg("danceability").alias(names[0]),
            F.avg("energy").alias(names[1]),
            F.avg("tempo").alias(names[2]),
            F.count(F.lit(1)).alias("cnt"),
        )
        .orderBy(F.desc("cnt"), F.asc_nulls_last("region"))
    )


def region_feature_profile_sql(cohort: DataFrame) -> DataFrame:
    """Catalog profile: means skip NULL values, the row count includes them."""
    return region_feature_profile(cohort, ("danceability", "energy", "tempo"))


def _correlations(rows: DataFrame, min_rows: int) -> DataFrame:
    return (
        rows.groupBy("region")
        .agg(
            pearson("streams", "danceability").alias("corr_dance"),
            pearson("streams", "energy").alias("corr_energy"),
            pearson("streams", "tempo").alias("corr_tempo"),
            pearson("streams", "valence").alias("corr_valence"),
            F.count(F.lit(1)).alias("cnt"),
        )
        .where(F.col("cnt") > min_rows)
        .orderBy(F.desc("cnt"), F.asc_nulls_last("region"))
    )


def region_stream_correlation(cohort: DataFrame, min_rows: int = 100) -> DataFrame:
    """Frame profile: Pearson r of streams with four features; cnt counts all rows."""
    return _correlations(cohort, min_rows)


def region_stream_correlation_sql(cohort: DataFrame, min_rows: int = 100) -> DataFrame:
    """Catalog profile: rows without streams are removed before counting."""
    return _correlations(known_streams(cohort), min_rows)


def _concentration(cohort: DataFrame, min_regions: int, deviation) -> DataFrame:
    rows = known_streams(cohort)
    stats = rows.groupBy("track_id", "title").agg(
        F.countDistinct("region").alias("country_count"),
        F.avg("streams").alias("avg_streams"),
        deviation("streams").alias("std_streams"),
    )
    return (
        stats.where(F.col("country_count") >= min_regions)
        .withColumn("cv", F.try_divide(F.col("std_streams"), F.col("avg_streams")))
    )


def _concentration_order():
    return [
        F.desc_nulls_last("cv"), F.asc_nulls_last("track_id"), F.asc_nulls_last("title"),
    ]


def track_concentration(cohort: DataFrame, min_regions: int = 5) -> DataFrame:
    """Frame profile: mean, sample deviation and CV of daily streams per (track_id, title).

    Only groups charting in at least ``min_regions`` region texts; highest CV first.
    """
    return _concentration(cohort, min_regions, F.stddev_samp).orderBy(*_concentration_order())


def track_concentration_sql(
    cohort: DataFrame, min_regions: int = 5, limit: int | None = 30
) -> DataFrame:
    """Catalog profile: population deviation, and only the ``limit`` highest CVs."""
    out = _concentration(cohort, min_regions, F.stddev_pop).orderBy(*_concentration_order())
    return out.limit(limit) if limit is not None else out


def track_concentration_by_region(cohort: DataFrame, min_regions: int = 5) -> DataFrame:
    """Concentration between regions: streams summed per region first, then spread.

    The first aggregation collapses each track's daily rows to one total per region,
    so the second works on at most one row per (track, title, region).
    """
    totals = known_streams(cohort).groupBy("track_id", "title", "region").agg(
        F.sum("streams").alias("region_streams")
    )
    stats = totals.groupBy("track_id", "title").agg(
        F.count(F.lit(1)).alias("country_count"),
        F.avg("region_streams").alias("avg_streams"),
        F.stddev_samp("region_streams").alias("std_streams"),
    )
    return (
        stats.where(F.col("country_count") >= min_regions)
        .withColumn("cv", F.try_divide(F.col("std_streams"), F.col("avg_streams")))
        .orderBy(*_concentration_order())
    )


def compare_longevity_profiles(frame: DataFrame, sql: DataFrame) -> DataFrame:
    """The two profiles' longevity per region side by side (full outer join on region)."""
    f = frame.select(
        "region",
        F.col("avg_chart_days").alias("frame_avg_chart_days"),
        F.col("track_count").alias("frame_track_count"),
    )
    s = sql.select(
        "region",
        F.col("avg_chart_days").alias("sql_avg_chart_days"),
        F.col("track_count").alias("sql_track_count"),
    )
    return f.join(s, "region", "full_outer").select(
        "region", "frame_avg_chart_days", "sql_avg_chart_days",
        "frame_track_count", "sql_track_count",
    )


def compare_concentration_profiles(frame: DataFrame, sql: DataFrame) -> DataFrame:
    """The two profiles' per-track CV side by side; a NULL title matches a NULL title."""
    f = frame.select(
        F.col("track_id").alias("f_track_id"), F.col("title").alias("f_title"),
        F.col("cv").alias("frame_cv"), F.col("country_count").alias("frame_country_count"),
    )
    s = sql.select(
        F.col("track_id").alias("s_track_id"), F.col("title").alias("s_title"),
        F.col("cv").alias("sql_cv"), F.col("country_count").alias("sql_country_count"),
    )
    cond = F.col("f_track_id").eqNullSafe(F.col("s_track_id")) & F.col("f_title").eqNullSafe(
        F.col("s_title")
    )
    return f.join(s, cond, "full_outer").select(
        F.coalesce("f_track_id", "s_track_id").alias("track_id"),
        F.when(F.col("f_track_id").isNotNull(), F.col("f_title"))
        .otherwise(F.col("s_title"))
        .alias("title"),
        "frame_cv", "sql_cv", "frame_country_count", "sql_country_count",
    )


def yearly_region_longevity(
    charts: DataFrame, features: DataFrame, years: list[int], needle: str = "korea"
) -> DataFrame:
    """Region longevity of each year's own seed cohort, keyed by (year, region)."""
    from chartscope.operators.cohort import yearly_chart_spans

    return (
        yearly_chart_spans(charts, features, years, needle)
        .groupBy("year", "region")
        .agg(
            F.avg("chart_days").alias("avg_chart_days"),
            F.avg("chart_entries").alias("avg_chart_entries"),
            F.count(F.lit(1)).alias("track_count"),
        )
        .orderBy("year", F.desc_nulls_last("avg_chart_days"), F.asc_nulls_last("region"))
    )


def region_longevity_by_chart(cohort: DataFrame) -> DataFrame:
    """Longevity per (chart, region), with spans taken within one chart type.

    The study's longevity mixes the daily top list and the viral list in one span; this
    keeps them apart, so a track's days on each chart are measured on their own.
    """
    spans = track_chart_span(cohort, ["track_id", "title", "region", "chart"])
    return (
        spans.groupBy("chart", "region")
        .agg(
            F.avg("chart_days").alias("avg_chart_days"),
            F.avg("chart_entries").alias("avg_chart_entries"),
            F.count(F.lit(1)).alias("track_count"),
        )
        .orderBy(F.asc_nulls_last("chart"), F.desc_nulls_last("avg_chart_days"),
                 F.asc_nulls_last("region"))
    )


def region_longevity_by_market_key(cohort: DataFrame) -> DataFrame:
    """Longevity per normalised market name, so spelling variants form one market.

    Groups are (track_id, title, market key); the key is the trimmed, lower-cased text.
    """
    from chartscope.functions.columns import region_key

    keyed = cohort.withColumn("region_key", region_key("region"))
    spans = track_chart_span(keyed, ["track_id", "title", "region_key"])
    return (
        spans.groupBy("region_key")
        .agg(
            F.avg("chart_days").alias("avg_chart_days"),
            F.avg("chart_entries").alias("avg_chart_entries"),
            F.count(F.lit(1)).alias("track_count"),
        )
        .orderBy(F.desc_nulls_last("avg_chart_days"), F.asc_nulls_last("region_key"))
    )


def monthly_region_streams(cohort: DataFrame) -> DataFrame:
    """Per region and month of the cohort's dated rows: rows, rows with streams, total and mean."""
    dated = cohort.where(F.col("date").isNotNull()).withColumn("ym", F.date_format("date", "yyyy-MM"))
    return (
        dated.groupBy("region", "ym")
        .agg(
            F.count(F.lit(1)).alias("chart_rows"),
            F.count("streams").alias("stream_rows"),
            F.sum("streams").alias("total_streams"),
            F.avg("streams").alias("avg_streams"),
        )
        .orderBy(F.asc_nulls_last("region"), "ym")
    )


def seed_track_reach(cohort: DataFrame) -> DataFrame:
    """Per cohort track: regions it charted in, rows, first and last day, total streams."""
    return (
        cohort.groupBy("track_id")
        .agg(
            F.countDistinct("region").alias("regions"),
            F.count(F.lit(1)).alias("chart_rows"),
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
            F.sum("streams").alias("total_streams"),
        )
        .orderBy(F.desc("regions"), F.asc_nulls_last("track_id"))
    )
