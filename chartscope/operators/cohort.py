"""The cohort: chart rows of the tracks that charted in the seed market in one year.

Two definitions exist.  The *frame* cohort keys tracks by the id inside the URL and
keeps only tracks with complete audio features; the *sql* (catalog) cohort keys by
the exact URL text and keeps incomplete features.  Both are composed from the same
parts so they differ only where the definitions differ.

Plan shape for the frame cohort, chosen for scale: the seed set is a distinct
aggregate over one market's rows (tiny); the feature rows are reduced to seed tracks
before the join (bounded by the seed count); the chart side is then joined once to
that reduced side, broadcast when its measured size allows, so the chart history is
scanned with its year predicate pushed down and is never shuffled in the common case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartscope.functions.columns import region_matches, track_id_from_url
from chartscope.operators.joins import DEFAULT_BROADCAST_ROWS, join_bounded
from chartscope.operators.prepare import (
    complete_feature_filter,
    filter_year,
    type_charts,
    type_features,
)
from chartscope.sources.schemas import (
    CHART_COLUMNS,
    COHORT_CHART_COLUMNS,
    COHORT_COLUMNS,
    FEATURE_COLUMNS,
    SQL_COHORT_COLUMNS,
    SQL_PROFILE_FEATURES,
)


def typed_year_rows(charts: DataFrame, year: int) -> DataFrame:
    """The year's rows (by date text), typed as the frame cohort types them."""
    typed = type_charts(filter_year(charts, year), rank_type=None)
    return typed.select(*COHORT_CHART_COLUMNS)


def seed_tracks(charts: DataFrame, year: int = 2021, needle: str = "korea") -> DataFrame:
    """Distinct track ids charted in a matching market during the year ('' and NULL included)."""
    year_rows = filter_year(charts, year).where(region_matches(needle))
    return year_rows.select(track_id_from_url("url").alias("track_id")).distinct()


def seed_urls(charts: DataFrame, year: int = 2021, needle: str = "korea") -> DataFrame:
    """Distinct URL texts charted in a matching market during the year (NULL left out)."""
    return (
        filter_year(charts, year)
        .where(region_matches(needle) & F.col("url").isNotNull())
        .select("url")
        .distinct()
    )


def cohort_by_track(
    charts: DataFrame, year: int = 2021, needle: str = "korea",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """The year's typed rows, any region, whose track id is a seed track.

    A NULL id never matches; '' matches when it is itself a seed.  A left semi-join
    keeps repeats and adds nothing.
    """
    seeds = seed_tracks(charts, year, needle)
    return join_bounded(
        typed_year_rows(charts, year), seeds, "track_id", "left_semi", max_broadcast_rows
    )


def cohort_by_url(
    charts: DataFrame, year: int = 2021, needle: str = "korea",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """The year's rows whose exact URL text was seen in a matching market that year."""
    return join_bounded(
        filter_year(charts, year), seed_urls(charts, year, needle), "url", "left_semi",
        max_broadcast_rows,
    ).select(*CHART_COLUMNS)


def complete_features(features: DataFrame) -> DataFrame:
    """Typed feature rows with an id and all nine audio values real, keyed as track_id."""
    typed = type_features(features).where(complete_feature_filter())
    return typed.withColumnRenamed("id", "track_id")


def join_features(
    charts: DataFrame, features: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """All typed chart rows joined to complete feature rows on the track id.

    Over the whole history, so the feature side is the whole export: it is broadcast
    only when its measured size allows, otherwise both sides shuffle on the id.
    """
    typed = type_charts(charts, rank_type=None).select(*COHORT_CHART_COLUMNS)
    return join_bounded(
        typed, complete_features(features), "track_id", "inner", max_broadcast_rows
    ).select(*COHORT_COLUMNS)


def frame_cohort(
    charts: DataFrame, features: DataFrame, year: int = 2021, needle: str = "korea",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Frame cohort: the year's rows of seed tracks, one row per matching complete feature row.

    Equivalent to (year rows semi-join seeds) join complete features, written as a
    single join against the features of seed tracks, which is bounded by the seed count.
    """
    seeds = seed_tracks(charts, year, needle)
    return cohort_of_seeds(charts, seed_features(features, seeds), year, max_broadcast_rows)


def seed_features(features: DataFrame, seeds: DataFrame) -> DataFrame:
    """The complete feature rows of the seed tracks."""
    return complete_features(features).join(seeds, "track_id", "left_semi")


def cohort_of_seeds(
    charts: DataFrame, values: DataFrame, year: int = 2021, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """The year's typed rows joined to the feature rows of the seed tracks."""
    return join_bounded(
        typed_year_rows(charts, year), values, "track_id", "inner", max_broadcast_rows
    ).select(*COHORT_COLUMNS)


def sql_cohort(
    charts: DataFrame, features: DataFrame, year: int = 2021, needle: str = "korea",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Catalog-profile cohort: year rows with a seed URL, joined to any feature row of their id.

    Feature values may be NULL or NaN here; rank and streams are integers.
    """
    urls = seed_urls(charts, year, needle)
    rows = join_bounded(filter_year(charts, year), urls, "url", "left_semi", max_broadcast_rows)
    typed = type_charts(rows.select(*CHART_COLUMNS), rank_type="int")
    seed_ids = urls.select(track_id_from_url("url").alias("track_id")).distinct()
    feats = (
        type_features(features.select("id", *SQL_PROFILE_FEATURES), SQL_PROFILE_FEATURES)
        .withColumnRenamed("id", "track_id")
        .join(seed_ids, "track_id", "left_semi")
    )
    return join_bounded(typed, feats, "track_id", "inner", max_broadcast_rows).select(
        *SQL_COHORT_COLUMNS
    )


def cohort_counts(seeds: DataFrame, cohort: DataFrame) -> DataFrame:
    """One row: the number of seed tracks and the number of cohort rows, in one job."""
    tagged = seeds.select(F.lit(1).alias("s"), F.lit(0).alias("c")).unionByName(
        cohort.select(F.lit(0).alias("s"), F.lit(1).alias("c"))
    )
    return tagged.agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("seed_tracks"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("cohort_rows"),
    )


def seed_tracks_without_features(
    charts: DataFrame, features: DataFrame, year: int = 2021, needle: str = "korea",
) -> DataFrame:
    """Seed tracks (ids only) with no complete feature row, and how many feature rows they have."""
    seeds = seed_tracks(charts, year, needle).where(
        F.col("track_id").isNotNull() & (F.col("track_id") != "")
    )
    typed = type_features(features.select(*FEATURE_COLUMNS))
    per_id = typed.groupBy(F.col("id").alias("track_id")).agg(
        F.count("*").alias("feature_rows"),
        F.max(complete_feature_filter().cast("int")).alias("has_complete"),
    )
    return (
        seeds.join(per_id, "track_id", "left")
        .where(F.coalesce(F.col("has_complete"), F.lit(0)) == 0)
        .select("track_id", F.coalesce(F.col("feature_rows"), F.lit(0)).cast("bigint").alias("feature_rows"))
    )


def yearly_chart_spans(
    charts: DataFrame, features: DataFrame, years: list[int], needle: str = "korea",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Days and rows per (year, track_id, title, region) of the frame cohort of every listed year.

    A row belongs to year Y when its date text begins with Y, so the four leading
    characters are the year key: one scan serves all years, with seeds matched on
    (year, track_id).  Chart rows are summed up before they meet the seed tracks, so that no
    join moves single rows; each stands once for every complete feature row of its track.
    Groups of a single row are left out.
    """
    keys = [f"{int(y):04d}" for y in years]
    tagged = charts.withColumn("_y", F.substring("date", 1, 4)).where(F.col("_y").isin(keys))
    typed = type_charts(tagged, rank_type=None).withColumn("year", F.col("_y").cast("int"))
    seeds = typed.where(region_matches(needle)).select("year", "track_id").distinct()
    copies = complete_features(features).groupBy("track_id").agg(F.count(F.lit(1)).alias("copies"))
    spans = typed.groupBy("year", "track_id", "title", "region").agg(
        F.datediff(F.max("date"), F.min("date")).alias("chart_days"), F.count(F.lit(1)).alias("rows"))
    # A track has few groups in a year, so none needs to be split.
    return (
        join_bounded(spans, seeds.join(copies, "track_id"), ["year", "track_id"], "inner", max_broadcast_rows, salts=1)
        .select("year", "track_id", "title", "region", "chart_days", (F.col("rows") * F.col("copies")).alias("chart_entries"))
        .where(F.col("chart_entries") > 1)
    )
