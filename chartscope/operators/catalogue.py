"""The feature export as a catalogue of songs: one clean row per track, stand-ins, artists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartscope.functions.columns import name_key, quoted_list, region_key
from chartscope.operators.cohort import seed_features, seed_tracks, typed_year_rows
from chartscope.operators.joins import join_bounded
from chartscope.operators.prepare import complete_feature_filter, type_charts, type_features
from chartscope.sources.schemas import COHORT_CHART_COLUMNS, FEATURE_COLUMNS

# Repeats of one rejected row that are written out together.
REPEATS_AT_ONCE = 10_000


def _feature_texts(features: DataFrame) -> DataFrame:
    """Each feature row as one struct of its 24 texts, and whether it is complete."""
    columns = [F.col(c) for c in FEATURE_COLUMNS]
    typed = type_features(features.select(F.struct(*columns).alias("texts"), *columns))
    return typed.select("texts", complete_feature_filter().alias("complete"))


def one_row_per_id(features: DataFrame) -> DataFrame:
    """One complete feature row for every id that has any, whole and as text.

    Of several, the smallest in column order is kept: the same one in every run, in whatever
    order the rows come.
    """
    complete = _feature_texts(features).where("complete")
    return complete.groupBy(F.col("texts.id").alias("_id")).agg(F.min("texts").alias("texts")).select("texts.*")


def rejected_feature_rows(features: DataFrame) -> DataFrame:
    """Every row that ``one_row_per_id`` leaves out, as text, with the reason.

    ``incomplete``: no id or an audio value missing; ``copy``: equal to the kept row in all
    columns; ``conflict``: another complete row of a kept id.  Equal rows are counted, matched
    as one and written out again in blocks, so a row repeated very often fills no single task.
    """
    kept = one_row_per_id(features).select(F.struct(*FEATURE_COLUMNS).alias("texts"), F.lit(1).alias("kept"))
    counted = _feature_texts(features).groupBy("texts", "complete").agg(F.count("*").alias("times"))
    reason = F.when(~F.col("complete"), "incomplete").when(F.col("kept") == 1, "copy").otherwise("conflict")
    left = F.col("times") - F.coalesce("kept", F.lit(0))
    blocks = (
        counted.join(kept, "texts", "left").select("texts", reason.alias("reason"), left.alias("left")).where("left > 0")
        .withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("left") - 1, F.lit(REPEATS_AT_ONCE).cast("long"))))
        .repartition("texts", "start")
    )
    repeats = F.least(F.col("left") - F.col("start"), F.lit(REPEATS_AT_ONCE)).cast("int")
    return blocks.select("texts", "reason", F.explode(F.array_repeat(F.lit(0), repeats))).select("texts.*", "reason")


def stand_in_tracks(charts: DataFrame, features: DataFrame) -> DataFrame:
    """For charted tracks without complete features: ids of the same song that have them.

    Songs are the same when title and artists agree, apart from case and outer spaces, on any
    chart row of the one and any complete row of the other.  ``row_count`` tells how many
    chart rows a stand-in would bring back.  Chart rows are counted per track, title and
    artist before they are joined, so tracks that chart every day weigh no more than others.
    """
    complete = type_features(features).where(complete_feature_filter())
    songs = (
        type_charts(charts, rank_type=None).where("track_id != ''")
        .groupBy("track_id", name_key("title").alias("title"), name_key("artist").alias("artist"))
        .agg(F.count("*").alias("rows"))
        .join(complete.select(F.col("id").alias("track_id")), "track_id", "left_anti")
    )
    offered = complete.select(
        F.col("id").alias("substitute_id"), name_key("name").alias("title"),
        name_key(F.array_join(quoted_list("artists"), ", ")).alias("artist"),
    ).distinct()
    counted = songs.withColumn("row_count", F.sum("rows").over(Window.partitionBy("track_id")))
    return counted.join(offered, ["title", "artist"]).select("track_id", "substitute_id", "row_count").distinct()


def artist_reach(charts: DataFrame, features: DataFrame, year: int = 2021, needle: str = "korea") -> DataFrame:
    """Per artist of the cohort: their tracks, the markets these charted in and their streams.

    A track counts in full for every artist id that any of its complete feature rows lists.
    The worldwide chart is left out, since it repeats the markets' plays; chart rows equal in
    all columns count once.  ``streams`` is NULL when no row has a known count.
    """
    values = seed_features(features, seed_tracks(charts, year, needle)).select("track_id", "artist_ids", "artists")
    names = F.coalesce(quoted_list("artists"), F.array().cast("array<string>"))
    credits = (
        values.select("track_id", F.posexplode(quoted_list("artist_ids")).alias("at", "artist_id"), names.alias("names"))
        .groupBy("track_id", "artist_id").agg(F.min(F.get("names", F.col("at"))).alias("name"))
    )
    rows = join_bounded(typed_year_rows(charts, year), values.select("track_id").distinct(), "track_id", "left_semi")
    plays = (
        rows.where(region_key() != "global").select(*COHORT_CHART_COLUMNS).distinct()
        .groupBy("track_id", region_key().alias("market")).agg(F.sum("streams").alias("streams"))
    )
    return plays.join(credits, "track_id").groupBy("artist_id").agg(
        F.min("name").alias("artist_name"), F.count_distinct("track_id").alias("track_count"),
        F.count_distinct("market").alias("market_count"), F.sum("streams").alias("streams"))
