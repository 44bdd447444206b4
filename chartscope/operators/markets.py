"""Markets compared by what they chart: shared tracks, order of arrival, unbroken runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartscope.functions.columns import region_key
from chartscope.operators.cohort import seed_tracks
from chartscope.operators.joins import join_bounded
from chartscope.operators.prepare import filter_year, type_charts


def market_rows(charts: DataFrame) -> DataFrame:
    """Chart rows of a known track: track_id, market (normalised region), chart, date and rank."""
    typed = type_charts(charts, rank_type="int").where("track_id != ''")
    return typed.select("track_id", region_key().alias("market"), "chart", "date", "rank")


def market_overlap(charts: DataFrame, year: int = 2021) -> DataFrame:
    """For every pair of markets that share a track of the year: their tracks, the shared ones
    and the share of both markets' tracks that these are.

    Tracks charted in the same markets are counted first, so pairs are formed once for each
    such set of markets and not for each track.
    """
    sets = (
        market_rows(filter_year(charts, year)).groupBy("track_id").agg(F.collect_set("market").alias("markets"))
        .groupBy(F.array_sort("markets").alias("markets")).agg(F.count("*").alias("tracks"))
    )
    members = sets.select("markets", "tracks", F.explode("markets").alias("market_a"))
    sizes = members.groupBy(F.col("market_a").alias("market")).agg(F.sum("tracks").alias("size"))
    later = F.filter("markets", lambda m: m > F.col("market_a"))
    shared = (
        members.select("market_a", "tracks", F.explode(later).alias("market_b"))
        .groupBy("market_a", "market_b").agg(F.sum("tracks").alias("shared"))
    )
    return (
        shared.join(sizes.toDF("market_a", "tracks_a"), "market_a").join(sizes.toDF("market_b", "tracks_b"), "market_b")
        .select("market_a", "market_b", "tracks_a", "tracks_b", "shared",
                (F.col("shared") / (F.col("tracks_a") + F.col("tracks_b") - F.col("shared"))).alias("similarity"))
    )


def market_travel(charts: DataFrame, year: int = 2021) -> DataFrame:
    """Per market: how many of its songs of the year also charted elsewhere, and for how long.

    A song belongs to every market that charted it on a real day of the year; the worldwide
    chart is no market.  A stay is the days from the first to the last date in a market.
    Rows become one per song and market first, so what is gathered for a song is bounded by
    the number of markets.
    """
    stays = (
        market_rows(filter_year(charts, year)).where("date is not null and market != 'global'")
        .groupBy("track_id", "market").agg(F.datediff(F.max("date"), F.min("date")).alias("home"))
    )
    song = Window.partitionBy("track_id")
    songs = stays.select(
        "market", "home", (F.count("*").over(song) - 1).alias("others"), (F.sum("home").over(song) - F.col("home")).alias("abroad"))
    return songs.groupBy("market").agg(
        F.count("*").alias("track_count"), F.count_if(F.col("others") > 0).alias("travelled"),
        F.avg("others").alias("avg_markets"), F.avg("home").alias("avg_days_home"),
        F.try_divide(F.sum("abroad"), F.sum("others")).alias("avg_days_abroad"))


def market_arrival_lag(charts: DataFrame, year: int = 2021, needle: str = "korea") -> DataFrame:
    """Per other market: how many days after their home market the seed tracks first charted.

    Home markets contain the needle.  First days are taken over the whole history; a track
    without a dated row at home is left out.
    """
    firsts = (
        market_rows(charts).where("date is not null").groupBy("track_id", "market").agg(F.min("date").alias("first"))
    )
    songs = join_bounded(firsts, seed_tracks(charts, year, needle), "track_id", "left_semi")
    at_home = F.col("market").contains(needle.lower())
    home_day = F.min(F.when(at_home, F.col("first"))).over(Window.partitionBy("track_id"))
    lags = (
        songs.withColumn("home_day", home_day).where(~at_home & F.col("home_day").isNotNull())
        .select("market", F.datediff("first", "home_day").alias("lag"))
    )
    return lags.groupBy("market").agg(
        F.count("*").alias("track_count"), F.avg("lag").alias("avg_lag_days"),
        F.count_if(F.col("lag") < 0).alias("earlier"), F.count_if(F.col("lag") == 0).alias("same_day"),
        F.count_if(F.col("lag") > 0).alias("later"))


def track_chart_runs(charts: DataFrame) -> DataFrame:
    """The unbroken runs of days that each track spent on a market's chart.

    Rows become one a day before days are put in order, so a group holds no more rows than
    the history has days.  Days that follow each other lie equally far from their number in
    that order.
    """
    group = ["track_id", "market", "chart"]
    days = market_rows(charts).where("date is not null").groupBy(*group, "date").agg(F.min("rank").alias("rank"))
    number = F.row_number().over(Window.partitionBy(*group).orderBy("date"))
    return (
        days.withColumn("run", F.date_sub("date", number)).groupBy(*group, "run")
        .agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.count("*").alias("days"),
             F.min("rank").alias("best_rank"))
        .drop("run")
    )
