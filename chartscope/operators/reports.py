"""The small tables behind the report figures.

Every report starts from a result that is already aggregated (one row per region,
track or cluster), keeps its complete rows, and takes a top-k with a distributed
TakeOrderedAndProject, so only k rows per task ever move.  Scaling that needs the
column minimum or maximum runs over those k rows only, where a window without
partitioning is safe: its input is the bounded top-k, never a growing table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartscope.functions.columns import title_label
from chartscope.operators.prepare import drop_incomplete

CONCENTRATED = "concentrated"
EVEN = "even"


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with no NULL (or NaN, for doubles) in any column."""
    return drop_incomplete(df, df.columns)


def top_k(df: DataFrame, key: str, k: int, tiebreak: list[str]) -> DataFrame:
    """The k rows with the highest key, highest first; ties broken by the listed columns."""
    return df.orderBy(F.desc_nulls_last(key), *[F.asc_nulls_last(c) for c in tiebreak]).limit(k)


def bottom_k(df: DataFrame, key: str, k: int, tiebreak: list[str]) -> DataFrame:
    """The k rows with the lowest key, lowest first."""
    return df.orderBy(F.asc_nulls_last(key), *[F.asc_nulls_last(c) for c in tiebreak]).limit(k)


def minmax_normalize(df: DataFrame, columns: list[str]) -> DataFrame:
    """(x - min) / (max - min) per column over all rows of a bounded input; NULL if constant."""
    whole = Window.partitionBy()
    return df.withColumns({
        c: F.try_divide(
            F.col(c) - F.min(c).over(whole), F.max(c).over(whole) - F.min(c).over(whole)
        )
        for c in columns
    })


def max_normalize(df: DataFrame, column: str) -> DataFrame:
    """x / max(x) over all rows of a bounded input; NULL when the maximum is 0."""
    return df.withColumn(column, F.try_divide(F.col(column), F.max(column).over(Window.partitionBy())))


def report_longevity(q1: DataFrame, n: int = 20) -> DataFrame:
    """The n complete regions with the longest average chart stay, longest first."""
    top = top_k(complete_rows(q1), "avg_chart_days", n, ["region"])
    return top.select("region", "avg_chart_days")


def report_feature_matrix(q2: DataFrame, n: int = 20) -> DataFrame:
    """The n complete regions with most rows, each feature min-max scaled among them."""
    top = top_k(complete_rows(q2), "cnt", n, ["region"])
    scaled = minmax_normalize(top, ["dance", "energy", "tempo"])
    return scaled.select(
        "region", F.col("dance").alias("danceability"), "energy", "tempo"
    )


def report_correlation_matrix(q3: DataFrame, n: int = 20) -> DataFrame:
    """The n complete regions with most rows, correlations relabelled for the heat map."""
    top = top_k(complete_rows(q3), "cnt", n, ["region"])
    return top.select(
        "region",
        F.col("corr_dance").alias("Danceability"),
        F.col("corr_energy").alias("Energy"),
        F.col("corr_tempo").alias("Tempo"),
        F.col("corr_valence").alias("Valence"),
    )


def tagged_union(top: DataFrame, bottom: DataFrame, top_tag: str, bottom_tag: str) -> DataFrame:
    """Stack two row sets, duplicates kept, each tagged in a leading ``type`` column."""
    cols = top.columns
    return top.select(F.lit(top_tag).alias("type"), *cols).unionByName(
        bottom.select(F.lit(bottom_tag).alias("type"), *cols)
    )


def report_concentration_extremes(q4: DataFrame, n: int = 15, label_chars: int = 25) -> DataFrame:
    """The n highest-CV tracks (concentrated) then the n lowest (even), labelled by title.

    With fewer than 2n complete rows the two lists overlap; nothing fails on short input.
    """
    rows = complete_rows(q4)
    order = ["track_id", "title"]
    both = tagged_union(top_k(rows, "cv", n, order), bottom_k(rows, "cv", n, order),
                        CONCENTRATED, EVEN)
    return both.select("type", "track_id", title_label("title", label_chars).alias("label"), "cv")


def name_clusters(summary: DataFrame, style_names: DataFrame) -> DataFrame:
    """Attach to the i-th summary row in cluster order the name of slot i (NULL if none).

    The names table holds one row per style slot; it is a fixed, tiny lookup.
    """
    pos = summary.withColumn(
        "slot", (F.row_number().over(Window.orderBy("cluster")) - 1).cast("bigint")
    )
    names = F.broadcast(style_names.select("slot", "name"))
    return pos.join(names, "slot", "left").drop("slot")


def report_cluster_profile(summary: DataFrame, style_names: DataFrame) -> DataFrame:
    """Named cluster profiles with tempo divided by the largest tempo among the clusters."""
    rows = complete_rows(summary)
    named = name_clusters(rows, style_names)
    scaled = max_normalize(named, "avg_tempo")
    return scaled.select(
        "cluster", "name",
        F.col("avg_danceability").alias("danceability"),
        F.col("avg_energy").alias("energy"),
        F.col("avg_tempo").alias("tempo"),
        F.col("avg_valence").alias("valence"),
    ).orderBy("cluster")
