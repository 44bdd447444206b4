"""Checks over the raw exports that expose how dirt splits or multiplies results.

All are grouped aggregations with partial (map-side) combining; distinct counts
within a group are planned by Spark as a second aggregation level keyed by the
distinct value, so no group is ever collected into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartscope.functions.columns import integer_part, month_of_day, region_key, track_id_from_url
from chartscope.operators.prepare import type_charts
from chartscope.sources.schemas import CHART_COLUMNS, FEATURE_COLUMNS


def duplicate_feature_ids(features: DataFrame) -> DataFrame:
    """Ids with more than one feature row: row count and number of distinct rows.

    Distinct rows compare all 24 columns with NULL equal to NULL, which is how Spark's
    distinct (a group-by on every column) already compares them.
    """
    per_row = features.groupBy(*FEATURE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("id")
        .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("row_count") > 1)
        .select("id", F.col("row_count").cast("bigint"), F.col("distinct_rows").cast("bigint"))
    )


def duplicate_chart_rows(charts: DataFrame) -> DataFrame:
    """Distinct chart rows (exact text, NULL equal to NULL) occurring more than once.

    Few rows repeat, so they are dealt out before they are counted: counting where they are
    read would hold nearly every row of a task in memory and send it on all the same.
    """
    return (
        charts.repartition(*CHART_COLUMNS).groupBy(*CHART_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def _known_track(df: DataFrame) -> DataFrame:
    return df.withColumn("track_id", track_id_from_url("url")).where(
        F.col("track_id").isNotNull() & (F.col("track_id") != "")
    )


def url_spelling_variants(charts: DataFrame) -> DataFrame:
    """Track ids seen under more than one URL text, with their row counts."""
    per_url = _known_track(charts.select("url")).groupBy("track_id", "url").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_url.groupBy("track_id")
        .agg(F.count(F.lit(1)).alias("url_count"), F.sum("n").cast("bigint").alias("row_count"))
        .where(F.col("url_count") > 1)
    )


def retitled_tracks(charts: DataFrame) -> DataFrame:
    """Track ids charted under more than one non-NULL title text."""
    per_title = _known_track(charts.select("url", "title")).groupBy("track_id", "title").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_title.groupBy("track_id")
        .agg(
            F.count("title").alias("title_count"),
            F.sum("n").cast("bigint").alias("row_count"),
        )
        .where(F.col("title_count") > 1)
    )


def region_spellings(charts: DataFrame) -> DataFrame:
    """Each raw region text, its matching key and its row count."""
    return (
        charts.groupBy("region")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select("region", region_key("region").alias("region_key"), "row_count")
    )


def rows_per_month(charts: DataFrame) -> DataFrame:
    """Valid-dated rows per month ym."""
    return (
        charts.select(month_of_day("date").alias("ym"))
        .where(F.col("ym").isNotNull())
        .groupBy("ym")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy("ym")
    )


def redelivery_changes(charts: DataFrame, redelivery: DataFrame) -> DataFrame:
    """Per month of the redelivery: rows and stream sums of the old and the new batch.

    Both sides are stacked, tagged, and aggregated once; the old side is reduced to
    the redelivered months by a semi-join on the (tiny) month list.
    """
    def monthly(df: DataFrame, tag: int) -> DataFrame:
        return df.select(
            month_of_day("date").alias("ym"),
            integer_part("streams").alias("streams"),
            F.lit(tag).alias("side"),
        ).where(F.col("ym").isNotNull())

    new = monthly(redelivery, 1)
    months = new.select("ym").distinct()
    old = monthly(charts, 0).join(F.broadcast(months), "ym", "left_semi")
    both = old.unionByName(new)
    is_old, is_new = F.col("side") == 0, F.col("side") == 1
    return (
        both.groupBy("ym")
        .agg(
            F.count(F.when(is_old, 1)).alias("old_rows"),
            F.count(F.when(is_new, 1)).alias("new_rows"),
            F.sum(F.when(is_old, F.col("streams"))).alias("old_streams"),
            F.sum(F.when(is_new, F.col("streams"))).alias("new_streams"),
        )
        .where(F.col("new_rows") > 0)
        .orderBy("ym")
    )


def null_counts(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Per table and column: rows and NULLs, for columns an export promises to fill.

    One aggregate per table, stacked; a nonzero ``nulls`` flags a broken delivery before
    any job relies on the column.
    """
    parts = []
    for name, (df, columns) in tables.items():
        sums = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.sum(F.col(c).isNull().cast("long")).alias(c) for c in columns],
        )
        for c in columns:
            parts.append(sums.select(
                F.lit(name).alias("table"), F.lit(c).alias("column"),
                F.col("_rows").alias("rows"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("nulls"),
            ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def chart_completeness(charts: DataFrame) -> DataFrame:
    """Per market, chart and month: days without a chart, and places or tracks entered twice.

    Months run from the chart's first date in the market to its last, months without any row
    included; ``days`` counts only days within those dates.  A place is shared when its day
    and rank go to several tracks, a track repeated when its day has it at several ranks;
    rows without rank or track id count for neither.  Comparing the smallest value of a group
    with its largest needs no distinct count, so repeated rows collapse before each shuffle.
    """
    chart = ["market", "chart"]
    placed = F.col("rank").isNotNull() & (F.col("track_id") != "")
    rows = type_charts(charts).where("date is not null").select(
        region_key().alias("market"), "chart", "date", *[F.when(placed, F.col(c)).alias(c) for c in ("rank", "track_id")])

    def entered_twice(key: str, value: str) -> DataFrame:
        differs = F.count_if(F.col(key).isNotNull() & (F.col("low") < F.col("high")))
        return (
            rows.groupBy(*chart, "date", key).agg(F.min(value).alias("low"), F.max(value).alias("high"))
            .groupBy(*chart, "date").agg(differs.alias("twice"))
            .select(*chart, "date", F.lit(key).alias("key"), "twice")
        )

    def total(key: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("key") == key, F.col("twice"))), F.lit(0))

    months = (
        entered_twice("rank", "track_id").unionByName(entered_twice("track_id", "rank"))
        .groupBy(*chart, F.trunc("date", "month").alias("month"))
        .agg(F.count_if(F.col("key") == "rank").alias("charted"), F.min("date").alias("first"), F.max("date").alias("last"),
             total("rank").alias("shared_places"), total("track_id").alias("repeated_tracks"))
    )
    whole = Window.partitionBy(*chart)
    until = F.coalesce(F.add_months(F.lead("month").over(whole.orderBy("month")), -1), F.col("month"))
    every = months.withColumns({"first": F.min("first").over(whole), "last": F.max("last").over(whole), "until": until}).select(
        "*", F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("start"))
    charted = F.col("start") == F.col("month")  # the others are months without any row
    days = F.datediff(F.least(F.last_day("start"), "last"), F.greatest("start", "first")) + 1
    return every.select(
        *chart, F.date_format("start", "yyyy-MM").alias("ym"), days.cast("bigint").alias("days"),
        (days - F.when(charted, F.col("charted")).otherwise(0)).cast("bigint").alias("missing_days"),
        *[F.when(charted, F.col(c)).otherwise(0).cast("bigint").alias(c) for c in ("shared_places", "repeated_tracks")])
