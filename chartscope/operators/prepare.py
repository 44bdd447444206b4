"""Row-level preparation of the raw exports: typing, validity and filters.

Every function maps a DataFrame to a DataFrame with narrow transformations only, so
they fuse into the scan's codegen stage and their predicates reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartscope.functions.columns import (
    in_year,
    integer_part,
    is_real_number,
    iso_day,
    lenient_double,
    month_of_day,
    region_matches,
    track_id_from_url,
)
from chartscope.sources.schemas import AUDIO_FEATURES, CHART_COLUMNS, FEATURE_COLUMNS


def type_charts(charts: DataFrame, rank_type: str | None = "int") -> DataFrame:
    """Give every chart row its track id and typed date, stream count and rank.

    Unreadable values become NULL; no row is dropped.  ``rank_type=None`` keeps the
    rank as text, as the frame cohort does.
    """
    cols = {
        "date": iso_day("date"),
        "streams": integer_part("streams", "bigint"),
        "track_id": track_id_from_url("url"),
    }
    if rank_type is not None:
        cols["rank"] = integer_part("rank", rank_type)
    return charts.withColumns(cols)


def drop_invalid_dates(charts: DataFrame) -> DataFrame:
    """Rows whose date is a real yyyy-MM-dd day, the date typed; other columns as text."""
    return charts.withColumn("date", iso_day("date")).where(F.col("date").isNotNull())


def invalid_date_rows(charts: DataFrame) -> DataFrame:
    """Rows whose date cannot be read (NULL dates included), all columns as text."""
    return charts.where(iso_day("date").isNull())


def with_month(charts: DataFrame) -> DataFrame:
    """Valid-dated rows, text unchanged, plus their month key ym (yyyy-MM)."""
    return charts.withColumn("ym", month_of_day("date")).where(F.col("ym").isNotNull())


def filter_year(charts: DataFrame, year: int = 2021) -> DataFrame:
    """Rows whose date text begins with the year (so 2021/03/04 and 2021-03 are in it)."""
    return charts.where(in_year(year))


def filter_region(charts: DataFrame, needle: str = "korea") -> DataFrame:
    """Rows of markets whose trimmed, lower-cased name contains the needle."""
    return charts.where(region_matches(needle))


def known_streams(df: DataFrame) -> DataFrame:
    """Rows that carry a stream count."""
    return df.where(F.col("streams").isNotNull())


def type_features(features: DataFrame, columns: list[str] = AUDIO_FEATURES) -> DataFrame:
    """Read the audio value columns as doubles, keeping every row and column order."""
    return features.withColumns({c: lenient_double(c) for c in columns})


def complete_feature_filter(columns: list[str] = AUDIO_FEATURES):
    cond = F.col("id").isNotNull()
    for c in columns:
        cond = cond & is_real_number(c)
    return cond


def drop_incomplete_features(features: DataFrame) -> DataFrame:
    """Typed feature rows whose id and nine audio values are all present and not NaN."""
    return type_features(features).where(complete_feature_filter()).select(*FEATURE_COLUMNS)


def drop_incomplete(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with none of the listed columns NULL or NaN (NaN only checked on doubles)."""
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in columns:
        if types[c] in ("double", "float"):
            cond = cond & is_real_number(c)
        else:
            cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def chart_text(df: DataFrame) -> DataFrame:
    """The nine raw chart columns, in export order."""
    return df.select(*CHART_COLUMNS)
