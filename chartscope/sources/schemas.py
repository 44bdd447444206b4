"""Declared schemas of the raw exports and of the tables the study derives.

Raw exports are read with these schemas and never inferred: every raw column is
nullable text, bound by position in CSV and by name in Parquet.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine chart columns, in export order.
CHART_COLUMNS = ["title", "rank", "date", "artist", "url", "region", "chart", "trend", "streams"]

# The same columns under the names of the catalog tables (rank and date are reserved-ish).
CATALOG_CHART_COLUMNS = [
    "title", "chart_rank", "chart_date", "artist", "url", "region", "chart", "trend", "streams",
]

# The 24 feature-export columns, in export order.
FEATURE_COLUMNS = [
    "id", "name", "album", "album_id", "artists", "artist_ids", "track_number", "disc_number",
    "explicit", "danceability", "energy", "song_key", "loudness", "mode", "speechiness",
    "acousticness", "instrumentalness", "liveness", "valence", "tempo", "duration_ms",
    "time_signature", "song_year", "release_date",
]

# The nine audio values read as numbers; a feature row is complete when all are real.
AUDIO_FEATURES = [
    "danceability", "energy", "tempo", "valence", "acousticness",
    "loudness", "speechiness", "instrumentalness", "liveness",
]

# The clustering features, in vector order.
STYLE_FEATURES = ["danceability", "energy", "tempo", "valence", "acousticness"]

# The four features of the second (catalog) profile's cohort view.
SQL_PROFILE_FEATURES = ["danceability", "energy", "tempo", "valence"]


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


CHART_SCHEMA = text_schema(CHART_COLUMNS)
CATALOG_CHART_SCHEMA = text_schema(CATALOG_CHART_COLUMNS)
FEATURE_SCHEMA = text_schema(FEATURE_COLUMNS)

STYLE_NAMES_SCHEMA = T.StructType(
    [T.StructField("slot", T.LongType(), False), T.StructField("name", T.StringType(), False)]
)

# Frame cohort: track_id, the nine chart columns but url-derived id first, then the 23
# non-id feature columns with the nine audio values as doubles.
COHORT_CHART_COLUMNS = ["track_id"] + CHART_COLUMNS
COHORT_COLUMNS = COHORT_CHART_COLUMNS + [c for c in FEATURE_COLUMNS if c != "id"]

# Second-profile cohort view columns, in order.
SQL_COHORT_COLUMNS = CHART_COLUMNS + ["track_id"] + SQL_PROFILE_FEATURES

# Month-partitioned chart dataset: the nine text columns plus the partition key.
MONTH_COLUMNS = CHART_COLUMNS + ["ym"]

# Result schemas, as written to and read back from CSV, columns in order.
RESULT_SCHEMAS: dict[str, T.StructType] = {
    "region_longevity": T.StructType([
        T.StructField("region", T.StringType()),
        T.StructField("avg_chart_days", T.DoubleType()),
        T.StructField("avg_chart_entries", T.DoubleType()),
        T.StructField("track_count", T.LongType()),
    ]),
    "region_feature_profile": T.StructType([
        T.StructField("region", T.StringType()),
        T.StructField("dance", T.DoubleType()),
        T.StructField("energy", T.DoubleType()),
        T.StructField("tempo", T.DoubleType()),
        T.StructField("cnt", T.LongType()),
    ]),
    "region_stream_correlation": T.StructType([
        T.StructField("region", T.StringType()),
        T.StructField("corr_dance", T.DoubleType()),
        T.StructField("corr_energy", T.DoubleType()),
        T.StructField("corr_tempo", T.DoubleType()),
        T.StructField("corr_valence", T.DoubleType()),
        T.StructField("cnt", T.LongType()),
    ]),
    "track_concentration": T.StructType([
        T.StructField("track_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("country_count", T.LongType()),
        T.StructField("avg_streams", T.DoubleType()),
        T.StructField("std_streams", T.DoubleType()),
        T.StructField("cv", T.DoubleType()),
    ]),
    "cluster_summary": T.StructType([
        T.StructField("cluster", T.IntegerType()),
        T.StructField("avg_danceability", T.DoubleType()),
        T.StructField("avg_energy", T.DoubleType()),
        T.StructField("avg_tempo", T.DoubleType()),
        T.StructField("avg_valence", T.DoubleType()),
        T.StructField("track_count", T.LongType()),
    ]),
    "cluster_region_streams": T.StructType([
        T.StructField("cluster", T.IntegerType()),
        T.StructField("region", T.StringType()),
        T.StructField("total_streams", T.LongType()),
    ]),
}
