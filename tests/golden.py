"""A dozen hand-made chart rows that separate the two cohort definitions.

All values are made up for the tests.  Features exist for A1 and B2 (complete) and C3
(liveness missing); D4 has none and E5 is an album link without a track id.
"""

from __future__ import annotations

from chartscope.sources.schemas import CHART_SCHEMA, FEATURE_COLUMNS, FEATURE_SCHEMA

BASE = "https://example.com"

CHART_ROWS = [
    # title, date, path, region, streams
    ("A", "2021-01-01", "/track/A1", "South Korea", "100.0"),
    ("A", "2021-01-11", "/track/A1", "South Korea", "300.0"),
    ("A", "2021-01-01", "/track/A1", "Japan", "50"),
    ("A", "2021-01-01", "/track/A1", "Japan", None),
    ("A (Remix)", "2021-03-01", "/track/A1", "Japan", "70"),
    ("A", "2021-01-05", "/track/A1?si=x", "Peru", "10"),
    ("B", "2020-12-31", "/track/B2", "South Korea", "10"),
    ("B", "2021-01-02", "/track/B2", "Japan", "10"),
    ("C", "2021-02-01", "/track/C3", "south KOREA", "20"),
    ("D", "2021-02-01", "/track/D4", "South Korea", "5"),
    ("E", "2021-02-01", "/album/E5", "South Korea", "5"),
    ("A", "not-a-date", "/track/A1", "Japan", "1"),
]


def chart_rows(spark):
    rows = [
        (title, "1", date, "Artist", BASE + path, region, "top200", "SAME_POSITION", streams)
        for title, date, path, region, streams in CHART_ROWS
    ]
    return spark.createDataFrame(rows, CHART_SCHEMA)


def _feature(track_id: str, liveness: str | None):
    values = {c: "x" for c in FEATURE_COLUMNS}
    values.update({
        "id": track_id, "danceability": "0.5", "energy": "0.6", "tempo": "120.0",
        "valence": "0.4", "acousticness": "0.1", "loudness": "-5.0", "speechiness": "0.05",
        "instrumentalness": "0.0", "liveness": liveness,
    })
    return tuple(values[c] for c in FEATURE_COLUMNS)


def track_features(spark):
    rows = [_feature("A1", "0.1"), _feature("B2", "0.2"), _feature("C3", None)]
    return spark.createDataFrame(rows, FEATURE_SCHEMA)
