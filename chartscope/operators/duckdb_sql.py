"""Expected results, as DuckDB SQL, of each query that has one exact answer.

Each constant is a complete statement over the raw tables registered as views under
their own names (chart_rows, track_features, chart_redelivery, style_names).  They
are written independently of the Spark operators, straight from the definitions, and
the test suite compares every operator with its statement.  Shared pieces (the text
typing rules) are defined once below and spliced into the statements.
"""

from __future__ import annotations

YEAR = "2021"
NEEDLE = "korea"

# Text typing rules, as DuckDB expressions.
_ISO_DAY = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN try_cast({c} AS DATE) END"
)
_INT_PART = (
    "try_cast(nullif(regexp_extract(trim({c}), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS {t})"
)
_TRACK_ID = "regexp_extract({c}, '(?s)^.*?/track/([A-Za-z0-9]*)', 1)"
_DOUBLE = (
    "CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN try_cast(trim({c}) AS DOUBLE) WHEN lower(trim({c})) = 'nan' THEN 'NaN'::DOUBLE END"
)
_REGION_MATCH = "contains(lower(trim({c})), '{n}')"

AUDIO = [
    "danceability", "energy", "tempo", "valence", "acousticness",
    "loudness", "speechiness", "instrumentalness", "liveness",
]
FEATURES_24 = [
    "id", "name", "album", "album_id", "artists", "artist_ids", "track_number", "disc_number",
    "explicit", "danceability", "energy", "song_key", "loudness", "mode", "speechiness",
    "acousticness", "instrumentalness", "liveness", "valence", "tempo", "duration_ms",
    "time_signature", "song_year", "release_date",
]
CHART_9 = "title, rank, date, artist, url, region, chart, trend, streams"


def iso_day(c: str) -> str:
    return _ISO_DAY.format(c=c)


def int_part(c: str, t: str = "BIGINT") -> str:
    return _INT_PART.format(c=c, t=t)


def track_id(c: str = "url") -> str:
    return _TRACK_ID.format(c=c)


def region_match(c: str = "region", n: str = NEEDLE) -> str:
    return _REGION_MATCH.format(c=c, n=n)


def _feature_select(prefix: str = "") -> str:
    cols = []
    for c in FEATURES_24:
        cols.append(f"{_DOUBLE.format(c=prefix + c)} AS {c}" if c in AUDIO else f"{prefix}{c} AS {c}")
    return ", ".join(cols)


TYPED_FEATURES_CTE = f"typed_features AS (SELECT {_feature_select()} FROM track_features)"
COMPLETE_FEATURES_CTE = (
    "complete_features AS (SELECT * FROM typed_features WHERE id IS NOT NULL AND "
    + " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in AUDIO)
    + ")"
)
# Frame typing of chart rows: rank stays text.
TYPED_CHARTS_CTE = (
    "typed_charts AS (SELECT "
    f"{track_id()} AS track_id, title, rank, {iso_day('date')} AS date, artist, url, region, "
    f"chart, trend, {int_part('streams')} AS streams, date AS date_text FROM chart_rows)"
)
_FEATURE_TAIL = ", ".join(f"f.{c}" for c in FEATURES_24 if c != "id")
COHORT_COLS = (
    "y.track_id, y.title, y.rank, y.date, y.artist, y.url, y.region, y.chart, y.trend, "
    f"y.streams, {_FEATURE_TAIL}"
)


def frame_cohort_ctes(year: str = YEAR, needle: str = NEEDLE) -> str:
    return ", ".join([
        TYPED_CHARTS_CTE,
        TYPED_FEATURES_CTE,
        COMPLETE_FEATURES_CTE,
        f"year_rows AS (SELECT * FROM typed_charts WHERE starts_with(date_text, '{year}'))",
        f"seeds AS (SELECT DISTINCT track_id FROM year_rows WHERE {region_match(n=needle)})",
        "cohort AS (SELECT " + COHORT_COLS + " FROM year_rows y JOIN complete_features f "
        "ON y.track_id = f.id WHERE y.track_id IN (SELECT track_id FROM seeds))",
    ])


def sql_cohort_ctes(year: str = YEAR, needle: str = NEEDLE) -> str:
    return ", ".join([
        f"year_rows AS (SELECT * FROM chart_rows WHERE starts_with(date, '{year}'))",
        f"seed_urls AS (SELECT DISTINCT url FROM year_rows WHERE {region_match(n=needle)} AND url IS NOT NULL)",
        "cohort AS (SELECT c.title, "
        f"{int_part('c.rank', 'INTEGER')} AS rank, {iso_day('c.date')} AS date, c.artist, c.url, "
        f"c.region, c.chart, c.trend, {int_part('c.streams')} AS streams, "
        f"{track_id('c.url')} AS track_id, "
        + ", ".join(f"{_DOUBLE.format(c='f.' + x)} AS {x}" for x in ["danceability", "energy", "tempo", "valence"])
        + " FROM year_rows c JOIN track_features f ON "
        f"{track_id('c.url')} = f.id WHERE c.url IN (SELECT url FROM seed_urls))",
    ])


FRAME_COHORT_SQL = f"WITH {frame_cohort_ctes()} SELECT * FROM cohort"
SQL_COHORT_SQL = f"WITH {sql_cohort_ctes()} SELECT * FROM cohort"

# ---- preparation ----------------------------------------------------------------

TYPE_CHARTS_SQL = (
    f"SELECT title, {int_part('rank', 'INTEGER')} AS rank, {iso_day('date')} AS date, artist, url, "
    f"region, chart, trend, {int_part('streams')} AS streams, {track_id()} AS track_id FROM chart_rows"
)
TYPE_FEATURES_SQL = f"SELECT {_feature_select()} FROM track_features"
DROP_INCOMPLETE_FEATURES_SQL = (
    f"WITH {TYPED_FEATURES_CTE}, {COMPLETE_FEATURES_CTE} SELECT * FROM complete_features"
)
DROP_INVALID_DATES_SQL = (
    f"SELECT title, rank, {iso_day('date')} AS date, artist, url, region, chart, trend, streams "
    f"FROM chart_rows WHERE {iso_day('date')} IS NOT NULL"
)
INVALID_DATE_ROWS_SQL = f"SELECT {CHART_9} FROM chart_rows WHERE {iso_day('date')} IS NULL"
FILTER_YEAR_SQL = f"SELECT {CHART_9} FROM chart_rows WHERE starts_with(date, '{YEAR}')"
FILTER_REGION_SQL = f"SELECT {CHART_9} FROM chart_rows WHERE {region_match()}"
ROWS_PER_MONTH_SQL = (
    f"SELECT substr(date, 1, 7) AS ym, count(*) AS row_count FROM chart_rows "
    f"WHERE {iso_day('date')} IS NOT NULL GROUP BY 1"
)

# ---- data checks ------------------------------------------------------------------

DUPLICATE_FEATURE_IDS_SQL = (
    "SELECT id, sum(n)::BIGINT AS row_count, count(*)::BIGINT AS distinct_rows FROM "
    f"(SELECT {', '.join(FEATURES_24)}, count(*) AS n FROM track_features GROUP BY ALL) "
    "GROUP BY id HAVING sum(n) > 1"
)
DUPLICATE_CHART_ROWS_SQL = (
    f"SELECT {CHART_9}, count(*) AS copies FROM chart_rows GROUP BY ALL HAVING count(*) > 1"
)
URL_SPELLING_VARIANTS_SQL = (
    f"SELECT {track_id()} AS track_id, count(DISTINCT url) AS url_count, count(*) AS row_count "
    f"FROM chart_rows WHERE {track_id()} <> '' GROUP BY 1 HAVING count(DISTINCT url) > 1"
)
RETITLED_TRACKS_SQL = (
    f"SELECT {track_id()} AS track_id, count(DISTINCT title) AS title_count, count(*) AS row_count "
    f"FROM chart_rows WHERE {track_id()} <> '' GROUP BY 1 HAVING count(DISTINCT title) > 1"
)
REGION_SPELLINGS_SQL = (
    "SELECT region, lower(trim(region)) AS region_key, count(*) AS row_count "
    "FROM chart_rows GROUP BY region"
)
REDELIVERY_CHANGES_SQL = (
    "WITH n AS (SELECT substr(date, 1, 7) AS ym, count(*) AS new_rows, "
    f"sum({int_part('streams')}) AS new_streams FROM chart_redelivery "
    f"WHERE {iso_day('date')} IS NOT NULL GROUP BY 1), "
    "o AS (SELECT substr(date, 1, 7) AS ym, count(*) AS old_rows, "
    f"sum({int_part('streams')}) AS old_streams FROM chart_rows "
    f"WHERE {iso_day('date')} IS NOT NULL GROUP BY 1) "
    "SELECT n.ym, coalesce(o.old_rows, 0) AS old_rows, n.new_rows, "
    "o.old_streams::BIGINT AS old_streams, n.new_streams::BIGINT AS new_streams "
    "FROM n LEFT JOIN o ON n.ym = o.ym"
)

# ---- cohort -----------------------------------------------------------------------

_YEAR_ROWS = f"SELECT * FROM chart_rows WHERE starts_with(date, '{YEAR}')"
SEED_TRACKS_SQL = (
    f"SELECT DISTINCT {track_id()} AS track_id FROM ({_YEAR_ROWS}) WHERE {region_match()}"
)
COHORT_BY_TRACK_SQL = (
    f"WITH {TYPED_CHARTS_CTE}, y AS (SELECT * FROM typed_charts WHERE starts_with(date_text, '{YEAR}')) "
    "SELECT track_id, title, rank, date, artist, url, region, chart, trend, streams FROM y "
    f"WHERE track_id IN (SELECT track_id FROM y WHERE {region_match()})"
)
COHORT_BY_URL_SQL = (
    f"WITH y AS ({_YEAR_ROWS}) SELECT {CHART_9} FROM y "
    f"WHERE url IN (SELECT url FROM y WHERE {region_match()} AND url IS NOT NULL)"
)
JOIN_FEATURES_SQL = (
    f"WITH {TYPED_CHARTS_CTE}, {TYPED_FEATURES_CTE}, {COMPLETE_FEATURES_CTE} "
    f"SELECT {COHORT_COLS} FROM typed_charts y JOIN complete_features f ON y.track_id = f.id"
)
COHORT_COUNTS_SQL = (
    f"WITH {frame_cohort_ctes()} SELECT (SELECT count(*) FROM seeds) AS seed_tracks, "
    "(SELECT count(*) FROM cohort) AS cohort_rows"
)
SEED_TRACKS_WITHOUT_FEATURES_SQL = (
    f"WITH {TYPED_FEATURES_CTE}, {COMPLETE_FEATURES_CTE}, "
    f"s AS ({SEED_TRACKS_SQL}) "
    "SELECT s.track_id, (SELECT count(*) FROM track_features t WHERE t.id = s.track_id) AS feature_rows "
    "FROM s WHERE s.track_id IS NOT NULL AND s.track_id <> '' "
    "AND s.track_id NOT IN (SELECT id FROM complete_features)"
)

# ---- measures ---------------------------------------------------------------------

_SPANS_FRAME = (
    "SELECT track_id, title, region, datediff('day', min(date), max(date))::INTEGER AS chart_days, "
    "count(*) AS chart_entries FROM cohort GROUP BY track_id, title, region HAVING count(*) > 1"
)
TRACK_CHART_SPAN_SQL = f"WITH {frame_cohort_ctes()} {_SPANS_FRAME}"


def _longevity(spans: str) -> str:
    return (
        "SELECT region, avg(chart_days) AS avg_chart_days, avg(chart_entries) AS avg_chart_entries, "
        f"count(*) AS track_count FROM ({spans}) GROUP BY region"
    )


REGION_LONGEVITY_SQL = f"WITH {frame_cohort_ctes()} {_longevity(_SPANS_FRAME)}"
_SPANS_SQL = (
    "SELECT track_id, region, datediff('day', min(date), max(date)) AS chart_days, "
    "count(*) AS chart_entries FROM cohort GROUP BY track_id, region HAVING count(*) > 1"
)
REGION_LONGEVITY_SQL_PROFILE_SQL = f"WITH {sql_cohort_ctes()} {_longevity(_SPANS_SQL)}"

REGION_FEATURE_PROFILE_SQL = (
    f"WITH {frame_cohort_ctes()} SELECT region, avg(danceability) AS dance, avg(energy) AS energy, "
    "avg(tempo) AS tempo, count(*) AS cnt FROM cohort GROUP BY region"
)
REGION_FEATURE_PROFILE_SQL_PROFILE_SQL = (
    f"WITH {sql_cohort_ctes()} SELECT region, avg(danceability) AS danceability, avg(energy) AS energy, "
    "avg(tempo) AS tempo, count(*) AS cnt FROM cohort GROUP BY region"
)


def _corr(y: str, x: str) -> str:
    # NULL for a constant side or a single pair, as the operator defines it.
    sxy = f"regr_sxy({y}, {x})"
    return f"CASE WHEN regr_sxx({y}, {x}) * regr_syy({y}, {x}) = 0 THEN NULL ELSE {sxy} / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END"


def _correlation(where: str) -> str:
    return (
        f"SELECT region, {_corr('streams', 'danceability')} AS corr_dance, "
        f"{_corr('streams', 'energy')} AS corr_energy, {_corr('streams', 'tempo')} AS corr_tempo, "
        f"{_corr('streams', 'valence')} AS corr_valence, count(*) AS cnt FROM cohort {where} "
        "GROUP BY region HAVING count(*) > 100"
    )


REGION_STREAM_CORRELATION_SQL = f"WITH {frame_cohort_ctes()} {_correlation('')}"
REGION_STREAM_CORRELATION_SQL_PROFILE_SQL = (
    f"WITH {sql_cohort_ctes()} {_correlation('WHERE streams IS NOT NULL')}"
)


def _concentration(dev: str, tail: str = "") -> str:
    return (
        "SELECT track_id, title, count(DISTINCT region) AS country_count, avg(streams) AS avg_streams, "
        f"{dev}(streams) AS std_streams, CASE WHEN avg(streams) = 0 THEN NULL ELSE {dev}(streams) / avg(streams) END AS cv "
        "FROM cohort WHERE streams IS NOT NULL GROUP BY track_id, title "
        f"HAVING count(DISTINCT region) >= 5 {tail}"
    )


TRACK_CONCENTRATION_SQL = f"WITH {frame_cohort_ctes()} {_concentration('stddev_samp')}"
TRACK_CONCENTRATION_SQL_PROFILE_SQL = (
    f"WITH {sql_cohort_ctes()} {_concentration('stddev_pop', 'ORDER BY cv DESC NULLS LAST, track_id, title LIMIT 30')}"
)
TRACK_CONCENTRATION_BY_REGION_SQL = (
    f"WITH {frame_cohort_ctes()}, t AS (SELECT track_id, title, region, sum(streams) AS s FROM cohort "
    "WHERE streams IS NOT NULL GROUP BY ALL) "
    "SELECT track_id, title, count(*) AS country_count, avg(s) AS avg_streams, stddev_samp(s) AS std_streams, "
    "CASE WHEN avg(s) = 0 THEN NULL ELSE stddev_samp(s) / avg(s) END AS cv FROM t "
    "GROUP BY track_id, title HAVING count(*) >= 5"
)
COMPARE_LONGEVITY_PROFILES_SQL = (
    f"WITH f AS ({REGION_LONGEVITY_SQL}), s AS ({REGION_LONGEVITY_SQL_PROFILE_SQL}) "
    "SELECT coalesce(f.region, s.region) AS region, f.avg_chart_days AS frame_avg_chart_days, "
    "s.avg_chart_days AS sql_avg_chart_days, f.track_count AS frame_track_count, "
    "s.track_count AS sql_track_count FROM f FULL OUTER JOIN s ON f.region = s.region"
)
COMPARE_CONCENTRATION_PROFILES_SQL = (
    f"WITH f AS ({TRACK_CONCENTRATION_SQL}), "
    f"s AS (WITH {sql_cohort_ctes()} {_concentration('stddev_pop')}) "
    "SELECT coalesce(f.track_id, s.track_id) AS track_id, "
    "CASE WHEN f.track_id IS NOT NULL THEN f.title ELSE s.title END AS title, "
    "f.cv AS frame_cv, s.cv AS sql_cv, f.country_count AS frame_country_count, "
    "s.country_count AS sql_country_count FROM f FULL OUTER JOIN s "
    "ON f.track_id IS NOT DISTINCT FROM s.track_id AND f.title IS NOT DISTINCT FROM s.title"
)


def _yearly() -> str:
    parts = []
    for y in range(2017, 2022):
        parts.append(
            f"(WITH {frame_cohort_ctes(str(y))} SELECT {y} AS year, * FROM ({_longevity(_SPANS_FRAME)}))"
        )
    return " UNION ALL ".join(parts)


YEARLY_REGION_LONGEVITY_SQL = _yearly()


# ---- stored and written outputs -----------------------------------------------------

BUILD_FRAME_COHORT_SQL = FRAME_COHORT_SQL
_VALID_MONTH_ROWS = (
    f"SELECT {CHART_9}, substr(date, 1, 7) AS ym FROM <t> WHERE {iso_day('date')} IS NOT NULL"
)
SPLIT_CHARTS_BY_MONTH_SQL = _VALID_MONTH_ROWS.replace("<t>", "chart_rows")
RERUN_MONTH_SPLIT_SQL = (
    f"WITH n AS ({_VALID_MONTH_ROWS.replace('<t>', 'chart_redelivery')}), "
    f"o AS ({_VALID_MONTH_ROWS.replace('<t>', 'chart_rows')}) "
    "SELECT * FROM o WHERE ym NOT IN (SELECT ym FROM n) UNION ALL SELECT * FROM n"
)
COHORT_FROM_PARTITIONS_SQL = FRAME_COHORT_SQL.replace(
    "FROM chart_rows)", f"FROM chart_rows WHERE {iso_day('date')} IS NOT NULL)", 1
)
CHARTS_CSV_ROUND_TRIP_SQL = f"SELECT {CHART_9} FROM chart_rows"
FEATURES_CSV_ROUND_TRIP_SQL = f"SELECT {', '.join(FEATURES_24)} FROM track_features"
RESULT_CSV_RELOAD_SQL = REGION_LONGEVITY_SQL
QUOTED_RESULT_CSV_SQL = TRACK_CONCENTRATION_SQL
HEADERLESS_RESULT_DIR_SQL = REGION_LONGEVITY_SQL_PROFILE_SQL


def _complete(cols_double: list[str], cols_other: list[str]) -> str:
    parts = [f"{c} IS NOT NULL AND NOT isnan({c})" for c in cols_double]
    parts += [f"{c} IS NOT NULL" for c in cols_other]
    return " AND ".join(parts)


_R1 = (
    f"SELECT region, avg_chart_days FROM ({REGION_LONGEVITY_SQL}) WHERE "
    + _complete(["avg_chart_days", "avg_chart_entries"], ["region", "track_count"])
    + " ORDER BY avg_chart_days DESC, region LIMIT <n>"
)
_R2_TOP = (
    f"SELECT * FROM ({REGION_FEATURE_PROFILE_SQL}) WHERE "
    + _complete(["dance", "energy", "tempo"], ["region", "cnt"])
    + " ORDER BY cnt DESC, region LIMIT <n>"
)


def _mm(c: str) -> str:
    return (
        f"CASE WHEN max({c}) OVER () = min({c}) OVER () THEN NULL ELSE "
        f"({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END"
    )


_R2 = (
    f"SELECT region, {_mm('dance')} AS danceability, {_mm('energy')} AS energy, "
    f"{_mm('tempo')} AS tempo FROM ({_R2_TOP})"
)
_R3 = (
    "SELECT region, corr_dance AS Danceability, corr_energy AS Energy, corr_tempo AS Tempo, "
    f"corr_valence AS Valence FROM ({REGION_STREAM_CORRELATION_SQL}) WHERE "
    + _complete(["corr_dance", "corr_energy", "corr_tempo", "corr_valence"], ["region", "cnt"])
    + " ORDER BY cnt DESC, region LIMIT <n>"
)
_Q4_COMPLETE = (
    f"SELECT * FROM ({TRACK_CONCENTRATION_SQL}) WHERE "
    + _complete(["avg_streams", "std_streams", "cv"], ["track_id", "title", "country_count"])
)
_R4 = (
    f"(SELECT 'concentrated' AS type, track_id, substr(title, 1, 25) AS label, cv FROM ({_Q4_COMPLETE}) "
    "ORDER BY cv DESC, track_id, title LIMIT <n>) UNION ALL "
    f"(SELECT 'even' AS type, track_id, substr(title, 1, 25) AS label, cv FROM ({_Q4_COMPLETE}) "
    "ORDER BY cv ASC, track_id, title LIMIT <n>)"
)
REPORT_LONGEVITY_SQL = _R1.replace("<n>", "20")
REPORT_FEATURE_MATRIX_SQL = _R2.replace("<n>", "20")
REPORT_CORRELATION_MATRIX_SQL = _R3.replace("<n>", "20")
REPORT_CONCENTRATION_EXTREMES_SQL = _R4.replace("<n>", "15")

RUN_FRAME_ANALYSIS_SQL = " UNION ALL ".join(
    f"SELECT '{q}' AS result, count(*) AS row_count FROM ({sql})"
    for q, sql in [
        ("q1", REGION_LONGEVITY_SQL), ("q2", REGION_FEATURE_PROFILE_SQL),
        ("q3", REGION_STREAM_CORRELATION_SQL), ("q4", TRACK_CONCENTRATION_SQL),
    ]
)
RUN_CHART_STUDY_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS output, count(*) AS row_count FROM ({sql})"
    for name, sql in [
        ("months", f"SELECT DISTINCT ym FROM ({SPLIT_CHARTS_BY_MONTH_SQL})"),
        ("cohort", FRAME_COHORT_SQL),
        ("q1", REGION_LONGEVITY_SQL), ("q2", REGION_FEATURE_PROFILE_SQL),
        ("q3", REGION_STREAM_CORRELATION_SQL), ("q4", TRACK_CONCENTRATION_SQL),
        ("r1", REPORT_LONGEVITY_SQL), ("r2", REPORT_FEATURE_MATRIX_SQL),
        ("r3", REPORT_CORRELATION_MATRIX_SQL), ("r4", REPORT_CONCENTRATION_EXTREMES_SQL),
    ]
)

EXTERNAL_CHART_TABLES_SQL = (
    "SELECT 'charts' AS table, count(*) AS row_count FROM chart_rows "
    "UNION ALL SELECT 'features' AS table, count(*) AS row_count FROM track_features"
)
RUN_SQL_ANALYSIS_SQL = " UNION ALL ".join(
    f"SELECT '{q}' AS result, count(*) AS row_count FROM ({sql})"
    for q, sql in [
        ("q1", REGION_LONGEVITY_SQL_PROFILE_SQL), ("q2", REGION_FEATURE_PROFILE_SQL_PROFILE_SQL),
        ("q3", REGION_STREAM_CORRELATION_SQL_PROFILE_SQL), ("q4", TRACK_CONCENTRATION_SQL_PROFILE_SQL),
    ]
)

REGION_LONGEVITY_BY_CHART_SQL = (
    f"WITH {frame_cohort_ctes()} SELECT chart, region, avg(chart_days) AS avg_chart_days, "
    "avg(chart_entries) AS avg_chart_entries, count(*) AS track_count FROM ("
    "SELECT track_id, title, region, chart, datediff('day', min(date), max(date)) AS chart_days, "
    "count(*) AS chart_entries FROM cohort GROUP BY ALL HAVING count(*) > 1) GROUP BY chart, region"
)
REGION_LONGEVITY_BY_MARKET_KEY_SQL = (
    f"WITH {frame_cohort_ctes()} SELECT region_key, avg(chart_days) AS avg_chart_days, "
    "avg(chart_entries) AS avg_chart_entries, count(*) AS track_count FROM ("
    "SELECT track_id, title, lower(trim(region)) AS region_key, "
    "datediff('day', min(date), max(date)) AS chart_days, count(*) AS chart_entries "
    "FROM cohort GROUP BY ALL HAVING count(*) > 1) GROUP BY region_key"
)
MONTHLY_REGION_STREAMS_SQL = (
    f"WITH {frame_cohort_ctes()} SELECT region, strftime(date, '%Y-%m') AS ym, "
    "count(*) AS chart_rows, count(streams) AS stream_rows, sum(streams)::BIGINT AS total_streams, "
    "avg(streams) AS avg_streams FROM cohort WHERE date IS NOT NULL GROUP BY ALL"
)
SEED_TRACK_REACH_SQL = (
    f"WITH {frame_cohort_ctes()} SELECT track_id, count(DISTINCT region) AS regions, "
    "count(*) AS chart_rows, min(date) AS first_day, max(date) AS last_day, "
    "sum(streams)::BIGINT AS total_streams FROM cohort GROUP BY track_id"
)

EXPORT_NULL_CHECKS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", '{c}' AS \"column\", count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM {t}"
    for t, cols in [("chart_rows", ["chart", "region"]), ("chart_redelivery", ["chart", "region"]),
                    ("track_features", ["id"])]
    for c in cols
)

_MARKET = "lower(trim(region))"

MARKET_TRAVEL_SQL = (
    f"WITH stays AS (SELECT {track_id()} AS track_id, {_MARKET} AS market, "
    f"datediff('day', min({iso_day('date')}), max({iso_day('date')})) AS stay FROM chart_rows "
    f"WHERE year({iso_day('date')}) = {YEAR} AND {_MARKET} <> 'global' AND {track_id()} <> '' GROUP BY ALL), "
    "abroad AS (SELECT a.track_id, a.market, count(*) AS others, sum(b.stay) AS days FROM stays a "
    "JOIN stays b ON a.track_id = b.track_id AND a.market <> b.market GROUP BY ALL) "
    "SELECT market, count(*) AS track_count, count(others) AS travelled, avg(coalesce(others, 0)) AS avg_markets, "
    "avg(stay) AS avg_days_home, sum(days) / sum(others) AS avg_days_abroad "
    "FROM stays LEFT JOIN abroad USING (track_id, market) GROUP BY market"
)

CHART_COMPLETENESS_SQL = (
    f"WITH typed AS (SELECT {_MARKET} AS market, chart, {iso_day('date')} AS day, {int_part('rank', 'INTEGER')} AS place, "
    f"nullif({track_id()}, '') AS track FROM chart_rows WHERE {iso_day('date')} IS NOT NULL), "
    "spans AS (SELECT market, chart, min(day) AS first, max(day) AS last FROM typed GROUP BY ALL), "
    "days AS (SELECT market, chart, unnest(generate_series(first, last, INTERVAL 1 DAY))::DATE AS day FROM spans), "
    "present AS (SELECT DISTINCT market, chart, day, 1 AS present FROM typed), "
    "shared AS (SELECT market, chart, day, count(*) AS n FROM (SELECT market, chart, day, place FROM typed "
    "WHERE place IS NOT NULL AND track IS NOT NULL GROUP BY ALL HAVING count(DISTINCT track) > 1) GROUP BY ALL), "
    "repeated AS (SELECT market, chart, day, count(*) AS n FROM (SELECT market, chart, day, track FROM typed "
    "WHERE place IS NOT NULL AND track IS NOT NULL GROUP BY ALL HAVING count(DISTINCT place) > 1) GROUP BY ALL) "
    "SELECT market, chart, strftime(day, '%Y-%m') AS ym, count(*) AS days, count(*) - count(present) AS missing_days, "
    "coalesce(sum(shared.n), 0)::BIGINT AS shared_places, coalesce(sum(repeated.n), 0)::BIGINT AS repeated_tracks "
    "FROM days LEFT JOIN present USING (market, chart, day) LEFT JOIN shared USING (market, chart, day) "
    "LEFT JOIN repeated USING (market, chart, day) GROUP BY ALL"
)

_QUOTED = "(''[^'']*''|\"[^\"]*\")"
_QUOTED_LIST = f" *\\[ *({_QUOTED}( *, *{_QUOTED})*)? *\\] *"


def listed(c: str) -> str:
    """Items of a bracketed list of quoted texts; NULL for other text."""
    items = f"list_transform(regexp_extract_all({c}, '{_QUOTED}'), lambda x: x[2:-2])"
    return f"CASE WHEN regexp_full_match({c}, '{_QUOTED_LIST}') THEN {items} END"


STAND_IN_TRACKS_SQL = (
    f"WITH complete AS ({DROP_INCOMPLETE_FEATURES_SQL}), songs AS (SELECT {track_id()} AS track_id, "
    "lower(trim(title)) AS title, lower(trim(artist)) AS artist FROM chart_rows "
    f"WHERE {track_id()} <> '' AND {track_id()} NOT IN (SELECT id FROM complete)), "
    "offered AS (SELECT DISTINCT id, lower(trim(name)) AS title, "
    f"lower(trim(array_to_string({listed('artists')}, ', '))) AS artist FROM complete), "
    "pairs AS (SELECT DISTINCT track_id, id FROM songs JOIN offered USING (title, artist) WHERE title <> '' AND artist <> '') "
    "SELECT track_id, id AS substitute_id, count(*) AS row_count FROM pairs JOIN songs USING (track_id) GROUP BY ALL"
)

# The name is left out: any name listed for an artist will do.
ARTIST_REACH_SQL = (
    f"WITH {frame_cohort_ctes()}, plays AS (SELECT DISTINCT track_id, {CHART_9} FROM cohort WHERE {_MARKET} <> 'global'), "
    f"credits AS (SELECT DISTINCT track_id, unnest({listed('artist_ids')}) AS artist_id FROM cohort) "
    "SELECT artist_id, count(DISTINCT track_id) AS track_count, "
    f"count(DISTINCT {_MARKET}) AS market_count, sum(streams)::BIGINT AS streams "
    "FROM plays JOIN credits USING (track_id) GROUP BY artist_id"
)
