"""Catalog tables over raw CSV exports, and the catalog profile's cohort view.

The tables are external: they point at the export directories, skip each file's
header line and bind the text columns by position, so data stays where it lies.
Creation is idempotent (IF NOT EXISTS) and the database gets an explicit location,
so nothing is written to a default warehouse.  The cohort view is stored SQL; every
query over it expands it again, as a view does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartscope.functions.columns import (
    DECIMAL_PATTERN,
    INTEGER_PART_PATTERN,
    ISO_DAY_PATTERN,
    TRACK_ID_PATTERN,
)
from chartscope.sources.schemas import CATALOG_CHART_COLUMNS, FEATURE_COLUMNS, SQL_PROFILE_FEATURES

CHARTS_TABLE = "charts"
FEATURES_TABLE = "features"
COHORT_VIEW = "cohort_view"


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _csv_table_options(multi_line: bool = True) -> str:
    opts = {
        "header": "true",
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": "\u0001",
        "multiLine": "true" if multi_line else "false",
        "enforceSchema": "true",
    }
    return ", ".join(f"{k} {_sql_str(v)}" for k, v in opts.items())


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_sql_str(location)}")


def create_external_csv_table(
    spark: SparkSession, database: str, table: str, columns: list[str], location: str,
    multi_line: bool = True,
) -> None:
    """An external CSV table of text columns over a directory, if it does not exist yet.

    Multi-line parsing keeps quoted line breaks inside a field but reads each file in
    one task; exports whose fields hold no line breaks can turn it off so large files
    split across tasks.
    """
    cols = ", ".join(f"`{c}` STRING" for c in columns)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({cols}) USING csv "
        f"OPTIONS ({_csv_table_options(multi_line)}) LOCATION {_sql_str(location)}"
    )


def register_chart_tables(
    spark: SparkSession, database: str, database_location: str, charts_dir: str, features_dir: str,
    multi_line: bool = True,
) -> None:
    """Create the database and the external chart and feature tables, each if absent.

    Tables that exist forget the files they knew, so rewritten exports are read as they are now.
    """
    create_database(spark, database, database_location)
    create_external_csv_table(spark, database, CHARTS_TABLE, CATALOG_CHART_COLUMNS, charts_dir,
                              multi_line)
    create_external_csv_table(spark, database, FEATURES_TABLE, FEATURE_COLUMNS, features_dir,
                              multi_line)
    _refresh(spark, database)


def _refresh(spark: SparkSession, database: str) -> None:
    for table in (CHARTS_TABLE, FEATURES_TABLE):
        spark.catalog.refreshTable(f"`{database}`.`{table}`")


def _iso_day(c: str) -> str:
    return f"CASE WHEN {c} RLIKE {_sql_str(ISO_DAY_PATTERN)} THEN try_cast({c} AS DATE) END"


def _integer(c: str, t: str) -> str:
    return (
        f"CASE WHEN trim({c}) RLIKE {_sql_str(INTEGER_PART_PATTERN)} "
        f"THEN try_cast(substring_index(trim({c}), '.', 1) AS {t}) END"
    )


def _double(c: str) -> str:
    return (
        f"CASE WHEN trim({c}) RLIKE {_sql_str(DECIMAL_PATTERN)} THEN try_cast(trim({c}) AS DOUBLE) "
        f"WHEN lower(trim({c})) = 'nan' THEN double('NaN') END"
    )


def cohort_view_sql(database: str, year: int, needle: str) -> str:
    """The catalog cohort: year rows whose URL was seen in a matching market that year,
    joined to every feature row of their track id, typed leniently."""
    y = f"{int(year):04d}"
    feats = ", ".join(f"{_double('f.' + x)} AS {x}" for x in SQL_PROFILE_FEATURES)
    return f"""
WITH of_year AS (
    SELECT *, regexp_extract(url, {_sql_str(TRACK_ID_PATTERN)}, 1) AS track_id
    FROM `{database}`.`{CHARTS_TABLE}` WHERE startswith(chart_date, {_sql_str(y)})
),
seeds AS (SELECT DISTINCT url AS seed FROM of_year WHERE contains(lower(trim(region)), {_sql_str(needle.lower())})),
cohort AS (SELECT * FROM of_year LEFT SEMI JOIN seeds ON url = seed)
SELECT title, {_integer('chart_rank', 'INT')} AS rank, {_iso_day('chart_date')} AS date, artist, url, region, chart,
       trend, {_integer('cohort.streams', 'BIGINT')} AS streams, track_id, {feats}
FROM cohort JOIN `{database}`.`{FEATURES_TABLE}` f ON f.id = track_id
"""


def create_cohort_view(spark: SparkSession, database: str, year: int = 2021,
                       needle: str = "korea") -> str:
    """Create or replace the cohort view; returns its qualified name."""
    name = f"`{database}`.`{COHORT_VIEW}`"
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {cohort_view_sql(database, year, needle)}")
    return name


def table_row_counts(spark: SparkSession, database: str) -> DataFrame:
    """Rows returned by a query of each external table."""
    return spark.sql(
        f"SELECT '{CHARTS_TABLE}' AS table, count(*) AS row_count FROM `{database}`.`{CHARTS_TABLE}` "
        f"UNION ALL SELECT '{FEATURES_TABLE}' AS table, count(*) AS row_count "
        f"FROM `{database}`.`{FEATURES_TABLE}`"
    )


def sql_over(spark: SparkSession, df: DataFrame, view: str, statement: str) -> DataFrame:
    """Register ``df`` as a temporary view of the session and run a SQL statement over it.

    This is how ad hoc questions are asked of a stored cohort in SQL; Catalyst plans the
    statement exactly as it would the equivalent DataFrame calls.
    """
    df.createOrReplaceTempView(view)
    return spark.sql(statement)


# Which songs topped each region's charts, and for how long; asked of a cohort named so.
TOP_SONGS_SQL = f"""
SELECT region, chart, track_id, min(title) AS title, count(DISTINCT date) AS days_at_top,
       min(date) AS first_day, max(date) AS last_day
FROM cohort WHERE date IS NOT NULL AND {_integer('rank', 'INT')} = 1
GROUP BY region, chart, track_id
"""
