"""Readers for the raw exports, by declared schema.

The exports come either as Parquet tables of text columns or as CSV directories with
a header line.  Both readers bind the declared text schema (Parquet by name, CSV by
position) so no type is ever inferred and every later step sees the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chartscope.sources.schemas import CHART_SCHEMA, FEATURE_SCHEMA, STYLE_NAMES_SCHEMA

# CSV options shared by every reader and writer: RFC 4180 style quoting (a quote inside
# a quoted field is doubled), and no trimming, so outer spaces survive a round trip.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# When reading, an unquoted empty field is NULL and a quoted one ("") the empty text.
# Spark turns every field equal to nullValue into NULL, quoted or not, so the reader's
# nullValue is a control character that exported text does not hold.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0001"}


_COLUMNS_SEEN: dict[tuple[int, str], frozenset[str]] = {}


def _parquet_columns(spark: SparkSession, path: str) -> frozenset[str]:
    """Column names stored in a Parquet table, read from its footers once per session."""
    key = (id(spark), path)
    if key not in _COLUMNS_SEEN:
        _COLUMNS_SEEN[key] = frozenset(spark.read.parquet(path).columns)
    return _COLUMNS_SEEN[key]


def read_text_table(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
    multi_line: bool = False,
) -> DataFrame:
    """Read a raw export with a declared text schema.

    ``fmt='csv'`` reads a file or a directory of part files with one header line each,
    binding columns by position.  ``multi_line`` admits line breaks inside quoted
    fields at the price of reading each file in one task.
    """
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        found = _parquet_columns(spark, path)
        missing = [f.name for f in schema.fields if f.name not in found]
        if missing:
            raise ValueError(f"{path} lacks the columns {missing}; it holds {sorted(found)}")
        return reader.parquet(path)
    if fmt == "csv":
        return (
            reader.options(**CSV_READ_OPTIONS)
            .option("header", "true")
            .option("multiLine", "true" if multi_line else "false")
            .option("mode", "PERMISSIVE")
            .option("enforceSchema", "true")
            .csv(path)
        )
    raise ValueError(f"unsupported format {fmt!r}; use 'parquet' or 'csv'")


def read_chart_rows(spark: SparkSession, path: str, fmt: str = "parquet", **kw) -> DataFrame:
    """Raw chart placements: the nine text columns of the chart export."""
    return read_text_table(spark, path, CHART_SCHEMA, fmt, **kw)


def read_track_features(spark: SparkSession, path: str, fmt: str = "parquet", **kw) -> DataFrame:
    """Raw feature export: the 24 text columns."""
    return read_text_table(spark, path, FEATURE_SCHEMA, fmt, **kw)


def read_style_names(spark: SparkSession, path: str) -> DataFrame:
    """Display names of the audio styles, one per slot."""
    return spark.read.schema(STYLE_NAMES_SCHEMA).parquet(path)


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of one named table inside a folder of tables.

    Parquet tables are ``<name>.parquet``; CSV exports are ``<name>/`` directories of
    part files with a header line each.
    """
    base = tables_dir.rstrip("/")
    return f"{base}/{name}.parquet" if fmt == "parquet" else f"{base}/{name}"


class ChartTables:
    """The study's raw inputs inside one folder, as Parquet tables or CSV exports.

    Style names are always a Parquet table.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.tables_dir = tables_dir
        self.fmt = fmt

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name, self.fmt)

    def charts(self) -> DataFrame:
        return read_chart_rows(self.spark, self.path("chart_rows"), self.fmt)

    def redelivery(self) -> DataFrame:
        return read_chart_rows(self.spark, self.path("chart_redelivery"), self.fmt)

    def features(self) -> DataFrame:
        return read_track_features(self.spark, self.path("track_features"), self.fmt)

    def style_names(self) -> DataFrame:
        return read_style_names(self.spark, table_path(self.tables_dir, "style_names"))
