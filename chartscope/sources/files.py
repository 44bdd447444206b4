"""CSV and Parquet sinks, and readers of written results.

CSV output quotes every field that holds a separator, a quote, a line break or an
outer space, doubles inner quotes, and keeps leading and trailing spaces.  Spark's own CSV
writer quotes either no outer spaces or every field, NULL included, so the lines are built from
column expressions and written as text.  Results are read back by position with a
declared schema, so a header's text never decides names or types.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartscope.functions.columns import integer_part, lenient_double

from chartscope.sources.tables import CSV_OPTIONS, CSV_READ_OPTIONS

WRITE_CSV_OPTIONS = {
    **CSV_OPTIONS,
    "quoteAll": "false",
    "escapeQuotes": "true",
    "nullValue": "",
    "emptyValue": '""',
}


# Folders that a task writes to at once: the months of ten years.
OPEN_FOLDERS = 120

# Bytes of stored rows that a task reads if it has to sort them; in memory they take many times that.
SORTED_BYTES = 16 * 1024 * 1024


@contextmanager
def _setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def folders_side_by_side(spark: SparkSession) -> AbstractContextManager[None]:
    """Within it, a task writes its rows straight to their folders, instead of sorting them by folder first.

    A task then holds encoded columns, not all of its rows.  Rows of folders beyond
    ``OPEN_FOLDERS`` are still sorted.
    """
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", OPEN_FOLDERS)


def small_reads(spark: SparkSession) -> AbstractContextManager[None]:
    """Within it, a task reads few stored rows, so that it can sort them in little memory."""
    return _setting(spark, "spark.sql.files.maxPartitionBytes", SORTED_BYTES)


def spread_for_write(df: DataFrame, min_files: int) -> DataFrame:
    """Make sure a write produces at least ``min_files`` part files.

    Only a DataFrame with fewer partitions is redistributed (round robin); a large
    input, already split into many partitions, is written as it is, without a shuffle.
    """
    if df.rdd.getNumPartitions() >= min_files:
        return df
    return df.repartition(min_files)


def csv_field(column: str) -> Column:
    """A column as the text of a CSV field: NULL is nothing, the empty text is a pair of quotes."""
    text = F.col(f"`{column}`").cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), "").when((text == "") | text.rlike(r'^\s|\s\z|[",\r\n]'), quoted).otherwise(text)


# Rows of a file.  Fields of a CSV file may hold line breaks, so one task may have to read it whole.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite",
              partitions: int | None = None, rows_per_file: int = ROWS_PER_FILE, compression: str | None = None) -> None:
    """Write a DataFrame as quoted CSV part files, replacing earlier output.

    NULL is written as an empty field and the empty text as "", so a read back tells
    them apart.  ``partitions`` optionally coalesces small results into fewer files.  A
    partition of more than ``rows_per_file`` rows becomes several files.  Each file with rows
    starts with the header line, if there is one.  ``compression`` ('gzip', say) suits large exports.
    """
    out = df.coalesce(partitions) if partitions else df
    line = F.concat_ws(",", *[csv_field(c) for c in df.columns])
    if header:
        names = ",".join('"' + c.replace('"', '""') + '"' if re.search('[",\\s]', c) else c for c in df.columns)
        # The lower 33 bits number the rows of a partition, which fill its files one after another.
        first = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1)) % rows_per_file == 0
        line = F.concat(F.when(first, F.lit(names + "\n")).otherwise(""), line)
    writer = out.select(line.alias("value")).write.mode(mode).option("maxRecordsPerFile", rows_per_file)
    writer.text(path, compression=compression)


def read_if_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet rows under ``path``; none if nothing was stored there yet."""
    try:
        rows = spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    # A folder without files has no partitions, and reading would take their columns for data.
    return rows if rows.inputFiles() else spark.createDataFrame([], schema)


def read_csv_by_position(
    spark: SparkSession, path: str, schema: T.StructType, header: bool = True,
    multi_line: bool = True,
) -> DataFrame:
    """Read all CSV part files of a directory, columns named and typed by position.

    Text that does not parse as the declared type becomes NULL.  Multi-line parsing is
    on by default because result files are small and titles may hold line breaks.
    """
    text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = (
        spark.read.schema(text)
        .options(**CSV_READ_OPTIONS)
        .option("header", "true" if header else "false")
        .option("enforceSchema", "true")
        .option("multiLine", "true" if multi_line else "false")
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DoubleType):
            cols.append(lenient_double(c).alias(f.name))
        elif isinstance(f.dataType, (T.LongType, T.IntegerType)):
            cols.append(integer_part(c, f.dataType.simpleString()).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(c)
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", rows_per_file: int = ROWS_PER_FILE) -> None:
    """Store a DataFrame as Parquet, replacing earlier output.

    Files stay small enough for tasks to share out the rows of a large partition.
    """
    df.write.mode(mode).option("maxRecordsPerFile", rows_per_file).parquet(path)


def read_csv_rows(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """All part files of a CSV directory as text columns named by the header."""
    return (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("header", "true" if header else "false")
        .option("inferSchema", "false")
        .option("multiLine", "true")
        .csv(path)
    )
