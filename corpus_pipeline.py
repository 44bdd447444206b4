"""From raw documents to packed training sequences.

``run`` takes the documents of a folder of tables through five stages.  Each stage's rows are
written to the session's shared folder and read back, so a lost executor never costs more
than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartscope.llm.decontamination import without_benchmark
from chartscope.llm.language_id import learn_languages
from chartscope.llm.line_dedup import without_repeated_lines
from chartscope.llm.near_duplicates import near_duplicates
from chartscope.llm.packing import pack_documents
from chartscope.llm.queries import PACKED_END_ID, read_table, tokenizer_path
from chartscope.sources.workspace import fresh_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents near to a language that the labelled ones teach; wordless ones go."""
    return learn_languages(docs).predict(docs).where("not rejected").select(docs.columns)


def fresh_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that an earlier line repeats; a document without any line left goes."""
    return without_repeated_lines(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    copies = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def no_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a question of the benchmark."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the remaining documents out in training sequences."""
    return pack_documents(docs, tokenizer_path(), PACKED_END_ID)


STAGES = [
    ("language identification", known_language),
    ("line deduplication", fresh_lines),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", no_benchmark),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sequence layout of the documents in ``sf_dir`` that pass every stage."""
    rows = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = fresh_dir(spark, "corpus")
        stage(spark, rows, sf_dir).write.parquet(path)
        rows = spark.read.parquet(path)
    return rows
