"""The jobs of this package over a folder of tables, each taking (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartscope.llm.decontamination import contaminated
from chartscope.llm.language_id import learn_languages
from chartscope.llm.line_dedup import repeated_lines
from chartscope.llm.graph_search import nearest_neighbours
from chartscope.llm.near_duplicates import near_duplicates
from chartscope.llm.packing import pack_documents
from chartscope.llm.pii import KINDS, personal_spans
from chartscope.llm.secret_scan import secret_spans
from chartscope.llm.sharding import balanced_shards
from chartscope.llm.token_files import read_token_digests, write_token_files
from chartscope.llm.url_filter import Rule, judge_urls
from chartscope.sources.tables import table_path
from chartscope.sources.workspace import fresh_dir

# Ids that end a document: in packed sequences and in token files.
PACKED_END_ID = 1
FILE_END_ID = 2
SHARDS = 24
NEIGHBOURS = 20

# Kinds of secrets with a fixed format that result tables count.
SECRET_KINDS = ("assign", "access", "hex")

URL_RULES = [
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
]


def tokenizer_path() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into contiguous shards of near-equal bytes, for even training workers."""
    shards = balanced_shards(read_table(spark, tables_dir, "documents"), SHARDS)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into as few sequences of 4096 tokens as best-fit finds."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path(), PACKED_END_ID)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicate documents and mark the one of each group to keep."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files, then read them back and sum up each document."""
    path = fresh_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_path(), FILE_END_ID)
    return read_token_digests(spark, path)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find benchmark questions in documents, with the same or with other numbers, names and units."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every page's URL by the allow and block lists."""
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_languages(docs.where(~held_out))
    return model.predict(docs.select("doc_id", "text", held_out.alias("held_out"))).drop("text")


def line_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the lines of all documents that repeat an earlier line, also with one word changed."""
    return repeated_lines(read_table(spark, tables_dir, "documents"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locate personal data in all documents, with counts of the exact formats for each document."""
    spans = personal_spans(read_table(spark, tables_dir, "documents"))
    exact = F.filter("found", lambda s: s.exact)
    kinds = F.transform(exact, lambda s: s.kind)
    counts = [F.size(F.filter(kinds, lambda own: own == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return spans.select("doc_id", *counts, F.sha2(_listed(exact), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def leaked_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locate passwords, keys and tokens in all documents, with counts of the plain formats for each document."""
    spans = secret_spans(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    plain = F.filter("secrets", lambda s: s.kind.isin(*SECRET_KINDS))
    kinds = F.transform(plain, lambda s: s.kind)
    counts = [F.size(F.filter(kinds, lambda own: own == kind)).cast("long").alias(f"n_{kind}") for kind in SECRET_KINDS]
    return spans.select("doc_id", *counts, F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth embedding among all others."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), NEIGHBOURS)
