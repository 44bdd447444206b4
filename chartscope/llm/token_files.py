"""Token-id files: ids in blocks of byte planes, each plane compressed with zstandard.

A file set is a Parquet dataset, so that any store Spark reaches can hold it.  Every row is
one chunk of whole documents in ascending doc_id order:

  part, chunk   place of the chunk: files of lower parts come first, then lower chunks
  doc_ids       the documents, in order
  doc_tokens    how many ids each has, end mark included
  planes        for each block of ``BLOCK_IDS`` ids (the last may be shorter) the first,
                second, third and fourth bytes of its ids, least significant first, each
                compressed on its own

Ids are small numbers, so the high planes shrink to almost nothing and the middle ones hold
few values.  The columns other than ``planes`` are the index: a reader finds any document's
ids without decompressing another chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartscope.llm.shingles import text_slices
from chartscope.llm.tokens import SLICE_BYTES, text_encoder

BLOCK_IDS = 65_536
# A chunk closes with the document that takes it to this many ids.
CHUNK_IDS = 1_000_000

_FILE = ("part int, chunk int, doc_ids array<long>, doc_tokens array<long>, "
         "planes array<array<binary>>")
_ARROW_FILE = pa.schema([("part", pa.int32()), ("chunk", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                         ("doc_tokens", pa.list_(pa.int64())), ("planes", pa.list_(pa.list_(pa.binary())))])


def to_planes(ids: np.ndarray) -> list[list[bytes]]:
    """The ids' compressed byte planes, block by block."""
    pack = zstandard.ZstdCompressor(level=3).compress
    out = []
    for start in range(0, len(ids), BLOCK_IDS):
        block = np.ascontiguousarray(ids[start:start + BLOCK_IDS], "<u4").view(np.uint8).reshape(-1, 4)
        out.append([pack(plane.tobytes()) for plane in block.T])
    return out


def from_planes(planes: list[list[bytes]]) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    unpack = zstandard.ZstdDecompressor().decompress
    blocks = [np.stack([np.frombuffer(unpack(p), np.uint8) for p in block], axis=1) for block in planes]
    return np.concatenate([np.zeros(0, "<u4"), *(np.ascontiguousarray(b).view("<u4").ravel() for b in blocks)])


def _writer(tokenizer_path: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        part, chunk = TaskContext.get().partitionId(), 0
        doc_ids, doc_tokens, ids = [], [], []

        def close() -> pa.RecordBatch:
            row = {"part": part, "chunk": chunk, "doc_ids": doc_ids, "doc_tokens": doc_tokens,
                   "planes": to_planes(np.concatenate(ids))}
            return pa.RecordBatch.from_pylist([row], schema=_ARROW_FILE)

        held = 0
        for batch in batches:
            for start, texts in text_slices(batch.column("text"), SLICE_BYTES):
                own, rows = encoder.encode(texts)
                own = np.insert(own, rows[1:], end_id)
                rows = rows + np.arange(len(rows))
                names = batch.column("doc_id").slice(start, len(texts)).to_pylist()
                first = 0
                while first < len(names):
                    # as many documents as it takes to fill the chunk, one at least
                    last = int(np.searchsorted(rows, rows[first] + CHUNK_IDS - held))
                    last = min(max(last, first + 1), len(names))
                    doc_ids += names[first:last]
                    doc_tokens += np.diff(rows[first:last + 1]).tolist()
                    ids.append(own[rows[first]:rows[last]])
                    held += int(rows[last] - rows[first])
                    first = last
                    if held >= CHUNK_IDS:
                        yield close()
                        chunk, held, doc_ids, doc_tokens, ids = chunk + 1, 0, [], [], []
        if doc_ids:
            yield close()

    return write


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) and write the ids below ``path``.

    Null and empty texts hold the end id alone.  Rows without doc_id come first; rows that
    share one stay side by side, in the order of their texts.  ``path`` must be new.
    """
    (
        docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
        .mapInArrow(_writer(tokenizer_path, end_id), _FILE)
        .write.option("compression", "none").parquet(path)
    )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = from_planes(row["planes"])
            ends = np.cumsum(row["doc_tokens"])
            starts = ends - row["doc_tokens"]
            sums = [crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
            n = len(ends)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, row["part"], np.int32)), pa.array(np.full(n, row["chunk"], np.int32)),
                 pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(row["doc_tokens"], pa.int64()),
                 pa.array(sums, pa.int64())],
                ["part", "chunk", "doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """(part, chunk, first_token): how many ids lie before each chunk.

    Sums run over the parts' totals first, so one task sees a row for each part at most.
    """
    size = F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    chunks = spark.read.parquet(path).select("part", "chunk", size.alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = chunks.groupBy("part").agg(F.sum("tokens").alias("tokens")).select(
        "part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before_part"))
    inside = Window.partitionBy("part").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    return chunks.withColumn("before", F.coalesce(F.sum("tokens").over(inside), F.lit(0))).join(parts, "part").select(
        "part", "chunk", (F.col("before") + F.col("before_part")).alias("first_token"))


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: doc_id, start (ids before it), n_tokens and the crc32 of its ids."""
    docs = spark.read.parquet(path).mapInArrow(
        _read, "part int, chunk int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return docs.join(read_token_index(spark, path), ["part", "chunk"]).select(
        "doc_id", (F.col("start") + F.col("first_token")).alias("start"), "n_tokens", "ids_crc32")
