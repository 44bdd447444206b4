"""Contiguous shards of near-equal size, cut from global prefix sums.

Rows are put in doc_id order over many partitions.  Each partition's total is known first;
the totals before it, added up over one small row a partition, turn its own running sums
into global ones.  A shard is what lies between two equally spaced targets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartscope.llm.storage import checkpointed

# Bytes a record takes beside its text.
RECORD_BYTES = 8


def _sum_before(column: str, window) -> Column:
    before = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(before), F.lit(0))


def balanced_shards(docs: DataFrame, shards: int) -> DataFrame:
    """doc_id, size, text_crc32, shard (from 0) and slot (gapless from 0 in its shard).

    Size is the text's UTF-8 bytes plus ``RECORD_BYTES``; a null text has no bytes.  A row
    belongs to the shard that holds its middle byte, so a shard misses its target by half
    a row at each end at most.  With fewer rows than shards some stay empty.  Rows without
    doc_id come first; rows that share one follow by checksum and size.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    order = ["doc_id", "text_crc32", "size"]
    rows = checkpointed(
        docs.select("doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
                    F.crc32(text).alias("text_crc32"))
        .repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    )
    totals = rows.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    by_part = Window.orderBy("part")
    parts = totals.select(
        "part", _sum_before("bytes", by_part).alias("bytes_before"), _sum_before("rows", by_part).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("bytes_total"))
    inside = Window.partitionBy("part").orderBy(*order)
    middle = 2 * (F.col("bytes_before") + _sum_before("size", inside)) + F.col("size")
    placed = rows.join(parts, "part").select(
        "doc_id", "size", "text_crc32", "part",
        F.least(F.floor(middle / (2 * F.col("bytes_total")) * shards), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(inside) - 1).alias("place"))
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))
