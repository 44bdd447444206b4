"""Best-fit packing of documents into training sequences of a fixed number of tokens."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartscope.llm.shingles import text_slices
from chartscope.llm.storage import checkpointed
from chartscope.llm.tokens import SLICE_BYTES, text_encoder

SEQUENCE_TOKENS = 4096

# Pieces packed together.  Each such lot leaves a few sequences unfilled, whatever its size.
PIECES_PER_LOT = 50_000


class OpenBins:
    """Bins by remaining capacity, under a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._used = bytearray(2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, bin_id: int) -> None:
        self._bins[room].append(bin_id)
        node = room + self._leaves
        while node and not self._used[node]:
            self._used[node] = 1
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """(room, bin) of the fullest bin with room for ``size``; it leaves the tree."""
        used, node = self._used, size + self._leaves
        while not used[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if used[2 * node] else 2 * node + 1
        room = node - self._leaves
        bin_id = self._bins[room].pop()
        if not self._bins[room]:
            while node and not (node < self._leaves and (used[2 * node] or used[2 * node + 1])):
                used[node] = 0
                node >>= 1
        return room, bin_id


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every length, longest first, each into the fullest bin that has room."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_bins, made = OpenBins(capacity), 0
    order = np.argsort(-lengths, kind="stable")
    for i, size in zip(order.tolist(), lengths[order].tolist(), strict=True):
        room, bin_id = open_bins.take(size) or (capacity, made)
        made += bin_id == made
        bins[i], offsets[i] = bin_id, capacity - room
        if room > size:
            open_bins.add(room - size, bin_id)
    return bins, offsets


def _piece_maker(tokenizer_path: str, end_id: int, capacity: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        for batch in batches:
            for first, texts in text_slices(batch.column("text"), SLICE_BYTES):
                ids, rows = encoder.encode(texts)
                ids, rows = np.insert(ids, rows[1:], end_id).astype("<u4"), rows + np.arange(len(rows))
                pieces = -(-np.diff(rows) // capacity)
                piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                starts = np.repeat(rows[:-1], pieces) + piece * capacity
                ends = np.minimum(starts + capacity, np.repeat(rows[1:], pieces))
                names = batch.column("doc_id").slice(first, len(texts)).take(pa.array(np.repeat(np.arange(len(texts)), pieces)))
                sums = [crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [names, pa.array(piece.astype(np.int32)), pa.array(piece * capacity), pa.array(ends - starts),
                     pa.array(sums, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return cut


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode whole texts, end each with ``end_id``, and cut those longer than ``capacity``.

    One row a piece: doc_id, piece, start and length in the document's ids, and the crc32
    of the piece's ids.  A null or empty text is one piece of the end id alone.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _piece_maker(tokenizer_path, end_id, capacity),
        "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pieces_per_lot: int = PIECES_PER_LOT) -> DataFrame:
    """Place pieces (any columns, with ``length`` from 1 to ``capacity``) into sequences.

    Adds ``sequence_id`` and ``offset``; pieces of a sequence lie side by side from offset 0.
    Best-fit decreasing runs over lots of pieces dealt out evenly, whatever their keys; the
    lots' number follows the input, so a task's memory does not.
    """
    pieces = checkpointed(pieces)
    fields = [f for f in pieces.schema.fields if f.name not in ("sequence_id", "offset")]
    pieces = pieces.select([f.name for f in fields])
    lots = max(1, round(pieces.count() / pieces_per_lot))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lot = pa.Table.from_batches(held) if (held := list(batches)) else None
        if lot is not None and len(lot):
            bins, offsets = best_fit(lot.column("length").to_numpy().astype(np.int64), capacity)
            bins += TaskContext.get().partitionId() << 40
            placed = lot.append_column("sequence_id", pa.array(bins)).append_column("offset", pa.array(offsets))
            yield from placed.to_batches(max_chunksize=10_000)

    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return pieces.repartition(lots).mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The layout of the training sequences: where each piece of each document goes."""
    return pack(token_pieces(docs, tokenizer_path, end_id, capacity), capacity)
