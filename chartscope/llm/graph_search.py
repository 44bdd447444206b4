"""Approximate nearest neighbours by inner product, on robust-pruned graphs.

Vectors are dealt into shards that grow with their number up to a bound.  In each, a directed
graph grows batch by batch: a greedy search from fixed entry points proposes neighbours for the
new vectors, and relaxed distance pruning keeps an edge only if no kept edge leads much nearer
to its end.
Queries walk every shard's graph with a beam, and the best of all shards count.

Equal vectors are one node, so copies cost nothing; each node keeps as many of its smallest
ids as a result can hold.  Larger inner products become smaller distances when every vector
gets one more component that brings them all to the same length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartscope.llm.storage import checkpointed

# Vectors in a shard: this many times the square root of all, so that shards and searches grow
# with that root too, between a size worth a graph and one that a task builds in about a minute.
SHARD_GROWTH = 32
LEAST_SHARD = 4096
LARGEST_SHARD = 32_768
QUERIES_AT_ONCE = 256
DEGREE = 32
BEAM = 96
# How much nearer a kept neighbour must lie to a candidate before it makes its edge needless.
RELAX = 1.2

_ENTRIES = 16
_EXPANDED_AT_ONCE = 4


def beam_search(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` best nodes found for each query, best first, and their products; -1 where fewer exist."""
    rows = np.arange(len(queries))[:, None]
    entries = min(_ENTRIES, len(points))
    ids = np.full((len(queries), beam), -1)
    near = np.full((len(queries), beam), -np.inf, np.float32)
    ids[:, :entries], near[:, :entries] = np.arange(entries), queries @ points[:entries].T
    walked = ids < 0
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, :entries] = seen[:, -1] = True
    claim = np.zeros(seen.shape, np.int16)
    order = np.argsort(-near, axis=1)
    ids, near, walked = (np.take_along_axis(x, order, 1) for x in (ids, near, walked))
    while not walked.all():
        nearest = np.argsort(walked, axis=1, kind="stable")[:, :_EXPANDED_AT_ONCE]
        from_ = np.where(np.take_along_axis(walked, nearest, 1), -1, np.take_along_axis(ids, nearest, 1))
        np.put_along_axis(walked, nearest, True, 1)
        ends = np.where(from_[:, :, None] < 0, -1, edges[from_]).reshape(len(queries), -1)
        column = np.arange(ends.shape[1], dtype=np.int16)
        claim[rows, ends] = column
        new = ~seen[rows, ends] & (claim[rows, ends] == column)  # a node met twice in a step counts once
        seen[rows, ends] = True
        width = int(new.sum(axis=1).max())
        if not width:
            continue
        ends = np.take_along_axis(np.where(new, ends, -1), np.argsort(~new, axis=1, kind="stable")[:, :width], 1)
        products = np.matmul(points[ends], queries[:, :, None])[:, :, 0]
        products[ends < 0] = -np.inf
        ids, near = np.hstack([ids, ends]), np.hstack([near, products])
        walked = np.hstack([walked, ends < 0])
        best = np.argsort(-near, axis=1, kind="stable")[:, :beam]
        ids, near, walked = (np.take_along_axis(x, best, 1) for x in (ids, near, walked))
    return ids, near


def _prune(points: np.ndarray, own: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` of each node's candidate ends (-1: none), near and in different directions."""
    gap = 2 - 2 * np.matmul(points[ends], points[own][:, :, None])[:, :, 0]
    gap[(ends < 0) | (ends == own[:, None])] = np.inf
    order = np.argsort(gap, axis=1, kind="stable")
    ends, gap = np.take_along_axis(ends, order, 1), np.take_along_axis(gap, order, 1)
    open_ = np.isfinite(gap)
    open_[:, 1:] &= ends[:, 1:] != ends[:, :-1]
    vectors = points[ends]
    between = 2 - 2 * np.matmul(vectors, vectors.transpose(0, 2, 1))
    kept = np.full((len(own), DEGREE), -1)
    rows = np.arange(len(own))
    for slot in range(DEGREE):
        pick = open_.argmax(axis=1)
        some = open_[rows, pick]
        if not some.any():
            break
        kept[some, slot] = ends[rows, pick][some]
        open_ &= RELAX**2 * between[rows, pick] > gap
        open_[rows, pick] = False
    return kept


def build_graph(points: np.ndarray) -> np.ndarray:
    """Edges of every point (unit length, at random order): points x ``DEGREE``, -1 where fewer."""
    edges = np.full((len(points), DEGREE), -1)
    done = min(len(points), DEGREE)
    first = np.arange(done)
    edges[:done] = _prune(points, first, np.tile(first, (done, 1)))
    while done < len(points):
        new = np.arange(done, min(len(points), 2 * done, done + QUERIES_AT_ONCE))
        met, _ = beam_search(points[:done], edges[:done], points[new], BEAM)
        peers = new[np.argsort(-(points[new] @ points[new].T), axis=1)[:, :DEGREE // 2]]
        edges[new] = _prune(points, new, np.hstack([met, peers]))
        done = new[-1] + 1
        ends, back = edges[new].ravel(), np.repeat(new, DEGREE)
        back, ends = back[ends >= 0], ends[ends >= 0]
        order = np.argsort(ends, kind="stable")
        target, start, count = np.unique(ends[order], return_index=True, return_counts=True)
        incoming = np.full((len(target), count.max()), -1)
        incoming[np.repeat(np.arange(len(target)), count), np.arange(len(ends)) - np.repeat(start, count)] = back[order]
        for at in range(0, len(target), QUERIES_AT_ONCE):
            some = target[at:at + QUERIES_AT_ONCE]
            edges[some] = _prune(points, some, np.hstack([edges[some], incoming[at:at + QUERIES_AT_ONCE]]))
    return edges


def _index(rows: pd.DataFrame) -> pd.DataFrame:
    """One shard as one row: its vectors, ids of each, points of equal length and their edges."""
    rows = rows.sort_values("place")
    vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
    lengths = np.linalg.norm(vectors, axis=1)
    scaled = vectors / lengths.max()
    rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1, keepdims=True)))
    points = np.hstack([scaled, rest]).astype(np.float32)
    return pd.DataFrame({
        "dim": rows["dim"].iloc[:1], "shard": rows["shard"].iloc[:1], "vectors": vectors.tobytes(), "points": points.tobytes(),
        "edges": build_graph(points).astype(np.int32).tobytes(),
        "id_counts": rows["ids"].map(len).to_numpy(np.int32).tobytes(), "ids": np.concatenate(rows["ids"].to_numpy()).astype(np.int64).tobytes(),
    })


def _searcher(k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                vectors = np.frombuffer(row.vectors, np.float64).reshape(-1, row.dim)
                points = np.frombuffer(row.points, np.float32).reshape(len(vectors), -1)
                edges = np.frombuffer(row.edges, np.int32).reshape(len(vectors), -1)
                counts = np.frombuffer(row.id_counts, np.int32)
                ids = np.split(np.frombuffer(row.ids, np.int64), np.cumsum(counts)[:-1])
                asked = np.stack(row.queries).astype(np.float64)
                unit = asked / np.linalg.norm(asked, axis=1, keepdims=True)
                flat = np.hstack([unit, np.zeros((len(unit), 1))]).astype(np.float32)
                met, _ = beam_search(points, edges, flat, max(BEAM, 2 * k))
                for query, own, nodes in zip(row.query_ids, asked, met, strict=True):
                    nodes = nodes[nodes >= 0]
                    scores = np.repeat((vectors[nodes] * own).sum(axis=1), counts[nodes])
                    found = np.concatenate([ids[n] for n in nodes])
                    scores, found = scores[found != query], found[found != query]
                    best = np.lexsort((found, -scores))[:k]
                    yield pd.DataFrame({"query_id": query, "vec_id": found[best], "score": scores[best]})

    return search


def shard_count(nodes: int) -> int:
    """Shards for a number of different vectors."""
    size = min(LARGEST_SHARD, max(LEAST_SHARD, SHARD_GROWTH * math.isqrt(nodes)))
    return max(1, -(-nodes // size))


def _usable(vector: Column) -> Column:
    real = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & real & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors of largest inner product found for each query.

    Both inputs have a long ``vec_id`` and an array ``embedding``.  A query's own id is no
    neighbour.  Ranks start at 1; equal scores go to the smaller id.  Vectors that are null,
    all zero, or hold a null or non-finite component take no part, nor do rows without id;
    vectors of different length never meet.  Rows that repeat an id and vector count once.
    """
    def ready(df: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        return df.where("vec_id is not null").select("vec_id", vector.alias("vector")).where(_usable(F.col("vector"))).distinct()

    copies = Window.partitionBy("vector").orderBy("vec_id")
    nodes = checkpointed(
        ready(vectors).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
        .groupBy("vector").agg(F.collect_list("vec_id").alias("ids"))  # k + 1 at most
        .select("vector", "ids", F.size("vector").alias("dim"), F.xxhash64("vector").alias("place"))
    )
    shards = shard_count(nodes.count())
    index = nodes.withColumn("shard", F.pmod("place", F.lit(shards)).cast("int")).groupBy("dim", "shard").applyInPandas(
        _index, "dim int, shard int, vectors binary, points binary, edges binary, id_counts binary, ids binary")
    asked = checkpointed(ready(queries))
    blocks = max(1, -(-asked.count() // QUERIES_AT_ONCE))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    asked = (
        asked.groupBy(F.size("vector").alias("dim"), block.alias("block"))
        .agg(F.collect_list("vec_id").alias("query_ids"), F.collect_list("vector").alias("queries"))  # a block each
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    )
    found = asked.join(checkpointed(index), ["dim", "shard"]).mapInPandas(
        _searcher(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
