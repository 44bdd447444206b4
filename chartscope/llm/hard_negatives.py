"""Hard negatives for contrastive training, found by the threshold algorithm.

For each anchor, the rows of its own label that score highest are its positives, and the rows
of other labels that score just below a positive are that positive's hard negatives.  A score
is the inner product of two vectors of whole numbers, so equal scores are truly equal.

Rows are dealt into blocks of bounded size, and every anchor visits the blocks.  A block keeps
its rows in order of each dimension.  An anchor reads all these lists at once from the end that
its own sign prefers, and looks up the whole vector of each row that it meets.  What it has
not met cannot score more than the values at which it stands in the lists would together.  It stops
when that bound falls below the last score that each of its windows still needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartscope.llm.storage import checkpointed

POSITIVES = 5
NEGATIVES = 5
# A negative scores between these shares of its positive's score.
LEAST_PERCENT = 80
MOST_PERCENT = 100
# Vectors are scored as whole steps of a 256th.
SCALE = 256
# Components are held within this many steps either way, so that scores fit a long.
MOST_STEPS = 2**25

# Rows searched together; bounds the memory of a task at about 1 KB for each row of 64 dimensions.
BLOCK_ROWS = 32_768
# Entries read from each list before the first look at the bound; then twice as many each time.
_FIRST_DEPTH = 64



def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors as rows of a matrix; the ends that shorter ones lack count as 0."""
    values, lengths = vectors.flatten().to_numpy(), vectors.value_lengths().to_numpy()
    width = int(lengths.max(initial=0))
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


class Block:
    """Rows with their order in each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        self.ids, self.labels, self.points = ids, labels, points
        self.order = np.argsort(points, axis=0, kind="stable").T.astype(np.int32)
        self.largest = int(np.abs(points).max(initial=0))
        self.quick = points.astype(float)

    def search(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[float, float]], most: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Rows and scores of the ``most`` best allowed rows in each window (least, most score).

        Higher scores come first, of equal ones the smaller id.
        """
        width = self.points.shape[1]
        anchor = np.pad(anchor, (0, max(0, width - len(anchor))))[:width]
        # Floating point is exact while sums stay below 2**53, and much faster.
        points = self.quick if self.largest * int(np.abs(anchor).sum()) < 2**53 else self.points
        anchor = anchor.astype(points.dtype)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        rows = len(self.ids)
        met = np.zeros(rows, bool)
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(windows)
        done, depth = 0, min(_FIRST_DEPTH, rows)
        while True:
            new = np.zeros(rows, bool)
            new[self.order[up, rows - depth:rows - done]] = True
            new[self.order[down, done:depth]] = True
            new[met] = False
            if depth == rows:
                new = ~met
            met |= new
            fresh = np.flatnonzero(new)
            scores = (points[fresh] @ anchor).astype(np.int64)
            fresh, scores = fresh[allowed[fresh]], scores[allowed[fresh]]
            for i, (low, high) in enumerate(windows):
                fits = (scores >= low) & (scores <= high)
                best[i] = self._first(np.append(best[i][0], fresh[fits]), np.append(best[i][1], scores[fits]), most)
            if depth == rows:
                return best
            # The best that a row not met yet could score.
            bound = (points[self.order[up, rows - depth - 1], up] @ anchor[up]
                     + points[self.order[down, depth], down] @ anchor[down])
            if all(bound < (found[-1] if len(found) == most else low) for (_, found), (low, _) in zip(best, windows, strict=True)):
                return best
            done, depth = depth, rows if met.all() else min(2 * depth, rows)

    def _first(self, rows: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        if len(rows) > most:
            least = np.partition(scores, -most)[-most]
            rows, scores = rows[scores >= least], scores[scores >= least]
        order = np.lexsort((self.ids[rows], -scores))[:most]
        return rows[order], scores[order]


def _visits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Block, pa.RecordBatch]]:
    """Lots of anchors with the block that they visit.  A block's rows come before its anchors."""
    key, held, block = None, [], None
    for batch in batches:
        keys = np.column_stack([batch.column(c).cast(pa.int64()).to_numpy() for c in ("part", "area", "is_anchor")])
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if start == end:
                continue
            lot, own = batch.slice(start, end - start), tuple(keys[start, :2])
            if own != key:
                key, held, block = own, [], None
            if not keys[start, 2]:
                held.append(lot)
            elif held:
                if block is None:
                    ids, labels = (np.concatenate([b.column(c).to_numpy() for b in held]) for c in ("vec_id", "label"))
                    block = Block(ids, labels, _matrix(pa.concat_arrays([b.column("steps") for b in held])))
                yield block, lot


def _search(most: int, least_percent: int, most_percent: int):
    """A task's work: the best rows of each block for each anchor that visits it.

    Without ``wanted`` scores these are rows of the anchor's label; otherwise, for each wanted
    score, rows of other labels that score in proportion to it.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, anchors in _visits(batches):
            met = [[], [], [], []]
            ids, labels, vectors = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy(), _matrix(anchors.column("steps"))
            for i, wanted in enumerate(anchors.column("wanted").to_pylist()):
                if wanted is None:
                    allowed, windows, wanted = (block.labels == labels[i]) & (block.ids != ids[i]), [(-np.inf, np.inf)], [None]
                else:
                    allowed = block.labels != labels[i]
                    # Whole scores between the two shares: rounded up and down.
                    windows = [(-(-least_percent * s // 100), most_percent * s // 100) for s in wanted]
                for score, (rows, scores) in zip(wanted, block.search(vectors[i], allowed, windows, most), strict=True):
                    for column, values in zip(met, ([ids[i]] * len(rows), [score] * len(rows), block.ids[rows], scores), strict=True):
                        column.extend(values)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in met], ["anchor_id", "wanted", "vec_id", "score"])

    return search


def _best(rows: DataFrame, anchors: DataFrame, area: Column, blocks: int, search, most: int) -> DataFrame:
    """(anchor_id, wanted, vec_id, score, rank): the ``most`` best of all blocks for each anchor and wanted score."""
    # Copies of each block, so that few blocks still occupy all cores.
    copies = -(-rows.sparkSession.sparkContext.defaultParallelism // blocks)
    own = F.xxhash64("vec_id")
    parts = F.transform(F.sequence(F.lit(0), F.lit(copies - 1)), lambda c: F.pmod(own, F.lit(blocks)) * copies + c)
    visited = F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda b: b * copies + F.pmod(own, F.lit(copies)))
    columns = [area.cast("long").alias("area"), "vec_id", "label", "steps"]
    dealt = (
        rows.select(F.explode(parts).alias("part"), F.lit(False).alias("is_anchor"), *columns, F.lit(None).cast("array<long>").alias("wanted"))
        .union(anchors.select(F.explode(visited).alias("part"), F.lit(True).alias("is_anchor"), *columns, "wanted"))
        .repartitionById(blocks * copies, F.col("part").cast("int")).sortWithinPartitions("part", "area", "is_anchor")
    )
    place = Window.partitionBy("anchor_id", "wanted").orderBy(F.desc("score"), "vec_id")
    met = dealt.mapInArrow(search, "anchor_id long, wanted long, vec_id long, score long")
    return met.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per anchor and positive: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, embedding and label; other columns are ignored.  ``is_anchor`` picks
    the anchors by these three.  An anchor's positives are the ``positives`` best rows of its label
    besides itself; a positive's negatives are the ``negatives`` best rows of other labels that
    score between ``least_percent`` and ``most_percent`` of its score.  Higher scores come first,
    equal ones by vec_id.  All are listed if there are fewer.

    Rows with a null vec_id, label, vector or component, or with one that is not finite, take no part.
    Of rows that repeat a vec_id, the one with the least label and vector counts.  Shorter
    vectors count as ended by zeros.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(MOST_STEPS)), F.lit(-MOST_STEPS)).cast("int"))
    one = F.min(F.struct("label", steps.alias("steps"), is_anchor.alias("is_anchor")))
    rows = checkpointed(
        vectors.where("vec_id is not null and label is not null").where(sound).groupBy("vec_id").agg(one.alias("one"))
        .select("vec_id", F.col("one.label").cast("long").alias("label"), "one.steps", "one.is_anchor")
    )
    blocks = 1 + rows.count() // block_rows
    anchors = rows.where("is_anchor").withColumn("wanted", F.lit(None).cast("array<long>"))
    nearest = checkpointed(
        _best(rows, anchors, F.col("label"), blocks, _search(positives, 0, 0), positives)
        .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    )
    # A negative score has no room between its own shares.
    wanted = nearest.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("wanted"))
    hard = _best(rows, anchors.drop("wanted").join(wanted, "vec_id"), F.lit(0), blocks,
                 _search(negatives, least_percent, most_percent), negatives)
    return nearest.join(hard.withColumnRenamed("wanted", "positive_score"), ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
