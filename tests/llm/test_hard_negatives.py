"""Hard negatives of made-up vectors, against scoring every row for every anchor."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartscope.llm.hard_negatives import Block, hard_negatives

ROWS = "vec_id long, embedding array<float>, label int, score string, part string"


def by_hand(rows):
    sound = [(i, [math.floor(256 * x) for x in v], y) for i, v, y in rows
             if y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]

    def best(anchor, fits):
        scored = [(-sum(a * b for a, b in zip(anchor[1], v)), i) for i, v, y in sound if i != anchor[0] and fits(y, anchor[2])]
        return [(i, -less) for less, i in sorted(scored)]

    out = set()
    for anchor in sound:
        if anchor[0] % 10:
            continue
        others = best(anchor, lambda y, own: y != own)
        for positive, score in best(anchor, lambda y, own: y == own)[:5]:
            fits = [(i, s) for i, s in others if 80 * score <= 100 * s <= 100 * score][:5]
            out |= {(anchor[0], positive, rank, i, score, s) for rank, (i, s) in enumerate(fits, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    """Clustered vectors with ties, copies, zeros and unusable rows; half of them share a label."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 12))
    made = []
    for i in range(900):
        vector = (centres[rng.integers(6)] + rng.normal(size=12) * 0.4) * 0.3
        made.append((i, [float(np.float32(x)) for x in vector], int(rng.integers(5)) if i % 2 else 7))
    for i in range(0, 120, 3):
        made[i] = (i, made[1][1], made[i][2])
    made[10] = (10, [0.0] * 12, 7)
    made[20] = (20, [float("nan"), *made[20][1][1:]], 7)
    made[30], made[40], made[51] = (30, None, 7), (40, made[40][1], None), (51, [None, *made[51][1][1:]], 1)
    made[61], made[70] = (61, [float("inf"), *made[61][1][1:]], 1), (70, made[70][1][:5], 7)
    return made


@pytest.mark.parametrize("block_rows", [10_000, 130])
def test_triplets_match_scoring_every_row(spark, rows, block_rows):
    vectors = spark.createDataFrame([(*r, "s", "p") for r in rows], ROWS)
    found = hard_negatives(vectors, F.col("vec_id") % 10 == 0, block_rows=block_rows).collect()
    assert len(found) == len(set(found)) > 500
    assert {tuple(r) for r in found} == by_hand(rows)


def test_no_rows_and_repeated_rows(spark, rows):
    assert hard_negatives(spark.createDataFrame([], ROWS), F.lit(True)).count() == 0
    some = [(*r, "s", "p") for r in rows[:60]]
    twice = hard_negatives(spark.createDataFrame(some * 2, ROWS), F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in twice} == by_hand(rows[:60]) and len(twice) == len(set(twice))


def test_huge_components_score_exactly():
    points = np.array([[2**25, 2**25], [2**25, 2**25 - 1], [-2**25, 3], [1, 1]])
    block = Block(np.arange(4), np.zeros(4), points)
    (rows, scores), = block.search(np.array([2**25, 2**25]), np.ones(4, bool), [(-np.inf, np.inf)], 2)
    assert rows.tolist() == [0, 1] and scores.tolist() == [2**51, 2**51 - 2**25]


def test_search_stops_before_it_has_read_everything():
    rng = np.random.default_rng(6)
    points = np.round(rng.normal(size=(20_000, 3)) * 100).astype(int)
    block = Block(np.arange(20_000), np.zeros(20_000), points)
    looked_up = []

    class Counting(np.ndarray):
        def __getitem__(self, at):
            if isinstance(at, np.ndarray):
                looked_up.append(len(at))
            return super().__getitem__(at)

    block.quick = block.quick.view(Counting)
    anchor = np.array([90, -40, 10])
    (rows, scores), = block.search(anchor, np.ones(20_000, bool), [(-np.inf, np.inf)], 5)
    assert scores.tolist() == sorted((points @ anchor).tolist(), reverse=True)[:5]
    assert 0 < sum(looked_up) < 10_000
