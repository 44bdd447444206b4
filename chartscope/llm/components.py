"""Connected components of a large graph, by joins that shrink it to stars."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartscope.llm.storage import checkpointed

# Links that one task reduces to a spanning forest.
LINKS_PER_TASK = 250_000


def _root(above: dict[int, int], node: int) -> int:
    while (up := above.get(node, node)) != node:
        above[node] = node = above.get(up, up)
    return node


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of a task that join what earlier ones of it did not."""
    above: dict[int, int] = {}
    for batch in batches:
        use = []
        for u, v in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            u, v = _root(above, u), _root(above, v)
            use.append(u != v)
            above[max(u, v)] = min(u, v)
        yield batch.filter(pa.array(use, pa.bool_()))


def spanning_forest(links: DataFrame, *order: Column) -> DataFrame:
    """Links (u, v) that connect whatever ``links`` connect, at most one a node in each task.

    Links that come first by ``order`` are preferred.
    """
    tasks = 1 + links.count() // LINKS_PER_TASK
    near = links.coalesce(tasks)
    if order:
        near = near.sortWithinPartitions(*order)
    return near.select("u", "v").mapInArrow(_forest, "u long, v long")


def _point_to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Replace each node's edges by edges from its neighbours to the least of them all.

    With ``larger_only`` the neighbours above the node move, otherwise those below it.
    Either step keeps the components; repeated in turn they leave one star for each.
    """
    if larger_only:
        near = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        moved = F.col("v") > F.col("u")
    else:
        near, moved = edges, F.lit(True)
    least = near.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    linked = near.where(moved).join(least, "u")
    if larger_only:
        out = linked.select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        out = linked.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
    return out.where("u > v").distinct()


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of a task as links from every node to the least that the task joins it to."""
    above: dict[int, int] = {}
    for batch in batches:
        for u, v in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            u, v = _root(above, u), _root(above, v)
            if u != v:
                above[max(u, v)] = min(u, v)
    nodes = list(above)
    for at in range(0, len(nodes), 10_000):
        some = nodes[at:at + 10_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(some, pa.int64()), pa.array([_root(above, n) for n in some], pa.int64())], ["u", "v"])


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): every node of the links (u, v), with the least node it is linked to.

    Self links and repeats are allowed; a null end is no link.  Nodes without a link to
    another node are left out.  Each pass first joins what lies within one task, then across
    tasks.  It ends when one task has seen all links that are left, or when nothing changes;
    the passes grow with the logarithm of the longest chain, and none brings nodes to the driver.
    """
    edges = checkpointed(
        links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct()
    )
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        tasks = 1 + now[0] // LINKS_PER_TASK
        edges = checkpointed(edges.coalesce(tasks).mapInArrow(_stars, "u long, v long"))
        if tasks == 1:
            break
        edges = checkpointed(_point_to_least(_point_to_least(edges, True), False))
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
