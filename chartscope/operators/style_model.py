"""A fitted style model kept as a table, tracks labelled from it, and fits of several sizes compared.

The model is one row per style with its centre and the scales of the features, so that
anything that reads Parquet can use it.  Labelling is made of column expressions: a track
costs a few multiplications in its scan, and no second fit.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartscope.operators.clustering import StyleClusters, fit_stored_tracks, stored_tracks
from chartscope.operators.prepare import type_features
from chartscope.sources.schemas import STYLE_FEATURES

MODEL_SCHEMA = "cluster int, features array<string>, scales array<double>, centre array<double>"

# Fits submitted to the cluster at the same time.
FITS_AT_ONCE = 3


def style_model(clusters: StyleClusters) -> list[tuple[int, list[str], list[float], list[float]]]:
    """One row per style: number, features, their scales and the centre in scaled units."""
    scales = [float(x) for x in clusters.model.stages[1].std]
    centres = clusters.model.stages[-1].clusterCenters()
    return sorted((clusters.renumber[old], clusters.features, scales, [float(x) for x in centre]) for old, centre in enumerate(centres))


def save_style_model(clusters: StyleClusters, path: str) -> None:
    """Store the fitted model as Parquet, replacing an earlier one."""
    spark = clusters.tracks.sparkSession
    spark.createDataFrame(style_model(clusters), MODEL_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def scaled(feature: str, scale: float) -> Column:
    """The feature in units of its deviation; one that was constant in the fitted tracks counts as 0."""
    return F.col(feature) / F.lit(scale) if scale else F.lit(0.0)


def nearest_style(model: list[tuple[int, list[str], list[float], list[float]]]) -> Column:
    """Struct of the squared distance to the nearest centre and its cluster; of equal ones the smaller."""
    ways = []
    for cluster, features, scales, centre in model:
        parts = [F.pow(scaled(f, s) - F.lit(c), F.lit(2.0)) for f, s, c in zip(features, scales, centre, strict=True)]
        ways.append(F.struct(sum(parts[1:], parts[0]).alias("square"), F.lit(cluster).alias("cluster")))
    return F.array_min(F.array(*ways))


def label_tracks(features: DataFrame, path: str) -> DataFrame:
    """Label every row of the feature export that has all values the stored model needs.

    Gives id, these values unscaled, the nearest style and the distance to its centre in
    scaled units.  Repeated ids and rows are kept; other values of a row may be missing.
    """
    model = sorted(tuple(r) for r in features.sparkSession.read.schema(MODEL_SCHEMA).parquet(path).collect())
    names = model[0][1]
    typed = type_features(features.select("id", *names), names)
    complete = typed.where(" and ".join(f"`{n}` is not null and not isnan(`{n}`)" for n in names))
    return complete.withColumn("style", nearest_style(model)).select(
        "id", *names, F.col("style.cluster").alias("cluster"), F.sqrt("style.square").alias("distance"))


def _separation(points: DataFrame, names: list[str]) -> DataFrame:
    """Silhouette, cost and smallest cluster of labelled points (k, cluster, square, scaled features).

    The mean squared distance from a point to a cluster follows from the cluster's size, its
    sum and its sum of squares, so no pairs of tracks are formed.
    """
    norm = sum((F.col(n) * F.col(n) for n in names[1:]), F.col(names[0]) * F.col(names[0]))
    sums = points.groupBy("k", "cluster").agg(
        F.count("*").alias("size"), F.array(*[F.sum(n) for n in names]).alias("sums"), F.sum(norm).alias("squares"))
    clusters = sums.groupBy("k").agg(F.collect_list(F.struct("cluster", "size", "sums", "squares")).alias("clusters"))

    def mean_square(c: Column, others: Column) -> Column:
        dot = sum((F.col(n) * c.sums[i] for i, n in enumerate(names[1:], 1)), F.col(names[0]) * c.sums[0])
        return F.greatest(F.lit(0.0), c.size * norm - 2 * dot + c.squares) / others

    own = F.filter("clusters", lambda c: c.cluster == F.col("cluster"))[0]
    alone = own.size == 1
    a = F.when(~alone, mean_square(own, own.size - 1))
    b = F.array_min(F.transform(F.filter("clusters", lambda c: c.cluster != F.col("cluster")), lambda c: mean_square(c, c.size)))
    silhouette = F.when(alone, 0.0).otherwise(F.coalesce(F.try_divide(b - a, F.greatest(a, b)), F.lit(0.0)))
    # One row for each k is joined: at most as many as fits were asked for.
    return points.join(F.broadcast(clusters), "k").groupBy("k").agg(
        F.sum("square").alias("cost"), F.avg(silhouette).alias("silhouette"),
        F.min(own.size).alias("smallest"))


def compare_fits(cohort: DataFrame, counts: Iterable[int], seed: int = 42) -> DataFrame:
    """Per number of styles: k, tracks, total, cost, silhouette and smallest.

    ``total`` is the squared distance of all tracks to their mean, ``cost`` that to their
    nearest centres, both in scaled units; ``silhouette`` (squared distances) is near 1 for
    well separated styles, and ``smallest`` is the size of the smallest style that has tracks.
    Counts beyond the number of tracks are left out.
    """
    names = STYLE_FEATURES
    tracks, rows = stored_tracks(cohort)
    counts = [k for k in counts if k <= rows]
    if not counts:
        return cohort.sparkSession.createDataFrame(
            [], "k int, tracks bigint, total double, cost double, silhouette double, smallest bigint")
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        models = list(pool.map(lambda k: style_model(fit_stored_tracks(tracks, k, seed)), counts))
    scales = models[0][0][2]
    styles = F.array(*[F.struct(F.lit(k).alias("k"), nearest_style(m).alias("style")) for k, m in zip(counts, models, strict=True)])
    # Distances do not depend on the origin; near the mean, sums of squares lose the fewest digits.
    means = tracks.agg(*[F.avg(scaled(n, s)) for n, s in zip(names, scales, strict=True)]).first()
    centred = [(scaled(n, s) - F.lit(m)).alias(n) for n, s, m in zip(names, scales, means, strict=True)]
    points = tracks.select(*centred, F.explode(styles).alias("fit")).select(*names, "fit.k", "fit.style.*")
    spread = sum((F.sum(F.col(n) * F.col(n)) for n in names[1:]), F.sum(F.col(names[0]) * F.col(names[0])))
    total = tracks.select(*centred).agg(spread).first()[0]
    return _separation(points, names).select(
        "k", F.lit(rows).cast("bigint").alias("tracks"), F.lit(total).alias("total"), "cost", "silhouette", "smallest").orderBy("k")
