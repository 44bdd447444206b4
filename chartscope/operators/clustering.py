"""Audio-style clustering of the cohort's tracks with MLlib k-means.

The clustering input is one row per track (the cohort can hold hundreds of rows per
track), so it is bounded by the number of seed tracks.  Its few columns are stored once in
the session's shared folder, because scaling and every k-means round pass over them; nothing
is cached, so a later fit sees changed inputs.  k-means in MLlib is distributed: each round
broadcasts k centres and sums partial statistics per task.

Results are made repeatable: the kept row of each track is the smallest by a fixed
column order; the input is hash-partitioned by track id into a number of partitions that
follows the number of tracks, and sorted within them before fitting; cluster numbers are
renumbered by the smallest track id they contain.  k-means itself leaves numbering arbitrary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartscope.operators.joins import DEFAULT_BROADCAST_ROWS, join_bounded
from chartscope.operators.prepare import drop_incomplete
from chartscope.sources.files import small_reads
from chartscope.sources.schemas import STYLE_FEATURES
from chartscope.sources.workspace import fresh_dir

# Tracks that one task of a k-means round handles.
TRACKS_PER_TASK = 100_000


def one_row_per_track(cohort: DataFrame, features: list[str] = STYLE_FEATURES) -> DataFrame:
    """Exactly one whole cohort row per track id, after dropping rows missing a feature.

    The kept row is the smallest by (date, region, streams, then every other column),
    chosen with a min over a struct: an aggregate that combines partially, so a
    track with a huge number of rows never lands in one task whole.
    """
    rows = drop_incomplete(cohort, features)
    cols = [c for c in rows.columns if c != "track_id"]
    lead = [c for c in ("date", "region", "streams") if c in cols]
    order = lead + [c for c in cols if c not in lead]
    picked = rows.groupBy("track_id").agg(F.min(F.struct(*order)).alias("_row"))
    out = picked.select("track_id", *[F.col(f"_row.{c}").alias(c) for c in order])
    return out.select(*[c for c in rows.columns])


def scaled_style_features(tracks: DataFrame, features: list[str] = STYLE_FEATURES) -> DataFrame:
    """Per track: the features and each divided by its sample deviation over all tracks.

    The deviations are one aggregate row (one number per feature); a zero or undefined
    deviation scales to 0, as MLlib's scaler does.
    """
    stats = tracks.agg(*[F.stddev_samp(c).alias(c) for c in features]).first()
    scaled = {}
    for c in features:
        sd = stats[c]
        scaled[f"scaled_{c}"] = (
            F.col(c) / F.lit(sd) if sd is not None and sd != 0 else F.lit(0.0)
        )
    return tracks.select("track_id", *features).withColumns(scaled)


@dataclass
class StyleClusters:
    """A fitted style model, the kept rows it was fitted on, and their labels."""

    model: PipelineModel
    tracks: DataFrame
    assigned: DataFrame
    renumber: dict[int, int]
    features: list[str]

    def labels(self) -> DataFrame:
        """track_id and cluster number of every kept track."""
        return self.assigned.select("track_id", "cluster")

    def centres(self) -> DataFrame:
        """One row per centre: cluster and its coordinates in scaled units."""
        spark = self.tracks.sparkSession
        kmeans = self.model.stages[-1]
        rows = []
        for old, centre in enumerate(kmeans.clusterCenters()):
            rows.append((self.renumber[old], *[float(v) for v in centre]))
        schema = "cluster int, " + ", ".join(f"centre_{c} double" for c in self.features)
        return spark.createDataFrame(rows, schema).orderBy("cluster")


def stored_tracks(cohort: DataFrame, features: list[str] = STYLE_FEATURES, partitions: int | None = None) -> tuple[DataFrame, int]:
    """The kept row of each track with the columns that clustering needs, read from storage, and their number."""
    spark = cohort.sparkSession
    path = fresh_dir(spark, "style-tracks")
    with small_reads(spark):  # each task sorts its part of the cohort by track
        one_row_per_track(cohort, features).select("track_id", "region", "streams", *features).write.parquet(path)
    tracks = spark.read.parquet(path)
    rows = tracks.count()
    return tracks.repartition(partitions or 1 + rows // TRACKS_PER_TASK, "track_id").sortWithinPartitions("track_id"), rows


def fit_style_clusters(
    cohort: DataFrame,
    k: int = 4,
    seed: int = 42,
    max_iter: int = 20,
    tol: float = 1e-4,
    features: list[str] = STYLE_FEATURES,
    partitions: int | None = None,
) -> StyleClusters:
    """Fit k-means on one row per cohort track, features scaled by their sample deviation.

    Raises ValueError when there are fewer than k tracks.
    """
    tracks, n = stored_tracks(cohort, features, partitions)
    if n < k:
        raise ValueError(f"style clustering needs at least {k} tracks, the cohort has {n}")
    return fit_stored_tracks(tracks, k, seed, max_iter, tol, features)


def fit_stored_tracks(
    tracks: DataFrame, k: int = 4, seed: int = 42, max_iter: int = 20, tol: float = 1e-4, features: list[str] = STYLE_FEATURES,
) -> StyleClusters:
    """Fit k-means on ``tracks`` as ``stored_tracks`` gives them; there must be k or more."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="_raw", handleInvalid="error"),
        StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=False, withStd=True),
        KMeans(
            k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="_scaled",
            predictionCol="_cluster", distanceMeasure="euclidean",
        ),
    ])
    model = pipeline.fit(tracks)
    raw = model.transform(tracks)
    firsts = raw.groupBy("_cluster").agg(F.min("track_id").alias("first")).collect()
    order = sorted(firsts, key=lambda r: r["first"])
    renumber = {int(r["_cluster"]): i for i, r in enumerate(order)}
    for empty in range(len(model.stages[-1].clusterCenters())):
        renumber.setdefault(empty, len(renumber))
    mapping = F.create_map(*[F.lit(x) for kv in renumber.items() for x in kv])
    assigned = raw.withColumn("cluster", mapping[F.col("_cluster")].cast("int")).drop(
        "_raw", "_scaled", "_cluster"
    )
    return StyleClusters(model, tracks, assigned, renumber, list(features))


def scaled_vectors(clusters: StyleClusters) -> DataFrame:
    """The scaled feature vector of every kept track, as plain double columns."""
    scaled = clusters.model.stages[1].transform(clusters.model.stages[0].transform(clusters.tracks))
    arr = vector_to_array("_scaled")
    return scaled.select(
        "track_id", *[arr[i].alias(f"scaled_{c}") for i, c in enumerate(clusters.features)]
    )


def cluster_summary(assigned: DataFrame) -> DataFrame:
    """Per cluster: mean unscaled danceability, energy, tempo, valence and track count."""
    return (
        assigned.groupBy("cluster")
        .agg(
            F.avg("danceability").alias("avg_danceability"),
            F.avg("energy").alias("avg_energy"),
            F.avg("tempo").alias("avg_tempo"),
            F.avg("valence").alias("avg_valence"),
            F.count("track_id").alias("track_count"),
        )
        .orderBy("cluster")
    )


def cluster_region_streams(assigned: DataFrame) -> DataFrame:
    """Stream totals per (cluster, region) over the kept row of each track."""
    return (
        assigned.groupBy("cluster", "region")
        .agg(F.sum("streams").alias("total_streams"))
        .orderBy("cluster", F.desc_nulls_last("total_streams"), F.asc_nulls_last("region"))
    )


def cluster_region_streams_all_rows(
    labels: DataFrame, cohort: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Stream totals per (cluster, region) over every cohort row of each labelled track.

    The labels hold one row per track, so they join to the cohort as a checked
    broadcast; the aggregate then combines map-side per (cluster, region).
    """
    rows = join_bounded(cohort.select("track_id", "region", "streams"), labels, "track_id",
                        "inner", max_broadcast_rows)
    return (
        rows.groupBy("cluster", "region")
        .agg(F.sum("streams").alias("total_streams"))
        .orderBy("cluster", F.desc_nulls_last("total_streams"), F.asc_nulls_last("region"))
    )



def label_agreement(labels_a: DataFrame, labels_b: DataFrame) -> DataFrame:
    """Adjusted Rand index of two labelings of the same tracks, and the tracks compared.

    Computed from the k x k contingency table of the two labelings (pair counts follow
    from cell, row and column totals), so no pairs of tracks are ever formed.  1 means
    the same partition up to renumbering; about 0 means chance agreement.
    """
    a = labels_a.select("track_id", F.col("cluster").alias("a"))
    b = labels_b.select("track_id", F.col("cluster").alias("b"))
    cells = a.join(b, "track_id").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))

    def pairs(c):
        return c * (c - 1) / 2

    tagged = (
        cells.select(F.lit("cell").alias("part"), pairs(F.col("n")).alias("p"), F.col("n"))
        .unionByName(cells.groupBy("a").agg(F.sum("n").alias("n"))
                     .select(F.lit("a").alias("part"), pairs(F.col("n")).alias("p"), F.lit(0).cast("bigint").alias("n")))
        .unionByName(cells.groupBy("b").agg(F.sum("n").alias("n"))
                     .select(F.lit("b").alias("part"), pairs(F.col("n")).alias("p"), F.lit(0).cast("bigint").alias("n")))
    )
    sums = tagged.agg(
        F.sum(F.when(F.col("part") == "cell", F.col("p"))).alias("cells"),
        F.sum(F.when(F.col("part") == "a", F.col("p"))).alias("rows"),
        F.sum(F.when(F.col("part") == "b", F.col("p"))).alias("cols"),
        F.sum("n").alias("tracks"),
    )
    expected = F.try_divide(F.col("rows") * F.col("cols"), pairs(F.col("tracks")))
    index = F.try_divide(
        F.col("cells") - expected, (F.col("rows") + F.col("cols")) / 2 - expected
    )
    return sums.select(F.coalesce(F.col("tracks"), F.lit(0)).cast("bigint").alias("tracks"),
                       index.alias("adjusted_rand"))
