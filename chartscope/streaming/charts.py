"""Structured Streaming jobs over chart rows as they arrive.

Chart exports land as files in a source directory; each job reads them as a stream
with the declared text schema and keeps an output up to date.  Progress (which files
were consumed) and state live in the checkpoint location, so a stopped job resumes
where it stopped.  Exactly-once output comes from two mechanisms:

* the file sink's commit log (month split): a batch's files become visible only
  when the batch commits, and a replayed batch rewrites the same batch;
* idempotent foreachBatch writes (counts, longevity state, cohort): every batch
  writes its own ``batch=<id>`` partition with dynamic overwrite and reads earlier
  state only from partitions with a smaller id, so a replay after a crash produces
  the same files again.

Late rows need no watermark: no result is ever finalised by event time.  Counts
and spans are running aggregates kept in the state store, whose size is bounded by
the number of months or of (track, title, region) groups, not by the number of rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chartscope.functions.columns import region_matches
from chartscope.operators.cohort import complete_features, typed_year_rows
from chartscope.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_side, join_bounded
from chartscope.operators.metrics import longevity_from_spans
from chartscope.operators.prepare import with_month
from chartscope.sources.files import folders_side_by_side
from chartscope.sources.month_store import arrived_dir
from chartscope.sources.months import MONTH_SCHEMA, month_rows
from chartscope.sources.schemas import CHART_COLUMNS, CHART_SCHEMA, COHORT_CHART_COLUMNS, COHORT_COLUMNS

BATCH = "batch"


def read_chart_stream(
    spark: SparkSession, source_dir: str, fmt: str = "parquet", files_per_batch: int = 1
) -> DataFrame:
    """Chart rows arriving as files in ``source_dir``, oldest files first."""
    reader = (
        spark.readStream.schema(CHART_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
    )
    if fmt == "parquet":
        return reader.parquet(source_dir)
    from chartscope.sources.tables import CSV_READ_OPTIONS

    return reader.options(**CSV_READ_OPTIONS).option("header", "true").csv(source_dir)


def _run(writer, available_now: bool, timeout_s: float | None) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        finished = query.awaitTermination(timeout_s)
        if query.exception() is not None:
            raise query.exception()
        if timeout_s is not None and not finished:
            query.stop()
            raise TimeoutError(f"rows were left unread after {timeout_s} s; start again to go on")
    return query


def _write_batch(df: DataFrame, path: str, batch_id: int, also: tuple[str, ...] = ()) -> None:
    """Replace exactly this batch's partition under ``path``.

    ``also`` names further partition columns below the batch, for pruning on read.
    """
    with folders_side_by_side(df.sparkSession):
        (
            df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH, *also)
            .parquet(path)
        )


def _read_state(
    spark: SparkSession, path: str, schema: T.StructType, before: int | None = None,
    extra: tuple[T.StructField, ...] = (),
):
    """Rows of a batch-partitioned state table, optionally only of batches before ``before``.

    A table without any batch yet reads as empty: reading it as Parquet would take the
    batch column for a data column, and a later batch's files would not match that.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType()), *extra])
    try:
        df = spark.read.schema(full).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], full)
    if not df.inputFiles():
        return spark.createDataFrame([], full)
    return df.where(F.col(BATCH) < before) if before is not None else df


# ---- update logs with periodic snapshots --------------------------------------------

SNAPSHOT = "upto"

# Every this many batches an update log also writes a snapshot of its current state,
# so readers combine one snapshot with the few update batches after it instead of
# every batch since the start.  Older files are kept; nothing is deleted.
SNAPSHOT_EVERY = 50


def _snapshot_dir(log_dir: str) -> str:
    return f"{log_dir.rstrip('/')}_snapshots"


def _newest_snapshot(spark: SparkSession, log_dir: str, schema: T.StructType, before: int | None):
    """The newest snapshot taken before batch ``before``, and the batch it covers."""
    full = T.StructType(list(schema.fields) + [T.StructField(SNAPSHOT, T.LongType())])
    try:
        snaps = spark.read.schema(full).parquet(_snapshot_dir(log_dir))
    except AnalysisException:
        return None, -1
    taken = sorted({
        int(part.split("=", 1)[1])
        for f in snaps.inputFiles()
        for part in f.split("/")
        if part.startswith(f"{SNAPSHOT}=")
    })
    taken = [b for b in taken if before is None or b < before]
    if not taken:
        return None, -1
    upto = taken[-1]
    return snaps.where(F.col(SNAPSHOT) == upto).drop(SNAPSHOT), upto


def current_state(
    spark: SparkSession, log_dir: str, schema: T.StructType, keys: list[str],
    before: int | None = None,
) -> DataFrame:
    """Latest value of every key in an update log: newest snapshot plus later updates."""
    values = [f for f in schema.fieldNames() if f not in keys]
    base, upto = _newest_snapshot(spark, log_dir, schema, before)
    updates = _read_state(spark, log_dir, schema, before=before).where(F.col(BATCH) > upto)
    if base is not None:
        updates = base.withColumn(BATCH, F.lit(upto).cast("bigint")).unionByName(updates)
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def _record_updates(batch: DataFrame, log_dir: str, schema: T.StructType, keys: list[str],
                    batch_id: int) -> None:
    """Write a batch's changed keys; every SNAPSHOT_EVERY batches also a snapshot."""
    spark = batch.sparkSession
    _write_batch(batch.select(*schema.fieldNames()), log_dir, batch_id)
    if (batch_id + 1) % SNAPSHOT_EVERY == 0:
        state = current_state(spark, log_dir, schema, keys, before=batch_id + 1)
        (
            state.withColumn(SNAPSHOT, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(SNAPSHOT)
            .parquet(_snapshot_dir(log_dir))
        )


# ---- month split ------------------------------------------------------------------

def stream_month_split(
    stream: DataFrame, dataset_dir: str, checkpoint_dir: str,
    available_now: bool = True, timeout_s: float | None = None,
) -> StreamingQuery:
    """Append each arriving valid-dated row to its month partition, exactly once."""
    rows = with_month(stream.select(*CHART_COLUMNS))
    writer = (
        rows.writeStream.format("parquet")
        .option("path", dataset_dir)
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("ym")
        .outputMode("append")
    )
    with folders_side_by_side(stream.sparkSession):  # a stream keeps the settings that it starts with
        return _run(writer, available_now, timeout_s)


def read_streamed_months(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The streamed month dataset: only files of committed batches are read."""
    return spark.read.schema(MONTH_SCHEMA).parquet(dataset_dir)


def stream_shared_months(
    stream: DataFrame, dataset_dir: str, checkpoint_dir: str,
    available_now: bool = True, timeout_s: float | None = None,
) -> StreamingQuery:
    """Append each arriving valid-dated row to a month dataset whose months may also be delivered whole.

    A batch that is repeated after a crash replaces its own rows.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(month_rows(batch), arrived_dir(dataset_dir), batch_id, also=("ym",))

    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(sink)
    return _run(writer, available_now, timeout_s)


# ---- running counts per month -----------------------------------------------------

MONTH_COUNT_SCHEMA = T.StructType(
    [T.StructField("ym", T.StringType()), T.StructField("row_count", T.LongType())]
)


def stream_rows_per_month(
    stream: DataFrame, counts_dir: str, checkpoint_dir: str,
    available_now: bool = True, timeout_s: float | None = None,
) -> StreamingQuery:
    """Keep running valid-dated row counts per month; every batch records changed months."""
    counts = with_month(stream.select("date")).groupBy("ym").agg(F.count(F.lit(1)).alias("row_count"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        _record_updates(batch, counts_dir, MONTH_COUNT_SCHEMA, ["ym"], batch_id)

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(sink)
    )
    return _run(writer, available_now, timeout_s)


def latest_month_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """Current count of every month: its value from the latest batch that changed it."""
    return current_state(spark, counts_dir, MONTH_COUNT_SCHEMA, ["ym"]).orderBy("ym")


# ---- running chart spans and region longevity --------------------------------------

SPAN_SCHEMA = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("first_day", T.DateType()),
    T.StructField("last_day", T.DateType()),
    T.StructField("rows", T.LongType()),
])
SPAN_KEYS = ["track_id", "title", "region"]


def stream_chart_spans(
    stream: DataFrame, spans_dir: str, checkpoint_dir: str, year: int = 2021,
    available_now: bool = True, timeout_s: float | None = None,
) -> StreamingQuery:
    """Keep first day, last day and row count of every (track, title, region) of the year.

    A streaming aggregation without watermark: late rows update their group however
    late they come.  Changed groups are recorded per batch.
    """
    spans = (
        typed_year_rows(stream, year)
        .groupBy("track_id", "title", "region")
        .agg(
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
            F.count(F.lit(1)).alias("rows"),
        )
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        _record_updates(batch, spans_dir, SPAN_SCHEMA, SPAN_KEYS, batch_id)

    writer = (
        spans.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(sink)
    )
    return _run(writer, available_now, timeout_s)


def longevity_from_chart_spans(
    spark: SparkSession, spans_dir: str, features: DataFrame, needle: str = "korea"
) -> DataFrame:
    """Region longevity of the frame cohort, from the current span of every group.

    A track is in the cohort when one of its groups lies in a matching region; each
    of its chart rows appears once per complete feature row, which multiplies its
    row counts but not its spans.
    """
    keys = SPAN_KEYS
    current = current_state(spark, spans_dir, SPAN_SCHEMA, keys)
    seeds = current.where(region_matches(needle)).select("track_id").distinct()
    multiplicity = complete_features(features).groupBy("track_id").agg(
        F.count(F.lit(1)).alias("copies")
    )
    in_cohort = join_bounded(current, seeds, "track_id", "left_semi")
    groups = (
        join_bounded(in_cohort, multiplicity, "track_id", "inner")
        .select(
            *keys,
            F.datediff("last_day", "first_day").alias("chart_days"),
            (F.col("rows") * F.col("copies")).alias("chart_entries"),
        )
        .where(F.col("chart_entries") > 1)
    )
    return longevity_from_spans(groups)


# ---- incrementally maintained frame cohort ----------------------------------------

_ROW_FIELDS = {
    "track_id": T.StringType(), "date": T.DateType(), "streams": T.LongType(),
}
PENDING_SCHEMA = T.StructType(
    [T.StructField(c, _ROW_FIELDS.get(c, T.StringType())) for c in COHORT_CHART_COLUMNS]
)
SEED_SCHEMA = T.StructType([T.StructField("track_id", T.StringType())])

# Rows waiting for their track to become a seed are stored by hash bucket of the track
# id, so a batch that brings new seeds reads only the buckets those seeds fall in.
PENDING_BUCKETS = 64
BUCKET = "bucket"


def _bucket(col: str = "track_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(PENDING_BUCKETS)).cast("int")


def stream_frame_cohort(
    stream: DataFrame,
    features: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    year: int = 2021,
    needle: str = "korea",
    available_now: bool = True,
    timeout_s: float | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> StreamingQuery:
    """Maintain the frame cohort while chart rows arrive.

    Per batch: seeds first seen in the batch are recorded; the batch's year rows of
    seed tracks (earlier or new) are emitted; rows kept from earlier batches whose
    track only now became a seed are emitted too; the batch's rows of tracks that are
    not seeds yet (and have complete features, so they could ever join) are kept.
    Every emitted row is joined to the complete feature rows of its track.

    Kept rows are read back only from the hash buckets of the batch's new seeds (a
    bounded list of at most PENDING_BUCKETS numbers), and not at all when the batch
    brings no new seed.
    """
    spark = stream.sparkSession
    feats = complete_features(features)
    feature_ids = feats.select("track_id").distinct()
    feats_side = bounded_side(feats, max_broadcast_rows)
    ids_side = bounded_side(feature_ids, max_broadcast_rows)
    out_dir, pending_dir, seeds_dir = (
        f"{state_dir}/cohort", f"{state_dir}/pending", f"{state_dir}/seeds",
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("track_id").isNotNull()).persist()
        try:
            prior = _read_state(spark, seeds_dir, SEED_SCHEMA, before=batch_id).select("track_id")
            fresh = (
                rows.where(region_matches(needle)).select("track_id").distinct()
                .join(prior, "track_id", "left_anti")
            )
            fresh = fresh.withColumn(BUCKET, _bucket()).persist()
            buckets = [r[0] for r in fresh.select(BUCKET).distinct().collect()]
            fresh_ids = fresh.select("track_id")
            seeds_now = prior.unionByName(fresh_ids)
            emitted = rows.join(seeds_now, "track_id", "left_semi")
            if buckets:
                kept = (
                    _read_state(spark, pending_dir, PENDING_SCHEMA, before=batch_id,
                                extra=(T.StructField(BUCKET, T.IntegerType()),))
                    .where(F.col(BUCKET).isin(buckets))
                    .drop(BATCH, BUCKET)
                )
                emitted = emitted.unionByName(kept.join(fresh_ids, "track_id", "left_semi"))
            cohort = emitted.join(feats_side, "track_id", "inner").select(*COHORT_COLUMNS)
            waiting = (
                rows.join(seeds_now, "track_id", "left_anti")
                .join(ids_side, "track_id", "left_semi")
                .withColumn(BUCKET, _bucket())
            )
            _write_batch(fresh_ids, seeds_dir, batch_id)
            _write_batch(waiting, pending_dir, batch_id, also=(BUCKET,))
            _write_batch(cohort, out_dir, batch_id)
            fresh.unpersist()
        finally:
            rows.unpersist()

    typed = typed_year_rows(stream, year)
    writer = typed.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(sink)
    return _run(writer, available_now, timeout_s)


def read_streamed_cohort(spark: SparkSession, state_dir: str) -> DataFrame:
    """The cohort maintained by stream_frame_cohort, all committed batches."""
    from chartscope.sources.schemas import AUDIO_FEATURES

    fields = []
    for c in COHORT_COLUMNS:
        if c in AUDIO_FEATURES:
            fields.append(T.StructField(c, T.DoubleType()))
        else:
            fields.append(T.StructField(c, _ROW_FIELDS.get(c, T.StringType())))
    return _read_state(spark, f"{state_dir}/cohort", T.StructType(fields)).drop(BATCH)
