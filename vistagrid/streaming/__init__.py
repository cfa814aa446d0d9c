"""The batch jobs run continuously with Structured Streaming.

Each job reads its input table as a file stream and merges every micro-batch
into stored Parquet tables inside ``foreachBatch``. Progress is kept in a
checkpoint folder, so a stopped job resumes where it left off. A replayed
micro-batch changes nothing: rows are added only when their key is not
stored yet, and merges keep the newest row per key, so restarts neither lose
nor repeat output. Versioned tables change in one step per micro-batch. Each function drains what has arrived (``availableNow``)
and returns the output table as stored; run it again, or pass a
``processingTime`` trigger, to keep the tables current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from vistagrid.operators import segments as S
from vistagrid.operators import files as FF
from vistagrid.session import cut_lineage, work_dir
from vistagrid.sources import frames_store, vector_store
from vistagrid.sources.tables import TABLE_SCHEMAS, table_path
from vistagrid.sources.versions import Change, commit, in_parts, read_version


def read_stream(spark: SparkSession, tables_dir: str, name: str,
                files_per_trigger: int | None = None) -> DataFrame:
    """A table folder (or a single Parquet file) as a file stream with its declared schema."""
    path = table_path(tables_dir, name)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if fs.isDirectory(jpath):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))


def _run(stream: DataFrame, handler, checkpoint: str, trigger: dict | None) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"availableNow": True})).start())
    if "availableNow" in (trigger or {"availableNow": True}):
        query.awaitTermination()


def new_rows(batch: DataFrame, out: str, name: str, key: list[str],
             part_length: int = frames_store.DEFAULT_PART_LENGTH) -> Change:
    """The rows of a batch whose key the stored table ``name`` lacks, as a change that adds them.

    Repeated keys in the batch count once. A replayed batch finds its rows
    already stored and adds nothing.
    """
    rows, part = batch.dropDuplicates(key), None
    stored = read_version(batch.sparkSession, out, name, ", ".join(f"`{n}` {t}" for n, t in [
        *rows.dtypes, *([("geo_part", "string")] if "shard" in rows.columns else [])]))
    if "shard" in rows.columns:
        # Only the partitions this batch touches can hold its keys. There are at
        # most 32 ** part_length geo_part values, so they are listed as a
        # literal filter and the scan reads those partitions only.
        rows, part = frames_store.with_geo_part(rows, part_length), "geo_part"
        stored = stored.filter(in_parts(part, [r[0] for r in rows.select(part).distinct().collect()]))
    return Change(name, rows.join(stored.select(*key), key, "left_anti"), part, add=True)


def _ingest_handler(classify, out: str, key: list[str], reject_key: list[str]):
    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = cut_lineage(classify(batch))
        accepted = classified.filter(F.col("outcome") == "accepted").drop("outcome", "pose_reason")
        rejected = classified.filter(F.col("outcome") != "accepted").select(
            *reject_key, F.col("outcome").alias("reason"), "pose_reason")
        changes = [new_rows(accepted, out, "frames", key), new_rows(rejected, out, "rejected", reject_key)]
        if not all(change.rows.isEmpty() for change in changes):
            commit(batch.sparkSession, out, *changes)
    return handle


def stream_ingest_segment_frames(spark: SparkSession, tables_dir: str,
                                 output_dir: str | None = None, checkpoint_dir: str | None = None,
                                 trigger: dict | None = None,
                                 files_per_trigger: int | None = None) -> DataFrame:
    """Segment ingest over a stream of raw frames; returns the stored frames table."""
    out = output_dir or work_dir(spark, "stream_segment_frames")
    stream = read_stream(spark, tables_dir, "camera_frames", files_per_trigger)
    handler = _ingest_handler(lambda b: S.classify_segment_frames(b), out, ["id"],
                              ["id", "segment", "frame_no"])
    _run(stream, handler, checkpoint_dir or f"{out}/_progress", trigger)
    return frames_store.read_frames(spark, out, S.FRAME_COLUMNS_DDL)


def stream_ingest_frame_files(spark: SparkSession, tables_dir: str,
                              output_dir: str | None = None, checkpoint_dir: str | None = None,
                              trigger: dict | None = None,
                              files_per_trigger: int | None = None) -> DataFrame:
    """File ingest over two streams of listings that may arrive in either order.

    Sidecars and images meet in a stream-stream join on the sidecar path; a
    file waits in the join state until its partner arrives. Sidecars are
    parsed before the join, so the state holds parsed fields, not JSON text.
    """
    out = output_dir or work_dir(spark, "stream_file_frames")
    side = FF.parse_bodies(read_stream(spark, tables_dir, "frame_sidecars", files_per_trigger)
                           .select(F.col("path").alias("json_path"), "body"))
    img = read_stream(spark, tables_dir, "frame_images", files_per_trigger).filter(
        F.col("path").endswith(".jpg")).select(
        F.concat(F.expr("substring(path, 1, length(path) - 4)"), F.lit(".json"))
        .alias("img_json_path"), "length", F.col("content").alias("image"))
    pairs = side.join(img, F.col("json_path") == F.col("img_json_path")).drop("img_json_path")

    def classify(batch: DataFrame) -> DataFrame:
        return FF.classify_joined(batch)

    handler = _ingest_handler(classify, out, ["json_path"], ["json_path", "id"])
    _run(pairs, handler, checkpoint_dir or f"{out}/_progress", trigger)
    return frames_store.read_frames(spark, out, FF.FILE_FRAME_COLUMNS_DDL)


def stream_upsert_frame_vectors(spark: SparkSession, tables_dir: str,
                                output_dir: str | None = None, checkpoint_dir: str | None = None,
                                trigger: dict | None = None,
                                files_per_trigger: int | None = None) -> DataFrame:
    """Merge a stream of extraction results into the current-vector table."""
    out = output_dir or work_dir(spark, "stream_current_vectors")
    stream = read_stream(spark, tables_dir, "frame_vectors", files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        vector_store.merge_into_store(spark, batch, out)

    _run(stream, handle, checkpoint_dir or f"{out}/_progress", trigger)
    return vector_store.read_store(spark, out)


STEPS_DDL = ("run_id string, epoch int, rank int, step int, world_size int, batch_size int, "
             "n_images int, loss double, step_time_sec double, logged_at timestamp")
METRICS_DDL = ("run_id string, epoch int, world_size int, batch_size int, batches bigint, "
               "images bigint, avg_loss double, epoch_time_sec double, throughput double")


# Rows of stored tables lie in this many buckets, by a hash of their key. A
# micro-batch lists the buckets that it touches and reads only those.
BUCKETS = 256


def _bucketed(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int"))


def _buckets(df: DataFrame) -> list[int]:
    return [r[0] for r in df.select("bucket").distinct().collect()]


STEPS_DDL_COLUMNS = [c.split()[0] for c in STEPS_DDL.split(", ")]
METRICS_COLUMNS = [c.split()[0] for c in METRICS_DDL.split(", ")]


ANSWER_DDL = "query_id bigint, shard string, rank int, id string, distance double"


def stream_geo_search(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                      checkpoint_dir: str | None = None, trigger: dict | None = None,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Answer a stream of search requests against the stored per-shard vectors.

    The usable vectors are stored once before the stream starts. Requests
    already answered (a retry, or a replayed micro-batch) are skipped; the
    check reads only the query-id buckets of the batch's own requests.
    """
    from vistagrid.operators import geo_requests
    from vistagrid.plans.search import answer_in_shard
    from vistagrid.plans.vectors import usable_vectors
    out = output_dir or work_dir(spark, "stream_geo_search")
    vectors = frames_store.materialize(usable_vectors(spark, tables_dir), f"{out}/vectors")
    stream = read_stream(spark, tables_dir, "geo_queries", files_per_trigger)
    answers = f"{out}/answers"
    done = f"{out}/requests_seen"

    def handle(batch: DataFrame, batch_id: int) -> None:
        requests = cut_lineage(_bucketed(
            geo_requests.answerable(batch.dropDuplicates(["query_id"])), "query_id"))
        touched = F.col("bucket").isin(_buckets(requests))
        if frames_store.path_exists(spark, done):
            seen = spark.read.schema("query_id bigint, bucket int").parquet(done).filter(touched)
            requests = cut_lineage(requests.join(seen.select("query_id"), "query_id",
                                                 "left_anti"))
        res = _bucketed(answer_in_shard(requests.drop("bucket"), vectors), "query_id")
        if frames_store.path_exists(spark, answers):
            answered = spark.read.schema(ANSWER_DDL + ", bucket int").parquet(answers).filter(
                touched).select("query_id").distinct()
            res = res.join(answered, "query_id", "left_anti")
        res = cut_lineage(res)
        res.write.mode("append").partitionBy("bucket").parquet(answers)
        requests.select("query_id", "bucket").write.mode("append").partitionBy(
            "bucket").parquet(done)

    _run(stream, handle, checkpoint_dir or f"{out}/_progress", trigger)
    if not frames_store.path_exists(spark, answers):
        return spark.createDataFrame([], ANSWER_DDL)
    return spark.read.schema(ANSWER_DDL + ", bucket int").parquet(answers).drop("bucket")
