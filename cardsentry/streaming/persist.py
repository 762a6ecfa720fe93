"""The persistence job: the scored topic upserted into the result table.

Each micro-batch of decoded, id-bearing scored messages is written as its own
change-log folder, keyed by checkpoint and batch id, before the batch's offsets
are committed; a run with a new checkpoint adds to the log.  A replayed batch
rewrites the same folder.  The current table is the stored rows merged with the log by
transaction id (the latest message wins, the first write keeps the ingest time), so
replaying any part of the topic leaves the table unchanged.

Table and log are split into buckets by a hash of the transaction id.  Storing the table
rewrites only the buckets that new messages touch.  Its manifest names the folder of each
bucket's latest state and the log folders that went into it; one small file is added to it
per refresh, which makes all its buckets current at once.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardsentry.config import MUTABLE_FIELDS
from cardsentry.operators.scored import storable
from cardsentry.operators.upsert import merge
from cardsentry.schemas import RESULT_STORE
from cardsentry.session import is_written, make_folder

_TYPES = {f.name: f.dataType for f in RESULT_STORE.fields}
LOG_SCHEMA = T.StructType(
    [T.StructField("transaction_id", T.StringType()), T.StructField("msg_ts", T.TimestampType()), T.StructField("msg_offset", T.LongType())]
    + [T.StructField(c, _TYPES[c]) for c in MUTABLE_FIELDS]
    + [
        T.StructField("anomaly_type", T.StringType()),
        T.StructField("detected_types", T.StringType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)
MANIFEST = "version int, bucket int, folder string, batches array<string>"


def bucket_of(buckets: int) -> Column:
    return F.pmod(F.xxhash64("transaction_id"), F.lit(buckets)).cast("int")


def _write_buckets(rows: DataFrame, buckets: int, path: str, mode: str = "errorifexists") -> None:
    """One file per bucket."""
    rows.withColumn("bucket", bucket_of(buckets)).repartition("bucket").write.mode(mode).partitionBy("bucket").parquet(path)


def start_persist(raw: DataFrame, log_path: str, checkpoint: str, available_now: bool = True, interval: str = "100 milliseconds", buckets: int = 16) -> StreamingQuery:
    rows = storable(raw).select("transaction_id", "msg_ts", "msg_offset", *MUTABLE_FIELDS, "anomaly_type", "detected_types")

    run = hashlib.blake2b(checkpoint.encode(), digest_size=8).hexdigest()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _write_buckets(batch.withColumn("ingest_ts", F.current_timestamp()), buckets, f"{log_path}/batch_id={run}-{batch_id}", "overwrite")

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(log_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # no batch was written yet
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def current_table(spark: SparkSession, stored: DataFrame, log_path: str, keep_payload: bool = False) -> DataFrame:
    """The result table: ``stored`` merged with every logged batch."""
    return merge(stored, read_log(spark, log_path), keep_payload=keep_payload, ingest_col="ingest_ts")


def read_stored(spark: SparkSession, table_path: str) -> DataFrame:
    """The table as its last refresh left it."""
    latest = _manifest(spark, table_path).groupBy("bucket").agg(F.max_by("folder", "version").alias("folder"))
    folders = [f"{r['folder']}/bucket={r['bucket']}" for r in latest.collect()]
    return spark.read.schema(RESULT_STORE).parquet(*folders) if folders else spark.createDataFrame([], RESULT_STORE)


def _manifest(spark: SparkSession, table_path: str) -> DataFrame:
    make_folder(spark, f"{table_path}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{table_path}/manifest")


def refresh_table(spark: SparkSession, stored: DataFrame, log_path: str, table_path: str, keep_payload: bool = False, buckets: int = 16) -> DataFrame:
    """Bring the table at ``table_path`` up to date with the log, and read it.

    ``stored`` is the table before the first message; its rows are put into buckets once.
    Earlier states of a bucket are left in place for readers that still use them.
    """
    base = f"{table_path}/base"
    if not is_written(spark, base):
        _write_buckets(stored, buckets, base, "overwrite")
    manifest, log = _manifest(spark, table_path), read_log(spark, log_path)
    used = manifest.select(F.explode("batches").alias("batch_id")).distinct()
    new = log.select("batch_id", "bucket").distinct().join(used, "batch_id", "left_anti").collect()
    version = manifest.agg(F.max("version")).first()[0]
    touched = sorted({r["bucket"] for r in new}) if version is not None else list(range(buckets))
    if touched:
        here, some = f"{table_path}/data/{uuid.uuid4().hex}", F.col("bucket").isin(touched)
        before = spark.read.schema(T.StructType([*RESULT_STORE.fields, LOG_SCHEMA["bucket"]])).parquet(base)
        merged = merge(before.where(some), log.where(some), keep_payload=keep_payload, ingest_col="ingest_ts")
        _write_buckets(merged, buckets, here)
        full = {r["bucket"] for r in spark.read.schema("bucket int").parquet(here).distinct().collect()}
        batches = sorted({r["batch_id"] for r in new})
        lines = [((version or 0) + 1, b, here, batches if b == min(full) else []) for b in sorted(full)]
        if lines:
            spark.createDataFrame(lines, MANIFEST).coalesce(1).write.mode("append").parquet(f"{table_path}/manifest")
    return read_stored(spark, table_path)
