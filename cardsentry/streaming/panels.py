"""Live dashboard panels fed by metric samples as they arrive.

After each micro-batch the counter rates of all evaluation times that the watermark has
passed are computed and written, each once.  Beside the query's checkpoint stay only the
samples that a later evaluation time can still use, at most one range and the delay that
late samples are allowed, however long the stream runs.  When input ends, the times
still open are closed from those same samples.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsentry.operators import series as M
from cardsentry.session import is_written, make_folder
from cardsentry.sources.tables import stream_table

RATES = "eval_ts_ms bigint, series string, rate double"
SAMPLES = "series string, ts_ms bigint, sample_value double"
# One line per micro-batch: the newest sample time, the last closed evaluation time, and where open samples are.
PROGRESS = "batch_id bigint, newest bigint, closed bigint, folder string"
NEVER = -(2**62)


def _progress(spark: SparkSession, checkpoint: str, before: int | None = None) -> Row | None:
    """The latest line, or that of the batch preceding ``before``."""
    make_folder(spark, f"{checkpoint}/rates")
    lines = spark.read.schema(PROGRESS).parquet(f"{checkpoint}/rates")
    return (lines if before is None else lines.where(F.col("batch_id") < before)).orderBy(F.desc("batch_id")).first()


def start_counter_rate(
    spark: SparkSession,
    source: str,
    out_path: str,
    checkpoint: str,
    metric: str = M.DOC_OPS,
    matchers: Mapping[str, str] | None = None,
    range_ms: int = M.RANGE_MS,
    step_ms: int = M.STEP_MS,
    delay_ms: int = 60_000,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write the rates of each evaluation time once the watermark has passed it."""
    make_folder(spark, out_path)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark, last = batch.sparkSession, _progress(batch.sparkSession, checkpoint, batch_id)
        times = [t for t in (last and last["newest"], batch.agg(F.max("ts_ms")).first()[0]) if t is not None]
        if not times:
            return
        newest, closed = max(times), last["closed"] if last else NEVER
        until = max((newest - delay_ms) // step_ms * step_ms, closed)
        samples = M.pick_series(batch, metric, matchers).where(~F.isnan("sample_value"))
        if last:
            samples = samples.unionByName(spark.read.schema(SAMPLES).parquet(last["folder"]))
        here = f"{checkpoint}/samples/{batch_id}-{uuid.uuid4().hex}"
        samples.where(F.col("ts_ms") > closed + step_ms - range_ms).distinct().write.parquet(f"{here}/all")
        samples = spark.read.schema(SAMPLES).parquet(f"{here}/all")
        if until > closed and not is_written(spark, f"{out_path}/{batch_id}"):
            M.counter_rate_of(samples, (closed + step_ms, until), range_ms, step_ms).write.mode("overwrite").parquet(f"{out_path}/{batch_id}")
        samples.where(F.col("ts_ms") > until + step_ms - range_ms).write.parquet(f"{here}/open")
        line = spark.createDataFrame([(batch_id, newest, until, f"{here}/open")], PROGRESS)
        line.coalesce(1).write.mode("append").parquet(f"{checkpoint}/rates")

    writer = stream_table(spark, source, "metric_samples", max_files_per_trigger).writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_rates(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(RATES).option("recursiveFileLookup", "true").parquet(out_path)


def close_open_rates(spark: SparkSession, out_path: str, checkpoint: str, range_ms: int = M.RANGE_MS, step_ms: int = M.STEP_MS) -> DataFrame:
    """All rates once input has ended: those written, and those of the times still open."""
    written, last = read_rates(spark, out_path), _progress(spark, checkpoint)
    if last is None:
        return written
    samples, end = spark.read.schema(SAMPLES).parquet(last["folder"]), last["newest"] // step_ms * step_ms
    if end <= last["closed"]:
        return written
    return written.unionByName(M.counter_rate_of(samples, (last["closed"] + step_ms, end), range_ms, step_ms))
