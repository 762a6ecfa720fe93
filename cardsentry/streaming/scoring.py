"""The streaming scoring job and the queries that feed on its output.

The scoring query reads the raw topic from its earliest offset.  Each micro-batch is
one run of :mod:`cardsentry.operators.arrivals`: it takes up the card state of the one
before, and writes one scored row per accepted message to the scored topic folder.
State and offsets live in the checkpoint, so a restart neither loses nor repeats rows.  Downstream queries read that folder as a stream of their own:
the JSON publication of every scored row, the alert side feed and the
windowed anomaly counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardsentry.config import RuleConfig
from cardsentry.operators.arrivals import score_new_messages
from cardsentry.operators.decode import decode_transactions
from cardsentry.operators.encode import scored_json
from cardsentry.operators.layers import drop_unused
from cardsentry.session import make_folder

SCORED_SINK_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("producer_ts_ms", T.LongType()),
        T.StructField("proc_ts_ms", T.LongType()),
        T.StructField("card_id", T.StringType()),
        T.StructField("card_key", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("transaction_value", T.DoubleType()),
        T.StructField("spending_limit", T.DoubleType()),
        T.StructField("ground_truth_anomaly", T.StringType()),
        T.StructField("clock_ms", T.LongType()),
        T.StructField("high_value", T.BooleanType()),
        T.StructField("frequent", T.BooleanType()),
        T.StructField("location_change", T.BooleanType()),
        T.StructField("distance_km", T.DoubleType()),
        T.StructField("anomaly", T.BooleanType()),
        T.StructField("anomaly_type", T.StringType()),
        T.StructField("detected_types", T.StringType()),
    ]
)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_scoring(
    raw: DataFrame,
    sink_path: str,
    checkpoint: str,
    cfg: RuleConfig,
    now_ms: int,
    clock: str = "arrival",
    available_now: bool = True,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Start the scoring query; scored rows land in ``sink_path`` as Parquet, a folder per micro-batch."""
    return start_runs(raw, lambda new: decode_transactions(new, now_ms), sink_path, checkpoint, cfg, clock, available_now, interval)


def start_runs(
    messages: DataFrame,
    to_events: Callable[[DataFrame], DataFrame],
    sink_path: str,
    checkpoint: str,
    cfg: RuleConfig,
    clock: str,
    available_now: bool = True,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Score every micro-batch from the state that the one before it saved.

    State lies beside the query's checkpoint.  Each micro-batch adds a folder with the cards and
    offsets that it changed; folders that this run made and no longer needs are removed.
    """
    make_folder(messages.sparkSession, sink_path)
    home, name = f"{checkpoint}/cards", hashlib.blake2b(checkpoint.encode(), digest_size=8).hexdigest()
    made = []

    def run(batch: DataFrame, batch_id: int) -> None:
        before = f"{home}/{batch_id - 1}" if batch_id else None
        score_new_messages(batch, to_events, before, f"{home}/{batch_id}", f"{sink_path}/{name}-{batch_id}", cfg, clock)
        made.append(f"{home}/{batch_id}")
        drop_unused(batch.sparkSession, made, made[-1])

    writer = messages.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_scored_sink(spark: SparkSession, sink_path: str, streaming: bool = False) -> DataFrame:
    reader = spark.readStream if streaming else spark.read
    return reader.schema(SCORED_SINK_SCHEMA).option("recursiveFileLookup", "true").parquet(sink_path)


def start_publish(
    spark: SparkSession,
    scored_path: str,
    topic_path: str | None,
    checkpoint: str,
    available_now: bool = True,
    sink_format: str = "parquet",
    sink_options: dict | None = None,
) -> StreamingQuery:
    """Publish every scored row as one unkeyed JSON message.

    ``sink_format="kafka"`` sends them to the topic named in ``sink_options``
    (``topic`` and ``kafka.bootstrap.servers``), with ``topic_path`` None.
    """
    messages = scored_json(read_scored_sink(spark, scored_path, streaming=True))
    if sink_format == "kafka":
        messages = messages.select(F.col("msg_value").alias("value"))
    writer = messages.writeStream.format(sink_format).options(**(sink_options or {})).outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, "10 seconds").start(topic_path)


def alerts(scored: DataFrame) -> DataFrame:
    """Side feed: flagged rows only, with the card and the fired rules."""
    return scored.where(F.col("anomaly")).select("msg_offset", "card_id", "detected_types")


def start_alerts(spark: SparkSession, scored_path: str, alert_path: str, checkpoint: str, available_now: bool = True, sink_format: str = "parquet", interval: str = "10 seconds") -> StreamingQuery:
    """Emit alerts continuously to their own sink (``console`` works too)."""
    feed = alerts(read_scored_sink(spark, scored_path, streaming=True))
    writer = feed.writeStream.format(sink_format).outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start(alert_path)


def start_anomaly_counts(
    spark: SparkSession,
    scored_path: str,
    out_path: str,
    checkpoint: str,
    bucket_ms: int = 60_000,
    delay_ms: int = 600_000,
    available_now: bool = True,
) -> StreamingQuery:
    """Windowed flag counts, each window emitted once after the watermark passes its end."""
    scored = read_scored_sink(spark, scored_path, streaming=True).withWatermark("msg_ts", f"{int(delay_ms)} milliseconds")
    flagged = scored.where(F.col("detected_types") != "").select(
        "msg_ts", F.explode(F.split("detected_types", ",")).alias("anomaly_type")
    )
    counts = flagged.groupBy(F.window("msg_ts", f"{int(bucket_ms)} milliseconds"), "anomaly_type").agg(
        F.count(F.lit(1)).cast("long").alias("n")
    )
    out = counts.select(F.col("window.start").alias("window_start"), "anomaly_type", "n")
    writer = out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, "10 seconds").start(out_path)


def close_open_windows(emitted: DataFrame, scored: DataFrame, bucket_ms: int = 60_000) -> DataFrame:
    """Final counts once input has ended: the emitted windows plus those still open.

    Windows whose end the watermark has not yet passed are still held in the
    query's state; at the end of the input they are closed by counting the
    scored rows that fall in them.
    """
    from cardsentry.operators.evaluate import anomaly_counts

    done = emitted.select("window_start").distinct()
    still_open = anomaly_counts(scored, bucket_ms).join(done, "window_start", "left_anti")
    return emitted.unionByName(still_open)
