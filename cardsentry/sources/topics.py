"""The raw and scored transaction topics.

A topic is read from its earliest offset, either from Kafka (``format="kafka"``
with the usual ``kafka.bootstrap.servers`` and ``subscribe`` options) or from
landed files with the topic's fixed schema.  Rows that repeat an offset are
copies of one message and are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.sources.tables import stream_table


def _kafka(spark: SparkSession, options: dict, streaming: bool) -> DataFrame:
    reader = spark.readStream if streaming else spark.read
    df = reader.format("kafka").option("startingOffsets", "earliest").options(**options).load()
    return df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        F.col("timestamp").alias("msg_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def read_txn_messages(
    spark: SparkSession,
    path: str | None = None,
    streaming: bool = False,
    kafka_options: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raw transaction messages as text, unchanged, from the earliest offset."""
    if kafka_options:
        return _kafka(spark, kafka_options, streaming)
    if streaming:
        return stream_table(spark, path, "txn_messages", max_files_per_trigger)
    from cardsentry.schemas import TXN_MESSAGES

    return spark.read.schema(TXN_MESSAGES).parquet(path)


def read_scored_messages(
    spark: SparkSession,
    path: str | None = None,
    streaming: bool = False,
    kafka_options: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Scored-result messages as text, from the earliest offset."""
    if kafka_options:
        return _kafka(spark, kafka_options, streaming).drop("msg_key")
    if streaming:
        return stream_table(spark, path, "scored_messages", max_files_per_trigger)
    from cardsentry.schemas import SCORED_MESSAGES

    return spark.read.schema(SCORED_MESSAGES).parquet(path)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per partition and offset: rows that repeat both are copies of one message.

    On a stream this is exact however late a copy comes; the offsets seen are kept
    in the query's state.
    """
    return messages.dropDuplicates([c for c in ("msg_partition", "msg_offset") if c in messages.columns])
