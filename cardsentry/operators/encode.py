"""Writing rows as JSON messages for a topic or a folder.

Nulls are written as JSON null (``ignoreNullFields`` off) and text is kept as
Unicode.  Messages keyed by card are clustered by key and ordered by time
within each partition, which keeps a card's events in one topic partition in
their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false"}


def location_struct() -> Column:
    """``{latitude, longitude}``, or null when both coordinates are null."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return F.when(lat.isNull() & lon.isNull(), F.lit(None)).otherwise(F.struct(lat.alias("latitude"), lon.alias("longitude")))


def scored_json(scored: DataFrame) -> DataFrame:
    """One JSON object per scored row, with ``detected_types`` as an array."""
    types = F.when(F.col("detected_types") == "", F.array().cast("array<string>")).otherwise(F.split("detected_types", ","))
    payload = F.struct(
        "transaction_id",
        "producer_ts_ms",
        "proc_ts_ms",
        "card_id",
        "user_id",
        location_struct().alias("location"),
        "transaction_value",
        "spending_limit",
        "ground_truth_anomaly",
        "anomaly",
        "anomaly_type",
        types.alias("detected_types"),
    )
    return scored.select("msg_offset", F.to_json(payload, JSON_OPTIONS).alias("msg_value"))


def history_json(history: DataFrame) -> DataFrame:
    """Raw-transaction JSON per history row, keyed by card id; the producer time stays for ordering."""
    payload = F.struct(
        "transaction_id",
        "producer_ts_ms",
        "card_id",
        "user_id",
        location_struct().alias("location"),
        "transaction_value",
        "spending_limit",
        "anomaly",
    )
    return history.select("seq", "producer_ts_ms", F.col("card_id").alias("msg_key"), F.to_json(payload, JSON_OPTIONS).alias("msg_value"))


def keyed_layout(messages: DataFrame, partitions: int | None = None, order: tuple = ("producer_ts_ms", "seq")) -> DataFrame:
    """Cluster messages by key (a card's messages in one partition), ordered within it.

    Messages without a key have no order to keep, so they are spread over all partitions.
    """
    by = ["msg_key", F.when(F.col("msg_key").isNull(), F.struct(*order))]
    clustered = messages.repartition(partitions, *by) if partitions else messages.repartition(*by)
    return clustered.sortWithinPartitions(*order)


def write_topic_folder(messages: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Land messages as a topic folder; ``fmt`` may be ``kafka`` with options set by the caller."""
    messages.write.mode("errorifexists").format(fmt).save(path)
