"""Upserts of scored messages into the result table, keyed by transaction id.

The merge is a union of stored rows and incoming messages followed by one
aggregation per id: the latest incoming message (by broker time, then offset,
so that messages of several partitions compare) sets the ten mutable fields (nulls included), and the stored row keeps its rule details and
first ingest time.  Aggregates combine map-side, so an id that appears very
often does not gather in one task, and merging the same messages twice gives
the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.config import MUTABLE_FIELDS
from cardsentry.operators.sequence import position, previous_in_group, running_sum
from cardsentry.schemas import RESULT_COLUMNS

TEN = list(MUTABLE_FIELDS)


def _now(now_ms: int):
    return F.timestamp_millis(F.lit(int(now_ms)))


def merge(current: DataFrame, incoming: DataFrame, keep_payload: bool = False, ingest_col: str | None = None, now_ms: int | None = None) -> DataFrame:
    """Resolve stored rows plus incoming writes to one current row per id.

    ``incoming`` holds ``transaction_id, msg_ts, msg_offset``, the ten fields,
    ``anomaly_type`` and ``detected_types``, and the write time either in
    ``ingest_col`` or as ``now_ms`` for all of them.  A new id takes its rule
    details from its first write when ``keep_payload`` is set, else null.
    """
    write_ts = F.col(ingest_col) if ingest_col else _now(now_ms)
    inc = incoming.select(
        "transaction_id",
        F.lit(1).alias("_src"),
        F.struct("msg_ts", F.col("msg_offset").cast("long").alias("msg_offset")).alias("_ord"),
        *TEN,
        "anomaly_type",
        "detected_types",
        write_ts.alias("ingest_ts"),
    )
    cur = current.select(
        "transaction_id",
        F.lit(0).alias("_src"),
        F.lit(None).cast("struct<msg_ts: timestamp, msg_offset: bigint>").alias("_ord"),
        *TEN,
        "anomaly_type",
        "detected_types",
        "ingest_ts",
    )
    rank = F.struct(F.col("_src"), F.col("_ord"))
    is_stored = F.col("_src") == 0
    agg = cur.unionByName(inc).groupBy("transaction_id").agg(
        F.max_by(F.struct(*TEN), rank).alias("_last"),
        F.max(F.when(is_stored, F.struct("anomaly_type", "detected_types", "ingest_ts"))).alias("_stored"),
        F.min_by(F.struct("anomaly_type", "detected_types"), F.when(~is_stored, F.col("_ord"))).alias("_first"),
        F.min(F.when(~is_stored, F.col("ingest_ts"))).alias("_first_write"),
    )
    stored = F.col("_stored").isNotNull()
    if keep_payload:
        a_type = F.when(stored, F.col("_stored.anomaly_type")).otherwise(F.col("_first.anomaly_type"))
        d_types = F.when(stored, F.col("_stored.detected_types")).otherwise(F.col("_first.detected_types"))
    else:
        a_type = F.col("_stored.anomaly_type")
        d_types = F.col("_stored.detected_types")
    return agg.select(
        "transaction_id",
        *[F.col(f"_last.{c}").alias(c) for c in TEN],
        a_type.alias("anomaly_type"),
        d_types.alias("detected_types"),
        F.when(stored, F.col("_stored.ingest_ts")).otherwise(F.col("_first_write")).alias("ingest_ts"),
    ).select(*RESULT_COLUMNS)


def upsert_scored(current: DataFrame, incoming: DataFrame, now_ms: int) -> DataFrame:
    """One batch written at ``now_ms``; new ids get null rule details."""
    return merge(current, incoming, keep_payload=False, now_ms=now_ms)


def upsert_keep_payload(current: DataFrame, incoming: DataFrame, now_ms: int) -> DataFrame:
    """One batch written at ``now_ms``; a new id is first stored whole from its first delivery."""
    return merge(current, incoming, keep_payload=True, now_ms=now_ms)


def upsert_stats(current: DataFrame, incoming: DataFrame, batch_size: int = 500, block: int = 1_000_000) -> DataFrame:
    """Write counts per sink batch when messages are applied one by one in offset order.

    A write inserts when its id is neither stored nor written before; it
    modifies when it changes at least one of the ten fields of the row as it
    stands (null equals null).  Batches hold ``batch_size`` consecutive messages.
    """
    writes = incoming.select("transaction_id", "msg_offset", F.struct(*TEN).alias("_vals"))
    writes = position(writes, "msg_offset", block, "_pos")
    writes = previous_in_group(writes, "transaction_id", "msg_offset", "_vals", block, "_prev_write")
    stored = current.select("transaction_id", F.struct(*TEN).alias("_stored_vals"))
    w = writes.join(stored, "transaction_id", "left")
    before = F.coalesce(F.col("_prev_write"), F.col("_stored_vals"))
    inserted = before.isNull()
    modified = ~inserted & ~F.col("_vals").eqNullSafe(before)
    per_write = w.select(
        (F.floor((F.col("_pos") - 1) / F.lit(int(batch_size))) + 1).cast("long").alias("batch_no"),
        "msg_offset",
        inserted.cast("long").alias("_ins"),
        modified.cast("long").alias("_mod"),
    )
    batches = per_write.groupBy("batch_no").agg(
        F.min("msg_offset").alias("first_offset"),
        F.count(F.lit(1)).cast("long").alias("received"),
        F.sum("_ins").cast("long").alias("inserted"),
        F.sum("_mod").cast("long").alias("modified"),
    ).withColumn("written", F.col("inserted") + F.col("modified"))
    batches = running_sum(batches, "batch_no", "written", max(1, block // max(1, batch_size)), "total_written")
    return batches.select("batch_no", "first_offset", "received", "inserted", "modified", "written", "total_written")
