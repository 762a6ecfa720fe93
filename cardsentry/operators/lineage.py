"""Where the result table's rows come from: their earlier states, and whether they are up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.config import MUTABLE_FIELDS
from cardsentry.operators.sequence import number_in_group, previous_in_group

BLOCK = 1_000_000  # offsets of one id that are handled together


def result_history(messages: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every state a transaction's result went through, with its period.

    ``messages`` are storable ones, each once.  A message opens a new version when it changes any
    of the ten stored fields.
    """
    writes = messages.select("transaction_id", "msg_offset", "msg_ts", F.struct(*MUTABLE_FIELDS).alias("state"))
    writes = previous_in_group(writes, "transaction_id", "msg_offset", "state", block, "was")
    opens = writes.where(F.col("was").isNull() | ~F.col("state").eqNullSafe(F.col("was")))
    opens = number_in_group(opens, "transaction_id", "msg_offset", block, "version")
    # Looked at from the end, the next version is the previous one.
    opens = previous_in_group(opens.withColumn("_back", -F.col("msg_offset")), "transaction_id", "_back", "msg_ts", block, "valid_to")
    return opens.select(
        "transaction_id",
        "version",
        F.col("msg_offset").alias("first_offset"),
        F.col("msg_ts").alias("valid_from"),
        "valid_to",
        *(F.col("state")[c].alias(c) for c in MUTABLE_FIELDS),
        (F.col("was").isNotNull() & ~F.col("state.anomaly").eqNullSafe(F.col("was.anomaly"))).alias("verdict_changed"),
    )


def audit_results(stored: DataFrame, messages: DataFrame, topic: DataFrame) -> DataFrame:
    """Stored rows that are ``missing`` or ``stale`` after the topic's messages, or an ``orphan`` without one.

    ``messages`` are the storable messages of ``topic``.  Rows stored before the topic begins have
    outlived their messages and are no finding.
    """
    begin = topic.agg(F.min("msg_ts")).first()[0]
    last = messages.groupBy("transaction_id").agg(F.max_by(F.struct(*MUTABLE_FIELDS), "msg_offset").alias("said"), F.max("msg_offset").alias("last_offset"))
    both = last.join(stored.select("transaction_id", "ingest_ts", F.struct(*MUTABLE_FIELDS).alias("kept")), "transaction_id", "full_outer")
    fields = F.concat_ws(",", *(F.when(~F.col("said")[c].eqNullSafe(F.col("kept")[c]), F.lit(c)) for c in MUTABLE_FIELDS))
    finding = (
        F.when(F.col("kept").isNull(), F.lit("missing"))
        .when(F.col("said").isNull(), F.when(F.col("ingest_ts") >= F.lit(begin).cast("timestamp"), F.lit("orphan")))
        .when(fields != "", F.lit("stale"))
    )
    found = both.withColumn("finding", finding).where("finding is not null")
    return found.select("transaction_id", "finding", F.when(F.col("finding") == "stale", fields).alias("fields"), "last_offset")
