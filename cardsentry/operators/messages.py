"""Scoring decoded raw messages in batch.

The same rules as for typed history, over decoded topic messages.  Two clocks
are offered: ``arrival`` (the broker append time, order by offset; this is the
result a live stream produces when broker times grow with offsets) and
``producer`` (the producer time, so a late arrival is scored at its true place
among the card's events, for backfills).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.config import RuleConfig
from cardsentry.operators.decode import decode_transactions
from cardsentry.operators.rules import MESSAGE_ID, score_events
from cardsentry.schemas import SCORED_MESSAGE_COLUMNS


def score_decoded(decoded: DataFrame, cfg: RuleConfig, clock: str = "arrival", dedupe: bool = True) -> DataFrame:
    """Scores decoded messages; adds ``proc_ts_ms`` (the scoring time) and the verdict.

    With ``dedupe`` rows repeating a partition and offset are removed inside the scoring
    shuffle, so copies cost no extra exchange.
    """
    if clock == "arrival":
        t = F.unix_millis(F.col("msg_ts"))
    elif clock == "producer":
        t = F.col("producer_ts_ms")
    else:
        raise ValueError(f"unknown clock {clock!r}")
    events = decoded.withColumn("_t", t)
    scored = score_events(events, cfg, "card_key", "_t", ["msg_offset"], dedupe_on=MESSAGE_ID if dedupe else None)
    return scored.withColumn("proc_ts_ms", F.unix_millis(F.current_timestamp()))


def score_messages(messages: DataFrame, now_ms: int, cfg: RuleConfig = RuleConfig(), clock: str = "arrival", keep: tuple = ()) -> DataFrame:
    """Decode and score raw messages in batch; one scored row per accepted message."""
    scored = score_decoded(decode_transactions(messages, now_ms), cfg, clock)
    return scored.select(*SCORED_MESSAGE_COLUMNS, *keep)
