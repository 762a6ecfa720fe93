"""Resuming the scoring job from saved per-card state.

The saved state stands for each card's history before its first new message:
its recent clocks count as earlier events for the frequency rule, its last
located position is the previous location for the jump rule, and its latest
clock is a floor for the clock of new messages (a message that arrives with
an earlier broker time is scored at the saved latest time).  Broker times grow
with offsets, so a new message's clock is the larger of its broker time and
that floor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.config import RuleConfig
from cardsentry.operators.rules import MESSAGE_ID, score_events
from cardsentry.operators.state import KEEP, build_card_state, last_items

# Seeds take offsets below every real offset, in their saved order.
SEED_OFFSET_BASE = -(2**40)


def _seed_events(saved: DataFrame) -> DataFrame:
    times = F.posexplode(F.split(F.col("recent_ts_ms"), ","))
    return saved.select("card_key", times.alias("_pos", "_ts")).select(
        "card_key",
        (F.lit(SEED_OFFSET_BASE) + F.col("_pos")).cast("long").alias("msg_offset"),
        F.col("_ts").try_cast("long").alias("_t"),
        F.lit(True).alias("_seed"),
    ).where(F.col("_t").isNotNull())


def resume_scoring(decoded: DataFrame, saved: DataFrame, cfg: RuleConfig = RuleConfig(), keep: int = KEEP) -> DataFrame:
    """Scored rows of the decoded messages after seeding each card from ``saved``; adds ``clock_ms``.

    ``keep`` is how many clocks the state was saved with; the frequency rule needs
    one less than its threshold.
    """
    if cfg.freq_on and cfg.freq_threshold - 1 > keep:
        raise ValueError(f"a threshold of {cfg.freq_threshold} needs {cfg.freq_threshold - 1} saved clocks per card, the state has {keep}")
    floors = saved.select("card_key", F.col("latest_ts_ms").alias("_floor"))
    msgs = decoded.join(floors, "card_key", "left").withColumn(
        "_t", F.greatest(F.unix_millis("msg_ts"), F.coalesce(F.col("_floor"), F.lit(-(2**62)).cast("long")))
    ).drop("_floor").withColumn("_seed", F.lit(False))
    events = msgs.unionByName(_seed_events(saved), allowMissingColumns=True)
    locations = saved.where(F.col("last_loc_ts_ms").isNotNull()).select(
        "card_key", F.col("last_loc_ts_ms").alias("t"), F.col("last_lat").alias("lat"), F.col("last_lon").alias("lon")
    )
    scored = score_events(events, cfg, "card_key", "_t", ["msg_offset"], dedupe_on=MESSAGE_ID, seed_locations=locations)
    return scored.withColumn("proc_ts_ms", F.unix_millis(F.current_timestamp())).withColumnRenamed("_t", "clock_ms")


def updated_state(scored: DataFrame, saved: DataFrame, keep: int = KEEP) -> DataFrame:
    """Saved state advanced by the scored messages (with ``clock_ms``); cards without messages keep theirs."""
    new = build_card_state(scored, "clock_ms", "msg_offset", keep)
    n, o = new.alias("n"), saved.alias("o")
    joined = n.join(o, "card_key", "full_outer")
    old_list = F.coalesce(F.split(F.col("o.recent_ts_ms"), ","), F.array().cast("array<string>"))
    new_list = F.coalesce(F.split(F.col("n.recent_ts_ms"), ","), F.array().cast("array<string>"))
    merged = last_items(F.filter(F.concat(old_list, new_list), lambda x: x != ""), keep)
    has_new_loc = F.col("n.last_loc_ts_ms").isNotNull()
    return joined.select(
        "card_key",
        F.array_join(merged, ",").alias("recent_ts_ms"),
        F.when(has_new_loc, F.col("n.last_lat")).otherwise(F.col("o.last_lat")).alias("last_lat"),
        F.when(has_new_loc, F.col("n.last_lon")).otherwise(F.col("o.last_lon")).alias("last_lon"),
        F.when(has_new_loc, F.col("n.last_loc_ts_ms")).otherwise(F.col("o.last_loc_ts_ms")).alias("last_loc_ts_ms"),
        F.greatest(F.col("n.latest_ts_ms"), F.col("o.latest_ts_ms")).alias("latest_ts_ms"),
    )
