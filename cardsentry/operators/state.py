"""Per-card rule state as the scoring job saves it at a stop.

For each state key: the clocks of its last (up to five) events, its last
located position with that event's clock, and its latest clock.  A restarted
job seeds each card from this row and scores on as if it had never stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.config import RuleConfig

KEEP = 5


def last_items(arr, keep: int):
    """The last ``keep`` items of an array (all of them when it is shorter)."""
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(keep) + 1, F.lit(1)), keep)


def build_card_state(events: DataFrame, clock: str, order: str, keep: int = KEEP, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """State rows from scored-order events with ``card_key``, ``clock``, ``order`` and coordinates.

    The last ``keep`` events are found per time slice first, so a busy card
    is ranked in many small groups and only ``keep`` rows per slice meet.
    """
    t = F.col(clock)
    x = events.withColumn("_s", F.floor(t / F.lit(cfg.slice_ms)).cast("long"))
    w = Window.partitionBy("card_key", "_s").orderBy(t.desc(), F.col(order).desc())
    tail = x.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= keep)
    recent = tail.groupBy("card_key").agg(
        last_items(F.array_sort(F.collect_list(F.struct(t.alias("t"), F.col(order).alias("o")))), keep).alias("_recent")
    )
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    summary = x.groupBy("card_key").agg(
        F.max(t).alias("latest_ts_ms"),
        F.max(F.when(located, F.struct(t.alias("t"), F.col(order).alias("o"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon")))).alias("_loc"),
    )
    return summary.join(recent, "card_key").select(
        "card_key",
        F.array_join(F.transform("_recent", lambda r: r["t"].cast("string")), ",").alias("recent_ts_ms"),
        F.col("_loc.lat").alias("last_lat"),
        F.col("_loc.lon").alias("last_lon"),
        F.col("_loc.t").cast("long").alias("last_loc_ts_ms"),
        F.col("latest_ts_ms").cast("long"),
    )
