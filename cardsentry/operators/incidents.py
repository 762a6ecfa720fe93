"""Gathering repeated alerts into incidents.

After an alert, a rule stays quiet for a card until its cooldown is over; alerts meanwhile
join the open incident.  Which alerts open one therefore depends on a chain: each opening
points to the first alert after its cooldown.  The chains start at alerts with no other in
the cooldown before them, and are followed by pointer doubling: each step doubles how far a
pointer reaches, so a card that alerts for a whole week takes a dozen steps, and its alerts
are spread over all tasks.  The steps join alerts by shuffles only: broadcasts would send all
pointers through the driver in every step.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.config import FREQUENT, LOCATION_CHANGE
from cardsentry.operators.slices import in_slices

COOLDOWNS_MS = {FREQUENT: 90_000, LOCATION_CHANGE: 120_000}
SLICE_MS = 3_600_000
CHAIN = ["card_key", "anomaly_type"]
ALERT = [*CHAIN, "msg_offset"]


def firings(scored: DataFrame) -> DataFrame:
    """One row per scored row and rule in its ``detected_types``."""
    types = F.explode(F.split("detected_types", ",")).alias("anomaly_type")
    fired = scored.where(F.col("detected_types") != "")
    return fired.select("card_key", types, "msg_offset", "msg_ts", F.unix_millis("msg_ts").alias("t"), "transaction_value")


def chain_links(fired: DataFrame, cooldown_ms: int) -> DataFrame:
    """Alerts with ``head`` (surely opens an incident) and ``next`` (opens one if this alert does)."""
    rows = in_slices(fired.select(*ALERT, "t"), F.col("t"), SLICE_MS, cooldown_ms, 2 * cooldown_ms)
    part = Window.partitionBy(*CHAIN, "_slice")
    before = F.lag("t").over(part.orderBy("t", "msg_offset"))
    rows = rows.withColumns({"head": before.isNull() | (F.col("t") - before >= cooldown_ms), "asks": F.lit(False)})
    # Each alert also asks, at the time its cooldown ends, for the first alert from then on.
    asks = rows.where("_own").withColumns({"t": F.col("t") + cooldown_ms, "asks": F.lit(True)})
    latest_first = part.orderBy(F.desc("t"), F.col("asks"), F.desc("msg_offset")).rowsBetween(Window.unboundedPreceding, 0)
    answer = F.last(F.when(~F.col("asks"), F.col("msg_offset")), ignorenulls=True).over(latest_first)
    heads = rows.where("_own").select(*ALERT, "head")
    nexts = rows.unionByName(asks).withColumn("next", answer).where("asks").select(*ALERT, "next")
    return heads.join(nexts.hint("merge"), ALERT)


def openings(links: DataFrame, folder: str) -> DataFrame:
    """The alerts that open incidents: all that can be reached from the heads."""
    spark = links.sparkSession
    links.write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    pointers = links.where("next is not null").select(*ALERT, "next")
    found, step = links.where("head").select(*ALERT), 0
    while True:
        reached = found.join(pointers.hint("merge"), ALERT).select(*CHAIN, F.col("next").alias("msg_offset"))
        new = reached.distinct().join(found.hint("merge"), ALERT, "left_anti")
        new.write.parquet(f"{folder}/found-{step}")
        new = spark.read.schema(new.schema).parquet(f"{folder}/found-{step}")
        if new.isEmpty():
            return found
        found = found.unionByName(new)
        onward = pointers.select(*CHAIN, F.col("msg_offset").alias("next"), F.col("next").alias("after"))
        pointers.join(onward.hint("merge"), [*CHAIN, "next"]).select(*ALERT, F.col("after").alias("next")).write.parquet(f"{folder}/pointers-{step}")
        pointers = spark.read.parquet(f"{folder}/pointers-{step}")
        step += 1


def incidents(scored: DataFrame, folder: str, cooldowns_ms: Mapping[str, int] = COOLDOWNS_MS) -> DataFrame:
    """One row per incident, named by its opening alert.

    ``folder`` takes intermediate tables.  Rules without a cooldown open an incident with every
    alert.  Broker times must not fall as offsets grow.
    """
    fired = firings(scored)
    calm = [rule for rule, ms in cooldowns_ms.items() if ms > 0]
    parts = [fired.where(~F.col("anomaly_type").isin(calm)).withColumn("first_offset", F.col("msg_offset"))]
    for rule in calm:
        some, cooldown = fired.where(F.col("anomaly_type") == rule), int(cooldowns_ms[rule])
        opened = openings(chain_links(some, cooldown), f"{folder}/{rule}").withColumn("opens", F.lit(True))
        # The opening of an alert's incident is at most one cooldown older.
        rows = in_slices(some.join(opened.hint("merge"), ALERT, "left"), F.col("t"), SLICE_MS, cooldown)
        w = Window.partitionBy(*CHAIN, "_slice").orderBy("t", "msg_offset").rowsBetween(Window.unboundedPreceding, 0)
        opener = F.last(F.when(F.col("opens"), F.col("msg_offset")), ignorenulls=True).over(w)
        parts.append(rows.withColumn("first_offset", opener).where("_own").select(*fired.columns, "first_offset"))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return every.groupBy("anomaly_type", "first_offset", "card_key").agg(
        F.min_by("msg_ts", "msg_offset").alias("started_at"),
        F.max_by("msg_ts", "msg_offset").alias("last_alert_at"),
        F.count(F.lit(1)).alias("alerts"),
        F.sum("transaction_value").alias("total_value"),
    )
