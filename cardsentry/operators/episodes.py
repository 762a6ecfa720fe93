"""Grading the rules by episode: was each labelled anomaly caught soon after it began?

Cases and alarms are matched within a time window by looking for the nearest case before
each alarm, and the nearest alarm after each case.  So no case is joined with every alarm
near it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.config import RULE_ORDER
from cardsentry.operators.slices import in_slices

SLICE_MS = 3_600_000


def grade_episodes(scored: DataFrame, window_ms: int = 60_000) -> DataFrame:
    """One row per rule: cases, how many were caught and how fast, and alarms without a cause.

    ``scored`` has ``card_key, producer_ts_ms, seq, ground_truth_anomaly`` and
    ``detected_types``.  An alarm belongs to a case of its card and type that is its own row
    or an earlier one, at most ``window_ms`` old.
    """
    types = F.explode(F.array(*(F.lit(r) for r in RULE_ORDER))).alias("anomaly_type")
    rows = scored.select("card_key", F.col("producer_ts_ms").alias("t"), "seq", "ground_truth_anomaly", "detected_types", types).select(
        "card_key",
        "t",
        "seq",
        "anomaly_type",
        F.coalesce(F.col("ground_truth_anomaly") == F.col("anomaly_type"), F.lit(False)).alias("case"),
        F.array_contains(F.split("detected_types", ","), F.col("anomaly_type")).alias("alarm"),
    )
    rows = in_slices(rows.where(F.col("case") | F.col("alarm")), F.col("t"), SLICE_MS, window_ms, window_ms)
    part = Window.partitionBy("card_key", "anomaly_type", "_slice")
    near = lambda kind, *order: F.last(F.when(F.col(kind), F.col("t")), ignorenulls=True).over(part.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("cause", near("case", "t", "seq")).withColumn("answer", near("alarm", F.desc("t"), F.desc("seq"))).where("_own")
    delay = F.when(F.col("case") & (F.col("answer") - F.col("t") <= window_ms), F.col("answer") - F.col("t"))
    caused = F.coalesce(F.col("t") - F.col("cause") <= window_ms, F.lit(False))
    counts = rows.groupBy("anomaly_type").agg(
        F.count_if("case").alias("cases"),
        F.count(delay).alias("caught"),
        F.count_if("alarm").alias("alarms"),
        F.count_if(F.col("alarm") & ~caused).alias("false_alarms"),
        F.avg(delay).alias("mean_delay_ms"),
    )
    every = scored.sparkSession.createDataFrame([(r,) for r in RULE_ORDER], "anomaly_type string").join(counts, "anomaly_type", "left")
    every = every.fillna(0, ["cases", "caught", "alarms", "false_alarms"])
    ratio = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    return every.select(
        "anomaly_type",
        "cases",
        "caught",
        "alarms",
        "false_alarms",
        ratio(F.col("caught"), F.col("cases")).alias("recall"),
        ratio(F.col("alarms") - F.col("false_alarms"), F.col("alarms")).alias("precision"),
        "mean_delay_ms",
    )
