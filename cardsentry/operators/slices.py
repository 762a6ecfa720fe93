"""Windows over time that don't gather a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_slices(rows: DataFrame, clock: Column, length_ms: int, back_ms: int, ahead_ms: int = 0) -> DataFrame:
    """Adds ``_slice``, a stretch of time to partition windows by, and ``_own``.

    Every row is in its own slice.  So that windows see ``back_ms`` before and ``ahead_ms``
    after each row, rows near an edge are copied to the slice beyond it; copies have a
    false ``_own`` and must be dropped after the window.
    """
    length = max(length_ms, back_ms, ahead_ms, 1)
    slices = F.array_distinct(F.array(*(F.floor((clock + shift) / length).cast("long") for shift in (0, back_ms, -ahead_ms))))
    copied = rows.select("*", F.posexplode(slices).alias("_nth", "_slice"))
    return copied.withColumn("_own", F.col("_nth") == 0).drop("_nth")
