"""Global positions and running sums without a single-partition window.

A window with no ``partitionBy`` runs in one task.  Here the ordering column
is cut into fixed blocks: each block is numbered within itself, and only the
per-block totals (one row per block) are prefix-summed globally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def position(df: DataFrame, order_col: str, block: int, name: str = "position") -> DataFrame:
    """Adds the 1-based position of each row in ``order_col`` order (values must be unique)."""
    blk = F.floor(F.col(order_col) / F.lit(int(block))).cast("long")
    with_blk = df.withColumn("_blk", blk)
    starts = (
        with_blk.groupBy("_blk")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_start", F.coalesce(F.sum("_n").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .drop("_n")
    )
    local = F.row_number().over(Window.partitionBy("_blk").orderBy(order_col))
    return with_blk.withColumn("_local", local).join(starts, "_blk").withColumn(name, (F.col("_start") + F.col("_local")).cast("long")).drop("_blk", "_local", "_start")


def running_sum(df: DataFrame, order_col: str, value_col: str, block: int, name: str) -> DataFrame:
    """Adds the running sum of ``value_col`` in ``order_col`` order (values must be unique)."""
    blk = F.floor(F.col(order_col) / F.lit(int(block))).cast("long")
    with_blk = df.withColumn("_blk", blk)
    starts = (
        with_blk.groupBy("_blk")
        .agg(F.sum(value_col).alias("_tot"))
        .withColumn("_start", F.coalesce(F.sum("_tot").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .drop("_tot")
    )
    local = F.sum(value_col).over(Window.partitionBy("_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0))
    return with_blk.withColumn("_local", local).join(starts, "_blk").withColumn(name, (F.col("_start") + F.col("_local")).cast("long")).drop("_blk", "_local", "_start")


def previous_in_group(df: DataFrame, group: str, order_col: str, value: str, block: int, name: str) -> DataFrame:
    """Adds ``name``: ``value`` of the previous row of the same group in ``order_col`` order.

    Groups are split into blocks of ``order_col``; within a block the previous
    row comes from ``lag``, and the first row of a block takes the last row of
    the group's earlier blocks from a per-block summary.  A group holding a
    large share of the rows is thus spread over many tasks.
    """
    blk = F.floor(F.col(order_col) / F.lit(int(block))).cast("long")
    x = df.withColumn("_blk", blk).repartition(group, "_blk")
    w = Window.partitionBy(group, "_blk").orderBy(order_col)
    inside = x.withColumn("_lag", F.lag(value).over(w)).withColumn("_first", F.row_number().over(w) == 1)
    last_of_block = x.groupBy(group, "_blk").agg(F.max_by(value, order_col).alias("_last"))
    carry = last_of_block.select(
        group,
        "_blk",
        F.lag("_last").over(Window.partitionBy(group).orderBy("_blk")).alias("_carry"),
    )
    out = inside.join(carry, [group, "_blk"], "left")
    return out.withColumn(name, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag"))).drop("_blk", "_lag", "_first", "_carry")


def number_in_group(df: DataFrame, group: str, order_col: str, block: int, name: str) -> DataFrame:
    """Adds ``name``: the 1-based place of each row in its group, in ``order_col`` order (unique within it).

    Groups are split into blocks of ``order_col``, as in :func:`previous_in_group`.
    """
    x = df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(int(block))).cast("long"))
    earlier = Window.partitionBy(group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    starts = x.groupBy(group, "_blk").agg(F.count(F.lit(1)).alias("_n")).select(group, "_blk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    local = F.row_number().over(Window.partitionBy(group, "_blk").orderBy(order_col))
    return x.withColumn("_local", local).join(starts, [group, "_blk"]).withColumn(name, F.col("_start") + F.col("_local")).drop("_blk", "_local", "_start")
