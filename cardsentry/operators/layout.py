"""The result table laid out for its two lookups.

One copy is range-partitioned and sorted by ``(card_id, ingest_ts)``, the
other by ``producer_ts_ms``.  Each file then covers a narrow key range, so a
filtered read skips unrelated files and row groups by their min/max statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BY_CARD = ("card_id", "ingest_ts")
BY_PRODUCER_TIME = ("producer_ts_ms",)


def write_sorted_copy(df: DataFrame, path: str, by: tuple, partitions: int | None = None) -> None:
    ranged = df.repartitionByRange(partitions, *by) if partitions else df.repartitionByRange(*by)
    ranged.sortWithinPartitions(*by).write.mode("errorifexists").parquet(path)


def write_lookup_layout(df: DataFrame, folder: str, partitions: int | None = None) -> dict[str, str]:
    """Writes both copies below ``folder``; returns their paths."""
    paths = {"by_card": f"{folder}/by_card", "by_producer_time": f"{folder}/by_producer_time"}
    write_sorted_copy(df, paths["by_card"], BY_CARD, partitions)
    write_sorted_copy(df, paths["by_producer_time"], BY_PRODUCER_TIME, partitions)
    return paths


def read_copy(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)
