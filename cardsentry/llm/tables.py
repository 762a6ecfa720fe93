"""Landing of intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardsentry.session import run_folder


def landed(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it from there.

    Cuts the lineage: later steps neither recompute ``df`` nor depend on the
    executors that made it.
    """
    spark, path = df.sparkSession, run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
