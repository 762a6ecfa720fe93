"""Scoring typed history files as they land in a folder.

The files are read as a stream with the history's fixed schema; only new
files are read after a restart.  Rows are scored like the raw topic's messages,
ordered by ``seq`` and clocked by the larger of their producer time and the
card's latest clock so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.config import RuleConfig
from cardsentry.operators.rules import history_events
from cardsentry.sources.tables import stream_table
from cardsentry.streaming.scoring import start_runs


def run_history_stream(spark: SparkSession, source: str, folder: str, cfg: RuleConfig, max_files_per_trigger: int | None = None) -> DataFrame:
    """Score landed history files to ``folder/scored`` and return the sink read back."""
    rows = stream_table(spark, source, "txn_history", max_files_per_trigger).withColumnRenamed("seq", "msg_offset")
    start_runs(rows.withColumn("msg_ts", F.lit(None).cast("timestamp")), history_events, f"{folder}/scored", f"{folder}/checkpoint", cfg, "event").awaitTermination()
    return spark.read.option("recursiveFileLookup", "true").parquet(f"{folder}/scored").withColumnRenamed("msg_offset", "seq")
