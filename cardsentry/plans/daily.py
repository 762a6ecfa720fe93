"""The scheduled scoring job: one run per day of messages.

Each run takes the messages that no earlier run has read, scores them from the card state
the last run saved, upserts them into the result table and writes a line in the ledger.
That line, one small file, names the folders of the run's state and table, so it commits
read position, card state and table together.  A run that is cut short leaves no line, and
the next attempt starts from the last one.  A finished run is not done again.

The result table is kept in layers, too: a run merges its messages with the stored rows of the
same transactions, and writes these merged rows only.  :func:`read_results` gives the whole
table as any run left it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.config import RuleConfig
from cardsentry.operators.arrivals import OFFSETS, merged_offsets, score_new_messages
from cardsentry.operators.decode import decode_transactions
from cardsentry.operators.layers import Layer, Table, layers_of, next_version, read_layers, save_layers
from cardsentry.operators.scored import with_id
from cardsentry.operators.upsert import upsert_scored
from cardsentry.schemas import RESULT_STORE
from cardsentry.session import make_folder

LEDGER = "run_date date, received bigint, rejected bigint, flagged bigint, new_rows bigint, table_rows bigint, folder string"
MOST_BROADCAST = 1 << 17  # hashes of transaction ids


def newest_results(rows: DataFrame) -> DataFrame:
    """The latest row of each transaction."""
    row = F.struct(*(c for c in rows.columns if c != "transaction_id"))
    return rows.groupBy("transaction_id").agg(F.max_by(row, "version").alias("_row")).select("transaction_id", "_row.*")


RESULTS = Table(T.StructType([*RESULT_STORE.fields, T.StructField("version", T.LongType())]), newest_results)


def read_results(spark: SparkSession, run: str) -> DataFrame:
    """The whole result table after the run whose folder the ledger names."""
    return newest_results(read_layers(spark, layers_of(spark, f"{run}/table"), "results", RESULTS)).select(*RESULT_STORE.names)


def stored_results(spark: SparkSession, layers: list[Layer], scored: DataFrame) -> DataFrame:
    """The stored rows of the transactions in ``scored``.

    Ids are compared by hash first.  As a rule few were stored before, so the table's rows are
    read past, not shuffled.
    """
    rows, key = read_layers(spark, layers, "results", RESULTS), F.xxhash64("transaction_id").alias("_id")
    known = scored.select(key).distinct().join(rows.select(key).hint("merge"), "_id", "left_semi")
    few = known.count() <= MOST_BROADCAST
    return newest_results(rows.withColumn("_id", key).join(F.broadcast(known) if few else known.hint("merge"), "_id", "left_semi").drop("_id")).select(*RESULT_STORE.names)


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """All finished runs."""
    make_folder(spark, f"{folder}/ledger")
    return spark.read.schema(LEDGER).parquet(f"{folder}/ledger")


def _offsets_read(spark: SparkSession, run: str | None) -> int:
    if run is None:
        return 0
    maps = read_layers(spark, layers_of(spark, f"{run}/state"), "offsets", OFFSETS)
    return merged_offsets(maps).agg(F.sum(F.bitmap_count("bits"))).first()[0] or 0


def run_day(spark: SparkSession, messages: DataFrame, stored: DataFrame, folder: str, day: dt.date, cfg: RuleConfig, now_ms: int) -> Row:
    """Score one day's messages, unless that is done already, and return its line in the ledger.

    Messages of the day before that landed after its run are read too.  ``stored`` is the
    result table before the very first run.
    """
    runs = {r["run_date"]: r for r in read_ledger(spark, folder).collect()}
    if day in runs:
        return runs[day]
    if runs and day < max(runs):
        raise ValueError(f"{day} lies before the last finished run, {max(runs)}")
    last = runs[max(runs)] if runs else None
    here, before = f"{folder}/runs/{day}-{uuid.uuid4().hex}", last and last["folder"]

    since = last["run_date"] if last else None
    new = messages.where(F.col("msg_ts") < F.lit(day + dt.timedelta(days=1)).cast("timestamp"))
    new = new if since is None else new.where(F.col("msg_ts") >= F.lit(since).cast("timestamp"))
    score_new_messages(new, lambda m: decode_transactions(m, now_ms), before and f"{before}/state", f"{here}/state", f"{here}/scored", cfg)
    scored = spark.read.parquet(f"{here}/scored")

    layers, new = layers_of(spark, before and f"{before}/table"), with_id(scored)
    current = stored_results(spark, layers, new) if before else stored
    merged = upsert_scored(current, new, now_ms).withColumn("version", F.lit(next_version(layers)).cast("long"))
    merged.write.parquet(f"{here}/table/changed/results")
    new_rows = spark.read.parquet(f"{here}/table/changed/results").count() - current.count()
    rows = new_rows + (last["table_rows"] if last else stored.count())
    save_layers(spark, layers, f"{here}/table", {"results": RESULTS})
    accepted, flagged = scored.agg(F.count(F.lit(1)), F.count_if("anomaly")).first()
    received = _offsets_read(spark, here) - _offsets_read(spark, before)
    line = spark.createDataFrame([(day, received, received - accepted, flagged, new_rows, rows, here)], LEDGER)
    line.coalesce(1).write.mode("append").parquet(f"{folder}/ledger")
    return line.first()


def run_days(spark: SparkSession, messages: DataFrame, stored: DataFrame, folder: str, cfg: RuleConfig, now_ms: int) -> DataFrame:
    """Catch up: one run for each UTC date with messages that has none yet.  Returns the ledger."""
    last = read_ledger(spark, folder).agg(F.max("run_date")).first()[0]
    days = messages if last is None else messages.where(F.col("msg_ts") >= F.lit(last + dt.timedelta(days=1)).cast("timestamp"))
    for (day,) in days.select(F.to_date("msg_ts").alias("day")).distinct().orderBy("day").collect():
        run_day(spark, messages, stored, folder, day, cfg, now_ms)
    return read_ledger(spark, folder)
