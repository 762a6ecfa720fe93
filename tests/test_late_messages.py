"""Messages that land out of order, late or twice, and texts at the edges of JSON."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cardsentry.config import RuleConfig
from cardsentry.functions.geo import clamp_latitude
from cardsentry.functions.jsonvals import parse
from cardsentry.schemas import TXN_MESSAGES
from cardsentry.sources import read_txn_messages
from cardsentry.sources.topics import distinct_messages
from cardsentry.streaming.scoring import read_scored_sink, start_scoring

START = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)


def message(offset, partition=0):
    # Made-up card traffic: one transaction a second, alternating between two cards.
    card = f"card_{offset % 2}"
    value = {"transaction_id": f"t{partition}-{offset}", "producer_ts_ms": 1793577600000 + offset * 1000, "card_id": card, "transaction_value": 5.0}
    return (offset, partition, START + dt.timedelta(seconds=offset), card, json.dumps(value))


def land(spark, folder, parts):
    for rows in parts:  # each is one file; the stream takes them in the order they were written
        spark.createDataFrame(rows, TXN_MESSAGES).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("cuts", [1, 3])
def test_every_message_is_scored_once_when_files_land_out_of_order(spark, workdir, cuts):
    later, earlier = [message(i) for i in range(20, 40)], [message(i) for i in range(20)]
    other = [message(i, partition=1) for i in range(5)]
    parts = [later, earlier + later[:3], other] if cuts == 3 else [later + earlier + later[:3] + other]
    land(spark, f"{workdir}/topic", parts)
    raw = read_txn_messages(spark, f"{workdir}/topic", streaming=True, max_files_per_trigger=1)
    start_scoring(raw, f"{workdir}/scored", f"{workdir}/checkpoint", RuleConfig(), 0).awaitTermination()
    ids = [r[0] for r in read_scored_sink(spark, f"{workdir}/scored").select("transaction_id").collect()]
    assert sorted(ids) == sorted([f"t0-{i}" for i in range(40)] + [f"t1-{i}" for i in range(5)])


def test_equal_offsets_of_two_partitions_are_two_messages(spark):
    rows = spark.createDataFrame([message(1), message(1), message(1, partition=1)], TXN_MESSAGES)
    assert distinct_messages(rows).count() == 2


def test_only_one_complete_value_is_json(spark):
    good = ['{"a":1}', ' {"a":[1,2]} ', "5", "null", '"x"', "[]"]
    bad = ['{"a":1}}', '{"a":1} {"b":2}', "5 x", "1,2", "1],[2", "", "{", '{"a":1}]']
    rows = spark.createDataFrame([(x,) for x in good + bad], "text string").withColumn("ok", parse(F.col("text")).isNotNull())
    assert {r.text for r in rows.where("ok").collect()} == set(good)


def test_a_null_latitude_stays_null(spark):
    rows = spark.createDataFrame([(None,), (95.0,), (-95.0,), (10.0,)], "lat double").select(clamp_latitude(F.col("lat")))
    assert [r[0] for r in rows.collect()] == [None, 89.9, -89.9, 10.0]


def test_a_new_checkpoint_adds_to_the_change_log(spark, workdir, sf001):
    from cardsentry.sources import read_scored_messages
    from cardsentry.streaming.persist import read_log, start_persist

    topic = spark.read.parquet(f"{sf001}/scored_messages.parquet")
    middle = topic.approxQuantile("msg_offset", [0.5], 0.01)[0]
    topic.where(F.col("msg_offset") < middle).write.parquet(f"{workdir}/first")
    topic.where(F.col("msg_offset") >= middle).write.parquet(f"{workdir}/second")
    counts = []
    for part in ("first", "second"):
        raw = read_scored_messages(spark, f"{workdir}/{part}", streaming=True)
        start_persist(raw, f"{workdir}/log", f"{workdir}/checkpoint-{part}").awaitTermination()
        counts.append(read_log(spark, f"{workdir}/log").count())
    assert 0 < counts[0] < counts[1]
    assert read_log(spark, f"{workdir}/none").count() == 0
