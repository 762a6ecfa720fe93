"""Streaming jobs that are given a folder go on where their last run stopped."""

import json

import pytest
from pyspark.sql import functions as F
from test_late_messages import land, message

from cardsentry.config import RuleConfig
from cardsentry.operators.resume import resume_scoring
from cardsentry.plans import jobs
from cardsentry.schemas import RESULT_STORE, SCORED_MESSAGES


def dear(offset):
    """A made-up transaction above its limit."""
    offset, partition, ts, card, _ = message(offset)
    value = {"transaction_id": f"t0-{offset}", "producer_ts_ms": 1793577600000 + offset * 1000, "card_id": card, "transaction_value": 50.0, "spending_limit": 20.0}
    return (offset, partition, ts, card, json.dumps(value))


def test_a_second_run_reads_only_new_files(spark, workdir):
    land(spark, f"{workdir}/txn_messages.parquet", [[message(i) for i in range(10, 20)]])
    assert jobs.read_txn_messages_job(spark, workdir, folder=f"{workdir}/raw").count() == 10
    land(spark, f"{workdir}/txn_messages.parquet", [[message(i) for i in range(12)]])
    both = jobs.read_txn_messages_job(spark, workdir, folder=f"{workdir}/raw")
    assert sorted(r.msg_offset for r in both.select("msg_offset").collect()) == list(range(20))


def test_alerts_hold_the_flagged_messages_of_all_runs(spark, workdir):
    # Two cards in turn, one message a second: a card's sixth message comes within a minute of its first.
    land(spark, f"{workdir}/txn_messages.parquet", [[dear(0), message(1), message(2), message(3)]])
    first = jobs.alert_feed(spark, workdir, now_ms=0, folder=f"{workdir}/feed")
    assert [tuple(r) for r in first.collect()] == [(0, "card_0", "high_value")]
    land(spark, f"{workdir}/txn_messages.parquet", [[message(i) for i in range(4, 11)] + [dear(11)]])
    found = jobs.alert_feed(spark, workdir, now_ms=0, folder=f"{workdir}/feed").orderBy("msg_offset")
    assert [tuple(r) for r in found.collect()] == [(0, "card_0", "high_value"), (10, "card_0", "frequent_transaction"), (11, "card_1", "high_value,frequent_transaction")]


def test_the_stored_table_grows_with_each_run(spark, workdir):
    def scored(offset, amount):
        _, partition, ts, card, _ = message(offset)
        row = {"msg_offset": offset, "msg_partition": partition, "msg_ts": ts, "msg_value": json.dumps({"transaction_id": f"t{offset % 3}", "card_id": card, "transaction_value": amount})}
        return tuple(row[f.name] for f in SCORED_MESSAGES.fields)

    spark.createDataFrame([], RESULT_STORE).write.parquet(f"{workdir}/result_store.parquet")
    topic = f"{workdir}/scored_messages.parquet"
    tables = []
    for part in ([scored(3, 3.0), scored(4, 4.0)], [scored(0, 0.0), scored(5, 5.0)]):  # the older write to t0 comes last
        spark.createDataFrame(part, SCORED_MESSAGES).write.mode("append").parquet(topic)
        tables.append(jobs.persist_scored_stream(spark, workdir, folder=f"{workdir}/store"))
    values = [{r.transaction_id: r.transaction_value for r in t.collect()} for t in tables]
    assert values == [{"t0": 3.0, "t1": 4.0}, {"t0": 3.0, "t1": 4.0, "t2": 5.0}]


def test_a_threshold_beyond_the_saved_clocks_is_refused(spark):
    saved = spark.createDataFrame([], "card_key string, recent_ts_ms string, last_lat double, last_lon double, last_loc_ts_ms bigint, latest_ts_ms bigint")
    decoded = spark.range(0).select(F.lit("c").alias("card_key"))
    with pytest.raises(ValueError, match="saved clocks"):
        resume_scoring(decoded, saved, RuleConfig(freq_threshold=7))
