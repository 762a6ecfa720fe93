"""Upserts into the result table and the sink's write counts, on scored rows made up for the test."""

import datetime as dt

from helpers import rows_of

from cardsentry.config import MUTABLE_FIELDS
from cardsentry.operators import upsert as U
from cardsentry.schemas import RESULT_STORE

T1 = 1_000_000
T2 = 2_000_000


def incoming(spark, rows):
    cols = ["transaction_id", "msg_ts", "msg_offset", *MUTABLE_FIELDS, "anomaly_type", "detected_types"]
    schema = "transaction_id string, msg_ts timestamp, msg_offset bigint, producer_ts_ms bigint, proc_ts_ms bigint, card_id string, user_id string, latitude double, longitude double, transaction_value double, spending_limit double, ground_truth_anomaly string, anomaly boolean, anomaly_type string, detected_types string"
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, schema)


def empty_store(spark):
    return spark.createDataFrame([], RESULT_STORE)


def test_upsert_batches_and_replay(spark):
    b1 = incoming(spark, [
        {"transaction_id": "t1", "msg_offset": 1, "transaction_value": 10.0, "user_id": "u1", "anomaly_type": "high_value", "detected_types": "high_value"},
        {"transaction_id": "t2", "msg_offset": 2, "transaction_value": 20.0},
    ])
    after1 = U.upsert_keep_payload(empty_store(spark), b1, T1)
    b2 = incoming(spark, [
        {"transaction_id": "t1", "msg_offset": 3, "transaction_value": 11.0, "user_id": None},
        {"transaction_id": "t3", "msg_offset": 4, "transaction_value": 5.0},
    ])
    after2 = U.upsert_scored(after1, b2, T2)
    rows = {r["transaction_id"]: r for r in after2.collect()}
    assert rows["t1"]["transaction_value"] == 11.0 and rows["t1"]["user_id"] is None
    assert rows["t1"]["anomaly_type"] == "high_value" and rows["t1"]["detected_types"] == "high_value"
    assert rows["t1"]["ingest_ts"].replace(tzinfo=None) == dt.datetime(1970, 1, 1, 0, 16, 40)
    assert rows["t3"]["ingest_ts"].replace(tzinfo=None) == dt.datetime(1970, 1, 1, 0, 33, 20)
    assert rows["t3"]["anomaly_type"] is None
    again = U.upsert_scored(after2, b2, T2 + 1)
    assert rows_of(again) == rows_of(after2)


def test_highest_offset_wins_and_first_payload_kept(spark):
    b = incoming(spark, [
        {"transaction_id": "n", "msg_offset": 9, "transaction_value": 3.0, "anomaly_type": "later"},
        {"transaction_id": "n", "msg_offset": 5, "transaction_value": 1.0, "anomaly_type": "first"},
    ])
    r = U.upsert_keep_payload(empty_store(spark), b, T1).collect()[0]
    assert r["transaction_value"] == 3.0 and r["anomaly_type"] == "first"
    r = U.upsert_scored(empty_store(spark), b, T1).collect()[0]
    assert r["transaction_value"] == 3.0 and r["anomaly_type"] is None


def test_a_later_message_wins_whatever_its_partition_counts(spark):
    early, late = dt.datetime(2026, 11, 2, 10), dt.datetime(2026, 11, 2, 11)
    b = incoming(spark, [
        {"transaction_id": "n", "msg_ts": late, "msg_offset": 3, "transaction_value": 2.0, "anomaly_type": "later"},
        {"transaction_id": "n", "msg_ts": early, "msg_offset": 900, "transaction_value": 1.0, "anomaly_type": "first"},
    ])
    r = U.upsert_keep_payload(empty_store(spark), b, T1).collect()[0]
    assert r["transaction_value"] == 2.0 and r["anomaly_type"] == "first"


def test_upsert_stats_counts_sequential_writes(spark):
    b = incoming(spark, [
        {"transaction_id": "a", "msg_offset": 1, "transaction_value": 1.0},
        {"transaction_id": "a", "msg_offset": 2, "transaction_value": 1.0},
        {"transaction_id": "a", "msg_offset": 3, "transaction_value": 2.0},
        {"transaction_id": "b", "msg_offset": 4, "transaction_value": None},
        {"transaction_id": "b", "msg_offset": 5, "transaction_value": None},
    ])
    got = [tuple(r) for r in U.upsert_stats(empty_store(spark), b, batch_size=2, block=2).orderBy("batch_no").collect()]
    assert got == [(1, 1, 2, 1, 0, 1, 1), (2, 3, 2, 1, 1, 2, 3), (3, 5, 1, 0, 0, 0, 3)]
