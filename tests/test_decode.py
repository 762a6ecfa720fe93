"""Checking and decoding raw messages, including malformed ones made up for the test."""

import datetime as dt

import pytest

from cardsentry.operators import decode as D
from cardsentry.schemas import TXN_MESSAGES

NOW = 1_800_000_000_000


def messages(spark, values, schema=TXN_MESSAGES):
    if schema is TXN_MESSAGES:
        rows = [(i, 0, None, "k", v) for i, v in enumerate(values)]
    else:
        rows = [(i, 0, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schema)


def test_reasons(spark):
    values = [None, "{bad", '{"tran', "[1]", "5", "null", '"card"', "true", '{"a":1} x', "{}",
              '{"location": "x"}', '{"location": ""}', '{"location": {"latitude": 1}}', '{"location": 3}',
              '{"location": 0}', '{"location": [1]}', '{"location": []}', '{"location": true}', '{"location": false}']
    got = [r["reason"] for r in D.validate_txn_messages(messages(spark, values)).orderBy("msg_offset").collect()]
    assert got == ["tombstone", "invalid_json", "invalid_json", "not_object", "not_object", "not_object", "not_object",
                   "not_object", "invalid_json", None, "bad_location", None, None, "bad_location", None, "bad_location",
                   None, "bad_location", None]


def test_lenient_defaults(spark):
    values = ["{}", '{"transaction_value": "12.5"}', '{"transaction_value": "abc"}', '{"transaction_value": "12,50"}',
              '{"transaction_value": true, "spending_limit": "2500"}', '{"producer_ts_ms": "1700000000000.9"}',
              '{"producer_ts_ms": 1700000000000.9}', '{"producer_ts_ms": null}', '{"card_id": 5, "user_id": "u"}',
              '{"card_id": "CARD_7 ", "anomaly": "high_value"}', '{"location": {"latitude": "1.5", "longitude": "x"}}',
              '{"location": ""}', '{"location": {"latitude": 1, "longitude": 2}, "merchant": "Café ☕"}']
    rows = D.decode_transactions(messages(spark, values), NOW).orderBy("msg_offset").collect()
    assert [r["transaction_value"] for r in rows[:5]] == [0.0, 12.5, 0.0, 0.0, 1.0]
    assert rows[0]["spending_limit"] == 1e12 and rows[4]["spending_limit"] == 2500.0
    assert rows[0]["producer_ts_ms"] == NOW and rows[7]["producer_ts_ms"] == NOW
    assert rows[5]["producer_ts_ms"] == 1700000000000 and rows[6]["producer_ts_ms"] == 1700000000000
    assert rows[8]["card_id"] is None and rows[8]["card_key"] == "UNKNOWN" and rows[8]["user_id"] == "u"
    assert rows[9]["card_key"] == "CARD_7 " and rows[9]["ground_truth_anomaly"] == "high_value"
    assert (rows[10]["latitude"], rows[10]["longitude"]) == (1.5, None)
    assert (rows[11]["latitude"], rows[11]["longitude"]) == (None, None)
    assert (rows[12]["latitude"], rows[12]["longitude"]) == (1.0, 2.0)


def test_accepted_equals_decoded(spark, sf001):
    from cardsentry.sources import read_table

    raw = read_table(spark, sf001, "txn_messages").dropDuplicates(["msg_offset"])
    accepted = {r[0] for r in D.validate_txn_messages(raw).where("accepted").select("msg_offset").collect()}
    decoded = {r[0] for r in D.decode_transactions(raw, NOW).select("msg_offset").collect()}
    assert accepted == decoded


def test_repeated_keys_and_true_or_false_times(spark):
    start = dt.datetime(2026, 11, 2, 5, 59, tzinfo=dt.timezone.utc)
    # Messages made up for the test.
    texts = ['{"card_id":"a","card_id":"b","producer_ts_ms":true}', '{"producer_ts_ms":false}', "5 x", "5 x", None, "[1]", '{"location":"x"}']
    rows = [(i, i % 2, start + dt.timedelta(minutes=i), None, t) for i, t in enumerate(texts)]
    raw = spark.createDataFrame(rows + rows[2:3], TXN_MESSAGES)
    got = {r.msg_offset: (r.card_id, r.producer_ts_ms) for r in D.decode_transactions(raw, 77).collect()}
    assert got == {0: ("b", 1), 1: (None, 0)}
    counts = D.quarantine_counts(D.validate_txn_messages(raw)).collect()
    assert sorted((r.reason, r.n) for r in counts) == [("bad_location", 1), ("invalid_json", 2), ("not_object", 1), ("tombstone", 1)]
    assert {r.hour_start.minute for r in counts} == {0}
