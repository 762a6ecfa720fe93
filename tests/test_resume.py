"""Saving per-card state and resuming from it gives the flags of one uninterrupted run."""

from pyspark.sql import functions as F

from cardsentry.config import RuleConfig
from cardsentry.operators.decode import decode_transactions
from cardsentry.operators.messages import score_decoded
from cardsentry.operators.resume import resume_scoring, updated_state
from cardsentry.operators.state import build_card_state
from cardsentry.sources import read_table

NOW = 1_800_000_000_000


def test_resume_equals_one_run(spark, sf001):
    decoded = decode_transactions(read_table(spark, sf001, "txn_messages"), NOW).dropDuplicates(["msg_offset"])
    cut = decoded.agg(F.expr("percentile_disc(0.5) within group (order by msg_offset)")).first()[0]
    first, rest = decoded.where(F.col("msg_offset") <= cut), decoded.where(F.col("msg_offset") > cut)
    cfg = RuleConfig(split_ms=600_000)
    saved = build_card_state(first.withColumn("_t", F.unix_millis("msg_ts")), "_t", "msg_offset")
    resumed = resume_scoring(rest, saved, cfg).select("msg_offset", "detected_types").collect()
    whole = score_decoded(decoded, cfg, clock="arrival").where(F.col("msg_offset") > cut).select("msg_offset", "detected_types").collect()
    assert sorted(map(tuple, resumed)) == sorted(map(tuple, whole))


def test_state_after_resume_equals_state_of_one_run(spark, sf001):
    decoded = decode_transactions(read_table(spark, sf001, "txn_messages"), NOW).dropDuplicates(["msg_offset"])
    cut = decoded.agg(F.expr("percentile_disc(0.3) within group (order by msg_offset)")).first()[0]
    first, rest = decoded.where(F.col("msg_offset") <= cut), decoded.where(F.col("msg_offset") > cut)
    saved = build_card_state(first.withColumn("_t", F.unix_millis("msg_ts")), "_t", "msg_offset")
    advanced = updated_state(resume_scoring(rest, saved), saved)
    whole = build_card_state(decoded.withColumn("_t", F.unix_millis("msg_ts")), "_t", "msg_offset")
    cols = ["card_key", "recent_ts_ms", "last_lat", "last_lon", "last_loc_ts_ms", "latest_ts_ms"]
    assert sorted(map(tuple, advanced.select(*cols).collect()), key=str) == sorted(map(tuple, whole.select(*cols).collect()), key=str)


def test_saved_state_seeds_both_rules(spark):
    from cardsentry.schemas import CARD_STATE, TXN_MESSAGES

    saved = spark.createDataFrame([("card_a", "1000,2000,3000,4000,5000", 0.0, 0.0, 5000, 5000)], CARD_STATE)
    import datetime as dt

    ts = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=6000)
    # A raw message and a saved state made up for the test.
    msg = '{"transaction_id": "t", "card_id": "card_a", "location": {"latitude": 0.0, "longitude": 20.0}}'
    raw = spark.createDataFrame([(10, 0, ts, "card_a", msg)], TXN_MESSAGES)
    row = resume_scoring(decode_transactions(raw, NOW), saved).collect()[0]
    assert row["detected_types"] == "frequent_transaction,location_change"


def test_state_of_a_card_with_few_events(spark):
    from cardsentry.schemas import TXN_HISTORY

    rows = [(i, f"t{i}", 1000 * i, "card_b", "u", None if i == 2 else 1.0 * i, 2.0, 1.0, 10.0, None) for i in range(3)]
    events = spark.createDataFrame(rows, TXN_HISTORY).withColumn("card_key", F.col("card_id"))
    state = build_card_state(events, "producer_ts_ms", "seq").collect()[0]
    assert state["recent_ts_ms"] == "0,1000,2000"
    assert (state["last_lat"], state["last_loc_ts_ms"], state["latest_ts_ms"]) == (1.0, 1000, 2000)
