"""Scoring in arrival order: split cards, saved state, copies, and values that stay as they are."""

import math

import pytest
from brute import score_sequence, verdict
from pyspark.sql import functions as F

from cardsentry.config import RuleConfig
from cardsentry.operators import arrivals as A
from cardsentry.operators.decode import decode_transactions
from cardsentry.sources import read_table
from cardsentry.streaming.history import run_history_stream

NOW = 1_800_000_000_000


def events_of(rows, clock):
    return [dict(key=r["card_key"], t=r[clock], order=r["msg_offset"], lat=r["latitude"], lon=r["longitude"], value=r["transaction_value"], limit=r["spending_limit"]) for r in rows]


@pytest.mark.parametrize("cfg", [RuleConfig(), RuleConfig(freq_threshold=9, freq_window_sec=300, loc_distance_km=300.0), RuleConfig(freq_threshold=1, loc_window_min=0)])
def test_a_busy_card_is_scored_in_many_pieces(spark, sf001, workdir, cfg):
    raw = read_table(spark, sf001, "txn_messages")
    # One made-up card takes over more than half of all messages.
    busy = F.when(F.col("msg_offset") % 5 < 3, F.lit("card_busy")).otherwise(F.col("card_key"))
    decode = lambda m: decode_transactions(m, NOW).withColumn("card_key", busy)
    middle = raw.agg(F.expr("percentile_disc(0.6) within group (order by msg_offset)")).first()[0]
    parts = [raw.where(F.col("msg_offset") <= middle), raw]  # the second run sees the first one's messages again
    scored = []
    for i, part in enumerate(parts):
        A.score_new_messages(part, decode, f"{workdir}/{i - 1}" if i else None, f"{workdir}/{i}", f"{workdir}/scored-{i}", cfg, "event", block=500)
        scored += spark.read.parquet(f"{workdir}/scored-{i}").collect()
    rows = decode(raw).dropDuplicates(["msg_partition", "msg_offset"]).collect()
    expected = score_sequence(events_of(rows, "producer_ts_ms"), cfg.freq_window_ms, cfg.freq_threshold, cfg.loc_distance_km, cfg.loc_window_ms, monotone_clock=True)
    assert len(scored) == len(rows)
    for r in scored:
        hv, fr, lc, dist, *_, clock = expected[r.msg_offset]
        assert (r.detected_types, r.clock_ms) == (verdict(hv, fr, lc)[0], clock)
        assert (r.distance_km is None) == (dist is None) and (dist is None or math.isnan(dist) or abs(dist - r.distance_km) < 1e-6)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # these tables are too small for several tasks
    history = A.within_blocks(decode(raw), F.col("producer_ts_ms"), 5, 500)
    tasks = history.where("card_key = 'card_busy'").select(F.spark_partition_id()).distinct().count()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert tasks > 3


def test_copies_are_known_by_one_bit_each(spark):
    rows = [(p, o) for p in (0, 3) for o in (0, 1, 7, 8, 32767, 32768, 32769, 100_000, 2**40)]
    read = A.offsets_of(spark.createDataFrame(rows, "msg_partition int, msg_offset bigint"))
    more = A.merged_offsets(read, A.offsets_of(spark.createDataFrame([(0, 2)], "msg_partition int, msg_offset bigint")))
    asked = spark.createDataFrame([*rows, (1, 0), (0, 2), (3, 2), (0, 9), (0, 2**40 + 1)], "msg_partition int, msg_offset bigint")
    assert sorted(map(tuple, A.unread(asked, more).collect())) == [(0, 9), (0, 2**40 + 1), (1, 0), (3, 2)]


def test_history_keeps_values_that_are_no_number(spark, sf001, workdir):
    history = read_table(spark, sf001, "txn_history").where("producer_ts_ms is not null")
    columns = ["seq", "latitude", "longitude", "transaction_value", "spending_limit"]
    got = run_history_stream(spark, f"{sf001}/txn_history.parquet", workdir, RuleConfig()).select(*columns)
    key = lambda r: tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)
    assert {key(r) for r in got.collect()} == {key(r) for r in history.select(*columns).collect()}
