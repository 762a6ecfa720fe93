"""Streams equal batch, across micro-batches and restarts."""

import os

import pyarrow.parquet as pq
from brute import score_sequence, verdict
from pyspark.sql import functions as F

from cardsentry.config import RuleConfig
from cardsentry.operators.messages import score_messages
from cardsentry.sources import read_table, read_txn_messages
from cardsentry.streaming import scoring as ST
from cardsentry.streaming.history import run_history_stream

NOW = 1_800_000_000_000


def land_in_parts(spark, df, folder, order_col, parts):
    """Write ``df`` as ``parts`` files in ``order_col`` order, one landed file per part."""
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        p = f"{folder}/part{i:03d}"
        df.where((F.col(order_col) >= lo + i * step) & (F.col(order_col) < lo + (i + 1) * step)).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def files_of(paths):
    out = []
    for p in paths:
        out += sorted(os.path.join(p, f) for f in os.listdir(p) if f.endswith(".parquet"))
    return out


def stage(files, folder):
    os.makedirs(folder, exist_ok=True)
    for i, f in enumerate(files):
        os.link(f, os.path.join(folder, f"{os.path.basename(os.path.dirname(f))}-{i}.parquet"))


def test_scoring_stream_equals_batch_across_restart(spark, sf001, workdir):
    raw = read_table(spark, sf001, "txn_messages")
    files = files_of(land_in_parts(spark, raw, f"{workdir}/parts", "msg_offset", 6))
    topic = f"{workdir}/topic"
    stage(files[:3], topic)
    cfg = RuleConfig()

    def run_until_caught_up():
        stream = read_txn_messages(spark, topic, streaming=True, max_files_per_trigger=1)
        ST.start_scoring(stream, f"{workdir}/scored", f"{workdir}/ck", cfg, NOW).awaitTermination()

    run_until_caught_up()
    stage(files[3:], topic)
    run_until_caught_up()
    got = ST.read_scored_sink(spark, f"{workdir}/scored").select("msg_offset", "detected_types").collect()
    expected = score_messages(raw, NOW, cfg).select("msg_offset", "detected_types").collect()
    assert len(got) == len({r[0] for r in got})
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected))


def test_event_clock_stream_never_drops_late_rows(spark, sf001, workdir):
    raw = read_table(spark, sf001, "txn_messages")
    stream = read_txn_messages(spark, f"{sf001}/txn_messages.parquet", streaming=True)
    ST.start_scoring(stream, f"{workdir}/scored", f"{workdir}/ck", RuleConfig(), NOW, clock="event").awaitTermination()
    got = {r["msg_offset"]: r for r in ST.read_scored_sink(spark, f"{workdir}/scored").collect()}
    decoded = score_messages(raw, NOW).select("msg_offset", "card_key", "producer_ts_ms", "latitude", "longitude", "transaction_value", "spending_limit").collect()
    assert set(got) == {r["msg_offset"] for r in decoded}
    events = [dict(key=r["card_key"], t=r["producer_ts_ms"], order=r["msg_offset"], lat=r["latitude"], lon=r["longitude"],
                   value=r["transaction_value"], limit=r["spending_limit"]) for r in decoded]
    expected = score_sequence(events, monotone_clock=True)
    for off, r in got.items():
        hv, fr, lc, *_ = expected[off]
        assert r["detected_types"] == verdict(hv, fr, lc)[0]


def test_history_stream_equals_sequential(spark, sf001, workdir):
    hist = read_table(spark, sf001, "txn_history")
    files = files_of(land_in_parts(spark, hist, f"{workdir}/parts", "seq", 4))
    stage(files, f"{workdir}/landing")
    out = run_history_stream(spark, f"{workdir}/landing", f"{workdir}/run", RuleConfig(), max_files_per_trigger=1).collect()
    rows = pq.read_table(f"{sf001}/txn_history.parquet").to_pylist()
    events = [dict(key=r["card_id"] if r["card_id"] is not None else "UNKNOWN", t=r["producer_ts_ms"], order=r["seq"], lat=r["latitude"],
                   lon=r["longitude"], value=r["transaction_value"], limit=r["spending_limit"]) for r in rows if r["producer_ts_ms"] is not None]
    expected = score_sequence(events, monotone_clock=True)
    assert len(out) == len(expected)
    for r in out:
        hv, fr, lc, *_ = expected[r["seq"]]
        assert r["detected_types"] == verdict(hv, fr, lc)[0]
