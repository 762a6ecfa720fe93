"""Results of whole jobs on the stored tables, against plain recomputation in Python."""

import json
import math
from collections import Counter

import pytest
from brute import score_sequence, verdict

from cardsentry.config import RuleConfig
from cardsentry.operators.sweep import SWEEP_GRID
from cardsentry.plans import jobs
from cardsentry.sources import read_table

NOW = 1_800_000_000_000


@pytest.fixture(scope="module")
def live(spark, sf001):
    """Each decoded message with its three flags, from the sequential scorer."""
    rows = {r.msg_offset: r for r in spark.read.parquet(f"{sf001}/txn_messages.parquet").select("msg_offset", "msg_ts").collect()}
    decoded = jobs.decode_transactions(spark, sf001, NOW).collect()
    clock = {r.msg_offset: math.floor(rows[r.msg_offset].msg_ts.timestamp() * 1000 + 1e-6) for r in decoded}
    events = [dict(key=r.card_key, t=clock[r.msg_offset], order=r.msg_offset, lat=r.latitude, lon=r.longitude, value=r.transaction_value, limit=r.spending_limit) for r in decoded]
    flags = score_sequence(events)
    return {r.msg_offset: (r, clock[r.msg_offset], verdict(*flags[r.msg_offset][:3])[0]) for r in decoded}


def test_published_messages_are_unkeyed_json_of_every_row(spark, sf001, live):
    got = {r.msg_offset: json.loads(r.msg_value) for r in jobs.publish_scored_json(spark, sf001, NOW).collect()}
    assert got.keys() == live.keys()
    for offset, message in got.items():
        row, _, types = live[offset]
        assert message["detected_types"] == [t for t in types.split(",") if t] and message["anomaly"] == bool(types)
        assert (message["transaction_id"], message["ground_truth_anomaly"]) == (row.transaction_id, row.ground_truth_anomaly)


def test_flag_counts_per_minute_in_batch_and_stream(spark, sf001, live):
    want = Counter((clock // 60_000 * 60, t) for _, clock, types in live.values() for t in types.split(",") if t)
    for job in (jobs.anomaly_counts, jobs.streaming_anomaly_counts):
        rows = job(spark, sf001, now_ms=NOW).collect()
        assert {(int(r.window_start.timestamp()), r.anomaly_type): r.n for r in rows} == want and len(rows) == len(want)


def test_detection_report_grades_the_stored_table(spark, sf001, live, capsys):
    store = {r.transaction_id: (r.ground_truth_anomaly, r.anomaly) for r in read_table(spark, sf001, "result_store").collect()}
    for row, _, types in (live[k] for k in sorted(live)):
        if row.transaction_id:
            store[row.transaction_id] = (row.ground_truth_anomaly, bool(types))
    cells = Counter((label is not None, bool(flag)) for label, flag in store.values())
    report = jobs.detect_store_report(spark, sf001, NOW).first()
    assert "precision" in capsys.readouterr().out
    assert (report.rows, report.tp, report.fp, report.tn, report.fn) == (len(store), *(cells[c] for c in ((True, True), (False, True), (False, False), (True, False))))


def test_every_setting_of_the_sweep(spark, sf001):
    rows = [r for r in read_table(spark, sf001, "txn_history").collect() if r.producer_ts_ms is not None]
    events = [dict(key=r.card_id if r.card_id is not None else "UNKNOWN", t=r.producer_ts_ms, order=(r.producer_ts_ms, r.seq), lat=r.latitude, lon=r.longitude, value=r.transaction_value, limit=r.spending_limit) for r in rows]
    got = {tuple(r)[:4]: (r.tp, r.fp, r.tn, r.fn) for r in jobs.rule_parameter_sweep(spark, sf001).collect()}
    assert got.keys() == set(SWEEP_GRID)
    for n, seconds, km, minutes in SWEEP_GRID[::3]:
        flags = score_sequence(events, seconds * 1000, n, km, minutes * 60_000)
        cells = Counter((r.anomaly is not None, any(flags[r.producer_ts_ms, r.seq][:3])) for r in rows)
        assert got[n, seconds, km, minutes] == tuple(cells[c] for c in ((True, True), (False, True), (False, False), (True, False)))


def test_lookup_copy_and_wall_clock_scoring(spark, sf001, live):
    stored = read_table(spark, sf001, "result_store")
    copy = jobs.write_result_lookup_layout(spark, sf001)
    assert copy.count() == stored.count() and copy.exceptAll(stored).isEmpty()
    by_wall = {r.msg_offset: r for r in jobs.score_by_processing_time(spark, sf001, NOW, RuleConfig(freq_threshold=0)).collect()}
    # All messages are processed within minutes, so the distance alone decides on jumps.
    jumps = {o for o, r in by_wall.items() if "location_change" in r.detected_types}
    assert by_wall.keys() == live.keys() and jumps >= {o for o, (_, _, types) in live.items() if "location_change" in types}
