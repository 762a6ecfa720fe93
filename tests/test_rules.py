"""Per-card rules in batch: hand-derived edge cases and a sequential brute force."""

import pyarrow.parquet as pq
import pytest
from brute import score_sequence, verdict
from helpers import history_rows

from cardsentry.config import RuleConfig
from cardsentry.operators import rules as R


def flags(df, col):
    return [r[col] for r in df.orderBy("seq").collect()]


def scored(spark, rows, cfg=RuleConfig()):
    return R.score_transactions(history_rows(spark, rows), cfg).orderBy("seq").collect()


def located(points):
    return [{"producer_ts_ms": t, "latitude": lat, "longitude": lon} for t, lat, lon in points]


@pytest.mark.parametrize(
    "times, fired",
    [
        ([0, 10000, 20000, 30000, 40000, 50000, 70000, 80001], [5, 6]),  # the window slides, no cooldown
        ([0, 1, 2, 3, 4, 60000], [5]),  # inclusive bound
        ([0, 1, 2, 3, 4, 60001], []),  # five events are not enough
        ([0, 0, 0, 0, 0, 0], [5]),  # ties follow arrival order
    ],
)
def test_frequency_rule(spark, times, fired):
    df = R.flag_frequent(history_rows(spark, [{"producer_ts_ms": t} for t in times]))
    got = [i for i, f in enumerate(flags(df, "frequent")) if f]
    assert got == fired


def test_window_events_counts_only_earlier_ties(spark):
    df = R.flag_frequent(history_rows(spark, [{"producer_ts_ms": 0} for _ in range(3)]))
    assert flags(df, "window_events") == [1, 2, 3]


@pytest.mark.parametrize(
    "points, fired",
    [
        ([(0, 0.0, 0.0), (1000, 0.0, 13.48)], []),  # 1498.9 km
        ([(0, 0.0, 0.0), (900000, 0.0, 13.5)], [1]),  # 1501.1 km, inclusive gap
        ([(0, 0.0, 0.0), (900001, 0.0, 20.0), (900002, 0.0, 0.0)], [2]),  # an expired event still moves the card
        ([(0, 0.0, 179.5), (1000, 0.0, -179.5)], []),  # across the date line
        ([(0, 60.0, 0.0), (1000, 70.0, 10.0)], []),  # 1203.5 km
        ([(0, 0.0, 0.0), (1000, float("nan"), 0.0), (2000, 0.0, 20.0)], []),  # NaN never fires but moves the card
    ],
)
def test_location_rule(spark, points, fired):
    df = R.flag_location_change(history_rows(spark, located(points)))
    got = [i for i, f in enumerate(flags(df, "location_change")) if f]
    assert got == fired


def test_missing_location_is_skipped(spark):
    rows = located([(0, 0.0, 0.0)]) + [{"producer_ts_ms": 1000}] + located([(2000, 0.0, 20.0), (3000, 0.0, 0.0)])
    df = R.flag_location_change(history_rows(spark, rows))
    assert flags(df, "location_change") == [False, False, True, True]


def test_travel_distances(spark):
    df = R.card_travel(history_rows(spark, located([(0, 0.0, 179.5), (1000, 0.0, -179.5), (5000, 60.0, 0.0), (6000, 70.0, 10.0)])))
    d = flags(df, "distance_km")
    assert d[0] is None
    assert d[1] == pytest.approx(111.195, abs=1e-3)
    assert d[3] == pytest.approx(1203.538, abs=1e-3)
    assert flags(df, "gap_ms") == [None, 1000, 4000, 1000]


def test_high_value_strict_and_nan(spark):
    rows = [{"producer_ts_ms": i, "transaction_value": v} for i, v in enumerate([10000.0, 10000.01, float("nan"), None])]
    assert flags(R.flag_high_value(history_rows(spark, rows)), "high_value") == [False, True, False, False]


def test_all_three_rules_in_order(spark):
    rows = located([(0, 0.0, 0.0), (1, 0.0, 0.0), (2, 0.0, 0.0), (3, 0.0, 0.0), (4, 0.0, 0.0)])
    rows.append({"producer_ts_ms": 5, "latitude": 0.0, "longitude": 30.0, "transaction_value": 20000.0})
    last = scored(spark, rows)[-1]
    assert last["detected_types"] == "high_value,frequent_transaction,location_change"
    assert last["anomaly_type"] == "high_value" and last["anomaly"]


def test_null_card_is_one_key_and_null_time_is_left_out(spark):
    rows = [{"producer_ts_ms": i, "card_id": None} for i in range(6)] + [{"producer_ts_ms": None}]
    out = scored(spark, rows)
    assert len(out) == 6
    assert [r["card_key"] for r in out] == ["UNKNOWN"] * 6
    assert out[-1]["detected_types"] == "frequent_transaction"


def test_rules_switch_off(spark):
    rows = [{"producer_ts_ms": 0} for _ in range(8)]
    out = scored(spark, rows, RuleConfig(freq_threshold=0))
    assert all(r["detected_types"] == "" for r in out)


def _brute_history(path):
    rows = pq.read_table(path).to_pylist()
    events = [
        dict(key=r["card_id"] if r["card_id"] is not None else "UNKNOWN", t=r["producer_ts_ms"], order=(r["producer_ts_ms"], r["seq"]),
             lat=r["latitude"], lon=r["longitude"], value=r["transaction_value"], limit=r["spending_limit"])
        for r in rows if r["producer_ts_ms"] is not None
    ]
    return score_sequence(events)


@pytest.mark.parametrize("split_ms", [61_000, 3_600_000, 10**12])
def test_history_scoring_equals_sequential_rules(spark, sf001, split_ms):
    from cardsentry.sources import read_table

    expected = _brute_history(f"{sf001}/txn_history.parquet")
    got = R.score_transactions(read_table(spark, sf001, "txn_history"), RuleConfig(split_ms=split_ms)).collect()
    assert len(got) == len(expected)
    for r in got:
        hv, fr, lc, *_ = expected[(r["producer_ts_ms"], r["seq"])]
        assert (r["detected_types"], r["anomaly"], r["anomaly_type"]) == verdict(hv, fr, lc)


def test_travel_equals_sequential_on_odd_rows(spark, odd):
    from cardsentry.sources import read_table

    expected = _brute_history(f"{odd}/txn_history.parquet")
    got = R.card_travel(read_table(spark, odd, "txn_history"), RuleConfig(split_ms=61_000)).collect()
    seq_to_key = {k[1]: k for k in expected}
    for r in got:
        _, _, _, dist, gap, prev, _ = expected[seq_to_key[r["seq"]]]
        assert r["gap_ms"] == gap
        if dist is None:
            assert r["distance_km"] is None
        elif dist != dist:
            assert r["distance_km"] != r["distance_km"]
        else:
            assert r["distance_km"] == pytest.approx(dist, rel=1e-9, abs=1e-9)


def test_batch_plan_has_no_python_and_one_event_shuffle(spark, sf001):
    from cardsentry.sources import read_table

    df = R.score_transactions(read_table(spark, sf001, "txn_history"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange ") == 1 and "hashpartitioning(card_key" in plan and "Join" not in plan
