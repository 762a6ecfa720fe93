"""Incidents and episodes against plain sequential versions."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cardsentry.config import RULE_ORDER
from cardsentry.operators.episodes import grade_episodes
from cardsentry.operators.incidents import COOLDOWNS_MS, incidents
from cardsentry.operators.messages import score_messages
from cardsentry.operators.rules import history_events, score_events
from cardsentry.config import RuleConfig
from cardsentry.sources import read_table

START = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)


def plain_incidents(rows):
    found, open_ = {}, {}
    for r in sorted(rows, key=lambda r: r.msg_offset):
        for rule in filter(None, r.detected_types.split(",")):
            t, chain = r.msg_ts.timestamp() * 1000, (r.card_key, rule)
            if rule not in COOLDOWNS_MS or chain not in open_ or t - open_[chain][1] >= COOLDOWNS_MS[rule]:
                open_[chain] = (r.msg_offset, t)
                found[rule, r.msg_offset] = [r.card_key, r.msg_ts, None, 0, 0.0]
            one = found[rule, open_[chain][0]]
            one[2], one[3], one[4] = r.msg_ts, one[3] + 1, one[4] + r.transaction_value
    return found


def check_incidents(spark, scored, workdir):
    got = {(r.anomaly_type, r.first_offset): [r.card_key, r.started_at, r.last_alert_at, r.alerts, r.total_value] for r in incidents(scored, workdir).collect()}
    want = plain_incidents(scored.collect())
    assert got.keys() == want.keys()
    for key, one in got.items():
        assert one[:4] == want[key][:4] and one[4] == pytest.approx(want[key][4])
    return got


def test_chains_of_busy_and_calm_cards(spark, workdir):
    # Made-up alerts: one card fires every few seconds for hours, others now and then.
    rng, rows, clock = random.Random(3), [], 0.0
    for i in range(4000):
        clock += rng.choice([0, 0.5, 5, 10, 30])
        card = rng.choice(["busy"] * 6 + ["a", "b", "UNKNOWN"])
        rows.append((card, i, START + dt.timedelta(seconds=clock), ",".join(r for r in RULE_ORDER if rng.random() < 0.6), rng.uniform(-5, 50)))
    rows += [("edge", 5000 + i, START + dt.timedelta(seconds=s), "frequent_transaction", 1.0) for i, s in enumerate((3599, 3600, 3689, 3690, 7200, 7290, 7379.999))]
    scored = spark.createDataFrame(rows, "card_key string, msg_offset bigint, msg_ts timestamp, detected_types string, transaction_value double").repartition(6)
    assert len(check_incidents(spark, scored, workdir)) > 300


def test_no_alerts_are_broadcast(spark, workdir):
    # Made-up alerts of one card, every 50 seconds.  Any broadcast is over the limit set here.
    rows = [("a", i, START + dt.timedelta(seconds=50 * i), "frequent_transaction,location_change", 1.0) for i in range(30)]
    scored = spark.createDataFrame(rows, "card_key string, msg_offset bigint, msg_ts timestamp, detected_types string, transaction_value double")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        check_incidents(spark, scored, workdir)
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_incidents_of_the_topic(spark, request, tables, workdir):
    scored = score_messages(read_table(spark, request.getfixturevalue(tables), "txn_messages"), 0, keep=("msg_ts",))
    scored.write.parquet(f"{workdir}/scored")
    check_incidents(spark, spark.read.parquet(f"{workdir}/scored"), f"{workdir}/run")


def plain_grades(rows, window=60_000):
    out = {}
    for rule in RULE_ORDER:
        cards = {}
        for r in sorted(rows, key=lambda r: (r.producer_ts_ms, r.seq)):
            cards.setdefault(r.card_key, []).append((r.producer_ts_ms, r.ground_truth_anomaly == rule, rule in r.detected_types.split(",")))
        cases = alarms = false = 0
        delays = []
        for card in cards.values():
            for i, (t, case, alarm) in enumerate(card):
                cases, alarms = cases + case, alarms + alarm
                answer = next((u for u, _, a in card[i:] if a), None) if case else None
                if answer is not None and answer - t <= window:
                    delays.append(answer - t)
                false += alarm and not any(c and t - u <= window for u, c, _ in card[: i + 1])
        share = lambda a, b: a / b if b else 0.0
        out[rule] = (cases, len(delays), alarms, false, share(len(delays), cases), share(alarms - false, alarms), sum(delays) / len(delays) if delays else None)
    return out


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_episode_grades(spark, request, tables):
    scored = score_events(history_events(read_table(spark, request.getfixturevalue(tables), "txn_history")), RuleConfig(), "card_key", "producer_ts_ms", ["seq"])
    got = {r[0]: tuple(r)[1:] for r in grade_episodes(scored).collect()}
    want = plain_grades(scored.collect())
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_episodes_of_close_cases_and_an_empty_table(spark):
    # Made-up history: cases and alarms at the window's edge, across an hour, and at equal times.
    hour = 3_600_000
    rows = [(hour - 1, "high_value", ""), (hour + 59_999, None, "high_value"), (hour + 60_000, None, "high_value"), (2 * hour, "location_change", ""), (2 * hour, None, "location_change"), (2 * hour, None, "location_change,frequent_transaction"), (5 * hour, "other", "")]
    table = spark.createDataFrame([("a", t, i, g, d) for i, (t, g, d) in enumerate(rows)], "card_key string, producer_ts_ms bigint, seq bigint, ground_truth_anomaly string, detected_types string")
    assert {r[0]: tuple(r)[1:] for r in grade_episodes(table).collect()} == plain_grades(table.collect())
    assert {tuple(r)[1:] for r in grade_episodes(table.where(F.lit(False))).collect()} == {(0, 0, 0, 0, 0.0, 0.0, None)}
