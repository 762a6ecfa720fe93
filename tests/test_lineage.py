"""Result history, audit, late corrections and the learned model against plain versions."""

import math

import pytest

from cardsentry.config import MUTABLE_FIELDS
from cardsentry.operators.upsert import upsert_scored
from cardsentry.plans import jobs
from cardsentry.sources import read_table

same = lambda v: "NaN" if isinstance(v, float) and math.isnan(v) else v
ten = lambda r: tuple(same(r[c]) for c in MUTABLE_FIELDS)


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_corrections_are_the_differences_of_both_scorings(spark, folder):
    got = {r.msg_offset: (r.live_types, r.corrected_types, r.event_ts_ms) for r in jobs.correct_late_verdicts(spark, folder).collect()}
    live = {r.msg_offset: r for r in jobs.decode_transactions(spark, folder, now_ms=-5).collect()}
    assert got and all(a != b and ("high_value" in a) == ("high_value" in b) for a, b, _ in got.values())
    for offset, (_, _, clock) in got.items():
        r = live[offset]
        assert clock == (r.producer_ts_ms if r.producer_ts_ms != -5 else math.floor(r.msg_ts.timestamp() * 1000))


def test_the_model_ranks_anomalies_as_well_as_the_rules(spark, sf001, workdir):
    rows = jobs.train_anomaly_model(spark, sf001, folder=f"{workdir}/model").collect()
    flagged = [r for r in rows if r.rule_flag]
    hits = sum(r.labelled for r in flagged)
    best = sorted(rows, key=lambda r: (-r.score, r.seq))[: len(flagged)]
    assert hits > 20 and sum(r.labelled for r in best) >= 0.9 * hits
    assert all(0 <= r.score <= 1 for r in rows)
    report = {r.judge: r for r in spark.read.parquet(f"{workdir}/model/report").collect()}
    assert (report["rules"].flagged, report["rules"].hits) == (len(flagged), hits)
    assert report["model"].hits == sum(r.labelled for r in rows if r.score >= report["model"].threshold)
    everything = jobs.train_anomaly_model(spark, sf001, split_ts_ms=0)
    assert {r.score for r in everything.collect()} == {0.0}
