"""The scheduled scoring job on messages made up for the test."""

import datetime as dt
import json

import pytest
from test_late_messages import land

from cardsentry.config import RuleConfig
from cardsentry.operators.messages import score_messages
from cardsentry.operators.upsert import upsert_scored
from cardsentry.plans import daily, jobs
from cardsentry.schemas import RESULT_STORE
from cardsentry.sources import read_table

MIDNIGHT = dt.datetime(2026, 11, 3, tzinfo=dt.timezone.utc)


def message(offset, seconds, text=None, **fields):
    """A message so many seconds after midnight."""
    value = {"transaction_id": f"t{offset}", "card_id": "card_a", "producer_ts_ms": 0, "transaction_value": 1.0, "spending_limit": 5.0, **fields}
    return (offset, 0, MIDNIGHT + dt.timedelta(seconds=seconds), None, text or json.dumps(value))


@pytest.fixture()
def tables(spark, workdir):
    place = lambda lat: {"latitude": lat, "longitude": 0.0}
    day_1 = [message(i, i - 4) for i in range(4)] + [message(90, -1, "broken"), message(91, -1, location=place(0.0), card_id="card_b")]
    day_2 = [message(100 + i, i) for i in range(3)] + [message(103, 3, location=place(40.0), card_id="card_b"), message(104, 4, transaction_id="")]
    day_4 = [message(200, 200_000, transaction_id="t1", transaction_value=9.0)]
    land(spark, f"{workdir}/txn_messages.parquet", [day_1 + day_1[:1], day_2, day_4])
    spark.createDataFrame([("old", *[None] * 12, MIDNIGHT)], RESULT_STORE).write.parquet(f"{workdir}/result_store.parquet")
    return workdir


def test_runs_take_up_where_the_last_one_stopped(spark, tables):
    ledger = jobs.daily_scoring_runs(spark, tables, now_ms=0, folder=f"{tables}/runs")
    day = lambda n: dt.date(2026, 11, n)
    # A burst and a jump across midnight are flagged on the second day.
    expected = [(day(2), 6, 1, 0, 5, 6), (day(3), 5, 0, 4, 4, 10), (day(5), 1, 0, 1, 0, 10)]
    assert sorted(map(tuple, ledger.collect())) == expected
    runs = sorted(r.folder for r in daily.read_ledger(spark, f"{tables}/runs").collect())
    flags = {(r.msg_offset, r.detected_types) for f in runs for r in spark.read.parquet(f"{f}/scored").collect()}
    whole = score_messages(read_table(spark, tables, "txn_messages"), 0)
    assert flags == {(r.msg_offset, r.detected_types) for r in whole.collect()}

    again = jobs.daily_scoring_runs(spark, tables, now_ms=0, folder=f"{tables}/runs")
    assert sorted(map(tuple, again.collect())) == expected
    assert sorted(r.folder for r in daily.read_ledger(spark, f"{tables}/runs").collect()) == runs


def test_a_run_cut_short_is_done_anew_and_late_messages_are_not_lost(spark, tables, monkeypatch):
    messages, stored = read_table(spark, tables, "txn_messages"), read_table(spark, tables, "result_store")
    run = lambda day: tuple(daily.run_day(spark, messages, stored, f"{tables}/runs", dt.date(2026, 11, day), RuleConfig(), 0))[1:6]
    assert run(2) == (6, 1, 0, 5, 6)
    with monkeypatch.context() as m:
        m.setattr(daily, "_offsets_read", lambda *a: 1 / 0)  # stops the run just before it is entered in the ledger
        with pytest.raises(ZeroDivisionError):
            run(3)
    land(spark, f"{tables}/txn_messages.parquet", [[message(95, -5, card_id="card_c")]])
    messages = read_table(spark, tables, "txn_messages")
    assert run(3) == (6, 0, 4, 5, 11)
    with pytest.raises(ValueError, match="before the last"):
        run(1)
