"""Planting labelled anomalies: reproducible draws and the shape of planted rows."""

import hashlib

import duckdb
import pytest
from helpers import history_rows, rows_of, sorted_rows

from cardsentry.operators import inject as I
from cardsentry.sources import read_table


def u(seed, seq, purpose):
    return int(hashlib.md5(f"{seed}:{seq}:{purpose}".encode()).hexdigest()[:8], 16) / 2**32


def test_draws_match_md5(spark):
    from pyspark.sql import functions as F

    from cardsentry.functions.draws import uniform

    got = [r[0] for r in spark.range(5).select(uniform(42, F.col("id"), "high_value")).collect()]
    assert got == pytest.approx([u(42, i, "high_value") for i in range(5)])


def test_high_value_matches_sql(spark, sf001):
    got = rows_of(I.inject_high_value(read_table(spark, sf001, "txn_history")))
    con = duckdb.connect()
    con.execute(f"create view txn_history as select * from '{sf001}/txn_history.parquet'")
    assert got == sorted_rows(con.execute(I.INJECT_HIGH_VALUE_SQL).fetchall())


def test_burst_rows(spark):
    rows = [{"producer_ts_ms": 1000 * i, "latitude": 10.0, "longitude": 179.99} for i in range(400)]
    out = I.inject_burst(history_rows(spark, rows), seed=7, fraction=0.05).collect()
    picked = {s for s in range(400) if u(7, s, "burst") < 0.05}
    assert picked
    for s in picked:
        mine = sorted((r for r in out if r["seq"] == s), key=lambda r: r["producer_ts_ms"])
        k = 5 + int(4 * u(7, s, "burst_size"))
        assert len(mine) == k
        assert mine[0]["origin"] == "original" and mine[0]["anomaly"] == "frequent_transaction"
        assert all(r["anomaly"] is None for r in mine[1:])
        gaps = [b["producer_ts_ms"] - a["producer_ts_ms"] for a, b in zip(mine, mine[1:])]
        assert gaps == [20 + int(61 * u(7, s, f"burst_gap_{i}")) for i in range(1, k)]
        assert all(-180 <= r["longitude"] < 180 for r in mine)


def test_jump_and_combined_pick_same_rows(spark, sf001):
    h = read_table(spark, sf001, "txn_history")
    alone = {r["seq"] for r in I.inject_location_jump(h).where("origin = 'jump'").collect()}
    combined = I.inject_all_anomalies(h)
    assert {r["seq"] for r in combined.where("origin = 'jump'").collect()} == alone
    keys = combined.groupBy("seq", "origin").count().where("count > 1").count()
    assert keys == 0
    assert combined.where("origin = 'original'").count() == h.count()
