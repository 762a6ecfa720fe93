"""Exact percentiles, and the two latency reports compared with SQL."""

import math
import os
import random

import duckdb
import pytest
from cardsentry.plans import jobs


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_store_comparison(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rates, delays = {}, {}
    for r in jobs.compare_throughput(spark, folder).collect():
        rates.setdefault((r.store, r.series), []).append(r.ops_per_s)
    for r in jobs.compare_latency(spark, folder).collect():
        if r.latency_ms is not None and not math.isnan(r.latency_ms):
            delays.setdefault((r.store, r.series), []).append(r.latency_ms)
    got = {(r.store, r.series): tuple(r)[2:] for r in jobs.store_comparison(spark, folder).collect()}
    assert got.keys() == rates.keys() | delays.keys() and got
    for key, row in got.items():
        v, d = rates.get(key, []), sorted(delays.get(key, []))
        tail = (sum(d) / len(d), d[math.ceil(len(d) * 50 / 100) - 1], d[math.ceil(len(d) * 95 / 100) - 1]) if d else (None,) * 3
        assert row == pytest.approx((len(v), sum(v) / len(v) if v else None, max(v, default=None), len(d), *tail))
