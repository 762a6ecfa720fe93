"""Small builders and comparisons shared by the tests."""

from __future__ import annotations

import math

from cardsentry.schemas import TXN_HISTORY


def history_rows(spark, rows):
    """Build a txn_history frame from dicts; missing fields are null."""
    names = [f.name for f in TXN_HISTORY.fields]
    defaults = {"transaction_value": 10.0, "spending_limit": 10000.0}
    data = []
    for i, r in enumerate(rows):
        full = {**defaults, "seq": i, "transaction_id": f"t{i}", "card_id": "card_a", "user_id": "user_a", **r}
        data.append(tuple(full.get(n) for n in names))
    return spark.createDataFrame(data, TXN_HISTORY)


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def sorted_rows(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))
