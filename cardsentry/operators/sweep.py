"""Scoring labelled history under a grid of rule settings in one pass.

The history each rule needs does not depend on its thresholds: the clocks of
the few events before each event, and the previous located event with its
gap and distance.  They are attached once (one shuffle); every setting is then
a set of Column predicates, and all confusion counts come from one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.config import DEFAULT_LIMIT, DEFAULT_VALUE, RuleConfig
from cardsentry.functions.verdict import high_value
from cardsentry.operators.evaluate import prediction, rate_columns, truth
from cardsentry.operators.rules import attach_history, history_events, travel_columns

# (freq_threshold, freq_window_sec, loc_distance_km, loc_window_min): the
# frequency thresholds at the default location setting, then every distance
# and window at the default frequency setting; the default appears once.
SWEEP_GRID = tuple(
    dict.fromkeys(
        [(n, 60, 1500.0, 15) for n in (4, 5, 6, 7, 8)]
        + [(6, 60, d, m) for d in (1000.0, 1250.0, 1500.0, 2000.0) for m in (5, 15, 30)]
    )
)


def parameter_sweep(history: DataFrame, grid: Sequence[tuple] = SWEEP_GRID, split_ms: int = RuleConfig().split_ms) -> DataFrame:
    events = history_events(history)
    lags = sorted({n - 1 for n, w, _, _ in grid if n > 0 and w > 0})
    context = max([w * 1000 for n, w, _, _ in grid if n > 0 and w > 0] or [0])
    base = RuleConfig(split_ms=split_ms)
    h = attach_history(events, base, "card_key", "producer_ts_ms", ["seq"], lags=lags, context_ms=context)
    # Distance and gap are computed here once, not again for each setting.
    h = h.withColumns(travel_columns("producer_ts_ms"))
    hv = high_value(
        F.coalesce(F.col("transaction_value"), F.lit(DEFAULT_VALUE)),
        F.coalesce(F.col("spending_limit"), F.lit(DEFAULT_LIMIT)),
    )
    t = F.col("producer_ts_ms")
    y = truth(F.col("ground_truth_anomaly"))
    aggs = []
    for i, (n, w, d, m) in enumerate(grid):
        fr = F.coalesce(F.col(f"_lag_{n - 1}") >= t - F.lit(w * 1000), F.lit(False)) if n > 0 and w > 0 else F.lit(False)
        km = F.col("distance_km")
        lc = F.coalesce((F.col("gap_ms") <= m * 60_000) & ~F.isnan(km) & (km >= float(d)), F.lit(False)) if d > 0 and m > 0 else F.lit(False)
        p = prediction(hv | fr | lc)
        aggs += [
            F.count_if(y & p).cast("long").alias(f"tp{i}"),
            F.count_if(~y & p).cast("long").alias(f"fp{i}"),
            F.count_if(~y & ~p).cast("long").alias(f"tn{i}"),
            F.count_if(y & ~p).cast("long").alias(f"fn{i}"),
        ]
    counts = h.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(n).cast("int").alias("freq_threshold"),
                    F.lit(w).cast("int").alias("freq_window_sec"),
                    F.lit(float(d)).alias("loc_distance_km"),
                    F.lit(m).cast("int").alias("loc_window_min"),
                    F.col(f"tp{i}").alias("tp"),
                    F.col(f"fp{i}").alias("fp"),
                    F.col(f"tn{i}").alias("tn"),
                    F.col(f"fn{i}").alias("fn"),
                )
                for i, (n, w, d, m) in enumerate(grid)
            ]
        )
    )
    out = counts.select(rows.alias("r")).select("r.*")
    rates = rate_columns(F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn"))
    return out.select(
        "freq_threshold", "freq_window_sec", "loc_distance_km", "loc_window_min", "tp", "fp", "tn", "fn",
        rates["precision"].alias("precision"), rates["recall"].alias("recall"), rates["f1"].alias("f1"),
    )
