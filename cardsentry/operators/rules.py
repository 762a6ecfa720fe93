"""The three per-card rules in batch, computed with window functions.

A card's events are ordered by ``(t, order...)`` where ``t`` is the rule clock
in epoch milliseconds.  Two pieces of history are attached to every event:

* the clock of the event ``n - 1`` places back (rule 2 fires when it lies
  within the trailing window), and
* the latest earlier event of the card with both coordinates (rule 3 compares
  the distance and the gap to it).

A busy card (one card may carry a large share of all traffic) must not land in
one task.  Each card's timeline is therefore cut into slices of
``RuleConfig.split_ms``; the window runs per ``(card, slice)``.  The rules look
back no further than their own time windows, so the events of the longest window
before a slice are copied into it as read-only context.  The result is exactly
that of one window per card, with one shuffle of the events and no join.

Where the previous located event counts at any age, the latest one of every earlier
slice is carried in through a per-slice summary that is joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.config import DEFAULT_LIMIT, DEFAULT_VALUE, RuleConfig
from cardsentry.functions.geo import haversine_km
from cardsentry.functions.verdict import high_value, verdict_columns

_HELPERS = ("_located", "_s0", "_s", "_ctx", "_prev_in", "_carry")

# What tells a topic's messages apart: offsets count per partition.
MESSAGE_ID = ("msg_partition", "msg_offset")

# Slice number of saved state: before every slice of real events.
SEED_SLICE = -(2**62)


def attach_history(
    events: DataFrame,
    cfg: RuleConfig,
    key: str,
    clock: str,
    order: Sequence[str],
    lags: Sequence[int] = (),
    context_ms: int | None = None,
    window_events_ms: int | None = None,
    dedupe_on: Sequence[str] | None = None,
    seed_locations: DataFrame | None = None,
    carry_in: bool = True,
) -> DataFrame:
    """Adds per-event history columns.

    ``_lag_<k>``: clock of the event ``k`` places back in the card's order.
    Exact whenever that event is at most ``context_ms`` older (the default is
    the frequency window), which is all rule 2 needs; null otherwise.
    ``_prev``: struct ``(t, lat, lon)`` of the latest earlier located event of
    the card; null for events that are not located.  It is exact at any age, or
    without ``carry_in`` whenever it is at most ``context_ms`` older; then a missing
    or older one means that there is none so close.
    ``_window_events`` (when ``window_events_ms`` is given): events of the card
    at or before this one with a clock of at least ``t - window_events_ms``.
    ``dedupe_on``: columns whose repeated values are copies of one event;
    copies are removed after the shuffle, so no extra exchange is needed.

    Saved state from an earlier run can seed the history: rows with a true
    ``_seed`` column count as earlier events for the lags but are never
    located and never returned, and ``seed_locations`` (``key, t, lat, lon``)
    gives each key a located event before all of its own.
    """
    if context_ms is None:
        context_ms = cfg.freq_window_ms if cfg.freq_on else 0
    if window_events_ms is not None:
        context_ms = max(context_ms, window_events_ms)
    slice_ms = max(cfg.slice_ms, context_ms, 1)
    t = F.col(clock)
    lat, lon = F.col("latitude"), F.col("longitude")

    seeded = "_seed" in events.columns
    not_seed = ~F.col("_seed") if seeded else F.lit(True)
    x = events.withColumn("_located", lat.isNotNull() & lon.isNotNull() & not_seed).withColumn(
        "_s0", F.floor(t / F.lit(slice_ms)).cast("long")
    )
    pre = x
    if context_ms > 0:
        boundary = (F.col("_s0") + 1) * F.lit(slice_ms) - F.lit(context_ms)
        slices = F.when(t >= boundary, F.array(F.col("_s0"), F.col("_s0") + 1)).otherwise(F.array(F.col("_s0")))
        x = x.withColumn("_s", F.explode(slices))
    else:
        x = x.withColumn("_s", F.col("_s0"))
    x = x.withColumn("_ctx", F.col("_s") != F.col("_s0")).repartition(key, "_s")
    if dedupe_on:
        x = x.dropDuplicates([key, "_s", *(c for c in dedupe_on if c in x.columns)])

    order_cols = [F.col(c) for c in order]
    w = Window.partitionBy(key, "_s").orderBy(t, *order_cols)
    own_loc = F.when(F.col("_located") & (~F.col("_ctx") if carry_in else F.lit(True)), F.struct(t.alias("t"), lat.alias("lat"), lon.alias("lon")))
    h = x.withColumn("_prev_in", F.last(own_loc, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)))
    for k in lags:
        if k > 0:
            h = h.withColumn(f"_lag_{k}", F.lag(t, k).over(w))
        else:
            h = h.withColumn(f"_lag_{k}", t)
    if window_events_ms is not None:
        w_t = Window.partitionBy(key, "_s").orderBy(t)
        before = F.count(F.lit(1)).over(w_t.rangeBetween(Window.unboundedPreceding, -(int(window_events_ms) + 1)))
        h = h.withColumn("_window_events", F.row_number().over(w) - before)

    if not carry_in:
        out = h.where(~F.col("_ctx") & not_seed).withColumn("_prev", F.when(F.col("_located"), F.col("_prev_in")))
        return out.drop(*_HELPERS, *(["_seed"] if seeded else []))

    # Latest located event of each slice, aggregated before its shuffle (map-side
    # partial maxima), then carried forward over the card's slices.
    last_of_slice = (
        pre.where(F.col("_located"))
        .groupBy(key, F.col("_s0").alias("_s"))
        .agg(F.max(F.struct(t.alias("t"), *[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], lat.alias("lat"), lon.alias("lon"))).alias("_last"))
    )
    if seed_locations is not None:
        order_types = dict(events.dtypes)
        seeds = seed_locations.select(
            F.col(key),
            F.lit(SEED_SLICE).cast("long").alias("_s"),
            F.struct(
                F.col("t").cast("long").alias("t"),
                *[F.lit(None).cast(order_types[c]).alias(f"o{i}") for i, c in enumerate(order)],
                F.col("lat").cast("double").alias("lat"),
                F.col("lon").cast("double").alias("lon"),
            ).alias("_last"),
        )
        last_of_slice = last_of_slice.unionByName(seeds)
    w_slices = Window.partitionBy(key).orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_of_slice.select(
        key,
        "_s",
        F.last(F.struct(F.col("_last.t").alias("t"), F.col("_last.lat").alias("lat"), F.col("_last.lon").alias("lon")), ignorenulls=True)
        .over(w_slices)
        .alias("_carry"),
    )

    out = (
        h.where(~F.col("_ctx") & not_seed)
        .join(carry, [key, "_s"], "left")
        .withColumn("_prev", F.when(F.col("_located"), F.coalesce(F.col("_prev_in"), F.col("_carry"))))
    )
    return out.drop(*_HELPERS, *(["_seed"] if seeded else []))


def travel_columns(clock: str) -> dict[str, Column]:
    """prev_lat, prev_lon, gap_ms and distance_km from ``_prev``."""
    prev = F.col("_prev")
    return {
        "prev_lat": prev["lat"],
        "prev_lon": prev["lon"],
        "gap_ms": (F.col(clock) - prev["t"]).cast("long"),
        "distance_km": F.when(prev.isNotNull(), haversine_km(prev["lat"], prev["lon"], F.col("latitude"), F.col("longitude"))),
    }


def frequent_flag(cfg: RuleConfig, clock: str, threshold: int | None = None, window_ms: int | None = None) -> Column:
    threshold = cfg.freq_threshold if threshold is None else threshold
    window_ms = cfg.freq_window_ms if window_ms is None else window_ms
    if threshold <= 0 or window_ms <= 0:
        return F.lit(False)
    lag = F.col(f"_lag_{threshold - 1}")
    return F.coalesce(lag >= F.col(clock) - F.lit(window_ms), F.lit(False))


def location_flag(clock: str, distance_km: float, window_ms: int) -> Column:
    if distance_km <= 0 or window_ms <= 0:
        return F.lit(False)
    travel = travel_columns(clock)
    d, gap = travel["distance_km"], travel["gap_ms"]
    return F.coalesce((gap <= F.lit(window_ms)) & ~F.isnan(d) & (d >= F.lit(float(distance_km))), F.lit(False))


def score_events(
    events: DataFrame,
    cfg: RuleConfig,
    key: str,
    clock: str,
    order: Sequence[str],
    dedupe_on: Sequence[str] | None = None,
    seed_locations: DataFrame | None = None,
) -> DataFrame:
    """All three rules and the verdict; adds anomaly, anomaly_type and detected_types.

    ``transaction_value`` and ``spending_limit`` are compared with their
    defaults (0.0 and 1e12) standing in for nulls; the columns are kept as they are.
    """
    lags = [cfg.freq_threshold - 1] if cfg.freq_on else []
    seeded = seed_locations is not None
    ctx = max(cfg.freq_window_ms if cfg.freq_on else 0, cfg.loc_window_ms if cfg.loc_on and not seeded else 0)
    h = attach_history(events, cfg, key, clock, order, lags=lags, context_ms=ctx, dedupe_on=dedupe_on, seed_locations=seed_locations, carry_in=seeded)
    hv = high_value(
        F.coalesce(F.col("transaction_value"), F.lit(DEFAULT_VALUE)),
        F.coalesce(F.col("spending_limit"), F.lit(DEFAULT_LIMIT)),
    )
    fr = frequent_flag(cfg, clock)
    lc = location_flag(clock, cfg.loc_distance_km, cfg.loc_window_ms)
    scored = h.withColumns({"_hv": hv, "_fr": fr, "_lc": lc})
    scored = scored.withColumns(verdict_columns(F.col("_hv"), F.col("_fr"), F.col("_lc")))
    return scored.drop("_prev", *[f"_lag_{k}" for k in lags])


def history_events(history: DataFrame) -> DataFrame:
    """Typed history rows ready for scoring: rows without producer time are left out."""
    return (
        history.where(F.col("producer_ts_ms").isNotNull())
        .withColumn("card_key", F.coalesce(F.col("card_id"), F.lit("UNKNOWN")))
        .withColumnRenamed("anomaly", "ground_truth_anomaly")
    )


def flag_high_value(history: DataFrame) -> DataFrame:
    """Rule 1 per history row: amount strictly above limit (null amount 0.0, null limit 1e12)."""
    return history.select(
        "seq",
        high_value(
            F.coalesce(F.col("transaction_value"), F.lit(DEFAULT_VALUE)),
            F.coalesce(F.col("spending_limit"), F.lit(DEFAULT_LIMIT)),
        ).alias("high_value"),
    )


def flag_frequent(history: DataFrame, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """Rule 2 per history row, with the count of events in the trailing window."""
    events = history_events(history)
    if not cfg.freq_on:
        h = attach_history(events, cfg, "card_key", "producer_ts_ms", ["seq"], window_events_ms=60_000)
        return h.select("seq", "card_key", F.col("_window_events").cast("long").alias("window_events"), F.lit(False).alias("frequent"))
    h = attach_history(events, cfg, "card_key", "producer_ts_ms", ["seq"], window_events_ms=cfg.freq_window_ms)
    return h.select(
        "seq",
        "card_key",
        F.col("_window_events").cast("long").alias("window_events"),
        (F.col("_window_events") >= F.lit(cfg.freq_threshold)).alias("frequent"),
    )


def card_travel(history: DataFrame, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """Distance and gap to the card's previous located event, per history row."""
    events = history_events(history)
    h = attach_history(events, cfg, "card_key", "producer_ts_ms", ["seq"], context_ms=0)
    return h.select("seq", "card_key", *[c.alias(n) for n, c in travel_columns("producer_ts_ms").items()])


def flag_location_change(history: DataFrame, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """Rule 3 per history row: at least ``loc_distance_km`` within ``loc_window_min`` of the previous located event."""
    events = history_events(history)
    h = attach_history(events, cfg, "card_key", "producer_ts_ms", ["seq"], context_ms=cfg.loc_window_ms if cfg.loc_on else 0, carry_in=False)
    return h.select("seq", location_flag("producer_ts_ms", cfg.loc_distance_km, cfg.loc_window_ms).alias("location_change"))


def score_transactions(history: DataFrame, cfg: RuleConfig = RuleConfig(), order: Sequence[str] = ("seq",)) -> DataFrame:
    """Batch scoring of typed history: one scored row per record with a producer time."""
    from cardsentry.schemas import SCORED_HISTORY_COLUMNS

    scored = score_events(history_events(history), cfg, "card_key", "producer_ts_ms", list(order))
    return scored.select(*SCORED_HISTORY_COLUMNS, *[c for c in order if c not in SCORED_HISTORY_COLUMNS])


# DuckDB statements over a view ``txn_history`` that state the same results
# with default settings, using one window per card.

_HISTORY_WINDOW_SQL = """
WITH e AS (
  SELECT *, coalesce(card_id, 'UNKNOWN') AS card_key
  FROM txn_history WHERE producer_ts_ms IS NOT NULL
), h AS (
  SELECT *,
         lag(producer_ts_ms, 5) OVER w AS lag5,
         last_value(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL
                         THEN struct_pack(t := producer_ts_ms, lat := latitude, lon := longitude) END IGNORE NULLS)
           OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM e
  WINDOW w AS (PARTITION BY card_key ORDER BY producer_ts_ms, seq)
), d AS (
  SELECT *,
         CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL AND prev IS NOT NULL THEN
           pow(sin(radians(latitude - prev.lat) / 2), 2)
           + cos(radians(prev.lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - prev.lon) / 2), 2)
         END AS hav,
         CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN producer_ts_ms - prev.t END AS gap_ms
  FROM h
), f AS (
  SELECT *,
         CASE WHEN isnan(hav) THEN CAST('NaN' AS DOUBLE)
              ELSE 2 * 6371.0 * asin(sqrt(least(greatest(hav, 0.0), 1.0))) END AS distance_km,
         coalesce(coalesce(transaction_value, 0.0) > coalesce(spending_limit, 1e12)
                  AND NOT isnan(coalesce(transaction_value, 0.0)) AND NOT isnan(coalesce(spending_limit, 1e12)), false) AS hv,
         coalesce(lag5 >= producer_ts_ms - 60000, false) AS fr
  FROM d
), g AS (
  SELECT *, coalesce(gap_ms <= 900000 AND NOT isnan(distance_km) AND distance_km >= 1500.0, false) AS lc
  FROM f
)
"""

FLAG_HIGH_VALUE_SQL = """
SELECT seq,
       coalesce(coalesce(transaction_value, 0.0) > coalesce(spending_limit, 1e12)
                AND NOT isnan(coalesce(transaction_value, 0.0)) AND NOT isnan(coalesce(spending_limit, 1e12)), false) AS high_value
FROM txn_history
"""

FLAG_FREQUENT_SQL = """
WITH e AS (
  SELECT seq, producer_ts_ms, coalesce(card_id, 'UNKNOWN') AS card_key
  FROM txn_history WHERE producer_ts_ms IS NOT NULL
), c AS (
  SELECT seq, card_key,
         row_number() OVER (PARTITION BY card_key ORDER BY producer_ts_ms, seq)
         - count(*) OVER (PARTITION BY card_key ORDER BY producer_ts_ms
                          RANGE BETWEEN UNBOUNDED PRECEDING AND 60001 PRECEDING) AS window_events
  FROM e
)
SELECT seq, card_key, CAST(window_events AS BIGINT) AS window_events, window_events >= 6 AS frequent FROM c
"""

CARD_TRAVEL_SQL = _HISTORY_WINDOW_SQL + """
SELECT seq, card_key,
       CASE WHEN gap_ms IS NOT NULL THEN prev.lat END AS prev_lat,
       CASE WHEN gap_ms IS NOT NULL THEN prev.lon END AS prev_lon,
       CAST(gap_ms AS BIGINT) AS gap_ms,
       CASE WHEN gap_ms IS NOT NULL THEN distance_km END AS distance_km
FROM g
"""

FLAG_LOCATION_CHANGE_SQL = _HISTORY_WINDOW_SQL + "SELECT seq, lc AS location_change FROM g"

SCORE_TRANSACTIONS_SQL = _HISTORY_WINDOW_SQL + """
SELECT seq, transaction_id, producer_ts_ms, card_id, card_key, user_id, latitude, longitude,
       transaction_value, spending_limit, anomaly AS ground_truth_anomaly,
       hv OR fr OR lc AS anomaly,
       CASE WHEN hv THEN 'high_value' WHEN fr THEN 'frequent_transaction' WHEN lc THEN 'location_change' END AS anomaly_type,
       concat_ws(',', CASE WHEN hv THEN 'high_value' END, CASE WHEN fr THEN 'frequent_transaction' END,
                 CASE WHEN lc THEN 'location_change' END) AS detected_types
FROM g
"""
