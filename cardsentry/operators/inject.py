"""Planting labelled anomalies in existing transaction history, for back-tests.

Three recipes mirror how anomalous traffic looks: an amount above the card's
limit, a jump far away moments after a transaction, and a burst of five to
eight events tens of milliseconds apart.  Every decision and value comes from
:mod:`cardsentry.functions.draws`, keyed by ``(seed, seq, purpose)``, so the
same rows are picked on any cluster layout and each recipe picks the same rows
alone or combined.  Each input row expands in place into itself plus its
planted rows (one ``explode``), so planting never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.config import FREQUENT, HIGH_VALUE, LOCATION_CHANGE
from cardsentry.functions.draws import gaussian, uniform
from cardsentry.functions.geo import clamp_latitude, wrap_longitude
from cardsentry.schemas import INJECTED_COLUMNS

HIGH_VALUE_SHARE = 0.05
JUMP_SHARE = 1 / 60
BURST_SHARE = 1 / 60

_ROW_FIELDS = [c for c in INJECTED_COLUMNS if c != "origin"]


def _u(seed: int, purpose) -> Column:
    return uniform(seed, F.col("seq"), purpose)


def _row(origin: Column | str, **overrides: Column) -> Column:
    """The current row as a struct with ``origin`` and some fields replaced."""
    fields = []
    for c in INJECTED_COLUMNS:
        if c == "origin":
            fields.append((F.lit(origin) if isinstance(origin, str) else origin).alias("origin"))
        else:
            fields.append(overrides.get(c, F.col(c)).alias(c))
    return F.struct(*fields)


def high_value_pick(seed: int, fraction: float) -> Column:
    lim = F.col("spending_limit")
    return (_u(seed, "high_value") < F.lit(fraction)) & lim.isNotNull() & ~F.isnan(lim)


def high_value_amount(seed: int) -> Column:
    return F.round(F.col("spending_limit") * (F.lit(1.0) + F.lit(0.5) * _u(seed, "high_value_amount")), 2)


def _apply_high_value(df: DataFrame, seed: int, fraction: float) -> DataFrame:
    pick = high_value_pick(seed, fraction)
    return df.withColumns(
        {
            "transaction_value": F.when(pick, high_value_amount(seed)).otherwise(F.col("transaction_value")),
            "anomaly": F.when(pick, F.lit(HIGH_VALUE)).otherwise(F.col("anomaly")),
        }
    )


def _sign(seed: int, purpose: str) -> Column:
    return F.when(_u(seed, purpose) < 0.5, F.lit(-1.0)).otherwise(F.lit(1.0))


def jump_rows(seed: int, fraction: float) -> Column:
    """Array with the planted jump row of the current row, or empty."""
    pick = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & (_u(seed, "jump") < F.lit(fraction))
    jump = _row(
        "jump",
        transaction_id=F.concat(F.col("transaction_id"), F.lit("_jump")),
        producer_ts_ms=F.col("producer_ts_ms") + F.lit(20) + F.floor(F.lit(61) * _u(seed, "jump_gap")).cast("long"),
        latitude=clamp_latitude(F.col("latitude") + _sign(seed, "jump_lat_sign") * (F.lit(10.0) + F.lit(15.0) * _u(seed, "jump_lat"))),
        longitude=wrap_longitude(F.col("longitude") + _sign(seed, "jump_lon_sign") * (F.lit(10.0) + F.lit(15.0) * _u(seed, "jump_lon"))),
        anomaly=F.lit(LOCATION_CHANGE),
    )
    return F.when(pick, F.array(jump))


def burst_pick(seed: int, fraction: float) -> Column:
    return _u(seed, "burst") < F.lit(fraction)


def burst_rows(seed: int, fraction: float) -> Column:
    """Array with the 4 to 7 follow-up events of a picked burst, or empty."""
    size = F.lit(5) + F.floor(F.lit(4) * _u(seed, "burst_size")).cast("int")
    idx = F.sequence(F.lit(1), size - 1)

    def gap(j: Column) -> Column:
        return F.lit(20) + F.floor(F.lit(61) * uniform(seed, F.col("seq"), F.concat(F.lit("burst_gap_"), j.cast("string")))).cast("long")

    def event(i: Column) -> Column:
        offset = F.aggregate(F.sequence(F.lit(1), i), F.lit(0).cast("long"), lambda acc, j: acc + gap(j))
        lat = F.col("latitude") + F.lit(0.1) * gaussian(seed, F.col("seq"), "lat", i)
        lon = F.col("longitude") + F.lit(0.1) * gaussian(seed, F.col("seq"), "lon", i)
        value = F.round(F.lit(1.0) + F.lit(999.0) * uniform(seed, F.col("seq"), F.concat(F.lit("burst_value_"), i.cast("string"))), 2)
        return _row(
            F.concat(F.lit("burst_"), i.cast("string")),
            transaction_id=F.concat(F.col("transaction_id"), F.lit("_b"), i.cast("string")),
            producer_ts_ms=F.col("producer_ts_ms") + offset,
            latitude=clamp_latitude(lat),
            longitude=wrap_longitude(lon),
            transaction_value=value,
            anomaly=F.lit(None).cast("string"),
        )

    return F.when(burst_pick(seed, fraction), F.transform(idx, event))


def _expand(df: DataFrame, original: Column, *added: Column) -> DataFrame:
    none = F.filter(F.array(original), lambda r: F.lit(False))
    parts = [F.array(original)] + [F.coalesce(a, none) for a in added]
    return df.select(F.explode(F.concat(*parts)).alias("_r")).select("_r.*").select(*INJECTED_COLUMNS)


def inject_high_value(history: DataFrame, seed: int = 42, fraction: float = HIGH_VALUE_SHARE) -> DataFrame:
    planted = _apply_high_value(history, seed, fraction)
    return planted.select(F.lit("original").alias("origin"), *_ROW_FIELDS).select(*INJECTED_COLUMNS)


def inject_location_jump(history: DataFrame, seed: int = 42, fraction: float = JUMP_SHARE) -> DataFrame:
    return _expand(history, _row("original"), jump_rows(seed, fraction))


def inject_burst(history: DataFrame, seed: int = 42, fraction: float = BURST_SHARE) -> DataFrame:
    relabel = F.when(burst_pick(seed, fraction), F.lit(FREQUENT)).otherwise(F.col("anomaly"))
    return _expand(history, _row("original", anomaly=relabel), burst_rows(seed, fraction))


def inject_all_anomalies(history: DataFrame, seed: int = 42) -> DataFrame:
    """High values first; then jumps and bursts on the rows as they stand after it."""
    planted = _apply_high_value(history, seed, HIGH_VALUE_SHARE)
    relabel = F.when(burst_pick(seed, BURST_SHARE), F.lit(FREQUENT)).otherwise(F.col("anomaly"))
    return _expand(planted, _row("original", anomaly=relabel), jump_rows(seed, JUMP_SHARE), burst_rows(seed, BURST_SHARE))


# DuckDB statement over a view ``txn_history`` for the default seed and share.
INJECT_HIGH_VALUE_SQL = """
WITH u AS (
  SELECT *,
         CAST(('0x' || substr(md5('42:' || CAST(seq AS VARCHAR) || ':high_value'), 1, 8)) AS UBIGINT) / 4294967296.0 AS u_pick,
         CAST(('0x' || substr(md5('42:' || CAST(seq AS VARCHAR) || ':high_value_amount'), 1, 8)) AS UBIGINT) / 4294967296.0 AS u_amount
  FROM txn_history
), p AS (
  SELECT *, u_pick < 0.05 AND spending_limit IS NOT NULL AND NOT isnan(spending_limit) AS picked FROM u
)
SELECT seq, 'original' AS origin, transaction_id, producer_ts_ms, card_id, user_id, latitude, longitude,
       CASE WHEN picked THEN round(spending_limit * (1 + 0.5 * u_amount), 2) ELSE transaction_value END AS transaction_value,
       spending_limit,
       CASE WHEN picked THEN 'high_value' ELSE anomaly END AS anomaly
FROM p
"""
