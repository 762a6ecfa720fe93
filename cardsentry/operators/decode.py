"""Checking and decoding raw transaction messages.

Every raw message is parsed once into a VARIANT.  A message is accepted when
its text is a JSON object whose ``location`` field can be read as a location;
accepted messages are decoded with the detector's lenient defaults: a missing
or unreadable amount is 0.0, a missing limit 1e12 (so it never fires), and a
missing producer time is the job's clock ``now``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.config import DEFAULT_LIMIT, DEFAULT_VALUE, UNKNOWN_CARD
from cardsentry.functions import jsonvals as J
from cardsentry.schemas import DECODED_COLUMNS

REASONS = ("tombstone", "invalid_json", "not_object", "bad_location")

FIELDS = {
    "transaction_id": "$.transaction_id",
    "producer_ts_ms": "$.producer_ts_ms",
    "card_id": "$.card_id",
    "user_id": "$.user_id",
    "location": "$.location",
    "latitude": "$.location.latitude",
    "longitude": "$.location.longitude",
    "transaction_value": "$.transaction_value",
    "spending_limit": "$.spending_limit",
    "anomaly": "$.anomaly",
}


def _parsed(messages: DataFrame, paths: dict) -> DataFrame:
    v = J.with_parsed(messages, "msg_value", "_v")
    return J.with_fields(v.withColumn("_t_root", J.root_kind(F.col("msg_value"), F.col("_v"))), "_v", paths)


def _reason() -> Column:
    loc, loc_t = J.f("location")
    return (
        F.when(F.col("msg_value").isNull(), F.lit("tombstone"))
        .when(F.col("_v").isNull(), F.lit("invalid_json"))
        .when(~J.is_object(F.col("_t_root")), F.lit("not_object"))
        .when(J.truthy_non_object(loc, loc_t), F.lit("bad_location"))
    )


def validate_txn_messages(messages: DataFrame) -> DataFrame:
    """Per message: accepted, or the first reason it must be dropped.

    Reasons in order: ``tombstone`` (null text), ``invalid_json``,
    ``not_object`` (JSON but not an object) and ``bad_location`` (a location
    that is a non-empty string, a non-zero number, true or a non-empty array).
    Returns ``msg_offset, accepted, reason`` plus the original columns.
    """
    paths = {"location": FIELDS["location"]}
    parsed = _parsed(messages, paths).withColumn("reason", _reason())
    out = parsed.withColumn("accepted", F.col("reason").isNull())
    return J.drop_fields(out, paths).drop("_v", "_t_root")


def quarantine_counts(validated: DataFrame) -> DataFrame:
    """Rejected messages per UTC hour of broker time and reason; copies of an offset count once."""
    hour = F.date_trunc("hour", "msg_ts").alias("hour_start")
    rejected = validated.where(~F.col("accepted")).select("msg_partition", "msg_offset", hour, "reason").distinct()
    return rejected.groupBy("hour_start", "reason").agg(F.count(F.lit(1)).alias("n"))


def quarantine(validated: DataFrame) -> DataFrame:
    """The rejected messages with their reason and text, for a side table."""
    return validated.where(~F.col("accepted")).select("msg_offset", "msg_partition", "msg_ts", "reason", "msg_value")


def decode_transactions(messages: DataFrame, now_ms: int) -> DataFrame:
    """Typed rows of the accepted raw messages, with the per-card state key.

    ``msg_partition`` is kept where the messages have it: offsets count per partition.
    """
    identity = ["msg_partition"] if "msg_partition" in messages.columns else []
    parsed = _parsed(messages, FIELDS)
    accepted = J.keep_rows(parsed, _reason().isNull())
    loc_obj = J.is_object(F.col("_t_location"))
    decoded = accepted.select(
        "msg_offset",
        "msg_ts",
        J.as_text(*J.f("transaction_id")).alias("transaction_id"),
        F.coalesce(J.lenient_integer(*J.f("producer_ts_ms")), F.lit(int(now_ms))).alias("producer_ts_ms"),
        J.as_text(*J.f("card_id")).alias("card_id"),
        J.as_text(*J.f("user_id")).alias("user_id"),
        F.when(loc_obj, J.lenient_number(*J.f("latitude"))).alias("latitude"),
        F.when(loc_obj, J.lenient_number(*J.f("longitude"))).alias("longitude"),
        F.coalesce(J.lenient_number(*J.f("transaction_value")), F.lit(DEFAULT_VALUE)).alias("transaction_value"),
        F.coalesce(J.lenient_number(*J.f("spending_limit")), F.lit(DEFAULT_LIMIT)).alias("spending_limit"),
        J.as_text(*J.f("anomaly")).alias("ground_truth_anomaly"),
        *identity,
    )
    return key_by_card(decoded).select(*DECODED_COLUMNS, *identity)


def key_by_card(decoded: DataFrame) -> DataFrame:
    """Adds ``card_key``: the card id as exact text, or ``UNKNOWN`` when it is null."""
    return decoded.withColumn("card_key", F.coalesce(F.col("card_id"), F.lit(UNKNOWN_CARD)))
