"""Jobs over a folder of tables, one function per job.

Every function takes ``(spark, tables_dir)``, reads the Parquet tables it
needs from that folder with their fixed schemas and returns the result as a
DataFrame.  Streaming jobs run their queries to completion over what has
landed (``availableNow``) in a fresh run folder below the session's shared
checkpoint folder, and return the sink read back.  Given a ``folder`` of their
own, they keep output and checkpoints there, and the next run with the same folder
goes on where the last one stopped.  Keyword arguments expose
each job's parameters with their defaults.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.config import RuleConfig
from cardsentry.operators import decode as D
from cardsentry.operators import encode as E
from cardsentry.operators import evaluate as V
from cardsentry.operators import inject as I
from cardsentry.operators import layout as L
from cardsentry.operators import rules as R
from cardsentry.operators import scored as S
from cardsentry.operators import series as M
from cardsentry.operators import upsert as U
from cardsentry.operators import percentiles as P
from cardsentry.operators.episodes import grade_episodes
from cardsentry.operators.incidents import COOLDOWNS_MS, incidents
from cardsentry.operators.lineage import audit_results
from cardsentry.operators.lineage import result_history as result_states
from cardsentry.operators.messages import score_decoded
from cardsentry.operators.state import build_card_state as _state_rows
from cardsentry.schemas import (
    DECODED_COLUMNS,
    RESULT_STORE,
    SCORED_HISTORY_COLUMNS,
    SCORED_MESSAGE_COLUMNS,
    TXN_MESSAGES,
)
from cardsentry.plans.daily import run_days
from cardsentry.session import run_folder
from cardsentry.sources import distinct_messages, read_scored_messages, read_table, read_txn_messages, table_path
from cardsentry.streaming import scoring as ST
from cardsentry.streaming.landing import start_landing


def _now(now_ms: int | None) -> int:
    return int(time.time() * 1000) if now_ms is None else int(now_ms)


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "txn_messages")


def _decoded(spark: SparkSession, tables_dir: str, now_ms: int | None) -> DataFrame:
    return D.decode_transactions(distinct_messages(_messages(spark, tables_dir)), _now(now_ms)).select(*DECODED_COLUMNS)


def _landed_decoded(spark: SparkSession, folder: str, tables_dir: str, now_ms: int | None) -> DataFrame:
    """Decode the raw topic once into a typed table in the run folder, and read it back.

    Parsing JSON is the costly step; the scoring plan reads the decoded rows
    twice (events and per-slice location summary), and a written table also
    cuts the lineage before the shuffle.
    """
    decoded = D.decode_transactions(_messages(spark, tables_dir), _now(now_ms))
    decoded.write.parquet(f"{folder}/decoded")
    return spark.read.parquet(f"{folder}/decoded")


# ---------------------------------------------------------------- raw topic


def read_txn_messages_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Land the raw topic from its earliest offset, once per offset, text unchanged."""
    folder = folder or run_folder(spark, "read_txn_messages")
    raw = read_txn_messages(spark, table_path(tables_dir, "txn_messages"), streaming=True)
    start_landing(raw, lambda new: new, f"{folder}/landed", f"{folder}/checkpoint").awaitTermination()
    return spark.read.schema(TXN_MESSAGES).option("recursiveFileLookup", "true").parquet(f"{folder}/landed")


def validate_txn_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted flag and first rejection reason per message; rejected ones are also quarantined."""
    folder = run_folder(spark, "validate_txn_messages")
    validated = D.validate_txn_messages(distinct_messages(_messages(spark, tables_dir)))
    validated.write.parquet(f"{folder}/validated")
    written = spark.read.parquet(f"{folder}/validated")
    D.quarantine(written).write.parquet(f"{folder}/quarantine")
    return written.select("msg_offset", "accepted", "reason")


def quarantine_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected raw messages per hour and reason, for a data-quality panel."""
    return D.quarantine_counts(D.validate_txn_messages(_messages(spark, tables_dir)))


def decode_transactions(spark: SparkSession, tables_dir: str, now_ms: int | None = None) -> DataFrame:
    return _decoded(spark, tables_dir, now_ms)


def key_by_card(spark: SparkSession, tables_dir: str, now_ms: int | None = None) -> DataFrame:
    return _decoded(spark, tables_dir, now_ms).select("msg_offset", "card_id", "card_key")


def build_card_state(spark: SparkSession, tables_dir: str, now_ms: int | None = None) -> DataFrame:
    """Per-card rule state after the whole raw topic (clock: broker time), written for a restart."""
    folder = run_folder(spark, "build_card_state")
    events = _landed_decoded(spark, folder, tables_dir, now_ms).dropDuplicates(["msg_partition", "msg_offset"]).withColumn("_t", F.unix_millis("msg_ts"))
    _state_rows(events, "_t", "msg_offset").write.parquet(f"{folder}/card_state")
    return spark.read.parquet(f"{folder}/card_state")


# ---------------------------------------------------------------- scoring in batch


def score_messages_event_time(spark: SparkSession, tables_dir: str, now_ms: int | None = None, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """Backfill scoring of the landed raw topic with producer time as the rule clock."""
    decoded = _landed_decoded(spark, run_folder(spark, "score_messages_event_time"), tables_dir, now_ms)
    return score_decoded(decoded, cfg, clock="producer").select(*SCORED_MESSAGE_COLUMNS)


def _arrival_scored(spark: SparkSession, tables_dir: str, now_ms: int | None, cfg: RuleConfig) -> DataFrame:
    decoded = _landed_decoded(spark, run_folder(spark, "score_messages"), tables_dir, now_ms)
    return score_decoded(decoded, cfg, clock="arrival")


def score_transactions(spark: SparkSession, tables_dir: str, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    return R.score_transactions(read_table(spark, tables_dir, "txn_history"), cfg)


def flag_high_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.flag_high_value(read_table(spark, tables_dir, "txn_history"))


def flag_frequent(spark: SparkSession, tables_dir: str, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    return R.flag_frequent(read_table(spark, tables_dir, "txn_history"), cfg)


def card_travel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.card_travel(read_table(spark, tables_dir, "txn_history"))


def flag_location_change(spark: SparkSession, tables_dir: str, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    return R.flag_location_change(read_table(spark, tables_dir, "txn_history"), cfg)


def resume_scoring_from_state(spark: SparkSession, tables_dir: str, now_ms: int | None = None, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """Score the raw topic after seeding each card from the saved state; saves the new state."""
    from cardsentry.operators.resume import resume_scoring, updated_state

    folder = run_folder(spark, "resume_scoring_from_state")
    decoded = _landed_decoded(spark, folder, tables_dir, now_ms)
    saved = read_table(spark, tables_dir, "card_state")
    scored = resume_scoring(decoded, saved, cfg)
    scored.write.parquet(f"{folder}/scored")
    written = spark.read.parquet(f"{folder}/scored")
    updated_state(written, saved).write.parquet(f"{folder}/card_state")
    return written.select(*SCORED_MESSAGE_COLUMNS)


def rule_parameter_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cardsentry.operators.sweep import SWEEP_GRID, parameter_sweep

    return parameter_sweep(read_table(spark, tables_dir, "txn_history"), SWEEP_GRID)


def correct_late_verdicts(spark: SparkSession, tables_dir: str, now_ms: int | None = None, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """Messages whose live verdict was wrong because they, or others of their card, came late.

    The corrected scored rows are published.  A message without a producer time counts at its
    broker time.
    """
    folder, none = run_folder(spark, "correct_late_verdicts"), -(2**62)
    decoded, given = _landed_decoded(spark, folder, tables_dir, none), F.col("producer_ts_ms") != none
    events = decoded.withColumn("event_ts_ms", F.when(given, F.col("producer_ts_ms")).otherwise(F.unix_millis("msg_ts")))
    events = events.withColumn("producer_ts_ms", F.when(given, F.col("producer_ts_ms")).otherwise(F.lit(_now(now_ms))))
    live = score_decoded(decoded, cfg, clock="arrival").select(*R.MESSAGE_ID, F.col("detected_types").alias("live_types"))
    true = R.score_events(events, cfg, "card_key", "event_ts_ms", ["msg_offset"], dedupe_on=R.MESSAGE_ID)
    wrong = true.join(live, list(R.MESSAGE_ID)).where("live_types != detected_types").withColumn("proc_ts_ms", F.unix_millis(F.current_timestamp()))
    wrong.write.parquet(f"{folder}/corrected")
    written = spark.read.parquet(f"{folder}/corrected")
    E.scored_json(written).write.parquet(f"{folder}/published")
    return written.select("msg_offset", "transaction_id", "card_key", "event_ts_ms", "live_types", F.col("detected_types").alias("corrected_types"))


def train_anomaly_model(spark: SparkSession, tables_dir: str, split_ts_ms: int | None = None, cfg: RuleConfig = RuleConfig(), folder: str | None = None) -> DataFrame:
    """Learn to recognise anomalies from the history before ``split_ts_ms``; score the rest beside the rules."""
    from cardsentry.operators import anomaly_model as A

    folder = folder or run_folder(spark, "train_anomaly_model")
    split = A.SPLIT_TS_MS if split_ts_ms is None else int(split_ts_ms)
    events = R.history_events(_history(spark, tables_dir))
    A.features(events).write.parquet(f"{folder}/features")
    known = spark.read.parquet(f"{folder}/features")
    # Sorted files of their own make the forest's draws repeatable, whatever the other rows hold.
    known.where(F.col("t") < split).repartition(F.pmod("seq", F.lit(64))).sortWithinPartitions("seq").write.parquet(f"{folder}/train")
    scored = A.score_with_model(spark.read.parquet(f"{folder}/train"), known.where(F.col("t") >= split), folder)
    flags = R.score_events(events, cfg, "card_key", "producer_ts_ms", ["seq"]).select("seq", F.col("anomaly").alias("rule_flag"))
    scored.join(flags, "seq").select("seq", "labelled", "rule_flag", "score").write.parquet(f"{folder}/scored")
    written = spark.read.parquet(f"{folder}/scored")
    report = A.quality_report(written)
    report.write.parquet(f"{folder}/report")
    report.show()
    return written


# ---------------------------------------------------------------- scoring as a stream


def _run_scoring(spark: SparkSession, tables_dir: str, name: str, now_ms: int | None, cfg: RuleConfig, clock: str, folder: str | None = None) -> tuple[str, DataFrame]:
    folder = folder or run_folder(spark, name)
    raw = read_txn_messages(spark, table_path(tables_dir, "txn_messages"), streaming=True)
    q = ST.start_scoring(raw, f"{folder}/scored", f"{folder}/checkpoint/scoring", cfg, _now(now_ms), clock)
    q.awaitTermination()
    return folder, ST.read_scored_sink(spark, f"{folder}/scored")


def score_message_stream(spark: SparkSession, tables_dir: str, now_ms: int | None = None, cfg: RuleConfig = RuleConfig(), folder: str | None = None) -> DataFrame:
    """The scoring job: raw topic as a stream, per-card rules on broker time; scored rows read back."""
    folder, scored = _run_scoring(spark, tables_dir, "score_message_stream", now_ms, cfg, "arrival", folder)
    ST.start_publish(spark, f"{folder}/scored", f"{folder}/published", f"{folder}/checkpoint/publish").awaitTermination()
    return scored.select(*SCORED_MESSAGE_COLUMNS)


def stream_score_event_time(spark: SparkSession, tables_dir: str, now_ms: int | None = None, cfg: RuleConfig = RuleConfig(), folder: str | None = None) -> DataFrame:
    """The scoring job on event time: late messages are scored at their card's latest time."""
    folder, scored = _run_scoring(spark, tables_dir, "stream_score_event_time", now_ms, cfg, "event", folder)
    ST.start_publish(spark, f"{folder}/scored", f"{folder}/published", f"{folder}/checkpoint/publish").awaitTermination()
    return scored.select(*SCORED_MESSAGE_COLUMNS)


def score_by_processing_time(spark: SparkSession, tables_dir: str, now_ms: int | None = None, cfg: RuleConfig = RuleConfig(), folder: str | None = None) -> DataFrame:
    """The scoring job clocked by the wall time at which each message is processed."""
    _, scored = _run_scoring(spark, tables_dir, "score_by_processing_time", now_ms, cfg, "processing", folder)
    return scored.select(*SCORED_MESSAGE_COLUMNS)


def stream_frequent(spark: SparkSession, tables_dir: str, now_ms: int | None = None, cfg: RuleConfig = RuleConfig(), folder: str | None = None) -> DataFrame:
    _, scored = _run_scoring(spark, tables_dir, "stream_frequent", now_ms, cfg, "arrival", folder)
    return scored.select("msg_offset", "card_key", "frequent")


def stream_location_change(spark: SparkSession, tables_dir: str, now_ms: int | None = None, cfg: RuleConfig = RuleConfig(), folder: str | None = None) -> DataFrame:
    _, scored = _run_scoring(spark, tables_dir, "stream_location_change", now_ms, cfg, "arrival", folder)
    return scored.select("msg_offset", "card_key", "distance_km", "location_change")


def publish_scored_json(spark: SparkSession, tables_dir: str, now_ms: int | None = None, cfg: RuleConfig = RuleConfig(), folder: str | None = None) -> DataFrame:
    folder, _ = _run_scoring(spark, tables_dir, "publish_scored_json", now_ms, cfg, "arrival", folder)
    ST.start_publish(spark, f"{folder}/scored", f"{folder}/published", f"{folder}/checkpoint/publish").awaitTermination()
    return spark.read.schema("msg_offset BIGINT, msg_value STRING").parquet(f"{folder}/published")


def alert_feed(spark: SparkSession, tables_dir: str, now_ms: int | None = None, cfg: RuleConfig = RuleConfig(), folder: str | None = None) -> DataFrame:
    """Flagged messages, emitted by a query of its own while scoring runs."""
    folder = folder or run_folder(spark, "alert_feed")
    raw = read_txn_messages(spark, table_path(tables_dir, "txn_messages"), streaming=True)
    scoring = ST.start_scoring(raw, f"{folder}/scored", f"{folder}/checkpoint/scoring", cfg, _now(now_ms), "arrival")
    feed = ST.start_alerts(spark, f"{folder}/scored", f"{folder}/alerts", f"{folder}/checkpoint/alerts", available_now=False, interval="1 second")
    try:
        scoring.awaitTermination()
        feed.processAllAvailable()
    finally:
        feed.stop()
    return spark.read.schema("msg_offset BIGINT, card_id STRING, detected_types STRING").parquet(f"{folder}/alerts")


def anomaly_counts(spark: SparkSession, tables_dir: str, bucket_ms: int = 60_000, now_ms: int | None = None, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """Flag counts per minute of broker time and rule type, over the scoring job's rows."""
    return V.anomaly_counts(_arrival_scored(spark, tables_dir, now_ms, cfg), bucket_ms)


def streaming_anomaly_counts(
    spark: SparkSession, tables_dir: str, bucket_ms: int = 60_000, delay_ms: int = 600_000, now_ms: int | None = None, cfg: RuleConfig = RuleConfig()
) -> DataFrame:
    folder, _ = _run_scoring(spark, tables_dir, "streaming_anomaly_counts", now_ms, cfg, "arrival")
    ST.start_anomaly_counts(spark, f"{folder}/scored", f"{folder}/counts", f"{folder}/checkpoint/counts", bucket_ms, delay_ms).awaitTermination()
    emitted = spark.read.schema("window_start TIMESTAMP, anomaly_type STRING, n BIGINT").parquet(f"{folder}/counts")
    return ST.close_open_windows(emitted, ST.read_scored_sink(spark, f"{folder}/scored"), bucket_ms)


def score_history_stream(spark: SparkSession, tables_dir: str, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """Score typed history files as they land, with per-card state carried across micro-batches."""
    from cardsentry.streaming.history import run_history_stream

    folder = run_folder(spark, "score_history_stream")
    return run_history_stream(spark, table_path(tables_dir, "txn_history"), folder, cfg).select(*SCORED_HISTORY_COLUMNS)


# ---------------------------------------------------------------- storage


def _storable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.storable(read_table(spark, tables_dir, "scored_messages"))


def decode_scored_messages_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Decode the scored topic read as a stream; one row per offset."""
    folder = folder or run_folder(spark, "decode_scored_messages")
    raw = read_scored_messages(spark, table_path(tables_dir, "scored_messages"), streaming=True)
    start_landing(raw, S.decode_scored_messages, f"{folder}/decoded", f"{folder}/checkpoint").awaitTermination()
    return spark.read.option("recursiveFileLookup", "true").parquet(f"{folder}/decoded").select(*S.DECODED_SCORED_COLUMNS)


def require_transaction_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_folder(spark, "require_transaction_id")
    guarded = S.require_transaction_id(S.decode_scored_messages(distinct_messages(read_table(spark, tables_dir, "scored_messages"))))
    guarded.write.parquet(f"{folder}/guarded")
    written = spark.read.parquet(f"{folder}/guarded")
    written.where(~F.col("keep")).write.parquet(f"{folder}/quarantine")
    return written.select("msg_offset", "transaction_id", "keep")


def backfill_producer_ts(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = S.decode_scored_messages(distinct_messages(read_table(spark, tables_dir, "scored_messages")))
    return S.backfill_producer_ts(decoded).select("msg_offset", "producer_ts_ms")


def upsert_scored(spark: SparkSession, tables_dir: str, now_ms: int | None = None) -> DataFrame:
    return U.upsert_scored(read_table(spark, tables_dir, "result_store"), _storable(spark, tables_dir), _now(now_ms))


def upsert_keep_payload(spark: SparkSession, tables_dir: str, now_ms: int | None = None) -> DataFrame:
    return U.upsert_keep_payload(read_table(spark, tables_dir, "result_store"), _storable(spark, tables_dir), _now(now_ms))


def upsert_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write counts per batch; the decoded messages are written first, as the counts read them several times."""
    return U.upsert_stats(_results(spark, tables_dir), _landed_storable(spark, tables_dir, "upsert_stats"))


def _landed_storable(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    folder = run_folder(spark, name)
    S.storable(distinct_messages(read_table(spark, tables_dir, "scored_messages"))).write.parquet(f"{folder}/messages")
    return spark.read.parquet(f"{folder}/messages")


def result_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of each transaction's result, with its period; written as a table."""
    folder = run_folder(spark, "result_history")
    result_states(_landed_storable(spark, tables_dir, "result_history")).write.parquet(f"{folder}/history")
    return spark.read.parquet(f"{folder}/history")


def audit_result_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results that are missing, outdated or without a source."""
    topic = read_table(spark, tables_dir, "scored_messages")
    return audit_results(_results(spark, tables_dir), S.storable(topic), topic)


def _run_persist(spark: SparkSession, tables_dir: str, name: str, keep_payload: bool, folder: str | None, buckets: int) -> DataFrame:
    from cardsentry.streaming.persist import refresh_table, start_persist

    folder = folder or run_folder(spark, name)
    raw = read_scored_messages(spark, table_path(tables_dir, "scored_messages"), streaming=True)
    start_persist(raw, f"{folder}/log", f"{folder}/checkpoint", buckets=buckets).awaitTermination()
    return refresh_table(spark, _results(spark, tables_dir), f"{folder}/log", f"{folder}/table", keep_payload, buckets)


def persist_scored_stream(spark: SparkSession, tables_dir: str, folder: str | None = None, buckets: int = 16) -> DataFrame:
    """The persistence job: scored topic as a stream, upserted into the stored table, replay-safe.

    ``buckets`` is fixed by a folder's first run; about one per 128 MB of the table is right.
    """
    return _run_persist(spark, tables_dir, "persist_scored_stream", False, folder, buckets)


def persist_scored_keep_payload(spark: SparkSession, tables_dir: str, folder: str | None = None, buckets: int = 16) -> DataFrame:
    """The persistence job with the fallback write that stores a new id whole on first sight."""
    return _run_persist(spark, tables_dir, "persist_scored_keep_payload", True, folder, buckets)


def write_result_lookup_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_folder(spark, "write_result_lookup_layout")
    paths = L.write_lookup_layout(read_table(spark, tables_dir, "result_store"), folder)
    return L.read_copy(spark, paths["by_card"], RESULT_STORE)


def replay_history_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish history as raw JSON keyed by card, a card's messages together and in time order."""
    folder = run_folder(spark, "replay_history_to_topic")
    messages = E.history_json(read_table(spark, tables_dir, "txn_history"))
    E.keyed_layout(messages).drop("producer_ts_ms").write.parquet(f"{folder}/topic")
    return spark.read.schema("seq BIGINT, msg_key STRING, msg_value STRING").parquet(f"{folder}/topic")


def detect_store_report(spark: SparkSession, tables_dir: str, now_ms: int | None = None, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """Score the raw topic, store the scored rows, publish them, then grade the whole table and print the report."""
    folder = run_folder(spark, "detect_store_report")
    now = _now(now_ms)
    scored = _arrival_scored(spark, tables_dir, now, cfg)
    scored.write.parquet(f"{folder}/scored")
    written = spark.read.parquet(f"{folder}/scored")
    E.scored_json(written).write.parquet(f"{folder}/published")
    tid = F.col("transaction_id")
    incoming = written.where(tid.isNotNull() & (tid != ""))
    table = U.upsert_scored(read_table(spark, tables_dir, "result_store"), incoming, now)
    table.write.parquet(f"{folder}/result_store")
    V.accuracy_report(spark.read.schema(RESULT_STORE).parquet(f"{folder}/result_store")).write.parquet(f"{folder}/report")
    report = spark.read.parquet(f"{folder}/report")
    report.show(truncate=False, vertical=True)
    return report


def daily_scoring_runs(spark: SparkSession, tables_dir: str, now_ms: int | None = None, cfg: RuleConfig = RuleConfig(), folder: str | None = None) -> DataFrame:
    """The scheduled job: a scoring run for each day that has none yet; returns the ledger of all runs."""
    folder = folder or run_folder(spark, "daily_scoring_runs")
    return run_days(spark, _messages(spark, tables_dir), _results(spark, tables_dir), folder, cfg, _now(now_ms)).drop("folder")


def alert_incidents(
    spark: SparkSession, tables_dir: str, now_ms: int | None = None, cfg: RuleConfig = RuleConfig(), cooldowns_ms: dict = COOLDOWNS_MS
) -> DataFrame:
    """Repeated alerts of a card gathered into incidents; one alert is published as each opens."""
    folder = run_folder(spark, "alert_incidents")
    _arrival_scored(spark, tables_dir, now_ms, cfg).where("anomaly").write.parquet(f"{folder}/flagged")
    incidents(spark.read.parquet(f"{folder}/flagged"), folder, cooldowns_ms).write.parquet(f"{folder}/incidents")
    found = spark.read.parquet(f"{folder}/incidents")
    found.select(F.col("first_offset").alias("msg_offset"), "card_key", "anomaly_type", "started_at").write.parquet(f"{folder}/alerts")
    return found.select("anomaly_type", "first_offset", "card_key", "started_at", "last_alert_at", "alerts", "total_value")


# ---------------------------------------------------------------- evaluation


def _results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "result_store")


def scan_result_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.scan_results(_results(spark, tables_dir))


def binary_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.binary_labels(V.scan_results(_results(spark, tables_dir)))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.confusion_matrix(V.scan_results(_results(spark, tables_dir)))


def detection_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.detection_metrics(V.scan_results(_results(spark, tables_dir)))


def recall_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.recall_by_type(V.scan_results(_results(spark, tables_dir)))


def accuracy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The evaluation job over the result table; only the eight report fields are read."""
    return V.accuracy_report(V.scan_results(_results(spark, tables_dir)))


def grade_anomaly_episodes(spark: SparkSession, tables_dir: str, window_ms: int = 60_000, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """Whether each labelled anomaly of the history was caught soon after it began."""
    scored = R.score_events(R.history_events(_history(spark, tables_dir)), cfg, "card_key", "producer_ts_ms", ["seq"])
    return grade_episodes(scored, window_ms)


def delivery_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.delivery_latency(_results(spark, tables_dir))


# ---------------------------------------------------------------- injection and back-tests


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "txn_history")


def inject_high_value(spark: SparkSession, tables_dir: str, seed: int = 42, fraction: float = I.HIGH_VALUE_SHARE) -> DataFrame:
    return I.inject_high_value(_history(spark, tables_dir), seed, fraction)


def inject_location_jump(spark: SparkSession, tables_dir: str, seed: int = 42, fraction: float = I.JUMP_SHARE) -> DataFrame:
    return I.inject_location_jump(_history(spark, tables_dir), seed, fraction)


def inject_burst(spark: SparkSession, tables_dir: str, seed: int = 42, fraction: float = I.BURST_SHARE) -> DataFrame:
    return I.inject_burst(_history(spark, tables_dir), seed, fraction)


def inject_all_anomalies(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return I.inject_all_anomalies(_history(spark, tables_dir), seed)


def backtest_injected_anomalies(spark: SparkSession, tables_dir: str, seed: int = 42, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """Plant anomalies, score the result with the batch rules and grade it."""
    planted = I.inject_all_anomalies(_history(spark, tables_dir), seed)
    ranked = planted.withColumns({"_derived": F.col("origin") != "original"})
    scored = R.score_events(R.history_events(ranked), cfg, "card_key", "producer_ts_ms", ["seq", "_derived", "origin"])
    return V.accuracy_report(scored)


# ---------------------------------------------------------------- metric panels


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metric_samples")


def select_series(spark: SparkSession, tables_dir: str, metric: str = M.DOC_OPS, matchers: dict | None = None) -> DataFrame:
    return M.select_series(_samples(spark, tables_dir), metric, matchers)


def counter_rate(spark: SparkSession, tables_dir: str, metric: str = M.DOC_OPS, matchers: dict | None = None) -> DataFrame:
    return M.counter_rate(_samples(spark, tables_dir), metric, matchers)


def mean_write_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.mean_write_latency(_samples(spark, tables_dir))


def compare_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.compare_throughput(_samples(spark, tables_dir))


def compare_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.compare_latency(_samples(spark, tables_dir))


def store_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.store_comparison(_samples(spark, tables_dir))


def streaming_counter_rate(
    spark: SparkSession, tables_dir: str, metric: str = M.DOC_OPS, matchers: dict | None = None, delay_ms: int = 60_000
) -> DataFrame:
    """Counter rates computed while samples arrive; each evaluation time emitted once."""
    from cardsentry.streaming.panels import close_open_rates, start_counter_rate

    folder = run_folder(spark, "streaming_counter_rate")
    source = table_path(tables_dir, "metric_samples")
    start_counter_rate(spark, source, f"{folder}/rates", f"{folder}/checkpoint", metric, matchers, delay_ms=delay_ms).awaitTermination()
    return close_open_rates(spark, f"{folder}/rates", f"{folder}/checkpoint")


def counter_rate_scrape_bound(spark: SparkSession, tables_dir: str, range_ms: int = M.RANGE_MS, step_ms: int = M.STEP_MS) -> DataFrame:
    """The most samples that each metric series has within one rate window."""
    return M.scrape_bound(_samples(spark, tables_dir), range_ms, step_ms)
