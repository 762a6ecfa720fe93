"""Fixed schemas of the tables the jobs read, and column orders of their outputs."""

from __future__ import annotations

from pyspark.sql import types as T

TXN_MESSAGES = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
    ]
)

SCORED_MESSAGES = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("msg_value", T.StringType()),
    ]
)

TXN_HISTORY = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("producer_ts_ms", T.LongType()),
        T.StructField("card_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("transaction_value", T.DoubleType()),
        T.StructField("spending_limit", T.DoubleType()),
        T.StructField("anomaly", T.StringType()),
    ]
)

RESULT_STORE = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("producer_ts_ms", T.LongType()),
        T.StructField("proc_ts_ms", T.LongType()),
        T.StructField("card_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("transaction_value", T.DoubleType()),
        T.StructField("spending_limit", T.DoubleType()),
        T.StructField("ground_truth_anomaly", T.StringType()),
        T.StructField("anomaly", T.BooleanType()),
        T.StructField("anomaly_type", T.StringType()),
        T.StructField("detected_types", T.StringType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)

CARD_STATE = T.StructType(
    [
        T.StructField("card_key", T.StringType()),
        T.StructField("recent_ts_ms", T.StringType()),
        T.StructField("last_lat", T.DoubleType()),
        T.StructField("last_lon", T.DoubleType()),
        T.StructField("last_loc_ts_ms", T.LongType()),
        T.StructField("latest_ts_ms", T.LongType()),
    ]
)

METRIC_SAMPLES = T.StructType(
    [
        T.StructField("ts_ms", T.LongType()),
        T.StructField("metric", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("instance", T.StringType()),
        T.StructField("database", T.StringType()),
        T.StructField("collection", T.StringType()),
        T.StructField("datname", T.StringType()),
        T.StructField("sample_value", T.DoubleType()),
    ]
)

TABLES = {
    "txn_messages": TXN_MESSAGES,
    "scored_messages": SCORED_MESSAGES,
    "txn_history": TXN_HISTORY,
    "result_store": RESULT_STORE,
    "card_state": CARD_STATE,
    "metric_samples": METRIC_SAMPLES,
}

# Label columns of a metric sample, in the order in which a series is written.
METRIC_LABELS = ("collection", "database", "datname", "instance", "job")

RESULT_COLUMNS = [f.name for f in RESULT_STORE.fields]

DECODED_COLUMNS = [
    "msg_offset",
    "msg_ts",
    "transaction_id",
    "producer_ts_ms",
    "card_id",
    "card_key",
    "user_id",
    "latitude",
    "longitude",
    "transaction_value",
    "spending_limit",
    "ground_truth_anomaly",
]

SCORED_MESSAGE_COLUMNS = [
    "msg_offset",
    "transaction_id",
    "producer_ts_ms",
    "proc_ts_ms",
    "card_id",
    "card_key",
    "user_id",
    "latitude",
    "longitude",
    "transaction_value",
    "spending_limit",
    "ground_truth_anomaly",
    "anomaly",
    "anomaly_type",
    "detected_types",
]

SCORED_HISTORY_COLUMNS = [
    "seq",
    "transaction_id",
    "producer_ts_ms",
    "card_id",
    "card_key",
    "user_id",
    "latitude",
    "longitude",
    "transaction_value",
    "spending_limit",
    "ground_truth_anomaly",
    "anomaly",
    "anomaly_type",
    "detected_types",
]

INJECTED_COLUMNS = [
    "seq",
    "origin",
    "transaction_id",
    "producer_ts_ms",
    "card_id",
    "user_id",
    "latitude",
    "longitude",
    "transaction_value",
    "spending_limit",
    "anomaly",
]

REPORT_COLUMNS = [
    "rows",
    "tp",
    "fp",
    "tn",
    "fn",
    "precision",
    "recall",
    "f1",
    "fpr",
    "fnr",
    "recall_high_value",
    "recall_frequent_transaction",
    "recall_location_change",
]
