"""Grading stored verdicts against ground-truth labels.

``y_true`` is 1 when a label is present (any text); ``y_pred`` is 1 when the
verdict is true (a null verdict counts as not flagged).  All counts come from
one aggregation with partial (map-side) combining, so only one small row per
task crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.config import FREQUENT, HIGH_VALUE, LOCATION_CHANGE, RULE_ORDER
from cardsentry.schemas import REPORT_COLUMNS, RESULT_STORE

SCAN_FIELDS = (
    "transaction_id",
    "card_id",
    "user_id",
    "transaction_value",
    "spending_limit",
    "ground_truth_anomaly",
    "anomaly",
    "anomaly_type",
)


def scan_results(results: DataFrame) -> DataFrame:
    """The evaluator's projection; a field the table lacks becomes typed nulls."""
    types = {f.name: f.dataType for f in RESULT_STORE.fields}
    present = set(results.columns)
    return results.select(
        *[F.col(c) if c in present else F.lit(None).cast(types.get(c, T.StringType())).alias(c) for c in SCAN_FIELDS]
    )


def truth(label: Column) -> Column:
    return label.isNotNull()


def prediction(flag: Column) -> Column:
    return F.coalesce(flag, F.lit(False))


def binary_labels(results: DataFrame, label: str = "ground_truth_anomaly", flag: str = "anomaly") -> DataFrame:
    return results.select(
        "transaction_id",
        truth(F.col(label)).cast("int").alias("y_true"),
        prediction(F.col(flag)).cast("int").alias("y_pred"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _count(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def count_columns(label: Column, flag: Column) -> dict[str, Column]:
    y, p = truth(label), prediction(flag)
    return {
        "tn": _count(~y & ~p),
        "fp": _count(~y & p),
        "fn": _count(y & ~p),
        "tp": _count(y & p),
    }


def rate_columns(tp: Column, fp: Column, tn: Column, fn: Column) -> dict[str, Column]:
    """Precision, recall, F1, false-positive and false-negative rates; 0.0 on a zero denominator."""
    return {
        "precision": _ratio(tp, tp + fp),
        "recall": _ratio(tp, tp + fn),
        "f1": _ratio(2 * tp, 2 * tp + fp + fn),
        "fpr": _ratio(fp, fp + tn),
        "fnr": _ratio(fn, tp + fn),
    }


def confusion_matrix(results: DataFrame, label: str = "ground_truth_anomaly", flag: str = "anomaly") -> DataFrame:
    counts = count_columns(F.col(label), F.col(flag))
    return results.agg(*[c.alias(n) for n, c in counts.items()])


def detection_metrics(results: DataFrame, label: str = "ground_truth_anomaly", flag: str = "anomaly") -> DataFrame:
    cm = confusion_matrix(results, label, flag)
    rates = rate_columns(F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn"))
    return cm.select(*[c.alias(n) for n, c in rates.items()])


def recall_by_type(results: DataFrame, label: str = "ground_truth_anomaly", flag: str = "anomaly") -> DataFrame:
    """Per anomaly type present in the labels: cases, detected (flagged by any rule) and recall."""
    lab, p = F.col(label), prediction(F.col(flag))
    rows = (
        results.where(lab.isin(*RULE_ORDER))
        .groupBy(lab.alias("anomaly_type"))
        .agg(F.count(F.lit(1)).cast("long").alias("cases"), _count(p).alias("detected"))
    )
    return rows.withColumn("recall", F.col("detected") / F.col("cases"))


def accuracy_report(results: DataFrame, label: str = "ground_truth_anomaly", flag: str = "anomaly") -> DataFrame:
    """One row: counts, overall rates and recall per anomaly type (null when a type has no cases)."""
    lab, p = F.col(label), prediction(F.col(flag))
    aggs = {"rows": F.count(F.lit(1)).cast("long"), **count_columns(lab, F.col(flag))}
    for name in (HIGH_VALUE, FREQUENT, LOCATION_CHANGE):
        aggs[f"_cases_{name}"] = _count(lab == name)
        aggs[f"_hits_{name}"] = _count((lab == name) & p)
    agg = results.agg(*[c.alias(n) for n, c in aggs.items()])
    rates = rate_columns(F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn"))
    recalls = {
        f"recall_{name}": F.try_divide(F.col(f"_hits_{name}").cast("double"), F.col(f"_cases_{name}").cast("double"))
        for name in (HIGH_VALUE, FREQUENT, LOCATION_CHANGE)
    }
    return agg.select(
        "rows", "tp", "fp", "tn", "fn", *[c.alias(n) for n, c in rates.items()], *[c.alias(n) for n, c in recalls.items()]
    ).select(*REPORT_COLUMNS)


def anomaly_counts(scored: DataFrame, bucket_ms: int = 60_000, time_col: str = "msg_ts") -> DataFrame:
    """Flag counts per tumbling window of ``time_col`` and rule type; only non-zero pairs."""
    types = F.explode(F.split(F.col("detected_types"), ","))
    exploded = scored.where(F.col("detected_types") != "").select(
        F.window(time_col, f"{int(bucket_ms)} milliseconds").start.alias("window_start"), types.alias("anomaly_type")
    )
    return exploded.groupBy("window_start", "anomaly_type").agg(F.count(F.lit(1)).cast("long").alias("n"))


# DuckDB statements over a view ``result_store`` that state the same results.

BINARY_LABELS_SQL = """
SELECT transaction_id,
       CAST(ground_truth_anomaly IS NOT NULL AS INTEGER) AS y_true,
       CAST(coalesce(anomaly, false) AS INTEGER) AS y_pred
FROM result_store
"""

SCAN_RESULT_STORE_SQL = """
SELECT transaction_id, card_id, user_id, transaction_value, spending_limit,
       ground_truth_anomaly, anomaly, anomaly_type
FROM result_store
"""

CONFUSION_MATRIX_SQL = """
SELECT CAST(count_if(ground_truth_anomaly IS NULL AND NOT coalesce(anomaly, false)) AS BIGINT) AS tn,
       CAST(count_if(ground_truth_anomaly IS NULL AND coalesce(anomaly, false)) AS BIGINT) AS fp,
       CAST(count_if(ground_truth_anomaly IS NOT NULL AND NOT coalesce(anomaly, false)) AS BIGINT) AS fn,
       CAST(count_if(ground_truth_anomaly IS NOT NULL AND coalesce(anomaly, false)) AS BIGINT) AS tp
FROM result_store
"""

DETECTION_METRICS_SQL = f"""
WITH c AS ({CONFUSION_MATRIX_SQL})
SELECT coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0.0) AS precision,
       coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0.0) AS recall,
       coalesce(CAST(2 * tp AS DOUBLE) / nullif(2 * tp + fp + fn, 0), 0.0) AS f1,
       coalesce(CAST(fp AS DOUBLE) / nullif(fp + tn, 0), 0.0) AS fpr,
       coalesce(CAST(fn AS DOUBLE) / nullif(tp + fn, 0), 0.0) AS fnr
FROM c
"""

RECALL_BY_TYPE_SQL = """
SELECT ground_truth_anomaly AS anomaly_type,
       CAST(count(*) AS BIGINT) AS cases,
       CAST(count_if(coalesce(anomaly, false)) AS BIGINT) AS detected,
       CAST(count_if(coalesce(anomaly, false)) AS DOUBLE) / count(*) AS recall
FROM result_store
WHERE ground_truth_anomaly IN ('high_value', 'frequent_transaction', 'location_change')
GROUP BY ground_truth_anomaly
"""

ACCURACY_REPORT_SQL = f"""
WITH c AS ({CONFUSION_MATRIX_SQL}),
     r AS (SELECT CAST(count(*) AS BIGINT) AS rows,
                  CAST(count_if(coalesce(anomaly, false) AND ground_truth_anomaly = 'high_value') AS DOUBLE)
                    / nullif(count_if(ground_truth_anomaly = 'high_value'), 0) AS recall_high_value,
                  CAST(count_if(coalesce(anomaly, false) AND ground_truth_anomaly = 'frequent_transaction') AS DOUBLE)
                    / nullif(count_if(ground_truth_anomaly = 'frequent_transaction'), 0) AS recall_frequent_transaction,
                  CAST(count_if(coalesce(anomaly, false) AND ground_truth_anomaly = 'location_change') AS DOUBLE)
                    / nullif(count_if(ground_truth_anomaly = 'location_change'), 0) AS recall_location_change
           FROM result_store)
SELECT r.rows, c.tp, c.fp, c.tn, c.fn,
       coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0.0) AS precision,
       coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0.0) AS recall,
       coalesce(CAST(2 * tp AS DOUBLE) / nullif(2 * tp + fp + fn, 0), 0.0) AS f1,
       coalesce(CAST(fp AS DOUBLE) / nullif(fp + tn, 0), 0.0) AS fpr,
       coalesce(CAST(fn AS DOUBLE) / nullif(tp + fn, 0), 0.0) AS fnr,
       r.recall_high_value, r.recall_frequent_transaction, r.recall_location_change
FROM c, r
"""
