"""Learning from labelled history to recognise anomalies, as an alternative to the fixed rules.

A random forest sees for each transaction what its card did up to then: the amount beside
the limit, how close together the last events were, and how far and how fast the card moved.
None of this depends on the rules' thresholds or on later events.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.config import DEFAULT_LIMIT, DEFAULT_VALUE, RuleConfig
from cardsentry.operators.rules import attach_history, travel_columns

SPLIT_TS_MS = 1_792_368_000_000  # history before this is for training
LAGS = (1, 2, 3, 4, 5, 6)
FAR_BACK_MS = 900_000  # events longer ago count as this old


def features(events: DataFrame) -> DataFrame:
    """``seq, t, labelled, x``: what is known about each event of the history when it happens."""
    t = F.col("producer_ts_ms")
    h = attach_history(events, RuleConfig(), "card_key", "producer_ts_ms", ["seq"], lags=LAGS, context_ms=FAR_BACK_MS)
    number = lambda c, other: F.when(c.isNull() | F.isnan(c), F.lit(float(other))).otherwise(c.cast("double"))
    value, limit = number(F.col("transaction_value"), DEFAULT_VALUE), number(F.col("spending_limit"), DEFAULT_LIMIT)
    travel = travel_columns("producer_ts_ms")
    km, hours = number(travel["distance_km"], 0), F.greatest(number(travel["gap_ms"].cast("double"), 1e12), F.lit(1000.0)) / 3_600_000
    columns = {
        "value": value,
        "over_limit": value - limit,
        "km": km,
        "hours": hours,
        "speed": km / hours,
        **{f"gap_{k}": F.least(number((t - F.col(f"_lag_{k}")).cast("double"), FAR_BACK_MS), F.lit(float(FAR_BACK_MS))) for k in LAGS},
    }
    rows = h.select("seq", t.alias("t"), F.col("ground_truth_anomaly").isNotNull().alias("labelled"), *(c.alias(n) for n, c in columns.items()))
    return VectorAssembler(inputCols=list(columns), outputCol="x").transform(rows).select("seq", "t", "labelled", "x")


def score_with_model(train: DataFrame, rows: DataFrame, folder: str) -> DataFrame:
    """Adds ``score``, the learned chance of a label, to ``rows``; the model is saved in ``folder``.

    With nothing to tell apart there is no model: the score is 1 if all training rows are
    labelled, and 0 if none is.
    """
    n, labelled = train.agg(F.count(F.lit(1)), F.count_if("labelled")).first()
    if labelled in (0, n):
        return rows.withColumn("score", F.lit(1.0 if labelled else 0.0))
    forest = RandomForestClassifier(featuresCol="x", labelCol="y", numTrees=30, maxDepth=8, featureSubsetStrategy="all", subsamplingRate=0.7, maxBins=128, seed=7)
    model = forest.fit(train.withColumn("y", F.col("labelled").cast("double")))
    model.write().save(f"{folder}/model")
    return model.transform(rows).withColumn("score", vector_to_array("probability")[1])


def quality_report(scored: DataFrame) -> DataFrame:
    """Precision and recall of the rules, and of the model at the threshold that flags about as many rows.

    Thresholds are multiples of 0.0001, so the driver sees at most 10,001 counts.
    """
    flag, true = F.col("rule_flag"), F.col("labelled")
    steps = scored.groupBy(F.floor(F.col("score") * 10_000).alias("step")).agg(F.count(F.lit(1)).alias("n"), F.count_if(true).alias("hits"), F.count_if(flag).alias("flagged"), F.count_if(flag & true).alias("caught")).collect()
    labelled, flagged, caught = (sum(r[c] for r in steps) for c in ("hits", "flagged", "caught"))
    n = hits = 0
    threshold = None
    for r in sorted(steps, key=lambda r: -r["step"]):
        if abs(n + r["n"] - flagged) > abs(n - flagged):
            break
        n, hits, threshold = n + r["n"], hits + r["hits"], r["step"] / 10_000
    lines = [("rules", None, flagged, caught), ("model", threshold, n, hits)]
    share = lambda part, whole: part / whole if whole else 0.0
    return scored.sparkSession.createDataFrame([(*line, share(line[3], line[2]), share(line[3], labelled)) for line in lines], "judge string, threshold double, flagged bigint, hits bigint, precision double, recall double")
