"""Jobs over tables without rows end with results without rows."""

import pytest

from cardsentry.plans import jobs
from cardsentry.schemas import TABLES


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(
    "job",
    ["daily_scoring_runs", "alert_incidents", "delivery_latency", "store_comparison", "quarantine_counts", "counter_rate_scrape_bound", "correct_late_verdicts", "result_history", "audit_result_store", "train_anomaly_model", "streaming_counter_rate", "persist_scored_stream", "score_message_stream", "score_history_stream"],
)
def test_no_rows_in_no_rows_out(spark, empty, job):
    assert getattr(jobs, job)(spark, empty).count() == 0


def test_grades_without_history(spark, empty):
    assert [r.cases for r in jobs.grade_anomaly_episodes(spark, empty).collect()] == [0, 0, 0]
