"""Batch jobs against DuckDB statements that state the same results."""

import duckdb
import pytest

from cardsentry.operators import evaluate as V
from cardsentry.sources import read_table


def test_empty_table_grades_to_zero(spark):
    from cardsentry.schemas import RESULT_STORE

    r = V.accuracy_report(spark.createDataFrame([], RESULT_STORE)).collect()[0]
    assert (r["rows"], r["tp"], r["precision"], r["fnr"]) == (0, 0, 0.0, 0.0)
    assert r["recall_high_value"] is None
