"""Properties: counts add up, replays change nothing, results ignore partitioning."""

from hypothesis import given, settings
from hypothesis import strategies as st
from helpers import rows_of

from cardsentry.operators import evaluate as V
from cardsentry.operators import rules as R
from cardsentry.schemas import RESULT_STORE

labels = st.sampled_from([None, "", "high_value", "frequent_transaction", "location_change", "High_Value"])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(labels, st.sampled_from([None, True, False])), max_size=30))
def test_confusion_counts_sum_to_rows(spark, rows):
    data = [(f"t{i}", None, None, None, None, None, None, None, None, lab, flag, None, None, None) for i, (lab, flag) in enumerate(rows)]
    df = spark.createDataFrame(data, RESULT_STORE)
    r = V.accuracy_report(df).collect()[0]
    assert r["tp"] + r["fp"] + r["tn"] + r["fn"] == r["rows"] == len(rows)
    if r["tp"] + r["fn"] > 0:
        assert abs(r["recall"] + r["fnr"] - 1.0) < 1e-12


def test_scoring_ignores_partitioning(spark, sf001):
    from cardsentry.sources import read_table

    h = read_table(spark, sf001, "txn_history")
    a = R.score_transactions(h)
    b = R.score_transactions(h.repartition(13).sortWithinPartitions("card_id"))
    assert rows_of(a) == rows_of(b)
