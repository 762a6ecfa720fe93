"""History replayed as raw messages."""

import json

from pyspark.sql import functions as F

from cardsentry.operators.encode import keyed_layout
from cardsentry.plans import jobs


def test_every_history_row_becomes_one_message_of_its_card(spark, sf001):
    history = {r.seq: r for r in spark.read.parquet(f"{sf001}/txn_history.parquet").collect()}
    sent = jobs.replay_history_to_topic(spark, sf001).collect()
    assert sorted(r.seq for r in sent) == sorted(history)
    for r in sent:
        row, value = history[r.seq], json.loads(r.msg_value)
        assert (r.msg_key, value["card_id"], value["transaction_id"], value["producer_ts_ms"]) == (row.card_id, row.card_id, row.transaction_id, row.producer_ts_ms)


def test_messages_without_a_card_are_spread_and_those_of_a_card_stay_together(spark):
    key = F.when(F.col("id") % 4 == 0, F.concat(F.lit("card_"), F.col("id") % 3))
    rows = spark.range(4000).select(key.alias("msg_key"), (-F.col("id")).alias("producer_ts_ms"), F.col("id").alias("seq"))
    sent = keyed_layout(rows, 8).select("*", F.spark_partition_id().alias("at")).collect()
    assert len({r.at for r in sent if r.msg_key is None}) == 8
    for card in ("card_0", "card_1", "card_2"):
        own = [r for r in sent if r.msg_key == card]
        assert len({r.at for r in own}) == 1 and own == sorted(own, key=lambda r: r.producer_ts_ms)
