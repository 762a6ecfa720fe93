"""State saved as layers of changes."""

import os

from pyspark.sql import functions as F

from cardsentry.config import RuleConfig
from cardsentry.operators import arrivals as A
from cardsentry.operators import layers as L
from cardsentry.operators.decode import decode_transactions
from cardsentry.sources import read_table

TABLES = {"cards": A.CARDS}


def save(spark, home, nth, changes):
    """One run that sets the latest time of some cards."""
    before = L.layers_of(spark, f"{home}/{nth - 1}" if nth else None)
    rows = [(key, None, None, None, None, latest, L.next_version(before)) for key, latest in changes.items()]
    spark.createDataFrame(rows, A.CARDS.schema).coalesce(1).write.parquet(f"{home}/{nth}/changed/cards")
    L.save_layers(spark, before, f"{home}/{nth}", TABLES, most=3)
    return L.layers_of(spark, f"{home}/{nth}")


def test_layers_hold_the_latest_entries_and_are_merged_when_many(spark, workdir):
    expected, made, counts = {}, [], []
    for nth in range(12):
        changes = {f"card_{i}": 100 * nth + i for i in ([*range(500)] if nth == 0 else [nth, nth + 1, 600 + nth])}
        expected |= changes
        layers = save(spark, workdir, nth, changes)
        made.append(f"{workdir}/{nth}")
        L.drop_unused(spark, made, made[-1])
        counts.append(len(layers))
        assert layers[0].version == 0  # the large first layer is not copied for small changes
    cards = L.read_layers(spark, layers, "cards", A.CARDS)
    assert {r.card_key: r.latest_ts_ms for r in A.newest(cards).collect()} == expected
    assert max(counts) == 3 and len(made) <= 4
    assert sorted(x for x in os.listdir(workdir)) == sorted(os.path.basename(x) for x in made)


def test_a_run_writes_only_the_cards_it_changed(spark, sf001, workdir):
    raw = read_table(spark, sf001, "txn_messages").orderBy("msg_offset").limit(3000)
    decode = lambda m: decode_transactions(m, 0)
    few = raw.where("msg_offset % 100 = 7")
    A.score_new_messages(raw.where("msg_offset % 100 != 7"), decode, None, f"{workdir}/0", f"{workdir}/scored-0", RuleConfig())
    A.score_new_messages(few, decode, f"{workdir}/0", f"{workdir}/1", f"{workdir}/scored-1", RuleConfig())
    keys = lambda rows: {r.card_key for r in rows.select("card_key").distinct().collect()}
    layers = L.layers_of(spark, f"{workdir}/1")
    assert keys(spark.read.parquet(f"{workdir}/1/changed/cards")) == keys(decode(few))
    assert keys(L.read_layers(spark, layers, "cards", A.CARDS)) == keys(decode(raw))
    read = A.merged_offsets(L.read_layers(spark, layers, "offsets", A.OFFSETS))
    assert read.agg(F.sum(F.bitmap_count("bits"))).first()[0] == raw.select("msg_partition", "msg_offset").distinct().count()
