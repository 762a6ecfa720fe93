"""Mixing of sources made up for the test."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsentry.llm.mixing import mix_sources, mixed_texts, split_quotas, target_sizes


def test_targets_stop_at_twice_a_source():
    assert target_sizes([100, 100, 100], [3, 1, 2], 1.5, 2) == pytest.approx([200, 250 / 3, 500 / 3])
    assert target_sizes([10, 1000, 0], [3, 1, 2], 1.5, 2) == pytest.approx([20, 1495, 0])
    assert target_sizes([], [], 1.5, 2) == [] and target_sizes([7], [1], 1.5, 2) == [10.5]


def test_quotas_split_exactly_and_fairly():
    quota = np.array([1000, 0, 50, 3])
    split = split_quotas(quota, 7, np.random.default_rng(1))
    assert (split.sum(axis=0) == quota).all() and np.ptp(split.sum(axis=1)) <= 1
    draws = np.array([split_quotas(quota, 4, np.random.default_rng(i))[2] for i in range(400)])
    assert draws.mean(axis=0) == pytest.approx(quota / 4, rel=0.15, abs=0.2)


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(f"w{i}.{k}" for k in range(rng.randrange(40))), f"s{i % 3}") for i in range(600)]
    rows += [(1000 + i, t, s) for i, (t, s) in enumerate([(None, "s0"), ("", None), (" \n ", ""), ("é x", None), ("long " * 90000, "s1")])]
    return spark.createDataFrame([(*r, "x") for r in rows + rows[:9]], "doc_id bigint, text string, source string, target string").repartition(7)


def test_a_mix_reaches_its_targets(documents):
    rows = mix_sources(documents, shard_words=20_000).collect()
    taken = {}
    for r in rows:
        words = sum(s["words"] for s in r.spans)
        assert words <= 2 * r.size
        taken.setdefault(r.source, [0, r.target, r.source_size])[0] += words
    assert len(rows) == documents.count() and set(taken) == {"", "s0", "s1", "s2", None}
    for words, target, size in taken.values():
        assert abs(words - target) <= 1 + size / 500
    again = mix_sources(documents.repartition(3), shard_words=20_000).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_the_texts_of_a_mix_are_whole_stretches(documents):
    mixed = mix_sources(documents.where("doc_id < 600").dropDuplicates(["doc_id"]), share=2.0, texts=True, shard_words=3000, block_words=16)
    pieces = mixed_texts(mixed).withColumn("task", F.spark_partition_id()).collect()
    words = {}
    for p in pieces:
        for w in re.findall(r"\S+", p.text):
            words[w] = words.get(w, 0) + 1
    every = [w for r in mixed.select("text").collect() for w in r.text.split()]
    assert words == {w: 2 for w in every}  # the whole corpus, twice
    assert len({p.shard for p in pieces}) > 3 and len({(p.shard, p.task) for p in pieces}) == len({p.shard for p in pieces})


def test_an_empty_table_gives_no_rows(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id bigint, text string, source string")).count() == 0
