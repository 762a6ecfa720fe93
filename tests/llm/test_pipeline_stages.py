"""The stages of the corpus pipeline on small documents made up for the tests."""

import os
import random

import pytest

import corpus_pipeline as pipeline

WORDS = [a + b for a in ("ba", "ko", "lu", "mi", "ser", "ton", "vi", "za") for b in ("der", "fo", "gan", "ne", "ris", "tu", "wo", "xa")]
COLUMNS = "doc_id bigint, text string, lang string, n_chars bigint, `a.b` int, kept string, score double"


def prose(seed, n=80):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture()
def table(spark):
    def make(texts):
        return spark.createDataFrame([(i, t, "de", len(t or ""), i, "x", 0.5) for i, t in enumerate(texts)], COLUMNS)

    return make


def test_one_document_of_each_group_stays(spark, table):
    near = prose(1, 200).split()
    near[100] = "changed"
    docs = table([prose(1, 200), " ".join(near), prose(1, 200), prose(2), None, "", ""])
    got = pipeline.one_of_each(spark, docs, "")
    assert got.columns == docs.columns and sorted(r.doc_id for r in got.collect()) == [0, 3, 4, 5, 6]


def test_repeated_passages_are_cut_once(spark, table):
    shared = prose(3, 40)
    docs = table([f"{prose(4)} {shared}", f"{shared} é {prose(5)}", shared, prose(6), None])
    got = {r.doc_id: r for r in pipeline.without_repeats(spark, docs, "").collect()}
    assert got.keys() == {0, 1, 3, 4}
    assert got[0].text == f"{prose(4)} {shared}" and got[1].text.strip() == f"é {prose(5)}" and got[4].text is None
    assert got[1].n_chars == len(got[1].text) and got[1]["a.b"] == 1


def test_documents_with_benchmark_passages_go(spark, table, workdir):
    item = prose(7, 30)
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{workdir}/benchmark.parquet")
    docs = table([f"{prose(8)} {item} {prose(9)}", prose(10), None, ""])
    got = pipeline.without_benchmarks(spark, docs, workdir)
    assert got.columns == docs.columns and sorted(r.doc_id for r in got.collect()) == [1, 2, 3]


def test_the_whole_pipeline(spark, table, workdir):
    item, shared = prose(11, 30), prose(12, 40)
    texts = [prose(13), prose(13), f"{prose(14)} {item}", f"{prose(15)} {shared}", f"{prose(16)} {shared}", "123 !!", None]
    table(texts).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{workdir}/benchmark.parquet")
    got = pipeline.run(spark, workdir).collect()
    assert {r.doc_id for r in got} == {0, 3, 4}


def test_an_empty_table_passes_every_stage(spark, table, workdir):
    table([]).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{workdir}/benchmark.parquet")
    assert pipeline.run(spark, workdir).count() == 0
