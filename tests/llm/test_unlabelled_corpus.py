"""Documents of a corpus that tells no languages, made up for the test."""

from corpus_pipeline import known_language, without_repeats


def test_documents_stay_when_no_language_can_be_learned(spark):
    rows = [(1, "The house by the river", None), (2, "дом у реки", None), (3, "12 !!", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert sorted(map(tuple, known_language(spark, docs, "").collect())) == rows[:2]


def test_columns_of_any_name_are_kept(spark):
    rows = [(1, "The house by the river", "en", "x"), (2, None, "en", "y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, `a.b` string")
    for stage in (known_language, without_repeats):
        assert list(map(tuple, stage(spark, docs, "").where("doc_id = 1").collect())) == rows[:1]
