"""From raw documents to packed training windows, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written
as Parquet and read again as the next stage's ``docs``.  All stages but the last
return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.decontamination import benchmark_overlaps
from cardsentry.llm.language_id import UNKNOWN, identify_languages, learn_languages
from cardsentry.llm.near_duplicates import near_duplicates
from cardsentry.llm.packing import pack_documents
from cardsentry.llm.repeated_text import remove_repeated_text
from cardsentry.llm.tables import landed


def whole_row(docs: DataFrame) -> Column:
    """All columns as one, whatever signs their names hold."""
    return F.struct(*(F.col("`" + c.replace("`", "``") + "`") for c in docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter or text, and set ``lang`` to the language found.

    If no document tells its language, none can be learned and ``lang`` stays as it is.
    """
    found = identify_languages(docs, learn_languages(docs), carry=whole_row(docs))
    known = F.col("lang_pred") != UNKNOWN
    found = found.where(known | F.col("carried.text").rlike(r"\p{L}"))
    return found.select(*(F.when(known, F.col("lang_pred")).otherwise(F.col("carried")[c]).alias(c) if c == "lang" else F.col("carried")[c].alias(c) for c in docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents that are left blank go."""
    found = remove_repeated_text(docs, carry=whole_row(docs))
    # A cut may halve a character; what is left of it goes too.
    rest = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    uncut = F.size("removed") == 0
    found = found.withColumn("text", F.when(uncut, F.col("carried.text")).otherwise(rest)).where(uncut | F.col("text").rlike(r"\S"))
    new = {"text": F.col("text"), "n_chars": F.when(uncut, F.col("carried")["n_chars"]).otherwise(F.char_length("text"))} if "n_chars" in docs.columns else {"text": F.col("text")}
    return found.select(*(new.get(c, F.col("carried")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = benchmark_overlaps(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token windows of 2048, one row per piece of a document."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language_id", known_language),
    ("near_duplicates", one_of_each),
    ("repeated_text", without_repeats),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = landed(stage(spark, docs, tables_dir), name)
    return docs
