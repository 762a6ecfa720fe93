"""Drawing documents that resemble a target text collection (importance resampling).

A text is lower-cased and its separators are collapsed to single spaces.  One
overlapped scan then starts at every word and emits the runs of one, two and three
words beginning there.  Their checksums fall into a fixed number of buckets.  How much
more frequent a bucket is in the target than in the corpus gives its gain, and a
document's weight is the sum of the gains of its runs.  Adding noise to the weights
and keeping the highest sums draws documents without replacement in proportion to
their weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.llm.tables import landed

# Lower-case letters, digits and all bytes of other scripts belong to words.
_CLEAN = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


def runs_pattern(most: int) -> regex.Pattern:
    """Matches up to ``most`` words; group ``most`` is the first word, group 1 the whole run."""
    nested = rb"([^ ]++)"
    for _ in range(most - 1):
        nested = rb"(" + nested + rb"(?: [^ ]++)?+)"
    return regex.compile(rb"(?<![^ ])" + nested + rb"(?![^ ])")


def word_runs(text: bytes, pattern: regex.Pattern) -> tuple[int, Iterator[bytes]]:
    """The number of words, and every run of them that the pattern allows, repeats included."""
    clean = b" ".join(text.lower().translate(_CLEAN).split())
    most = pattern.groups
    groups = range(most, 0, -1)
    found = [m.group(*groups) if most > 1 else (m.group(1),) for m in pattern.finditer(clean, overlapped=True)]
    # Near the end a longer run is cut short and equals the run before it.
    return len(found), (runs[k] for k in range(most) for runs in found[: max(len(found) - k, 0)])


def text_features(documents: DataFrame, key: Column, *, buckets: int, most: int) -> DataFrame:
    """``key, words, features``: per text its number of words and the bucket of each run (unsigned 16-bit)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = runs_pattern(most)
        for batch in batches:
            words, features = [], []
            for text in batch.column(1):
                n, runs = word_runs(text.as_py() or b"", pattern)
                words.append(n)
                features.append((np.fromiter(map(crc32, runs), dtype=np.uint32) % np.uint32(buckets)).astype("<u2").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.int64()), pa.array(features, pa.binary())], names=["key", "words", "features"])

    return documents.select(key.alias("key"), F.col("text").cast("string").cast("binary").alias("text")).mapInArrow(run, "key bigint, words bigint, features binary")


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many runs of the whole table fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for f in batch.column(0):
                total += np.bincount(np.frombuffer(f.as_py(), dtype="<u2"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    for row in features.select("features").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much likelier each bucket is in the target, one run added to each."""
    buckets = len(corpus)
    s_all, t_all = float(corpus.sum()) + buckets, float(target.sum()) + buckets
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def add_ranks(scored: DataFrame, takes_part: Column, order: list[Column]) -> DataFrame:
    """Adds ``rank`` from 1 over the rows that take part (null for others), without sorting in one task.

    Rows are dealt out by ranges of ``order``, numbered within their range and written;
    the sizes of the ranges before it then give each range its first number.
    """
    names = scored.columns

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            n = len(batch)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(n, part)), pa.array(np.arange(place + 1, place + n + 1))], names=[*names, "_in", "part", "place"])
            place += n

    sort = [F.col("_in").desc(), *order]
    dealt = scored.withColumn("_in", F.coalesce(takes_part, F.lit(False))).repartitionByRange(*sort).sortWithinPartitions(*sort)
    kinds = ", ".join(f"`{n}` {t}" for n, t in dealt.dtypes)
    numbered = landed(dealt.mapInArrow(number, f"{kinds}, part bigint, place bigint"), "ranks")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = numbered.where("_in").groupBy("part").agg(F.count(F.lit(1)).alias("_n")).select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return numbered.join(starts, "part", "left").withColumn("rank", F.when(F.col("_in"), F.col("_start") + F.col("place"))).select(*names, "rank")


def resample(documents: DataFrame, target: DataFrame, *, percent: int = 5, least_words: int = 20, seed: int = 42, most: int = 3, buckets: int = 10_000) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, preferring texts like the target's.

    Returns ``doc_id, n_features, weight, score, rank`` of every document; ``rank`` counts
    the drawn ones from the highest score and is null for the others.  Equal scores rank by
    doc_id.  Null and empty texts have no runs and weight 0.  Repeated rows are rated and
    drawn each on their own; a null doc_id counts as an empty one.  An empty target or
    corpus only evens out the gains.  Other columns are ignored.
    """
    if not 0 < buckets <= 1 << 16:
        raise ValueError("buckets must fit in 16 bits")
    features = landed(text_features(documents, F.col("doc_id").cast("long"), buckets=buckets, most=most), "resampling")
    wanted = bucket_counts(text_features(target, F.lit(0).cast("long"), buckets=buckets, most=most), buckets)
    gains = documents.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(features, buckets), wanted))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [np.frombuffer(f.as_py(), dtype="<u2") for f in batch.column(2)]
            sums = [pa.array([f(r) for r in runs], pa.int64()) for f in (len, lambda r: int(gains.value[r].sum()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *sums], names=["doc_id", "words", "n_features", "weight"])

    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    weighed = features.mapInArrow(weigh, "doc_id bigint, words bigint, n_features bigint, weight bigint")
    scored = landed(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296)))), "resampling")
    long_enough = F.col("words") >= least_words
    drawn = scored.where(long_enough).count() * percent // 100
    ranked = add_ranks(scored, long_enough, [F.col("score").desc(), F.col("doc_id").asc()])
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five percent of the documents, drawn for their likeness to the benchmark's texts."""
    return resample(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
