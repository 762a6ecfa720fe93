"""Mixing text sources to target weights.

Each source is a line of words: its documents in a random order, cut into blocks of
equal size.  The mix takes an exact number of blocks from every source, passing through
a source again where more than all of it is wanted.  A tree divides these quotas among
the output shards: each node draws how many blocks of each source go left from the
multivariate hypergeometric distribution, which is the law of a fair shuffle.  Each
shard then takes its own stretch of every source's permuted blocks, so no block of a
pass is used twice, and is shuffled by itself.

Where a block lies follows from its number, so no list of blocks is ever made.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import cycle
from math import gcd
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.llm.tables import landed
from cardsentry.llm.words import SPACE, mix

MOST_SOURCES = 100_000
WORD = r"[^\x20\x09-\x0D]+"
SPANS = "array<struct<shard: int, place: bigint, first: bigint, words: bigint>>"


class Plan(NamedTuple):
    """Per source: block width in words, blocks, blocks taken; and where its blocks go."""

    width: np.ndarray
    blocks: np.ndarray
    quota: np.ndarray
    before: np.ndarray  # sources x (shards + 1): blocks taken by earlier shards
    seed: int


def target_sizes(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Divide ``share`` times all words by weight; what exceeds ``most`` times a source goes to the others."""
    targets, left, open_ = [0.0] * len(sizes), share * sum(sizes), set(range(len(sizes)))
    while open_:
        total = sum(weights[k] for k in open_)
        full = {k for k in open_ if left * weights[k] / total >= most * sizes[k]}
        for k in full or open_:
            targets[k] = most * sizes[k] if full else left * weights[k] / total
        left -= sum(targets[k] for k in full)
        open_ = open_ - full if full else set()
    return targets


def split_quotas(quota: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows): exact totals, fair at every node."""
    out, open_ = np.zeros((shards, len(quota)), dtype=np.int64), [(0, shards, quota)]
    while open_:
        low, high, here = open_.pop()
        if high - low == 1:
            out[low] = here
            continue
        middle = (low + high) // 2
        left = rng.multivariate_hypergeometric(here, int(here.sum()) * (middle - low) // (high - low), method="marginals")
        open_ += [(low, middle, left), (middle, high, here - left)]
    return out


def make_plan(sizes: np.ndarray, targets: np.ndarray, *, block_words: int, shard_words: int, seed: int) -> Plan:
    taken = float(targets.sum())
    block_words = max(block_words, int(taken / 2**28))  # the draws handle up to 10**9 blocks
    width = np.maximum(np.minimum(sizes // 1000, block_words), 1)
    blocks = -(-sizes // width)
    passes = np.floor(targets / np.maximum(sizes, 1)).astype(np.int64)
    rest = np.rint((targets - passes * sizes) / width).astype(np.int64)
    quota = passes * blocks + np.minimum(rest, blocks)
    shards = max(1, min(int(np.ceil(taken / shard_words)), (1 << 22) // max(len(sizes), 1)))
    split = split_quotas(quota, shards, np.random.default_rng(seed))
    before = np.zeros((len(sizes), shards + 1), dtype=np.int64)
    np.cumsum(split.T, axis=1, out=before[:, 1:])
    return Plan(width, blocks, quota, before, seed)


def permuted(plan: Plan, source: np.ndarray, block: np.ndarray, turn: int) -> np.ndarray:
    """Place of each block in pass ``turn`` through its source: a step coprime to the number of blocks."""
    steps, starts = np.ones(len(plan.blocks), dtype=np.int64), np.zeros(len(plan.blocks), dtype=np.int64)
    for s in np.unique(source):
        n = int(plan.blocks[s])
        rng = np.random.default_rng([plan.seed, int(s), turn])
        step = max(int(n * (0.3 + 0.4 * rng.random())), 1)
        while gcd(step, n) > 1:
            step += 1
        steps[s], starts[s] = step, rng.integers(n)
    return (steps[source] * block + starts[source]) % plan.blocks[source]


def spans(plan: Plan, source: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.Array:
    """What the mix takes of documents that lie at ``start`` in their source: a list of stretches each."""
    width = plan.width[source]
    first = start // width
    count = np.where(size > 0, (start + size - 1) // width - first + 1, 0)
    doc = np.repeat(np.arange(len(source)), count)
    block = first[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
    s, w = source[doc], width[doc]
    begin = np.maximum(block * w, start[doc])
    end = np.minimum((block + 1) * w, (start + size)[doc])
    found = []
    for turn in range(int((plan.quota // np.maximum(plan.blocks, 1)).max(initial=0)) + 1):
        at = turn * plan.blocks[s] + permuted(plan, s, block, turn)
        taken = at < plan.quota[s]
        shard = np.zeros(len(at), dtype=np.int32)
        for k in np.unique(s):
            shard[s == k] = np.searchsorted(plan.before[k], at[s == k], "right") - 1
        place = mix(at.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + s.astype(np.uint64) + np.uint64(plan.seed)) >> np.uint64(1)
        found.append([c[taken] for c in (doc, shard, place.astype(np.int64), begin - start[doc], end - begin)])
    doc, shard, place, word, words = (np.concatenate(c) for c in zip(*found))
    order = np.argsort(doc, kind="stable")
    ends = np.append(0, np.cumsum(np.bincount(doc, minlength=len(source)))).astype(np.int32)
    fields = pa.StructArray.from_arrays([pa.array(c[order]) for c in (shard, place, word, words)], names=["shard", "place", "first", "words"])
    return pa.ListArray.from_arrays(pa.array(ends), fields)


def mix_sources(
    documents: DataFrame, *, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, block_words: int = 1024, shard_words: int = 1 << 26, seed: int = 42, texts: bool = False
) -> DataFrame:
    """Which words of every document a mix of ``share`` times all words takes.

    Sources, sorted by name with null last, get the ``weights`` in turn; none is taken more
    than ``most`` times.  Returns ``doc_id, source, size, source_size, target, spans`` for
    every document, with ``text`` if asked for.  Sizes count words.  Each span is a stretch
    of the document's words, its shard and its place there.  Null, empty and blank texts have size 0
    and no spans.  Repeated rows are mixed each on their own.  Other columns are ignored.
    An empty table gives no rows.  Reruns with the same seed agree.

    The driver holds one line per source, of which there may be up to 100,000.
    """
    spark = documents.sparkSession
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    kept = [F.col("text").cast("string").alias("text")] if texts else []
    sized = landed(documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), size.alias("size"), *kept), "mixing")
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).limit(MOST_SOURCES + 1).collect()
    if len(found) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources; group them before mixing")
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in found]
    targets = target_sizes(sizes, [w for w, _ in zip(cycle(weights), found)], share, most)
    plan = spark.sparkContext.broadcast(make_plan(np.array(sizes, dtype=np.int64), np.array(targets), block_words=block_words, shard_words=shard_words, seed=seed))
    lines = [(r["source"], k, r["size"], t) for k, (r, t) in enumerate(zip(found, targets))]
    sources = spark.createDataFrame(lines, "name string, number int, source_size bigint, target double")
    numbered = sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).drop("name")

    # A source's random order: slices by a hash, so that a large source spreads over many tasks.
    slices = max(1, sum(r["n"] for r in found) >> 14)
    numbered = numbered.withColumn("at", F.xxhash64(F.lit(seed), "doc_id")).withColumn("slice", F.pmod("at", F.lit(slices)))
    inside = Window.partitionBy("number", "slice").orderBy("at", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("number").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = numbered.groupBy("number", "slice").agg(F.sum("size").alias("n")).select("number", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = numbered.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(starts, ["number", "slice"]).withColumn("start", F.col("start") + F.col("before"))

    names = ["doc_id", "source", "size", "source_size", "target", *(["text"] if texts else [])]
    schema = "doc_id bigint, source string, size bigint, source_size bigint, target double, " + ("text string, " if texts else "") + f"spans {SPANS}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source, start, size = (batch.column(c).to_numpy().astype(np.int64) for c in ("number", "start", "size"))
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), spans(plan.value, source, start, size)], names=[*names, "spans"])

    return placed.select(*names, "number", "start").mapInArrow(run, schema)


def cut_words(text: str, first: int, words: int) -> str:
    """``words`` words of a text from word ``first`` on, with the white space after them."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    word = ~SPACE[data]
    starts = np.append(np.flatnonzero(word & ~np.append(False, word[:-1])), len(data))
    return data[starts[first] : starts[first + words]].tobytes().decode()


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """The mix itself: ``shard, place, doc_id, text`` of every span, each shard together and shuffled.

    Takes the result of :func:`mix_sources` with texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, taken in zip(*(c.to_pylist() for c in batch.columns)):
                if taken:
                    rows = [(s["shard"], s["place"], doc, cut_words(text, s["first"], s["words"])) for s in taken]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64(), pa.string()))], names=["shard", "place", "doc_id", "text"])

    pieces = mixed.select("doc_id", "text", "spans").mapInArrow(run, "shard int, place bigint, doc_id bigint, text string")
    return pieces.repartition("shard").sortWithinPartitions("shard", "place", "doc_id")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix half as large again as the corpus."""
    mixed = mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    taken = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["words"])
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"))
