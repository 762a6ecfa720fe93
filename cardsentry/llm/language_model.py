"""A hidden Markov language model of words, trained on the whole corpus.

Words are counted over all training texts.  The most frequent words are symbols
of their own; each other word belongs to one of 64 classes by its last two bytes.
A state emits a symbol, and a class emits its words in proportion to their counts,
whichever the state, so the exact probability of a text splits into a forward
recursion over symbols and a sum over its rarer words.  That sum is a join with
the counts, which are never collected; only tables of bounded size are broadcast.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.hmm import Model, expected_counts, log_likelihood, segments
from cardsentry.llm.tables import landed
from cardsentry.llm.words import split_words, text_chunks

CLASSES = 64
END = CLASSES  # the symbol after the last word
ADD = 0.1  # added to every count


class Known(NamedTuple):
    """The frequent words, sorted by id: their counts, and their symbols or their class."""

    word: np.ndarray
    count: np.ndarray
    symbol: np.ndarray


def word_ids(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and id of every word; the lowest six bits of an id are the word's class."""
    words = split_words(data, offsets)
    last = data[words.end - 1].astype(np.uint64)
    before = np.where(words.end - words.start > 1, data[np.maximum(words.end - 2, 0)], 0).astype(np.uint64)
    ending = ((last | np.uint64(32)) * np.uint64(31) + (before | np.uint64(32))) % np.uint64(CLASSES)
    return words.row, ((words.hash >> np.uint64(6) << np.uint64(6)) | ending).view(np.int64)


def count_words(texts: DataFrame, hold: int = 1 << 20) -> DataFrame:
    """(word, n) over the whole texts; each task sums what it can before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, n = np.empty(0, np.int64), np.empty(0, np.int64)

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(word), pa.array(n)], names=["word", "n"])

        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0), 1 << 22):
                more, times = np.unique(word_ids(data, offsets)[1], return_counts=True)
                both, which = np.unique(np.concatenate([word, more]), return_inverse=True)
                word, n = both, np.bincount(which, weights=np.concatenate([n, times]), minlength=len(both)).astype(np.int64)
                if len(word) > hold:
                    yield out()
                    word, n = word[:0], n[:0]
        yield out()

    return texts.select(F.col("text").cast("string")).mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def least_count(counts: DataFrame, most: int) -> float:
    """A count that at most ``most`` words reach, from a histogram of eighths of powers of two."""
    bins = counts.groupBy(F.floor(F.log2("n") * 8).alias("bin")).count().orderBy(F.desc("bin")).collect()
    total, least = 0, math.inf
    for b in bins:
        total += b["count"]
        if total > most:
            break
        least = 2 ** (b["bin"] / 8)
    return least - 1e-6


def symbols_of(known: Known, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbol of each word and its count, -1 where the word isn't among the known."""
    if not len(known.word):
        return words & (CLASSES - 1), np.full(len(words), -1, dtype=np.int64)
    at = np.minimum(np.searchsorted(known.word, words), len(known.word) - 1)
    hit = known.word[at] == words
    return np.where(hit, known.symbol[at], words & (CLASSES - 1)), np.where(hit, known.count[at], -1)


def with_ends(symbols: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add the end symbol to every row; returns symbols, first positions and lengths."""
    lengths = np.bincount(row, minlength=rows) + 1
    first = np.cumsum(lengths) - lengths
    out = np.full(int(lengths.sum()), END, dtype=np.int64)
    keep = np.ones(len(out), dtype=bool)
    keep[first + lengths - 1] = False
    out[keep] = symbols
    return out, first, lengths


def fitted(counts: tuple[np.ndarray, np.ndarray, np.ndarray], share: np.ndarray) -> Model:
    """Maximisation step; a little of the overall symbol shares smooths each state."""
    start, move, emit = counts
    emit = (emit + 20 * share[:, None]) / (emit.sum(axis=0) + 20)
    move = (move + 1) / (move + 1).sum(axis=1, keepdims=True)
    return Model(((start + 1) / (start + 1).sum()).astype(np.float32), move.astype(np.float32), emit.astype(np.float32))


def symbol_rows(texts: DataFrame, known: Known, kind: str) -> DataFrame:
    """The symbols of every text with its end, as numbers of type ``kind`` in one binary value."""
    sent = texts.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0), 1 << 22):
                row, words = word_ids(data, offsets)
                symbols, first, lengths = with_ends(symbols_of(sent.value, words)[0], row, len(offsets) - 1)
                packed = symbols.astype(kind)
                yield pa.RecordBatch.from_arrays([pa.array([packed[i : i + n].tobytes() for i, n in zip(first.tolist(), lengths.tolist())], pa.binary())], names=["symbols"])

    return texts.select(F.col("text").cast("string")).mapInArrow(run, "symbols binary")


def symbol_chunks(column: pa.Array, kind: str, most: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Symbols, first positions and lengths of several texts at a time, of about ``most`` symbols."""
    rows = column.to_pylist()
    lengths = np.array([len(x) for x in rows], dtype=np.int64) // np.dtype(kind).itemsize
    chunk = (np.cumsum(lengths) - lengths) // most
    cuts = [0, *(np.flatnonzero(np.diff(chunk)) + 1).tolist(), len(rows)] if rows else []
    for start, end in itertools.pairwise(cuts):
        some = lengths[start:end]
        yield np.frombuffer(b"".join(rows[start:end]), dtype=kind).astype(np.int64), np.cumsum(some) - some, some


def train(texts: DataFrame, known: Known, share: np.ndarray, states: int, rounds: int, segment: int = 512, lead: int = 16) -> Model:
    """Baum-Welch over all texts.

    Long texts are trained in segments of ``segment`` words.  Each takes up the state in which the
    one before ends, as its last ``lead`` words tell it, so every move between words counts once.
    Words are looked up once; the rounds read their symbols.
    """
    spark, size = texts.sparkSession, len(share)
    kind = "<u2" if size <= 1 << 16 else "<u4"
    sequences = landed(symbol_rows(texts, known, kind), "text_symbols")
    noise = np.exp(np.random.default_rng(5).normal(0, 1.0, (size, states)))
    model = fitted((np.ones(states), np.full((states, states), 1.0) + 30 * states * np.eye(states), noise * share[:, None] * 1e6), share)
    for _ in range(rounds):
        sent = spark.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            model = sent.value
            start, move, emit = np.zeros(states), np.zeros((states, states)), np.zeros((size, states))
            for batch in batches:
                for symbols, first, lengths in symbol_chunks(batch.column(0), kind):
                    got = expected_counts(model, symbols, *segments(first, lengths, segment, lead))
                    start, move, emit = start + got.start, move + got.move, emit + got.emit
            table = np.concatenate([start[None], move, emit])
            used = np.flatnonzero(table.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(table[used, j]) for j in range(states))], names=["at", *(f"s{j}" for j in range(states))])

        rows = sequences.mapInArrow(run, "at bigint, " + ", ".join(f"s{j} double" for j in range(states)))
        total = np.zeros((1 + states + size, states))
        got = rows.groupBy("at").agg(*(F.sum(f"s{j}").alias(f"s{j}") for j in range(states))).toPandas()
        total[got["at"].to_numpy()] = got.iloc[:, 1:].to_numpy()
        model = fitted((total[0], total[1 : 1 + states], total[1 + states :]), share)
        sent.unpersist()
    return model


def score_texts(documents: DataFrame, is_training: Column, *, states: int = 8, rounds: int = 4, most_symbols: int = 1 << 14, most_known: int = 1 << 19) -> DataFrame:
    """Log10 probability of every whole text, under the trained model and under single-word counts.

    Returns doc_id, is_training, n_tokens, n_known, train_tokens, base_score and
    score.  A text's tokens are its words and one end; null and empty texts have
    the end only.  Without any training row all words are unknown.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce(is_training, F.lit(False)).alias("is_training"))
    learning = rows.where("is_training")
    counts = landed(count_words(learning), "word_counts")
    ends = learning.count()
    frequent, collected = (least_count(counts, most) for most in (most_symbols, most_known))
    top = counts.where(F.col("n") >= F.lit(collected)).toPandas().sort_values("word") if collected < math.inf else None
    word, n = (top["word"].to_numpy(), top["n"].to_numpy()) if top is not None else (np.empty(0, np.int64), np.empty(0, np.int64))
    own = n >= frequent
    known = Known(word, n, np.where(own, END + np.cumsum(own), word & (CLASSES - 1)))

    # Tokens and distinct words of each class, without the words that are symbols.
    totals = counts.groupBy(F.col("word").bitwiseAND(F.lit(CLASSES - 1)).alias("class"), (F.col("n") >= F.lit(min(frequent, 2.0**62))).alias("own")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()
    class_n, class_v = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in totals:
        if not r["own"]:
            class_n[r["class"]], class_v[r["class"]] = r["n"], r["v"]
    tokens, distinct = sum(r["n"] for r in totals) + ends, sum(r["v"] for r in totals) + (ends > 0)
    share = np.concatenate([class_n, [ends], n[own]]) + ADD
    model = train(learning, known, share / share.sum(), states, rounds)
    within = np.log10(class_n + ADD * (class_v + 1))
    sent = spark.sparkContext.broadcast((known, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, model = sent.value
        key = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at, data, offsets in text_chunks(batch.column(1), 1 << 23):
                count = len(offsets) - 1
                row, words = word_ids(data, offsets)
                symbols, seen = symbols_of(known, words)
                sequence, first, lengths = with_ends(symbols, row, count)
                score = log_likelihood(model, sequence, first, lengths) / math.log(10)
                found = seen >= 0
                logs = np.where(found, np.log10(np.maximum(seen, 0) + ADD), 0)
                rare = symbols < CLASSES
                score += np.bincount(row, weights=np.where(rare, logs - within[symbols % CLASSES], 0), minlength=count)
                base = np.bincount(row, weights=logs, minlength=count) + math.log10(ends + ADD)
                left = np.append(0, np.cumsum(np.bincount(row[~found], minlength=count))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key + np.arange(count)), batch.column(0).slice(at, count), batch.column(2).slice(at, count), pa.array(lengths), pa.array(np.bincount(row[found], minlength=count) + int(ends > 0)), pa.array(base), pa.array(score), pa.ListArray.from_arrays(pa.array(left), pa.array(words[~found]))],
                    names=["row", "doc_id", "is_training", "n_tokens", "n_known", "base", "score", "left"],
                )
                key += count

    scored = landed(rows.mapInArrow(run, "row bigint, doc_id bigint, is_training boolean, n_tokens bigint, n_known bigint, base double, score double, left array<bigint>"), "text_scores")
    looked_up = scored.select("row", F.explode("left").alias("word")).join(counts.where(F.col("n") < F.lit(min(collected, 2.0**62))), "word", "left")
    more = looked_up.groupBy("row").agg(F.count("n").alias("more_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + ADD)).alias("more"))
    per_token = math.log10(tokens + ADD * (distinct + 1))
    added = F.coalesce("more", F.lit(0.0))
    return scored.join(more, "row", "left").select(
        "doc_id", "is_training", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (F.col("base") + added - F.col("n_tokens") * per_token).alias("base_score"), (F.col("score") + added).alias("score"),
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents; a tenth of them, by a checksum of doc_id, is held out from training."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    scored = score_texts(documents, F.crc32(F.col("doc_id").cast("string")) % 10 != 0)
    return scored.select("doc_id", (~F.col("is_training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
