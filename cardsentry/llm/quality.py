"""Text quality by nearest-neighbour voting in a latent-semantic space.

A text is a bag of terms: its hashed words, the form of its words (case, digits,
closing signs, length) and whether words repeat.  Weighted term counts of labelled
texts give a latent space by singular value decomposition.  The labelled vectors,
of bounded number, are broadcast; every document is compared with all of them in
blocks, and the nearest vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.words import LOWER, mix, split_words, text_chunks

TERMS = 1 << 11
FORMS = 1 << 10  # the first half of the terms are word forms, the rest words


class Neighbours(NamedTuple):
    weight: np.ndarray  # inverse document frequency of each term
    axes: np.ndarray  # TERMS x dimensions
    vectors: np.ndarray  # labelled texts x dimensions, of unit length
    labels: np.ndarray
    prior: float


def term_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Share of each term in each row of a chunk (rows x TERMS)."""
    rows = len(offsets) - 1
    words = split_words(data, offsets)
    if not len(words.row):
        return np.zeros((rows, TERMS), dtype=np.float32)

    def within(mark: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(mark))
        return total[words.end] - total[words.start]

    size = words.end - words.start
    upper, digit = within((data >= 65) & (data <= 90)), within((data >= 48) & (data <= 57))
    sign = within((data < 128) & ~((LOWER[data] >= 97) & (LOWER[data] <= 122)) & ~((data >= 48) & (data <= 57)))
    last = data[words.end - 1]
    last = np.where((last < 128) & (LOWER[last] < 97), last, 0)
    again = np.append(False, (words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1]))
    case = (upper > 0) + 2 * (upper == size - sign - digit)
    form = case + 4 * (digit > 0) + 8 * np.minimum(sign, 3) + 32 * again + 64 * last.astype(np.int64) + (np.minimum(size // 6, 7) << 14)
    terms = np.concatenate([mix(form.astype(np.uint64) + np.uint64(1)) % np.uint64(FORMS), np.uint64(FORMS) + words.hash % np.uint64(TERMS - FORMS)]).astype(np.int64)
    counts = np.bincount(np.tile(words.row, 2) * TERMS + terms, minlength=rows * TERMS).reshape(rows, TERMS)
    return (counts / np.maximum(np.bincount(words.row, minlength=rows), 1)[:, None]).astype(np.float32)


def texts_terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    for at in range(0, len(texts), 2048):
        for first, data, offsets in text_chunks(texts.slice(at, 2048)):
            yield at + first, term_counts(data, offsets)


def placed(model: Neighbours, shares: np.ndarray) -> np.ndarray:
    """Unit vectors in the latent space; a text without terms is the zero vector."""
    vectors = (np.sqrt(shares) * model.weight) @ model.axes
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def some_labelled(documents: DataFrame, labels: DataFrame, *, most: int = 6000) -> DataFrame:
    """``doc_id, text, label`` of at most ``most`` labelled documents, chosen by a hash of doc_id.

    The ids are chosen from the labels alone; only then are their texts fetched.
    """
    order = F.xxhash64(F.col("doc_id").cast("long"))
    labels = labels.where("label is not null").select("doc_id", "label")
    share = 2 * most / max(labels.count(), 1)
    if share < 1:  # the lowest hashes are among these, so no task has to sort many rows
        labels = labels.where(order < int(2**64 * share) - 2**63)
    return documents.select("doc_id", "text").join(F.broadcast(labels.orderBy(order, "doc_id").limit(most)), "doc_id")


def learn_neighbours(labelled: DataFrame, *, most: int = 6000, dimensions: int = 48) -> Neighbours:
    """Fit on at most ``most`` rows of (doc_id, text, label), chosen by a hash of doc_id."""
    chosen = labelled.where("label is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("label").cast("double")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, shares in texts_terms(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(2).slice(at, len(shares)), pa.array([x.tobytes() for x in shares.astype(np.float16)], pa.binary())], names=["label", "shares"])

    rows = chosen.mapInArrow(run, "label double, shares binary").toArrow()
    labels = rows["label"].to_numpy()
    shares = np.frombuffer(b"".join(rows["shares"].to_pylist()), dtype=np.float16).reshape(-1, TERMS).astype(np.float32)
    weight = np.log((1 + len(shares)) / (1 + (shares > 0).sum(axis=0))).astype(np.float32) + np.float32(0.1)
    weighted = np.sqrt(shares) * weight
    axes = np.linalg.eigh(weighted.T @ weighted)[1][:, ::-1][:, :dimensions].astype(np.float32)
    model = Neighbours(weight, axes, np.empty((0, dimensions), np.float32), labels, float(labels.mean()) if len(labels) else 0.5)
    return model._replace(vectors=placed(model, shares))


def score_quality(documents: DataFrame, model: Neighbours, *, nearest: int = 15) -> DataFrame:
    """doc_id and score (0 to 1) of every document, from its whole text.

    The score is the vote of the ``nearest`` labelled texts, weighted by the cosine.
    Null, empty and blank texts have no neighbours and get the share of good labels.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        k = min(nearest, len(model.labels))
        for batch in batches:
            for at, shares in texts_terms(batch.column(1)):
                score = np.full(len(shares), model.prior)
                for block in range(0, len(shares) if k else 0, 512):
                    cosine = placed(model, shares[block : block + 512]) @ model.vectors.T
                    near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
                    vote = np.maximum(np.take_along_axis(cosine, near, axis=1), 0) ** 4
                    total = vote.sum(axis=1)
                    score[block : block + 512] = np.where(total > 0, (vote * model.labels[near]).sum(axis=1) / np.maximum(total, 1e-12), model.prior)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(shares)), pa.array(np.clip(score, 0, 1))], names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id bigint, score double")


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by a checksum of their id, is kept out of training."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality; 0.7 or more counts as good."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(documents, learn_neighbours(some_labelled(documents, labels)))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
