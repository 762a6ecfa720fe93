"""Find benchmark passages in training documents by spaced-seed hashing.

A mask picks some word positions of a short window and ignores the others, so a
passage still matches when words at ignored positions were replaced.  Windows of
all documents are hashed under every mask and joined with those of the benchmark.
Around each hit the document and the benchmark item are laid side by side, and the
longest stretch in which enough words agree is kept.

The benchmark is read in blocks of bounded size; each block is broadcast, so the
documents are scanned once per block and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.words import mix, split_words, text_chunks

# Word positions that each mask compares.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 4, 6), (0, 2, 3, 5, 6), (0, 1, 4, 5, 7))
BLOCK_BYTES = 8 << 20
_BITS = 22


def seeds(hashes: np.ndarray, row: np.ndarray, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Window positions that lie within one text, and their hashes under ``mask``."""
    n = len(hashes) - mask[-1]
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    total = hashes[:n].copy()
    for at in mask[1:]:
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[at : at + n]
    where = np.flatnonzero(row[:n] == row[mask[-1] :])
    return where, mix(total[where])


class Benchmark:
    """A block of benchmark items: their words, and their windows sorted by hash."""

    def __init__(self, ids: list[int], texts: pa.Array) -> None:
        self.ids, words, rows = ids, [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for first, data, offsets in text_chunks(texts):
            found = split_words(data, offsets)
            words.append(found.hash)
            rows.append(found.row + first)
        self.words, self.row = np.concatenate(words), np.concatenate(rows)
        self.ends = np.searchsorted(self.row, np.arange(len(ids) + 1))
        self.masks = []
        for mask in MASKS:
            where, hashes = seeds(self.words, self.row, mask)
            order = np.argsort(hashes, kind="stable")
            maybe = np.zeros(1 << _BITS, dtype=bool)
            maybe[hashes >> np.uint64(64 - _BITS)] = True
            self.masks.append((mask, hashes[order], where[order], maybe))

    def hits(self, hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Distinct (document row, item, shift) at which some window agrees."""
        found = [np.empty((0, 3), np.int64)]
        for mask, known, at, maybe in self.masks:
            where, own = seeds(hashes, row, mask)
            likely = maybe[own >> np.uint64(64 - _BITS)]
            where, own = where[likely], own[likely]
            lo, hi = np.searchsorted(known, own), np.searchsorted(known, own, "right")
            each = np.repeat(np.arange(len(own)), hi - lo)
            nth = np.arange(len(each)) - np.repeat(np.cumsum(hi - lo) - (hi - lo), hi - lo)
            item = at[lo[each] + nth]
            found.append(np.stack([row[where[each]], self.row[item], where[each] - item], axis=1))
        return np.unique(np.concatenate(found), axis=0)


def best_stretch(same: np.ndarray, percent: int) -> tuple[int, int]:
    """Start and end of the stretch with the most agreeing words, at least ``percent`` of it agreeing."""
    score = np.append(0, np.cumsum(np.where(same, 100 - percent, -percent)))
    low = np.minimum.accumulate(score)
    end = int(np.argmax(score - low))
    return int(np.argmin(score[: end + 1])), end


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, *, least_words: int = 8, percent: int = 80) -> DataFrame:
    """doc_id, item_id, n_words, start and end of every benchmark passage in the documents.

    A passage has at least ``least_words`` agreeing words, or all words of a shorter
    item of five words or more, and ``percent`` of its words agree.  ``start`` and
    ``end`` are bytes of the document's text.  Null and empty texts, on either side,
    overlap with nothing; an item found at several places gives several rows.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    blocks = max(1, math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK_BYTES))
    result = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        sent = spark.sparkContext.broadcast(Benchmark(part["item_id"].to_pylist(), pa.concat_arrays(part["text"].chunks) if part.num_rows else pa.array([], pa.string())))

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            known = sent.value
            for batch in batches:
                ids, out = batch.column(0), []
                for first, data, offsets in text_chunks(batch.column(1)):
                    words = split_words(data, offsets)
                    ends = np.searchsorted(words.row, np.arange(len(offsets)))
                    for r, item, shift in known.hits(words.hash, words.row).tolist():
                        a, b = int(known.ends[item]), int(known.ends[item + 1])
                        lo, hi = max(int(ends[r]), a + shift), min(int(ends[r + 1]), b + shift)
                        same = words.hash[lo:hi] == known.words[lo - shift : hi - shift]
                        start, end = best_stretch(same, percent)
                        agree = int(same[start:end].sum())
                        if agree >= min(least_words, b - a):
                            out.append((ids[first + r].as_py(), known.ids[item], agree, int(words.start[lo + start] - offsets[r]), int(words.end[lo + end - 1] - offsets[r])))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=["doc_id", "item_id", "n_words", "start", "end"])

        found = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id bigint, item_id bigint, n_words bigint, start bigint, end bigint")
        result = found if result is None else result.unionByName(found)
    return result


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of the benchmark that the documents hold."""
    return benchmark_overlaps(*(spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark")))
