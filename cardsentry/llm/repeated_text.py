"""Removal of long repeated strings across a corpus, exact to the byte.

Every string of ``length`` bytes that starts anywhere in the corpus counts as
repeated when an equal one starts earlier.  Sorting all suffixes would move many
times the corpus.  Instead, each string is filed under its anchor: the short
substring in it with the least hash.  Equal strings have equal anchors, and
neighbouring strings share theirs, so one row stands for a whole range of strings.

1. Each task hashes substrings from prefix polynomial hashes and emits one row per
   anchor.  Rows are sorted by anchor and by the hash of the whole range.  A range
   seen before is repeated in full; an anchor with one kind of range is not repeated.
2. Where ranges of the same anchor differ, repeats end somewhere inside.  Only there
   the text itself is sent, sorted by anchor, and its strings are compared one by one.
3. The repeated ranges are gathered per document and cut.

Hashes have 64 bits, two of which must agree for step 1.  Anchors shared by very many
different ranges are split by string, so no task holds an unbounded group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.llm.tables import landed
from cardsentry.llm.words import Prefix, mix, text_chunks

ANCHOR = 32
CROWDED = 20_000  # differing ranges of one anchor, beyond which they are split by string

def anchored_ranges(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, first and last start, anchor hash and hash of the whole range, for all strings of a chunk."""
    width, n = length - ANCHOR + 1, len(data)
    if n < length:
        return tuple(np.empty(0, np.int64) for _ in range(3)) + tuple(np.empty(0, np.uint64) for _ in range(2))
    prefix = Prefix(data)
    code = (prefix.sums[ANCHOR:] - prefix.sums[:-ANCHOR]) * prefix.back[: n - ANCHOR + 1]
    code ^= code >> np.uint64(32)
    code *= np.uint64(0xD6E8FEB86659FD93)
    place = np.uint64(max(n, 2).bit_length())
    code >>= place  # the hash above, the position below: ties go to the first
    code <<= place
    code |= np.arange(len(code), dtype=np.uint64)
    least, have = code, 1
    while 2 * have <= width:
        least, have = np.minimum(least[:-have], least[have:]), 2 * have
    if have < width:
        least = np.minimum(least[: have - width], least[width - have :])
    count = np.maximum(np.diff(offsets) - length + 1, 0)
    row = np.repeat(np.arange(len(count)), count)
    start = np.arange(len(row)) + np.repeat(offsets[:-1] - (np.cumsum(count) - count), count)
    anchor = (least[start] & np.uint64((1 << int(place)) - 1)).astype(np.int64)
    turn = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0))
    if not len(turn):
        return tuple(np.empty(0, np.int64) for _ in range(3)) + tuple(np.empty(0, np.uint64) for _ in range(2))
    lo, hi, anchor = start[turn], start[np.append(turn[1:], len(start)) - 1], anchor[turn]
    return row[turn], lo, hi, prefix.of(anchor, anchor + ANCHOR), mix(prefix.of(lo, hi + length) ^ ((anchor - lo).astype(np.uint64) << np.uint64(7)))


def repeats(doc: np.ndarray, lo: np.ndarray, *by: np.ndarray) -> np.ndarray:
    """Rows, sorted by ``by`` and position, that have an equal one at an earlier position."""
    if not len(doc):
        return np.zeros(0, dtype=bool)
    fresh = np.ones(len(doc), dtype=bool)
    fresh[1:] = np.logical_or.reduce([x[1:] != x[:-1] for x in by])
    first = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
    return (doc != doc[first]) | (lo != lo[first])


def filed_ranges(documents: DataFrame, length: int) -> DataFrame:
    """One row per anchor.  Ranges repeated within a chunk are marked at once, which thins out frequent ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for at, data, offsets in text_chunks(batch.column(1), 1 << 21):
                row, lo, hi, key, whole = anchored_ranges(data, offsets, length)
                doc, lo, hi = ids[at + row], lo - offsets[row], hi - offsets[row]
                order = np.lexsort((lo, doc, whole, key))
                key, whole, doc, lo, hi = (x[order] for x in (key, whole, doc, lo, hi))
                again = repeats(doc, lo, key, whole)
                key = np.where(again, mix(doc.astype(np.uint64)), key)  # these can go anywhere
                whole = np.where(again, np.uint64(0), whole)
                columns = (key.view(np.int64), whole.view(np.int64), doc, lo.astype(np.int32), hi.astype(np.int32), again)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "whole", "doc_id", "lo", "hi", "repeated"])

    return documents.mapInArrow(run, "key bigint, whole bigint, doc_id bigint, lo int, hi int, repeated boolean")


def judged_ranges(filed: DataFrame) -> DataFrame:
    """Keep ranges that are repeated in full, and those that may be in part.

    Batches of sorted rows are judged one by one.  An anchor whose rows reach the
    edge of a batch may have others out of sight, so its ranges stay in doubt.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, whole, doc, lo, _, known = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(6))
            if not len(key):
                continue
            repeated = known | repeats(doc, lo, key, whole)
            turn = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            kinds = np.append(True, (key[1:] != key[:-1]) | (whole[1:] != whole[:-1]))
            several = np.repeat(np.add.reduceat(kinds.astype(np.int64), turn) > 1, np.diff(np.append(turn, len(key))))
            doubtful = ~repeated & (several | (key == key[0]) | (key == key[-1]))
            out = pa.RecordBatch.from_arrays([*(batch.column(i) for i in (0, 2, 3, 4)), pa.array(repeated)], names=["key", "doc_id", "lo", "hi", "repeated"])
            yield out.filter(pa.array(repeated | doubtful))

    return filed.repartition("key").sortWithinPartitions("key", "whole", "doc_id", "lo").mapInArrow(run, "key bigint, doc_id bigint, lo int, hi int, repeated boolean")


def compared_strings(doubtful: DataFrame, documents: DataFrame, length: int) -> DataFrame:
    """(doc_id, lo, hi): runs of string starts within doubtful ranges that are repeated."""
    crowded = doubtful.groupBy("key").count().where(F.col("count") > CROWDED).select("key", F.lit(True).alias("split"))
    listed = doubtful.join(crowded, "key", "left").groupBy("doc_id").agg(F.collect_list(F.struct("lo", "hi", "key", F.coalesce("split", F.lit(False)).alias("split"))).alias("ranges"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ranges = part.column(2)
                lo, hi, key, split = (x.to_numpy(zero_copy_only=False) for x in ranges.flatten().flatten())
                row = np.repeat(np.arange(part.num_rows), ranges.value_lengths().to_numpy(zero_copy_only=False))
                if split.any():  # one row per string, filed under the string itself
                    each = np.where(split, hi - lo + 1, 1)
                    nth = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
                    lo, hi, key, split, row = (np.repeat(x, each) for x in (lo, hi, key, split, row))
                    lo = np.where(split, lo + nth, lo)
                    hi = np.where(split, lo, hi)
                texts = [x.encode() for x in part.column(1).to_pylist()]
                cut = [texts[r][a : b + length] for r, a, b in zip(row.tolist(), lo.tolist(), hi.tolist())]
                if split.any():
                    key = key.copy()
                    key[split] = [int.from_bytes(hashlib.blake2b(cut[i], digest_size=8).digest(), "little", signed=True) for i in np.flatnonzero(split)]
                yield pa.RecordBatch.from_arrays([pa.array(key), part.column(0).take(pa.array(row)), pa.array(lo.astype(np.int32)), pa.array(cut, pa.binary())], names=["key", "doc_id", "lo", "bytes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = None, np.empty(0, dtype=np.uint64)  # of the anchor that the previous batch ended with
        for batch in batches:
            if not batch.num_rows:
                continue
            key, doc, lo = (batch.column(i).to_numpy() for i in range(3))
            data = np.frombuffer(b"".join(batch.column(3).to_pylist()), dtype=np.uint8)
            size = np.array([len(x) for x in batch.column(3).to_pylist()])
            count, begin = size - length + 1, np.cumsum(size) - size
            row = np.repeat(np.arange(len(key)), count)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            start = begin[row] + nth
            string = mix(Prefix(data).of(start, start + length) ^ key.view(np.uint64)[row])
            order = np.argsort(string, kind="stable")  # rows come by position
            again = np.empty(len(row), dtype=bool)
            again[order] = repeats(doc[row][order], (lo[row] + nth)[order], string[order])
            if len(seen) and key[0] == last:
                own = row < np.searchsorted(key, last, "right")
                again[own] |= np.isin(string[own], seen)
            tail = np.unique(string[row >= np.searchsorted(key, key[-1])])
            seen = np.union1d(seen, tail) if key[-1] == last else tail
            last = key[-1]
            hit = np.flatnonzero(again)
            turn = np.flatnonzero((np.diff(hit, prepend=-2) != 1) | (np.diff(row[hit], prepend=-1) != 0))
            stop = hit[np.append(turn[1:], len(hit)) - 1] if len(turn) else turn
            hit = hit[turn]
            yield pa.RecordBatch.from_arrays([pa.array(doc[row[hit]]), pa.array((lo[row[hit]] + nth[hit]).astype(np.int32)), pa.array((lo[row[hit]] + nth[stop]).astype(np.int32))], names=["doc_id", "lo", "hi"])

    sent = documents.join(listed, "doc_id").select("doc_id", "text", "ranges").mapInArrow(send, "key bigint, doc_id bigint, lo int, bytes binary")
    return sent.repartition("key").sortWithinPartitions("key", "doc_id", "lo").mapInArrow(compare, "doc_id bigint, lo int, hi int")


def remove_repeated_text(documents: DataFrame, *, length: int = 100, carry: Column | None = None) -> DataFrame:
    """doc_id, n_bytes, removed and kept for every document.

    ``removed`` lists the maximal byte ranges covered by strings of ``length`` bytes
    that also start earlier: in a document of smaller doc_id, or further up in the
    same one.  ``kept`` holds the other bytes.  Null and empty texts have none, and
    texts shorter than ``length`` stay whole.  ``length`` is 64 at least.  Copies of
    a row are one document and are cut alike.  ``carry`` is handed through as column
    ``carried``.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR}")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    judged = landed(judged_ranges(filed_ranges(texts, length)), "repeated_text")
    partial = compared_strings(judged.where("not repeated").select("key", "doc_id", "lo", "hi"), texts, length)
    cuts = judged.where("repeated").select("doc_id", "lo", "hi").unionByName(partial).groupBy("doc_id").agg(F.collect_list(F.struct("lo", "hi")).alias("cuts"))

    final = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), (F.lit(None).cast("int") if carry is None else carry).alias("carried"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, cuts in zip(batch.column(1), batch.column(2)):
                data = text.as_py().encode()
                sizes.append(len(data))
                if cuts.is_valid:
                    lo, hi = (x.to_numpy() for x in cuts.values.flatten())
                    change = np.bincount(lo, minlength=len(data) + 1) - np.bincount(hi + length, minlength=len(data) + 1)
                    gone = np.cumsum(change)[:-1] > 0
                    edge = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
                    removed.append([{"start": a, "end": b} for a, b in edge.tolist()])
                    kept.append(np.frombuffer(data, dtype=np.uint8)[~gone].tobytes())
                else:
                    removed.append([])
                    kept.append(data)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(span)), pa.array(kept, pa.binary()), batch.column(3)], names=["doc_id", "n_bytes", "removed", "kept", "carried"])

    schema = T.StructType.fromDDL("doc_id bigint, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary")
    schema = schema.add("carried", final.schema["carried"].dataType)
    out = final.join(cuts, "doc_id", "left").select("doc_id", "text", "cuts", "carried").mapInArrow(cut, schema)
    return out if carry is not None else out.drop("carried")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a checksum of the rest."""
    found = remove_repeated_text(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return found.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
