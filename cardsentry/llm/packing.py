"""Pack tokenised documents into training windows by best-fit decreasing.

Documents longer than a window are first cut into full windows; the remaining
pieces are placed longest first, each into the open window with the least room
that still holds it.  A segment tree over the remaining room finds that window.
When all pieces of a block are placed, the emptiest windows are taken apart
again and their tokens fill the gaps of the others, so that at most one window
of a block needs padding.  Blocks are packed one by one inside each task: memory
is bounded by ``block_tokens`` and no shuffle is needed.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.words import LOWER, split_words, text_chunks

SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"

# 1: ASCII letters; 2: ASCII punctuation that always ends a run of letters; 0: anything else.
KIND = np.array([1 if chr(b).isalpha() and b < 128 else 2 if b < 127 and chr(b) in "!\"#$%&()*+,-./:;<=>?@[\\]^_`{}~" else 0 for b in range(256)], dtype=np.uint8)


class Piece(NamedTuple):
    doc: int
    start: int
    length: int


class RoomTree:
    """Open windows by remaining room; finds the least room that is at least n."""

    def __init__(self, window: int) -> None:
        self.size = 1 << window.bit_length()
        self.count = [0] * (2 * self.size)
        self.windows: list[list[int]] = [[] for _ in range(self.size)]

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        at = room + self.size
        while at:
            self.count[at] += 1
            at >>= 1

    def take(self, room: int) -> int:
        at = room + self.size
        while at:
            self.count[at] -= 1
            at >>= 1
        return self.windows[room].pop()

    def tightest(self, n: int) -> int | None:
        """The least room >= n of an open window: climb until a right sibling holds windows, then descend."""
        at = n + self.size
        if not self.count[at]:
            while at > 1 and (at & 1 or not self.count[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.size:
                at = 2 * at if self.count[2 * at] else 2 * at + 1
        return at - self.size


def best_fit(lengths: list[int], window: int) -> list[list[Piece]]:
    """Windows as lists of pieces; every token of every document lies in exactly one piece."""
    full, rest = [], []
    for doc, n in enumerate(lengths):
        whole = n - n % window
        full += [[Piece(doc, at, window)] for at in range(0, whole, window)]
        if n > whole:
            rest.append(Piece(doc, whole, n - whole))
    rest.sort(key=lambda p: (-p.length, p.doc))
    tree, windows = RoomTree(window), []
    room: list[int] = []
    for p in rest:
        at = tree.tightest(p.length)
        if at is None:
            k = len(windows)
            windows.append([p])
            room.append(window - p.length)
        else:
            k = tree.take(at)
            windows[k].append(p)
            room[k] -= p.length
        if room[k]:
            tree.add(room[k], k)
    return full + close_gaps(windows, room)


def close_gaps(windows: list[list[Piece]], room: list[int]) -> list[list[Piece]]:
    """Take the emptiest windows apart and pour their pieces into the gaps of the fuller ones."""
    order = sorted(range(len(windows)), key=lambda k: room[k])
    low, high = 0, len(order) - 1
    while low < high:
        source = windows[order[high]]
        while source and low < high:
            k = order[low]
            if not room[k]:
                low += 1
                continue
            p = source.pop()
            n = min(room[k], p.length)
            windows[k].append(Piece(p.doc, p.start, n))
            room[k] -= n
            if n < p.length:
                source.append(Piece(p.doc, p.start + n, p.length - n))
        if not source:
            high -= 1
    return [w for w in windows if w]


class WordEncoder:
    """Token ids of texts, encoding each distinct word once.

    Valid for lower-casing tokenizers that drop white space, never join
    characters across it and part letters from punctuation.  Words are therefore
    also cut between an ASCII letter and ASCII punctuation, save the apostrophe
    of contractions and the bar of special tokens.  Known words are kept between
    chunks, in up to ``keep`` bytes of memory.
    """

    def __init__(self, path: str, keep: int = 32 << 20) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.model, self.keep = Tokenizer.from_file(path), keep
        self.forget()

    def forget(self) -> None:
        self.known = np.empty(0, dtype=np.uint64)
        self.first = np.empty(0, dtype=np.int64)
        self.count = np.empty(0, dtype=np.int64)
        self.ids = np.empty(0, dtype=np.uint32)

    def learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        """Add new distinct words, given in the order of their hashes."""
        coded = [x.ids for x in self.model.encode_batch_fast(texts, add_special_tokens=False)]
        count = np.fromiter(map(len, coded), dtype=np.int64, count=len(coded))
        place = np.searchsorted(self.known, hashes)
        self.first = np.insert(self.first, place, np.cumsum(count) - count + len(self.ids))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(coded), dtype=np.uint32, count=int(count.sum())))
        self.known, self.count = np.insert(self.known, place, hashes), np.insert(self.count, place, count)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a chunk and the number of ids per row."""
        raw = data.tobytes()
        if b"<|" not in raw:  # case tells a special token from ordinary text
            data = LOWER[data]
            raw = data.tobytes()
        kind = KIND[data]
        cuts = np.zeros(len(data), dtype=bool)
        cuts[1:] = kind[1:] + kind[:-1] == 3
        words = split_words(data, offsets, lower=False, cuts=cuts)
        if self.known.nbytes + self.first.nbytes + self.count.nbytes + self.ids.nbytes > self.keep:
            self.forget()
        distinct, at, which = np.unique(words.hash, return_index=True, return_inverse=True)
        place = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), dtype=bool)
        inside = place < len(self.known)
        new[inside] = self.known[place[inside]] != distinct[inside]
        if new.any():
            self.learn(distinct[new], [raw[s:e].decode("utf-8", "replace") for s, e in zip(words.start[at[new]].tolist(), words.end[at[new]].tolist())])
            place = np.searchsorted(self.known, distinct)
        count = self.count[place][which] if len(which) else np.empty(0, dtype=np.int64)
        first = self.first[place][which] if len(which) else np.empty(0, dtype=np.int64)
        total = int(count.sum())
        ids = self.ids[np.repeat(first - (np.cumsum(count) - count), count) + np.arange(total)]
        per_row = np.bincount(words.row, weights=count, minlength=len(offsets) - 1).astype(np.int64)
        return ids, per_row


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> WordEncoder:
    """The encoder of this worker process; later tasks find its words known."""
    return WordEncoder(path)


def pack_documents(documents: DataFrame, tokenizer_file: str, *, window: int = 2048, end_id: int = 1, block_tokens: int = 1 << 23) -> DataFrame:
    """Pack the whole ``text`` of every document; one row per piece.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit values,
    ``start`` its position in the document, ``sequence_id`` and ``offset`` its
    place in a window.  Every document ends with ``end_id``, so null and empty
    texts give one token.  Other columns of the input are ignored; repeated rows
    are packed as often as they come.  An empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_file)
        part = TaskContext.get().partitionId() << 40
        docs, tokens, held, made = [], [], 0, 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal held, made, docs, tokens
            windows = best_fit([len(t) for t in tokens], window)
            for at in range(0, len(windows), 1024):
                rows = []
                for k, pieces in enumerate(windows[at : at + 1024], made + at):
                    offset = 0
                    for p in pieces:
                        rows.append((docs[p.doc], p.start, p.length, tokens[p.doc][p.start : p.start + p.length].tobytes(), len(tokens[p.doc]), part + k, offset))
                        offset += p.length
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=[c.split()[0] for c in SCHEMA.split(", ")])
            made += len(windows)
            docs, tokens, held = [], [], 0

        for batch in batches:
            names = batch.column(0).to_pylist()
            for at, data, offsets in text_chunks(batch.column(1)):
                ids, count = encoder.encode(data, offsets)
                ends = np.cumsum(count + 1)
                closed = np.full(len(ids) + len(count), end_id, dtype="<u4")
                keep = np.ones(len(closed), dtype=bool)
                keep[ends - 1] = False
                closed[keep] = ids
                docs += names[at : at + len(count)]
                tokens += np.split(closed, ends[:-1])
                held += len(closed)
                if held >= block_tokens:
                    yield from flush()
        if docs:
            yield from flush()

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into windows of 2048 tokens; one row per piece with a checksum of its ids."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), model)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
