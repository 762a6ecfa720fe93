"""Words of whole texts as flat numpy arrays, without a Python object per word.

A word is a run of bytes other than space and the control characters 9 to 13.
A batch of texts is one UTF-8 buffer with row offsets, as Arrow stores it; words
are found and hashed for the whole buffer at once.  Hashes have 64 bits: equal
words always agree, and two different words of a corpus practically never do.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
MOST_KEPT = 1 << 21  # longer tables of powers are made anew, so that workers stay small
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """One entry per word: its row, its bytes' first and end position, its hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def powers(base: int, n: int) -> np.ndarray:
    """base**i modulo 2**64 for i below n."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, min(2 * n, MOST_KEPT), 1 << 16)
        have = np.full(size, base, dtype=np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if size <= MOST_KEPT:
            _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Prefix:
    """Prefix polynomial hashes of a buffer: any substring's hash in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        n = len(data)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_CODES[data] * powers(_BASE, n), out=self.sums[1:])
        self.back = powers(pow(_BASE, -1, 2**64), n + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])


def text_chunks(texts: pa.Array, max_bytes: int = 1 << 19) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into (first row, bytes, row offsets) of bounded size; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        yield at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = True, cuts: np.ndarray | None = None) -> Words:
    """Find and hash the words of a chunk; ``lower`` folds A-Z before hashing.

    ``cuts`` marks bytes (not the first one) that begin a new word without white space before them.
    """
    if not len(data):
        none = np.empty(0, dtype=np.int64)
        return Words(none, none, none, none.astype(np.uint64))
    word = ~SPACE[data]
    opens = word.copy()
    opens[1:] &= ~word[:-1]
    closes = word.copy()
    closes[:-1] &= ~word[1:]
    if cuts is not None:
        opens[1:] |= cuts[1:] & word[1:]
        closes[:-1] |= cuts[1:] & word[:-1]
    firsts = offsets[:-1][np.diff(offsets) > 0]
    opens[firsts] = word[firsts]
    lasts = np.append(firsts[1:], len(data)) - 1
    closes[lasts] = word[lasts]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(row, start, end, Prefix(LOWER[data] if lower else data).of(start, end))


def shingles(words: Words, rows: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every run of ``size`` words; a shorter text gives its whole sequence once."""
    h, row, n = words.hash, words.row, len(words.hash)
    counts = np.bincount(row, minlength=rows)
    if n >= size:
        full = row[: n - size + 1] == row[size - 1 :]
        joined = h[: n - size + 1].copy()
        for k in range(1, size):
            joined = mix(joined) + h[k : n - size + 1 + k]
        joined, where = mix(joined[full]), row[: n - size + 1][full]
    else:
        joined, where = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        first = np.cumsum(counts) - counts
        whole = h[first[short]].copy()
        for k in range(1, size - 1):
            more = counts[short] > k
            whole[more] = mix(whole[more]) + h[first[short][more] + k]
        # the length keeps a short sequence apart from runs of full size
        whole = mix(whole ^ (counts[short].astype(np.uint64) << np.uint64(56)))
        joined, where = np.concatenate([joined, whole]), np.concatenate([where, short])
        order = np.argsort(where, kind="stable")
        joined, where = joined[order], where[order]
    return where, joined
