"""Hidden Markov models over many symbol sequences at once.

Sequences are processed side by side: step t handles the t-th symbol of all
sequences that have one, so the work per symbol is a few array operations.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Model(NamedTuple):
    start: np.ndarray  # states
    move: np.ndarray  # states x states
    emit: np.ndarray  # symbols x states


def by_length(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the sequences, longest first, and how many of them reach each step."""
    order = np.argsort(-lengths, kind="stable")
    reach = np.bincount(lengths, minlength=1)
    return order, (len(lengths) - np.cumsum(reach))[: int(lengths.max(initial=0))]


def log_likelihood(model: Model, symbols: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Natural log probability of each whole sequence by the scaled forward recursion."""
    order, active = by_length(lengths)
    first, total = first[order], np.zeros(len(order))
    state = np.broadcast_to(model.start, (len(order), len(model.start)))
    log = np.zeros(len(order))
    for t, n in enumerate(active.tolist()):
        state = (state[:n] if t == 0 else state[:n] @ model.move) * model.emit[symbols[first[:n] + t]]
        scale = state.sum(axis=1)
        state = state / scale[:, None]
        log[:n] += np.log(scale)
    total[order] = log
    return total


def segments(first: np.ndarray, lengths: np.ndarray, size: int, lead: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut sequences into parts of at most ``size`` symbols: their first positions, lengths and leads.

    Each part but a sequence's first begins with the ``lead`` symbols before it, which tell
    the state it starts in.
    """
    parts = (lengths + size - 1) // size
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    leads = np.where(nth > 0, lead, 0)
    return np.repeat(first, parts) + nth * size - leads, np.minimum(np.repeat(lengths, parts) - nth * size, size) + leads, leads


class Counts(NamedTuple):
    """Expected counts of one pass: starts, moves, and emissions per symbol and state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def expected_counts(model: Model, symbols: np.ndarray, first: np.ndarray, lengths: np.ndarray, leads: np.ndarray) -> Counts:
    """Forward and backward recursion over all sequences (the expectation step of Baum-Welch).

    The first ``leads`` symbols of a sequence are read, but not counted.
    """
    order, active = by_length(lengths)
    first, leads, k = first[order], leads[order], len(model.start)
    longest = int(leads.max(initial=0))
    steps = np.concatenate([[0], np.cumsum(active)]).astype(np.int64)
    seen = np.empty(int(steps[-1]), dtype=np.int64)
    ahead = np.empty((len(seen), k), dtype=np.float32)
    scale = np.empty(len(seen), dtype=np.float32)
    for t, n in enumerate(active.tolist()):
        at = slice(steps[t], steps[t + 1])
        seen[at] = symbols[first[:n] + t]
        state = (np.broadcast_to(model.start, (n, k)) if t == 0 else state[:n] @ model.move) * model.emit[seen[at]]
        scale[at] = state.sum(axis=1)
        state = state / scale[at, None]
        ahead[at] = state
    move = np.zeros((k, k))
    back = np.ones((0, k), dtype=np.float32)
    for t in range(len(active) - 1, -1, -1):
        at, n = slice(steps[t], steps[t + 1]), int(active[t])
        back = np.concatenate([back, np.ones((n - len(back), k), dtype=np.float32)])
        here = ahead[at] * back
        counted = (leads[:n] <= t)[:, None] if t < longest else np.True_
        if t:
            back = back * model.emit[seen[at]] / scale[at, None]
            move += ahead[steps[t - 1] : steps[t - 1] + n].T @ (back * counted)
            back = back @ model.move.T
        ahead[at] = here * counted
    emit = np.stack([np.bincount(seen, weights=ahead[:, j], minlength=len(model.emit)) for j in range(k)], axis=1)
    return Counts(ahead[: steps[1]].sum(axis=0, dtype=np.float64) if len(active) else np.zeros(k), move * model.move, emit)
