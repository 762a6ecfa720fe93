"""The recursions of the hidden Markov model against sums over all paths, and training in segments."""

import itertools

import numpy as np
import pyarrow as pa

from cardsentry.llm import language_model
from cardsentry.llm.hmm import Model, expected_counts, log_likelihood, segments


def drawn_model(states, symbols, seed):
    rng = np.random.default_rng(seed)
    emit = rng.dirichlet(np.ones(symbols), states).T
    return Model(rng.dirichlet(np.ones(states)), rng.dirichlet(np.ones(states), states), emit)


def over_all_paths(model, sequence):
    """Probability of a sequence, and its expected starts, moves and emissions, path by path."""
    k = len(model.start)
    total, start, move, emit = 0.0, np.zeros(k), np.zeros((k, k)), np.zeros_like(model.emit)
    for path in itertools.product(range(k), repeat=len(sequence)):
        p = model.start[path[0]] * np.prod([model.emit[s, z] for s, z in zip(sequence, path)]) * np.prod([model.move[a, b] for a, b in itertools.pairwise(path)])
        total += p
        start[path[0]] += p
        for a, b in itertools.pairwise(path):
            move[a, b] += p
        for s, z in zip(sequence, path):
            emit[s, z] += p
    return total, start / total, move / total, emit / total


def test_recursions_equal_sums_over_all_paths():
    model = drawn_model(3, 4, 1)
    sequences = [[0, 1, 2, 3, 0, 1], [2], [3, 3, 1], [0, 1, 2, 3, 0, 1]]
    lengths = np.array([len(s) for s in sequences])
    symbols, first = np.concatenate(sequences), np.cumsum(lengths) - lengths
    known = [over_all_paths(model, s) for s in sequences]
    assert np.allclose(log_likelihood(model, symbols, first, lengths), [np.log(x[0]) for x in known])
    for got, *parts in zip(expected_counts(model, symbols, first, lengths, np.zeros(4, int)), *(x[1:] for x in known)):
        assert np.allclose(got, sum(parts), atol=1e-5)


def test_segments_lose_no_symbol_and_no_move():
    model = drawn_model(3, 6, 2)
    lengths = np.array([1, 700, 64, 65, 3, 129])
    symbols, first = np.random.default_rng(3).integers(0, 6, lengths.sum()), np.cumsum(lengths) - lengths
    whole = expected_counts(model, symbols, first, lengths, np.zeros(6, int))
    cut = expected_counts(model, symbols, *segments(first, lengths, 64, 16))
    for part, n in (("start", 6), ("move", lengths.sum() - 6), ("emit", lengths.sum())):
        assert np.isclose(getattr(cut, part).sum(), n, rtol=1e-5)
        assert np.abs(getattr(cut, part) - getattr(whole, part)).max() < 0.01 * n
    assert np.allclose(cut.emit.sum(axis=1), np.bincount(symbols), rtol=1e-4)


def test_chunks_of_symbols_hold_every_text_once():
    texts = [np.arange(n) for n in (3, 1, 700, 2, 2, 5)]
    chunks = list(language_model.symbol_chunks(pa.array([x.astype("<u2").tobytes() for x in texts]), "<u2", most=6))
    got = [symbols[i : i + n].tolist() for symbols, first, lengths in chunks for i, n in zip(first, lengths)]
    assert got == [x.tolist() for x in texts] and len(chunks) == 3


def test_training_looks_words_up_once(spark, monkeypatch):
    looked_up = []
    rows = language_model.symbol_rows
    monkeypatch.setattr(language_model, "symbol_rows", lambda *a: looked_up.append(1) or rows(*a))
    texts = spark.createDataFrame([("a b a",), ("b",)], "text string")
    known = language_model.Known(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64))
    model = language_model.train(texts, known, np.full(65, 1 / 65), 2, 3)
    assert len(looked_up) == 1 and np.allclose(model.emit.sum(axis=0), 1, atol=1e-4)
