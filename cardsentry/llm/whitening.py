"""Whitening of embeddings: leading principal components, scaled to unit variance.

The covariance of the distinct vectors is small (dimensions by dimensions).  Its leading
eigenvalues are found by spectrum slicing: the signs of the pivots in an LDL' factorisation
of the shifted matrix tell how many eigenvalues lie above the shift, so halving an
interval isolates each of them.  Rayleigh quotient iteration then converges from inside
the interval, and the counts at its ends prove the component's number.

The driver holds one matrix of dimensions by dimensions, which suits vectors of up to about
a thousand entries.  Rows are never collected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.tables import landed


class Whitening(NamedTuple):
    n: int  # distinct vectors
    sums: np.ndarray  # per dimension
    trace: float
    values: np.ndarray  # leading eigenvalues, falling
    axes: np.ndarray  # dimensions x components, unit columns


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of LDL'.

    Pivots are taken from the largest entries left: single ones from the diagonal, or
    pairs around an off-diagonal entry, whose two eigenvalues have opposite signs.
    """
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        diagonal = np.abs(rest.diagonal())
        k = int(diagonal.argmax())
        i, j = divmod(int(np.abs(rest - np.diag(rest.diagonal())).argmax()), len(rest))
        if diagonal[k] == 0 and rest[i, j] == 0:
            return above  # all that is left equals the shift
        pivot = [k] if diagonal[k] >= 0.64 * abs(rest[i, j]) else [i, j]
        above += 1 if len(pivot) == 2 else int(rest[k, k] > 0)
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
        rest = (rest + rest.T) / 2
    return above


def rayleigh(matrix: np.ndarray, shift: float, found: np.ndarray) -> tuple[float, np.ndarray, float]:
    """Eigenvalue, unit eigenvector and residual reached from ``shift``, orthogonal to the columns ``found``."""
    size = np.abs(matrix).max()
    vector = np.random.default_rng(len(found.T)).standard_normal(len(matrix))
    for step in range(40):
        vector = vector - found @ (found.T @ vector)
        vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        residual = float(np.linalg.norm(matrix @ vector - value * vector))
        if residual <= 8 * np.finfo(float).eps * size * len(matrix) ** 0.5:
            break
        # the first steps keep to the given shift, so that the nearest eigenvalue wins
        near = (shift if step < 4 else value) * np.eye(len(matrix))
        try:
            vector = np.linalg.solve(matrix - near, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - near - np.eye(len(matrix)) * size * 1e-15, vector)
    return value, vector, residual


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest positive eigenvalues of a covariance, falling, and their unit vectors."""
    d, trace = len(matrix), float(np.trace(matrix))
    if not d or trace <= 0:
        return np.empty(0), np.empty((d, 0))
    least = trace * d * np.finfo(float).eps * 16  # below this an eigenvalue can't be told from zero
    values, axes = [], np.empty((d, 0))
    for m in range(1, min(most, eigenvalues_above(matrix, least)) + 1):
        low, high = least, trace * 1.000001
        n_low, n_high = d, 0
        while True:
            middle = (low + high) / 2
            if (count := eigenvalues_above(matrix, middle)) >= m:
                low, n_low = middle, count
            else:
                high, n_high = middle, count
            narrow = high - low <= 4 * least
            if narrow or (n_low == m and n_high == m - 1 and high - low <= 0.25 * high):
                value, vector, residual = rayleigh(matrix, (low + high) / 2, axes)
                # A narrow interval holds equal eigenvalues: any vector of their space will do.
                if narrow or (low < value - residual and value + residual < high):
                    break
        values.append(value)
        axes = np.column_stack([axes, vector])
    return np.array(values), axes


def _summed(vectors: DataFrame, parts: Callable[[np.ndarray], np.ndarray], kind: str, size: int) -> np.ndarray:
    """Sum over all vectors of what ``parts`` makes of a block of them; only ``size`` sums reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = parts(_rows(batch.column(0))).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["cell", "value"])

    out = np.zeros(size, dtype=np.int64 if kind == "bigint" else np.float64)
    for row in vectors.select("x").mapInArrow(run, f"cell bigint, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).collect():
        out[row["cell"]] = row["value"]
    return out


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def learn_whitening(vectors: DataFrame, most: int) -> Whitening:
    """Components of the distinct vectors in column ``x`` (arrays of whole numbers, all of one length)."""
    first = vectors.head()
    if first is None:
        return Whitening(0, np.zeros(0, np.int64), 0.0, np.empty(0), np.empty((0, 0)))
    d, n = len(first["x"]), vectors.count()
    sums = _summed(vectors, lambda x: x.sum(axis=0), "bigint", d)
    mean = sums / n

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    covariance = _summed(vectors, scatter, "double", d * d).reshape(d, d) / n
    covariance = (covariance + covariance.T) / 2
    return Whitening(n, sums, float(np.trace(covariance)), *leading_eigenpairs(covariance, most))


def whitened(model: Whitening, x: np.ndarray) -> np.ndarray:
    return (x - model.sums / max(model.n, 1)) @ model.axes / np.sqrt(model.values)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest entry, in size, of the whitened vectors' covariance minus the identity."""
    k = len(model.values)
    if not k:
        return 0.0

    def moments(x: np.ndarray) -> np.ndarray:
        w = np.column_stack([whitened(model, x), np.ones(len(x))])
        return w.T @ w

    sums = _summed(vectors, moments, "double", (k + 1) ** 2).reshape(k + 1, k + 1) / model.n
    return float(np.abs(sums[:k, :k] - np.outer(sums[k, :k], sums[k, :k]) - np.eye(k)).max())


def deviations(model: Whitening, x: np.ndarray) -> list[int | None]:
    """Sum over dimensions of (n*x - sums)**2, exactly; null where it exceeds a 64-bit integer."""
    reach = np.abs(x.astype(float) * model.n - model.sums).max(initial=0)
    if reach * reach * max(x.shape[1], 1) < 2**62:
        return ((x * model.n - model.sums) ** 2).sum(axis=1).tolist()
    exact = ((x.astype(object) * model.n - model.sums.astype(object)) ** 2).sum(axis=1)
    return [v if v < 2**63 else None for v in exact]


def whole_vectors(vector: Column, scale: int = 256) -> Column:
    """Entries times ``scale``, rounded down; null for a vector with a null or non-finite entry."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda c: F.floor(c.cast("double") * scale)))


def whiten(embeddings: DataFrame, *, components: int = 4) -> DataFrame:
    """Project vectors on their leading components; one row per vector and component.

    Input columns are ``vec_id`` and ``embedding``; others are ignored.  Vectors that are
    null or hold null or non-finite entries are dropped.  Only vectors of the most frequent
    length (of equally frequent ones the greatest) take part.  Copies of a vector count once
    when the components are learned, and each gets its rows.  There are fewer components
    where the vectors vary in fewer directions, and none if all are equal or the table is empty.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), whole_vectors(F.col("embedding")).alias("x")).where("x is not null")
    lengths = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).head()
    rows = rows.where(F.size("x") == (lengths["d"] if lengths else 0))
    distinct = landed(rows.select("x").distinct(), "whitening")
    model = learn_whitening(distinct, components)
    error, k = identity_error(distinct, model), len(model.values)
    sent = embeddings.sparkSession.sparkContext.broadcast(model)
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            if not len(batch) or not k:
                continue
            x = _rows(batch.column(1))
            each = np.repeat(np.arange(len(x)), k)
            columns = [
                batch.column(0).take(pa.array(each)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), model.n)),
                pa.array(deviations(model, x), pa.int64()).take(pa.array(each)),
                pa.array(whitened(model, x).ravel()),
                pa.array(np.tile(model.values / model.trace, len(x))),
                pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in schema.split(", ")])

    return rows.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings on their four leading components, with exact figures to check them by."""
    return whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
