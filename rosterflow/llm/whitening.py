"""Whitened principal components of embeddings, with eigenvalues found by spectrum slicing.

Entries become whole numbers, so sums over all vectors are exact and do not
depend on how Spark splits the table.  Two passes give the covariance (sums,
then centred products), a small matrix whatever the number of vectors.  Its
leading eigenpairs are found one by one: factorising the matrix less a shift
as L D L' tells how many eigenvalues exceed the shift, halving intervals by
these counts isolates the k-th one, and Rayleigh quotient iteration refines it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.session import ship_package

SCALE = 64
SHIFT = 1_000_000
_BATCH = 2048


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of the symmetric ``matrix`` exceed ``shift``.

    Counts the positive pivots of L D L' = matrix - shift * I; pivots of one or
    two rows, chosen by size, keep the factorisation stable.
    """
    a = matrix - shift * np.eye(len(matrix))
    tiny = np.finfo(float).eps * max(np.abs(matrix).max(initial=0), np.finfo(float).tiny)
    above = 0
    while len(a):
        size = np.abs(a)
        d = int(np.argmax(np.diagonal(size)))
        i, j = divmod(int(np.argmax(size)), len(a))
        if size[d, d] >= 0.64 * size[i, j]:
            pivot = a[d, d] if size[d, d] > tiny else -tiny
            above += pivot > 0
            row = np.delete(a[d], d)
            a = np.delete(np.delete(a, d, 0), d, 1) - np.outer(row / pivot, row)
        else:  # a block of two rows with a negative determinant: one pivot of each sign
            above += 1
            pair, rest = [i, j], np.delete(np.arange(len(a)), [i, j])
            rows = a[np.ix_(pair, rest)]
            a = a[np.ix_(rest, rest)] - rows.T @ np.linalg.solve(a[np.ix_(pair, pair)], rows)
        a = (a + a.T) / 2
    return above


def _refine(matrix: np.ndarray, shift: float, found: np.ndarray, start: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, at right angles to the vectors ``found``."""
    def unit(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - found.T @ (found @ v)
        return v / np.linalg.norm(v)

    noise = np.finfo(float).eps * np.abs(matrix).sum(axis=1).max()
    vector, value = unit(start), shift
    for step in range(50):
        shifted = matrix - value * np.eye(len(matrix))
        try:
            vector = unit(np.linalg.solve(shifted, vector))
        except np.linalg.LinAlgError:
            vector = unit(np.linalg.solve(shifted + noise * np.eye(len(matrix)), vector))
        quotient = vector @ matrix @ vector
        if step > 1:  # the first steps keep the shift, so that the nearest eigenvalue wins
            value = quotient
        if np.linalg.norm(matrix @ vector - quotient * vector) <= 4 * noise:
            break
    return float(quotient), vector


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a covariance, falling, and their unit vectors as rows.

    Eigenvalues that rounding cannot tell from zero are left out.
    """
    size = len(matrix)
    bound = float(np.abs(matrix).sum(axis=1).max(initial=0))
    floor = bound * size * np.finfo(float).eps
    known = {bound * (1 + 1e-9) + 1e-300: 0}

    def count(shift: float) -> int:
        if shift not in known:
            known[shift] = count_above(matrix, shift)
        return known[shift]

    values, vectors = [], np.zeros((0, size))
    rng = np.random.default_rng(11)
    for k in range(1, min(wanted, count(floor) if bound else 0) + 1):
        low = max((s for s, n in known.items() if n >= k), default=floor)
        high = min(s for s, n in known.items() if n < k)
        while True:
            # Halve until the k-th eigenvalue is alone, or its neighbours cannot be told from it.
            while (known[low] != k or known[high] != k - 1) and high - low > floor:
                middle = (low + high) / 2
                low, high = (middle, high) if count(middle) >= k else (low, middle)
            value, vector = _refine(matrix, (low + high) / 2, vectors, rng.standard_normal(size))
            if low - floor <= value <= high + floor or high - low <= floor:
                break
            for _ in range(4):
                middle = (low + high) / 2
                low, high = (middle, high) if count(middle) >= k else (low, middle)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    order = np.argsort(-np.array(values), kind="stable") if values else np.zeros(0, int)
    return np.array(values)[order], vectors[order]


def _vectors(batches: Iterator[pa.RecordBatch], width: int | None) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and whole-number vectors, a few thousand rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, _BATCH):
            part = batch.slice(at, _BATCH)
            ids, column = part.column(0), part.column(1)
            entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            if len(ids):
                whole = np.floor(SCALE * entries).astype(np.int64) + SHIFT
                yield ids, whole.reshape(len(ids), width or -1)


def _summed(rows: DataFrame, step: Callable[[np.ndarray], np.ndarray], width: int, height: int) -> np.ndarray:
    """The sum over all vectors of what ``step`` gives for a block of them, a ``height`` by ``width`` matrix.

    Each task adds up its blocks and sends one row per row of the matrix.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(step(x) for _, x in _vectors(batches, None))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(range(height), pa.int32()), pa.array(list(total.astype(float)))],
                                             names=["i", "v"])

    cells = rows.mapInArrow(run, "i int, v array<double>").select("i", F.posexplode("v").alias("j", "v"))
    out = np.zeros((height, width))
    for i, j, v in cells.groupBy("i", "j").agg(F.sum("v")).toLocalIterator():
        out[i, j] = v
    return out


def whiten(embeddings: DataFrame, components: int = 32, vector: str = "embedding") -> DataFrame:
    """One row per vector and component: its place on the component in standard deviations.

    ``embeddings`` has ``vec_id`` and an array of numbers; other columns are
    ignored.  Rows with a null array, or a null, infinite or NaN entry (or one
    beyond 2**50), are left out, as are arrays of another length than the most
    frequent one (of equally frequent ones the longest) and empty ones.  Repeated rows and
    rows without id count like any other.  An empty table gives no rows.

    An entry c becomes x = floor(64 c) + 1,000,000.  ``component`` counts from 1
    by falling variance; those without variance are left out.  ``n`` is the
    number of vectors, ``deviation`` the exact sum over dimensions of
    (n x - sum of x) squared (null if a 64-bit number cannot hold it),
    ``whitened`` the centred vector on the component over its standard
    deviation, ``explained`` the component's share of all variance and
    ``identity_error`` how far the covariance of all ``whitened`` is from the
    identity, at most.
    """
    ship_package(embeddings.sparkSession)
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    entries = F.col(vector).cast("array<double>")
    limit = F.lit(2.0 ** 50)  # larger entries, times 64, are not whole 64-bit numbers
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) < limit, F.lit(False)))
    rows = embeddings.select("vec_id", entries.alias("v")).where(usable & (F.size("v") > 0))
    lengths = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if lengths is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    width, n = lengths
    rows = rows.where(F.size("v") == width)

    sums = rows.select(F.posexplode("v").alias("i", "c")).groupBy("i").agg(
        F.sum(F.floor(F.col("c") * SCALE) + SHIFT).cast("long"))
    total = np.zeros(width, np.int64)
    for i, s in sums.toLocalIterator():
        total[i] = s
    centred = lambda x: (x * n - total) / n
    covariance = _summed(rows, lambda x: centred(x).T @ centred(x), width, width) / n
    values, axes = leading_eigenpairs((covariance + covariance.T) / 2, components)
    if not len(values):
        return embeddings.sparkSession.createDataFrame([], schema)
    found = len(values)
    project = (axes / np.sqrt(values)[:, None]).T
    spread = _summed(rows, lambda x: (centred(x) @ project).T @ (centred(x) @ project), found, found) / n
    error = float(np.abs(spread - np.eye(found)).max())
    explained = values / np.trace(covariance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _vectors(batches, width):
            apart = x * n - total
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
            deviation = pa.array(np.where(fits, (apart * apart).sum(axis=1), 0), mask=~fits)
            every = pa.array(np.repeat(np.arange(len(x)), found))
            yield pa.RecordBatch.from_arrays(
                [ids.take(every), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(every), n)), deviation.take(every), pa.array((apart / n @ project).ravel()),
                 pa.array(np.tile(explained, len(x))), pa.array(np.full(len(every), error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, schema)
