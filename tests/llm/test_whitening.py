"""Whitened components against numpy's eigenvalues."""

import math

import numpy as np
import pytest

from rosterflow.llm.whitening import count_above, leading_eigenpairs, whiten


def test_eigenpairs_with_equal_and_missing_eigenvalues():
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.standard_normal((12, 12)))[0]
    matrix = turn @ np.diag([5, 5, 5, 3, 3 - 1e-13, 1, 0.5, 0.1, 0, 0, 0, 0]) @ turn.T
    matrix = (matrix + matrix.T) / 2
    assert [count_above(matrix, s) for s in (6, 4, 2, 0.7, 0.05)] == [0, 3, 5, 6, 8]
    values, axes = leading_eigenpairs(matrix, 32)
    assert values == pytest.approx([5, 5, 5, 3, 3, 1, 0.5, 0.1])
    assert np.abs(axes @ axes.T - np.eye(8)).max() < 1e-12
    assert np.abs(axes @ matrix - values[:, None] * axes).max() < 1e-12


def test_whitened_rows(spark):
    rng = np.random.default_rng(2)
    good = (rng.standard_normal((200, 6)) * [1, 2, 3, 0.5, 1, 1]).astype(np.float32)
    good[:, 5] = good[:, 0]  # one component less than dimensions
    rows = [(i, [float(c) for c in v], "x") for i, v in enumerate(good)] + [(7, [float(c) for c in good[7]], None)]
    odd = [None, [], [1.0], [None] * 6, [math.nan] * 6, [math.inf, 1.0, 1.0, 1.0, 1.0, 1.0], [1e300] * 6]
    table = spark.createDataFrame(rows + [(900 + i, v, "x") for i, v in enumerate(odd)],
                                  "vec_id long, embedding array<double>, component string")
    x = np.floor(64 * np.array([r[1] for r in rows])).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    got = whiten(table, 4).collect()
    assert len(got) == 4 * n and {r["n"] for r in got} == {n} and got[0]["identity_error"] < 1e-9
    values, axes = np.linalg.eigh(np.cov(x.T, ddof=0))
    for k in range(1, 5):
        mine = sorted((r for r in got if r["component"] == k), key=lambda r: (r["vec_id"], r["whitened"]))
        order = sorted(range(n), key=lambda i: rows[i][0])
        want = ((x - total / n) @ axes[:, -k] / math.sqrt(values[-k]))[order]
        have = np.array([r["whitened"] for r in mine])
        assert np.abs(have * np.sign(have @ want) - want).max() < 1e-6
        assert mine[0]["explained"] == pytest.approx(values[-k] / values.sum())
        assert [r["deviation"] for r in mine] == [int(((n * x[i] - total) ** 2).sum()) for i in order]
    assert whiten(table.limit(0)).collect() == [] and whiten(table.where("vec_id = 1")).collect() == []
