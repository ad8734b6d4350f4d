"""Whitening and hard negatives against plain computations on small rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from starloom.llm.whitening import principal_axes, whiten

VECTORS = "vec_id bigint, embedding array<float>, label int, x string"


def odd_vectors(first):
    """Rows with something missing or not finite; made up for these tests."""
    return [(first, None, 1, ""), (first + 1, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1, None),
            (first + 2, [float("nan")] + [1.0] * 5, 1, ""), (first + 3, [float("-inf")] + [1.0] * 5, 1, "")]


@pytest.mark.parametrize("values", [
    np.linspace(1, 2, 40), [1 + 1e-9 * i for i in range(20)] + [5, 7], [3] * 6, [0] * 3, [4.0],
    10.0 ** -np.arange(12), np.append(np.linspace(1, 1 + 1e-5, 30), 1e6)])
def test_axes_are_exact_whatever_the_gaps(values):
    values = np.array(values, float)
    basis, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values),) * 2))
    matrix = (basis * values) @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, axes = principal_axes(matrix)
    assert np.allclose(found, np.sort(values)[::-1], rtol=0, atol=1e-14 * max(1, values.max()))
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 2e-15
    wide = matrix.astype(np.longdouble)
    assert np.abs(wide @ axes - axes * found).max() <= 3e-15 * max(1e-300, values.max())


def expected_whitening(grid):
    """``{x: (deviation, whitened)}`` and the shares of variance, by the textbook."""
    points = np.unique(grid, axis=0)
    n, total = len(points), points.sum(0)
    centred = (points * n - total) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    white = centred @ axes / np.sqrt(values)
    deviation = ((points * n - total) ** 2).sum(1)
    return {tuple(p): (d, w) for p, d, w in zip(points.tolist(), deviation, white)}, values / np.trace(centred.T @ centred / n)


def test_whitening_equals_the_textbook(spark):
    rng = np.random.default_rng(2)
    points = (rng.standard_normal((300, 6)) * [1, 0.9, 0.5, 0.4, 0.2, 0.1] + 0.3).astype(np.float32)
    rows = [(i, p.tolist(), None, "") for i, p in enumerate(points)]
    rows += [(1000 + i, rows[0][1], 3, "") for i in range(50)] + [rows[1]] + odd_vectors(2000)
    short = [(3000 + i, [float(v)], 1, "") for i, v in enumerate([0, 1, 2])] + [(3100, [], 1, "")]
    frame = spark.createDataFrame(rows + short, VECTORS).repartition(5)
    got = whiten(frame, keep=["vec_id", "x"]).toPandas()
    assert got.columns.tolist() == ["vec_id", "x", "component", "n", "deviation", "whitened", "explained",
                                    "identity_error"]
    grid = {i: [math.floor(256 * v) for v in vector] for i, vector, *_ in rows[:351]}
    expected, explained = expected_whitening(np.array(list(grid.values())))
    main = got[got.vec_id < 2000]
    assert len(main) == 4 * 351 and (main.n == len(expected)).all() and (main.identity_error < 1e-10).all()
    signs = {}
    for row in main.itertuples():
        deviation, white = expected[tuple(grid[row.vec_id])]
        k = row.component - 1
        assert row.deviation == deviation and row.explained == pytest.approx(explained[k], rel=1e-9)
        if abs(white[k]) > 0.01:
            signs.setdefault(k, set()).add(round(row.whitened / white[k], 6))
    assert all(s in ({1.0}, {-1.0}) for s in signs.values()) and len(signs) == 4
    # Vectors of another length have axes of their own; an empty one has none.
    assert sorted(round(w, 4) for w in got[got.vec_id >= 3000].whitened) in (
        [-1.2247, 0, 1.2247], [-1.2247, -0.0, 1.2247])
    assert whiten(frame.limit(0)).collect() == []
    same = whiten(spark.createDataFrame(rows[300:340], VECTORS)).collect()  # nothing varies
    assert len(same) == 160 and all(r.whitened == 0 and r.identity_error == 0 for r in same)


def expected_negatives(rows, anchors):
    usable = {i: (label, np.array([math.floor(256 * v) for v in vector])) for i, vector, label, _ in rows
              if vector is not None and label is not None and all(v is not None and math.isfinite(v) for v in vector)}
    out = set()
    for a in filter(anchors, usable):
        label, x = usable[a]
        scored = sorted((-int(x @ y), i, other) for i, (other, y) in usable.items() if len(y) == len(x))
        for score, p, _ in [s for s in scored if s[2] == label and s[1] != a][:5]:
            fit = [s for s in scored if s[2] != label and -80 * score <= -100 * s[0] <= -100 * score][:5]
            out |= {(a, p, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fit, 1)}
    return out
