"""Whitening of embeddings by the principal axes of their covariance.

Spark adds up the covariance.  Its eigenvectors are first found in single
precision and then corrected by the matrix-multiplication iterations of Ogita
and Aishima in extended precision.  Those divide by differences of
eigenvalues, so groups of nearly equal ones are solved apart, each as a small
eigenproblem of its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import checkpoint_root, ship_package
from .arrays import collected, finite_vector, grid_vector, matrix_of, part_rows, summed


#: Eigenvalues closer than this share of the matrix' norm are solved as a group.
CLOSE = 1e-6


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Matrix product in extended precision, made of fast double-precision ones.

    Both factors are cut into slices of so few bits that products of slices
    are exact.
    """
    bits = (53 - max(1, a.shape[1]).bit_length()) // 2
    slices = -(-64 // bits)
    one, two = _slices(a, 1, bits, slices), _slices(b, 0, bits, slices)
    out = np.zeros((a.shape[0], b.shape[1]), np.longdouble)
    for both in range(slices - 1, -1, -1):  # small terms first
        for i in range(both + 1):
            out += one[i] @ two[both - i]
    return out


def _slices(m: np.ndarray, axis: int, bits: int, count: int) -> list[np.ndarray]:
    _, exponent = np.frexp(np.abs(m).max(axis=axis, keepdims=True, initial=0))
    out, unit = [], np.ldexp(np.longdouble(1), exponent)
    for _ in range(count):
        unit = np.ldexp(unit, -bits)
        part = np.rint(m / unit) * unit
        out.append(part.astype(np.float64))
        m = m - part
    return out


def refine(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of a symmetric matrix from approximate eigenvectors.

    Each round measures how far ``vectors`` are from orthogonal and from
    making ``matrix`` diagonal, and removes both errors to first order, so
    the error is squared.  Eigenvalues too close to tell apart that way are
    solved as a small problem of their own.  It ends when two rounds in a row
    correct next to nothing, or when corrections stop getting smaller.
    """
    a, x = matrix.astype(np.longdouble), vectors.astype(np.longdouble)
    one, norm, last, stalled = np.eye(len(a)), np.linalg.norm(matrix), np.inf, 0
    while True:
        gram, image = product(x.T, x), product(x.T, product(a, x))
        values = np.diag(image) / np.diag(gram)
        error = (np.linalg.norm((image - np.diag(np.diag(image))).astype(np.float64))
                 + norm * np.linalg.norm((one - gram).astype(np.float64)))
        unsure = max(CLOSE * norm, 2 * error)
        turn = _group_axes(gram, image, values, unsure)
        if turn is not None:
            x = product(x, turn)
            gram, image = (product(turn.T, product(m, turn)) for m in (gram, image))
            values = np.diag(image) / np.diag(gram)
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > unsure
        correction = np.where(apart, (image + values[None, :] * (one - gram)) / np.where(apart, gap, 1),
                              (one - gram) / 2)
        size = float(np.abs(correction).max(initial=0))
        x = x + product(x, correction)
        stalled += size > last / 2 and size > 1e-9
        if max(size, last) < 1e-9 or stalled == 3:
            return values.astype(np.float64), x.astype(np.float64)
        last = size


def _group_axes(gram: np.ndarray, image: np.ndarray, values: np.ndarray, unsure: float
                ) -> np.ndarray | None:
    """Turns each group of close eigenvalues onto the group's own axes; None without groups."""
    order = np.argsort(values)
    groups = np.split(order, np.flatnonzero(np.diff(values[order]) > unsure) + 1)
    if len(groups) == len(order):
        return None
    turn = np.eye(len(order), dtype=np.longdouble)
    for group in groups:
        inside = np.ix_(group, group)
        # Without the shared part, the small differences keep all their digits.
        block = image[inside] - values[group].mean() * gram[inside]
        scale = np.abs(block).max()
        if len(group) > 1 and scale > 0:
            turn[inside] = np.linalg.eigh(((block + block.T) / (2 * scale)).astype(np.float64))[1]
    return turn


def principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and their unit eigenvectors, as columns.

    The largest number of each vector is positive.
    """
    scale = np.abs(covariance).max(initial=0) or 1.0
    _, rough = np.linalg.eigh((covariance / scale).astype(np.float32))
    values, vectors = refine(covariance / scale, rough)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order]
    largest = np.abs(vectors).argmax(0) if len(vectors) else np.zeros(0, int)
    return values[order] * scale, vectors * np.where(vectors[largest, np.arange(len(largest))] < 0, -1, 1)


@dataclass
class Whitening:
    """How grid vectors of one length are whitened: ``n`` vectors with sums ``total`` taught it."""

    n: int
    total: np.ndarray
    axes: np.ndarray
    values: np.ndarray
    explained: np.ndarray

    def project(self, grid: np.ndarray) -> np.ndarray:
        """Whitened coordinates; 0 on axes along which nothing varies."""
        scale = np.sqrt(np.where(self.values > 0, self.values, np.inf))
        return (grid.astype(np.int64) * self.n - self.total) / self.n @ self.axes / scale

    def deviations(self, grid: np.ndarray) -> list[int | None]:
        """Exact squared distance from the mean, times ``n * n``; None beyond 64 bits."""
        apart = grid.astype(np.int64) * self.n - self.total
        if np.abs(apart).max(initial=0).astype(float) ** 2 * max(1, apart.shape[1]) < 2 ** 62:
            return (apart * apart).sum(1).tolist()
        exact = (apart.astype(object) ** 2).sum(1)
        return [int(x) if x < 2 ** 63 else None for x in exact]


def fit_whitening(points: DataFrame, size: int, components: int) -> Whitening:
    """Learns from ``points``, distinct lists of ``size`` whole numbers.

    Two passes: sums first, then products of the centred vectors.  What
    reaches the driver is one matrix of ``size * size`` numbers.
    """
    spark = points.sparkSession

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, np.int64)
        for batch in batches:
            total[0] += batch.num_rows
            total[1:] += matrix_of(batch.column(0), size, np.int64).sum(0)
        # Halves of the digits stay exact as doubles.
        yield from part_rows([total >> 26, total & ((1 << 26) - 1)])

    high, low = collected(summed(points.mapInArrow(sums, "part int, values array<double>")))
    total = (high.astype(np.int64) << 26) + low.astype(np.int64)
    n, total = int(total[0]), total[1:]
    shared = spark.sparkContext.broadcast((n, total))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums_of_all = shared.value
        out = np.zeros((size, size))
        for batch in batches:
            centred = (matrix_of(batch.column(0), size, np.int64) * count - sums_of_all) / count
            out += centred.T @ centred
        yield from part_rows(out)

    covariance = collected(summed(points.mapInArrow(products, "part int, values array<double>"))) / n
    values, axes = principal_axes(covariance)
    # What rounding leaves of a variance of zero is none.
    values = np.where(values > values.max(initial=0) * size * 1e-15, values, 0.0)
    trace = np.trace(covariance)
    return Whitening(n, total, axes[:, :components], values[:components],
                     values[:components] / (trace if trace > 0 else 1))


def identity_error(points: DataFrame, model: Whitening, size: int) -> float:
    """Largest entry of the whitened vectors' covariance minus the identity.

    Axes along which nothing varies are left out.
    """
    shared = points.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = shared.value.project(matrix_of(batch.column(0), size, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(list(white), pa.list_(pa.float64()))], ["w"])

    used = np.flatnonzero(model.values > 0).tolist()
    white = points.mapInArrow(run, "w array<double>")
    entries = [F.abs(F.covar_pop(F.col("w")[i], F.col("w")[j]) - float(i == j))
               for i in used for j in used if i <= j]
    return float(white.agg(F.array_max(F.array(*entries))).first()[0]) if entries else 0.0


def whiten(vectors: DataFrame, column: str = "embedding", components: int = 4, steps: int = 256,
           keep: Sequence[str] = ("vec_id",)) -> DataFrame:
    """One row per vector and component: its whitened coordinate and how good the fit is.

    Vectors are put on a grid of ``steps`` per unit and taught from once each,
    however often they repeat.  Adds ``component`` (from 1, by falling
    variance), ``n`` (distinct vectors), ``deviation`` (squared distance from
    the mean times ``n * n``, NULL beyond 64 bits), ``whitened``, ``explained``
    (share of the variance) and ``identity_error`` to the columns ``keep``.
    Rows without a vector, or with a NULL or non-finite number in it, are left
    out.  Vectors of different lengths are whitened apart; a vector shorter
    than ``components`` has a component for each of its numbers.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    rows = vectors.where(finite_vector(column)).select(*keep, grid_vector(column, steps).alias("_grid"))
    points = rows.select("_grid").distinct().checkpoint(eager=True)
    sizes = [r["size"] for r in points.select(F.size("_grid").alias("size")).distinct().collect() if r["size"]]
    models = {}
    for size in sizes:
        some = points.where(F.size("_grid") == size)
        model = fit_whitening(some, size, components)
        models[size] = (model, identity_error(some, model, size))
    shared = spark.sparkContext.broadcast(models)
    fields = ("component int, n bigint, deviation bigint, whitened double, explained double, "
              "identity_error double")
    schema = StructType([*(rows.schema[c] for c in keep), *StructType.fromDDL(fields)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch.column(len(keep)).value_lengths())
            for size in np.unique(lengths[lengths > 0]).tolist():
                some = batch.take(pa.array(np.flatnonzero(lengths == size)))
                model, error = shared.value[size]
                grid = matrix_of(some.column(len(keep)), size, np.int64)
                k, rows_in = len(model.values), len(grid)
                each = pa.array(np.repeat(np.arange(rows_in), k))
                yield pa.RecordBatch.from_arrays(
                    [*(some.column(i).take(each) for i in range(len(keep))),
                     pa.array(np.tile(np.arange(1, k + 1), rows_in), pa.int32()),
                     pa.array(np.full(k * rows_in, model.n)),
                     pa.array(model.deviations(grid), pa.int64()).take(each),
                     pa.array(model.project(grid).ravel()), pa.array(np.tile(model.explained, rows_in)),
                     pa.array(np.full(k * rows_in, error))], schema.names)

    return rows.mapInArrow(run, schema)
