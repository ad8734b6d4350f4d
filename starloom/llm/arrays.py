"""Numeric arrays over all rows: vectors on a grid of whole numbers, and sums by key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

LARGEST = 1 << 24  # of a grid vector; products of two such numbers still add up exactly


def finite_vector(vector: str) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    return F.coalesce(F.col(vector).isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def grid_vector(vector: str, steps: int) -> Column:
    """``floor(steps * x)`` of every number, as whole numbers, so that sums are exact.

    Results beyond ``LARGEST`` count as ``LARGEST``.
    """
    return F.transform(vector, lambda x: F.floor(F.least(F.greatest(
        x.cast("double") * float(steps), F.lit(-float(LARGEST))), F.lit(float(LARGEST)))).cast("bigint"))


def matrix_of(column: pa.Array, size: int, kind: type = np.float64) -> np.ndarray:
    """A column of lists of ``size`` numbers as a matrix."""
    return np.asarray(column.flatten()).astype(kind).reshape(len(column), size)


def summed(parts: DataFrame) -> DataFrame:
    """Sums ``values`` element by element for each ``part``.

    ``parts`` has ``part int, values array<double>``, with arrays of one length
    for a part.  Each task adds up what it reads, one array for each part.
    """
    ship_package(parts.sparkSession)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, part in enumerate(batch.column(0).to_pylist()):
                values = np.asarray(batch.column(1)[at].values)
                totals[part] = totals[part] + values if part in totals else values
        for part, values in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([values], pa.list_(pa.float64()))], ["part", "values"])

    return parts.repartition("part").mapInArrow(add, "part int, values array<double>")


def part_rows(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows of a matrix as input of ``summed``, one batch each."""
    for part, values in enumerate(rows):
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([values], pa.list_(pa.float64()))], ["part", "values"])


def collected(parts: DataFrame) -> np.ndarray:
    """The summed arrays in order of their parts, which must be few."""
    rows = sorted(parts.collect())
    return np.array([r["values"] for r in rows], np.float64)
