"""Comparing the members of groups of any size in bounded tasks.

A group key may hold a third of all rows.  ``spread_groups`` cuts every group
into chunks of about ``block_rows`` rows and lays each pair of chunks out as
one block, so no task sees more than two chunks of a group at once while
every pair of members still meets.  The comparison itself runs in Arrow
batches of whole blocks and passes on only what it found, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_groups(rows: DataFrame, key: str, ident: Sequence[str], block_rows: int) -> DataFrame:
    """Rows of groups with two or more members, once per block they take part in.

    Adds ``lo`` and ``hi`` (the two chunks that the block compares; equal for
    a block within one chunk) and ``left`` (the row is of chunk ``lo``), and
    sorts each partition by block.  ``ident`` are columns that spread rows
    over chunks.  Rows with a NULL key belong to no group.
    """
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    chunks = F.ceil(F.col("_n") / F.lit(float(block_rows))).cast("int")
    cut = (rows.join(sizes, key)
           .withColumn("_chunks", chunks)
           .withColumn("_own", F.pmod(F.xxhash64(*ident), F.col("_chunks")).cast("int"))
           .withColumn("_met", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1))))
    return (cut.select(*rows.columns, F.least("_own", "_met").alias("lo"),
                       F.greatest("_own", "_met").alias("hi"),
                       (F.col("_own") <= F.col("_met")).alias("left"))
            .repartition(key, "lo", "hi").sortWithinPartitions(key, "lo", "hi"))


def whole_runs(batches: Iterator[pa.RecordBatch], keys: Sequence[str]
               ) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Re-cuts sorted batches so that each holds whole runs of equal keys.

    Yields the rows and the start position of every run, plus the end.
    """
    rest: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        edges = _run_starts(batch, keys)
        first = tuple(batch.column(batch.schema.get_field_index(k))[0].as_py() for k in keys)
        if rest and first != last:
            yield _closed(rest, keys)
            rest = []
        last = tuple(batch.column(batch.schema.get_field_index(k))[-1].as_py() for k in keys)
        cut = int(edges[-1])
        if cut:
            yield _closed([*rest, batch.slice(0, cut)], keys)
            rest = [batch.slice(cut)]
        else:
            rest.append(batch)
    if rest:
        yield _closed(rest, keys)


def _run_starts(batch, keys: Sequence[str]) -> np.ndarray:
    change = np.zeros(batch.num_rows, bool)
    change[0] = True
    for k in keys:
        values = np.asarray(batch.column(k))
        change[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(change)


def _closed(parts: list[pa.RecordBatch], keys: Sequence[str]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(parts).combine_chunks()
    return table, np.append(_run_starts(table, keys), table.num_rows)


def run_pairs(bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of positions inside each run, as arrays of equal distance."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    first = np.arange(len(ends))
    step = 1
    first = first[first + step < ends]
    while len(first):
        yield first, first + step
        step += 1
        first = first[first + step < ends[first]]


class Forest:
    """Union-find over positions; ``grow`` keeps only the links that join two trees."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def _top(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return int(x)

    def grow(self, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
        fresh = self.parent[left] != self.parent[right]
        kept = []
        for a, b in zip(left[fresh].tolist(), right[fresh].tolist()):
            x, y = self._top(a), self._top(b)
            if x != y:
                self.parent[max(x, y)] = min(x, y)
                kept.append((a, b))
        if kept:
            while not np.array_equal(up := self.parent[self.parent], self.parent):
                self.parent = up
        return kept
