"""Mergeable sketches for approximate aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def approx_distinct(col: Column | str, lg_k: int = 14) -> Column:
    """Estimated distinct count from a mergeable HLL sketch.

    The sketch keeps an exact list of hashed values while a group is small and
    turns into 2^lg_k registers (about 0.8% relative error at 14) only when
    it grows, so small groups are counted exactly and large ones cheaply.
    Partial sketches are built per map task and merged after the shuffle.
    The column must be an integer, text or binary.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))
