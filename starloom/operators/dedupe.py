"""Deduplication and keyed upserts.

Keeping "the latest row per key" is an aggregation, not a window: every map
task reduces its rows to one candidate per key before the shuffle, so a key
holding a large share of the input costs one row per map task, not one task
holding the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ranked(order: list[str], values: list[str]):
    """A struct that compares by ``order`` first, then by the values."""
    return F.struct(*[F.col(c).alias(f"_order{i}") for i, c in enumerate(order)],
                    *[F.col(c) for c in values])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   values: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` wins.

    Remaining ties are broken by the value columns themselves, so the result
    does not depend on input order or partitioning.
    """
    keys = list(keys)
    order = list(order)
    values = list(values) if values is not None else [c for c in df.columns if c not in keys]
    best = F.max(_ranked(order, values)).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in values])


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                     values: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the smallest ``order`` wins (ties by value)."""
    keys = list(keys)
    order = list(order)
    values = list(values) if values is not None else [c for c in df.columns if c not in keys]
    best = F.min(_ranked(order, values)).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in values])


def upsert_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                  order: Sequence[str]) -> DataFrame:
    """Applies ``batch`` to ``target``: for a key present in the batch the
    batch's latest row wins, otherwise the target row stays.

    Applying the same batch again gives the same table, because the batch's
    rows outrank the target's regardless of the order columns.
    """
    cols = target.columns
    tagged = (target.select(*cols).withColumn("_load", F.lit(0))
              .unionByName(batch.select(*cols).withColumn("_load", F.lit(1))))
    return latest_per_key(tagged, keys, ["_load", *order],
                          [c for c in cols if c not in keys])
