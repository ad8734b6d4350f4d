"""The items with the largest inner product for every user, known ones left out."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

USERS = 1 << 16  # in a group at most, on average
ITEMS = 1 << 16


def _ordered(scores: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Whole numbers in the order of the scores, ties by smaller item."""
    bits = (scores + np.float32(0)).view(np.int32)
    return (bits ^ ((bits >> 31) & 0x7FFFFFFF)).astype(np.int64) << 32 | (0x7FFFFFFF - items)


def _read(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores and items of ``_ordered``."""
    bits = (keys >> 32).astype(np.int32)
    return (bits ^ ((bits >> 31) & 0x7FFFFFFF)).view(np.float32), 0x7FFFFFFF - (keys & 0xFFFFFFFF)


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = np.asarray(vectors.combine_chunks().flatten(), np.float32)
    return flat.reshape(len(vectors), -1)


def _best(users: pa.Table, items: pa.Table, k: int, rows: int = 1024, step: int = 4096) -> pa.Table:
    """The best ``k`` of these items for each of these users."""
    found = []
    if users.num_rows and items.num_rows:
        names, factors = np.asarray(items["item"], np.int64), _matrix(items["features"])
        norms = np.linalg.norm(factors, axis=1)
        order = np.lexsort((names, -norms))
        names, factors, norms = names[order], factors[order], norms[order]
        place = np.argsort(names)
        for start in range(0, users.num_rows, rows):
            some = users.slice(start, rows)
            asked = _matrix(some["features"])
            reach = np.linalg.norm(asked, axis=1) * np.float32(1.0001)
            known = some["known"].combine_chunks()
            of = np.repeat(np.arange(len(known)), known.value_lengths().fill_null(0))
            at = place[np.searchsorted(names, np.asarray(known.flatten(), np.int64), sorter=place)]
            best = np.full((len(asked), k), _ordered(np.float32([-np.inf]), np.int64([0x7FFFFFFF]))[0])
            for low in range(0, len(names), step):
                least = _read(best.min(1))[0]
                if (reach * norms[low] < least).all():
                    break  # later items are shorter still
                scores = asked @ factors[low:low + step].T
                here = (at >= low) & (at < low + step)
                scores[of[here], at[here] - low] = -np.inf
                better = np.flatnonzero(scores.max(1) >= least)
                both = np.hstack([best[better], _ordered(scores[better], names[low:low + step])])
                best[better] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
            scores, chosen = _read(best)
            row, column = np.nonzero(scores > -np.inf)
            found.append((np.asarray(some["user_id"])[row], chosen[row, column], scores[row, column]))
    columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0)] * 3
    return pa.table({n: pa.array(c.astype(t)) for n, c, t in zip(
        ("user_id", "item", "score"), columns, (np.int32, np.int32, np.float32))})


def best_products(users: DataFrame, items: DataFrame, known: DataFrame, k: int) -> DataFrame:
    """``(user_id, item, score)``: the best ``k`` items for each user within every group of items.

    ``users`` has ``user_id`` and ``features``, ``items`` has ``item`` and
    ``features``; ``known`` has the pairs ``user_id, item`` to leave out.
    Every user meets every item, in groups of bounded size.  As known items
    are left out there, a group returns ``k`` rows for a user and not as many
    more as the user knows items.
    """
    spark = users.sparkSession
    ship_package(spark)
    slots = max(spark.sparkContext.defaultParallelism, -(-items.count() // ITEMS))
    parts = max(1, -(-users.count() // USERS))
    slot = F.pmod("item", F.lit(slots))
    left_out = known.groupBy("user_id", slot.alias("slot")).agg(F.collect_list("item").alias("known"))
    asked = (users.select("user_id", "features", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"))
             .join(left_out, ["user_id", "slot"], "left")
             .withColumn("part", F.pmod(F.xxhash64("user_id"), F.lit(parts)).cast("int")))
    offered = items.select("item", "features", slot.alias("slot"),
                           F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    return (asked.groupBy("slot", "part").cogroup(offered.groupBy("slot", "part"))
            .applyInArrow(lambda some, others: _best(some, others, k), "user_id int, item int, score float"))
