"""Mixing sources to target weights by balanced sampling.

Every document of a source is due to appear a fractional number of times, the
source's target over its size.  The whole part is given to each document; the
rest is drawn with the cube method: inclusion probabilities walk through the
null space of the balancing constraints until they reach 0 or 1, so the drawn
documents keep both the number of documents and the number of words of the
source at their expected totals.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root, ship_package

WORDS = r"[^\x20\x09-\x0D]+"
LANDING = 10  # rows of a block that wait for the landing


def word_count(text: str = "text"):
    """Words parted by ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, max_repeat: float = 3.0) -> DataFrame:
    """Adds ``target``: a share of all words by ``weight``, at most ``max_repeat`` sizes.

    ``sources`` has ``source_size`` and ``weight``.  What a full source cannot
    take is shared among the others by weight, until none is above its limit.
    """
    checkpoint_root(sources.sparkSession)
    sources = sources.checkpoint(eager=True)
    limit = F.col("source_size") * F.lit(max_repeat)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        over = F.lit(level) * F.col("weight") >= limit
        row = sources.agg(F.count_if(over), F.sum(F.when(over, limit)),
                          F.sum(F.when(~over, F.col("weight")))).first()
        if row[0] == full or not row[2]:
            break
        full, level = row[0], max(0.0, total - (row[1] or 0.0)) / row[2]
    return sources.withColumn("target", F.least(limit, F.lit(level) * F.col("weight"))
                              .cast("double"))


def _null_space_step(chance: list[float], size: list[float], draw: float) -> None:
    """Moves three probabilities, sum and word total unchanged, until one is 0 or 1."""
    a, b, c = size
    move = (b - c, c - a, a - b) if not a == b == c else (1.0, -1.0, 0.0)
    up = min(((1 - p) / m if m > 0 else -p / m) for p, m in zip(chance, move) if m)
    down = min((p / m if m > 0 else (p - 1) / m) for p, m in zip(chance, move) if m)
    step = up if draw * (up + down) < down else -down
    for i in range(3):
        p = chance[i] + step * move[i]
        chance[i] = 0.0 if p < 1e-9 else 1.0 if p > 1 - 1e-9 else p


def flight(chance: np.ndarray, size: np.ndarray, seed: int) -> np.ndarray:
    """Probabilities after the flight phase: all 0 or 1 but for two at most."""
    out = chance.astype(float).copy()
    draws = np.random.default_rng(seed).random(len(out)).tolist()
    held: list[int] = []
    p: list[float] = []
    s: list[float] = []
    sizes = size.astype(float).tolist()
    for i in np.flatnonzero((out > 0) & (out < 1)).tolist():
        held.append(i)
        p.append(float(out[i]))
        s.append(sizes[i])
        if len(held) == 3:
            _null_space_step(p, s, draws[i])
            for k in (2, 1, 0):
                if p[k] in (0.0, 1.0):
                    out[held[k]] = p[k]
                    del held[k], p[k], s[k]
    for i, left in zip(held, p):
        out[i] = left
    return out


def land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """0 or 1 for each of a few open rows, keeping words (then rows) closest to their due."""
    n = len(chance)
    picks = (np.arange(1 << n)[:, None] >> np.arange(n)) & 1
    off = np.abs(picks @ size - chance @ size) + 1e-6 * np.abs(picks.sum(1) - chance.sum())
    return picks[np.argmin(off)].astype(float)


def _settle(last: bool):
    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["words", "mark"])
        chance, words = rows["chance"].to_numpy().copy(), rows["words"].to_numpy(float)
        open_ = np.flatnonzero((chance > 0) & (chance < 1))
        # A few rows of all lengths wait: together they can make up for any difference.
        wait = np.linspace(0, max(len(open_) - 1, 0), LANDING).round().astype(int)
        first = np.delete(open_, wait) if len(open_) > LANDING else open_[:0]
        seed = int(np.bitwise_xor.reduce(rows["mark"].to_numpy()) & 0x7FFFFFFF)
        chance[first] = flight(chance[first], words[first], seed)
        if last:
            open_ = np.flatnonzero((chance > 0) & (chance < 1))
            chance[open_] = land(chance[open_], words[open_])
        rows["chance"] = chance
        return rows
    return settle


def balanced_copies(units: DataFrame, block_rows: int = 10_000) -> DataFrame:
    """``units`` with ``copies``: how often each is taken.

    ``units`` has ``group_no`` (not NULL), ``words``, ``mark`` (a hash that
    tells rows apart) and ``due`` (expected copies).  Large groups fly in
    blocks of about ``block_rows``; the few rows each block leaves open fly
    again with those of the others, until a group has one block.  The dozen
    rows open then land on the combination closest to the totals.
    """
    checkpoint_root(units.sparkSession)
    ship_package(units.sparkSession)
    whole = F.floor("due")
    flying, done = units.withColumn("chance", F.col("due") - whole), None
    while True:
        sizes = flying.groupBy("group_no").agg(
            F.ceil(F.count(F.lit(1)) / F.lit(float(block_rows))).alias("_blocks")).checkpoint()
        last = (sizes.agg(F.max("_blocks")).first()[0] or 1) == 1
        cut = (flying.join(sizes, "group_no")
               .withColumn("_block", F.pmod("mark", "_blocks")).drop("_blocks")
               .repartition("group_no", "_block"))  # else a large source stays in one task
        flown = (cut.groupBy("group_no", "_block").applyInPandas(_settle(last), cut.schema)
                 .drop("_block").checkpoint(eager=True))
        open_ = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled = flown.where(~open_)
        done = settled if done is None else done.unionByName(settled)
        if last:
            return done.withColumn("copies", (whole + F.col("chance")).cast("int")).drop("chance")
        flying = flown.where(open_)


def plan_mix(docs: DataFrame, weights: DataFrame, max_repeat: float = 3.0) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id``, ``source`` and ``text``, ``weights`` has ``source``
    and ``weight`` (NULL is a source too).  One row per distinct ``(doc_id,
    source, size)`` with ``rows`` (how many documents share it, all taken
    alike), ``source_size``, ``target`` and ``copies``.  Sources without a
    weight are not taken.  Reruns give the same plan.
    """
    checkpoint_root(docs.sparkSession)
    units = (docs.select("doc_id", "source", word_count().alias("size"))
             .groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("rows"))
             .checkpoint(eager=True))
    sizes = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    known = weights.select(F.col("source").alias("_source"), "weight")
    targets = source_targets(
        sizes.join(known, F.col("source").eqNullSafe(F.col("_source")), "left")
        .select("source", "source_size", F.coalesce("weight", F.lit(0)).cast("double").alias("weight")),
        max_repeat)
    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.select(F.col("source").alias("_source"), "source_size", "target",
                             due.alias("due"), F.xxhash64("source").alias("group_no"))
    planned = (units.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
               .withColumn("words", F.col("size") * F.col("rows"))
               .withColumn("mark", F.xxhash64("doc_id", "source", "size")))
    return balanced_copies(planned).drop("group_no", "words", "mark", "due")


def mix(docs: DataFrame, weights: DataFrame, max_repeat: float = 3.0) -> DataFrame:
    """``docs`` in the mix: rows repeated as often as taken, the others gone."""
    plan = plan_mix(docs, weights, max_repeat).where("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"),
        F.col("size").alias("_size"), "copies")
    taken = docs.join(plan.withColumnRenamed("copies", "_copies"),
                      F.col("doc_id").eqNullSafe(F.col("_id"))
                      & F.col("source").eqNullSafe(F.col("_source"))
                      & (word_count() == F.col("_size")))
    return (taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*docs.columns))


def ranked_weights(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """``(source, weight)``: the sources in code point order, NULL last, weigh ``weights`` in turn."""
    from ..operators.ids import sequential_id

    named = docs.select("source").distinct().withColumn("_null", F.col("source").isNull())
    ranked = sequential_id(named, "_rank", start=0, order=["_null", "source"])
    turn = F.pmod("_rank", F.lit(len(weights))).cast("int") + 1
    return ranked.select("source", F.element_at(F.array(*map(F.lit, weights)), turn).alias("weight"))
