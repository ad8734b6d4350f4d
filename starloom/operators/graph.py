"""Iterative graph computations expressed as DataFrame joins and aggregations.

What changes from round to round (the contracted edges, the ranks) is
checkpointed to shared storage, so the plan of a round never contains all
rounds before it and a lost executor costs little work.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..session import checkpoint_root


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` where component is the smallest node of its component.

    Alternating star contraction: one round points every larger neighbour of
    a node at the smallest node it knows, then every smaller neighbour too.
    Each component becomes a star around its smallest node after a number of
    rounds logarithmic in its size, so the loop runs until nothing changes
    and needs no cap.  NULL ends are ignored; an edge from a node to itself
    yields that node as its own component.  Node values must be comparable.
    """
    checkpoint_root(edges.sparkSession)
    pairs = (edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
             .where("a is not null and b is not null"))
    loops = pairs.where("a = b").select("a", "b").distinct()
    stars = (pairs.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint(eager=True))
    mark = _fingerprint(stars)
    while mark[0]:
        stars = _small_star(_large_star(stars)).checkpoint(eager=True)
        before, mark = mark, _fingerprint(stars)
        if mark == before:
            break
    members = (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
               .unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component")))
               .unionByName(loops.select(F.col("a").alias("node"), F.col("a").alias("component"))))
    return members.groupBy("node").agg(F.min("component").alias("component"))


def _fingerprint(stars: DataFrame) -> tuple:
    """Row count and order-free hash total; equal totals mean an unchanged edge set."""
    row = stars.agg(F.count(F.lit(1)),
                    F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")),
                    F.bit_xor(F.xxhash64("b", "a"))).first()
    return tuple(row)


def _large_star(stars: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest node around it."""
    both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low"))
    return (both.join(lowest, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())


def _small_star(stars: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    lowest = stars.groupBy("a").agg(F.min("b").alias("low"))
    moved = stars.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"),
                                                              F.col("low").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()


def pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85,
             tolerance: float = 1e-9, check_every: int = 5) -> DataFrame:
    """Stationary ranks of the damped random walk over weighted edges.

    ``edges`` has ``src``, ``dst``, ``weight``; ``nodes`` has ``node`` (the
    same key type).  With probability ``damping`` the walk follows an
    out-edge in proportion to its weight -- a node without out-edges jumps
    to a uniformly chosen node -- and otherwise jumps uniformly.  Returns
    ``(node, rank)``; ranks sum to 1.  Iterates until the L1 change of a
    round is below ``tolerance``.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    walk = (edges.join(out_weight, "src")
            .select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
            .persist())
    node_ids = nodes.select("node").distinct().persist()
    n = node_ids.count()
    ranks = node_ids.withColumn("rank", F.lit(1.0 / n))
    base = (1.0 - damping) / n
    for round_no in count(1):
        flow = (walk.join(ranks, walk["src"] == ranks["node"])
                .groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("_in")))
        # Mass that followed an edge; what dangling nodes hold is spread evenly
        # below, recovered from the total instead of a separate pass.
        moved = (ranks.join(flow, ranks["node"] == flow["dst"], "left")
                 .select("node", "rank",
                         (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0)))
                         .alias("_moved")))
        seen = Observation()
        moved = moved.observe(seen, F.sum("_moved").alias("total")).checkpoint(eager=True)
        total = seen.get["total"]
        shift = (1.0 - total) / n
        nxt = moved.select("node", (F.col("_moved") + shift).alias("rank"),
                           F.abs(F.col("_moved") + shift - F.col("rank")).alias("_change"))
        done = False
        if round_no % check_every == 0:
            done = nxt.agg(F.sum("_change")).first()[0] < tolerance
        ranks = nxt.select("node", "rank")
        if done:
            break
    walk.unpersist()
    node_ids.unpersist()
    return ranks


def dense_ids(values: DataFrame, cols: list[str], name: str = "node") -> DataFrame:
    """A dense integer ID per distinct combination of ``cols`` (ordered by them)."""
    from .ids import sequential_id
    return sequential_id(values.select(*cols).distinct(), name, start=0, order=cols)

