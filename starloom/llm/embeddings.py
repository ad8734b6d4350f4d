"""Near-duplicate vectors through balanced binary codes.

Iterative quantisation learns a rotation after which the signs of the
coordinates, one bit each, say most about a vector.  Vectors are filed in
several tables under different parts of their codes; near ones agree on a
whole part in some table.  Whoever meets there is compared by the original
vectors, in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import checkpoint_root, ship_package
from .arrays import finite_vector
from .blocks import Forest, spread_groups, whole_runs


@dataclass
class BinaryCode:
    """Centre and rotation of the codes, and the bits that each table looks at."""

    centre: np.ndarray
    rotation: np.ndarray
    tables: np.ndarray

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """One key per vector and table."""
        bits = (vectors - self.centre) @ self.rotation > 0
        return bits[:, self.tables] @ (np.int64(1) << np.arange(self.tables.shape[1], dtype=np.int64))


def learn_code(sample: np.ndarray, least_cosine: float, bits_per_table: int, recall: float = 0.999,
               rounds: int = 30) -> BinaryCode:
    """Iterative quantisation of unit vectors in ``rounds`` steps, and the tables ``recall`` needs.

    The number of tables follows from the chance that two vectors at the
    threshold agree on all bits of a table, for vectors close to the centre,
    where that is least likely.  That chance holds for each table only if its
    bits are new, so once the learnt code is used up, further random rotations
    give the bits.
    """
    n, size = sample.shape
    centre = sample.mean(0) if n else np.zeros(size)
    centred = sample - centre
    _, axes = np.linalg.eigh(centred.T @ centred)
    rng = np.random.default_rng(7)
    turn, _ = np.linalg.qr(rng.standard_normal((size, size)))
    spread = centred @ axes
    for _ in range(rounds if n else 0):
        left, _, right = np.linalg.svd(spread.T @ np.where(spread @ turn > 0, 1.0, -1.0))
        turn = left @ right
    radius = np.quantile(np.linalg.norm(centred, axis=1), 0.05) if n else 1.0
    angle = 2 * math.asin(min(0.6, math.sqrt((1 - least_cosine) / 2) / max(radius, 1e-9)))
    width = min(bits_per_table, size)
    agree = (1 - angle / math.pi) ** width
    count = math.ceil(math.log(1 - recall) / math.log(1 - agree)) if agree < 1 else 1
    # Table after table takes the next bits, none of them twice.
    codes = max(1, -(-count * width // size))
    turns = [turn, *(np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(codes - 1))]
    order = np.concatenate([i * size + rng.permutation(size) for i in range(codes)])
    return BinaryCode(centre, axes @ np.hstack(turns), order[:count * width].reshape(count, width))


def _unit(column: pa.Array, size: int) -> np.ndarray:
    flat = np.asarray(column.flatten(), np.float64).reshape(-1, size)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)  # keeps squares in range
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _file(shared, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code: BinaryCode = shared.value
        salts = np.arange(len(code.tables), dtype=np.int64)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                keys = code.keys(_unit(batch.column(3), size))
                rows = pa.array(np.repeat(np.arange(len(keys)), len(salts)))
                cells = np.asarray(batch.column(1))[:, None] * np.int64(1_000_003) + keys
                cells = (cells * np.int64(1024) + salts).ravel()
                every = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32)), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cells), pa.array(np.tile(salts, len(keys)).astype(np.int32)),
                     every.take(rows), *(batch.column(i).take(rows) for i in range(4))],
                    ["cell", "table", "keys", "node", "group", "copies", "vector"])
    return run


def _compare(least_cosine: float, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_runs(batches, ("cell", "lo", "hi")):
            node = np.asarray(rows["node"])
            links, ends = np.zeros(len(node), np.int64), []
            columns = {c: rows[c].combine_chunks() for c in ("vector", "keys")}
            groups, copies = np.asarray(rows["group"]), np.asarray(rows["copies"])
            left, lo, hi = (np.asarray(rows[c]) for c in ("left", "lo", "hi"))
            for a, b in zip(bounds, bounds[1:]):
                if b - a < 2:
                    continue
                unit = _unit(columns["vector"].slice(a, b - a), size)
                keys = np.asarray(columns["keys"].slice(a, b - a).flatten()).reshape(b - a, -1)
                table = int(rows["table"][int(a)].as_py())
                # Within a chunk all pairs meet; two chunks only meet each other.
                one, two = (np.arange(b - a),) * 2 if lo[a] == hi[a] else \
                    (np.flatnonzero(left[a:b]), np.flatnonzero(~left[a:b]))
                forest = Forest(b - a)
                for at in range(0, len(one), 500):
                    i, j = np.nonzero(unit[one[at:at + 500]] @ unit[two].T >= least_cosine)
                    i, j = one[at:at + 500][i], two[j]
                    fit = groups[a:b][i] == groups[a:b][j]
                    if lo[a] == hi[a]:
                        fit &= i < j
                    i, j = i[fit], j[fit]
                    if table:  # a pair counts in the first table where it meets
                        new = ~(keys[i, :table] == keys[j, :table]).any(1)
                        i, j = i[new], j[new]
                    np.add.at(links, a + i, copies[a:b][j])
                    np.add.at(links, a + j, copies[a:b][i])
                    ends += [(a + x, a + y) for x, y in forest.grow(i, j)]
            some = np.flatnonzero(links)
            pairs = np.array(ends, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([node[some], node[pairs[:, 0]]])),
                 pa.array(np.concatenate([node[some], node[pairs[:, 1]]])),
                 pa.array(np.concatenate([links[some], np.zeros(len(pairs), np.int64)]))],
                ["src", "dst", "links"])
    return run


def embedding_links(vectors: DataFrame, least_cosine: float = 0.93, sample_rows: int = 20_000,
                    cell_rows: int = 64, block_rows: int = 2000) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; others columns are
    ignored.  Two vectors are linked if their labels and lengths are equal and
    their cosine is ``least_cosine`` or more.  A vector that is NULL, empty,
    zero or holds NULL or non-finite numbers has no links, nor has one without
    a label.  ``n_links`` counts linked vectors, ``component_id`` is the
    smallest ``vec_id`` reachable (NULL only if all reached are NULL), ``kept``
    tells whether that is the row's own.  Repeated rows link like any others,
    and rows that share a ``vec_id`` have links of their own.

    The rotation is learnt from ``sample_rows`` vectors at most; the search
    covers all.  Tables use more bits the more vectors there are, about one
    cell for ``cell_rows`` of a label.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    rows = vectors.select("vec_id", F.col("label").cast("bigint").alias("label"), "embedding")
    sound = (F.col("label").isNotNull() & finite_vector("embedding")
             & F.exists("embedding", lambda x: x != 0))
    rows = rows.withColumn("embedding", F.when(sound, F.col("embedding")))
    distinct = (rows.where("embedding is not null").groupBy("label", "embedding")
                .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
                .checkpoint(eager=True).withColumn("node", F.monotonically_increasing_id()))
    found = spark.createDataFrame([], "src bigint, dst bigint, links bigint")
    sizes = distinct.groupBy(F.size("embedding").alias("size"), "label").count().groupBy("size").agg(
        F.max("count").alias("most"))
    for row in sizes.collect():
        some = distinct.where(F.size("embedding") == row["size"]).select("node", "label", "copies", "embedding")
        found = found.unionByName(_links(some, row["size"], row["most"], least_cosine, sample_rows, cell_rows,
                                         block_rows))
    links = found.groupBy(F.col("src").alias("node")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("src <> dst"))
    named = (distinct.join(links, "node", "left").join(groups, "node", "left")
             .select(F.col("label").alias("_label"), F.col("embedding").alias("_vector"), "first_id",
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"),
                     F.coalesce("component", "node").alias("component")))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    same = (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_vector"))
    return (rows.join(named.join(smallest, "component"), same, "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def _links(distinct: DataFrame, size: int, most: int, least_cosine: float, sample_rows: int, cell_rows: int,
           block_rows: int) -> DataFrame:
    """``(src, dst, links)`` among vectors of one length, ``most`` of which share a label."""
    spark = distinct.sparkSession
    # So few vectors share one cell.
    bits = max(8, math.ceil(math.log2(most / cell_rows))) if most > cell_rows else 0
    sample = (distinct.orderBy(F.xxhash64("embedding")).limit(sample_rows)
              .select(F.col("embedding").cast("array<double>")).toPandas()["embedding"])
    points = np.stack(sample.to_list())
    points = points / np.abs(points).max(axis=1, keepdims=True)
    points = points / np.linalg.norm(points, axis=1, keepdims=True)
    code = spark.sparkContext.broadcast(learn_code(points, least_cosine, bits))
    kind = distinct.schema["embedding"].dataType.simpleString()
    filed = distinct.mapInArrow(_file(code, size), "cell bigint, table int, keys array<bigint>, "
                                f"node bigint, group bigint, copies bigint, vector {kind}")
    return (spread_groups(filed, "cell", ["node"], block_rows)
            .mapInArrow(_compare(least_cosine, size), "src bigint, dst bigint, links bigint")
            .checkpoint(eager=True))
