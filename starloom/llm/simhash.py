"""SimHash near-duplicates through a grid of segment bit counts.

Every text gets a 64-bit fingerprint of its word shingles.  Two fingerprints
are linked when few bits differ.  Candidates come from an embedding: a
fingerprint is cut into 32 segments of two bits and mapped to the number of
set bits in each.  The Manhattan distance of two such points never exceeds
the number of differing bits, so points further apart need no look at the
bits.  The points are joined on a grid: their coordinates are dealt to more
bands than bits may differ, and a pair within the distance agrees on all the
bands to spare, whichever they are.  More bands make smaller cells but more of
them; their number follows from that of the fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..operators.graph import connected_components
from ..session import checkpoint_root, ship_package
from .blocks import Forest, run_pairs, spread_groups, whole_runs

SHINGLE_SEED = 42
_LOW = np.uint64(0x5555555555555555)  # the lower bit of every two-bit segment
_ONE = np.uint64(1)


def fingerprint(text: str | None, words: int) -> int:
    """Majority bits of the XXH64 hashes of all ``words``-word shingles.

    A-Z count as lower case and only ASCII white space parts words.  A text
    with fewer words is one shingle; a text without words, or NULL, is 0.
    """
    import xxhash

    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    ends = list(accumulate(map(len, tokens), lambda total, n: total + n + 1))
    starts = [0, *(e + 1 for e in ends)]
    digest, span = xxhash.xxh64_intdigest, min(words, len(tokens)) - 1
    hashes = np.array([digest(line[a:b], SHINGLE_SEED) for a, b in zip(starts, ends[span:])],
                      dtype=">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at:at + (1 << 14)]
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def bit_count_points(prints: np.ndarray) -> np.ndarray:
    """The bit counts (0, 1, 2) of the 32 segments, packed in unary.

    In unary, the Manhattan distance of two points is the number of bits in
    which their packed forms differ.
    """
    high, low = (prints >> _ONE) & _LOW, prints & _LOW
    return (high | low) | ((high & low) << _ONE)


def band_count(prints: int, max_distance: int) -> int:
    """The number of bands that makes the join of so many fingerprints cheapest.

    Two unrelated segments have equal bit counts with a chance of 3/8.  A row
    sent to a cell costs about as much as twenty comparisons there.
    """
    def cost(bands: int) -> float:
        spare = bands - max_distance
        return comb(bands, spare) * (1 + prints * 0.375 ** (32 * spare / bands) / 20)

    return min(range(max_distance + 1, min(32, max_distance + 12) + 1), key=cost)


def _band_masks(max_distance: int, bands: int) -> np.ndarray:
    edges = np.linspace(0, 32, bands + 1).round().astype(int)
    masks = [sum(3 << (2 * s) for s in range(a, b)) for a, b in zip(edges, edges[1:])]
    return np.array([sum(some) for some in combinations(masks, bands - max_distance)], dtype=np.uint64)


def _cells(max_distance: int, bands: int):
    masks = _band_masks(max_distance, bands)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.asarray(batch.column(0)).view(np.uint64)
            held = (bit_count_points(prints)[:, None] & masks[None, :])
            # One number per grid cell: an odd multiplier spreads the kept coordinates.
            cell = (held ^ (held >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
            cell += np.arange(len(masks), dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell.ravel().view(np.int64)),
                 pa.array(np.repeat(prints.view(np.int64), len(masks)))], ["cell", "print"])
    return cells


def _links(max_distance: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_runs(batches, ("cell", "lo", "hi")):
            prints = np.asarray(rows["print"]).view(np.uint64)
            points, forest, found = bit_count_points(prints), Forest(len(prints)), []
            for a, b in run_pairs(bounds):
                near = np.bitwise_count(points[a] ^ points[b]) <= max_distance
                a, b = a[near], b[near]
                same = np.bitwise_count(prints[a] ^ prints[b]) <= max_distance
                found += forest.grow(a[same], b[same])
            ends = prints.view(np.int64)[np.array(found, dtype=int).reshape(-1, 2)]
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])],
                                             ["src", "dst"])
    return links


def near_prints(prints: DataFrame, max_distance: int, block_rows: int = 1000) -> DataFrame:
    """``(node, component)`` of the fingerprints that have others near them.

    ``prints`` has each fingerprint once, as ``print``; those that differ in at
    most ``max_distance`` bits are linked.
    """
    bands = band_count(prints.count(), max_distance)
    cells = prints.select("print").mapInArrow(_cells(max_distance, bands), "cell bigint, print bigint")
    edges = (spread_groups(cells, "cell", ["print"], block_rows)
             .select("cell", "print", "lo", "hi")
             .mapInArrow(_links(max_distance), "src bigint, dst bigint"))
    return connected_components(edges)


def _with_prints(docs: DataFrame, words: int) -> DataFrame:
    """``docs`` with ``print``, the fingerprint, in place of the last column, the text."""
    checkpoint_root(docs.sparkSession)
    ship_package(docs.sparkSession)
    schema = StructType([*docs.schema.fields[:-1], StructField("print", LongType())])

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), words) for t in batch.columns[-1]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(np.array(values, np.uint64).view(np.int64))], schema.names)

    return docs.mapInArrow(prints, schema).checkpoint(eager=True)


def simhash_groups(docs: DataFrame, words: int = 5, max_distance: int = 3,
                   block_rows: int = 1000) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Documents
    whose fingerprints differ in at most ``max_distance`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links, the own
    one included (NULL only if every document reached has a NULL id).  Texts
    without words share fingerprint 0.  Repeated rows stay.
    """
    marked = _with_prints(docs.select("doc_id", "text"), words)
    distinct = marked.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    groups = near_prints(distinct, max_distance, block_rows)
    named = (distinct.join(groups, F.col("print") == F.col("node"), "left")
             .select("print", "first_id", F.coalesce("component", "print").alias("component")))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    owner = named.join(smallest, "component").select("print", "component_id")
    return marked.join(owner, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, words: int = 5, max_distance: int = 3) -> DataFrame:
    """One document of each SimHash group: the one with the smallest ``doc_id``.

    Of different texts with that ``doc_id`` the smallest hash decides, and a
    NULL ``doc_id`` comes last.  Groups keep their document whatever ids other
    groups have.  Repeated rows of it count as copies too; one of them stays.
    Columns stay as they are.
    """
    mark = F.xxhash64("text")
    marked = _with_prints(docs.select("doc_id", mark.alias("mark"), "text"), words)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "mark")
    distinct = marked.groupBy("print").agg(F.min(order).alias("first"))
    keep = (distinct.join(near_prints(distinct, max_distance), F.col("print") == F.col("node"), "left")
            .groupBy(F.coalesce("component", "print")).agg(F.min("first").alias("first"))
            .select(F.col("first.doc_id").alias("_kept"), F.col("first.mark").alias("_mark")))
    kept = docs.join(keep, F.col("doc_id").eqNullSafe(F.col("_kept")) & (mark == F.col("_mark")))
    return kept.dropDuplicates(["_kept", "_mark"]).drop("_kept", "_mark")
