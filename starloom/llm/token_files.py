"""Token IDs of a corpus in compressed shards that can be read from any position.

Documents are put in order of ``doc_id``, encoded, ended by an ID and written
in shards.  A shard is one Parquet row: the document table, the Re-Pair grammar
of the shard's IDs and nothing else, so it can be decoded alone.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_path, ship_package
from .repair import Grammar, compress, expand

# White space as the tokenizers' split patterns know it (Unicode White_Space), as a class of
# a regular expression.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BLANK = re.compile(f"[{_SPACE}]")
#: White space with what follows it, cut after ASCII letters that punctuation or a digit
#: follows; no token of a byte-level BPE spans two pieces.
_PIECES = re.compile(f"[{_SPACE}]*+[A-Za-z]++(?=[!-@\\[-`{{-~])|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
SHARD = ("part int, shard int, doc_ids array<{id}>, n_tokens array<int>, symbols binary, "
         "rule_left binary, rule_right binary, rule_lengths binary")


class PieceEncoder:
    """Encodes texts piece by piece and remembers the IDs of pieces.

    For byte-level BPE the IDs of a text are those of its pieces in a row, and
    every ID stands for a fixed number of bytes.  New pieces are thus encoded
    as one text, whose IDs are cut where the bytes of a piece end.  Once
    ``most`` pieces are known, further ones are encoded each time.  A text
    that spells one of the tokenizer's added tokens is encoded as a whole, as
    such a token may span pieces.
    """

    def __init__(self, tokenizer_json: str, most: int = 800_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.widths = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        for token, code in vocabulary.items():
            self.widths[code] = len(token)  # the vocabulary spells a byte as one character
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or r"(?!)")
        self.known: dict[str, bytes] = {}
        self.most = most

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """32-bit IDs of each text."""
        whole = {i for i, t in enumerate(texts) if self.added.search(t)}
        cut = [[] if i in whole else _PIECES.findall(t) for i, t in enumerate(texts)]
        known = self.known
        new = list(set().union(*cut).difference(known))
        self._learn(new)
        out = [np.frombuffer(b"".join(map(known.__getitem__, pieces)), "<u4") for pieces in cut]
        for i in whole:
            out[i] = np.array(self.tokenizer.encode(texts[i], add_special_tokens=False).ids, "<u4")
        if len(known) > self.most:
            for piece in new:
                del known[piece]
        return out

    def _learn(self, pieces: list[str]) -> None:
        # White space in front keeps a piece apart from the one before it.
        apart, alone = [], []
        for piece in pieces:
            (apart if _BLANK.match(piece) and not _BLANK.match(piece[-1]) else alone).append(piece)
        joined, *single = self.tokenizer.encode_batch_fast(["".join(apart), *alone],
                                                           add_special_tokens=False)
        ids = np.array(joined.ids, "<u4")
        ends = np.cumsum([len(p.encode()) for p in apart], dtype=np.int64)
        cuts = (4 * np.searchsorted(np.cumsum(self.widths[ids]), ends) + 4).tolist()
        raw = ids.tobytes()
        self.known.update(zip(apart, (raw[a:b] for a, b in zip([0, *cuts], cuts))))
        for piece, coded in zip(alone, single):
            self.known[piece] = np.array(coded.ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def piece_encoder(tokenizer_json: str) -> PieceEncoder:
    """The encoder of this process; its memory serves one task after the other."""
    return PieceEncoder(tokenizer_json)


def write_token_shards(docs: DataFrame, tokenizer_json: str, path: str, end_id: int = 0,
                       shard_tokens: int = 1_000_000) -> None:
    """Writes the token IDs of all ``docs`` (``doc_id``, ``text``) to a new folder ``path``.

    ``tokenizer_json`` is the definition of a byte-level BPE tokenizer.  A NULL
    text is empty; ``end_id`` follows every document.  Rows with equal
    ``doc_id`` stay, in an order that their texts decide.  A shard ends with
    the document that fills it.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tokenizer_json)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(shared.value)
        end = np.array([end_id], np.uint32)
        ids, parts, counts, size, shard = [], [], [], 0, 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                coded = encoder.encode([t or "" for t in some.column(2).to_pylist()])
                for doc_id, tokens in zip(some.column(1).to_pylist(), coded):
                    ids.append(doc_id)
                    parts += [tokens, end]
                    counts.append(len(tokens) + 1)
                    size += len(tokens) + 1
                    if size >= shard_tokens:
                        yield _shard(some, shard, ids, counts, parts)
                        ids, parts, counts, size, shard = [], [], [], 0, shard + 1
            last = batch
        if ids:
            yield _shard(last, shard, ids, counts, parts)

    keys = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    count = max(spark.sparkContext.defaultParallelism,
                int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = docs.select("doc_id", "text").repartitionByRange(count, *keys)
    (ordered.sortWithinPartitions(*keys)
     .select(F.spark_partition_id().alias("part"), "doc_id", "text")
     .mapInArrow(encode, SHARD.format(id=kind)).write.option("compression", "zstd").parquet(path))


def _shard(like: pa.RecordBatch, shard: int, ids: list, counts: list[int],
           parts: list[np.ndarray]) -> pa.RecordBatch:
    grammar = compress(np.concatenate(parts))
    row = [like.column(0)[:1], pa.array([shard], pa.int32()),
           pa.array([ids], pa.list_(like.column(1).type)), pa.array([counts], pa.list_(pa.int32())),
           *(pa.array([x.astype(t).tobytes()]) for x, t in (
               (grammar.symbols, "<u4"), (grammar.left, "<u4"), (grammar.right, "<u4"),
               (grammar.lengths, "<u4")))]
    return pa.RecordBatch.from_arrays(row, ["part", "shard", "doc_ids", "n_tokens", "symbols",
                                            "rule_left", "rule_right", "rule_lengths"])


def read_grammar(row: dict) -> Grammar:
    """The grammar of one shard, given as a mapping of its columns."""
    return Grammar(np.frombuffer(row["symbols"], "<u4"), np.frombuffer(row["rule_left"], "<u4"),
                   np.frombuffer(row["rule_right"], "<u4"), np.frombuffer(row["rule_lengths"], "<u4").astype(np.int64))


def read_documents(spark: SparkSession, path: str, with_tokens: bool = True) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32, tokens)`` read back from a folder of shards.

    ``start`` counts the IDs of all documents before; ``ids_crc32`` is the
    checksum of the IDs as little-endian 32-bit numbers.  ``with_tokens`` off
    leaves out the IDs themselves.
    """
    ship_package(spark)
    shards = spark.read.parquet(path)
    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()
    sizes = shards.select("part", "shard", F.aggregate(
        "n_tokens", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("size"))
    # One row per partition of the writer, then one per shard within it.
    parts = (sizes.groupBy("part").agg(F.sum("size").alias("size"))
             .select("part", F.coalesce(F.sum("size").over(
                 Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("a")))
    within = sizes.select("part", "shard", F.coalesce(F.sum("size").over(
        Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("b"))
    starts = within.join(parts, "part").select("part", "shard", (F.col("a") + F.col("b")).alias("base"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {n: batch.column(i)[at] for i, n in enumerate(batch.schema.names)}
                counts = np.asarray(row["n_tokens"].values)
                ids = expand(read_grammar({k: v.as_py() for k, v in row.items()
                                           if k.startswith(("symbols", "rule"))})).astype("<u4")
                ends = np.cumsum(counts, dtype=np.int64)
                pieces = np.split(ids, ends[:-1])
                columns = [row["doc_ids"].values, pa.array(row["base"].as_py() + ends - counts),
                           pa.array(counts.astype(np.int64)),
                           pa.array([zlib.crc32(p) for p in pieces], pa.int64())]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if with_tokens:
                    columns.append(pa.ListArray.from_arrays(
                        pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids.view("<i4"))))
                    names.append("tokens")
                yield pa.RecordBatch.from_arrays(columns, names)

    fields = f"doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint"
    return (shards.join(starts, ["part", "shard"]).drop("part", "shard")
            .mapInArrow(decode, fields + ", tokens array<int>" * with_tokens))


def token_table(docs: DataFrame, tokenizer_json: str, path: str | None = None,
                with_tokens: bool = False) -> DataFrame:
    """Writes ``docs`` as shards and returns what the files say about each document.

    Without ``path``, the shards go below the session's checkpoint folder.
    """
    spark = docs.sparkSession
    path = path or scratch_path(spark, "token-shards")
    write_token_shards(docs, tokenizer_json, path)
    return read_documents(spark, path, with_tokens)
