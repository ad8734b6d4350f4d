"""Log-likelihood of whole texts under a recurrent language model learnt from the corpus.

Spark counts all words.  The most frequent ones are symbols of a recurrent
network of their own; every other word is a symbol that it shares with words
of the same last byte, times its share among them.  The network learns from
every training text: tasks train copies of it side by side, and the copies
are averaged from round to round.  Words too rare for the lexicon that every
task holds are looked up by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import checkpoint_root, ship_package
from .arrays import collected, part_rows, summed
from .recurrent import Network, Shape, first_parameters, flat, unflat

END = ""  # ends every text; no word is empty
#: Shares of the training texts in each round of training; later rounds start closer to the end.
ROUNDS = (1, 2, 4, 8)


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode().lower().split()


def count_words(docs: DataFrame, text: str = "text", at_once: int = 500_000) -> DataFrame:
    """``(word, n)`` over all texts; the empty word counts the texts themselves.

    A task passes on its counts whenever it holds ``at_once`` words.
    """
    ship_package(docs.sparkSession)

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64())],
            ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                counts.update(words_of(value.as_py()))
                counts[END.encode()] += 1
                if len(counts) >= at_once:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    return docs.select(text).mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Lexicon(dict):
    """Positions of the known words; a word beyond them has ``-1 - its last byte``."""

    def __missing__(self, word: bytes) -> int:
        return -1 - word[-1]


@dataclass
class Words:
    """What every task knows about words.

    ``symbol`` and ``inside`` (log10 of a word's share within its symbol) go
    by position in ``lexicon``, as ``count`` does; ``byte_symbol`` and
    ``byte_size`` have the shared symbol of each last byte and its size.
    ``tokens`` and ``distinct`` count all training tokens.
    """

    lexicon: Lexicon
    count: np.ndarray
    symbol: np.ndarray
    inside: np.ndarray
    byte_symbol: np.ndarray
    byte_size: np.ndarray
    tokens: int
    distinct: int
    shape: Shape
    symbol_counts: np.ndarray

    def codes(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.lexicon.__getitem__, words), np.int64, len(words))

    def symbols(self, codes: np.ndarray) -> np.ndarray:
        """The network's symbols of a text, with its end."""
        out = np.zeros(len(codes) + 1, np.int64)
        known = codes >= 0
        out[:-1][known] = self.symbol[codes[known]]
        out[:-1][~known] = self.byte_symbol[-1 - codes[~known]]
        return out


def gather_words(counts: DataFrame, own_symbols: int, shared_symbols: int, most: int) -> tuple[Words, int]:
    """The lexicon of the most frequent words, ``most`` at most, and the least count in it.

    Words that occur equally often, or nearly so, are in it together or not at all.
    """
    total = counts.agg(F.sum("n"), F.count(F.lit(1)), F.max("n")).first()
    # Words by size of their count, so that a bound on it is found without sorting them.
    sizes = counts.groupBy(F.floor(F.log2("n") * 16).alias("size")).agg(
        F.count(F.lit(1)).alias("words"), F.min("n").alias("least")).orderBy(F.desc("size")).collect()
    least, held = (total[2] or 0) + 1, 0
    for row in sizes:
        held += row["words"]
        if held > most:
            break
        least = row["least"]
    frequent = sorted((-r["n"], r["word"].encode()) for r in counts.where(
        (F.col("n") >= least) & (F.col("word") != END)).collect())
    words, count = [w for _, w in frequent], np.array([-n for n, _ in frequent], np.int64)

    last = F.conv(F.hex(F.substring(F.encode("word", "UTF-8"), -1, 1)), 16, 10).cast("int")
    by_byte = np.zeros(256, np.int64)
    ending = counts.where(F.col("word") != END).groupBy(last.alias("byte")).agg(F.sum(F.col("n") + 1).alias("n"))
    for row in ending.collect():
        by_byte[row["byte"]] = row["n"]
    own = min(own_symbols - 1, len(words))
    ends = np.array([w[-1] for w in words], np.int64)
    np.subtract.at(by_byte, ends[:own], count[:own] + 1)
    # The commonest last bytes have a symbol each, the others share the last one.
    order = np.argsort(-by_byte, kind="stable")
    group = np.full(256, shared_symbols - 1)
    group[order[:shared_symbols - 1]] = np.arange(shared_symbols - 1)
    size = np.bincount(group, by_byte, shared_symbols)

    shape = Shape(own + 1, shared_symbols)
    symbol = np.append(np.arange(1, own + 1), own + 1 + group[ends[own:]])
    inside = np.zeros(len(words))
    inside[own:] = np.log10((count[own:] + 1) / (size[group[ends[own:]]] + 1))
    texts = counts.where(F.col("word") == END).first()
    symbol_counts = np.concatenate([[texts["n"] if texts else 0], count[:own], size]) + 1.0
    return Words(Lexicon(zip(words, range(len(words)))), count, symbol, inside, own + 1 + group, size[group],
                 total[0] or 0, total[1], shape, symbol_counts), least


def _by_size(batches: Iterator[pa.RecordBatch], column: int, most: int = 1 << 25) -> Iterator[pa.RecordBatch]:
    """Batches whose texts have about ``most`` bytes together."""
    for batch in batches:
        sizes = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in batch.column(column)])
        starts = np.flatnonzero(np.diff(sizes // most, prepend=-1)) if len(sizes) else []
        for a, b in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(a, b - a)


def train_network(docs: DataFrame, words: Words, text: str = "text", copy_tokens: int = 2_000_000) -> np.ndarray:
    """Parameters of a network that has learnt from every text once.

    The texts are dealt over ``ROUNDS`` by a hash.  In each round tasks train
    copies of the network on about ``copy_tokens`` tokens or more, and the next
    round starts from their mean, weighted by tokens.
    """
    spark = docs.sparkSession
    start = first_parameters(words.shape, words.symbol_counts)
    state = np.concatenate([flat(start), np.full(flat(start).size, 1e-6)])
    known = spark.sparkContext.broadcast(words)
    part = F.pmod(F.xxhash64(text), F.lit(sum(ROUNDS)))
    first = 0
    for share in ROUNDS:
        shared = spark.sparkContext.broadcast(state)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            words = known.value
            half = len(shared.value) // 2
            network = Network(words.shape, unflat(shared.value[:half], words.shape),
                              unflat(shared.value[half:], words.shape))
            seen = 0
            for batch in _by_size(batches, 0):
                texts = [words.symbols(words.codes(words_of(t.as_py()))) for t in batch.column(0)]
                network.train(texts)
                seen += sum(map(len, texts))
            if seen:
                learnt = np.concatenate([flat(network.p), flat(network.squares)])
                pieces = np.zeros((-(-(len(learnt) + 1) // 4096), 4096))
                pieces.ravel()[:len(learnt) + 1] = np.append(learnt * float(seen), seen)
                yield from part_rows(pieces)

        copies = max(1, int(words.tokens * share / sum(ROUNDS) / copy_tokens))
        some = docs.where((part >= first) & (part < first + share)).select(text).coalesce(copies)
        total = collected(summed(some.mapInArrow(run, "part int, values array<double>"))).ravel()
        if len(total):
            state = total[:len(state)] / total[len(state)]
        first += share
    return state[:len(state) // 2]


def score_texts(docs: DataFrame, training: Column, keep: Sequence[str] = ("doc_id",), text: str = "text",
                own_symbols: int = 1024, shared_symbols: int = 32, lexicon: int = 200_000) -> DataFrame:
    """Likelihood of every text, from what the rows that fulfil ``training`` say.

    Adds to the columns ``keep``: ``n_tokens`` (words and the end), ``n_known``
    (those seen in training), ``train_tokens``, ``base_score`` (log10
    likelihood by word counts alone, one added to each) and ``score`` (log10
    likelihood under the network).  A NULL text is an empty one, which only
    ends.  A word never seen in training counts as one further word, for the
    network among those with its last byte.  Repeated rows count each time.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    taught = docs.where(training).select(F.col(text).alias("text"))
    counts = count_words(taught).checkpoint(eager=True)
    words, least = gather_words(counts, own_symbols, shared_symbols, lexicon)
    network = spark.sparkContext.broadcast(train_network(taught, words))
    known = spark.sparkContext.broadcast(words)
    total = float(words.tokens + words.distinct + 1)
    # Names that clash with new columns give way to them.
    made = StructType.fromDDL("n_tokens bigint, n_known bigint, base_score double, score double, "
                              "_rare array<string>")
    keep = [c for c in keep if c not in (*made.names, "train_tokens")]
    schema = StructType([*(docs.schema[c] for c in keep), *made])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = known.value
        model = Network(words.shape, unflat(network.value, words.shape))
        base = np.log10((words.count + 1) / total)
        texts_seen = int(words.symbol_counts[0]) - 1
        for batch in _by_size(batches, len(keep)):
            symbols, rows = [], []
            for value in batch.column(len(keep)):
                tokens = words_of(value.as_py())
                codes = words.codes(tokens)
                rare = np.flatnonzero(codes < 0)
                symbols.append(words.symbols(codes))
                codes = codes[codes >= 0]
                rows.append((len(tokens) + 1, len(codes) + (texts_seen > 0),
                             base[codes].sum() + np.log10((texts_seen + 1) / total), words.inside[codes].sum(),
                             [tokens[i].decode() for i in rare]))
            n_tokens, n_known, by_count, inside, rare = zip(*rows)
            score = model.score(symbols) / np.log(10) + inside
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], *(pa.array(v, t) for v, t in (
                    (n_tokens, pa.int64()), (n_known, pa.int64()), (by_count, pa.float64()),
                    (score, pa.float64()), (rare, pa.list_(pa.string()))))], schema.names)

    scored = (docs.select(*keep, F.col(text).alias("_text")).mapInArrow(run, schema)
              .checkpoint(eager=True).withColumn("_row", F.monotonically_increasing_id()))
    last = F.conv(F.hex(F.substring(F.encode("word", "UTF-8"), -1, 1)), 16, 10).cast("int")
    sizes = F.array(*(F.lit(float(s)) for s in words.byte_size))
    seen = F.coalesce("n", F.lit(0))
    rare = (scored.select("_row", F.explode("_rare").alias("word"))
            .join(counts.where((F.col("n") < least) & (F.col("word") != END)), "word", "left")
            .groupBy("_row").agg(
                F.count("n").alias("_known"), F.sum(F.log10((seen + 1) / total)).alias("_base"),
                F.sum(F.log10((seen + 1) / (F.get(sizes, last) + 1))).alias("_inside")))
    return scored.join(rare, "_row", "left").select(
        *keep, "n_tokens", (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(words.tokens).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("_inside", F.lit(0.0))).alias("score"))
