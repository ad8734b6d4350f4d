"""Benchmark passages in documents, found with a suffix automaton.

All test items together form one generalised suffix automaton over words.  The
words of a document stream through it; the automaton always knows the longest
run of words up to here that some item holds too.  Where that run is as long
as a window, the words are marked as hit and the items are known.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import ship_package

# Digits, letters and everything beyond ASCII are word characters.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, A-Z in lower case, as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


class ItemAutomaton:
    """Suffix automaton of word sequences that knows which item a window belongs to."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int):
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        #: (state, window length) -> items with that window
        self.owners: dict[tuple[int, int], list[str]] = {}
        coded = [(name, [self.ids.setdefault(w, len(self.ids)) for w in words])
                 for name, words in items if words]
        for _, codes in coded:
            last = 0
            for c in codes:
                last = self._add(last, c)
        #: window lengths, longest first: the usual one and those of shorter items
        self.windows = sorted({min(window, len(codes)) for _, codes in coded}, reverse=True)
        self.least = self.windows[-1] if self.windows else 0
        for name, codes in coded:
            self._own(name, codes, min(window, len(codes)))

    def _new(self, length: int, link: int, after: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(after)
        return len(self.next) - 1

    def _split(self, state: int, code: int, target: int) -> int:
        """The state for the strings up to ``state`` plus ``code``, apart from longer ones."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(code) == target:
            self.next[state][code] = copy
            state = self.link[state]
        return copy

    def _add(self, last: int, code: int) -> int:
        known = self.next[last].get(code)
        if known is not None:
            return self._split(last, code, known)
        fresh, state = self._new(self.length[last] + 1, 0, {}), last
        while state >= 0 and code not in self.next[state]:
            self.next[state][code] = fresh
            state = self.link[state]
        if state >= 0:
            self.link[fresh] = self._split(state, code, self.next[state][code])
        return fresh

    def _own(self, name: str, codes: list[int], window: int) -> None:
        for end, state, _ in self._stream(codes):
            if end >= window:
                while self.length[self.link[state]] >= window:
                    state = self.link[state]
                held = self.owners.setdefault((state, window), [])
                if not held or held[-1] != name:
                    held.append(name)

    def _stream(self, codes: list[int]) -> Iterator[tuple[int, int, int]]:
        """(words read, state, length of the longest match) after each word."""
        state = length = 0
        after, link, longest = self.next, self.link, self.length
        for end, code in enumerate(codes, 1):
            while state and code not in after[state]:
                state = link[state]
                length = longest[state]
            if code in after[state]:
                state = after[state][code]
                length += 1
            yield end, state, length

    def search(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Word ranges [start, end) inside occurrences of windows, and the items hit."""
        spans: list[list[int]] = []
        items: set[str] = set()
        if not self.least or len(words) < self.least:
            return spans, items
        codes = np.fromiter(map(self.ids.get, words, repeat(-1)), np.int32, len(words))
        # A window has known words only, so shorter runs of them need no look.
        edges = np.flatnonzero(np.diff(np.concatenate(([False], codes >= 0, [False]))))
        starts, ends = edges[::2], edges[1::2]
        for a, b in zip(*(x[ends - starts >= self.least].tolist() for x in (starts, ends))):
            for end, state, length in self._stream(codes[a:b].tolist()):
                if length >= self.least:
                    self._mark(state, length, a + end, spans, items)
        return spans, items

    def _mark(self, state: int, length: int, end: int, spans: list[list[int]],
              items: set[str]) -> None:
        found = 0
        for window in self.windows:
            if window > length:
                continue
            while self.length[self.link[state]] >= window:
                state = self.link[state]
            if names := self.owners.get((state, window)):
                items.update(names)
                found = max(found, window)
        if found:
            start = end - found
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append([start, end])


def _blocks(items: DataFrame, window: int, block_words: int) -> Iterator[ItemAutomaton]:
    block, size = [], 0
    for name, text in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = words_of(text)
        block.append((name or "", words))
        size += len(words)
        if size >= block_words:
            yield ItemAutomaton(block, window)
            block, size = [], 0
    yield ItemAutomaton(block, window)


_FOUND = ("n_words bigint, hit_spans array<array<int>>, hit_chars array<array<int>>, "
          "hit_items array<string>")


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 10,
                   block_words: int = 200_000, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the words that also stand in ``items`` (``item_id``, ``text``).

    Adds ``n_words``, ``hit_spans`` (word ranges, end exclusive, in order and
    apart), ``hit_chars`` (the same in code points) and ``hit_items`` (IDs as
    text, sorted); columns of these names in ``docs`` give way.  A window is
    ``window`` consecutive words of an item, or the whole of a shorter item;
    items without words have none.  NULL texts have no words.  ``keep`` names
    the columns of ``docs`` to return.

    Items of any number are handled in blocks of ``block_words`` words, each
    small enough for every worker; the documents stream through one after the
    other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    found = StructType.fromDDL(_FOUND)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in found.names]
    rows = docs.select(*kept, docs["text"].alias("_text"),
                       *(F.lit(None).cast(f.dataType).alias(f.name) for f in found))
    for automaton in _blocks(items, window, block_words):
        rows = rows.mapInArrow(_search(spark.sparkContext.broadcast(automaton)), rows.schema)
    return rows.select(*kept, *found.names)


def _search(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in batches:
            *rest, texts, _, spans, chars, items = batch.columns
            made = []
            for text, before, named in zip(texts, spans.to_pylist(), items.to_pylist()):
                text = text.as_py() or ""
                words = words_of(text)
                hit, names = automaton.search(words)
                hit = _merged([*before, *hit]) if before else hit
                made.append((len(words), hit, _char_ranges(text, hit),
                             sorted(names.union(named or ()))))
            new = [pa.array([m[i] for m in made], a.type) for i, a in
                   enumerate((_, spans, chars, items))]
            yield pa.RecordBatch.from_arrays([*rest, texts, *new], batch.schema.names)
    return run


def _merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _char_ranges(text: str, spans: list[list[int]]) -> list[list[int]]:
    if not spans:
        return []
    at = [m.span() for m in _WORD.finditer(text)]
    return [[at[start][0], at[end - 1][1]] for start, end in spans]


def remove_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 10,
                              max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without passages of the benchmark; columns stay as they are.

    A document with more than ``max_coverage`` of its words in such passages
    goes.  Others lose the passages, a line break in their place, and
    ``n_chars``, if there, follows.  Documents without hits stay untouched.
    """
    found = benchmark_hits(docs, items, window)
    text, hits = F.col("text"), F.col("hit_chars")
    gaps = F.arrays_zip(
        F.concat(F.array(F.lit(0)), F.transform(hits, lambda s: s[1])).alias("a"),
        F.concat(F.transform(hits, lambda s: s[0]), F.array(F.length(text))).alias("b"))
    rest = F.array_join(F.transform(gaps, lambda g: F.trim(text.substr(g["a"] + 1, g["b"] - g["a"]))),
                        "\n")
    n_hit = F.aggregate("hit_spans", F.lit(0), lambda n, s: n + s[1] - s[0])
    kept = found.where(n_hit <= F.lit(max_coverage) * F.col("n_words"))
    kept = kept.withColumn("text", F.when(F.size(hits) > 0, rest).otherwise(text))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        kept = kept.withColumn("n_chars", F.when(F.size(hits) > 0, F.length("text").cast(kind))
                               .otherwise(F.col("n_chars")))
    return kept.select(*docs.columns)
